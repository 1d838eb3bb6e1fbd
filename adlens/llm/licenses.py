"""Finds licence texts inside documents.

Texts are five-word shingles of normalised words.  A licence template of up to S
shingles (S a power of two) is looked for in overlapping windows of 2 S shingles,
S apart, so one window holds it whole.  Its Jaccard similarity with that window is
at least 0.2, and with 64 bands of one MinHash each the two collide with a
probability above 1 - 0.8 ** 64, over 0.999999.  Windows without any shingle of any
template cannot collide and get no signature.  Collisions are verified by exact
containment of the template's shingles in the document.

Templates are short notices, the standard headers of source files and full licence
texts.  Versions of a licence share most of their words, so a match also needs half of
the shingles that set it apart from any template that matches better.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from adlens.llm.hashing import mix, shingle_hashes, text_bytes, text_slices, word_hashes

BANDS = 64
SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

GNU_HEADER = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
LATER = "; either version {} of the License, or (at your option) any later version."

#: Licence notices, headers and full texts by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MIT-notice": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files"
    ),
    "BSD-notice": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ),
    "ISC-notice": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "GPL-2.0-only-header": GNU_HEADER.format("General Public License version 2"),
    "GPL-2.0-header": GNU_HEADER.format("General Public License") + LATER.format("2"),
    "GPL-3.0-header": GNU_HEADER.format("General Public License") + LATER.format("3"),
    "LGPL-2.0-header": GNU_HEADER.format("Library General Public License") + LATER.format("2"),
    "LGPL-2.1-header": GNU_HEADER.format("Lesser General Public License") + LATER.format("2.1"),
    "LGPL-3.0-header": GNU_HEADER.format("Lesser General Public License") + LATER.format("3"),
    "AGPL-3.0-header": GNU_HEADER.format("Affero General Public License") + LATER.format("3"),
}
TEMPLATES |= {
    f"{file.name.removesuffix('.txt')}-text": file.read_text("utf-8")
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name)
}


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[!-/:-@\[-`{-~]+", "")
    words, _, rows = word_hashes(*text_bytes(plain))
    return shingle_hashes(words, rows)


def _signatures(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The MinHash of each range of shingles under every seed."""
    return np.array([(mix(shingles[a:b, None] ^ SEEDS[None, :])).min(axis=0) for a, b in zip(starts, ends)], np.uint64)


def _stands_apart(t: int, matches: Mapping[int, np.ndarray], wanted: list[np.ndarray]) -> bool:
    """Whether half of what sets template ``t`` apart from each better match is there too."""
    for other, held in matches.items():
        if held.mean() > matches[t].mean():
            apart = ~np.isin(wanted[t], wanted[other])
            if apart.any() and matches[t][apart].mean() < 0.5:
                return False
    return True


def _scan(templates: Mapping[str, str], threshold: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = list(templates)
        flat, firsts = _shingles(pa.array(list(templates.values()), pa.string()))
        wanted = [np.unique(flat[a:b]) for a, b in zip(firsts, firsts[1:])]
        known = np.unique(flat)
        minima = _signatures(flat, firsts[:-1], firsts[1:])
        sizes = np.array([1 << int(len(w) - 1).bit_length() for w in wanted])
        for batch in text_slices(batches, "text"):
            shingles, rows = _shingles(batch["text"])
            hits = np.flatnonzero(np.isin(shingles, known))
            all_docs = np.searchsorted(rows, hits, "right") - 1
            all_hits, n_known = hits, np.bincount(all_docs, minlength=len(rows))
            found = set()
            for size in np.unique(sizes):
                # A document with fewer known shingles than the least match needs cannot hold one.
                least = threshold * min(len(wanted[t]) for t in np.flatnonzero(sizes == size))
                enough = n_known[all_docs] >= least - 1e-6
                hits, docs = all_hits[enough], all_docs[enough]
                place = (hits - rows[docs]) // size  # the windows that begin at this block and at the one before
                windows = np.unique(np.concatenate([np.stack([docs, place]), np.stack([docs, np.maximum(place - 1, 0)])], axis=1), axis=1)
                starts = rows[windows[0]] + windows[1] * size
                signed = _signatures(shingles, starts, np.minimum(starts + 2 * size, rows[windows[0] + 1]))
                for t in np.flatnonzero(sizes == size):
                    if len(signed):
                        found |= {(int(d), int(t)) for d in windows[0][(signed == minima[t]).any(axis=1)]}
            matches: dict[int, dict[int, np.ndarray]] = {}
            for d, t in sorted(found):
                held = np.isin(wanted[t], shingles[rows[d] : rows[d + 1]])
                if held.mean() >= threshold:
                    matches.setdefault(d, {})[t] = held
            out = [(d, names[t], float(held.mean())) for d, own in matches.items() for t, held in own.items() if _stands_apart(t, own, wanted)]
            if out:
                at, license_ids, shares = zip(*out)
                yield pa.record_batch(
                    [batch["doc_id"].take(pa.array(at)), pa.array(license_ids), pa.array(shares)],
                    ["doc_id", "license_id", "containment"],
                )

    return scan


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """One row per document and licence template of which it holds at least ``threshold`` of the shingles.

    ``templates`` maps names to texts of five words or more.  Case and ASCII
    punctuation do not matter.  Null and blank texts match nothing; repeated rows
    are scanned each by itself.  Only ``doc_id`` and ``text`` are read.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan(dict(templates), threshold), "doc_id long, license_id string, containment double"
    )
