"""Formats conversations as training windows with a loss mask, and reads them back.

A turn by the assistant is its text and ``</s>``; any other turn is its role and
text between ``[INST]`` and ``[/INST]``.  These control strings cannot occur inside a
text or role: a backslash breaks them, and backslashes are doubled, so reading
back restores every character.

Windows hold whole turns.  Running sums of the turns' tokens decide where a
window ends; each later window repeats the system turn and as many of the last
turns as the history budget allows.  The loss mask covers the assistant texts of
a window's new turns, so every target is trained once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = re.compile(r"\\|\[(?=/?INST\])|<(?=/s>)")
ESCAPED = re.compile(r"\\(.)", re.S)
TURN = re.compile(r"\[INST\] ((?:[^\\\n]|\\.)*)\n(.*?) \[/INST\]|(.*?)</s>", re.S)
WINDOW_SCHEMA = (
    "conv_id long, window int, text string, n_repeated int, loss array<struct<start: int, end: int>>, n_tokens long"
)
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    """``text`` with backslashes doubled and control strings broken by one."""
    return CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else m[0] + "\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> str:
    if role == "assistant":
        return escape(text) + "</s>"
    return "[INST] " + escape(role).replace("\n", "\\\n") + "\n" + escape(text) + " [/INST]"


def read_turns(text: str) -> list[tuple[str, str, int]]:
    """Role, text and place of the text's first character of every turn in a window."""
    return [
        ("assistant", unescape(m[3]), m.start(3)) if m[3] is not None else (unescape(m[1]), unescape(m[2]), m.start(2))
        for m in TURN.finditer(text)
    ]


def _window(conv_id: int, number: int, repeated: list, new: list) -> dict:
    parts, loss, at = [], [], 0
    for k, (role, text, tokens) in enumerate(repeated + new):
        if role == "assistant" and k >= len(repeated):
            loss.append({"start": at, "end": at + len(text) - len("</s>")})
        parts.append(text)
        at += len(text)
    return {
        "conv_id": conv_id, "window": number, "text": "".join(parts), "n_repeated": len(repeated), "loss": loss,
        "n_tokens": sum(t[2] for t in repeated + new),
    }


def _windows(turns: Iterator[tuple[int, str, str, int]], budget: int, history: int) -> Iterator[dict]:
    """Windows of turns ``(conv_id, role, formatted text, tokens)`` that come ordered by conversation."""
    conv_id, number, system, repeated, new, used = None, 0, [], [], [], 0
    for conv, role, text, tokens in turns:
        turn = (role, text, tokens)
        if conv != conv_id or not new:
            if new:
                yield _window(conv_id, number, repeated, new)
            conv_id, number, repeated, new, used = conv, 0, [], [turn], tokens
            system = [turn] if role == "system" else []
            continue
        if used + tokens > budget:
            yield _window(conv_id, number, repeated, new)
            recent, left = [], min(history, budget - tokens - sum(t[2] for t in system))
            passed = repeated[len(system) if number else 0:] + new
            for old in reversed(passed[len(system) if not number else 0:]):
                left -= old[2]
                if left < 0:
                    break
                recent.insert(0, old)
            number, repeated, new = number + 1, system + recent, []
            used = sum(t[2] for t in repeated)
        new.append(turn)
        used += tokens
    if new:
        yield _window(conv_id, number, repeated, new)


def _batches(rows: Iterator[dict], schema: pa.Schema, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text", "")) + 100
        if size > limit:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


WINDOW_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("n_repeated", pa.int32()),
    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("n_tokens", pa.int64()),
])
DIGEST_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def _format(tokenizer_path: str, budget: int, history: int):
    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str, int]]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256).to_pylist()
                texts = [format_turn(r["role"], r["text"]) for r in rows]
                coded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
                for row, text, ids in zip(rows, texts, coded):
                    yield row["conv_id"], row["role"], text, len(ids)

    return lambda batches: _batches(_windows(turns(batches), budget, history), WINDOW_ARROW)


def format_conversations(conversations: DataFrame, tokenizer_path: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Training windows of all conversations.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by
    ``turn`` (null last), then role and text.  Null roles and texts are empty; repeated rows are
    turns of their own.  Returns ``conv_id``, ``window`` (from 0), ``text``, ``n_repeated``
    (leading turns that repeat earlier ones), ``loss`` (character ranges to train on) and
    ``n_tokens``.  A turn that alone exceeds ``budget`` gets a window to itself, with
    the system turn.  A conversation passes through one task turn by turn; no more
    than a window of it is held.
    """
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return (
        rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
        .mapInArrow(_format(tokenizer_path, budget, history), WINDOW_SCHEMA)
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    current, turns, loss = None, None, None
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            for row in batch.slice(at, 64).to_pylist():
                if current is None or current["conv_id"] != row["conv_id"]:
                    if current:
                        yield current | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
                    current = {"conv_id": row["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                for role, text, _ in read_turns(row["text"])[row["n_repeated"]:]:
                    turns.update(f"{role}\n{text}\n".encode())
                    current["n_turns"] += 1
                for span in row["loss"]:
                    trained = unescape(row["text"][span["start"] : span["end"]])
                    loss.update(trained.encode())
                    current["loss_chars"] += len(trained)
                current["formatted_chars"] += len(row["text"])
    if current:
        yield current | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text under the loss mask, read from the windows.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn once;
    ``loss_sha256`` the trained texts end to end; ``formatted_chars`` counts all windows.
    """
    return (
        windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
        .mapInArrow(lambda batches: _batches(_digests(batches), DIGEST_ARROW), DIGEST_SCHEMA)
    )
