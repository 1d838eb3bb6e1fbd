"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}") if abs(v) < 1e15 else v
    if isinstance(v, (int, str, bool)):
        return v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows, columns=None):
    out = []
    for r in rows:
        if hasattr(r, "asDict"):
            d = r.asDict(recursive=False)
            vals = [d[c] for c in columns] if columns else list(d.values())
        else:
            vals = list(r)
        out.append(tuple(_norm(v) for v in vals))
    return Counter(out)


def diff(spark_rows, ref_rows, columns):
    a = normalize(spark_rows, columns)
    b = normalize(ref_rows)
    only_a = a - b
    only_b = b - a
    return only_a, only_b
