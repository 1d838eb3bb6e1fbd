"""Joins against lookup tables: broadcast when the lookup is small, shuffle otherwise.

Lookups (app dictionary, geo cache, app-name store) are joined without a
broadcast hint.  The planner broadcasts a side only when its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold``; a lookup read straight from
Parquet is estimated from its compressed file size times
``spark.sql.sources.fileCompressionFactor`` (4 in sessions built by
:func:`adlens.session.build_session`), and one that passed through a shuffle
(the dictionary's dedup) is re-checked by adaptive execution on its *measured*
size (``spark.sql.adaptive.autoBroadcastJoinThreshold``).  A larger lookup falls
back to a shuffle join, where adaptive execution splits skewed partitions (a
hot app ID, or the NULL keys of rows that need no lookup).  The size is
therefore always checked by Spark, and nothing large is ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(left: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join ``left`` to a lookup table; the size-checked broadcast is left to the planner."""
    return left.join(lookup, on, how)
