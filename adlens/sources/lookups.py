"""Lookup tables: the app dictionary, stop words and the published app-name store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_app_dictionary(lines: DataFrame, value_col: str = "value", order_col: str = "line_no") -> DataFrame:
    """One name per app ID from tab-separated dictionary lines.

    Trailing empty fields are ignored; a line needs 5 remaining fields.  Field 4
    is the app ID and field 1 the name, both unchanged.  Lines with an empty ID
    are dropped, and when IDs repeat the line with the largest ``order_col``
    wins.  The dedup is a hash aggregate with map-side combine, so a heavily
    repeated ID never gathers its lines in one task.
    """
    fields = F.split(F.regexp_replace(F.col(value_col), r"\t+\z", ""), "\t", -1)
    parsed = lines.select(
        fields.alias("_f"), F.col(order_col).alias("_order")
    ).where(
        (F.size("_f") >= 5) & (F.col("_f").getItem(4) != "")
    )
    return parsed.groupBy(F.col("_f").getItem(4).alias("appid")).agg(
        F.max_by(F.col("_f").getItem(1), F.col("_order")).alias("appname")
    )


def load_stopwords(words: DataFrame, value_col: str = "value") -> DataFrame:
    """Distinct stop words, unchanged and case-sensitive, as column ``word``."""
    return words.select(F.col(value_col).alias("word")).where(F.col("word").isNotNull()).distinct()


def publish_app_dictionary(store: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Upsert: dictionary names replace stored ones; IDs the dictionary lacks keep theirs.

    Applying it again with the same dictionary gives the same store.
    """
    updates = dictionary.select("appid", "appname")
    kept = store.select("appid", "appname").join(updates.select("appid"), "appid", "left_anti")
    return kept.unionByName(updates)
