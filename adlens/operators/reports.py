"""Funnel reports: the nine measures grouped by location, carrier, network,
device class, operating system or app.

Each report is one scan of the needed log columns and one hash aggregation
(partial aggregation before the shuffle, so hot keys are combined map-side).
The media report never joins the raw log to the dictionary: it aggregates by
the logged name and, for unnamed rows, the app ID first, then resolves names
on that small result and re-aggregates.  The multi-dimension report computes
all six groupings from a single scan with grouping sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import number, text
from adlens.operators import measures as M
from adlens.operators.joins import lookup_join
from adlens.schema import DEVICE_TYPE_LABELS, DEVICE_TYPE_OTHER, OS_LABELS, OS_OTHER

UNKNOWN_APP = "unknown"


def _label(code: Column, labels: dict[int, str], other: str) -> Column:
    expr = None
    for value, label in labels.items():
        expr = F.when(code == value, label) if expr is None else expr.when(code == value, label)
    return expr.otherwise(other)


def device_type_label(log_col: str = "devicetype") -> Column:
    """Device class label: 1 phone, 2 tablet, everything else other."""
    return _label(number(log_col), DEVICE_TYPE_LABELS, DEVICE_TYPE_OTHER)


def os_label(log_col: str = "client") -> Column:
    """Operating-system label: 1 android, 2 ios, 3 wp, everything else other."""
    return _label(number(log_col), OS_LABELS, OS_OTHER)


def report(log: DataFrame, keys: dict[str, Column], rules: str = "funnel") -> DataFrame:
    """The nine measures of ``rules`` for every group of ``keys`` (name -> expression).

    Groups with no matching rows still appear, with zeros.
    """
    inputs = log.select(*[expr.alias(name) for name, expr in keys.items()], *M.measure_input_columns())
    return M.aggregate(inputs, list(keys), rules)


def location_report(log: DataFrame, rules: str = "funnel") -> DataFrame:
    """Measures per (provincename, cityname), compared exactly; '' is a valid key."""
    return report(log, {"provincename": text("provincename"), "cityname": text("cityname")}, rules)


def carrier_report(log: DataFrame, rules: str = "funnel") -> DataFrame:
    return report(log, {"ispname": text("ispname")}, rules)


def network_report(log: DataFrame, rules: str = "funnel") -> DataFrame:
    return report(log, {"networkmannername": text("networkmannername")}, rules)


def device_type_report(log: DataFrame, rules: str = "funnel") -> DataFrame:
    return report(log, {"device_type": device_type_label()}, rules)


def os_report(log: DataFrame, rules: str = "funnel") -> DataFrame:
    return report(log, {"os": os_label()}, rules)


def _media_lookup_key() -> Column:
    """App ID for rows whose logged name is empty (they need the dictionary), else ''."""
    return F.when(text("appname") == "", text("appid")).otherwise(F.lit(""))


def _resolve_media(partial: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Resolve names of a partially aggregated media table, then merge by resolved name."""
    names = dictionary.select(
        F.col("appid").alias("_lookup_id"), F.col("appname").alias("_dict_name")
    )
    resolved = lookup_join(partial, names, "_lookup_id", "left").select(
        F.when(F.col("_logged_name") != "", F.col("_logged_name"))
        .otherwise(F.coalesce(F.col("_dict_name"), F.lit(UNKNOWN_APP)))
        .alias("appname"),
        *M.MEASURES,
    )
    return resolved.groupBy("appname").agg(*M.merge_aggregates())


def media_report(log: DataFrame, dictionary: DataFrame, rules: str = "funnel") -> DataFrame:
    """Measures per app name; empty logged names are filled from the dictionary.

    Names are compared exactly, so apps sharing a name form one group; rows
    whose name cannot be resolved are reported as ``unknown``.
    """
    inputs = log.select(
        text("appname").alias("_logged_name"),
        _media_lookup_key().alias("_lookup_id"),
        *M.measure_input_columns(),
    )
    partial = inputs.groupBy("_logged_name", "_lookup_id").agg(*M.partial_aggregates(rules))
    merged = _resolve_media(partial, dictionary)
    return merged.select("appname", *M.finalize(rules))


def resolve_app_name(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every log row with its app name: the logged one unless it is '', else the
    dictionary's name for its ID, else NULL.  Only rows with an empty name can
    match, so the join key is NULL for all others."""
    names = dictionary.select(
        F.col("appid").alias("_lookup_id"), F.col("appname").alias("_dict_name")
    )
    keyed = log.select(
        text("sessionid").alias("sessionid"),
        text("uuid").alias("uuid"),
        F.col("appid"),
        text("appname").alias("_logged_name"),
        F.when(text("appname") == "", F.col("appid")).alias("_lookup_id"),
    )
    return lookup_join(keyed, names, "_lookup_id", "left").select(
        "sessionid",
        "uuid",
        "appid",
        F.when(F.col("_logged_name") != "", F.col("_logged_name"))
        .otherwise(F.col("_dict_name"))
        .alias("appname"),
    )


# Grouping sets of the multi-dimension report: dimension name and its key columns.
_DIMENSIONS = [
    ("location", ["provincename", "cityname"]),
    ("carrier", ["ispname"]),
    ("network", ["networkmannername"]),
    ("device_type", ["device_type"]),
    ("os", ["os"]),
    ("media", ["_logged_name", "_lookup_id"]),
]


def multi_dimension_report(log: DataFrame, dictionary: DataFrame, rules: str = "funnel") -> DataFrame:
    """All six reports from one scan: rows (dimension, key1, key2, nine measures).

    One Expand + partial aggregation computes every grouping set in a single
    stage.  Each grouped row is then labelled with its dimension and keys by
    ``grouping_id`` (no per-dimension filters, so the plan keeps one branch
    and one scan), media rows get their dictionary name, and a final small
    aggregation merges apps that share a name.
    """
    key_exprs = {
        "provincename": text("provincename"),
        "cityname": text("cityname"),
        "ispname": text("ispname"),
        "networkmannername": text("networkmannername"),
        "device_type": device_type_label(),
        "os": os_label(),
        "_logged_name": text("appname"),
        "_lookup_id": _media_lookup_key(),
    }
    inputs = log.select(*[e.alias(n) for n, e in key_exprs.items()], *M.measure_input_columns())
    all_keys = list(key_exprs)
    grouped = inputs.groupingSets([cols for _, cols in _DIMENSIONS], *all_keys).agg(
        *M.partial_aggregates(rules), F.grouping_id().alias("_gid")
    )
    n = len(all_keys)

    def gid_of(cols: list[str]) -> int:
        # grouping_id has bit (n-1-i) set when key i is aggregated away.
        return sum(1 << (n - 1 - i) for i, k in enumerate(all_keys) if k not in cols)

    names = dictionary.select(
        F.col("appid").alias("_lookup_id"), F.col("appname").alias("_dict_name")
    )
    with_names = lookup_join(grouped, names, "_lookup_id", "left")
    media_name = F.when(F.col("_logged_name") != "", F.col("_logged_name")).otherwise(
        F.coalesce(F.col("_dict_name"), F.lit(UNKNOWN_APP))
    )
    key1_of = {
        "location": F.col("provincename"),
        "carrier": F.col("ispname"),
        "network": F.col("networkmannername"),
        "device_type": F.col("device_type"),
        "os": F.col("os"),
        "media": media_name,
    }
    dimension = key1 = key2 = None
    for name, cols in _DIMENSIONS:
        is_dim = F.col("_gid") == gid_of(cols)
        second = F.col("cityname") if name == "location" else F.lit("")
        if dimension is None:
            dimension, key1, key2 = (F.when(is_dim, F.lit(name)), F.when(is_dim, key1_of[name]),
                                     F.when(is_dim, second))
        else:
            dimension = dimension.when(is_dim, F.lit(name))
            key1 = key1.when(is_dim, key1_of[name])
            key2 = key2.when(is_dim, second)
    labelled = with_names.select(
        dimension.alias("dimension"), key1.alias("key1"), key2.alias("key2"), *M.MEASURES
    )
    merged = labelled.groupBy("dimension", "key1", "key2").agg(*M.merge_aggregates())
    return merged.select("dimension", "key1", "key2", *M.finalize(rules))


def report_totals(log: DataFrame) -> DataFrame:
    """The nine measures over the whole log under each rule set, one row per rule set.

    One scan and one global aggregation compute all 27 values together.
    """
    inputs = log.select(*M.measure_input_columns())
    aggs = []
    for rules in M.RULE_SETS:
        aggs.extend(M.partial_aggregates(rules, prefix=f"{rules}__"))
    totals = inputs.agg(*aggs)
    rows = [
        F.struct(F.lit(rules).alias("rules"), *M.finalize(rules, prefix=f"{rules}__"))
        for rules in M.RULE_SETS
    ]
    return totals.select(F.inline(F.array(*rows)))


def location_counts(log: DataFrame) -> DataFrame:
    """Rows per (provincename, cityname), NULL read as ''; columns ct, provincename, cityname."""
    return (
        log.select(text("provincename").alias("provincename"), text("cityname").alias("cityname"))
        .groupBy("provincename", "cityname")
        .agg(F.count(F.lit(1)).alias("ct"))
        .select("ct", "provincename", "cityname")
    )
