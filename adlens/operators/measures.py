"""The nine delivery and auction measures, under three rule sets.

``R`` is a request (``requestmode = 1``), ``B`` an effective billed row
(``iseffective = 1 AND isbilling = 1``) and ``W`` a billed win (``B AND
iswin = 1``); a flag is true only when it equals 1 and NULL numbers count as 0.

========  =================  ===================  =====================  ====================
measure   funnel (default)   exclusive            counts
========  =================  ===================  =====================  ====================
1 raw     R, processnode>=1  same                 same
2 valid   R, processnode>=2  always 0             as funnel
3 ad      R, processnode=3   always 0             as funnel
4 impr.   requestmode=2 and iseffective=1, all rule sets
5 clicks  requestmode=3 and iseffective=1, all rule sets
6 bids    B and isbid=1, all rule sets
7 wins    W, adorderid<>0    W, isbid<>1,         W, adorderid<>1
                             adorderid<>0
8 cost    sum winprice/1000  sum winprice/1000    count of W rows
          over W             over W, isbid<>1,
                             adorderid=0
9 pay     sum adpayment/1000 as cost, adpayment   count of W rows
========  =================  ===================  =====================  ====================

``funnel`` is the consistent reading and the default; ``exclusive`` keeps the
rules of the live reporting jobs, whose measures exclude one another (valid and
ad requests are always 0, and a row that bid never counts as a win); ``counts``
keeps the rules of the SQL report, which counts rows for every measure.

Aggregation happens in two steps so results can be re-aggregated: partial
columns hold counts and *raw* price sums, and :func:`finalize` divides money
by 1000 once at the end (exact for whole-number prices, in any order).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import number

RULE_SETS = ("funnel", "exclusive", "counts")

MEASURES = (
    "raw_requests",
    "valid_requests",
    "ad_requests",
    "impressions",
    "clicks",
    "bids",
    "wins",
    "win_cost",
    "ad_payment",
)

MEASURE_INPUTS = (
    "requestmode",
    "processnode",
    "iseffective",
    "isbilling",
    "isbid",
    "iswin",
    "adorderid",
    "winprice",
    "adpayment",
)


@dataclass(frozen=True)
class Measure:
    name: str
    kind: str  # "count", "money" (sum / 1000) or "count_as_double"
    condition: Column
    value: Column | None = None


def measure_input_columns() -> list[Column]:
    """The measure inputs with NULL numbers read as 0."""
    return [
        number(c, 0.0).alias(c) if c in ("winprice", "adpayment") else number(c).alias(c)
        for c in MEASURE_INPUTS
    ]


def measures(rules: str = "funnel") -> list[Measure]:
    if rules not in RULE_SETS:
        raise ValueError(f"unknown rule set {rules!r}; choose one of {RULE_SETS}")
    c = F.col
    request = c("requestmode") == 1
    billed = (c("iseffective") == 1) & (c("isbilling") == 1)
    won = billed & (c("iswin") == 1)
    never = F.lit(False)
    raw = Measure("raw_requests", "count", request & (c("processnode") >= 1))
    valid = Measure("valid_requests", "count", request & (c("processnode") >= 2))
    ad = Measure("ad_requests", "count", request & (c("processnode") == 3))
    impressions = Measure("impressions", "count", (c("requestmode") == 2) & (c("iseffective") == 1))
    clicks = Measure("clicks", "count", (c("requestmode") == 3) & (c("iseffective") == 1))
    bids = Measure("bids", "count", billed & (c("isbid") == 1))
    if rules == "funnel":
        return [
            raw, valid, ad, impressions, clicks, bids,
            Measure("wins", "count", won & (c("adorderid") != 0)),
            Measure("win_cost", "money", won, c("winprice")),
            Measure("ad_payment", "money", won, c("adpayment")),
        ]
    if rules == "exclusive":
        paid = won & (c("isbid") != 1) & (c("adorderid") == 0)
        return [
            raw,
            Measure("valid_requests", "count", never),
            Measure("ad_requests", "count", never),
            impressions, clicks, bids,
            Measure("wins", "count", won & (c("isbid") != 1) & (c("adorderid") != 0)),
            Measure("win_cost", "money", paid, c("winprice")),
            Measure("ad_payment", "money", paid, c("adpayment")),
        ]
    return [
        raw, valid, ad, impressions, clicks, bids,
        Measure("wins", "count", won & (c("adorderid") != 1)),
        Measure("win_cost", "count_as_double", won),
        Measure("ad_payment", "count_as_double", won),
    ]


def partial_aggregates(rules: str = "funnel", prefix: str = "") -> list[Column]:
    """Aggregate expressions for the partial measures (counts and raw price sums)."""
    out = []
    for m in measures(rules):
        if m.kind == "money":
            expr = F.sum(F.when(m.condition, m.value).otherwise(F.lit(0.0)))
        else:
            expr = F.count_if(m.condition)
        out.append(expr.alias(prefix + m.name))
    return out


def merge_aggregates(prefix: str = "") -> list[Column]:
    """Re-aggregate partial measures (all of them are sums)."""
    return [F.sum(prefix + name).alias(prefix + name) for name in MEASURES]


def finalize(rules: str = "funnel", prefix: str = "") -> list[Column]:
    """Final measure columns from partial ones: money divided by 1000 once."""
    out = []
    for m in measures(rules):
        col = F.col(prefix + m.name)
        if m.kind == "money":
            col = F.coalesce(col, F.lit(0.0)) / F.lit(1000.0)
        elif m.kind == "count_as_double":
            col = F.coalesce(col, F.lit(0)).cast("double")
        else:
            col = F.coalesce(col, F.lit(0)).cast("long")
        out.append(col.alias(m.name))
    return out


def aggregate(df: DataFrame, keys: list[Column | str], rules: str = "funnel") -> DataFrame:
    """Group ``df`` by ``keys`` and compute the nine final measures."""
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    partial = grouped.agg(*partial_aggregates(rules))
    key_cols = [F.col(k) for k in partial.columns if k not in MEASURES]
    return partial.select(*key_cols, *finalize(rules))
