"""Ingest of raw lines: dropping rules and Java-style number parsing."""

from adlens.schema import LOG_COLUMNS
from adlens.sources.ingest import ingest_ad_log, ingest_rejected_lines


def _line(**values):
    fields = []
    for name, kind in LOG_COLUMNS:
        default = "" if kind == "string" else "0"
        fields.append(values.get(name, default))
    return ",".join(fields)


def _lines(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def test_dropping_rules(spark):
    full = _line(sessionid="s1", provincename="P", cityname="C")
    lines = [
        "",
        ",".join(["x"] * 84),
        "," * 84,
        "," * 85,
        full,
        full + ",extra",
        _line(sessionid="s2"),
    ]
    df = _lines(spark, lines)
    kept = ingest_ad_log(df).collect()
    rejected = ingest_rejected_lines(df).collect()
    assert sorted(r["sessionid"] for r in kept) == ["", "s1", "s1", "s2"]
    assert {(r["value"], r["n_fields"]) for r in rejected} == {("", 1), (",".join(["x"] * 84), 84), ("," * 84, 85)}
    assert len(kept) + len(rejected) == len(lines)


def test_number_parsing(spark):
    cases = {
        "": (0, 0.0), "x": (0, 0.0), "1.5": (0, 1.5), "2147483648": (0, 2147483648.0),
        " 12": (0, 12.0), "+5": (5, 5.0), "007": (7, 7.0), "-3": (-3, -3.0),
        "nan": (0, 0.0), "inf": (0, 0.0), "1e3": (0, 1000.0), "1d": (0, 1.0), " 12.5 ": (0, 12.5),
    }
    lines = [_line(sessionid=f"s{i}", requestmode=text, winprice=text) for i, text in enumerate(cases)]
    rows = {r["sessionid"]: r for r in ingest_ad_log(_lines(spark, lines)).collect()}
    for i, (text, (as_int, as_double)) in enumerate(cases.items()):
        row = rows[f"s{i}"]
        assert row["requestmode"] == as_int, text
        assert row["winprice"] == as_double, text


def test_quotes_are_ordinary_and_text_is_kept(spark):
    line = _line(sessionid='"q', title=" padded ", provincename="漪湾省\t")
    row = ingest_ad_log(_lines(spark, [line])).first()
    assert row["sessionid"] == '"q'
    assert row["title"] == " padded "
    assert row["provincename"] == "漪湾省\t"
    assert all(row[name] is not None for name, _ in LOG_COLUMNS)
