"""Edge cases of the column functions, on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata import functions as S
from strata.functions.parse import HIRE_DATE_LAYOUTS


def one(spark, expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,trim_id,norm", [(" p1 ", "p1", "P1"), (" não ", "não", "NÃO"), (None, None, None)])
def test_trim_and_normalize(spark, raw, trim_id, norm):
    assert one(spark, S.trim_spaces, raw) == trim_id
    assert one(spark, S.normalize, raw) == norm


@pytest.mark.parametrize(
    "raw,name", [("Sta Catarina", "SANTA CATARINA"), (" sp ", "SP"), ("bahia", "BAHIA"), ("São Paulo", "SAO PAULO"), ("", "")]
)
def test_state_to_name(spark, raw, name):
    assert one(spark, S.state_to_name, raw) == name


@pytest.mark.parametrize("raw,code", [("São Paulo", "SP"), ("paraná", "PR"), ("s. catarina", "SC")])
def test_state_to_code(spark, raw, code):
    assert one(spark, S.state_to_code, raw) == code


@pytest.mark.parametrize("raw,code", [("sul", "S"), (" sul ", "SUL"), ("centro-oeste", "CO"), ("xx", "XX")])
def test_region_to_code(spark, raw, code):
    assert one(spark, S.region_to_code, raw) == code


@pytest.mark.parametrize("raw,out", [("Região Sul", "SUL"), ("Consultoria", "SUL"), ("Sudeste", "SUDESTE")])
def test_contains(spark, raw, out):
    assert one(spark, lambda c: S.canonicalize_contains(c, "SUL", "SUL"), raw) == out


def test_fill_and_label(spark):
    assert one(spark, S.fill_null, None) == S.MISSING_LABEL
    assert one(spark, S.fill_null, "") == ""
    assert one(spark, S.label_missing, None) == S.MISSING_LABEL
    assert one(spark, S.label_missing, "  ") == S.MISSING_LABEL
    assert one(spark, S.label_missing, " x ") == "x"


@pytest.mark.parametrize(
    "raw,out", [("1.005", Decimal("1.01")), ("12,50", None), ("abc", None), (" 7 ", Decimal("7.00")), ("", None), ("1e3", None)]
)
def test_parse_decimal(spark, raw, out):
    assert one(spark, S.parse_decimal, raw) == out


@pytest.mark.parametrize("raw,out", [("12,50", Decimal("12.50")), ("12.50", Decimal("12.50")), ("1.234,56", None)])
def test_parse_comma_decimal(spark, raw, out):
    assert one(spark, S.parse_comma_decimal, raw) == out


@pytest.mark.parametrize("raw,out", [(" 3 ", 3), ("3.0", None), ("", None), ("99999999999", None), ("-2", -2)])
def test_parse_int(spark, raw, out):
    assert one(spark, S.parse_int, raw) == out


@pytest.mark.parametrize(
    "raw,out",
    [
        ("2025/03/05", dt.date(2025, 3, 5)),
        ("2025-03-05", dt.date(2025, 3, 5)),
        ("05/03/2025", dt.date(2025, 3, 5)),
        ("5/3/2025", None),
        ("31/02/2025", None),
        ("n/a", None),
        ("2025-03-05x", None),
    ],
)
def test_parse_date(spark, raw, out):
    assert one(spark, S.parse_date_multi, raw) == out


def test_hire_date_layout_order(spark):
    assert one(spark, lambda c: S.parse_date_multi(c, HIRE_DATE_LAYOUTS), "2020-10-12") == dt.date(2020, 10, 12)


@pytest.mark.parametrize(
    "raw,out",
    [
        ("2025-03-05T10:00:00", dt.datetime(2025, 3, 5, 10, 0)),
        ("05/03/2025 10:00", dt.datetime(2025, 3, 5, 10, 0)),
        ("2025-03-05", dt.datetime(2025, 3, 5, 0, 0)),
        ("2025-03-05 10:00:00", None),
        ("2025-03-05T10:00:00Z", None),
        ("pendente", None),
    ],
)
def test_parse_timestamp(spark, raw, out):
    assert one(spark, S.parse_timestamp_multi, raw) == out


@pytest.mark.parametrize(
    "raw,out",
    [
        ("2025-03-05T10:00:00-03:00", dt.datetime(2025, 3, 5, 13, 0)),
        ("2025-03-05T10:00:00Z", dt.datetime(2025, 3, 5, 10, 0)),
        ("2025-03-05 10:00:00", dt.datetime(2025, 3, 5, 10, 0)),
        ("ontem", None),
        ("junk", None),
    ],
)
def test_parse_iso(spark, raw, out):
    assert one(spark, S.parse_iso_timestamp, raw) == out


def test_kpis(spark):
    df = spark.createDataFrame(
        [("CANCELADO", Decimal("10.00"), 4), (S.MISSING_LABEL, Decimal("10.00"), 3), ("X", None, None)],
        "status string, amount decimal(18,2), lead int",
    )
    rows = df.select(
        S.flag_equals("status", "CANCELADO").alias("c"),
        S.net_amount("amount", "status").alias("n"),
        S.flag_above("lead").alias("d"),
    ).collect()
    assert [(r.c, r.n, r.d) for r in rows] == [(1, Decimal("0.00"), 1), (0, Decimal("10.00"), 0), (0, None, 0)]


def test_safe_ratio_and_lead(spark):
    df = spark.createDataFrame(
        [(Decimal("2.01"), 2), (Decimal("5.00"), 0), (Decimal("5.00"), None), (None, 2)],
        "num decimal(18,2), den int",
    )
    got = [r.r for r in df.select(S.safe_ratio("num", "den").alias("r")).collect()]
    assert got == [Decimal("1.01"), Decimal("0.00"), Decimal("0.00"), None]
    ts = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 23, 59), dt.datetime(2025, 1, 2, 0, 1))], "a timestamp, b timestamp"
    )
    assert ts.select(S.lead_time_days("b", "a").alias("d")).first().d == 1


def test_date_parts(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 5),)], "d date")
    p = S.date_parts("d")
    r = df.select(*[v.alias(k) for k, v in p.items()]).first()
    assert (r.year, r.month, r.month_name, r.quarter) == (2025, 3, "March", 1)


def test_trim_first_option(spark):
    assert one(spark, lambda c: S.state_to_name(c, trim_first=True), " sp ") == "SAO PAULO"
    assert one(spark, lambda c: S.region_to_code(c, trim_first=True), " sul ") == "S"


def test_iso_timestamps_without_seconds_and_with_short_offsets(spark):
    texts = {
        "2025-03-01T10:15": "2025-03-01 10:15:00",
        "2025-03-01T10:15+0200": "2025-03-01 08:15:00",
        "2025-03-01T10:15:30+0200": "2025-03-01 08:15:30",
        "2025-03-01 10:15:30+02": "2025-03-01 08:15:30",
        "2025-03-01T10:15:30.5-03:00": "2025-03-01 13:15:30.5",
        "2025-03-01T10:15Z": "2025-03-01 10:15:00",
        "2025-03-01": None,
        "2025-03-01T10": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", S.parse_iso_timestamp("t").cast("string").alias("v")).collect()}
    assert got == texts
