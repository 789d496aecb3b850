"""Edge-case tests for column expressions."""

import math
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from dbvitals.functions.numbers import percent, size_label
from dbvitals.functions.text import fingerprint, message
from dbvitals.functions.times import format_run_timestamp, utc_date, utc_hour, utc_text


def evaluate(spark, function, *arguments):
    df = spark.createDataFrame(
        pa.table({f"c{n}": list(a) for n, a in enumerate(arguments)})
    )
    return df.select(function(*map(F.col, df.columns))).toArrow().column(0).to_pylist()


def test_size_label_switches_unit_when_rounded_value_reaches_10240(spark):
    labels = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10752: "11 kB",
        10485247: "10239 kB",
        10485248: "10 MB",
        15 * 2**40: "15 TB",
        2**63 - 1: "8192 PB",
    }
    assert evaluate(spark, size_label, labels) == list(labels.values())


def test_percent_avoids_double_rounding(spark):
    rng = Random(0)
    just_below_half = (98_995 * 10**13 - 1, 10**18)
    pairs = [
        (1, 8),
        (1, 800),
        (0, 5),
        (9899496, 10**7),
        just_below_half,
        (2**63 - 1, 101),
    ]
    pairs += [(rng.getrandbits(63), rng.getrandbits(n) + 1) for n in range(1, 63)]
    hundredths = [
        math.floor(Fraction(10_000 * a, b) + Fraction(1, 2)) for a, b in pairs
    ]
    assert evaluate(spark, percent, *zip(*pairs)) == [
        Decimal(n) / 100 for n in hundredths
    ]
    assert evaluate(spark, percent, [1], [0]) == [None]


def test_fingerprint_masks_literals_and_preserves_identifiers(spark):
    cases = {
        "SELECT region_2, $1 FROM t9 WHERE a = -12.50": "SELECT region_2, $1 FROM t9 WHERE a = -?",
        "x = 'it''s  5' AND y = ''": "x = ? AND y = ?",
        "x IN (1,2) AND y = 'never\nclosed 3": "x IN (?,?) AND y = ?",
        " \t a \r\n\x0b\x0c b\xa0 ": "a b\xa0",
        "1.2.3 a1.5 7. 'a'5 é5 ٣": "?.? a1.? ?. ?? é? ٣",
        "": "",
    }
    assert evaluate(spark, fingerprint, cases) == list(cases.values())


def test_fingerprint_masks_very_long_literals(spark):
    statement = "a = '" + "x''" * 200_000 + "' AND tail = 1"
    assert evaluate(spark, fingerprint, [statement]) == ["a = ? AND tail = ?"]


def test_message_preserves_decimal_scale_and_formats_null_as_empty_string(spark):
    formatted = evaluate(
        spark, lambda pct: message("at {x}%", x=pct), [Decimal("99.50"), None]
    )
    assert formatted == ["at 99.50%", "at %"]


def test_time_functions_ignore_session_time_zone(cluster):
    timestamps = [
        datetime(2025, 6, 30, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 30, 0, 1, UTC),
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert evaluate(cluster, utc_date, timestamps) == [
        date(2025, 6, 30),
        date(1969, 12, 31),
    ]
    assert evaluate(cluster, utc_hour, timestamps) == hours
    assert evaluate(cluster, utc_text, timestamps) == [
        "2025-06-30 23:59:59",
        "1969-12-31 23:30:00",
    ]


def test_format_run_timestamp_uses_utc():
    utc_plus_two = timezone(timedelta(hours=2))
    assert (
        format_run_timestamp(datetime(2025, 7, 1, 2, tzinfo=utc_plus_two))
        == "20250701_000000"
    )
    assert format_run_timestamp(datetime(2025, 7, 1, 2)) == "20250701_020000"
