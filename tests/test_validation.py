"""Field parsing, error accumulation and the valid/rejected split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.functions.parsing import int_field_error, parse_int32, parse_booking_number
from staylens.operators import validation

# Field texts below are made up for the test, including the malformed ones.
VALID_TEXT = [
    (" 42 ", 42), ("\t42\n", 42), ("+7", 7), ("-0", 0), ("007", 7),
    ("2147483647", 2147483647), ("-2147483648", -2147483648), ("42", 42),
]
INVALID_TEXT = [
    "", "  ", "+", "1.0", "1e3", "0x1F", "1_000", "4 2", "2147483648", "\xa042", "42\x7f",
    "abc", "NA", "٤٢", "４２", "8 8", "$99", "yes",
]


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_valid_integer_text(spark):
    df = _one_col(spark, [t for t, _ in VALID_TEXT])
    got = [r[0] for r in df.select(parse_int32("v")).collect()]
    assert got == [v for _, v in VALID_TEXT]
    assert all(r[0] is None for r in df.select(int_field_error("v", "f")).collect())


def test_invalid_integer_text_quotes_raw_value(spark):
    df = _one_col(spark, INVALID_TEXT)
    rows = df.select("v", parse_int32("v").alias("p"), int_field_error("v", "lead_time").alias("e")).collect()
    for r in rows:
        assert r.p is None, r.v
        assert r.e == f"lead_time: invalid int '{r.v}'"


def test_null_field_message(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(int_field_error("v", "is_canceled")).first()[0] == "is_canceled: null"


def test_parse_value_and_error(spark):
    df = _one_col(spark, ["42", "abc"])
    out = validation.validate_int_column(df, "v", "lead_time").collect()
    assert out[0].value == 42 and out[0].error is None
    assert out[1].value is None and "invalid int" in out[1].error


def test_accumulate_errors_combinator(spark):
    df = spark.createDataFrame([(1, 2, None, None), (1, None, None, "err"), (None, None, "e1", "e2")],
                               "a int, b int, ea string, eb string")
    value, errors = validation.accumulate_errors(
        [F.col("a"), F.col("b")], [F.col("ea"), F.col("eb")], lambda a, b: a + b
    )
    rows = df.select(value.alias("v"), errors.alias("e")).collect()
    assert (rows[0].v, rows[0].e) == (3, None)
    assert (rows[1].v, rows[1].e) == (None, "err")
    assert (rows[2].v, rows[2].e) == (None, "e1; e2")


RAW = "is_canceled string, lead_time string, stays_in_weekend_nights string, stays_in_week_nights string"


def test_validate_booking_rows(spark):
    df = spark.createDataFrame(
        [("0", "10", "2", "3"), ("x", "y", "z", "w"), ("7", "-3", "0", "-1"),
         ("yes", None, "", "2147483648"), ("1", "5", "2147483647", "1")],
        RAW,
    )
    rows = validation.validate_bookings(df).collect()
    assert (rows[0].is_canceled, rows[0].lead_time, rows[0].total_nights, rows[0].errors) == (0, 10, 5, None)
    assert rows[1].errors.count(";") == 3
    assert (rows[2].is_canceled, rows[2].lead_time, rows[2].total_nights) == (7, -3, -1)
    assert rows[3].errors == (
        "is_canceled: invalid int 'yes'; lead_time: null; stays_in_weekend_nights: invalid int ''; "
        "stays_in_week_nights: invalid int '2147483648'"
    )
    assert rows[4].total_nights == 2147483648


def test_split_partitions_rows(spark):
    df = spark.createDataFrame(
        [("0", "10", "2", "3"), ("0", "10", "2", "3"), ("x", "1", "1", "1"), (None, None, None, None)], RAW
    )
    valid = validation.valid_bookings(df)
    invalid = validation.invalid_booking_messages(df)
    assert valid.count() == 2  # repeats stay
    assert valid.columns == ["is_canceled", "lead_time", "total_nights"]
    assert sorted(r.value for r in invalid.collect()) == [
        "is_canceled: invalid int 'x'",
        "is_canceled: null; lead_time: null; stays_in_weekend_nights: null; stays_in_week_nights: null",
    ]
    counts = validation.validation_counts(df).first()
    assert (counts.total_rows, counts.valid_rows, counts.rejected_rows, counts.multi_error_rows) == (4, 2, 2, 1)


def test_validation_has_no_python_evaluation(spark):
    df = spark.createDataFrame([("0", "10", "2", "3")], RAW)
    plan = validation.validate_bookings(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("text,expected", [(" 123 ", 123), ("0042", 42), ("-5", None), ("12a", None), (None, None),
                                           ("99999999999999999999", None)])
def test_booking_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_booking_number("v")).first()[0] == expected
