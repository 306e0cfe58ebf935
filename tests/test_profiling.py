"""Null shares, sparse columns, statistics, distinct values and type labels."""

from __future__ import annotations

import math

import pytest

from staylens.operators import profiling


def test_two_nulls_in_three_rows(spark):
    df = spark.createDataFrame([(None, "value1"), ("value2", None), (None, None)], "col1 string, col2 string")
    row = profiling.null_percentages(df).first()
    assert row.col1 == 66.66666666666666 and row.col2 == 66.66666666666666


def test_sparse_columns_at_50(spark):
    df = spark.createDataFrame([(None, "value1"), ("value2", None), (None, None)], "col1 string, col2 string")
    assert profiling.select_sparse_columns(df, 50.0).columns == ["col1", "col2"]
    assert profiling.select_sparse_columns(df, 50.0).count() == 3


def test_threshold_is_strict(spark):
    rows = [(None if i < 10 else 1, None if i < 11 else 1) for i in range(100)]
    df = spark.createDataFrame(rows, "ten int, eleven int")
    assert profiling.sparse_columns(df, 10.0) == ["eleven"]
    assert profiling.drop_sparse_columns(df, 10.0).columns == ["ten"]
    profile = {r.column_name: r for r in profiling.null_profile(df, 10.0).collect()}
    assert profile["ten"].null_pct == 10.0 and not profile["ten"].dropped
    assert profile["eleven"].dropped


def test_float_error_shows_through(spark):
    df = spark.createDataFrame([(None if i < 7 else 1,) for i in range(100)], "v int")
    assert profiling.null_percentages(df).first().v == 7.000000000000001
    assert profiling.sparse_columns(df, 7.0) == ["v"]


def test_empty_table(spark):
    df = spark.createDataFrame([], "a int, b string")
    assert list(profiling.null_percentages(df).first()) == [None, None]
    assert profiling.sparse_columns(df) == []
    assert profiling.sparse_column_percentages(df).count() == 0
    assert [r.dropped for r in profiling.null_profile(df).collect()] == [False, False]


def test_no_nulls_gives_zero_columns(spark):
    df = spark.createDataFrame([(1, "a")], "a int, b string")
    assert profiling.select_sparse_columns(df).columns == []
    assert profiling.sparse_column_percentages(df).count() == 0


def test_nan_and_empty_text_are_not_null(spark):
    df = spark.createDataFrame([(float("nan"), "")], "d double, s string")
    row = profiling.null_percentages(df).first()
    assert row.d == 0.0 and row.s == 0.0


def test_dotted_column_names(spark):
    df = spark.createDataFrame([(None,), (1,)], "`a.b` int")
    assert profiling.null_percentages(df).first()[0] == 50.0
    assert [r.detected_type for r in profiling.detect_types(df).collect()] == ["Boolean"]


def _label(spark, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return profiling.detect_types(df).first().detected_type


@pytest.mark.parametrize(
    "values,label",
    [
        (["0", "1", "0"], "Boolean"),
        (["123", "456", "-1", "0"], "Integer"),
        (["1.23", "4.56", "-1.1", "42.42", "0.0"], "Double"),
        ([None, None], "Integer"),
        (["0"], "Boolean"),
        ([".5", "-.5"], "Double"),
        (["1", "2.5"], "String"),
        (["true"], "String"),
        (["+1"], "String"),
        (["1."], "String"),
        (["12\n"], "String"),
        (["NA", "1"], "String"),
    ],
)
def test_type_rules(spark, values, label):
    assert _label(spark, values) == label


def test_every_value_counts(spark):
    values = [str(i) for i in range(2000)] + ["word"]
    assert _label(spark, values) == "String"


def test_double_columns_judged_by_text(spark):
    assert _label(spark, [1.5, float("nan")], "v double") == "Double"
    assert _label(spark, [1e7], "v double") == "String"
    assert _label(spark, [0.0001], "v double") == "String"


def test_two_column_type_tables(spark):
    cases = {
        "Boolean": [("0", "1"), ("1", "0"), ("0", "1")],
        "Integer": [("123", "456"), ("789", "0"), ("-1", "42")],
        "Double": [("1.23", "4.56"), ("7.89", "0.0"), ("-1.1", "42.42")],
    }
    for label, rows in cases.items():
        df = spark.createDataFrame(rows, "col1 string, col2 string")
        assert {r.detected_type for r in profiling.detect_types(df).collect()} == {label}


def test_describe_columns(spark):
    df = spark.createDataFrame([(1,), (None,)], "v int")
    row = profiling.describe_columns(df).first()
    assert (row["count"], row.mean, row.stddev, row.min, row.max) == (1, 1.0, None, 1.0, 1.0)
    empty = profiling.describe_columns(spark.createDataFrame([], "v int")).first()
    assert empty["count"] == 0 and empty.mean is None


def test_distinct_values_sorted_and_capped(spark):
    df = spark.createDataFrame([(str(i),) for i in range(1500)] + [(None,), (" 5 ",), ("5",)], "v string")
    out = [r.value for r in profiling.distinct_values(df, "v", 1000).collect()]
    assert len(out) == 1000 and out == sorted(out)
    assert out[0] == " 5 "


def test_value_counts_shares_sum_to_one(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("b", "x"), (None, "y")], "c1 string, c2 string")
    out = profiling.value_counts(df, ["c1", "c2"]).collect()
    for col in ("c1", "c2"):
        assert math.isclose(sum(r.share for r in out if r.column_name == col), 1.0)
    assert any(r.value is None for r in out if r.column_name == "c1")
