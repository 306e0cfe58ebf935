"""Property tests: random inputs against plain-Python statements of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staylens.functions.parsing import parse_int32
from staylens.operators import profiling, segments, validation

# Made-up field texts for the test: digits, signs, padding, control and
# non-ASCII characters (full-width and Arabic-Indic digits, no-break space).
ALPHABET = "0123456789+-. \t\n\r\x00\x1f\x7f\xa0eExX_,$NAUL٣４"
texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12), st.integers(-(2**40), 2**40).map(str))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def expected_int(text):
    """The parsing rule in plain Python: strip U+0000..U+0020 at both ends,
    then an optional sign and ASCII digits within 32 bits."""
    if text is None:
        return None
    core = text.strip("".join(chr(c) for c in range(0x21)))
    if not re.fullmatch(r"[+-]?[0-9]+", core, flags=re.ASCII):
        return None
    value = int(core)
    return value if -(2**31) <= value < 2**31 else None


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_int32("v")).collect()]
    assert got == [expected_int(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(texts, texts, texts, texts), min_size=1, max_size=30))
def test_valid_and_rejected_partition_the_input(spark, rows):
    df = spark.createDataFrame(
        rows, "is_canceled string, lead_time string, stays_in_weekend_nights string, stays_in_week_nights string"
    ).repartition(3)
    valid = validation.valid_bookings(df).count()
    rejected = validation.invalid_booking_messages(df).count()
    assert valid + rejected == len(rows)
    assert valid == sum(all(expected_int(v) is not None for v in r) for r in rows)
    counts = validation.validation_counts(df).first()
    assert (counts.valid_rows, counts.rejected_rows) == (valid, rejected)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-50, 800)), st.one_of(st.none(), st.integers(0, 1))),
                max_size=60))
def test_bucket_counts_sum_to_input(spark, rows):
    df = spark.createDataFrame(rows, "lead_time int, is_canceled int")
    report = segments.cancel_rate_by_bucket(df).collect()
    assert sum(r.bookings for r in report) == len(rows)
    again = segments.cancel_rate_by_bucket(df.repartition(5)).collect()
    assert sorted(report) == sorted(again)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)), st.one_of(st.none(), st.text(max_size=3))),
                max_size=30), st.floats(0, 100))
def test_sparse_and_kept_columns_partition_the_schema(spark, rows, threshold):
    df = spark.createDataFrame(rows, "a long, b string")
    sparse = profiling.select_sparse_columns(df, threshold).columns
    kept = profiling.drop_sparse_columns(df, threshold).columns
    assert sorted(sparse + kept) == ["a", "b"] and not set(sparse) & set(kept)


def expected_label(values):
    """The type rules in plain Python, over the non-null values."""
    present = [v for v in values if v is not None]
    if all(v in ("0", "1") for v in present) and present:
        return "Boolean"
    if all(re.fullmatch(r"-?[0-9]+", v, flags=re.ASCII) for v in present):
        return "Integer"
    if all(re.fullmatch(r"-?[0-9]*\.[0-9]+", v, flags=re.ASCII) for v in present):
        return "Double"
    return "String"


# Made-up column values for the test, drawn from number-like shapes.
shapes = st.one_of(
    st.none(), st.sampled_from(["0", "1", "-1", "12", ".5", "-0.25", "3.", "1e3", "x", " 7", "7\n", "+1"]),
    st.integers(-999, 999).map(str), st.floats(-99, 99, allow_nan=False).map(lambda f: f"{f:.2f}"),
)


@SETTINGS
@given(st.lists(st.lists(shapes, min_size=0, max_size=6), min_size=1, max_size=6))
def test_type_labels_match_rules(spark, columns):
    width = len(columns)
    height = max((len(c) for c in columns), default=0)
    rows = [tuple(c[r] if r < len(c) else None for c in columns) for r in range(height)]
    schema = ", ".join(f"c{i} string" for i in range(width))
    df = spark.createDataFrame(rows, schema)
    got = {r.column_name: r.detected_type for r in profiling.detect_types(df).collect()}
    assert got == {f"c{i}": expected_label(col) for i, col in enumerate(columns)}
