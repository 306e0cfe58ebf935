"""Table profiling: null shares, sparse columns, statistics and value types.

Every profile is one aggregation over the input (one scan, with map-side
partial aggregation), whatever the number of columns. Results are reshaped
from one wide row to one row per column with `inline`, which runs on the
single aggregated row rather than on the data. Wide aggregations are written
as SQL text, so a profile of hundreds of columns is planned in one call.
Type detection classifies each value once into a shape and keeps, per
column, the set of shapes seen as a bit mask.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.text import quote_name

# Value shapes used by type detection, matched against the whole value.
INTEGER_TEXT = r"\A-?[0-9]+\z"
DOUBLE_TEXT = r"\A-?[0-9]*\.[0-9]+\z"
BOOLEAN_VALUES = ("0", "1")


def _c(name: str) -> Column:
    return F.col(quote_name(name))


def _rows(pairs: Sequence[Column]) -> Column:
    """`inline` over an array of structs: one output row per struct."""
    return F.inline(F.array(*pairs))


def sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def rows_from_wide(wide: DataFrame, fields: Sequence[tuple[str, str]], rows: Sequence[Sequence[str]],
                   keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot a wide (usually one-row) frame into one row per entry of `rows`.

    `fields` names and types the output columns; each row gives one SQL
    expression per field over the wide frame's columns. The whole reshaping
    is a single `inline(array(named_struct(...)))` expression, built as text
    so that a profile of hundreds of columns costs one call to plan.
    """
    structs = ", ".join(
        "named_struct(" + ", ".join(f"{sql_text(name)}, CAST({expr} AS {dtype})" for (name, dtype), expr in zip(fields, row)) + ")"
        for row in rows
    )
    return wide.selectExpr(*[quote_name(k) for k in keep], f"inline(array({structs}))")


def null_share(name: str, rows: Column | None = None) -> Column:
    """Aggregate: 100 x nulls / rows, dividing first; null over no rows."""
    total = rows if rows is not None else F.count(F.lit(1))
    return F.try_divide(F.count_if(_c(name).isNull()), total) * F.lit(100)


def null_percentages(df: DataFrame) -> DataFrame:
    """One wide row: each column's share of nulls, 0 to 100, same names and order.

    NaN and empty text are values, not nulls. An empty input gives one row of
    nulls.
    """
    # Written as SQL text: one planning call however many columns there are.
    return df.selectExpr(
        *[f"try_divide(count_if({quote_name(c)} IS NULL), count(1)) * 100 AS {quote_name(c)}" for c in df.columns]
    )


def null_percentage_rows(df: DataFrame) -> DataFrame:
    """`(column_name, null_pct)`, one row per input column, from one scan."""
    wide = null_percentages(df)
    fields = [("column_name", "string"), ("null_pct", "double")]
    return rows_from_wide(wide, fields, [(sql_text(c), quote_name(c)) for c in df.columns])


def sparse_columns(df: DataFrame, threshold: float = 10.0) -> list[str]:
    """Names of the columns whose null share is strictly above `threshold`.

    Runs one aggregation and brings back its single row (one number per
    column). An empty input has no sparse columns.
    """
    if not df.columns:
        return []
    row = null_percentages(df).first()
    return [c for c, pct in zip(df.columns, row) if pct is not None and pct > threshold]


def select_sparse_columns(df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """All rows of the sparse columns only (zero columns when there are none)."""
    return df.select(*[_c(c) for c in sparse_columns(df, threshold)])


def drop_sparse_columns(df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """All rows with the sparse columns removed; the rest keep their order."""
    dropped = set(sparse_columns(df, threshold))
    return df.select(*[_c(c) for c in df.columns if c not in dropped])


def sparse_column_percentages(df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """`(column_name, null_pct)` of the columns strictly above `threshold`.

    Lazy: no rows when no column qualifies or the input is empty.
    """
    return null_percentage_rows(df).where(F.col("null_pct") > F.lit(float(threshold)))


def null_profile(df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """`(column_name, null_pct, dropped)` for every column; one scan.

    `dropped` is true exactly when the share is strictly above `threshold`;
    an empty input gives null shares and nothing dropped.
    """
    return null_percentage_rows(df).withColumn(
        "dropped", F.coalesce(F.col("null_pct") > F.lit(float(threshold)), F.lit(False))
    )


def null_profile_by_group(df: DataFrame, key: str) -> DataFrame:
    """`(key, column_name, null_pct)` for every other column within each key.

    One grouped aggregation; partial aggregation keeps a dominant key cheap.
    """
    others = [c for c in df.columns if c != key]
    per_group = df.groupBy(_c(key).alias(key)).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.expr(f"count_if({quote_name(c)} IS NULL) AS __n{i}") for i, c in enumerate(others)],
    )
    fields = [("column_name", "string"), ("null_pct", "double")]
    rows = [(sql_text(c), f"try_divide(__n{i}, __rows) * 100") for i, c in enumerate(others)]
    return rows_from_wide(per_group, fields, rows, keep=[key])


def row_count(df: DataFrame) -> DataFrame:
    """One row, `rows`: the number of input rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min and max per column, as numbers.

    One row per described column. The deviation of fewer than two values is
    null; statistics over no values are null with a count of 0.
    """
    names = list(columns) if columns is not None else df.columns
    aggs = []
    for i, c in enumerate(names):
        v = _c(c).cast("double")
        aggs += [
            F.count(_c(c)).alias(f"__c{i}"),
            F.avg(v).alias(f"__m{i}"),
            F.stddev_samp(v).alias(f"__s{i}"),
            F.min(v).alias(f"__lo{i}"),
            F.max(v).alias(f"__hi{i}"),
        ]
    wide = df.agg(*aggs)
    fields = [("column_name", "string"), ("count", "bigint"), ("mean", "double"), ("stddev", "double"),
              ("min", "double"), ("max", "double")]
    return rows_from_wide(
        wide, fields,
        [(sql_text(c), f"__c{i}", f"__m{i}", f"__s{i}", f"__lo{i}", f"__hi{i}") for i, c in enumerate(names)],
    )


def value_text(df: DataFrame, name: str) -> Column:
    """A column's values as text; floating NaN becomes null first."""
    field = df.schema[name]
    col = _c(name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        col = F.when(~F.isnan(col), col)
    return col.cast("string")


def distinct_values(df: DataFrame, column: str, limit: int = 1000) -> DataFrame:
    """Up to `limit` distinct non-null values of a column as text, ascending.

    Sorting before the limit makes the sample the same on every run; text
    sorts by code point. The distinct runs as a shuffle aggregation and the
    limit as a bounded top-k.
    """
    values = df.select(value_text(df, column).alias("value")).where(F.col("value").isNotNull())
    return values.distinct().orderBy("value").limit(limit)


def value_text_sql(df: DataFrame, name: str) -> str:
    """SQL text of `value_text` (NaN nulled before the cast to text)."""
    q = quote_name(name)
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return f"CAST(CASE WHEN isnan({q}) THEN NULL ELSE {q} END AS STRING)"
    return f"CAST({q} AS STRING)"


# Shape bits of one text value: exactly 0 or 1; other integer text; decimal
# text; anything else. A value gets the first shape it matches.
BOOLEAN_BIT, INTEGER_BIT, DOUBLE_BIT, STRING_BIT = 1, 2, 4, 8


def _shape_sql(text: str) -> str:
    booleans = ", ".join(sql_text(v) for v in BOOLEAN_VALUES)
    return (
        f"CASE WHEN {text} IS NULL THEN NULL WHEN {text} IN ({booleans}) THEN {BOOLEAN_BIT} "
        f"WHEN {text} RLIKE {sql_text(INTEGER_TEXT)} THEN {INTEGER_BIT} "
        f"WHEN {text} RLIKE {sql_text(DOUBLE_TEXT)} THEN {DOUBLE_BIT} ELSE {STRING_BIT} END"
    )


def _type_aggs(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Per column, the OR of the shape bits of its values (null: no values).

    One aggregate per column, and each value is tested only until its first
    matching shape, so 0/1 values need no regular expression and integer
    text needs one.
    """
    return [f"bit_or({_shape_sql(value_text_sql(df, c))}) AS __m{i}" for i, c in enumerate(names)]


def _type_label_sql(i: int) -> str:
    """The label from the shapes present: none -> Integer; only 0/1 ->
    Boolean; only integer text (0/1 included) -> Integer; only decimal text ->
    Double; any mix with decimal or other text -> String."""
    m = f"__m{i}"
    return (
        f"CASE WHEN {m} IS NULL THEN 'Integer' WHEN {m} = {BOOLEAN_BIT} THEN 'Boolean' "
        f"WHEN ({m} & {STRING_BIT | DOUBLE_BIT}) = 0 THEN 'Integer' "
        f"WHEN {m} = {DOUBLE_BIT} THEN 'Double' ELSE 'String' END"
    )


TYPE_FIELDS = [("column_name", "string"), ("detected_type", "string")]


def detect_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """`(column_name, detected_type)`: how each column's values look.

    The first rule that holds for every non-null value wins: `Boolean` (at
    least one value, each exactly 0 or 1), `Integer` (optional minus, digits),
    `Double` (optional minus, optional digits, a dot, digits), else `String`.
    An all-null column is `Integer`. Every value is checked, in one scan.
    """
    names = list(columns) if columns is not None else df.columns
    wide = df.selectExpr(*_type_aggs(df, names))
    return rows_from_wide(wide, TYPE_FIELDS, [(sql_text(c), _type_label_sql(i)) for i, c in enumerate(names)])


def detect_types_by_group(
    df: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """`(key, column_name, detected_type)`, judging each group's rows alone."""
    names = list(columns) if columns is not None else [c for c in df.columns if c != key]
    per_group = df.groupBy(_c(key).alias(key)).agg(*[F.expr(a) for a in _type_aggs(df, names)])
    rows = [(sql_text(c), _type_label_sql(i)) for i, c in enumerate(names)]
    return rows_from_wide(per_group, TYPE_FIELDS, rows, keep=[key])


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`(column_name, value, rows, share)` for every value of the given columns.

    Values are compared as stored text; null is a value of its own. Rows are
    unpivoted and counted in one grouped aggregation. Every row has a value in
    every column, so each share's denominator is the table's row count, a
    scalar subquery that reads no column data.
    """
    long = df.select(
        _rows(
            [
                F.struct(F.lit(c).alias("column_name"), _c(c).cast("string").alias("value"))
                for c in columns
            ]
        )
    )
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    all_rows = df.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("rows") / all_rows)
