"""Python functions of a text, run in Arrow batches beside any other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_texts(docs: DataFrame, keep: list[str], text: str, made: str,
              start: Callable[[], Callable[[list[str | None]], tuple[list[int] | None, list[pa.Array]]]]) -> DataFrame:
    """The columns `keep`, untouched, with the columns `made` (a schema string) computed from `text`.

    `start` runs once per task and returns a function of a batch's texts. That
    returns the made columns and, if a text may give any number of rows, the
    position of the text that each row belongs to (None for one row each).
    Names in `made` may clash with others in `docs`, but not with `keep`.
    """

    def batches(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_texts = start()
        # Texts are taken some at a time, as each may be long.
        for batch in (whole.slice(at, 1000) for whole in given for at in range(0, max(len(whole), 1), 1000)):
            rows, columns = of_texts(batch.column(batch.num_columns - 1).to_pylist())
            kept = batch.columns[:-1]
            if rows is not None:
                kept = [column.take(pa.array(rows, pa.int64())) for column in kept]
            yield pa.RecordBatch.from_arrays([*kept, *columns], names=[*batch.schema.names[:-1], *names])

    names = [part.split()[0] for part in made.split(",")]
    given = docs.select(F.struct(*keep).alias("kept"), F.col(text).cast("string").alias("text"))
    named = given.select(*[F.col("kept")[c].alias(f"kept_{i}") for i, c in enumerate(keep)], "text")
    schema = ", ".join([*(f"{n} {t}" for n, t in named.dtypes[:-1]), made])
    return named.mapInArrow(batches, schema).select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], *names)
