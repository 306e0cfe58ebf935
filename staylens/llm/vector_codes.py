"""Vectors compressed to a few small numbers each, by a codebook for every part.

Components become whole numbers, so that the result is the same on any machine
and in any order of rows. Distances to codebook entries come from matrix
products in float64, which are exact below 2^53: larger numbers are split into
limbs whose products stay below it, and these are put together as int64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 4096
# Whole numbers beyond this could overflow the 64 bits of a squared distance.
LARGEST = 1 << 28


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """float64 arrays that add up to `numbers`, the i-th after multiplying by 2^(i * bits); all but the last from 0 to 2^bits - 1."""
    parts = []
    while np.abs(numbers).max(initial=0) >= 1 << bits:
        parts.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*parts, numbers.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The int64 matrix product `a @ b` of int64 arrays, if it fits into 64 bits."""
    bits = (53 - a.shape[-1].bit_length()) // 2
    total = np.zeros(1, np.int64)
    for i, low in enumerate(limbs(a, bits)):
        for j, other in enumerate(limbs(b, bits)):
            total = total + ((low @ other).astype(np.int64) << (bits * (i + j)))
    return total


def nearest(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per part position and vector: the first nearest codebook entry, and its squared distance.

    `parts` is (positions, vectors, width), `books` (positions, entries, width).
    """
    distances = (parts**2).sum(-1)[..., None] - 2 * exact_products(parts, books.transpose(0, 2, 1)) + (books**2).sum(-1)[:, None]
    chosen = distances.argmin(-1)
    return chosen, np.take_along_axis(distances, chosen[..., None], -1)[..., 0]


def whole_parts(vectors: pa.ListArray, n_parts: int) -> np.ndarray:
    """int64 (positions, vectors, width) of vectors of one length: each component times `SCALE`, rounded down."""
    numbers = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if np.abs(numbers).max(initial=0) > LARGEST:
        raise ValueError(f"components beyond {LARGEST // SCALE} can't be coded exactly")
    return numbers.astype(np.int64).reshape(len(vectors), n_parts, -1).transpose(1, 0, 2)


def usable(vector: str) -> Column:
    """Whether there is a vector, and none of its components is null, infinite or not a number."""
    finite = F.forall(F.col(vector).cast("array<double>"), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def fit_codebooks(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                  n_parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (part positions, entries, width) of whole numbers, fitted to all usable vectors.

    Each starts as that part of the vectors with the smallest ids. In every
    round each part goes to its nearest entry (the first, if several are), and
    each entry to the rounded-down mean of its parts; one without any stays.
    The driver gets one sum for each component of an entry. Vectors must have
    one length, a multiple of `n_parts`; without vectors there are no entries.
    """
    given = vectors.where(usable(vector)).select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    lengths = given.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if lengths[0] != lengths[1] or (lengths[0] or 0) % n_parts:
        raise ValueError(f"vectors must have one length that is a multiple of {n_parts}, not {lengths[0]} to {lengths[1]}")
    first = given.orderBy("id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    books = whole_parts(first, n_parts) if len(first) else np.zeros((n_parts, 0, 1), np.int64)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, n = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            parts = whole_parts(batch.column(0), n_parts)
            members = np.eye(books.shape[1], dtype=np.int64)[nearest(parts, books)[0]]
            totals += exact_products(members.transpose(0, 2, 1), parts)
            n += members.sum(1)
        yield pa.RecordBatch.from_pydict({
            "place": np.arange(totals.size), "total": totals.ravel(), "n": np.repeat(n.ravel(), books.shape[2])})

    for _ in range(rounds if len(first) else 0):
        found = given.select("vector").mapInArrow(sums, "place bigint, total bigint, n bigint").where("n > 0")
        found = found.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        moved = books.copy()
        moved.flat[found["place"].to_numpy()] = found["total"].to_numpy() // found["n"].to_numpy()
        books = moved
    return books


def with_codes(vectors: DataFrame, books: np.ndarray, keep: list[str], vector: str = "embedding") -> DataFrame:
    """The columns `keep` of each usable vector with `code`, a byte for the entry of each part, and its squared `error`."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                chosen, errors = nearest(whole_parts(batch.column(batch.num_columns - 1), len(books)), books)
                codes = pa.array([row.tobytes() for row in chosen.T.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], codes, pa.array(errors.sum(0))], names=[*batch.schema.names[:-1], "code", "error"])

    given = vectors.where(usable(vector)).select(F.struct(*keep).alias("kept"), F.col(vector).alias("vector"))
    named = given.select(*[F.col("kept")[c].alias(f"kept_{i}") for i, c in enumerate(keep)], "vector")
    schema = ", ".join([*(f"{n} {t}" for n, t in named.dtypes[:-1]), "code binary, error bigint"])
    return named.mapInArrow(coded, schema).select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], "code", "error")


def digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
