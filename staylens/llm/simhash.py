"""Near-duplicate documents by SimHash, with an exact search for close fingerprints.

A fingerprint has 64 bits; bit i is set if more than half of the hashes of a
text's word shingles have it set. Two texts are linked if their fingerprints
differ in at most `radius` bits. All such links count:

- If two fingerprints differ in at most r bits, one of r + 1 bands of bits
  is equal in both. So only fingerprints that share (the leading bits of) a
  band are compared; the number of leading bits follows the table's size.
- They are compared in tiles, by exclusive-or and bit counts in numpy. Tiles
  are ordered by population count, and pairs of tiles whose population counts
  lie more than r apart are skipped.
- A crowded band is split over tasks, each of which compares two parts.

Tasks return each fingerprint's link to one other at most, never all pairs.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.batches import map_texts
from staylens.llm.components import connected_components
from staylens.llm.joins import broadcast_if_small

CELL_ROWS = 2_000
PART_ROWS = 6_000
TILE = 512

# Bits of every byte value, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words.

    Words are runs of characters other than ASCII white space, A-Z lower-cased;
    shingles are hashed with XXH64, seed 42. A text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[size - 1:])], dtype="<u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
    counts = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ BITS
    bits = np.packbits(2 * counts.ravel() > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = 3) -> DataFrame:
    """The columns `keep` of each document and its `fingerprint`. A null text has no words."""

    def start():
        return lambda texts: (None, [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())])

    return map_texts(docs, keep, text, "fingerprint bigint", start)


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the trees of a[i] and b[i]; afterwards every node points at its root."""
    while True:
        roots_a, roots_b = parent[a], parent[b]
        apart = roots_a != roots_b
        if not apart.any():
            return
        np.minimum.at(parent, np.maximum(roots_a, roots_b)[apart], np.minimum(roots_a, roots_b)[apart])
        while (parent != parent[parent]).any():
            parent[:] = parent[parent]


def close_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the position of its group's first member, by exact tiled comparison."""
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order].astype(int)
    parent = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        rows = prints[i:i + TILE]
        most = ones[min(i + TILE, len(prints)) - 1] + radius
        for j in range(i, len(prints), TILE):
            if ones[j] > most:
                break
            a, b = np.nonzero(np.bitwise_count(rows[:, None] ^ prints[None, j:j + TILE]) <= radius)
            _unite(parent, a + i, b + j)
    groups = np.empty(len(prints), dtype=int)
    groups[order] = order[parent]
    return groups


def link_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Edges (a, b) that connect all `fingerprint`s within `radius` bits of each other, directly or in steps."""
    distinct = prints.select("fingerprint").distinct().checkpoint()
    width = 64 // (radius + 1)
    leading = max(0, min(width, round(math.log2(max(1, distinct.count()) / CELL_ROWS))))
    bands = ", ".join(
        f"struct({b} AS band, shiftrightunsigned(fingerprint, {width * (b + 1) - leading}) & {2**leading - 1} AS bits)"
        for b in range(radius + 1)
    )
    cells = distinct.selectExpr("fingerprint", f"inline(array({bands}))")
    # At most (radius + 1) * 2^width rows, and as a rule one for every CELL_ROWS / (radius + 1) fingerprints.
    parts = broadcast_if_small(cells.groupBy("band", "bits").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(PART_ROWS)).cast("int").alias("parts")
    ).checkpoint())
    # Part p of a crowded cell meets every other: it goes to the tasks (p, x) and (x, p).
    placed = cells.join(parts, ["band", "bits"]).selectExpr(
        "fingerprint", "band", "bits", "CAST(pmod(xxhash64(fingerprint), parts) AS INT) AS part",
        "explode(sequence(0, parts - 1)) AS other",
    ).selectExpr("fingerprint", "band", "bits", "least(part, other) AS low", "greatest(part, other) AS high")

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        own = frame["fingerprint"].to_numpy()
        first = own[close_groups(own.view(np.uint64), radius)]
        return pd.DataFrame({"a": own, "b": first})[own != first]

    return placed.groupBy("band", "bits", "low", "high").applyInPandas(link, "a bigint, b bigint")


def near_duplicate_groups(prints: DataFrame, doc_id: str = "doc_id", radius: int = 3) -> DataFrame:
    """`prints` with `component`, its group's smallest fingerprint, and `component_id`.

    `component_id` is the smallest `doc_id` that a chain of links reaches.
    Documents without words share the fingerprint 0 and are linked like any
    others. Repeated rows stay, each with its group; a group whose ids are all
    null has a null `component_id`. `prints` is read several times: pass a
    checkpointed table.
    """
    components = connected_components(link_fingerprints(prints, radius)).withColumnRenamed("node", "fingerprint")
    first = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id"))
    named = first.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(smallest, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", radius: int = 3,
                         shingle: int = 3) -> DataFrame:
    """One document of each group, with the columns of `docs`: that with the smallest id.

    A missing id counts as the largest; rows that share an id are told apart
    by a hash of all their columns, and of rows equal in every column one stays.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64("*").alias("digest"),
                        F.col(text).alias("text"))
    prints = with_fingerprints(keyed, ["id", "digest"], shingle=shingle).checkpoint()
    rows = near_duplicate_groups(prints, "id", radius).groupBy("component", "id", "digest").agg(
        F.count(F.lit(1)).alias("copies")
    ).checkpoint()
    best = rows.groupBy("component").agg(F.min(F.struct(F.isnull("id").alias("no_id"), "id", "digest")).alias("best"))
    judged = rows.join(best, "component").select(
        F.col("id").alias("row_id"), F.col("digest").alias("row_digest"), "copies",
        (F.col("id").eqNullSafe(F.col("best.id")) & (F.col("digest") == F.col("best.digest"))).alias("stays"),
    ).checkpoint()
    same = (F.col("digest") == F.col("row_digest")) & F.col("id").eqNullSafe(F.col("row_id"))
    single = keyed.join(broadcast_if_small(judged.where("NOT stays OR copies > 1")), same, "left_anti")
    repeated = judged.where("stays AND copies > 1")
    if repeated.isEmpty():
        return single.select("row.*")
    merged = keyed.join(broadcast_if_small(repeated), same, "left_semi").dropDuplicates(["id", "digest"])
    return single.unionByName(merged).select("row.*")
