"""Uniform shuffle of a table into shards whose row counts differ by one at most.

Three steps, after the parallel random permutations of Sanders and others:
draw how many rows each partition sends to each shard (the communication
matrix, one multivariate hypergeometric draw per partition, whose row and
column sums are exact), permute each partition and cut it at those counts,
and after the exchange permute each shard.

A permutation is the swap-or-not shuffle of Hoang, Morris and Rogaway: a
keyed bijection on 0..n-1 that each row evaluates alone, so neither
permutation sorts or gathers anything.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.joins import broadcast_if_small
from staylens.sources.tables import work_dir

ROUNDS = 48


def draw_hypergeometric(good: int, bad: int, draws: int, rng: random.Random) -> int:
    """How many of `draws` rows taken without replacement are among the `good` ones.

    Inversion from the mode outwards: about as many steps as the deviation is wide.
    """
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    peak = math.exp(log_choose(good, mode) + log_choose(bad, draws - mode) - log_choose(good + bad, draws))
    left = rng.random() - peak
    below = above = mode
    p_below = p_above = peak
    while left > 0 and (below > low or above < high):
        if above < high:
            p_above *= (good - above) * (draws - above) / ((above + 1) * (bad - draws + above + 1))
            above += 1
            left -= p_above
            if left <= 0:
                return above
        if below > low:
            p_below *= below * (bad - draws + below) / ((good - below + 1) * (draws - below + 1))
            below -= 1
            left -= p_below
            if left <= 0:
                return below
    return mode


def communication_matrix(partition_rows: list[int], n_shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard."""
    rng = random.Random(seed)
    total = sum(partition_rows)
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    matrix = []
    for rows in partition_rows:
        sent, left, others = [], rows, sum(room)
        for free in room:
            others -= free
            sent.append(draw_hypergeometric(free, others, left, rng))
            left -= sent[-1]
        room = [free - n for free, n in zip(room, sent)]
        matrix.append(sent)
    return matrix


def permuted(place: str, size: str, key: str, seed: int) -> str:
    """SQL: where a random permutation of 0..size-1 takes `place`; one permutation per `key`."""
    partner = f"pmod(pmod(xxhash64({seed}, {key}, r), {size}) - v, {size})"
    return (
        f"aggregate(sequence(1, {ROUNDS}), {place}, (v, r) ->"
        f" CASE WHEN xxhash64({seed} + 1, {key}, r, greatest(v, {partner})) & 1 = 1 THEN {partner} ELSE v END)"
    )


def shuffle_into_shards(rows: DataFrame, n_shards: int = 16, seed: int = 20, rows_per_task: int = 100_000) -> DataFrame:
    """`rows` with `shard` (0 to n_shards - 1) and `slot`, its place there from 0 without gaps.

    Every order of the rows is equally likely, whatever they hold: copies of
    a row are spread like any others. An input column called `shard` or
    `slot` is replaced. The rows are written once to the shared checkpoint
    folder, so that a lost executor cannot change the partitions that the
    counts were drawn for. The driver holds `n_shards` counts per partition.
    An empty table has no shards.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "shuffle")
    number = F.monotonically_increasing_id()
    rows.select(F.struct(*rows.columns).alias("row"), number.alias("number")).write.parquet(folder)
    numbered = spark.read.parquet(folder).selectExpr(
        "row", "shiftright(number, 33) AS part", f"number & {2**33 - 1} AS place"
    )
    parts = sorted((r.part, r["count"]) for r in numbered.groupBy("part").count().collect())
    filled = [0] * n_shards
    lines = []
    for (part, n), sent in zip(parts, communication_matrix([n for _, n in parts], n_shards, seed)):
        starts = [sum(sent[:s]) for s in range(n_shards)]
        lines.append((part, n, starts, list(filled)))
        filled = [a + b for a, b in zip(filled, sent)]
    matrix = spark.createDataFrame(lines, "part bigint, part_rows bigint, starts array<bigint>, filled array<bigint>")
    sizes = "array(" + ", ".join(f"{n}L" for n in filled) + ")"
    sent = (
        numbered.join(broadcast_if_small(matrix), "part")
        .select("row", "part", "starts", "filled", F.expr(permuted("place", "part_rows", "part", seed)).alias("place"))
        # The last shard that starts at or before the row's place; empty ones share their start with the next.
        .select("row", "starts", "filled", "place", F.expr("size(filter(starts, s -> s <= place)) - 1").alias("shard"))
        .select("row", "shard", F.expr("filled[shard] + place - starts[shard]").alias("arrival"),
                F.expr(f"{sizes}[shard]").alias("shard_rows"))
        .select("row", "shard", F.expr(permuted("arrival", "shard_rows", "shard", seed + 2)).alias("slot"))
    )
    exchanged = sent.repartition("shard", F.expr(f"slot div {rows_per_task}")).sortWithinPartitions("shard", "slot")
    own = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    return exchanged.select(*own, "shard", "slot")
