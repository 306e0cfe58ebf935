"""Packing of token sequences: as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full pieces and one shorter
piece in front. What remains is bin packing over whole lengths, planned after
de la Vega and Lueker from the number of pieces of each length alone:

1. Large lengths are sorted and cut into groups of equal cardinality, and each
   is rounded up to its group's longest, which leaves few sizes.
2. Configurations of these sizes that fill a sequence best are chosen, each
   used as often as its groups last.
3. Actual pieces take their groups' places, which frees what rounding lost.
4. Small pieces go, longest first, where they fit best.

The plan has a few thousand entries whatever the corpus holds; Spark numbers
the pieces of each length and joins them with it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.batches import map_texts
from staylens.llm.tokens import encode_with_special, load_tokenizer

CAPACITY = 1024


def token_pieces(docs: DataFrame, ranks_file: str, keep: list[str], text: str = "text",
                 capacity: int = CAPACITY, end_id: int = 2, special: dict[str, int] | None = None) -> DataFrame:
    """The columns `keep` of each document with `piece`, `start`, `length` and `ids` of its pieces.

    A document is its token ids and `end_id`, so a null or empty text is one
    piece of one token. `ids` holds little-endian unsigned 32-bit numbers.
    Strings in `special` stand for the ids given there; without it they are
    ordinary text.
    """

    def start():
        tokenizer = load_tokenizer(ranks_file)

        def cut(texts: list[str | None]) -> tuple[list[int], list[pa.Array]]:
            rows = []
            for row, text in enumerate(texts):
                ids = np.array([*encode_with_special(tokenizer, text, special or {}), end_id], dtype="<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(row, piece, a, b - a, ids[a:b].tobytes()) for piece, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            row, piece, begun, length, ids = zip(*rows) if rows else [[]] * 5
            return list(row), [pa.array(piece, pa.int32()), pa.array(begun, pa.int64()),
                               pa.array(length, pa.int64()), pa.array(ids, pa.binary())]

        return cut

    return map_texts(docs, keep, text, "piece int, start bigint, length bigint, ids binary", start)


@dataclass
class Run:
    """`bins` sequences alike: slot (length, first, offset) of the i-th holds piece number first + i of that length."""

    bins: int
    slots: list[tuple[int, int, int]]

    @property
    def used(self) -> int:
        length, _, offset = self.slots[-1]
        return offset + length

    def split(self, at: int) -> tuple[Run, Run]:
        return Run(at, self.slots), Run(self.bins - at, [(n, first + at, offset) for n, first, offset in self.slots])


def _fullest(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """Of the first size left and any others, the multiset that fills a sequence best: how many of each group."""
    first = next(g for g, n in enumerate(left) if n)
    reached = np.zeros(capacity + 1, dtype=bool)
    reached[sizes[first]] = True
    group = np.full(capacity + 1, -1)
    for g in range(first, len(sizes)):
        size, before = sizes[g], reached.copy()
        for copies in range(1, min(left[g] - (g == first), capacity // size) + 1):
            new = np.zeros_like(reached)
            new[size * copies:] = before[: capacity + 1 - size * copies]
            new &= ~reached
            group[new] = g * (capacity + 1) + copies
            reached |= new
        if reached[capacity]:
            break
    at, chosen = int(np.flatnonzero(reached)[-1]), {first: 1}
    while group[at] >= 0:
        g, copies = divmod(int(group[at]), capacity + 1)
        chosen[g] = chosen.get(g, 0) + copies
        at -= sizes[g] * copies
    return chosen


def _pack_large(counts: dict[int, int], capacity: int, groups: int) -> list[Run]:
    """Steps 1 to 3 for pieces of the lengths in `counts`."""
    per_group = -(-sum(counts.values()) // groups)
    members: list[list[list[int]]] = []  # by group: [length, number of its first piece, pieces]
    room = 0
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            if not room:
                members.append([])
                room = per_group
            taken = min(left, room)
            members[-1].append([length, first, taken])
            first, left, room = first + taken, left - taken, room - taken
    sizes = [group[0][0] for group in members]
    left = [sum(n for _, _, n in group) for group in members]
    runs = []
    while any(left):
        chosen = _fullest(sizes, left, capacity)
        times = min(left[g] // copies for g, copies in chosen.items())
        places = [g for g, copies in chosen.items() for _ in range(copies)]
        for g in places:
            left[g] -= times
        # Each place takes the next pieces of its group; a run ends where one's length changes.
        taken = []
        for g in places:
            need, parts = times, []
            while need:
                length, first, n = members[g][0]
                used = min(need, n)
                parts.append((times - need, length, first))
                members[g][0] = [length, first + used, n - used]
                if used == n:
                    members[g].pop(0)
                need -= used
            taken.append(parts)
        starts = sorted({start for parts in taken for start, _, _ in parts})
        for start, end in zip(starts, [*starts[1:], times]):
            slots, offset = [], 0
            for parts in taken:
                begun, length, first = max(part for part in parts if part[0] <= start)
                slots.append((length, first + start - begun, offset))
                offset += length
            runs.append(Run(end - start, slots))
    return runs


def _fit_small(runs: list[Run], counts: dict[int, int], capacity: int) -> list[Run]:
    """Step 4: best fit, longest first, of the lengths in `counts`."""
    by_room: dict[int, list[Run]] = {}
    rooms: list[int] = []

    def put(run: Run) -> None:
        room = capacity - run.used
        if not by_room.get(room):
            by_room[room] = []
            insort(rooms, room)
        by_room[room].append(run)

    for run in runs:
        put(run)
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                # Nothing has room: new sequences, filled with this length as far as it goes.
                each = min(capacity // length, left)
                bins = left // each
                put(Run(bins, [(length, first + slot * bins, slot * length) for slot in range(each)]))
                first, left = first + bins * each, left - bins * each
                continue
            run = by_room[rooms[at]].pop()
            if not by_room[rooms[at]]:
                rooms.pop(at)
            if run.bins > left:
                run, rest = run.split(left)
                put(rest)
            put(Run(run.bins, [*run.slots, (length, first, run.used)]))
            first, left = first + run.bins, left - run.bins
    return [run for room in rooms for run in by_room[room]]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = 1000, small: int = CAPACITY // 4) -> list[Run]:
    """Sequences for `counts[length]` pieces of each length from 1 to `capacity`."""
    large = {length: n for length, n in counts.items() if length > small}
    return _fit_small(
        _pack_large(large, capacity, groups), {length: n for length, n in counts.items() if length <= small}, capacity
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`, the place of each in its sequence.

    `pieces` has a `length` from 1 to `capacity`; its other columns stay, but
    for any called `sequence_id` or `offset`. Pieces of equal length are
    interchangeable, so it does not matter how ties are broken. The rows are
    checkpointed with a number each: leave out columns of token ids that are
    not needed behind.
    """
    spark = pieces.sparkSession
    own = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    numbered = pieces.select(
        F.struct(*own).alias("row"), F.col("length").cast("bigint").alias("size"), F.monotonically_increasing_id().alias("number")
    ).checkpoint().withColumn("part", F.shiftright("number", 33))
    # The pieces of a length are counted by the task that made them, so that a common length is no single group.
    by_part = numbered.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n"))
    before = by_part.select("size", "part", F.coalesce(
        F.sum("n").over(Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).alias("before"))
    ranked = numbered.withColumn(
        "place", F.row_number().over(Window.partitionBy("size", "part").orderBy("number")) - 1
    ).join(before, ["size", "part"]).select("row", "size", (F.col("before") + F.col("place")).alias("rank"))
    counts = {r["size"]: r.n for r in by_part.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    entries, sequence = [], 0
    for run in plan_sequences(counts, capacity):
        entries += [(length, first, first + run.bins, sequence, offset) for length, first, offset in run.slots]
        sequence += run.bins
    plan = spark.createDataFrame(entries, "size bigint, first bigint, upto bigint, sequence bigint, offset bigint")
    return ranked.join(F.broadcast(plan), "size").where("rank >= first AND rank < upto").select(
        *[F.col("row")[c].alias(c) for c in own], (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"
    )
