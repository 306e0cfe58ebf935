"""Periodic runs: stretches of a text that say the same words three times over or more.

A grammar of the text shows where to look. Re-Pair replaces the commonest pair
of neighbours by a new symbol until no pair comes twice. Any run then lies
across the boundary between the halves of some symbol, or between two symbols
of what remains. So each symbol's boundary is searched once, in one place where
the symbol stands, and what is found there holds wherever it stands. A run cut
short by the end of a symbol is part of a longer one that a larger symbol gives.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.batches import map_texts

Run = tuple[int, int, int]  # start, end, period


def re_pair(symbols: list[int], first: int) -> tuple[list[int], list[tuple[int, int]]]:
    """What remains of `symbols`, and the rules: the pair that each new symbol, from `first` on, stands for.

    Among pairs equally common the oldest goes first, which keeps the grammar flat.
    """
    symbols = [*symbols]
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for at, pair in enumerate(zip(symbols, symbols[1:])):
        places[pair].append(at)
    queue = [(-len(found), number, pair) for number, (pair, found) in enumerate(places.items()) if len(found) > 1]
    heapq.heapify(queue)
    rules: list[tuple[int, int]] = []
    number = end
    while queue:
        count, _, pair = heapq.heappop(queue)
        # Places go out of date as neighbours are replaced; of overlapping ones the first counts.
        found, last = [], -1
        for at in places[pair]:
            if symbols[at] == pair[0] and after[at] < end and symbols[after[at]] == pair[1] and at != last:
                found.append(at)
                last = after[at]
        places[pair] = found
        if len(found) < 2:
            continue
        if len(found) < -count:
            number += 1
            heapq.heappush(queue, (-len(found), number, pair))
            continue
        new = first + len(rules)
        rules.append(pair)
        touched: dict[tuple[int, int], None] = {}
        for at in found:
            second = after[at]
            symbols[at], symbols[second] = new, -1
            onward = after[at] = after[second]
            if onward < end:
                before[onward] = at
                touched[new, symbols[onward]] = None
                places[new, symbols[onward]].append(at)
            if before[at] >= 0:
                touched[symbols[before[at]], new] = None
                places[symbols[before[at]], new].append(before[at])
        for pair in touched:
            places[pair] = sorted(set(places[pair]))
            if len(places[pair]) > 1:
                number += 1
                heapq.heappush(queue, (-len(places[pair]), number, pair))
    return [s for s in symbols if s >= 0], rules


class Repeats:
    """Finds the runs across given boundaries of a sequence of word ids."""

    def __init__(self, ids: np.ndarray, least: int) -> None:
        self.ids, self.least, self.span = ids, least, least // 6
        names = ids.astype(np.int64)
        for k in range(1, self.span):
            names = np.unique(names[:-1] * (ids.max() + 1) + ids[k:], return_inverse=True)[1]
        self.names = names
        self.order = np.argsort(names, kind="stable")
        self.rank = np.empty_like(self.order)
        self.rank[self.order] = np.arange(len(names))
        in_order = names[self.order]
        self.group_start = np.searchsorted(in_order, in_order, "left")
        self.group_end = np.searchsorted(in_order, in_order, "right")

    def _distances(self, at: int, low: int, high: int) -> np.ndarray:
        """How far off, between `low` and `high`, the words from `at` on come again."""
        if not 0 <= at < len(self.rank):
            return np.zeros(0, np.int64)
        rank = self.rank[at]
        same = self.order[self.group_start[rank]:self.group_end[rank]]
        return same[np.searchsorted(same, low):np.searchsorted(same, high, "right")] - at

    def _stretch(self, at: int, period: int, low: int, high: int) -> tuple[int, int]:
        """The longest stretch around `at`, within `low` and `high`, whose words come again after `period`."""
        ids, step = self.ids, 32
        end, start = at, at
        while end < high - period:
            there = min(end + step, high - period)
            differ = np.flatnonzero(ids[end:there] != ids[end + period:there + period])
            if len(differ):
                end += int(differ[0])
                break
            end, step = there, 2 * step
        step = 32
        while start > low:
            there = max(start - step, low)
            differ = np.flatnonzero(ids[there:start] != ids[there + period:start + period])
            if len(differ):
                start = there + int(differ[-1]) + 1
                break
            start, step = there, 2 * step
        return start, end + period

    def across(self, boundary: int, low: int, high: int) -> list[Run]:
        """Runs within `low` and `high` that hold words on both sides of `boundary`, and perhaps some on one side.

        Half of a run, and so a period and a half, lies on one side. There the
        `span` words next to the boundary come again after one period.
        """
        most = (high - low) // 3
        right = self._distances(boundary, boundary + 1, boundary + most)
        left = -self._distances(boundary - self.span, boundary - self.span - most, boundary - self.span - 1)
        periods = np.concatenate((right, left))
        on_right = np.arange(len(periods)) < len(right)
        # What must lie within the run if that side has half of it.
        size = periods + np.maximum(periods // 2, self.span)
        start = np.where(on_right, boundary, boundary - size)
        end = start + size
        fits = np.flatnonzero((start >= low) & (end <= high))
        for last in (end - self.span, (start + end + periods - self.span) // 2):
            fits = fits[self.names[last[fits]] == self.names[last[fits] - periods[fits]]]
        fits = fits[np.argsort(periods[fits], kind="stable")]
        runs: list[Run] = []
        while len(fits):
            at, fits = fits[0], fits[1:]
            period = int(periods[at])
            found = self._stretch(int(end[at]) - 1 - period, period, low, high)
            if found[0] <= start[at] and found[1] >= end[at] and found[1] - found[0] >= max(self.least, 3 * period):
                runs.append((*found, period))
                # There, a multiple of the period tells of the same run.
                fits = fits[(periods[fits] % period > 0) | (start[fits] < found[0]) | (end[fits] > found[1])]
        return runs


def runs_of(ids: np.ndarray, least: int = 24) -> list[Run]:
    """All runs of `least` words or more and three periods or more, by start and then period."""
    if len(ids) < least:
        return []
    remains, rules = re_pair(ids.tolist(), int(ids.max()) + 1)
    first = int(ids.max()) + 1
    sizes = [1] * first
    for a, b in rules:
        sizes.append(sizes[a] + sizes[b])
    starts = np.cumsum([0, *(sizes[s] for s in remains)])
    repeats = Repeats(ids, least)
    found: set[Run] = set()
    for boundary in starts[1:-1].tolist():
        found.update(repeats.across(boundary, 0, len(ids)))
    # Where each symbol stands: larger ones hand places on to those that they are made of.
    places: dict[int, list[np.ndarray]] = defaultdict(list)
    for symbol, start in zip(remains, starts.tolist()):
        if sizes[symbol] >= least:
            places[symbol].append(np.array([start]))
    for number in range(len(rules) - 1, -1, -1):
        symbol, (a, b) = first + number, rules[number]
        if symbol not in places:
            continue
        at = np.concatenate(places.pop(symbol))
        if sizes[a] >= least:
            places[a].append(at)
        if sizes[b] >= least:
            places[b].append(at + sizes[a])
        here = int(at[0])
        for start, end, period in repeats.across(here + sizes[a], here, here + sizes[symbol]):
            found.update((start - here + p, end - here + p, period) for p in at.tolist())
    return longest(found)


def longest(runs: set[Run]) -> list[Run]:
    """The runs that no other of the same period holds."""
    kept, reach = [], {}
    for start, end, period in sorted(runs, key=lambda run: (run[0], -run[1])):
        if end > reach.get(period, -1):
            reach[period] = end
            kept.append((start, end, period))
    return sorted(kept, key=lambda run: (run[0], run[2]))


def repeated_stretches(words: list[bytes], least: int) -> list[tuple[int, int]]:
    """Stretches of `least` words or more that consist of passages which come again: no run lies elsewhere.

    A passage has a third of `least` words. As a run holds three periods, two
    thirds of it come again one period later.
    """
    span = least // 3
    if len(words) < least:
        return []
    names = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    passages = names[:len(names) - span + 1].copy()
    for k in range(1, span):
        passages *= np.uint64(0x9E3779B97F4A7C15)
        passages ^= passages >> np.uint64(29)
        passages += names[k:len(names) - span + 1 + k]
    order = np.argsort(passages, kind="stable")
    same = passages[order[1:]] == passages[order[:-1]]
    if not same.any():
        return []
    again = np.zeros(len(words) + 1, np.int64)
    for side in (order[1:][same], order[:-1][same]):
        again[side] = 1
    covered = np.zeros(len(words) + 2, np.int64)
    at = np.flatnonzero(again)
    np.add.at(covered, at + 1, 1)
    np.add.at(covered, at + span + 1, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0))
    return [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a >= least]


def find_runs(words: list[bytes], least: int = 24) -> list[Run]:
    """All runs of a list of words."""
    runs = []
    for start, end in repeated_stretches(words, least):
        numbers: dict[bytes, int] = {}
        ids = np.array([numbers.setdefault(word, len(numbers)) for word in words[start:end]])
        runs += [(a + start, b + start, period) for a, b, period in runs_of(ids, least)]
    return runs


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words, one space between, without what runs repeat of their first period."""
    again = np.zeros(len(words) + 1, np.int64)
    for start, end, period in runs:
        again[start + period] += 1
        again[end] -= 1
    return b" ".join(word for word, over in zip(words, np.cumsum(again).tolist()) if not over) if runs else b" ".join(words)


def with_runs(docs: DataFrame, keep: list[str], text: str = "text", least: int = 24) -> DataFrame:
    """The columns `keep` of each document, its periodic `runs` and the text `collapsed` to one period of each.

    Words are parted by ASCII white space. `runs` has the start (a word's number
    from 0), length and smallest period of each stretch that repeats three times
    or more over `least` words or more, and that no neighbouring word extends, by
    start and then period. A null or empty text has none and collapses to an
    empty one.
    """

    def start():
        def found(texts: list[str | None]) -> tuple[None, list[pa.Array]]:
            runs, collapsed = [], []
            for given in texts:
                words = (given or "").encode().split()
                runs.append(find_runs(words, least))
                collapsed.append(collapse(words, runs[-1]).decode())
            columns = [[[value(run) for run in of_text] for of_text in runs]
                       for value in (lambda r: r[0], lambda r: r[1] - r[0], lambda r: r[2])]
            return None, [*(pa.array(column, pa.list_(pa.int64())) for column in columns), pa.array(collapsed, pa.string())]

        return found

    made = "start array<bigint>, length array<bigint>, period array<bigint>, collapsed string"
    return map_texts(docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text")), ["kept"], "text", made, start).select(
        "kept.*", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed"
    )


def digest_runs(docs: DataFrame) -> DataFrame:
    """Per `doc_id`: the number and digest of its runs, the one that repeats most often, and the collapsed text's digest."""
    # Of runs that repeat equally often the first stays.
    most = F.reduce(
        "runs", F.get("runs", F.lit(0)),
        lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best),
    )
    listed = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period))
    return with_runs(docs, ["doc_id"]).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
