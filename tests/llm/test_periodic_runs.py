"""Periodic runs against a scan of every period."""

from __future__ import annotations

import random

import numpy as np

from staylens.llm import periodic_runs


def all_runs(words: list[bytes], least: int) -> list[periodic_runs.Run]:
    found: list[periodic_runs.Run] = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            size = end - start + period
            known = any(a <= start and end + period <= b and period % p == 0 for a, b, p in found)
            if size >= max(least, 3 * period) and not known:
                found.append((start, end + period, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_words(rng: random.Random) -> list[bytes]:
    """Words of a small vocabulary with repeats of different kinds."""
    kinds, words = rng.choice([2, 3, 5, 20]), [0]
    for _ in range(rng.randrange(12)):
        unit = rng.choices(range(kinds), k=rng.randrange(1, 12))
        at = rng.randrange(len(words))
        words += rng.choice([unit, (unit * 9)[:rng.randrange(1, 80)], words[at:at + rng.randrange(1, 40)]])
    return [b"%d" % word for word in words]


def test_runs_match_a_scan_of_every_period():
    rng, seen = random.Random(11), 0
    for _ in range(1500):
        words, least = random_words(rng), rng.choice([6, 12, 24])
        wanted = all_runs(words, least)
        assert periodic_runs.find_runs(words, least) == wanted
        seen += len(wanted)
    assert seen > 1000


def test_rules_give_the_sequence_back():
    symbols = random.Random(1).choices(range(4), k=3000)
    remains, rules = periodic_runs.re_pair(symbols, 4)

    def spelled(symbol: int) -> list[int]:
        return [symbol] if symbol < 4 else [s for half in rules[symbol - 4] for s in spelled(half)]

    assert [s for symbol in remains for s in spelled(symbol)] == symbols
    assert len(remains) < 1000


def test_long_runs_are_found_in_good_time():
    unit = [b"%d" % word for word in np.random.default_rng(1).integers(0, 10_000, 20_000)]
    assert periodic_runs.find_runs(unit * 3 + unit[:7]) == [(0, 60_007, 20_000)]
    assert periodic_runs.find_runs([b"word"] * 200_000) == [(0, 200_000, 1)]


def test_texts_collapse_to_one_period(spark):
    chant = "row row row your boat " * 6
    texts = [None, "", " \n", "no repeats here", f"sing\t{chant}gently", "x " * 23, "x " * 24, "é\u00a0ß " * 30, "y" * 100_000]
    frame = spark.createDataFrame([*enumerate(texts), (4, texts[4]), (None, texts[6])], "doc_id long, text string")
    frame = frame.selectExpr("*", "1 AS start", "'clash' AS runs")
    rows = periodic_runs.with_runs(frame, ["doc_id"]).collect()
    got = {row.doc_id: ([tuple(run) for run in row.runs], row.collapsed) for row in rows}
    assert len(rows) == frame.count()
    assert got[0] == got[1] == got[2] == ([], "") and got[3] == ([], "no repeats here")
    assert got[4] == ([(1, 30, 5)], "sing row row row your boat gently")
    assert got[5] == ([], " ".join("x" * 23)) and got[6] == got[None] == ([(0, 24, 1)], "x")
    assert got[7] == ([(0, 30, 1)], "é\u00a0ß") and got[8] == ([], texts[8])
    assert periodic_runs.with_runs(frame.limit(0), ["doc_id"]).count() == 0
    digests = {row.doc_id: row for row in periodic_runs.digest_runs(frame).collect()}
    assert (digests[4].n_runs, digests[4].start, digests[4].length, digests[4].period, digests[4].exponent_milli) == (1, 1, 30, 5, 6000)
    assert digests[0].start is None and digests[0].runs_sha256 == digests[3].runs_sha256
