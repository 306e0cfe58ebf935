"""Codebooks and codes of vectors against a plain computation in Python integers."""

from __future__ import annotations

import math
import random

import numpy as np

from staylens.llm import vector_codes


def plain_codes(vectors: dict[int, list[float]], n_parts: int, entries: int, rounds: int):
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // n_parts
    parts = {i: [v[p * width:(p + 1) * width] for p in range(n_parts)] for i, v in whole.items()}
    books = [[v[p] for v in list(parts.values())[:entries]] for p in range(n_parts)]

    def closest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in parts.values():
                members[closest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, book)]
    found = {i: [closest(v[p], books[p]) for p in range(n_parts)] for i, v in parts.items()}
    return books, {i: (bytes(k for _, k in c), sum(d for d, _ in c)) for i, c in found.items()}


def test_codes_match_a_plain_computation(spark):
    rng = random.Random(2)
    vectors = {i: [rng.gauss(0, 1) for _ in range(8)] for i in range(300)}
    # Repeated vectors leave entries unused; large components need several limbs.
    vectors |= {i: vectors[3] for i in range(4, 9)} | {300: [60_000.5, -60_000.5] * 4, 301: [0.0] * 8}
    odd = [(400, None), (401, [None] + [0.0] * 7), (402, [math.nan] + [0.0] * 7), (403, [-math.inf] + [0.0] * 7)]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").repartition(5)
    books = vector_codes.fit_codebooks(frame, n_parts=4, entries=16, rounds=6)
    wanted_books, wanted = plain_codes(vectors, 4, 16, 6)
    assert books.tolist() == wanted_books
    got = {r.vec_id: (bytes(r.code), r.error) for r in vector_codes.with_codes(frame, books, ["vec_id"]).collect()}
    assert got == wanted


def test_products_of_large_numbers_are_exact():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**28), 2**28, (50, 8)), rng.integers(-(2**28), 2**28, (8, 20))
    assert (vector_codes.exact_products(a, b).astype(object) == a.astype(object) @ b.astype(object)).all()


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(2, [1.0, 2.0]), (1, [3.0, 4.0])], "vec_id long, embedding array<float>")
    books = vector_codes.fit_codebooks(few, n_parts=2)
    assert books.tolist() == [[[3 * 4096], [4096]], [[4 * 4096], [2 * 4096]]]
    none = few.limit(0)
    assert vector_codes.with_codes(none, vector_codes.fit_codebooks(none), ["vec_id"]).count() == 0
