"""Corpus operators on random small texts against plain scans of them."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylens.llm import decontamination, packing, quality, simhash

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def texts():
    """Random texts over few words, so that passages recur, with odd ones among them."""
    rng = np.random.default_rng(11)
    words = ["Ab", "b", "c", "É", "日本", "x1", "7", "The", "end", "#", "-", "\x0b"]
    made = ["".join(rng.choice(words) + rng.choice([" ", "\n", ", ", "  "]) for _ in range(rng.integers(1, 120))) for _ in range(150)]
    return [None, "", " \n", "-", "b", *made, made[0], made[1] * 40]


def test_passages_are_those_of_a_scan(spark, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = [(f"i{n}", " ".join((t or "").split()[n % 7:][:14 if n % 3 else 4])) for n, t in enumerate(texts[:40])]
    found = decontamination.find_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id string, text string"), keep=["doc_id"],
    ).select("doc_id", "n_words", "items", decontamination.words_hit().alias("hit"))
    got = {r.doc_id: (r.n_words, r.hit, sorted(r["items"])) for r in found.collect()}
    for doc_id, text in enumerate(texts):
        own, hit, having = words(text), set(), set()
        for item, of_item in items:
            wanted = words(of_item)
            size = min(len(wanted), 10)
            windows = [wanted[i:i + size] for i in range(len(wanted) - size + 1)] if wanted else []
            for at in range(len(own)):
                if own[at:at + size] in windows:
                    hit.update(range(at, at + size))
                    having.add(item)
        assert got[doc_id] == (len(own), len(hit), sorted(having))


def test_passages_are_the_same_without_broadcasts(spark, texts, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(str(n), t) for n, t in enumerate(texts[5:20])], "item_id string, text string")

    def found():
        rows = decontamination.find_passages(docs, items, keep=["doc_id"]).collect()
        return {r.doc_id: (r.n_words, sorted(r.passages), sorted(r["items"])) for r in rows}

    usual = found()
    monkeypatch.setattr(decontamination, "broadcast_if_small", lambda table: table.hint("merge"))
    assert found() == usual


def test_quality_measures_are_those_of_a_scan(spark, texts):
    rows = quality.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines.total() - len(lines), len(repeated)
        )


def test_fingerprints_bit_by_bit(texts):
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % 2**64 == bits


def test_token_ids_are_the_vocabulary_s_own(spark, texts):
    # Made-up texts that quote the vocabulary's control string.
    texts = [*texts, "<|endoftext|>", "a  <|endoftext|>  b <|endoftext|", "\n\n<|endoftext|><|endoftext|>\n x" * 300]
    known = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces = packing.token_pieces(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), os.path.join(FOLDER, "byte_bpe_50k.tiktoken"),
        ["doc_id"], special={"<|endoftext|>": 50256},
    ).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("crc")).collect()
    got = {(r.doc_id, r.piece): (r.start, r.length, r.crc) for r in pieces}
    for doc_id, text in enumerate(texts):
        ids = np.array([*known.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        first = (len(ids) - 1) % 1024 + 1
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            assert got.pop((doc_id, piece)) == (a, b - a, zlib.crc32(ids[a:b].tobytes()))
    assert not got


def test_few_pieces_take_as_few_sequences_as_possible():
    def fewest(sizes, rooms=()):
        if not sizes:
            return len(rooms)
        size, rest = sizes[0], sizes[1:]
        options = [fewest(rest, tuple(sorted((*rooms[:i], room - size, *rooms[i + 1:]))))
                   for i, room in enumerate(rooms) if room >= size and room not in rooms[:i]]
        return min([*options, fewest(rest, tuple(sorted((*rooms, 10 - size))))])

    rng = np.random.default_rng(2)
    over = 0
    for _ in range(60):
        sizes = sorted(rng.integers(1, 11, 7).tolist(), reverse=True)
        plan = packing.plan_sequences(Counter(sizes), capacity=10, small=2)
        over += sum(run.bins for run in plan) - fewest(sizes)
    assert 0 <= over <= 3
