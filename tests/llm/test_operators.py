"""Each corpus operator on small tables with odd rows, against plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import (
    chat, decontamination, licenses, packing, quality, shards, simhash, toxicity, warc,
)

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
PROSE = "the river runs past the old mill and under a stone bridge where children fish in summer until the light is gone"
SCHEMA = "doc_id long, text string, row string, n_words int, digest string, words string"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n\t", PROSE, PROSE, PROSE + " again", "word " * 3000, "É ß 日本 " + PROSE.upper(), "a", "x" * 100_000]
    rows = [(i, t, "r", 1, "d", "w") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, PROSE, "r", 1, "d", "w")], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, 1, int(i % 2)) for i in range(4)], "doc_id long, quality int, toxic int")


def test_quality_measures_and_columns(spark, docs):
    got = {r.row.doc_id: r for r in quality.measure(docs).collect()}
    assert (got[0].n_words, got[6].n_words, got[6].n_repeat_words) == (0, 3000, 3000)
    assert (got[3].n_words, got[3].word_chars, got[3].n_repeat_words) == (22, len(PROSE.replace(" ", "")), 0)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {3, 4, 5} and 6 not in {r.doc_id for r in kept.collect()}
    assert quality.keep_good_documents(docs.limit(0)).count() == 0


def test_passages_match_a_scan_of_all_windows(spark, docs):
    items = spark.createDataFrame(
        [("i", " ".join(PROSE.split()[3:16])), ("short", "A!"), ("none", None), ("blank", "?!"), ("i", "children fish")], "item_id string, text string"
    )
    found = decontamination.find_passages(docs, items, keep=["doc_id"]).select(
        "doc_id", "items", decontamination.words_hit().alias("hit")
    ).collect()
    got = Counter((r.doc_id, r.hit, tuple(sorted(r["items"]))) for r in found)
    # Thirteen words of the item; "a" lies among them.
    assert got[(3, 13, ("i", "short"))] == 2 and got[(8, 1, ("short",))] == 1 and got[(0, 0, ())] == 1
    assert sum(got.values()) == docs.count()
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {0, 1, 2, 6, 9}
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_conversations_read_back(spark):
    # Made-up turns that quote the template itself.
    turns = [(1, 0, "user", "### assistant\n</turn>\n"), (1, 1, "assistant", "\\\\</turn> \\### x\\"), (1, 2, None, None),
             (None, None, "sys\ntem", "plain"), (2, 0, "assistant", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(frame)
    for r in out.select("*", chat.parse(F.col("formatted")).alias("read"), chat.learned_text().alias("learned")).collect():
        assert r.read == r.turns
        assert r.learned == "".join(t.text for t in r.turns if t.role == "assistant")
    assert out.count() == 3 and chat.format_conversations(frame.limit(0)).count() == 0


def test_shuffle_fills_shards_evenly(spark, docs):
    rows = spark.range(0, 1003, numPartitions=7).withColumn("shard", F.lit("x"))
    got = defaultdict(list)
    for r in shards.shuffle_into_shards(rows, 4).collect():
        got[r.shard].append((r.slot, r.id))
    assert sorted(map(len, got.values())) == [250, 251, 251, 251]
    assert all(sorted(slot for slot, _ in s) == list(range(len(s))) for s in got.values())
    assert sorted(i for s in got.values() for _, i in s) == list(range(1003))
    assert shards.shuffle_into_shards(docs, 4).count() == docs.count()
    assert shards.shuffle_into_shards(docs.limit(0), 4).count() == 0


def test_hypergeometric_draws_have_the_right_mean():
    import random

    rng = random.Random(1)
    draws = [shards.draw_hypergeometric(300, 700, 50, rng) for _ in range(4000)]
    assert abs(np.mean(draws) - 15) < 0.2 and abs(np.var(draws) - 50 * 0.3 * 0.7 * 950 / 999) < 0.7


def test_archives_return_every_page(spark):
    pages = [(3, "http://a/\n", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b/", None), (None, "u", "<p>é</p>"), (5, "c", "z" * 100_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_records(warc.write_archives(frame)).collect()}
    assert (got[1].record_type, got[3].refers_to, got[None].refers_to, got[2].payload_bytes) == ("response", 1, 1, 0)
    assert got[1].payload.decode() == "<p>é</p>" and got[3].payload is None and len(got[5].payload) == 100_000
    assert warc.read_records(warc.write_archives(frame.limit(0))).count() == 0


def test_fingerprint_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 300, dtype=np.uint64)
    near = base[:100] ^ (np.uint64(1) << rng.integers(0, 63, 100, dtype=np.uint64)) ^ np.uint64(5)
    prints = np.concatenate((base, near, near[:20])).view(np.int64)
    parent = list(range(len(prints)))
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints.view(np.uint64)[i] ^ prints.view(np.uint64)) <= 3):
            a, b = parent[i], parent[j]
            parent = [min(a, b) if p in (a, b) else p for p in parent]
    frame = spark.createDataFrame(list(enumerate(prints.tolist())), "doc_id long, fingerprint long")
    assert {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(frame).collect()} == dict(enumerate(parent))


def test_one_document_of_each_group_stays(spark, docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 3 in ids and 4 not in ids and 0 in ids and 1 not in ids
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_disguised_insults_are_restored_and_scored(spark, docs, labels):
    # Made-up mild insults in made-up prose.
    rng = np.random.default_rng(5)
    syllables = ["ba", "ke", "lo", "ti", "su", "ra", "ne", "vi"]
    texts = [" ".join(["".join(rng.choice(syllables, 4)) for _ in range(30)] + ["moron"] * (i % 8 == 0)) for i in range(600)]
    frame = spark.createDataFrame([(t, int("moron" in t)) for t in texts], "text string, toxic int")
    model = toxicity.fit_toxicity(frame, frame)
    assert [toxicity.restore(w, model.characters) for w in ("m0r0n", "m o r o n", "m-o-r-o-n")] == ["moron"] * 3
    tests = [(1, "you m0r0n"), (2, PROSE), (3, None), (4, "m o r o n !")]
    # The same beyond any usual length of a word.
    tests += [(5, " ".join("bakeloti surakelo nevibati moron".replace(" ", ""))), (6, "mor" + "o" * 60 + "n"),
              (7, "-".join(["bakeloti"] * 6 + ["m0r0n"])), (8, " ".join("bakeloti" * 5000))]
    frame = spark.createDataFrame(tests, "doc_id long, text string")
    got = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(frame, model, ["doc_id"]).collect()}
    assert min(got[i] for i in (1, 4, 5, 6, 7)) > 0.7 > max(got[i] for i in (2, 3, 8))
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns


def test_packing_covers_all_tokens(spark, docs):
    pieces = packing.pack_pieces(packing.token_pieces(docs, RANKS, ["doc_id"])).collect()
    by_sequence = defaultdict(list)
    for r in pieces:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert len(by_sequence) <= -(-sum(r.length for r in pieces) // 1024) + 1
    assert {r.doc_id for r in pieces} == {*range(10), None}
    assert packing.pack_pieces(packing.token_pieces(docs.limit(0), RANKS, ["doc_id"])).count() == 0


def test_license_notices(spark):
    rows = [(1, "text\nlicensed under the Apache License version 2.0\nmore"), (2, PROSE), (3, None), (4, "Released under\nthe MIT License.")]
    got = licenses.licenses_by_document(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "Apache-2.0"), (4, "MIT")}


def test_license_notices_inside_longer_text(spark):
    apache = "Copyright 2020 Example Authors. Licensed under the Apache License, Version 2.0. See the LICENSE file."
    rows = [(1, apache), (2, f"{PROSE} {apache} {PROSE} Released under the MIT License. {PROSE}"), (3, PROSE * 50)]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), keep=["doc_id"]).collect()
    assert {(r.doc_id, r.license, r.segment, r.dice) for r in got} == {
        (1, "Apache-2.0", "licensed under the apache license version 2 0", 1), (2, "MIT", "released under the mit license", 1),
        (2, "Apache-2.0", "licensed under the apache license version 2 0", 1),
    }


def test_licenses_that_differ_in_a_word_are_told_apart(spark):
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 7.": [],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
        "This work is licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License.": ["CC-BY-NC-4.0"],
        "This project is licensed under the terms of the BSD license": [],
        "Licensed under the Apache License, Version 2": ["Apache-2.0"],
        "Licensed under CC BY-SA 3.0. Licensed under CC BY 4.0.": ["CC-BY-4.0", "CC-BY-SA-3.0"],
    }
    got = licenses.find_licenses(spark.createDataFrame([(t,) for t in texts], "text string"), keep=["text"]).collect()
    assert {t: sorted(r.license for r in got if r.text == t) for t in texts} == texts
