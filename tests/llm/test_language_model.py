"""The attention model's arithmetic, and scores of texts against plain word counts."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import attention, language_model
from staylens.llm.tokens import load_tokenizer

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(RANKS), reason="no vocabulary file")
PROSE = "the river runs past the old mill and under a stone bridge where children fish in summer until the light is gone"


def small_model(ids: np.ndarray) -> attention.AttentionModel:
    tokens = attention.TokenCounts(np.bincount(ids, minlength=60), np.arange(60) % 3 == 0, kinds=20, topics=4)
    rng = np.random.default_rng(3)
    return attention.untrained(tokens, rng.integers(0, 9, 240), rng.integers(0, 9, 1600), width=8)


def test_windows_score_each_token_once_and_gradients_hold():
    ids = np.random.default_rng(1).integers(0, 60, 100)
    given, wanted = attention.cut_windows(ids, 0)
    assert wanted[wanted >= 0].tolist() == ids.tolist() and given[0, attention.CONTEXT] == 0
    model = small_model(ids)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    gradients, n = model._gradients(given, wanted), (wanted >= 0).sum()
    for name, gradient in gradients.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for step in (1e-4, -2e-4):
            model.weights[name][at] += step
            losses.append(-model.log_probabilities(given, wanted)[0].sum() / n)
        model.weights[name][at] += 1e-4
        assert abs((losses[0] - losses[1]) / 2e-4 - gradient[at]) < 1e-3 * max(1, abs(gradient[at])), name


def test_probabilities_of_all_next_tokens_add_up_to_one():
    ids = np.random.default_rng(2).integers(0, 60, 40)
    given, wanted = attention.cut_windows(ids, 0)
    model = small_model(ids)
    every = np.stack([np.where(wanted >= 0, token, -1) for token in range(60)])
    found = np.exp([model.log_probabilities(given, each)[0] for each in every])[:, wanted >= 0]
    assert np.allclose(found.sum(0), 1, atol=1e-4)
    starts = np.exp(model.log_probabilities(given, wanted)[1][wanted >= 0])
    assert np.allclose(found[model.tokens.starts].sum(0), starts, atol=1e-4)


def test_later_tokens_do_not_change_earlier_scores():
    ids = np.random.default_rng(4).integers(0, 60, 64)
    model = small_model(ids)
    other = np.append(ids[:50], (ids[50:] + 1) % 60)
    first, second = (model.log_probabilities(*attention.cut_windows(i, 0))[0].ravel()[:50] for i in (ids, other))
    assert np.allclose(first, second)


def test_attention_looks_back_before_every_token():
    ids = np.random.default_rng(5).integers(0, 60, 64)
    model = small_model(ids)
    told = model.log_probabilities(*attention.cut_windows(ids, 0))[2][0]
    assert len(told) == len(ids)
    for at in range(len(ids) - 1):
        other = ids.copy()
        other[at] = (ids[at] + 1) % 60
        changed = (model.log_probabilities(*attention.cut_windows(other, 0))[2][0] != told).any(1)
        # The next position knows of it, and so do all later ones.
        assert not changed[:at + 1].any() and changed[at + 1:].all()


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n\t", PROSE, PROSE, PROSE + " again", "word " * 3000, "É ß 日本 a b " + PROSE.upper(), "a", "x" * 100_000]
    rows = [(i, t, "r", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, PROSE, "r", 1)], "doc_id long, text string, ids string, n_tokens int")


@needs_vocabulary
def test_equal_words_are_turned_into_ids_once(monkeypatch):
    tokenizer, seen = load_tokenizer(RANKS), []

    class Watched:
        size, spaced = tokenizer.size, tokenizer.spaced

        def encode(self, text):
            seen.append(text)
            return tokenizer.encode(text)

    monkeypatch.setattr(language_model, "load_tokenizer", lambda ranks_file: Watched())
    texts = [None, "", " \n", PROSE, f" {PROSE}\t{PROSE.upper()} ", "É's 日本 's", "a\u3000 b", "a\xa0\u3000 \u3000b \u3000 c"]
    found = language_model.encode_texts(texts, RANKS, language_model.word_starts(RANKS)).to_pylist()
    assert " ".join(seen).split(" ").count("river") == 1
    for text, ids in zip(texts, found):
        whole = " ".join(word.decode() for word in (text or "").encode().lower().split())
        assert np.frombuffer(ids, np.uint16).tolist() == [*tokenizer.encode(f" {whole}" if whole else ""), tokenizer.size]


@needs_vocabulary
@pytest.mark.parametrize("partitions", [1, 4, 8])
def test_every_row_is_scored(spark, docs, partitions):
    scored = language_model.score_documents(docs.repartition(partitions), F.coalesce("doc_id", F.lit(0)) != 9, RANKS).collect()
    assert len(scored) == docs.count()
    by_id = {r.doc_id: r for r in scored}
    assert all(np.isfinite(r.score) and r.score < 0 for r in scored)
    assert by_id[0].score == by_id[1].score == by_id[2].score > by_id[8].score > by_id[5].score > by_id[9].score
    # The same by plain counts.
    words = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(w for r in docs.collect() if r.doc_id != 9 for w in words[r.doc_id])
    total = sum(counts.values())
    for doc_id, row in by_id.items():
        chances = [(counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1)) for w in words[doc_id]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(chances), sum(counts[w] > 0 for w in words[doc_id]), total)
        assert math.isclose(row.base_score, sum(map(math.log10, chances)), rel_tol=1e-9)


@needs_vocabulary
def test_nothing_to_learn_from_or_to_score(docs):
    nothing = language_model.score_documents(docs, F.lit(False), RANKS).collect()
    assert len(nothing) == docs.count() and all(np.isfinite(r.score) and r.n_known == 0 for r in nothing)
    assert language_model.score_documents(docs.limit(0), F.lit(True), RANKS).count() == 0


@needs_vocabulary
def test_one_pass_over_all_windows_trains_the_model(spark):
    # Made-up languages, with a common word after each that doesn't give them away.
    rng = np.random.default_rng(6)
    halves = [["river", "stone", "summer", "the", "and"], ["fleuve", "pierre", "maison", "le", "et"]]
    texts = [" so ".join(rng.choice(halves[i % 2], 60)) for i in range(3000)]
    encoded = language_model.encode_documents(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), [], RANKS)
    model = language_model.fit_model(encoded, RANKS, least_windows=1).open()
    fresh = attention.untrained(model.tokens, np.ones(50257 * 16), np.ones(512 * 512 * 16))
    assert all((model.weights[name] != fresh.weights[name]).any() for name in ("signs", "look", "value", "in", "out"))
    given, wanted = attention.cut_windows(language_model.subword_ids(" so ".join(rng.choice(halves[1], 60)), RANKS), 50256)
    trained = model.log_probabilities(given, wanted)[0].sum()
    model.weights = fresh.weights
    assert trained > model.log_probabilities(given, wanted)[0].sum() + 5


@needs_vocabulary
def test_followers_are_counted_in_all_texts(spark):
    frame = spark.createDataFrame([("the river runs " * 33_000,)] * 24, "text string").repartition(4)
    model = language_model.fit_model(language_model.encode_documents(frame, [], RANKS), RANKS).open()
    the, river = language_model.subword_ids("the river", RANKS)[:2]
    chances = model.follows[model.tokens.pairs(np.array([the]), np.array([river]))[0]]
    assert 1 - chances.max() < 2 * attention.SMOOTHING / (24 * 33_000)


@needs_vocabulary
def test_rare_words_keep_their_share(spark):
    # One document to learn from, so that a word is as common in its topic as in all.
    rivers = "river " * 200_000
    rows = [(1, f"{rivers}heron heron {rivers}"), (2, "heron"), (3, "heron"), (4, "heronry")]
    encoded = language_model.encode_documents(spark.createDataFrame(rows, "key long, text string"), ["key"], RANKS)
    learned = encoded.where("key = 1")
    model = language_model.fit_model(learned, RANKS)
    joined, held = ({r.key: r for r in language_model.with_scores(encoded, learned, model, ["key"], most=most).collect()} for most in (2, 10**9))
    assert joined.keys() == {1, 2, 3, 4}
    for key in joined:
        assert joined[key].n_known == held[key].n_known and math.isclose(joined[key].base_score, held[key].base_score, rel_tol=1e-9)
        assert math.isclose(joined[key].score, held[key].score, rel_tol=1e-4)
    assert joined[2].score == joined[3].score > joined[4].score
