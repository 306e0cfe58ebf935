"""How likely texts are, by word frequencies and by an attention model of subwords.

Texts are lower-cased (A-Z) and split at ASCII white space; an end follows
the last word. Every text is turned into subword ids once, and all else works on
these. Words, subwords and their followers are counted in every training
document, and the attention model is fitted to all of their windows, by many
tasks at a time. It then scores every document as a whole. What it finds out
about the topic also tells how common whole words are there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.attention import NEW, RATE, Adam, AttentionModel, TokenCounts, cut_windows, untrained
from staylens.llm.batches import map_texts
from staylens.llm.tokens import load_tokenizer

# How far a word's share of the corpus, and not its subwords, tells its probability.
BY_SHARE = 0.5
# Words that each topic is taken to have had, as common as in all, before any were counted.
USUAL = 100
# Tokens worked on at a time.
BLOCK = 1 << 18
ROUNDS = 8


def _word_ids(words: pa.Array, ranks_file: str, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, each after a space, and how many each word has."""
    if not len(words):
        return np.empty(0, np.uint16), np.empty(0, np.int64)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(" ", words.type))[0].as_py()
    ids = np.array(load_tokenizer(ranks_file).encode(" " + joined), np.uint16)
    first = np.flatnonzero(starts[ids])
    if len(first) < len(words) > 1:
        # White space beyond ASCII at the end of a word has taken in the space before the next one.
        half = len(words) // 2
        return tuple(map(np.concatenate, zip(*(_word_ids(some, ranks_file, starts) for some in (words[:half], words[half:])))))
    return ids, np.diff(np.append(first, len(ids)))


def encode_texts(texts: list[str | None], ranks_file: str, starts: np.ndarray) -> pa.Array:
    """For each text the ids of its words and then the first free id as their end, 16 bits each.

    Words that are the same in several places are turned into ids once.
    """
    lowered = pa.array([(text or "").encode("utf-8", "replace").lower() for text in texts], pa.large_string())
    words = pc.ascii_split_whitespace(lowered)
    different = words.values.dictionary_encode()
    # Before the first and after the last white space there may be an empty word.
    filled = pc.greater(pc.binary_length(different.dictionary), 0)
    ids, sizes = _word_ids(different.dictionary.filter(filled), ranks_file, starts)
    ends = np.zeros(len(filled) + 1, np.int64)
    ends[1:][filled.to_numpy(zero_copy_only=False)] = 2 * sizes
    of_words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(filled), [None, pa.py_buffer(np.cumsum(ends)), pa.py_buffer(ids)])
    end, nothing = (pa.scalar(value, pa.large_binary()) for value in (np.uint16(len(starts) - 1).tobytes(), b""))
    joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, of_words.take(different.indices)), nothing)
    return pc.binary_join_element_wise(joined, end, nothing).cast(pa.binary())


def subword_ids(text: str | None, ranks_file: str) -> np.ndarray:
    """The ids of one text."""
    return np.frombuffer(encode_texts([text], ranks_file, word_starts(ranks_file))[0].as_py(), np.uint16)


def word_starts(ranks_file: str) -> np.ndarray:
    """Which ids start a word; the end counts as one."""
    tokenizer = load_tokenizer(ranks_file)
    starts = np.zeros(tokenizer.size + 1, dtype=bool)
    starts[[*tokenizer.spaced, tokenizer.size]] = True
    return starts


def word_hashes(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's ids; words begin at the positions `first`."""
    into = np.arange(len(ids)) - np.repeat(first, np.diff(np.append(first, len(ids))))
    mixed = (ids.astype(np.uint64) + (into.astype(np.uint64) << np.uint64(17)) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), first).view(np.int64)


def encode_documents(docs: DataFrame, keep: list[str], ranks_file: str, text: str = "text") -> DataFrame:
    """The columns `keep` of each document, its `ids` as 16-bit numbers, and a number `row` of its own. Checkpointed."""

    def start():
        starts = word_starts(ranks_file)
        return lambda texts: (None, [encode_texts(texts, ranks_file, starts)])

    return map_texts(docs, keep, text, "ids binary", start).withColumn("row", F.monotonically_increasing_id()).checkpoint()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], pa.RecordBatch]]:
    """The ids in the last column, in lists of about BLOCK ids, with the rows that they belong to."""
    for batch in batches:
        sequences = [np.frombuffer(ids, np.uint16) for ids in batch.column(batch.num_columns - 1).to_pylist()]
        ends = np.cumsum([len(ids) for ids in sequences]) // BLOCK
        for at in np.split(np.arange(len(sequences)), np.flatnonzero(np.diff(ends)) + 1):
            if len(at):
                yield [sequences[i] for i in at], batch.slice(int(at[0]), len(at))


def table_sums(encoded: DataFrame, size: int, places: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """How often each of `size` places comes up in `places` of all sequences."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, dtype=np.int64)
        for sequences, _ in _blocks(batches):
            np.add.at(totals, places(sequences), 1)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"place": seen, "n": totals[seen]})

    found = encoded.select("ids").mapInArrow(counted, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(size)
    sums[found["place"].to_numpy()] = found["n"].to_numpy()
    return sums


@dataclass
class SharedModel:
    """A model whose tables, about 25 MB whatever the corpus holds, are sent to each executor once."""

    tables: Broadcast[AttentionModel]
    weights: dict[str, np.ndarray]

    def open(self) -> AttentionModel:
        return replace(self.tables.value, weights=self.weights)


def _topics(tokens: TokenCounts, sequences: list[np.ndarray]) -> np.ndarray:
    """The topic of each sequence, for every one of its ids."""
    return np.repeat([tokens.topic(ids) for ids in sequences], [len(ids) for ids in sequences])


def fit_model(encoded: DataFrame, ranks_file: str, least_windows: int = 100_000) -> SharedModel:
    """Counts subwords and their followers in all `encoded` documents, and trains on all of their windows.

    Every window is used as often as it takes to make `least_windows`, and once
    at least. In each of `ROUNDS` rounds tasks train copies of the model on
    their documents, and the mean of the copies goes on. A document's turns are
    spread evenly over the rounds. Without documents all tokens are alike.
    """
    end = load_tokenizer(ranks_file).size
    tokens = TokenCounts(table_sums(encoded, end + 1, np.concatenate), word_starts(ranks_file))

    def company(sequences: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(sequences).astype(np.int64) * tokens.topics + _topics(tokens, sequences)

    def followers(sequences: list[np.ndarray]) -> np.ndarray:
        ids = np.concatenate(sequences)
        before = np.concatenate(([end], ids[:-1]))
        return tokens.pairs(before, ids) * tokens.topics + _topics(tokens, sequences)

    sizes = [(end + 1) * tokens.topics, tokens.kinds**2 * tokens.topics]
    fresh = untrained(tokens, *(table_sums(encoded, size, places) for size, places in zip(sizes, (company, followers))))
    model = SharedModel(encoded.sparkSession.sparkContext.broadcast(fresh), fresh.weights)
    windows = tokens.counts.sum() / NEW
    if not windows:
        return model
    passes = math.ceil(least_windows / windows)
    turn = F.pmod(F.xxhash64("row"), F.lit(ROUNDS))
    for number in range(ROUNDS):
        times = passes // ROUNDS + (F.pmod(F.lit(number) - turn, F.lit(ROUNDS)) < passes % ROUNDS).cast("int")
        # Copies that see too little would pull the mean astray.
        part = encoded.select(times.alias("times"), "ids").where("times > 0").coalesce(max(1, int(windows / 4000)))
        _train_round(part, model, end, RATE * (1 - number / ROUNDS))
    return model


def _train_round(part: DataFrame, shared: SharedModel, end: int, rate: float) -> None:
    """Moves the weights of `shared` to the mean of those that tasks reach, weighed with their windows."""
    names = list(shared.weights)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rng, n = shared.open(), np.random.default_rng(7), 0
        adam = Adam(model)
        for sequences, rows in _blocks(batches):
            cut = [cut_windows(ids, end) for ids in sequences]
            given, wanted = map(np.concatenate, zip(*cut))
            order = rng.permutation(np.repeat(np.arange(len(given)), np.repeat(rows.column(0).to_numpy(), [len(g) for g, _ in cut])))
            for at in range(0, len(order), 64):
                adam.step(given[order[at:at + 64]], wanted[order[at:at + 64]], rate)
            n += len(order)
        if n:
            yield packed(n, n * np.concatenate([model.weights[name].ravel() for name in names], dtype=np.float64))

    def packed(n: int, weights: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64()), "weights": pa.array([weights.tobytes()], pa.binary())})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0.0
        for batch in batches:
            for more, weights in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n, total = n + more, total + np.frombuffer(weights)
        if n:
            yield packed(n, total)

    # Tasks may be many: their weights are added up before the driver gets them.
    schema = "n bigint, weights binary"
    rows = part.mapInArrow(trained, schema).repartition(8).mapInArrow(added, schema).collect()
    if rows:
        mean = sum(np.frombuffer(row.weights) for row in rows) / sum(row.n for row in rows)
        ends = np.cumsum([shared.weights[name].size for name in names])
        for name, values in zip(names, np.split(mean, ends[:-1])):
            shared.weights[name] = values.reshape(shared.weights[name].shape).astype(np.float32)


def count_words(encoded: DataFrame, tokens: TokenCounts) -> DataFrame:
    """How often each `word`, by its hash, stands in all documents (`c`). Checkpointed."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sequences, _ in _blocks(batches):
            ids = np.concatenate(sequences)
            words, n = np.unique(word_hashes(ids, np.flatnonzero(tokens.starts[ids])), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words, "n": n})

    found = encoded.select("ids").mapInArrow(counted, "word bigint, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("c")).checkpoint()


class CommonWords:
    """The words that make up at least 1 in `most` of all, with how common they are in each topic.

    There can't be more than `most` of them, however large the corpus, so every
    task can hold them. Other words must look up their counts in a join.
    """

    def __init__(self, encoded: DataFrame, counts: DataFrame, tokens: TokenCounts, most: int) -> None:
        self.total, self.different = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
        found = counts.where(F.col("c") * most >= self.total).orderBy("word").toArrow()
        # One more, never seen, is found for what comes after all others.
        self.words = known = np.append(found["word"].to_numpy(), np.iinfo(np.int64).max)
        self.counts = np.append(found["c"].to_numpy(), 0)

        def places(sequences: list[np.ndarray]) -> np.ndarray:
            ids = np.concatenate(sequences)
            first = np.flatnonzero(tokens.starts[ids])
            words = word_hashes(ids, first)
            place = np.searchsorted(known[:-1], words)
            # Rare words make up the last line, so that each topic's total is right.
            return np.where(known[place] == words, place, len(known) - 1) * tokens.topics + _topics(tokens, sequences)[first]

        in_topic = table_sums(encoded, len(known) * tokens.topics, places).reshape(-1, tokens.topics)
        usual = self.counts[:, None] / max(self.total, 1)
        self.shares = ((in_topic + USUAL * usual) / (in_topic.sum(0) + USUAL)).astype(np.float32)


def base_probability(count: Column | np.ndarray, total: int, different: int):
    """A word's smoothed share of all: (c + 0.5) / (N + 0.5 (V + 1))."""
    return (count + 0.5) / max(total + 0.5 * (different + 1), 0.5)


def with_scores(encoded: DataFrame, learned: DataFrame, shared: SharedModel, keep: list[str], most: int = 1_000_000) -> DataFrame:
    """The columns `keep` of each document with `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    Words are counted in the documents `learned`, on which the model was fitted.
    Scores are log10 probabilities of the whole text. `base_score` adds up
    `base_probability` of words and the end. For `score`, a word's probability is
    `BY_SHARE` parts its share of the corpus and for the rest that of its
    subwords, and of no more of them following, given the text before. So the
    probabilities of all texts add up to one at most. Shares are those of the
    topics that the model sees there. Only words rarer than 1 in `most` travel
    to meet their `counts`, and have the same share in all topics.
    """
    counts = count_words(learned, shared.tables.value.tokens)
    common = CommonWords(learned, counts, shared.tables.value.tokens, most)
    total, different = common.total, common.different

    def of_words(model: AttentionModel, sequences: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Of each word: its hash, whether it is rare, its count if not, its log probability by subwords, and as a whole."""
        ids, end = np.concatenate(sequences), len(model.tokens.starts) - 1
        given, wanted = map(np.concatenate, zip(*(cut_windows(s, end) for s in sequences)))
        found, starting, topics = model.log_probabilities(given, wanted)
        there = np.flatnonzero(wanted >= 0)
        first = np.flatnonzero(model.tokens.starts[ids])
        starting = starting.ravel()[there[first]]
        # Instead of how likely a word starts, which is certain there, how likely it ends.
        ended = np.where(ids[first] == end, 0, np.append(starting[1:], 0))
        by_subwords = np.add.reduceat(found.ravel()[there], first) - starting + ended
        words = word_hashes(ids, first)
        place = np.searchsorted(common.words[:-1], words)
        rare = common.words[place] != words
        topics = topics.reshape(-1, topics.shape[-1])[there[first]]
        share = np.einsum("wk,wk->w", topics, common.shares[place])
        mixed = np.log(BY_SHARE * np.where(rare, 1, share) + (1 - BY_SHARE) * np.exp(np.maximum(by_subwords, -700)))
        return words, rare, common.counts[place], by_subwords, mixed

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.open()
        for sequences, rows in _blocks(batches):
            words, rare, count, by_subwords, mixed = of_words(model, sequences)
            n = np.array([np.count_nonzero(model.tokens.starts[ids]) for ids in sequences])
            first = np.cumsum(n) - n
            base = np.log10(base_probability(count, total, different))
            ends = pa.array(np.cumsum(np.append(0, np.add.reduceat(rare.astype(np.int64), first))), pa.int32())
            yield pa.RecordBatch.from_pydict({
                "row": rows.column(0), "n_tokens": n,
                "base": np.add.reduceat(np.where(rare, 0, base), first), "mixed": np.add.reduceat(np.where(rare, 0, mixed), first),
                "words": pa.ListArray.from_arrays(ends, pa.array(words[rare])),
                "by_subwords": pa.ListArray.from_arrays(ends, pa.array(by_subwords[rare])),
            })

    made = encoded.select("row", "ids").mapInArrow(
        scored, "row bigint, n_tokens bigint, base double, mixed double, words array<bigint>, by_subwords array<double>"
    ).checkpoint()
    rare = made.select("row", F.explode(F.arrays_zip("words", "by_subwords")).alias("w")).select("row", F.col("w.words").alias("word"), "w.by_subwords")
    by_subwords, by_share = F.col("by_subwords") + math.log(1 - BY_SHARE), F.log(F.col("c") * (BY_SHARE / max(total, 1)))
    # The log of the sum of both, without leaving the range of numbers.
    both = F.greatest(by_subwords, by_share) + F.log1p(F.exp(-F.abs(by_subwords - by_share)))
    sums = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.coalesce(both, by_subwords)).alias("rare_mixed"), F.count_if(F.col("c").isNull()).alias("unknown"),
        F.sum(F.log10(base_probability(F.coalesce("c", F.lit(0)), total, different))).alias("rare_base"),
    )
    zero = F.lit(0)
    return encoded.select("row", *keep).join(made.select("row", "n_tokens", "base", "mixed"), "row").join(sums, "row", "left").select(
        *keep, "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", zero)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", zero)).alias("base_score"),
        ((F.col("mixed") + F.coalesce("rare_mixed", zero)) / math.log(10)).alias("score"),
    )


def score_documents(docs: DataFrame, training: Column, ranks_file: str) -> DataFrame:
    """Per document: `doc_id`, whether it was `held_out` of training, and what `with_scores` tells."""
    encoded = encode_documents(docs.select("doc_id", "text", (~training).alias("held_out")), ["doc_id", "held_out"], ranks_file)
    learned = encoded.where("NOT held_out")
    return with_scores(encoded, learned, fit_model(learned, ranks_file), ["doc_id", "held_out"])
