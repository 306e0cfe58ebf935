"""Toxicity scores that see through disguised spelling.

Insults are often written so that a word list misses them: `1d10t`,
`i d i o t`, `idiiiot`, `id*ot`. Such spellings are read as a noisy channel.
Every character of a suspicious word spans a lattice of letters it may stand
for; Viterbi decoding picks the reading that a character model of the corpus
finds likeliest. Restored words are then scored by what labelled documents
teach: the share of toxic documents among those with a word, or with any word
that begins alike.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.batches import map_texts

# Letters that a character is written for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou", "#": "aeiou",
}
# Characters the model tells apart: word boundary, then lower-case Latin letters; all others are alike.
LETTERS = " " + "".join(c for c in map(chr, range(97, 0x180)) if c.islower() and c.lower() == c)
CODE = {c: i for i, c in enumerate(LETTERS)}
OTHER = len(LETTERS)
KINDS = OTHER + 1

PLAIN = re.compile(r"[^\W\d_]+")
DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
SUSPICIOUS = re.compile(r"[^\W\d_][\d@$!|+(€*#]|[\d@$!|+(€*#][^\W\d_]|([^\W\d_])\1\1|[^\W\d_][.\-_~][^\W\d_]")
DECORATION = re.compile(r"^[^\w$@!]+|\W+$")
SPACED = re.compile(r"(?<!\S)(?:\S[ ._\-]){2,}\S(?!\S)")
SUBSTITUTED, DROPPED = math.log(0.05), math.log(0.2)
KNOWN_WORDS = 60_000
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D)


def _code_table() -> np.ndarray:
    table = np.full(0x181, OTHER, dtype=np.int64)
    for point in range(0x180):
        low = chr(point).lower()
        table[point] = CODE.get(low, OTHER) if chr(point).isalpha() else 0
    return table


def _pieces(texts: Iterable[str | None], size: int = 100_000) -> Iterator[str]:
    """All texts, two spaces around each, in pieces of about `size` characters that share two with the next."""
    waiting, n = ["  "], 0
    for text in texts:
        for at in range(0, len(text or ""), size):
            waiting.append(text[at:at + size])
            n += size if len(text) > at + size else len(text) - at
            if n >= size:
                piece = "".join(waiting)
                yield piece
                waiting, n = [piece[-2:]], 0
        waiting.append("  ")
    yield "".join(waiting)


def count_characters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of each character after any two others, over all words of all documents.

    The driver gets one row per triple seen: at most KINDS cubed, whatever the corpus holds.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, totals = _code_table(), np.zeros(KINDS**3, dtype=np.int64)
        for frame in frames:
            for piece in _pieces(frame["text"]):
                points = np.frombuffer(piece.encode("utf-32-le", "replace"), dtype="<u4")
                codes = table[np.minimum(points, 0x180)]
                np.add.at(totals, (codes[:-2] * KINDS + codes[1:-1]) * KINDS + codes[2:], 1)
        seen = np.flatnonzero(totals)
        yield pd.DataFrame({"triple": seen, "n": totals[seen]})

    seen = (
        docs.select(F.col(text).alias("text")).mapInPandas(batches, "triple bigint, n bigint")
        .groupBy("triple").agg(F.sum("n").alias("n")).collect()
    )
    triples = np.zeros((KINDS, KINDS, KINDS))
    for row in seen:
        triples.flat[row.triple] = row.n
    singles = (triples.sum((0, 1)) + 1) / (triples.sum() + KINDS)
    pairs = (triples.sum(0) + 5 * singles) / (triples.sum((0, 2))[:, None] + 5)
    return np.log((triples + 5 * pairs[None]) / (triples.sum(2, keepdims=True) + 5)).astype(np.float32)


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest reading of a lower-cased disguised word; spaces part words."""
    # Each step of the lattice: (letters read, cost of reading them so).
    steps: list[list[tuple[str, float]]] = []
    for found in re.finditer(r"(.)\1*", word, re.S):
        char, times = found[1], len(found[0])
        if char.isalpha():
            # A drawn-out letter stands for one or two.
            steps.append([(char * n, 0.0 if n == times else DROPPED) for n in range(1, min(times, 2) + 1)])
        else:
            options = [(letter, SUBSTITUTED) for letter in STANDS_FOR.get(char, "")]
            # A sign that may stand for a letter is seldom there for nothing.
            steps += [options + [("", 2 * SUBSTITUTED if options else DROPPED), (" ", SUBSTITUTED)]] * min(times, 3)
    # What was read is a chain of (earlier chain, letters), so that long strings take no longer per character.
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for options in [*steps, [(" ", 0.0)]]:
        ahead: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (cost, read) in best.items():
            for letters, extra in options:
                x, y, total = a, b, cost + extra
                for letter in letters:
                    code = CODE.get(letter, OTHER)
                    total += float(model[x, y, code])
                    x, y = y, code
                if (x, y) not in ahead or ahead[x, y][0] < total:
                    ahead[x, y] = (total, (read, letters))
        best = ahead
    chain, parts = max(best.values(), key=lambda reading: reading[0])[1], []
    while chain:
        chain, letters = chain
        parts.append(letters)
    return "".join(reversed(parts)).strip()


def restored_words(text: str | None, model: np.ndarray, known: dict[str, tuple[str, ...]]) -> set[str]:
    """The different words of a text, lower-cased and restored. `known` keeps earlier readings."""
    low = (text or "").lower()
    found: set[str] = set()
    tokens = set(low.split())
    tokens.update(m[0] for m in SPACED.finditer(low))
    for token in tokens:
        words = known.get(token)
        if words is None:
            words = tuple(PLAIN.findall(token))
            bare = DECORATION.sub("", token)
            if not bare.isalpha() or DRAWN_OUT.search(bare):
                if " " in bare or SUSPICIOUS.search(bare):
                    words += tuple(restore(bare, model).split())
            if len(known) > KNOWN_WORDS:
                known.clear()
            known[token] = words
        found.update(words)
    return found


def beginnings(word: str) -> list[str]:
    """The word itself, marked by its end, and how it begins."""
    return [word + " ", *(word[:n] for n in range(3, min(len(word), 9) + 1))]


@dataclass
class ToxicityModel:
    characters: np.ndarray
    shares: dict[str, float]
    usual: float

    def score(self, text: str | None, known: dict, scores: dict[str, float]) -> float:
        """Probability that the text is toxic: that of its most telling word."""
        most = self.usual
        for word in restored_words(text, self.characters, known):
            share = scores.get(word)
            if share is None:
                share = max(self.shares.get(part, 0.0) for part in beginnings(word))
                if len(scores) > KNOWN_WORDS:
                    scores.clear()
                scores[word] = share
            most = max(most, share)
        return most


def fit_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "toxic",
                 max_labelled: int = 20_000) -> ToxicityModel:
    """Learns characters from all `docs`, and telling words from `labelled` rows (text, 0 or 1).

    Of more than about `max_labelled` rows an even share is used, chosen by a
    hash of the text; of texts that are nearly the same one counts. A beginning counts as
    telling only if chance does not explain it among all those looked at.
    Without toxic examples every score is the same.
    """
    characters = count_characters(docs, text)
    given = labelled.select(F.col(text).alias("text"), F.col(label).alias("toxic")).where("text IS NOT NULL AND toxic IS NOT NULL")
    rows = given.count()
    part = given.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_labelled / max(rows, 1))))

    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict = {}
        for frame in frames:
            found = [restored_words(t, characters, known) for t in frame["text"]]
            likeness = np.array([_likeness(w) for w in found], dtype=np.int64).reshape(-1, 3)
            yield pd.DataFrame({
                "toxic": frame["toxic"], "words": [" ".join(sorted(w)) for w in found],
                "like_0": likeness[:, 0], "like_1": likeness[:, 1], "like_2": likeness[:, 2],
            })

    restored = part.select("text", F.col("toxic").cast("int").alias("toxic")).mapInPandas(
        words, "toxic int, words string, like_0 bigint, like_1 bigint, like_2 bigint"
    )
    # Words that one much-copied text happens to use would pass for telling ones.
    for key in ("like_0", "like_1", "like_2"):
        # Whichever comes first in order, so that the outcome is the same in every run.
        first = F.min(F.struct("toxic", "words", "like_0", "like_1", "like_2")).alias("first")
        restored = restored.groupBy(key).agg(first).select("first.*")
    restored = restored.checkpoint()
    n_toxic, n_all = restored.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()

    def count_parts(wanted: set[str] | None):
        def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen: Counter[str] = Counter()
            for frame in frames:
                for line in frame["words"]:
                    parts = {p for word in line.split() for p in beginnings(word)}
                    seen.update(parts if wanted is None else parts & wanted)
            yield pd.DataFrame({"part": list(seen.keys()), "n": list(seen.values())}).astype({"part": str, "n": "int64"})
        return batches

    def totals(frame: DataFrame, wanted: set[str] | None = None) -> DataFrame:
        return frame.mapInPandas(count_parts(wanted), "part string, n bigint").groupBy("part").agg(F.sum("n").alias("n"))

    # Both tables are bounded by the words of `max_labelled` texts.
    toxic = {r.part: r.n for r in totals(restored.where("toxic = 1")).where("n >= 3").collect()}
    clean = {r.part: r.n for r in totals(restored.where("toxic = 0"), set(toxic)).collect()}
    usual = n_toxic / n_all if n_all else 0.0
    return ToxicityModel(characters, telling_shares(toxic, clean, usual), usual)


def _likeness(words: set[str]) -> list[int]:
    """Three keys, at least one of which two nearly equal sets of words very likely share."""
    hashes = np.array([zlib.crc32(w.encode("utf-8", "replace")) for w in words] or [0], dtype=np.uint64)
    least = [int((hashes * np.uint64(odd) & np.uint64(0x7FFFFFFF)).min()) for odd in MULTIPLIERS]
    return [a << 31 | b for a, b in zip(least[::2], least[1::2])]


def telling_shares(toxic: dict[str, int], clean: dict[str, int], usual: float) -> dict[str, float]:
    """Per beginning that occurs in toxic texts more than chance explains: its share of toxic texts.

    If one word makes up most of a beginning's toxic texts, the beginning is
    judged by the rest: it says nothing about other words.
    """
    # Toxic texts are longer than others on average, so chance favours them somewhat.
    chance = min(0.5, 2 * usual)
    needed = math.log(max(len(toxic), 2)) + 3
    main: dict[str, str] = {}
    for word in toxic:
        if word.endswith(" "):
            for part in beginnings(word[:-1])[1:]:
                if toxic[word] > toxic.get(main.get(part, ""), 0):
                    main[part] = word
    shares = {}
    for part, bad in toxic.items():
        good = clean.get(part, 0)
        word = main.get(part, "")
        if 2 * toxic.get(word, 0) > bad:
            bad, good = bad - toxic[word], max(0, good - clean.get(word, 0))
        share = bad / max(bad + good, 1)
        if share > chance:
            gain = bad * math.log(share / chance) + (good * math.log((1 - share) / (1 - chance)) if good else 0.0)
            if gain > needed:
                shares[part] = (bad + usual) / (bad + good + 1)
    return shares


def with_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` of each document and its `toxicity` from 0 to 1. A null text is an empty one."""

    def start():
        known, scores = {}, {}
        return lambda texts: (None, [pa.array([model.score(t, known, scores) for t in texts], pa.float64())])

    return map_texts(docs, keep, text, "toxicity double", start)


def held_out(doc_id: str = "doc_id", folds: int = 3) -> Column:
    """Whether a document's label is set aside for judging the model."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)) == 1, F.lit(False))


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labels that are not held out."""
    return fit_toxicity(docs, docs.select("doc_id", "text").join(labels.select("doc_id", "toxic").where(~held_out()), "doc_id"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below `threshold`, with the columns of `docs`."""
    model, place = learn_from_labels(docs, labels), docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, scores = {}, {}
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield part.filter(pa.array([model.score(t, known, scores) < threshold for t in part.column(place).to_pylist()], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
