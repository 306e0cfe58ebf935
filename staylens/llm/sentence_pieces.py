"""Piece ids of texts from a SentencePiece model, and texts from piece ids.

Where no piece holds a space after another character, merges never reach over
the start of a word. So each different word is segmented once, with the spaces
before it, and its ids are put wherever it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from staylens.llm.batches import map_texts

# What models write for a space, and how a word starts.
MARK = "▁"
WORD = re.compile(" +[^ ]*")
# Words taken at a time, and different ones remembered from one time to the next.
BLOCK, KNOWN = 1 << 17, 1 << 18


@cache
def load_model(model_file: str) -> SentencePieceProcessor:
    """The model of a file, loaded once in each process."""
    return SentencePieceProcessor(model_file=model_file)


def splits_at_spaces(model: SentencePieceProcessor) -> bool:
    """Whether texts may be segmented word by word: no piece spans words, and spaces stay as they are."""
    pieces = (model.id_to_piece(i) for i in range(model.vocab_size()))
    return model.encode("a  b ") != model.encode("a b") and all(MARK not in piece.lstrip(MARK) for piece in pieces)


class WordTable:
    """The ids of every different word seen, end to end, and where each word's begin."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.model = model
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words, end to end, and how many each has."""
        if len(self.places) > KNOWN:
            self._clear()
        new = [word for word in dict.fromkeys(words) if word not in self.places]
        if new:
            # The model puts a space in front of any text but an empty one.
            found = self.model.encode([word[1:] for word in new], num_threads=1)
            found = [ids or [self.model.piece_to_id(MARK)] for ids in found]
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([*map(len, found)]))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32))
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        lengths = self.starts[at + 1] - self.starts[at]
        # Position in the table of each id: its word's start there, and how far it is into the word.
        into = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return self.ids[np.repeat(self.starts[at], lengths) + into], lengths


def encode_texts(docs: DataFrame, model_file: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` of each document and `ids`, the pieces of its whole text.

    Ids are those that the model's own `encode` gives, with no begin or end. A
    null or empty text has none. Each task keeps its own table of words, of
    bounded size, so nothing is shuffled and a lost task is simply run again.
    """
    if not splits_at_spaces(load_model(model_file)):
        raise ValueError(f"{model_file}: pieces may span words, or spaces are not kept")

    def start():
        table = WordTable(load_model(model_file))

        def encode(texts: list[str | None]) -> tuple[None, list[pa.Array]]:
            totals, parts = np.zeros(len(texts) + 1, np.int64), [np.zeros(0, np.int32)]
            rows: list[int] = []
            words: list[str] = []

            def look_up() -> None:
                ids, lengths = table.ids_of(words)
                parts.append(ids)
                totals[1:] += np.bincount(rows, lengths, len(texts)).astype(np.int64)
                rows.clear()
                words.clear()

            for row, text in enumerate(texts):
                found = map(itemgetter(0), WORD.finditer(" " + text.replace(MARK, " "))) if text else iter(())
                while block := [*islice(found, BLOCK)]:
                    words += block
                    rows += [row] * len(block)
                    if len(words) >= BLOCK:
                        look_up()
            look_up()
            return None, [pa.ListArray.from_arrays(pa.array(np.cumsum(totals), pa.int32()), pa.array(np.concatenate(parts)))]

        return encode

    return map_texts(docs, keep, text, "ids array<int>", start)


def decode_ids(encoded: DataFrame, model_file: str, made: str = "decoded") -> DataFrame:
    """`encoded` with its column `ids` turned back into the text `made`. Null `ids` stand for none."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file)
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            ids, ends = lists.flatten().to_numpy(), np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
            texts = [model.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    others = [c for c in encoded.columns if c != "ids"]
    named = encoded.select(*[F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(others)], "ids")
    schema = ", ".join(f"{name} {kind}" for name, kind in [*named.dtypes, ("text", "string")])
    return named.mapInArrow(decoded, schema).select(
        *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(others)], "ids", F.col("text").alias(made)
    )
