"""Benchmark decontamination: which documents contain passages of test items.

A passage is a window of ten consecutive words of an item (all its words if
it has fewer). A document holds a window only if it holds the window's rarest
word, so documents are joined with one word per window: the one that the
corpus uses least. Length and position bounds then discard windows that would
reach over the document's ends, and the words themselves are compared.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.joins import broadcast_if_small

WINDOW = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# No text yields this word, as a line feed separates words.
END = "\n"


def words(text: Column) -> Column:
    """Lower-cased (A-Z only) runs of ASCII letters, digits and non-ASCII characters."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row per different window: its words and the ids of the items with it.

    Items without a word have no window.
    """
    split = items.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("words"))
    return (
        split.where(F.size("words") > 0)
        .select("item", F.explode(F.expr(
            f"transform(sequence(1, greatest(1, size(words) - {WINDOW - 1})), i -> slice(words, i, {WINDOW}))"
        )).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def rarest_words(windows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """`windows` with the word of each that the documents use least, and its place.

    Windows with a word that no document has are left out: they occur nowhere.
    """
    vocabulary = broadcast_if_small(windows.select(F.explode("window").alias("word")).distinct().checkpoint())
    counts = (
        docs.select(F.explode(words(F.col(text))).alias("word"))
        .join(vocabulary, "word")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    placed = windows.select("window", "items", F.posexplode("window").alias("place", "word"))
    return (
        placed.join(counts, "word")
        .groupBy("window")
        .agg(F.min(F.struct("n", "word", "place")).alias("rarest"), F.first("items").alias("items"),
             F.count(F.lit(1)).alias("known"))
        .where(F.col("known") == F.size("window"))
        .select("window", "items", "rarest.word", "rarest.place")
    )


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Per document: the columns `keep`, `n_words`, `passages` and `items`.

    `passages` lists the (start, length) of every window found, in words;
    `items` the ids of the items they belong to, as text. Documents without
    words or passages have empty lists; a null text has no words. Repeated
    documents and items are each looked at; an item without an id marks words
    but is not listed.
    """
    index = rarest_words(item_windows(items, item_id, item_text).checkpoint(), docs, text)
    # Every document also meets this entry once, so that none is missing from the result.
    every = docs.sparkSession.range(1).select(
        F.array().cast("array<string>").alias("window"), F.array().cast("array<string>").alias("items"),
        F.lit(END).alias("word"), F.lit(0).alias("place"),
    )
    index = broadcast_if_small(index.unionByName(every).checkpoint())
    kept = [F.col(c) for c in keep or []]
    # A word takes only its neighbours along, so that work grows with a text's length even if both sides are shuffled.
    looked_up = (
        docs.select(F.struct(F.monotonically_increasing_id(), *kept).alias("doc"), words(F.col(text)).alias("words"))
        .select("doc", "words", F.posexplode(F.concat("words", F.array(F.lit(END)))).alias("at", "word"))
        .selectExpr("doc", "CAST(size(words) AS BIGINT) AS n_words", "at", "word",
                    f"slice(words, greatest(at - {WINDOW - 1}, 0) + 1, {2 * WINDOW - 1}) AS near")
        .join(index, "word")
        .where("at >= place AND at - place + size(window) <= n_words")
        .where(f"slice(near, at - place - greatest(at - {WINDOW - 1}, 0) + 1, size(window)) = window")
        .select("doc", "n_words", "items", F.expr("struct(at - place AS start, size(window) AS length)").alias("passage"))
    )
    return (
        looked_up.groupBy("doc", "n_words")
        .agg(F.collect_set("passage").alias("passages"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .select(*[F.col("doc")[c].alias(c) for c in keep or []], "n_words",
                F.expr("filter(passages, p -> p.length > 0)").alias("passages"), "items")
    )


def words_hit(passages: str = "passages") -> Column:
    """How many words lie inside at least one passage."""
    return F.expr(
        f"CAST(size(array_distinct(flatten(transform({passages}, p -> sequence(p.start, p.start + p.length - 1))))) AS LONG)"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents without a passage of any item, with the columns of `docs`."""
    keyed = docs.select(F.struct("*").alias("row"), F.md5(F.coalesce(F.col(text), F.lit(""))).alias("digest"),
                        F.col(text).alias("text"))
    hit = find_passages(keyed, items, keep=["digest"]).where(F.size("passages") > 0)
    found = broadcast_if_small(hit.select("digest").distinct().checkpoint())
    return keyed.join(found, "digest", "left_anti").select("row.*")
