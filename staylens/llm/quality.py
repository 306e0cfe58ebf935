"""Document quality by weak supervision: rules vote, their accuracy is learned.

Each rule looks at one property of a text and votes *good*, *bad* or abstains.
No rule has a veto. Bad documents are bad in different ways, so the model has
one class of good documents and one class per kind of fault;
expectation-maximisation over all documents estimates how often each rule
votes right in each class, and a document's posterior probability of being
good weighs its votes by that. The votes are the only teacher: no labels are
needed.

Only counts per vote pattern (at most 3 to the number of rules) reach the
driver. Everything else is built-in expressions on each row.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8

# Rule: what it measures, good up to, bad from. Between the two bounds the
# rule abstains.
RULES: dict[str, tuple[str, float, float]] = {
    "symbols": ("n_symbols / n_words", 0.1, 0.3),
    "repeated_windows": ("n_repeat_words / n_words", 0.2, 0.3),
    "few_distinct_words": ("n_words / n_distinct_words", 6.0, 12.0),
    "exclamations": ("n_exclamations / n_words", 0.1, 0.3),
    "capitals": ("3 * n_capital_runs / n_words", 0.3, 0.6),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.3, 0.5),
    "word_length": ("abs(word_chars / n_words - 6.5)", 4.5, 6.0),
}

# The model's classes: good documents, then one kind of fault per rule.
Model = list[tuple[float, list[float]]]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: `row` (its columns as a struct) and its measures.

    Words are runs of characters other than ASCII white space. `n_repeat_words`
    counts words inside any window of eight words that occurs twice or more in
    the text, `n_dup_lines` the lines with a word that equal an earlier line.
    A null text counts as one without words. Work per document grows as
    n log n with its length at worst, and no text leaves its row.
    """
    words = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("t")
    ).select("row", "t", F.array_remove(F.split("t", SPACES), "").alias("words"),
             F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = words.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.regexp_count("t", F.lit("!")).cast("long").alias("n_exclamations"),
        F.regexp_count("t", F.lit("[A-Z]{3}")).cast("long").alias("n_capital_runs"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("windows"),
    )
    plain = [c for c in hashed.columns if c != "windows"]
    # Hashes of 2, 4, then 8 words from each position on, each from two of the last.
    for step in (1, 2, 4):
        hashed = hashed.select(
            *plain, F.expr(f"transform(windows, (h, i) -> xxhash64(h, get(windows, i + {step})))").alias("windows")
        )
    windows = hashed.select(*plain, F.expr(f"slice(windows, 1, greatest(0, size(windows) - {WINDOW - 1}))").alias("windows"))
    # Only texts with a repeated window pay for sorting their windows.
    ordered = windows.select(*plain, F.expr(
        "CASE WHEN size(array_distinct(windows)) < size(windows)"
        " THEN sort_array(transform(windows, (h, i) -> struct(h, i))) END"
    ).alias("ordered"))
    starts = ordered.select(*plain, F.expr(
        "sort_array(transform(filter(ordered, (x, i) ->"
        " coalesce(x.h = get(ordered, i - 1).h, false) OR coalesce(x.h = get(ordered, i + 1).h, false)), x -> x.i))"
    ).alias("starts"))
    return starts.select(*plain, F.expr(
        "coalesce(aggregate(starts, struct(0L AS n, 0 AS upto),"
        f" (a, s) -> struct(a.n + s + {WINDOW} - greatest(s, a.upto) AS n, s + {WINDOW} AS upto)).n, 0L)"
    ).alias("n_repeat_words"))


def with_votes(measured: DataFrame) -> DataFrame:
    """Adds `votes`, a character per rule: 1 for good, 0 for bad, - where it abstains.

    Every rule abstains on a text without words.
    """
    votes = [
        F.expr(f"CASE WHEN n_words = 0 THEN '-' WHEN {m} <= {good} THEN '1' WHEN {m} >= {bad} THEN '0' ELSE '-' END")
        for m, good, bad in RULES.values()
    ]
    return measured.withColumn("votes", F.concat(*votes))


def fit_accuracies(voted: DataFrame, rounds: int = 50) -> Model:
    """Per class its share of documents and, per rule, how often it votes good there.

    Expectation-maximisation over the counts of vote patterns. It starts from
    rules that rarely blame a good document and from faults that one rule
    each recognises, which fixes what the classes mean. An empty table
    returns that start.
    """
    patterns = [(r.votes, r["count"]) for r in voted.groupBy("votes").count().collect()]
    rules = range(len(RULES))
    model = start = [(0.8, [0.99 for _ in rules])] + [
        (0.2 / len(RULES), [0.1 if r == kind else 0.95 for r in rules]) for kind in rules
    ]
    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        shares = [(_class_shares(votes, model), votes, n) for votes, n in patterns]
        fitted = []
        for c, (_, guess) in enumerate(start):
            size = sum(share[c] * n for share, _, n in shares)
            rates = []
            for r in rules:
                cast = [(share[c] * n, votes[r] == "1") for share, votes, n in shares if votes[r] != "-"]
                # Ten imagined votes at the starting rate keep every rate inside (0, 1).
                rates.append((10 * guess[r] + sum(w for w, good in cast if good)) / (10 + sum(w for w, _ in cast)))
            fitted.append(((1 + size) / (len(model) + total), rates))
        model = fitted
    return model


def _class_shares(votes: str, model: Model) -> list[float]:
    """How likely each class is, given the votes."""
    logs = [
        math.log(share) + sum(math.log(p if v == "1" else 1 - p) for v, p in zip(votes, rates) if v != "-")
        for share, rates in model
    ]
    weights = [math.exp(x - max(logs)) for x in logs]
    return [w / sum(weights) for w in weights]


def with_quality(voted: DataFrame, model: Model) -> DataFrame:
    """Adds `p_good`, the probability that a document is good given its votes."""
    patterns = map("".join, product("01-", repeat=len(RULES)))
    lines = [(votes, _class_shares(votes, model)[0]) for votes in patterns]
    return voted.join(F.broadcast(voted.sparkSession.createDataFrame(lines, "votes string, p_good double")), "votes")


def with_verdict(judged: DataFrame, min_words: int = 20, max_repeat_percent: int = 30,
                 min_probability: float = 0.5) -> DataFrame:
    """Adds `base_failed` (too short or too repetitive) and `kept`."""
    return judged.withColumn(
        "base_failed",
        F.expr(f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability))


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with the columns of `docs`.

    The texts are measured twice, once to learn and once to filter, rather
    than written out between. Repeated rows pass or fail alike.
    """
    voted = with_votes(measure(docs, text))
    judged = with_verdict(with_quality(voted, fit_accuracies(voted)))
    # A filter on the verdict alone would be moved to the scan, where every
    # measure is spelled out again for each use. It cannot pass a row number.
    return judged.select("row", "kept", F.monotonically_increasing_id().alias("n")).where("kept AND n >= 0").select("row.*")
