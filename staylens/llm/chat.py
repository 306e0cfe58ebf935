"""Chat formatting with a round trip: what is rendered can be read back exactly.

A turn is written as

    ### user
    text
    </turn>

Texts may contain `### ` or `</turn>` themselves. A conversation is first
rendered as it is and parsed again; if the parser does not return the very
same turns, its texts are escaped (one more backslash before each control
string) and parsed once more. Every conversation reads back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(### |</turn>)"
END = "\n</turn>\n"


def escape(text: Column) -> Column:
    """Puts one more backslash before every control string."""
    return F.regexp_replace(text, r"(\\*)" + CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    """Takes one backslash from before every control string that has any."""
    return F.regexp_replace(text, r"\\(\\*)" + CONTROL, "$1$2")


def _render(turns: str, write) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), write(t["text"]), F.lit(END))), "")


def _header(turn: Column) -> Column:
    # Roles are URL-encoded, so a role with a line break stays on its line.
    return F.concat(F.lit("### "), F.url_encode(turn["role"]), F.lit("\n"))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    parts = F.split(formatted, END, -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        F.url_decode(F.substring_index(F.substring(part, 5, 2**31 - 1), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(part, r"^[^\n]*\n", "")).alias("text"),
    ))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, `turns`, `formatted` and `loss_spans`.

    `loss_spans` lists (start, length) of each assistant text inside
    `formatted`, in characters from 0: the parts a model is trained to
    produce. Turns are ordered by number, then role, then text, a missing
    number first; a null role or text counts as empty. Repeated rows are
    repeated turns, and rows without an id form one conversation.
    """
    grouped = (
        turns.groupBy(F.col(conversation))
        .agg(F.array_sort(F.collect_list(F.struct(
            F.coalesce(F.col(turn).cast("long"), F.lit(-(2**63))).alias("n"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ))).alias("turns"))
        .select(conversation, F.expr("transform(turns, t -> struct(t.role, t.text))").alias("turns"))
    )
    plain = grouped.withColumn("plain", _render("turns", lambda t: t))
    chosen = plain.withColumn("escaped", parse(F.col("plain")) != F.col("turns")).withColumn(
        "formatted", F.when(F.col("escaped"), _render("turns", escape)).otherwise(F.col("plain"))
    )
    lengths = F.transform("turns", lambda t: F.struct(
        F.length(_header(t)).alias("head"),
        F.when(F.col("escaped"), F.length(escape(t["text"]))).otherwise(F.length(t["text"])).alias("body"),
        (t["role"] == "assistant").alias("learned"),
    ))
    return chosen.withColumn("lengths", lengths).select(
        conversation, "turns", "formatted",
        F.expr(
            "aggregate(lengths, struct(0L AS upto, CAST(array() AS array<struct<start: bigint, length: bigint>>) AS spans),"
            f" (a, t) -> struct(a.upto + t.head + t.body + {len(END)} AS upto,"
            " CASE WHEN t.learned THEN concat(a.spans, array(struct(a.upto + t.head AS start, CAST(t.body AS bigint) AS length)))"
            " ELSE a.spans END AS spans)).spans"
        ).alias("loss_spans"),
    )


def learned_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss spans, unescaped and joined without anything between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(F.col(formatted), (s["start"] + 1).cast("int"), s["length"].cast("int"))
    )), "")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of formatted conversations, all read back from the rendered text."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("turns"), learned_text().alias("learned")
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
