"""The corpus operators applied to whole tables of a folder.

Each function takes (spark, tables_dir) and returns one row per document,
page or piece with the outcome of an operator in short form: counts, digests
and decisions instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    decontamination, language_model, licenses, packing, quality, sentence_pieces, shards, simhash, toxicity, vector_codes, warc,
)
from staylens.llm.joins import broadcast_if_small
from staylens.sources import read_table


# The vocabulary's only control string.
SPECIAL = {"<|endoftext|>": 50256}


def _ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside passages of benchmark items, and which items."""
    found = decontamination.find_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc_id", "n_words", decontamination.words_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its shard of 16 and its place there after a uniform shuffle."""
    shuffled = shards.shuffle_into_shards(read_table(spark, tables_dir, "documents"), n_shards=16)
    text = F.coalesce("text", F.lit(""))
    return shuffled.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the measures that the rules look at, and whether it is kept."""
    measured = quality.measure(read_table(spark, tables_dir, "documents")).selectExpr("row.doc_id", "* EXCEPT (row)")
    voted = quality.with_votes(measured).checkpoint()
    judged = quality.with_verdict(quality.with_quality(voted, quality.fit_accuracies(voted)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document with a license notice and license: its notices and the closest match."""
    return licenses.licenses_by_document(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id of its near-duplicate group."""
    prints = simhash.with_fingerprints(read_table(spark, tables_dir, "documents"), ["doc_id"]).checkpoint()
    return simhash.near_duplicate_groups(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def packed_documents(docs: DataFrame) -> DataFrame:
    """Per piece of a document: its tokens' place in the text and in a training sequence of 1,024."""
    pieces = packing.token_pieces(docs, _ranks_file(), ["doc_id"], special=SPECIAL)
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`packed_documents` of the whole table."""
    return packed_documents(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how likely it is toxic, learned from the labels of two documents in three."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    scored = toxicity.with_toxicity(docs, toxicity.learn_from_labels(docs, labels), ["doc_id"])
    return scored.select(
        "doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its record as read back from the archives it was written to."""
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"))
    return warc.read_records(archives).drop("url", "payload")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: log10 probability by word counts and by the attention model, learned from four documents in five."""
    scored = language_model.score_documents(
        read_table(spark, tables_dir, "documents"), ~toxicity.held_out(folds=5), _ranks_file()
    )
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number and digest of its SentencePiece ids, and the digest of the text they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.encode_texts(read_table(spark, tables_dir, "documents"), model_file, ["doc_id"])
    return sentence_pieces.decode_ids(encoded, model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its code, what the code loses, and that loss summed over all vectors with its label."""
    vectors = read_table(spark, tables_dir, "embeddings")
    books = vector_codes.fit_codebooks(vectors)
    coded = vector_codes.with_codes(vectors, books, ["vec_id", "label"]).checkpoint()
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    return coded.join(broadcast_if_small(sums), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.digest(books)).alias("codebooks_sha256"),
    )
