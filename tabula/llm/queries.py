"""The text operators over whole tables, with their production parameters.

Every function takes the session and the folder of the tables and returns the
full result. Ids of documents stay whole numbers; texts and spans are reported
by digests, which are cheap to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm import (decontamination, language, packing, personal_data, quality, repeated_text, repetition, simhash,
                        token_alignment, training_order, url_templates, web_text)
from tabula.llm.common import held_out, joined_sha256, stored
from tabula.llm.encoders import tokenizer_file
from tabula.session import new_sandbox
from tabula.sources.tables import read_table

# Changes the training order without changing the sequences.
ORDER_SEED = 20240131


def training_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards in training order and list every sequence in them.

    One row per slot: shard, byte offset and CRC-32 of the ids, read back from the files.
    """
    path = new_sandbox(spark, "shards").path("tokens")
    written = training_order.write_shards(
        read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"), path, seed=ORDER_SEED)
    if not written:
        return spark.createDataFrame([], "slot long, shard int, byte_offset long, ids_crc32 long")
    return training_order.read_shards(spark, path, with_ids=False).drop("ids")


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses when strings of 100 bytes that start earlier are removed."""
    return repeated_text.remove_repeats(read_table(spark, sf_dir, "documents")).drop("kept")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document by trees fitted on the labelled ones outside the held-out fold."""
    docs = read_table(spark, sf_dir, "documents")
    scored = quality.score_quality(docs, quality.train(docs, read_table(spark, sf_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document by compression with dictionaries from outside the held-out fold."""
    docs = read_table(spark, sf_dir, "documents")
    found = language.identify_language(docs, language.train(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, radius=2)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, sf_dir, "pages")
    return web_text.extract_text(pages, keep=("url",)).select("page_id", "url", "text", "n_chars")


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    return repetition.repetition_rules(read_table(spark, sf_dir, "documents"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document, the items found by a digest of their ids."""
    found = decontamination.find_contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the fixed formats, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))

    def count(kind: int, name: str):
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{name}")

    counts = [count(*kind) for kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text(F.col("fixed")), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("spans")).alias("spans"))


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, the groups by a digest."""
    parts = token_alignment.align_tokens(read_table(spark, sf_dir, "documents"),
                                         (tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")))
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    # Only texts so long that they were divided have several rows and need their groups once more.
    divided = F.col("row_id").isNotNull()
    parts = stored(parts.select("doc_id", "row_id", "part", *counts, F.when(~divided, F.sha2("groups", 256)).alias("groups_sha256"),
                                F.when(divided, F.col("groups")).alias("groups")), "alignments")
    digest = F.when(F.col("n_a") > 0, F.col("groups_sha256")).otherwise("").alias("groups_sha256")
    long = parts.where(divided)
    sums = long.groupBy("row_id").agg(F.first("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in counts])
    digests = joined_sha256(long, "row_id", "part", "groups", ";", "groups_sha256")
    return (parts.where(~divided).select("doc_id", *counts, digest)
            .unionByName(sums.join(digests, "row_id").select("doc_id", *counts, digest)))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to crawl the URL of every page, and the rule that says so if one does."""
    return url_templates.judge_urls(read_table(spark, sf_dir, "pages"))
