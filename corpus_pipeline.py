"""A training corpus from raw documents, stage by stage.

Documents of uncertain language go; of each group of near duplicates one stays;
documents that contain benchmark passages go; personal data is masked; the rest
is packed into training sequences. Every stage reads what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm import decontamination, language, packing, personal_data, simhash
from tabula.llm.common import stored
from tabula.llm.encoders import tokenizer_file
from tabula.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key that also null and repeated ids have; only equal rows share it."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is clear; the dictionaries come from the documents themselves."""
    return language.keep_identified(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates; repeated rows count as duplicates."""
    rows = _keyed(docs)
    groups = simhash.near_duplicates(rows, shingle=3, radius=2, key="_row")
    first = groups.where("_row = component_id").select("_row").distinct()
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents of which a notable share is benchmark text."""
    rows = _keyed(docs)
    found = decontamination.find_contamination(rows, read_table(spark, sf_dir, "benchmark"), key="_row")
    bad = stored(found.where("contaminated").select("_row").distinct(), "contaminated")
    return rows.join(decontamination.if_small(bad), "_row", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by marks such as ``[EMAIL]``."""
    rows = _keyed(docs)
    masked = personal_data.redact(rows, personal_data.find_personal_data(rows, key="_row"), key="_row")
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token of the remaining documents in a training sequence."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
