"""Prepare the documents table for training: filter, deduplicate, decontaminate, redact and encode.

Every stage takes the session, the documents that the stage before has kept
and the folder of tables.  All but the last return the columns of the documents table.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.llm import contamination, languages, near_duplicates, personal_data
from crashcast.llm.byte_pairs import Codec
from crashcast.llm.queries import VOCABULARY
from crashcast.sources.tables import read_table
from crashcast.sources.workspace import new_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; null texts and texts without a letter go."""
    model = languages.fit(docs)
    return docs.where(model.predict(F.col("text"))["lang"] != languages.UNDETERMINED)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates: 3-word shingles, at most 3 differing bits."""
    return near_duplicates.without_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place; ``n_chars`` follows the new text."""
    redacted = docs.withColumn("text", personal_data.fit(docs).redact(F.col("text")))
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    codec = Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = docs.select("doc_id", "lang", "source", "text", codec.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids",
                          (codec.decode(F.col("ids")) == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
