"""One job per corpus operator, each over a whole table of a folder, with its production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.llm import contamination, hidden_markov, languages, licenses, near_duplicates, personal_data, quality, repeated_passages, similar_sets, spelling, web_archive, whitening
from crashcast.llm.byte_pairs import Codec
from crashcast.sources.tables import read_table
from crashcast.sources.workspace import new_folder

VOCABULARY = "byte_bpe_50k.json"


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3,
                                                 max_distance=3)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    codec = Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = documents.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return (encoded.withColumn("decoded", codec.decode(F.col("ids")))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))


def _fold(divisor: int = 5):
    """Remainder of the CRC-32 of a document's id, which decides what a model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document when strings of 200 bytes that start anywhere else are removed."""
    return repeated_passages.without_repeats(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a hidden Markov model, next to that of single words.

    A fifth of the documents is held out of training.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = hidden_markov.scores(documents, "crc32(cast(cast(doc_id as string) as binary)) % 5 != 1")
    return scores.select("doc_id", (_fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model learned from four fifths of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = languages.fit(documents.where(_fold() != 0))
    return (documents.select("doc_id", (_fold() == 0).alias("held_out"), model.predict(F.col("text")).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.ambiguous"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    return quality.quality(read_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence statement in every document."""
    return licenses.document_licenses(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a new web archive and report what reading it back gives."""
    pages = read_table(spark, tables_dir, "pages")
    folder = new_folder(spark, "web-archive")
    web_archive.write_archive(pages, folder)
    kind = pages.schema["page_id"].dataType
    return web_archive.archived_payloads(spark, folder).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with up to eight edits in a hundred characters."""
    return contamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the patterns' finds, and all spans."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = documents.select("doc_id", personal_data.fit(documents).spans(F.col("text")).alias("all"))
    found = found.withColumn("base", F.filter("all", lambda s: s["by_pattern"]))
    places = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(places("base").cast("binary"), 256).alias("base_sha256"), places("all").alias("spans"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, of which 85 in a hundred are shared."""
    return similar_sets.similar_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen leading whitened components of every embedding."""
    return whitening.whitened(read_table(spark, tables_dir, "embeddings"), components=16)


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of seven letters or more, with the usual spelling of each."""
    return spelling.spelling_variants(read_table(spark, tables_dir, "documents"), shortest=7, least=2, ratio=10)
