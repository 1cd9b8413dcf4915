"""Corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import blocked_search, filter_orders, histogram_packing, line_templates, mixing, \
    page_text, pattern_packing, personal_data, simhash, toxicity, vantage_search, web_archive, \
    weighted_sampling
from emporium.sources.tables import read_parquet_table


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_parquet_table(spark, folder, "documents"),
                                           shingle_words=3, radius=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    return mixing.words_taken(*mixing.mix(read_parquet_table(spark, folder, "documents")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pattern_packing.pack(read_parquet_table(spark, folder, "documents"), tokenizer_file())


HELD_OUT_FOLDS = 5


def _held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_FOLDS == 0


def scored_for_toxicity(spark: SparkSession, docs: DataFrame, folder: str, name: str = "score") -> DataFrame:
    """The documents with their score as column ``name``, from a model fitted on the folder's labels."""
    labels = read_parquet_table(spark, folder, "labels").where(~_held_out())
    labelled = read_parquet_table(spark, folder, "documents")
    return toxicity.with_toxicity(docs, toxicity.fit(labelled, labels), name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and the label it predicts."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    return scored_for_toxicity(spark, docs, folder).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.without_boilerplate(read_parquet_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    vectors = vantage_search.usable_vectors(
        read_parquet_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return vantage_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record as read back from the web archives that it was written to."""
    return web_archive.archive_round_trip(read_parquet_table(spark, folder, "pages"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, its likeness to an edited text and to the next document."""
    found = weighted_sampling.edited_and_next(read_parquet_table(spark, folder, "documents"))
    own, edited = F.col("fingerprint"), F.col("edited_fingerprint")
    return found.select(
        "doc_id", F.col("n_chars").cast("long"), "edited_sha256",
        weighted_sampling.as_text(own).alias("fingerprint"),
        weighted_sampling.as_text(edited).alias("edited_fingerprint"),
        weighted_sampling.likeness(own, edited).alias("near_edited"),
        weighted_sampling.likeness(own, F.col("next_fingerprint")).alias("near_next"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in every document, as counts and spans."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.personal_data(docs, personal_data.fit_secrets(docs))
    base = F.concat(*personal_data.KINDS)
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(F.encode(personal_data.as_text(base), "UTF-8"), 256).alias("base_sha256"),
        personal_data.as_text(F.concat(base, "secret")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    texts = page_text.main_texts(read_parquet_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove per language, for every order in which they can run."""
    counts = filter_orders.failure_counts(read_parquet_table(spark, folder, "documents"),
                                          read_parquet_table(spark, folder, "labels"))
    return filter_orders.filter_interactions(counts, "ABCDE", ["good_lost", "toxic_lost"])


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return blocked_search.ranked_documents(read_parquet_table(spark, folder, "documents"),
                                           read_parquet_table(spark, folder, "benchmark"))


def packed_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 1024 byte-level tokens."""
    return histogram_packing.pack(read_parquet_table(spark, folder, "documents"),
                                  tokenizer_file(name="byte_bpe_50k.tiktoken"))
