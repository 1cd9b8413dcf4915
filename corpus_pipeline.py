"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents, so a failed run can
resume at the last finished stage. Documents may have further columns of any
name. Rows without a text, without a doc_id, or with one that other rows share are
documents like others; repeated rows are copies, of which one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import jobs, line_templates, mixing, pattern_packing, simhash
from emporium.session import new_run_dir
from emporium.sources.tables import read_parquet_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, taught by the folder's labels, does not reject."""
    name = "toxicity"
    while name in docs.columns:
        name += "_"
    return jobs.scored_for_toxicity(spark, docs, folder, name).where(F.col(name) < 0.5).drop(name)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    return line_templates.without_boilerplate(docs, count=None)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_duplicates(docs, shingle_words=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """What a mix by source weight takes from each document."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pattern_packing.pack(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_parquet_table(spark, folder, "documents")
    out = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{out}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
