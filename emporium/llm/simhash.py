"""Near-duplicate documents by SimHash and ball hashing.

A document's fingerprint has 64 bits: each word shingle is hashed, and a bit is
set if more than half of the hashes set it. Documents whose fingerprints differ
in at most ``radius`` bits are linked, and links chain into groups.

Comparing all pairs would be quadratic. Instead the search meets in the middle:
each distinct fingerprint emits every value within half the radius of itself.
Two fingerprints within the radius always share such a value, so one shuffle on
the emitted values brings them together. A value has few possible emitters (65
for a radius of 2), however many copies of a document there are, because copies
are reduced to one fingerprint first.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from emporium.operators.components import connected_components
from emporium.operators.joins import spread_lookup
from emporium.session import shared_dir

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words."""
    # Bytes methods change case and find white space in ASCII only, as intended.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start:start + HASHES_AT_ONCE].astype("<u8").view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str, shingle_words: int, name: str) -> DataFrame:
    """Add each text's fingerprint as a long column."""
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, F.pandas_udf(fingerprints, LongType())(F.col(text)))


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """(src, dst) fingerprints within the radius, enough to connect every group."""
    if radius % 2:
        raise ValueError("the radius must be even, so that two halves meet in the middle")
    masks = [sum(1 << bit for bit in bits) for n in range(radius // 2 + 1)
             for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    near = F.transform(F.array(*[F.lit(m).cast("long") for m in signed]),
                       lambda m: m.bitwiseXOR(F.col("print")))
    emitted = prints.select("print", F.explode(near).alias("value"))
    # Emitters of one value are within the radius of each other, so linking
    # each to the smallest of them connects them all without forming pairs.
    smallest = F.min("print").over(Window.partitionBy("value"))
    return (emitted.select(F.col("print").alias("src"), smallest.alias("dst"))
            .where("src <> dst").distinct()
            .where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= radius))


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle_words: int, radius: int) -> DataFrame:
    """(doc_id, content, fingerprint, root, component_id) per row; ``root`` names the group itself."""
    shared_dir(docs.sparkSession)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("content"))
    printed = with_fingerprint(source, "text", shingle_words, "fingerprint") \
        .select("doc_id", "content", "fingerprint").checkpoint()
    prints = printed.groupBy(F.col("fingerprint").alias("print")).agg(
        F.min("doc_id").alias("first_id"))
    components = connected_components(_links(prints, radius))
    members = prints.join(components.withColumnRenamed("node", "print"), "print", "left") \
        .withColumn("root", F.coalesce("component", "print"))
    firsts = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = spread_lookup(members.select("print", "root"), firsts, ["root"], F.col("print")) \
        .select(F.col("print").alias("fingerprint"), "root", "component_id")
    return spread_lookup(printed, of_print, ["fingerprint"], F.col("doc_id"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row per input row: (doc_id, fingerprint, component_id).

    ``fingerprint`` is a long; ``component_id`` is the smallest doc_id that can
    be reached over links, the row's own included. NULL and empty texts have
    fingerprint 0 and form a group like any other. Repeated rows each get a
    row. A NULL doc_id gets the smallest id of its group, or NULL if the group
    has none. Other columns of ``docs`` are ignored; an empty table gives an
    empty result.
    """
    return _grouped(docs, doc_id, text, shingle_words, radius).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays.

    Groups follow from the texts alone, so unlike documents stay also where they
    share a doc_id or have none. Of rows with the same doc_id and text one stays.
    An empty table gives an empty result.
    """
    grouped = _grouped(docs, "doc_id", "text", shingle_words, radius)
    kept = grouped.groupBy("root").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")).alias("first")) \
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.content").alias("kept_content"))
    chosen = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"])
                       & (F.xxhash64(docs["text"]) == kept["kept_content"]), "left_semi")
    return chosen.dropDuplicates(["doc_id", "text"])
