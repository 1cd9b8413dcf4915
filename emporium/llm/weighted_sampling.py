"""Document fingerprints by consistent weighted sampling.

A text is a bag of terms, its words, each weighted by how often it occurs. For
each of ``SAMPLES`` samples, every unit of a term's weight has a hash of its own,
the same in every text, and the smallest hash of the text wins. So a term wins
with a probability in proportion to its weight, and a heavier term keeps the
hashes of a lighter one. The share of equal winners in two fingerprints
estimates the generalised Jaccard similarity of the texts, the sum of the smaller
weights over the sum of the larger, with a standard error of 0.06 at most.

Weights are whole numbers, so hashing each unit is exact, and for each it takes
less time than the logarithms that samples for fractional weights need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators.ordering import with_positions

SPACE = r"[\x20\x09-\x0D]+"
SAMPLES = 64


def fingerprints(texts: DataFrame) -> DataFrame:
    """(key, fingerprint) of (key, text): each key's winners as positive ints, one per sample.

    Rows with the same key count once; texts without words have no row. The
    texts are dealt out by key once, and all grouping then happens where they lie.
    """
    counted = texts.dropDuplicates(["key"]).select("key", F.explode(F.split("text", SPACE)).alias("word")) \
        .where("word <> ''").select("key", F.xxhash64("word").alias("term")) \
        .groupBy("key", "term").agg(F.count(F.lit(1)).alias("weight"))
    units = counted.select("key", "term", F.explode(F.sequence(F.lit(1), F.col("weight").cast("int"))).alias("unit")) \
        .select("key", F.xxhash64("term", "unit").alias("unit"))
    least = units.groupBy("key").agg(*[F.min(F.xxhash64("unit", F.lit(i))).alias(f"least_{i}") for i in range(SAMPLES)])
    return least.select("key", F.array(*[F.pmod(f"least_{i}", F.lit(1 << 31)).cast("int")
                                         for i in range(SAMPLES)]).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """Share of samples with equal winners; 1 for two texts without words, 0 if only one has words."""
    equal = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)
    return F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0).otherwise(F.size(equal) / SAMPLES)


def as_text(fingerprint: Column) -> Column:
    """The winners as hexadecimal digits, eight for each."""
    return F.array_join(F.transform(fingerprint, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def edited_and_next(docs: DataFrame) -> DataFrame:
    """Compare each document with an edited form of itself and with the next document.

    The next document is the one with the next smaller doc_id; after the
    smallest comes the largest, and rows without an id come last. The edit
    replaces the last third of the text (rounded down) by as much of the start
    of the next text. Result: doc_id, n_chars, edited_sha256, and as arrays
    ``fingerprint``, ``edited_fingerprint`` and ``next_fingerprint``, one row per
    input row, with the edited text's SHA-256. NULL texts count as empty. Rows with equal doc_id and text count
    as one document when the next one is sought. An empty table gives an empty
    result.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64("doc_id", text)
    texts = docs.select(key.alias("key"), text.alias("text")).dropDuplicates(["key"])
    rows = docs.select("doc_id", key.alias("key"), F.char_length(text).alias("n_chars"))
    placed = with_positions(rows.distinct(), [F.col("doc_id").desc_nulls_last(), F.col("key")])
    follows = placed.select(F.col("key").alias("next_key"),
                            F.pmod(F.col("_position") - 1, F.lit(max(placed.count(), 1))).alias("_position"))
    pairs = placed.join(follows, "_position").select("key", "next_key", "n_chars").checkpoint()
    # Dealt out once more, so that both uses below read the same result.
    own = fingerprints(texts).repartition("key")
    following = own.toDF("next_key", "next_fingerprint")

    heads = texts.join(pairs.select(F.col("next_key").alias("key"), F.col("key").alias("asker"),
                                    F.floor(F.col("n_chars") / 3).cast("int").alias("take")), "key") \
        .select(F.col("asker").alias("key"), F.expr("substring(text, 1, take)").alias("head"))
    kept = F.expr("substring(text, 1, n_chars - cast(floor(n_chars / 3) as int))")
    edited = texts.join(pairs, "key").join(heads, "key") \
        .select("key", F.concat(kept, "head").alias("text"))
    none = F.array().cast("array<int>")
    compared = pairs.join(following, "next_key", "left").join(own, "key", "left") \
        .join(fingerprints(edited).withColumnRenamed("fingerprint", "edited_fingerprint"), "key", "left") \
        .join(edited.select("key", F.sha2(F.encode("text", "UTF-8"), 256).alias("edited_sha256")), "key") \
        .select("key", "n_chars", "edited_sha256",
                *[F.coalesce(c, none).alias(c) for c in ("fingerprint", "edited_fingerprint", "next_fingerprint")])
    return rows.select("doc_id", "key").join(compared, "key").drop("key")
