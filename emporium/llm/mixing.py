"""Mixing sources to target weights.

The words of each source form one stream, cut into blocks of fixed length. A
source's target share gives its number of slots in the mix. Every slot draws
its output shard at random, so each shard's counts per source are multinomial
while the totals stay exact. Slots then walk a pseudorandom permutation of the
source's blocks, one permutation per pass over the source, and are joined with
the blocks by index. Nothing depends on row order or on the cluster: the same
documents and seed give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.expressions import let
from emporium.operators.joins import spread_lookup
from emporium.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
BUCKETS = 1024          # parts of a source's stream that are numbered independently
SLOTS_AT_ONCE = 8192    # slots that one row unfolds into
SHUFFLE_ROUNDS = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total_share: float,
                   most: float) -> DataFrame:
    """Add ``target`` to (source, source_size): a share of all words by weight.

    Sources take the weights in turn, by code point with NULL last. No target
    exceeds ``most`` times the source; what is cut off goes to the others by
    weight. The windows run over one row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (turn % len(weights) + 1).cast("int")).cast("double")
    limit = F.col("source_size") * F.lit(float(most))
    # Sources reach their limits in the order of limit per unit of weight. The
    # common level is what is left for the others, per unit of their weight.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    return (sizes.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("total", F.sum("source_size").over(everything) * F.lit(total_share))
            .withColumn("full", F.sum("limit").over(by_limit) - F.col("limit"))
            .withColumn("open", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", (F.col("total") - F.col("full")) / F.col("open"))
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                              F.col("level"))).over(everything))
            .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")),
                                             "limit"))
            .select("source", "source_size", "target"))


def _permuted(index: Column, size: Column, *key: Column) -> Column:
    """Image of ``index`` under a keyed pseudorandom permutation of 0..size-1.

    A swap-or-not shuffle: each round pairs the indexes by reflection at a
    keyed point and a hash of the pair decides whether its two members swap.
    """
    def swap_or_not(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, partner), turn, *key) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.array(*map(F.lit, range(SHUFFLE_ROUNDS))), index.cast("long"), swap_or_not)


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total_share: float = 1.5,
        most: float = 2.0, block_words: int = 64, shard_words: int = 1_000_000,
        seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The placed documents and the segments that the mix takes from them.

    Documents: (doc_id, copy, source, size, source_size, target), one row per
    input row; ``copy`` tells rows with the same doc_id apart. Segments:
    (shard, slot, pass, doc_id, copy, first, words), the words of one document
    in one block of the mix; ``pass`` counts the times that the source has been
    gone through. NULL and empty texts have size 0 and no segments. NULL is a
    source of its own. An empty table gives two empty results.
    """
    shared_dir(docs.sparkSession)
    same_id = Window.partitionBy("doc_id").orderBy("size", "_hash")
    sized = docs.select("doc_id", "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("text").alias("_hash")) \
        .withColumn("copy", F.row_number().over(same_id)).drop("_hash") \
        .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(BUCKETS)).cast("int")) \
        .checkpoint()

    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sources = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")),
                             weights, total_share, most) \
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words)) \
        .withColumn("slots", F.when(F.col("source_size") > 0, F.round(
            F.col("blocks") * F.col("target") / F.col("source_size"))).otherwise(0).cast("long")) \
        .withColumn("shards", F.ceil(F.sum("target").over(Window.partitionBy()) / shard_words)) \
        .withColumn("source_key", F.xxhash64("source", F.col("source").isNull(), F.lit(seed))) \
        .checkpoint()
    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) \
        - F.col("bucket_size")
    starts = spread_lookup(buckets.withColumn("bucket_start", before), sources, ["source"],
                           F.col("bucket")).drop("bucket_size")

    in_bucket = Window.partitionBy("source", "bucket").orderBy("doc_id", "copy")
    placed = sized.withColumn("start", F.sum("size").over(in_bucket) - F.col("size")) \
        .withColumnRenamed("source", "_source").withColumnRenamed("bucket", "_bucket")
    placed = placed.join(starts, placed["_source"].eqNullSafe(starts["source"])
                         & (placed["_bucket"] == starts["bucket"])) \
        .withColumn("start", F.col("start") + F.col("bucket_start"))

    length = F.lit(block_words)
    end = F.col("start") + F.col("size")
    block = F.col("block")
    parts = placed.where("size > 0").select(
        "source_key", "doc_id", "copy", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / length),
                             F.floor((end - 1) / length))).alias("block")) \
        .withColumn("first", F.greatest(block * length, F.col("start")) - F.col("start")) \
        .withColumn("words", F.least((block + 1) * length, end) - F.col("start") - F.col("first"))

    # Slots unfold in two steps, so that a large source is shared by many tasks.
    # A fixed number of tasks, as the few rows give no hint of what they become.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = sources.where("slots > 0").select(
        "source_key", "blocks", "slots", "shards",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLOTS_AT_ONCE))).alias("run")) \
        .repartition(tasks, "source_key", "run")
    first_slot = F.col("run") * SLOTS_AT_ONCE
    slots = runs.select(
        "source_key", "blocks", "shards",
        F.explode(F.sequence(first_slot, F.least(first_slot + SLOTS_AT_ONCE, F.col("slots")) - 1)).alias("slot")) \
        .withColumn("pass", F.floor(F.col("slot") / F.col("blocks"))) \
        .withColumn("shard", F.pmod(F.xxhash64("slot", "source_key"), F.col("shards"))) \
        .withColumn("block", _permuted(F.col("slot") % F.col("blocks"), F.col("blocks"),
                                       F.col("source_key"), F.col("pass"))) \
        .select("source_key", "block", "shard", "slot", "pass")
    taken = slots.join(parts.hint("merge"), ["source_key", "block"]).select(
        "shard", "slot", "pass", "doc_id", "copy", "first", "words")
    return placed.select("doc_id", "copy", "source", "size", "source_size", "target"), taken


def words_taken(placed: DataFrame, taken: DataFrame) -> DataFrame:
    """The documents with ``taken``, the number of their words in the mix, repeats counted."""
    sums = taken.groupBy(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy")) \
        .agg(F.sum("words").alias("taken"))
    return placed.join(sums, placed["doc_id"].eqNullSafe(sums["_id"])
                       & (placed["copy"] == sums["_copy"]), "left") \
        .select("doc_id", "size", "source_size", "target",
                F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: what each pass takes from a document, in its own order.

    A document taken whole keeps its text, but for white space around it; one
    that two passes take comes twice. Documents with nothing in the mix have no
    row. Columns are those of ``docs``; ``n_chars`` is that of the new text.
    """
    _, taken = mix(docs, **options)
    picks = taken.groupBy(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"),
                          F.col("pass").alias("_pass")) \
        .agg(F.sort_array(F.collect_list(F.struct("first", "words"))).alias("_parts"))
    # The document's own columns stay apart, whatever their names are.
    numbered = docs.select(F.struct("*").alias("_doc"),
                           F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("_size"),
                           F.xxhash64("text").alias("_hash")) \
        .withColumn("_row", F.row_number().over(Window.partitionBy("_doc.doc_id").orderBy("_size", "_hash")))
    tokens = F.regexp_extract_all("_doc.text", F.lit(WORD_AND_SPACE), F.lit(0))
    # The text is cut into words once, not for each part taken from it.
    joined = let(tokens, lambda words: F.array_join(F.transform("_parts", lambda p: F.array_join(
        F.slice(words, (p["first"] + 1).cast("int"), p["words"].cast("int")), "")), ""))
    text = F.regexp_replace(joined, r"[\x20\x09-\x0D]+$", "")
    changed = numbered.join(picks, F.col("_doc.doc_id").eqNullSafe(F.col("_id")) & (F.col("_row") == F.col("_copy"))) \
        .select("_doc", text.alias("_text"))
    new = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast("long")}
    return changed.select(*[new.get(c, F.col("_doc")[c]).alias(c) for c in docs.columns])
