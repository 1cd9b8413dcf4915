"""How filters interact: what each removes, for every order in which they can run.

A document is described by the set of filters that it fails. For one such set,
the orders in which a given step removes it are those that begin with filters
it passes and then one it fails. In lexicographic order all permutations with
the same beginning follow each other, so each beginning covers one interval of
ranks, whose start the Lehmer code gives. Counts are added where intervals
start, taken away where they end, and a running sum over the ranks yields every
order's figures. Documents are only counted per set of failed filters, so the
work does not grow with the number of orders.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.joins import left_join_on_present_keys

WHITE = r"[\x20\x09-\x0D]+"
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")


def order_rank(beginning: Sequence[int], filters: int) -> int:
    """Lexicographic rank of the first permutation with this beginning."""
    return sum(sum(other < chosen and other not in beginning[:i] for other in range(filters))
               * factorial(filters - 1 - i) for i, chosen in enumerate(beginning))


def interval_ends(filters: int) -> Iterator[tuple[int, ...]]:
    """(failed set, step, rank, change of each of ``OUTCOMES``) at every interval end."""
    changes: Counter = Counter()
    for step in range(1, filters + 1):
        for beginning in permutations(range(filters), step):
            start = order_rank(beginning, filters)
            *earlier, last = beginning
            for failed in range(2 ** filters):
                fails = bool(failed >> last & 1)
                gone = any(failed >> f & 1 for f in earlier)
                seen = (not fails and not gone, fails and not gone, fails and gone, failed == 1 << last)
                for outcome, holds in zip(OUTCOMES, seen):
                    if holds:
                        changes[failed, step, start, outcome] += 1
                        changes[failed, step, start + factorial(filters - step), outcome] -= 1
    places = sorted({key[:3] for key, change in changes.items() if change})
    for place in places:
        yield (*place, *(changes[(*place, outcome)] for outcome in OUTCOMES))


def filter_interactions(counts: DataFrame, filters: str, losses: Sequence[str] = ()) -> DataFrame:
    """Figures per part, order of the filters and step.

    ``counts`` has part, failed (bit i set: the i-th filter fails), documents and
    a number for each name in ``losses``. ``filters`` has one letter per filter in
    alphabetical order; every order is listed, so it is meant for up to seven.
    Each row has what is kept after the step, what its filter removes, what it
    would remove had no earlier filter done so, what fails only this filter, the
    losses among the removed, and ``shapley``: all that the filter removes over all
    orders. A part gets all its rows, zeros included; an empty table gives none.
    """
    spark, n = counts.sparkSession, len(filters)
    ends = spark.createDataFrame(
        list(interval_ends(n)), "failed int, step int, rank int, " + ", ".join(f"_{o} long" for o in OUTCOMES))
    figures = {**{o: F.col("documents") * F.col(f"_{o}") for o in OUTCOMES},
               **{loss: F.col(loss) * F.col("_removed") for loss in losses}}
    changes = counts.join(ends, "failed").select(
        "part", "step", "rank", *[value.alias(name) for name, value in figures.items()])
    listed = counts.select("part").distinct() \
        .select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")) \
        .select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))).alias("rank"),
                *[F.lit(0).cast("long").alias(name) for name in figures])
    by_rank = Window.partitionBy("part", "step").orderBy("rank")
    totals = changes.unionByName(listed).groupBy("part", "step", "rank") \
        .agg(*[F.sum(name).alias(name) for name in figures]) \
        .select("part", "step", "rank", *[F.sum(name).over(by_rank).alias(name) for name in figures]) \
        .where(F.col("rank") < factorial(n))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    own_filter = Window.partitionBy("part", F.substr("filter_order", F.col("step"), F.lit(1)))
    return totals.withColumn("filter_order", F.get(orders, F.col("rank"))) \
        .withColumn("shapley", F.sum("removed").over(own_filter)) \
        .select("part", "filter_order", "step", *figures, "shapley")


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself.

    In order: fewer than 100 words, more than a fifth of the words repeated, more
    than a tenth capital letters, and a sign that prose does not use.
    """
    words = F.array_remove(F.split(text, WHITE), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [F.size(words) < 100,
             100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
             100 * capitals > 10 * F.char_length(text),
             text.rlike("[#$%&*|]")]
    return reduce(Column.__add__, [F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)])


COPY = 1 << 4


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, documents, good_lost, toxic_lost) for the filters of ``text_failures`` and copies.

    A document is a copy if one with a smaller doc_id has the same text. Of rows
    with the same doc_id and text one is the first and the others are copies, and
    rows without a doc_id come last. A NULL text counts as empty, a NULL lang as an
    empty one, and a document without labels is neither good nor toxic. Where a
    document has several labels, one that says so is enough.
    """
    text = F.coalesce("text", F.lit(""))
    facts = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("failed"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("content"))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    flags = [F.coalesce(flag, F.lit(0)).cast("long").alias(flag) for flag in ("good", "toxic")]
    described = left_join_on_present_keys(facts, known, "doc_id").select(
        "part", "failed", "content", *flags,
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *flags).alias("document"))
    # One row per text and part, so thousands of copies shrink before they are shuffled.
    texts = described.groupBy("content", "part", "failed").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"),
        F.min(F.struct("document", "part")).alias("first"))
    is_first = F.col("first") == F.min("first").over(Window.partitionBy("content"))
    one = F.when(is_first, 1).otherwise(0)
    split = texts.withColumn("one", one).select("part", F.inline(F.array(
        F.struct("failed", F.col("one").cast("long").alias("documents"),
                 (F.col("one") * F.col("first.document.good")).alias("good_lost"),
                 (F.col("one") * F.col("first.document.toxic")).alias("toxic_lost")),
        F.struct((F.col("failed") + COPY).alias("failed"), (F.col("documents") - F.col("one")).alias("documents"),
                 (F.col("good") - F.col("one") * F.col("first.document.good")).alias("good_lost"),
                 (F.col("toxic") - F.col("one") * F.col("first.document.toxic")).alias("toxic_lost")))))
    return split.groupBy("part", "failed").agg(
        *[F.sum(name).alias(name) for name in ("documents", "good_lost", "toxic_lost")])
