"""The data tests kept current as the warehouse grows, and their history by day.

Every check follows from how often each value occurs as a key and in the columns
that refer to it. A row that is replaced takes its values away and the new row
adds its own, so only values that changed are judged again. The same sums of
additions and retractions, dated by day, give every day's report in one pass
over the raw tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.operators.dedup import latest_per_key, repeats_apart
from emporium.plans import bronze, silver
from emporium.plans.models import BY_NAME
from emporium.plans.quality import CHECKS, checked_places, checked_values, failures, named, roles
from emporium.sources import keyed_tables, versions
from emporium.specs import INGESTED_AT

PLACES = checked_places()
ROLES = roles(PLACES)
TABLES = tuple(dict.fromkeys(table for table, _ in PLACES))
COUNTS, REPORT = "quality_counts", "quality_report"
CHECK = ("table_name", "column_name", "check_name")


def _counts(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}{role}") for role in ROLES]


def _sums(weight: str) -> list[Column]:
    return [F.sum(F.when(F.col("role") == role, F.col(weight)).otherwise(0)).alias(f"d{role}") for role in ROLES]


def failure_changes(counts: DataFrame, *others: str) -> DataFrame:
    """(others, check, change) from each value's counts before (b0, ...) and after (n0, ...)."""
    changes = [F.struct(*named(c), (failures(c, PLACES, _counts("n")) - failures(c, PLACES, _counts("b")))
                        .cast("long").alias("change")) for c in CHECKS]
    return counts.select(*others, F.inline(F.array(*changes))).where("change <> 0")


# ---------------------------------------------------------------- kept current between waves

def _value_changes(spark: SparkSession, store: str, since: int) -> DataFrame | None:
    """(slot, key, value, d0, ...): how much more often each value occurs than after wave ``since``."""
    weighted = []
    for table in TABLES:
        model = BY_NAME[f"silver_{table}"]
        now = keyed_tables.changed_since(spark, store, model.name, model.key, since)
        if now is None:
            continue
        weighted.append(checked_values(now, table, PLACES).withColumn("weight", F.lit(1)))
        before = keyed_tables.read_table(spark, store, model.name, model.key, since)
        if before is not None:
            replaced = before.join(now.select(*model.key).distinct(), list(model.key), "left_semi")
            weighted.append(checked_values(replaced, table, PLACES).withColumn("weight", F.lit(-1)))
    if not weighted:
        return None
    # The slot names a value also where it is NULL, which no join would match.
    slot = F.concat_ws("|", F.col("key").cast("string"), F.concat(F.lit("="), "value")).alias("slot")
    changes = reduce(DataFrame.unionByName, weighted).groupBy("key", "value").agg(*_sums("weight"))
    return changes.where(" OR ".join(f"d{role} <> 0" for role in ROLES)).select(slot, "*")


def refresh_quality(spark: SparkSession, store: str, wave: int) -> DataFrame:
    """Bring the stored quality report up to date with the models under ``store``.

    Call it after each refresh, with the refresh's wave. Only values of rows
    written since the last call are counted, and repeating a call changes
    nothing. A call that stopped part-way is completed by the next one.
    """
    report = versions.latest(store, REPORT)
    since = report.wave if report else 0
    changes = _value_changes(spark, store, since) if since < wave else None
    totals = versions.read_version(spark, report) if report else spark.createDataFrame(
        [(c.table, c.column, c.kind, 0) for c in CHECKS],
        "table_name string, column_name string, check_name string, failures long")
    if changes is not None:
        known = keyed_tables.read_table(spark, store, COUNTS, ["slot"], since) if report else None
        if known is None:
            known = changes.select("slot", *[F.lit(0).cast("long").alias(f"n{role}") for role in ROLES]).limit(0)
        old = known.select("slot", *[F.col(f"n{role}").alias(f"o{role}") for role in ROLES])
        before = [F.coalesce(f"o{role}", F.lit(0)).alias(f"b{role}") for role in ROLES]
        touched = changes.join(old, "slot", "left").select("slot", "key", "value", *before, *[
            (F.coalesce(f"o{role}", F.lit(0)) + F.col(f"d{role}")).alias(f"n{role}") for role in ROLES])
        stored = versions.latest(store, COUNTS)
        if stored is None:
            stored = versions.write_version(touched, store, COUNTS, wave)
        elif stored.wave < wave:
            stored = keyed_tables.write_changes(touched, store, COUNTS, ["slot"], wave)
        # A folded base holds values without changes as well; they count as they did.
        written = versions.read_version(spark, stored).join(changes.select("slot"), "slot", "left_semi")
        found = failure_changes(written).groupBy(*CHECK).agg(F.sum("change").alias("change"))
        totals = totals.join(found, list(CHECK), "left").select(
            *CHECK, (F.col("failures") + F.coalesce("change", F.lit(0))).alias("failures"))
        versions.write_version(totals.coalesce(1), store, REPORT, wave)
        totals = versions.read_version(spark, versions.latest(store, REPORT))
    return totals.withColumn("passed", F.col("failures") == 0)


# ---------------------------------------------------------------- history by day

def daily_versions(rows: DataFrame, key: list[str]) -> DataFrame:
    """The row of each key that was newest at the end of a day, from day ``since`` until ``until``.

    Most keys have one row, which lasts. Only the rows of other keys are shuffled.
    """
    single, repeated = repeats_apart(rows.withColumn("since", F.to_date("ingested_at")), key)
    newest = latest_per_key(repeated, [*key, "since"], "ingested_at")
    versions_of_key = newest.withColumn("until", F.lead("since").over(Window.partitionBy(*key).orderBy("since")))
    if single is None:
        return versions_of_key
    return single.withColumn("until", F.lit(None).cast("date")).unionByName(versions_of_key)


def _dated(rows: DataFrame, weight: Column, *others: str) -> DataFrame:
    """Each row once when it begins, and with the opposite weight when it ends."""
    ends = F.array(F.struct(F.col("since").alias("day"), weight.alias("weight")),
                   F.struct(F.col("until").alias("day"), (-weight).alias("weight")))
    return rows.select(*others, F.inline(ends)).where("day IS NOT NULL")


def _repeated_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Additional rows of products whose category has several translations, as dated values."""
    names = _dated(daily_versions(translation, ["product_category_id"]), F.lit(1), "product_category_name") \
        .groupBy("product_category_name", "day").agg(F.sum("weight").alias("more"))
    by_day = Window.partitionBy("product_category_name").orderBy("day")
    repeated = names.select(
        F.col("product_category_name").alias("name"), F.col("day").alias("name_since"),
        F.lead("day").over(by_day).alias("name_until"),
        (F.sum("more").over(by_day) - 1).alias("additional")).where("additional > 0")
    # least() and greatest() pass over a NULL, which is an end that has not come yet.
    both = products.join(repeated, products["product_category_name"] == repeated["name"]).select(
        "product_id", "additional", F.greatest("since", "name_since").alias("since"),
        F.least("until", "name_until").alias("until")).where("until IS NULL OR since < until")
    return checked_values(_dated(both, F.col("additional"), "product_id"), "products", PLACES, "day", "weight")


def quality_history(raw: Mapping[str, DataFrame]) -> DataFrame:
    """The report of every day on which raw rows were ingested, with its change since the day before it.

    Each day's report covers the models as they would be built from the rows
    ingested up to that day's end.
    """
    def typed(table: str) -> DataFrame:
        return getattr(bronze, f"bronze_{table}")(raw[f"raw_{table}"], newest=False)

    values = []
    for table in TABLES:
        # A product's key and category are the same before and after cleansing.
        rows = typed(table) if table == "products" else getattr(silver, f"silver_{table}")(typed(table))
        dated = daily_versions(rows, list(BY_NAME[f"silver_{table}"].key))
        columns = [column for owner, column in PLACES if owner == table]
        values.append(checked_values(_dated(dated, F.lit(1), *columns), table, PLACES, "day", "weight"))
        if table == "products":
            values.append(_repeated_products(dated, typed("category_translation")))
    daily = reduce(DataFrame.unionByName, values).groupBy("key", "value", "day").agg(*_sums("weight"))
    by_day = Window.partitionBy("key", "value").orderBy("day")
    running = daily.select("key", "value", "day", *_counts("d"),
                           *[F.sum(f"d{role}").over(by_day).alias(f"n{role}") for role in ROLES])
    counts = running.select("key", "value", "day", *_counts("n"),
                            *[(F.col(f"n{role}") - F.col(f"d{role}")).alias(f"b{role}") for role in ROLES])
    found = failure_changes(counts, "day")
    days = reduce(DataFrame.unionByName, [df.select(F.to_date(INGESTED_AT).alias("day")).distinct()
                                          for df in raw.values()]).distinct()
    listed = days.select("day", F.inline(F.array(*[
        F.struct(*named(c), F.lit(0).cast("long").alias("change")) for c in CHECKS])))
    change = found.unionByName(listed).groupBy("day", *CHECK).agg(F.sum("change").alias("change"))
    return change.select(
        F.col("day").alias("as_of_date"), *CHECK,
        F.sum("change").over(Window.partitionBy(*CHECK).orderBy("day")).alias("failures"), "change") \
        .select("as_of_date", *CHECK, "failures", (F.col("failures") == 0).alias("passed"), "change")
