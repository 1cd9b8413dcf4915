"""Building and refreshing the 25 models as stored tables.

A refresh runs the models in dependency order. A model with no stored
version is built in full. Otherwise only input rows strictly newer than the
model's own latest ``ingested_at`` are transformed, and the rows of the keys they
touch are written as a layer over the earlier ones (see ``keyed_tables``), so a
wave writes about as much as is new. A model already committed for the current
wave is skipped, so rerunning a refresh that stopped part-way ends exactly where
an uninterrupted run ends.

By default only the driving input triggers a refresh, so children (items,
payments, reviews) or translations that arrive after their parent leave the
parent's rows as they were. ``refresh_affected=True`` also recomputes every
key touched by new rows of any input, using each input's mark as of the
model's previous version.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import ntz_literal
from emporium.operators.concurrent import run_all
from emporium.operators.dedup import newest_rows
from emporium.operators.upsert import high_water_mark, newer_than
from emporium.plans import gold
from emporium.plans.models import BY_NAME, MODELS, Model
from emporium.session import shared_dir
from emporium.sources import keyed_tables, versions
from emporium.specs import INGESTED_AT, RAW_TABLES


class _Run:
    def __init__(self, spark: SparkSession, raw: Mapping[str, DataFrame], root: str, wave: int,
                 refresh_affected: bool):
        self.spark, self.raw, self.root, self.wave = spark, raw, root, wave
        self.refresh_affected = refresh_affected

    def current(self, name: str) -> DataFrame | None:
        return self.raw[name] if name in RAW_TABLES else self.at_wave(name)

    def at_wave(self, name: str, wave: int | None = None) -> DataFrame | None:
        return keyed_tables.read_table(self.spark, self.root, name, BY_NAME[name].key, wave)

    def mark_at(self, name: str, wave: int):
        """Latest ingestion time of a model as those built from it in a wave saw it."""
        df = self.at_wave(name, wave)
        return high_water_mark(df) if df is not None else None

    def written_since(self, name: str, wave: int) -> DataFrame:
        """Present rows of the keys written after a wave, which hold every row newer than it.

        Only what was written since is read, not the whole table.
        """
        written = keyed_tables.changed_since(self.spark, self.root, name, BY_NAME[name].key, wave)
        return self.current(name).limit(0) if written is None else written

    def new_rows(self, name: str, wave: int) -> DataFrame:
        """Rows of a model added or replaced since the given wave.

        The layers of a model with one input hold nothing else. Only if a base was
        written since, or another input can have renewed old rows, are the rows
        compared with the latest ingestion time of that wave, for which its whole
        table is read.
        """
        written = self.written_since(name, wave)
        if len(BY_NAME[name].inputs) == 1 and keyed_tables.has_only_layers_since(self.root, name, wave):
            return written
        return newer_than(written, "ingested_at", self.mark_at(name, wave))

    def replaced_rows(self, name: str, wave: int, new: DataFrame) -> DataFrame | None:
        """Rows of the input's older version whose key now has a newer row."""
        old = self.at_wave(name, wave)
        if old is None:
            return None
        key = list(BY_NAME[name].key)
        return _semi(old, new.select(*key).distinct(), key)


def _semi(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of df whose key is among the given keys, in df's column order."""
    return df.join(keys, on, "left_semi").select(*df.columns)


def _order_keys(df: DataFrame) -> DataFrame:
    return df.where(F.col("order_id").isNotNull()).select("order_id")


def _changed_order_ids(run: _Run, prev_wave: int) -> DataFrame:
    """Orders whose own row or any child row changed since ``prev_wave``."""
    parts = []
    for child in ("silver_orders", "silver_order_items", "silver_order_payments",
                  "silver_order_reviews"):
        new = run.new_rows(child, prev_wave)
        parts.append(_order_keys(new))
        if "order_id" in BY_NAME[child].key:
            continue  # the replaced rows belong to the same orders
        old = run.replaced_rows(child, prev_wave, new)
        if old is not None:
            parts.append(_order_keys(old))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _changed_product_ids(run: _Run, prev_wave: int) -> DataFrame:
    """Products whose row or whose category's translation changed since ``prev_wave``."""
    products = run.current("bronze_products")
    new_t = run.new_rows("bronze_category_translation", prev_wave)
    names = new_t.select("product_category_name")
    old_t = run.replaced_rows("bronze_category_translation", prev_wave, new_t)
    if old_t is not None:
        names = names.unionByName(old_t.select("product_category_name"))
    by_name = _semi(products, names.distinct(), ["product_category_name"])
    by_row = run.new_rows("bronze_products", prev_wave)
    return by_row.select("product_id").unionByName(by_name.select("product_id")).distinct()


def _changed_items(run: _Run, prev_wave: int) -> list[DataFrame]:
    """Items that are new since ``prev_wave``, and earlier items whose order changed."""
    key = list(BY_NAME["silver_order_items"].key)
    new = run.new_rows("silver_order_items", prev_wave).dropna(subset=key)
    earlier = run.at_wave("silver_order_items", prev_wave)
    if earlier is None:
        return [new]
    orders = run.new_rows("silver_orders", prev_wave).select("order_id")
    others = _semi(earlier, orders, ["order_id"]).dropna(subset=key)
    return [new, others.join(new.select(*key), key, "left_anti").select(*new.columns)]


def _incremental(run: _Run, model: Model, prev_wave: int) -> DataFrame | None:
    """All rows of the keys that the new input rows touch; None if there are none."""
    name = model.name
    if name == "fact_orders":
        if run.refresh_affected:
            keys = _changed_order_ids(run, prev_wave)
        else:
            keys = run.new_rows("silver_orders", prev_wave).select("order_id")
        # Stored, as each of the four inputs is joined with them.
        keys = keys.checkpoint()
        if keys.isEmpty():
            return None
        # Semi-join reduction: only the changed orders and their children.
        inputs = [_semi(run.current(i), keys, ["order_id"]) for i in model.inputs]
        return gold.fact_orders(*inputs)
    if name == "fact_order_items":
        parts = _changed_items(run, prev_wave) if run.refresh_affected \
            else [run.new_rows("silver_order_items", prev_wave)]
        if all(part.isEmpty() for part in parts):
            return None
        return gold.fact_order_items(reduce(DataFrame.unionByName, parts), run.current("silver_orders"))
    if name in ("silver_products", "dim_products") and run.refresh_affected:
        ids = _changed_product_ids(run, prev_wave)
        source = run.current(model.driving_input)
        delta = _semi(source, ids, ["product_id"])
    elif model.driving_input in RAW_TABLES:
        delta = newer_than(run.current(model.driving_input), INGESTED_AT, run.mark_at(name, prev_wave))
    else:
        delta = run.new_rows(model.driving_input, prev_wave)
    if delta.isEmpty():
        return None
    others = [run.current(i) for i in model.inputs[1:]]
    return model.build(delta, *others)


def _full_build(run: _Run, model: Model) -> DataFrame:
    inputs = [run.current(i) for i in model.inputs]
    if model.driving_input in RAW_TABLES:
        return newest_rows(model.build(*inputs, newest=False), model.key, "ingested_at")
    return model.build(*inputs)


def refresh(spark: SparkSession, raw: Mapping[str, DataFrame], root: str, wave: int,
            refresh_affected: bool = False, report: bool = True,
            after_write: Callable[[str], None] | None = None) -> DataFrame | None:
    """Refresh every model for one wave and report (model, row_count).

    ``raw`` maps each raw table name to its DataFrame. Waves must increase
    between runs. Models of one dependency level are written concurrently.
    ``after_write(model)`` is called after each model's write, from the thread
    that wrote it. An exception there, as any other, ends the run after the
    current level, and rerunning the same wave resumes with the models still to
    be written. With ``report=False`` nothing is counted and None is returned.
    """
    shared_dir(spark)
    run = _Run(spark, raw, root, wave, refresh_affected)

    def refresh_one(model: Model) -> None:
        done = versions.latest(root, model.name)
        if done is not None and done.wave >= wave:
            if done.wave > wave:
                raise ValueError(f"{model.name} already has wave {done.wave} > {wave}")
            return
        if done is None:
            versions.write_version(_full_build(run, model), root, model.name, wave)
        else:
            delta = _incremental(run, model, done.wave)
            if delta is None:
                return
            keyed_tables.write_changes(delta, root, model.name, model.key, wave)
        if after_write is not None:
            after_write(model.name)

    for level in levels():
        run_all([lambda m=m: refresh_one(m) for m in level])
    return row_counts(spark, root) if report else None


def levels() -> list[list[Model]]:
    """Models grouped so that each group reads only raw tables or earlier groups."""
    placed: dict[str, int] = {}
    for m in MODELS:
        placed[m.name] = 1 + max((placed.get(i, -1) for i in m.inputs), default=-1)
    out: list[list[Model]] = [[] for _ in range(max(placed.values()) + 1)]
    for m in MODELS:
        out[placed[m.name]].append(m)
    return out


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """(model, row_count) of the latest version of every model."""
    def count(model: Model) -> int:
        rows = keyed_tables.read_table(spark, root, model.name, model.key)
        return rows.count() if rows is not None else 0

    counts = run_all([lambda m=m: count(m) for m in MODELS])
    return spark.createDataFrame([(m.name, n) for m, n in zip(MODELS, counts)],
                                 "model string, row_count bigint")


def read_model(spark: SparkSession, root: str, name: str, wave: int | None = None) -> DataFrame:
    """A stored model as it is now, or as it was after a wave."""
    rows = keyed_tables.read_table(spark, root, name, BY_NAME[name].key, wave)
    if rows is None:
        raise ValueError(f"model {name} has not been built under {root}")
    return rows


def midpoint_cut(raw_orders: DataFrame):
    """A cut time halfway through the ingestion span of the orders table."""
    lo, hi = raw_orders.agg(F.min(INGESTED_AT), F.max(INGESTED_AT)).first()
    return lo + (hi - lo) / 2


def up_to(raw: Mapping[str, DataFrame], cut) -> dict[str, DataFrame]:
    """Every raw table restricted to rows ingested at or before the cut."""
    return {n: df.where(F.col(INGESTED_AT) <= ntz_literal(cut)) for n, df in raw.items()}


def _row_counts_sql() -> str:
    from emporium.plans.model_sql import with_models
    from emporium.plans.models import MODEL_NAMES
    union = " UNION ALL ".join(f"SELECT '{n}' AS model, count(*) AS row_count FROM {n}"
                               for n in MODEL_NAMES)
    return with_models(union, list(MODEL_NAMES))


FULL_BUILD_ROW_COUNTS_SQL = _row_counts_sql()


def first_build_sql(name: str, cut: str) -> str:
    """A model's SQL over raw rows ingested at or before the cut (a SQL expression)."""
    import re

    from emporium.plans.model_sql import model_query
    return re.sub(rf"\bFROM ({'|'.join(RAW_TABLES)})\b",
                  lambda m: f"FROM (SELECT * FROM {m[1]} WHERE _ingested_at <= {cut}) AS {m[1]}",
                  model_query(name))


MIDPOINT_CUT_SQL = ("(SELECT min(_ingested_at) + (max(_ingested_at) - min(_ingested_at)) / 2 "
                    "FROM raw_orders)")


def _incremental_facts_sql() -> str:
    from emporium.plans.model_sql import model_query
    first = first_build_sql("fact_orders", MIDPOINT_CUT_SQL)
    return (f"WITH first AS ({first}), full_fact AS ({model_query('fact_orders')}), "
            f"orders AS ({model_query('silver_orders')}), "
            "fresh AS (SELECT o.order_id FROM orders o "
            "WHERE o.ingested_at > (SELECT max(ingested_at) FROM first)) "
            "SELECT * FROM full_fact WHERE order_id IN (SELECT order_id FROM fresh) "
            "UNION ALL SELECT * FROM first WHERE order_id NOT IN (SELECT order_id FROM fresh)")


# fact_orders after a first build up to the midpoint cut and one incremental wave:
# orders newer than the first build's mark get their full-build row, the rest keep
# their first-build row.
INCREMENTAL_FACT_ORDERS_SQL = _incremental_facts_sql()
