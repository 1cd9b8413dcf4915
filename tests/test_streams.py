"""Streams that keep tables current: late versions, stops inside a batch, new checkpoints."""

import datetime
import tempfile

import pytest

from emporium.specs import spec
from emporium.streaming import current

DAY = datetime.datetime(2026, 7, 1)


def _order(key, status, day):
    time = DAY + datetime.timedelta(days=day)
    return (key, "c", status, None, None, None, None, None, time)


BATCHES = [
    [_order("a", "shipped", 1), _order("b", "created", 1), _order("b", "created", 1)],
    [_order("a", "delivered", 3), _order("c", "shipped", 3), _order(None, "shipped", 3)],
    [_order("a", "approved", 2), _order("b", "shipped", 4), _order(None, "shipped", 3)],
]
CURRENT = [("a", "delivered"), ("b", "shipped"), ("c", "shipped"), (None, "shipped")]
COUNTS = {"Delivered": 1, "Shipped": 3}


class Orders:
    def __init__(self, spark):
        self.spark, self.work = spark, tempfile.mkdtemp(prefix="stream-")
        self.schema = spec("raw_orders").raw_schema

    def arrive(self, rows):
        self.spark.createDataFrame(rows, self.schema).coalesce(1) \
            .write.mode("append").parquet(f"{self.work}/inbox")

    def run(self, checkpoint="checkpoint"):
        stream = self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", "1") \
            .parquet(f"{self.work}/inbox")
        current.orders_upsert(self.spark, stream, f"{self.work}/store",
                              f"{self.work}/{checkpoint}").awaitTermination()

    def check(self):
        store = f"{self.work}/store"
        rows = current.read_current(self.spark, store, ["order_id"]).collect()
        assert sorted(((r.order_id, r.order_status) for r in rows), key=str) == sorted(CURRENT, key=str)
        counts = current.read_summary(self.spark, store, current.STATUS_COUNTS).collect()
        assert {r.order_status: r.orders for r in counts} == COUNTS


def test_late_versions_do_not_replace_newer_ones(spark):
    orders = Orders(spark)
    for rows in BATCHES:
        orders.arrive(rows)
        orders.run()
    orders.check()


@pytest.mark.parametrize("table", [current.UPDATES, current.SUMMARY])
@pytest.mark.parametrize("restart", ["checkpoint", "another"])
def test_a_stop_inside_a_batch_neither_loses_nor_repeats_rows(spark, monkeypatch, table, restart):
    orders = Orders(spark)
    orders.arrive(BATCHES[0])
    orders.run()
    orders.arrive(BATCHES[1])
    write = current.versions.write_version

    def stop(df, root, name, *args):
        if name == table:
            raise InterruptedError(name)
        return write(df, root, name, *args)

    with monkeypatch.context() as patched:
        patched.setattr(current.versions, "write_version", stop)
        with pytest.raises(Exception, match="InterruptedError"):
            orders.run()
    orders.arrive(BATCHES[2])
    orders.run(restart)
    orders.check()
