import datetime

from emporium.session import new_run_dir
from emporium.sources.resync import resync
from emporium.specs import spec

RUN_TIME = datetime.datetime(2026, 8, 5, 12, 30)


def _sellers(spark, rows):
    return spark.createDataFrame(rows, "seller_id string, seller_zip_code_prefix string, "
                                       "seller_city string, seller_state string")


def test_equal_tables_land_nothing(spark):
    rows = _sellers(spark, [("0a", "1", None, "SP")])
    root = f"{new_run_dir(spark, 'test-resync')}/landing"
    assert resync(spark, rows, rows, spec("raw_sellers"), root, RUN_TIME).isEmpty()
    assert resync(spark, rows.limit(0), rows.limit(0), spec("raw_sellers"), root, RUN_TIME).isEmpty()
