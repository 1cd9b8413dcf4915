import pytest

from emporium.plans.catalog import Warehouse
from emporium.plans.model_sql import model_query
from emporium.plans.models import MODEL_NAMES

from compare import assert_same_rows


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_model_matches_cross_check_sql(spark, sf001, duck, name):
    df = Warehouse(spark, sf001).model(name)
    assert_same_rows(df, duck, model_query(name))


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_model_matches_cross_check_sql_on_odd_rows(spark, odd, duck_odd, name):
    df = Warehouse(spark, odd).model(name)
    assert_same_rows(df, duck_odd, model_query(name))
