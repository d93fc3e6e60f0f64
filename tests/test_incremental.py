"""The incremental feature store: merges in any order and at any time equal a full recompute."""

from pyspark.sql import functions as F

from churnflow.plans import incremental
from churnflow.plans import usage_queries as uq
from churnflow.plans.storage import work_dir
from churnflow.sources import tables
from tests.helpers import assert_same


def test_merge_equals_full_recompute_and_is_idempotent(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    store_root = work_dir(spark, "t-store")
    log_rows = tables.usage_events(spark, tables_dir)
    expected = uq.user_features(spark, tables_dir).collect()
    assert_same(incremental.merge_deliveries(spark, log_rows, store_root), expected)
    assert_same(incremental.merge_deliveries(spark, log_rows, store_root), expected)
    one_day = log_rows.where("to_date(received_at) = '2026-03-09'")
    assert_same(incremental.merge_deliveries(spark, one_day, store_root), expected)


def test_merge_before_a_day_is_over_and_out_of_order(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    store_root = work_dir(spark, "t-store-noon")
    log_rows = tables.usage_events(spark, tables_dir)
    incremental.merge_deliveries(spark, log_rows.where(F.col("received_at") >= "2026-04-20"), store_root)
    incremental.merge_deliveries(spark, log_rows.where(F.col("received_at") < "2026-03-15 12:00:00"), store_root)
    result = incremental.merge_deliveries(spark, log_rows, store_root)
    assert_same(result, uq.user_features(spark, tables_dir).collect())
