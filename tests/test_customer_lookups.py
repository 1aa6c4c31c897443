"""Tests that fact joins never broadcast the customer dimension, even when its compressed size is small."""

from tenura.warehouse.merges import with_attributes, with_surrogate_key
from tenura.warehouse.schema import DIM_CUSTOMER
from tests.support import assert_rows, executed_plan


def test_customer_dimension_is_not_broadcast_when_files_are_small(spark, store):
    dimension_df = spark.range(2).selectExpr(
        "id + 10 AS customer_key", "string(id) AS customer_id"
    )
    store.table(DIM_CUSTOMER.name).replace(dimension_df)
    facts_df = with_surrogate_key(
        spark.range(3).selectExpr("string(id) AS customer_id"), store, DIM_CUSTOMER
    )
    enriched_df = with_attributes(facts_df, store, DIM_CUSTOMER, "customer_id")
    assert "Broadcast" not in executed_plan(enriched_df)
    assert_rows(enriched_df, (10, "0"), (11, "1"), (None, None))
