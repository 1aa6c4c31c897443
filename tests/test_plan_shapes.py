"""Test physical plan properties that only affect performance at production scale."""

import re

import pytest
from pyspark.errors import PySparkException

from tenura import Delivery
from tenura.analytics import queries as analytics
from tenura.operators.joins import join_one_to_one, look_up
from tenura.plans import labels
from tenura.plans import queries as plans
from tenura.plans.staging import build_staging
from tenura.plans.target import TARGET_FIELDS, target_from_export
from tenura.profiling.quality import count_field_issues
from tenura.scoring import queries as scoring
from tests.support import executed_plan

JIT_LIMIT_BYTES = 8000


@pytest.fixture
def at_scale(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def test_target_reads_only_required_columns_in_one_scan(at_scale, messy_folder):
    plan = executed_plan(target_from_export(Delivery(at_scale, messy_folder).export()))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {field.split(":")[0] for field in read_schema.split(",")} == {
        "line_no",
        *TARGET_FIELDS,
    }


@pytest.mark.parametrize(
    "query",
    [
        analytics.customer_profile_lookup,
        plans.account_portfolio_at_reference,
        plans.product_holding_at_reference,
        plans.snapshot_financials,
        plans.snapshot_relationship,
        scoring.current_scores,
        scoring.request_validation,
    ],
)
def test_customer_level_queries_avoid_unscalable_operators_and_python_udfs(
    at_scale, messy_folder, query
):
    plan = executed_plan(query(at_scale, messy_folder))
    assert not re.findall(
        "SinglePartition|Window|collect_|Cartesian|NestedLoop|Python", plan
    )


def test_probability_filter_is_pushed_down_to_scan(at_scale, messy_folder):
    plan = executed_plan(scoring.current_scores(at_scale, messy_folder))
    assert "LessThanOrEqual(churn_probability,1.0)" in plan
    assert plan.count("Exchange") == 1


def test_staging_codegen_stays_within_jit_limit(at_scale, messy_folder):
    at_scale.conf.set("spark.sql.adaptive.enabled", "false")
    delivery = Delivery(at_scale, messy_folder)
    execution = build_staging(
        delivery.export(), labels.CodeBook(delivery)
    )._jdf.queryExecution()
    codegen_output = at_scale._jvm.PythonSQLUtils.explainString(execution, "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
        <= JIT_LIMIT_BYTES
    )


def test_missing_values_are_counted_in_one_scan_without_shuffling_raw_data(
    at_scale, messy_folder
):
    plan = executed_plan(count_field_issues(Delivery(at_scale, messy_folder).export()))
    assert plan.count("FileScan") == 1 and re.findall(r"Exchange (\w+)", plan) == [
        "SinglePartition"
    ]


def test_one_to_one_join_validates_key_uniqueness_without_extra_shuffle(at_scale):
    def build_counts(name):
        return (
            at_scale.range(20)
            .selectExpr("id % 5 AS key")
            .groupBy("key")
            .count()
            .toDF("key", name)
        )

    assert (
        executed_plan(
            join_one_to_one("key", build_counts("a"), build_counts("b"))
        ).count("ShuffleQueryStage")
        == 2
    )
    for sides in (
        [build_counts("a").union(build_counts("a")), build_counts("b")],
        [build_counts("a"), build_counts("b").union(build_counts("b"))],
    ):
        with pytest.raises(PySparkException, match="repeated key"):
            join_one_to_one("key", *sides).collect()


def test_non_broadcast_lookup_uses_skew_join_for_hot_key(at_scale):
    at_scale.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    at_scale.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    at_scale.conf.set("spark.sql.shuffle.partitions", "40")
    skewed_df = at_scale.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    plan = executed_plan(
        look_up(
            skewed_df,
            at_scale.range(60_000).selectExpr("id AS key", "-id"),
            "key",
            False,
        )
    )
    assert "SortMergeJoin(skew=true)" in plan


def test_products_are_counted_in_one_shuffle_without_expand(at_scale, messy_folder):
    plan = executed_plan(plans.snapshot_products(at_scale, messy_folder))
    assert "Expand" not in plan and plan.count("Exchange") == 1
