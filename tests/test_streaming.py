"""Tests that streaming matches batch results regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tenura import Settings
from tenura.functions.expressions import with_expressions
from tenura.plans.labels import CodeBook
from tenura.scoring.feed import latest_score_per_key
from tenura.statements import build_statement
from tenura.streaming import exports, scores
from tenura.streaming.runtime import Inbox
from tests.support import assert_same_rows, run_duckdb_query, write_text_dataset


def deliver_in_shuffled_batches(source_dir, dataset, input_dir, start_query):
    """Stream the shuffled dataset in three micro-batches, restarting the query before the third."""
    table = pq.read_table(Path(source_dir) / f"{dataset}.parquet")
    batches = np.array_split(np.random.default_rng(6).permutation(table.num_rows), 3)
    input_dir.mkdir()
    for batch_ids in ([0, 1], [2]):
        for batch_id in batch_ids:
            pq.write_table(
                table.take(batches[batch_id]), input_dir / f"{batch_id}.parquet"
            )
        start_query(Inbox(str(input_dir), files_per_batch=1)).awaitTermination()


def test_daily_closures_deduplicate_accounts_across_restarts(store, tmp_path):
    def ingest_closures(file_name, *closures):
        fields = ["account_no", "acct_close_date"]
        write_text_dataset(
            tmp_path / "inbox" / file_name,
            fields,
            (dict(zip(fields, row)) for row in closures),
        )
        source = Inbox(str(tmp_path / "inbox"))
        exports.start_daily_closures(
            source, store, Settings(campaign_threshold=1)
        ).awaitTermination()
        daily_rows = store.table(exports.DAILY_CLOSURES).read().collect()
        return {
            str(row.close_date): (row.closed_accounts, row.is_campaign)
            for row in daily_rows
        }

    ignored_rows = [
        ("NULL", "20250601"),
        ("9", "20260220"),
        ("9", "18991231"),
        ("9", None),
    ]
    assert ingest_closures("a.parquet", ("1", "20250601"), *ignored_rows) == {
        "2025-06-01": (1, False)
    }
    after_restart = ingest_closures(
        "b.parquet", (" 1", "20250601"), ("2", "20250601"), ("1", "19990101")
    )
    assert after_restart == {"2025-06-01": (2, True), "1999-01-01": (1, False)}


def test_late_and_replayed_scores_never_overwrite_newer_ones(
    spark, store, messy_folder, tmp_path
):
    deliver_in_shuffled_batches(
        messy_folder,
        "score_feed",
        tmp_path / "inbox",
        lambda source: scores.start_score_upsert(source, store),
    )
    daily_df = scores.read_daily_scores(store)
    latest = latest_score_per_key(daily_df, ["customer_no", "model_name"]).toArrow()
    assert_same_rows(
        latest,
        run_duckdb_query(messy_folder, build_statement("current_scores")).select(
            latest.column_names
        ),
    )
    assert set(daily_df.toArrow()["scoring_date_key"].to_pylist()) == {
        20260209,
        20260210,
    }

    scores.merge_scores(
        store, spark.read.parquet(str(tmp_path / "inbox" / "0.parquet")), "sent-again"
    )
    assert_same_rows(scores.read_daily_scores(store).toArrow(), daily_df.toArrow())
    assert not any("None" in part for part in store.table(scores.DAILY_SCORES).parts())


def test_batch_writes_only_its_latest_scores_until_day_is_compacted(spark, store):
    table = store.table(scores.DAILY_SCORES)

    def merge(batch_id, num_customers, hour, probability_expr):
        """Merge a generated batch of scores and return the number of rows written."""
        feed_df = with_expressions(
            spark.range(num_customers),
            score_id=f"id + {hour} * 1000",
            customer_no="string(id)",
            model_name="'boosted_trees'",
            scored_at=f"timestamp_seconds({hour} * 3600)",
            churn_probability=probability_expr,
            flagged="1",
        )
        existing_parts = set(table.parts())
        scores.merge_scores(store, feed_df, batch_id, parts_per_day=3)
        return table.read(set(table.parts()) - existing_parts).count()

    assert [
        merge("a", 100, 5, "0.1D"),
        merge("b", 1, 9, "0.9D"),
        merge("c", 2, 1, "0.4D"),
    ] == [100, 1, 2]
    assert merge("c", 2, 1, "0.4D") == 0 and table.version() == 3
    with pytest.raises(PySparkException):
        merge("d", 50, 12, "if(id < 49, 0.4D, raise_error('made-up failure'))")
    assert [merge("next-day", 1, 30, "0.4D"), merge("d", 1, 7, "0.4D")] == [1, 100]
    assert sorted(table.parts()) == ["19700101_d", "19700102_next-day"]
    risk_counts_df = scores.read_daily_scores(store).groupBy("risk_level").count()
    assert dict(risk_counts_df.collect()) == {"LOW": 99, "HIGH": 1, "MEDIUM": 1}
