"""Full-record deduplication runs only where duplicates could change a customer's main branch."""

from tenura import Delivery
from tenura.operators import joins
from tenura.plans import snapshot
from tests.support import collect_by_key, write_delivery

# Synthetic data: branch A appears in most of customer 1's rows, but only once after deduplication.
AMBIGUOUS_ROWS = [
    *({"customer_no": raw_id, "branch": "A"} for raw_id in ("1", " 1", "1.0", "1")),
    {"customer_no": "1.0 ", "branch": "B", "product": "x"},
    {"customer_no": "1", "branch": " B", "product": "y"},
]
UNAMBIGUOUS_ROWS = [
    *[{"customer_no": "2", "branch": "UNKNOWN"}] * 3,
    {"customer_no": "2", "branch": "C"},
    {"customer_no": "3"},
    *({"branch": code} for code in "DE"),
]
EXPECTED_MAIN_BRANCHES = {"1": "B", "2": "C", "3": "UNKNOWN"}


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(40_000).selectExpr("id", "string(id % 20000) AS key")
    filtered_df = joins.apply_bloom_filter(df, df.filter("id < 5000"), "key")
    assert filtered_df.columns == df.columns
    counts = collect_by_key(filtered_df.groupBy("key").count(), "key", "count")
    assert (
        set(counts.values()) == {2}
        and counts.keys() >= set(map(str, range(5000)))
        and len(counts) < 5050
    )


def test_branch_mode_is_computed_only_for_multi_branch_customers(
    spark, tmp_path, monkeypatch
):
    seen_customers = []
    original_main_codes = snapshot.main_codes
    session = spark.newSession()

    def spy_main_codes(df, columns):
        if df.sparkSession is session:
            seen_customers.extend(row.customer_no for row in df.collect())
        return original_main_codes(df, columns)

    monkeypatch.setattr(snapshot, "main_codes", spy_main_codes)
    export_df = Delivery(
        session, write_delivery(tmp_path, AMBIGUOUS_ROWS + UNAMBIGUOUS_ROWS)
    ).export()
    result_df = snapshot.main_branches(export_df, None).select(
        "customer_no", "main_branch", "distinct_branch"
    )
    assert sorted(result_df.collect()) == [
        ("1", "B", 2),
        ("2", "C", 1),
        ("3", "UNKNOWN", 0),
    ]
    assert set(seen_customers) == {"1"}
