"""Tests that CSV exports are split into multiple files so they can be read in parallel."""

from pathlib import Path


def test_large_partition_is_split_by_max_records_per_file(spark, store):
    table = store.csv("rows")
    stored_df = table.replace(spark.range(0, 250_000, 1, 1))
    files = sorted(Path(table.folders()[0].path).glob("*.csv"))
    assert [len(file.read_text().splitlines()) - 1 for file in files] == [
        100_000,
        100_000,
        50_000,
    ]
    assert stored_df.distinct().count() == 250_000
