"""Tests that stored tables are smaller on disk than Spark's default Parquet output."""

from pathlib import Path


def test_stored_table_is_smaller_than_default_parquet(spark, store, tmp_path):
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        "string(70000000000 + 7 * id) AS customer_no"
    )
    df.write.parquet(str(tmp_path / "default"))
    table = store.table("customers")
    assert table.replace(df).collect() == df.collect()
    stored_bytes, default_bytes = (
        sum(file.stat().st_size for file in Path(folder).glob("*.parquet"))
        for folder in (table.folders()[0].path, tmp_path / "default")
    )
    assert 0 < stored_bytes < 0.75 * default_bytes
