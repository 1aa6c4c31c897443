"""Tests that the largest tables are exported as gzip files that decompress to plain CSV."""

import csv
import gzip
from pathlib import Path

from tenura import Delivery
from tenura.plans.clean import CLEAN_TABLE, run_clean_export
from tenura.plans.snapshot import run_snapshot, run_status_target
from tests.support import write_delivery


def test_clean_export_and_status_dataset_are_gzipped_with_header(
    spark, store, tmp_path
):
    export_rows = [
        {"customer_no": customer_no, "account_status": "Closed"}
        for customer_no in "123"
    ]
    run_clean_export(
        Delivery(spark, write_delivery(tmp_path / "delivery", export_rows)), store
    )
    run_snapshot(store)
    run_status_target(store)
    for table_name in (CLEAN_TABLE, "status_churn_dataset"):
        files = Path(store.csv(table_name).folders()[0].path).glob("*.csv.gz")
        texts = (gzip.decompress(file.read_bytes()).decode() for file in files)
        rows = [row for text in texts for row in csv.DictReader(text.splitlines())]
        assert sorted(row["customer_no"] for row in rows) == ["1", "2", "3"]
        assert store.csv(table_name).read().count() == 3
