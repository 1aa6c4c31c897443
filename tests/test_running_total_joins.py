"""Running totals never broadcast their input, regardless of file size."""

from pyspark.sql import functions as F

from tenura.operators.ordering import running_totals
from tests.support import executed_plan, collect_by_key


def test_running_totals_do_not_broadcast(spark, store):
    df = store.table("steps").replace(spark.range(300))
    totals_df = running_totals(df, [F.asc("id")], {"place": "1L", "reached": "id"})
    assert "Broadcast" not in executed_plan(totals_df)
    assert collect_by_key(totals_df, "id", "reached") == {
        i: sum(range(i + 1)) for i in range(300)
    }
