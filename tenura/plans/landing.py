"""Landing layer: load the delimited export into a columnar table, keeping values as strings."""

from pyspark.sql import DataFrame

from tenura.sources.delimited import Dialect, read_delimited
from tenura.sources.delivery import EXPORT, Delivery
from tenura.sources.schemas import EXPORT_FIELDS, LINE_NO
from tenura.sources.store import Store

LANDING_TABLE = "landed_export"


def land_export(
    source_path: str, store: Store, dialect: Dialect = Dialect()
) -> DataFrame:
    """Overwrite the landing table with the rows of the export files, including duplicates."""
    raw_df = read_delimited(store.spark, source_path, EXPORT_FIELDS, dialect)
    return store.table(LANDING_TABLE).replace(raw_df.select(LINE_NO, *EXPORT_FIELDS))


def with_landed_export(delivery: Delivery, store: Store) -> Delivery:
    """Return a delivery that reads its export from the landing table, enabling column pruning."""
    [landing_folder] = store.table(LANDING_TABLE).folders()
    return Delivery(
        delivery.spark, delivery.folder.path, delivery.dialect, {EXPORT: landing_folder}
    )
