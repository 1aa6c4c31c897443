"""Access to the input datasets delivered by the bank's source systems."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tenura.errors import MissingInputError, UnsupportedFormatError
from tenura.operators.checks import require_columns
from tenura.sources.delimited import Dialect, read_delimited
from tenura.sources.files import Location
from tenura.sources.schemas import EXPORT_FIELDS, DATASET_SCHEMAS, LINE_NO
from tenura.sources.sizing import session_for_input_size

EXPORT = "account_export"


class Delivery:
    """Reader for a folder of datasets named `<name>.parquet` or `<name>.csv`, each a file or directory.

    Datasets in `location_overrides` are read from the given location instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dialect: Dialect = Dialect(),
        location_overrides: Mapping[str, Location] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, str(folder))
        self.dialect = dialect
        self._elsewhere = location_overrides or {}
        self._opened: dict[str, DataFrame] = {}

    def has(self, dataset: str) -> bool:
        """Return whether the dataset was delivered in any format."""
        return (
            dataset in self._elsewhere
            or self.folder.last_name(f"{dataset}.*") is not None
        )

    def locate(self, dataset: str) -> Location:
        """Return the dataset's location. Raises if it is missing or in an unsupported format."""
        if dataset in self._elsewhere:
            return self._elsewhere[dataset]
        for extension in ("parquet", "csv"):
            candidate = self.folder / f"{dataset}.{extension}"
            if candidate.exists():
                return candidate
        if self.has(dataset):
            raise UnsupportedFormatError(
                f"{dataset} must be delivered as .parquet or .csv"
            )
        raise MissingInputError(f"{self.folder.path} holds no dataset {dataset}")

    def read(self, dataset: str) -> DataFrame:
        """Read the raw dataset. Raises an error listing any missing required columns."""
        if dataset not in self._opened:
            path = self.locate(dataset).path
            required_columns = list(DATASET_SCHEMAS[dataset])
            if path.endswith(".csv"):
                df = read_delimited(self.spark, path, required_columns, self.dialect)
            else:
                df = self.spark.read.parquet(path)
                normalized_names = [name.strip().lower() for name in df.columns]
                df = (
                    df if normalized_names == df.columns else df.toDF(*normalized_names)
                )
            require_columns(df, required_columns, dataset)
            self._opened[dataset] = df
        return self._opened[dataset]

    def export(self, fields: Sequence[str] = EXPORT_FIELDS) -> DataFrame:
        """Read `line_no` and the given fields from the core-banking export."""
        return select_fields(self.read(EXPORT), fields)

    def sized(self) -> "Delivery":
        """Return this delivery in a session with partition counts scaled to the export size."""
        session = session_for_input_size(self.spark, self.locate(EXPORT).extent()[1])
        if session is self.spark:
            return self
        return Delivery(session, self.folder.path, self.dialect, self._elsewhere)


def select_fields(export_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select only `line_no` and the given fields to keep downstream query plans small."""
    return export_df.selectExpr(LINE_NO, *dict.fromkeys(fields))


def present_fields(df: DataFrame, fields: Iterable[str] = EXPORT_FIELDS) -> list[str]:
    """Return the subset of `fields` present in the DataFrame."""
    existing_columns = set(df.columns)
    return [name for name in fields if name in existing_columns]
