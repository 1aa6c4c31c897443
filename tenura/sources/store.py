"""Versioned output tables with atomic commits.

Spark's overwrite mode empties a folder before it writes, so a failed job would lose the table,
and a merge could not read the table it replaces. Instead, every write goes to a new folder and is
committed by adding a small numbered pointer file that lists the current folders. Nothing is deleted;
`tenura.housekeeping` lists the folders that are safe to remove. Each table supports one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenura.errors import MissingInputError
from tenura.functions.expressions import with_expressions
from tenura.operators.concurrency import map_concurrently
from tenura.sources.delimited import QUOTE_OPTIONS
from tenura.sources.files import Location
from tenura.sources.literals import create_dataframe
from tenura.sources.scratch import get_checkpoint_dir
from tenura.sources.sizing import session_for_input_size

CSV_FORMAT = {**QUOTE_OPTIONS, "header": "true"}
# Values may contain line breaks, so CSV files are not splittable. Cap their size to keep reads parallel.
CSV_ROWS_PER_FILE = 100_000
WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": {**CSV_FORMAT, "maxRecordsPerFile": CSV_ROWS_PER_FILE},
}
# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them
# if `nullValue` is not the empty string.
READ_OPTIONS = {"parquet": {}, "csv": {**CSV_FORMAT, "nullValue": "\0"}}
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

Validator = Callable[[DataFrame], object]
# Uncommitted pointers, keyed by table path. They take precedence over the published ones.
PartMetadata = dict[str, dict]


class VersionedFolder:
    """A folder whose versions are committed by adding a pointer file."""

    def __init__(
        self, location: Location, pending_pointers: PartMetadata | None = None
    ) -> None:
        self.location = location
        self._held = pending_pointers

    def version(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        name = self.location.last_name("_v*.json")
        return int(name.removeprefix("_v").removesuffix(".json")) if name else 0

    def exists(self) -> bool:
        """Return whether a pending or published version exists."""
        return self.location.path in (self._held or {}) or self.version() > 0

    def pointer(self) -> dict:
        """Return the current version's metadata. Raises `MissingInputError` if there is none."""
        if self.location.path in (self._held or {}):
            return self._held[self.location.path]
        version = self.version()
        if version == 0:
            raise MissingInputError(
                f"nothing has been published at {self.location.path}"
            )
        return json.loads((self.location / f"_v{version:09d}.json").read_text())

    def publish(self, write: Callable[[str], dict]) -> None:
        """Call `write` with a new subfolder name and commit the pointer it returns. Drafts defer the commit."""
        version = self.version() + 1
        pointer = write(f"v{version:09d}-{uuid4().hex[:8]}")
        if self._held is None:
            self.location.create_text(f"_v{version:09d}.json", json.dumps(pointer))
        else:
            self._held.pop(self.location.path, None)
            self._held[self.location.path] = pointer


class StoredModel(VersionedFolder):
    """A fitted model, stored in one folder per version."""

    def current(self) -> Location:
        """Return the current version's folder. Raises `MissingInputError` if there is none."""
        return self.location / self.pointer()["folder"]

    def as_of(self, folder: str) -> "StoredModel":
        """Return the model pinned to the version in the given subfolder."""
        return StoredModel(self.location, {self.location.path: {"folder": folder}})

    def save(self, write_model: Callable[[Location], object]) -> None:
        """Call `write_model` with a new version folder, then publish that version."""

        def write_version(folder: str) -> dict:
            write_model(self.location / folder)
            return {"folder": folder}

        self.publish(write_version)


class StoredTable(VersionedFolder):
    """A versioned Parquet or CSV table. Every write returns the updated table, read back from storage."""

    def __init__(
        self,
        location: Location,
        file_format: str = "parquet",
        pending_pointers: PartMetadata | None = None,
        **options: str,
    ) -> None:
        super().__init__(location, pending_pointers)
        self.file_format = file_format
        self._write_options = WRITE_OPTIONS[file_format] | options

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        pointer = self.pointer()
        folders = pointer["folders"]
        selected = (
            folders
            if partitions is None
            else sorted(folders.keys() & map(str, partitions))
        )
        return self._load(
            [folders[partition] for partition in selected],
            StructType.fromJson(pointer["schema"]),
        )

    def read_or_empty(
        self, schema: StructType | str, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with the given schema if it does not exist."""
        return self.read(partitions) if self.exists() else self._load([], schema)

    def folders(self) -> list[Location]:
        """Return the current data folders for path-based readers. Raises if the table does not exist."""
        return [self.location / name for name in self.pointer()["folders"].values()]

    def parts(self) -> list[str]:
        """Return the current partition names."""
        return list(self._current_folders())

    def stored_bytes(self) -> int:
        """Return the total size of the current files in bytes."""
        return sum(folder.extent()[1] for folder in self.folders())

    def sized(self) -> "StoredTable":
        """Return this table bound to a session whose parallelism is scaled to the table's size."""
        session = session_for_input_size(self.location.spark, self.stored_bytes())
        return StoredTable(
            Location(session, self.location.path),
            self.file_format,
            self._held,
            **self._write_options,
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        check: Validator | None = None,
    ) -> DataFrame:
        """Overwrite the whole table with `df`.

        `check` validates the written data before the commit. If it raises, the table is unchanged.
        """
        return self._write(df, partition_by, kept={}, check=check)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        check: Validator | None = None,
        dropped: Collection[str] = (),
    ) -> DataFrame:
        """Atomically overwrite the partitions present in `df`. Others are kept unless listed in `dropped`."""
        kept = {
            partition: folder
            for partition, folder in self._current_folders().items()
            if partition not in dropped
        }
        return self._write(df, partition_by, kept, check)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows without rewriting existing files."""
        return self._write(df, None, kept=self._current_folders())

    def _current_folders(self) -> dict[str, str]:
        return self.pointer()["folders"] if self.exists() else {}

    def _load(self, folders: Iterable[str], schema: StructType | str) -> DataFrame:
        spark = self.location.spark
        paths = [(self.location / name).path for name in folders]
        if not paths:
            return create_dataframe(spark, [], schema)
        return spark.read.load(
            paths, self.file_format, schema, **READ_OPTIONS[self.file_format]
        )

    def _save(
        self, df: DataFrame, partition_by: str | None, folder: str
    ) -> dict[str, str]:
        target = self.location / folder
        options = self._write_options
        if partition_by is None:
            df.write.save(target.path, self.file_format, **options)
            return {folder: folder}
        # Partition by a copy so the column stays in the data files and each folder can be read independently.
        writer = with_expressions(df, part=partition_by).write
        writer.save(target.path, self.file_format, partitionBy="part", **options)
        return {
            unquote(name.removeprefix("part=")): f"{folder}/{name}"
            for name in target.names("part=*")
        }

    def _write(
        self,
        df: DataFrame,
        partition_by: str | None,
        kept: dict[str, str],
        check: Validator | None = None,
    ) -> DataFrame:
        def write_version(folder: str) -> dict:
            new_folders = self._save(df, partition_by, folder)
            if check is not None:
                check(self._load(new_folders.values(), df.schema))
            return {"schema": df.schema.jsonValue(), "folders": kept | new_folders}

        self.publish(write_version)
        return self.read()


class Store:
    """The root folder for job outputs: tables, CSV exports, reports and models."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pending_pointers: PartMetadata | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, str(folder))
        self._held = pending_pointers

    @classmethod
    def scratch(cls, spark: SparkSession, name: str | None = None) -> "Store":
        """Return a store in the application's shared scratch space. Unnamed stores are always new."""
        return cls(spark, f"{get_checkpoint_dir(spark)}/store-{name or uuid4().hex}")

    @contextmanager
    def draft(self) -> Iterator["Store"]:
        """Yield a view of this store whose writes are committed only if the block succeeds.

        Pending writes are hidden from other readers, then published one at a time in write order.
        """
        pending_pointers: PartMetadata = {}
        yield Store(self.spark, self.folder.path, pending_pointers)
        for path, pointer in pending_pointers.items():
            VersionedFolder(Location(self.spark, path)).publish(
                lambda folder, pointer=pointer: pointer
            )

    def table(self, name: str) -> StoredTable:
        """Return the named Parquet table, for use by downstream jobs."""
        return StoredTable(self.folder / "tables" / name, "parquet", self._held)

    def csv(self, name: str, compressed: bool = False) -> StoredTable:
        """Return the named CSV export for tools outside Spark. If `compressed`, it is written as `.csv.gz`."""
        return StoredTable(
            self.folder / "exports" / name,
            "csv",
            self._held,
            **(GZIP if compressed else {}),
        )

    def report(self, name: str) -> StoredTable:
        """Return the named human-readable CSV report."""
        return StoredTable(self.folder / "reports" / name, "csv", self._held)

    def model(self, name: str) -> StoredModel:
        """Return the versioned storage for the named model."""
        return StoredModel(self.folder / "models" / name, self._held)

    def write_reports(self, **reports: DataFrame) -> dict[str, DataFrame]:
        """Write reports concurrently and return the stored DataFrames by name."""
        stored_dfs = map_concurrently(
            reports, lambda name: self.report(name).replace(reports[name])
        )
        return dict(zip(reports, stored_dfs))
