"""Streaming jobs for incoming export files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenura.functions.expressions import with_expressions
from tenura.operators.cleaning import complete_rows, nullify_missing, record_digest
from tenura.plans.accounts import daily_closures
from tenura.plans.labels import CodeBook
from tenura.plans.staging import STAGED_FIELDS, stage_rows
from tenura.settings import DEFAULTS, Settings
from tenura.sources.delivery import EXPORT
from tenura.sources.schemas import EXPORT_FIELDS
from tenura.sources.store import Store
from tenura.streaming.runtime import Inbox, start, start_append_stream

STREAMED_STAGING = "streamed_staging"
DAILY_CLOSURES = "daily_closures"


def start_export_staging(
    source: Inbox, code_book: CodeBook, store: Store, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Start a stream that deduplicates export records and stages them using the batch job's rules."""
    export_df = nullify_missing(source.read(store.spark, EXPORT), EXPORT_FIELDS)
    deduplicated_df = with_expressions(
        export_df, digest=record_digest(EXPORT_FIELDS)
    ).dropDuplicates(["digest"])
    staged_df = code_book.label(stage_rows(deduplicated_df, settings)).selectExpr(
        *STAGED_FIELDS
    )
    return start_append_stream(staged_df, source, store, STREAMED_STAGING)


def start_daily_closures(
    source: Inbox, store: Store, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Start a stream that maintains exact daily account closure counts and flags campaigns.

    The table has only one row per calendar day, so each micro-batch overwrites it in full.
    """
    fields = ["account_no", "acct_close_date"]
    staged_df = stage_rows(source.read(store.spark, EXPORT).select(*fields), settings)
    closures_df = complete_rows(staged_df.select(*fields), fields).distinct()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.table(DAILY_CLOSURES).replace(batch_df)

    writer = daily_closures(closures_df, settings).writeStream.outputMode("complete")
    return start(writer.foreachBatch(write_batch), source, store, DAILY_CLOSURES)
