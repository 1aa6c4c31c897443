"""Streaming jobs for incoming scores and scoring requests."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenura.functions.dates import date_key, to_utc_wall_clock
from tenura.functions.expressions import with_expressions, literal
from tenura.models.classifiers import ChurnModel
from tenura.scoring.feed import SCORE_COLUMNS, latest_score_per_key, filter_valid_scores
from tenura.scoring.forms import IS_VALID, deduplicate_requests, parse_requests
from tenura.scoring.risk import RISK_LEVELS, add_prediction_columns
from tenura.settings import DEFAULTS, Settings
from tenura.sources.store import Store, StoredModel
from tenura.streaming.runtime import Inbox, start, start_append_stream

DAILY_SCORES = "daily_scores"
SCORING_RESPONSES = "request_answers"

DATE_KEY = "scoring_date_key"
DAILY_KEYS = ("customer_no", DATE_KEY, "model_name")
# Once a day has this many partitions, the next batch with rows for that day compacts them into one.
PARTS_PER_DAY = 32


def _parse_date_key(part: str) -> int:
    return int(part.partition("_")[0])


def merge_scores(
    store: Store, feed_df: DataFrame, batch_key: str, parts_per_day: int = PARTS_PER_DAY
) -> None:
    """Add a batch's latest score per key to the daily scores table, as one partition per day.

    Deduplication across batches is merge-on-read, so writes scale with the batch rather than the table.
    Idempotent: a batch whose partitions already exist is skipped.
    """
    table = store.table(DAILY_SCORES)
    partitions = table.parts()
    if any(part.partition("_")[2] == batch_key for part in partitions):
        return
    dated_df = with_expressions(
        filter_valid_scores(feed_df),
        **{DATE_KEY: date_key(to_utc_wall_clock("scored_at"))},
    )
    incoming_df = dated_df.select(*DAILY_KEYS, *SCORE_COLUMNS)
    days_to_compact = {
        day
        for day, count in Counter(map(_parse_date_key, partitions)).items()
        if count >= parts_per_day
    }
    if days_to_compact:
        days_to_compact &= {
            row[DATE_KEY] for row in incoming_df.select(DATE_KEY).distinct().collect()
        }
    parts_to_compact = {
        part for part in partitions if _parse_date_key(part) in days_to_compact
    }
    existing_df = table.read_or_empty(incoming_df.schema, parts_to_compact).select(
        *incoming_df.columns
    )
    latest_df = latest_score_per_key(existing_df.union(incoming_df), DAILY_KEYS)
    table.replace_partitions(
        latest_df,
        f"concat(string({DATE_KEY}), {literal(f'_{batch_key}')})",
        dropped=parts_to_compact,
    )


def read_daily_scores(store: Store) -> DataFrame:
    """Read the latest score per customer, UTC day and model. Filters on those keys are pushed down."""
    scores_df = store.table(DAILY_SCORES).read()
    return with_expressions(
        latest_score_per_key(scores_df, DAILY_KEYS),
        risk_level=RISK_LEVELS.label("churn_probability"),
    )


def start_score_upsert(source: Inbox, store: Store) -> StreamingQuery:
    """Start a stream that upserts the score feed into the table read by `read_daily_scores`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint. The query ID changes too, so the pair stays unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        merge_scores(store, batch_df, f"{query_id}-{batch_id}")

    writer = source.read(store.spark, "score_feed").writeStream.foreachBatch(
        upsert_batch
    )
    return start(writer, source, store, DAILY_SCORES)


def start_request_scoring(
    source: Inbox,
    stored_model: StoredModel,
    store: Store,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Start a stream that writes one response per request: the model's score or a rejection reason."""
    requests_df = parse_requests(
        deduplicate_requests(source.read(store.spark, "score_requests"))
    )
    model = ChurnModel.load(stored_model.current())
    scored_df = with_expressions(
        model.score(requests_df),
        churn_probability=f"if({IS_VALID}, churn_probability, NULL)",
    )
    responses_df = add_prediction_columns(scored_df, settings).selectExpr(
        "request_id",
        "sent_at",
        "request_status",
        "churn_probability",
        "predicted_churn AS prediction",
        "risk_level",
    )
    return start_append_stream(responses_df, source, store, SCORING_RESPONSES)
