"""Command-line interface: `python -m tenura JOB --input FOLDER --output FOLDER [options]`."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import DataFrame

from tenura.analytics.dashboards import run_dashboards
from tenura.analytics.segments import run_segment_analysis
from tenura.analytics.status import run_status_analysis
from tenura.errors import JobError, MissingInputError
from tenura.governance import registry, tracking
from tenura.housekeeping import superseded_folders
from tenura.models import serving, training
from tenura.models.classifiers import BOOSTED
from tenura.plans import modelling, snapshot
from tenura.plans.clean import run_clean_export
from tenura.plans.labels import CodeBook
from tenura.plans.landing import land_export, with_landed_export
from tenura.plans.staging import run_staging
from tenura.plans.target import run_target
from tenura.profiling.quality import run_inventory, run_quality_assessment
from tenura.refresh import run_full_refresh
from tenura.scoring.drift import feature_drift
from tenura.scoring.monitoring import run_score_monitoring
from tenura.session import build_session
from tenura.settings import Settings
from tenura.sources.delimited import ENCODINGS, Dialect
from tenura.sources.delivery import EXPORT, Delivery
from tenura.sources.store import Store, StoredModel
from tenura.streaming import exports, scores
from tenura.streaming.runtime import Inbox
from tenura.warehouse.customer_feed import run_customer_feed_load
from tenura.warehouse.factors import run_factor_backfill
from tenura.warehouse.history import customer_movements
from tenura.warehouse.integrity import incoming_key_report
from tenura.warehouse.load import run_warehouse_load
from tenura.warehouse.run_log import RunLog
from tenura.warehouse.upgrade import adopt_customers, upgrade_schema


@dataclass(frozen=True)
class Invocation:
    """Parsed command-line options, with the store and settings built from them."""

    options: argparse.Namespace
    store: Store
    settings: Settings

    def required(self, option: str) -> str | date:
        """Return the value of a required option, raising `MissingInputError` if it is not set."""
        value = getattr(self.options, option)
        if value is None:
            raise MissingInputError(f"{self.options.job} needs --{option}")
        return value

    @property
    def delivery(self) -> Delivery:
        """The input datasets."""
        dialect = Dialect(
            self.options.encoding, line_breaks=not self.options.single_line
        )
        delivery = Delivery(self.store.spark, self.required("input"), dialect)
        return (
            with_landed_export(delivery, self.store)
            if self.options.landed
            else delivery
        )

    @property
    def inbox(self) -> Inbox:
        """The file source for streaming jobs."""
        return Inbox(self.required("inbox"), interval=self.options.interval)

    @property
    def modelling(self) -> DataFrame:
        """The modelling table used for reporting or scoring."""
        source = Store(
            self.store.spark, self.options.customers_from or self.options.output
        )
        return source.table(modelling.MODELLING_TABLE).read()

    @property
    def model(self) -> StoredModel:
        """The boosted model used for scoring: a registered version if specified, else the latest saved."""
        source = Store(self.store.spark, self.options.model_from or self.options.output)
        version = self.options.model_version
        return (
            source.model(BOOSTED)
            if version is None
            else registry.load_registered_model(source, version)
        )


Job = Callable[[Invocation], DataFrame | None]
JOBS: dict[str, Job] = {}


def _job(run: Job) -> Job:
    JOBS[run.__name__.strip("_").replace("_", "-")] = run
    return run


@_job
def _land(ctx: Invocation) -> None:
    """turn the delimited export into a columnar table"""
    land_export(ctx.delivery.locate(EXPORT).path, ctx.store, ctx.delivery.dialect)


@_job
def _inventory(ctx: Invocation) -> DataFrame:
    """take stock of the delivered datasets"""
    return run_inventory(ctx.delivery, ctx.store)


@_job
def _quality(ctx: Invocation) -> DataFrame:
    """grade the raw export"""
    return run_quality_assessment(ctx.delivery, ctx.store, ctx.settings)


@_job
def _stage(ctx: Invocation) -> None:
    """build the staging table and its journal"""
    run_staging(ctx.delivery, ctx.store, ctx.settings)


@_job
def _target(ctx: Invocation) -> None:
    """label churn from the staging table"""
    run_target(ctx.store, ctx.settings)


@_job
def _features(ctx: Invocation) -> DataFrame:
    """build and certify the modelling table"""
    modelling.run_modelling(ctx.store, ctx.settings)
    return modelling.validate_modelling(ctx.store)


@_job
def _segments(ctx: Invocation) -> DataFrame:
    """report churn by segment from the modelling table"""
    return run_segment_analysis(ctx.modelling, ctx.store)


@_job
def _clean(ctx: Invocation) -> None:
    """write the filled, repeat-free copy of the export"""
    run_clean_export(ctx.delivery, ctx.store)


@_job
def _snapshot(ctx: Invocation) -> DataFrame:
    """build extraction-day features from the clean export and report status churn"""
    snapshot.run_snapshot(ctx.store, ctx.settings)
    return run_status_analysis(snapshot.run_status_target(ctx.store), ctx.store)


@_job
def _prepare(ctx: Invocation) -> None:
    """fit and save imputation and encoding"""
    training.run_preparation(ctx.store, ctx.settings)


@_job
def _baselines(ctx: Invocation) -> DataFrame:
    """train and compare the three baseline models"""
    training.run_baselines(ctx.store, ctx.settings)
    return training.ranked_comparison(ctx.store)


@_job
def _boost(ctx: Invocation) -> DataFrame:
    """train and save the boosted model"""
    training.run_boosting(ctx.store, ctx.settings)
    return training.ranked_comparison(ctx.store)


@_job
def _score(ctx: Invocation) -> None:
    """score the portfolio into risk tiers"""
    serving.run_risk_scoring(ctx.modelling, ctx.model, ctx.store, ctx.settings)


@_job
def _explain(ctx: Invocation) -> DataFrame:
    """rank the model's inputs and store each customer's main risk factors"""
    serving.run_importance(ctx.model, ctx.store)
    return serving.run_explanations(ctx.modelling, ctx.model, ctx.store)


@_job
def _extract(ctx: Invocation) -> None:
    """publish the dashboard extract"""
    control_customer = ctx.options.control_customer
    serving.run_extract(
        ctx.modelling, ctx.model, ctx.store, ctx.settings, control_customer
    )


@_job
def _answer(ctx: Invocation) -> None:
    """score the delivered forms"""
    responses = serving.answer_requests(
        ctx.delivery.read("score_requests"), ctx.model, ctx.settings
    )
    ctx.store.table("form_answers").replace(responses)


@_job
def _monitor(ctx: Invocation) -> DataFrame:
    """evaluate the models in service against the target table"""
    return run_score_monitoring(ctx.delivery, ctx.store, ctx.settings)


@_job
def _drift(ctx: Invocation) -> DataFrame:
    """measure how far the delivered forms have moved from the modelled customers"""
    drift = feature_drift(ctx.modelling, ctx.delivery.read("score_requests"))
    return ctx.store.report("request_feature_drift").replace(drift)


@_job
def _track(ctx: Invocation) -> DataFrame:
    """record the trained models as runs"""
    if ctx.options.input is not None:
        tracking.adopt_runs(ctx.delivery, ctx.store)
    runs = tracking.track_runs(
        ctx.store, training.ranked_comparison(ctx.store), ctx.settings
    )
    return runs.select("run_id", "run_name", "metrics.*")


@_job
def _register(ctx: Invocation) -> DataFrame:
    """make the latest boosted run the next model version"""
    runs = ctx.store.table(tracking.RUNS).read()
    entries = registry.register_model(ctx.store, runs)
    return registry.summarise_governance(runs, entries, ctx.settings)


@_job
def _check_keys(ctx: Invocation) -> DataFrame:
    """count delivered rows that would break warehouse keys"""
    return ctx.store.report("key_constraints").replace(
        incoming_key_report(ctx.delivery)
    )


@_job
def _upgrade(ctx: Invocation) -> None:
    """bring the warehouse to the current schema"""
    if ctx.options.input is not None:
        adopt_customers(ctx.delivery, ctx.store)
    upgrade_schema(ctx.store)


@_job
def _warehouse(ctx: Invocation) -> DataFrame:
    """load the star schema with the scores of the models in service"""
    return run_warehouse_load(
        ctx.delivery, ctx.store, ctx.settings, ctx.options.scored_until
    )


@_job
def _factors(ctx: Invocation) -> None:
    """fill the scoring fact's explanation columns for the as-of date"""
    run_factor_backfill(ctx.modelling, ctx.model, ctx.store, ctx.settings.as_of)


@_job
def _movements(ctx: Invocation) -> DataFrame:
    """store who entered, stayed or left between an earlier date and the as-of date"""
    movements = customer_movements(ctx.store, ctx.required("since"), ctx.settings.as_of)
    return (
        ctx.store.table("customer_movements")
        .replace(movements)
        .groupBy("date_key", "movement")
        .count()
    )


@_job
def _customer_feed(ctx: Invocation) -> None:
    """merge the customer feed into the customer dimension"""
    run_customer_feed_load(ctx.delivery, ctx.store)


@_job
def _dashboards(ctx: Invocation) -> None:
    """write the dashboard tables from the warehouse"""
    run_dashboards(ctx.store, ctx.settings)


@_job
def _refresh(ctx: Invocation) -> DataFrame:
    """run everything from the export through training to the warehouse"""
    return run_full_refresh(ctx.delivery, ctx.store, ctx.settings)


@_job
def _runs(ctx: Invocation) -> DataFrame:
    """show the latest entries of the run log"""
    return RunLog(ctx.store).runs().orderBy("run_no", ascending=False)


@_job
def _superseded(ctx: Invocation) -> DataFrame:
    """list the stored folders that may be deleted"""
    return ctx.store.report("superseded_folders").replace(superseded_folders(ctx.store))


@_job
def _stream_staging(ctx: Invocation) -> None:
    """stage export files as they arrive"""
    codes = CodeBook(ctx.delivery)
    exports.start_export_staging(
        ctx.inbox, codes, ctx.store, ctx.settings
    ).awaitTermination()


@_job
def _stream_closures(ctx: Invocation) -> None:
    """count closed accounts per day as export files arrive"""
    exports.start_daily_closures(ctx.inbox, ctx.store, ctx.settings).awaitTermination()


@_job
def _stream_scores(ctx: Invocation) -> None:
    """merge arriving scores into the daily scoring table"""
    scores.start_score_upsert(ctx.inbox, ctx.store).awaitTermination()


@_job
def _stream_forms(ctx: Invocation) -> None:
    """answer scoring forms as they arrive"""
    scores.start_request_scoring(
        ctx.inbox, ctx.model, ctx.store, ctx.settings
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tenura",
        description="Customer-retention jobs on Spark.",
        epilog="jobs:\n"
        + "\n".join(f"  {name:17}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument("--input", help="folder of the delivered datasets")
    parser.add_argument(
        "--output", required=True, help="folder of tables, reports and models"
    )
    parser.add_argument(
        "--encoding", choices=ENCODINGS, default="utf-8", help="of delimited files"
    )
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="no delimited value holds a line break",
    )
    parser.add_argument(
        "--landed", action="store_true", help="use the export that `land` stored"
    )
    parser.add_argument(
        "--customers-from", help="output folder of the run whose customers to score"
    )
    parser.add_argument(
        "--model-from", help="output folder of the run whose model to score with"
    )
    parser.add_argument(
        "--model-version", type=int, help="registered version to score with"
    )
    parser.add_argument(
        "--scored-until", type=date.fromisoformat, help="last UTC day of scores to load"
    )
    parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="earlier date that `movements` compares",
    )
    parser.add_argument("--inbox", help="folder that a stream follows")
    parser.add_argument(
        "--interval", help="keep a stream running at this pace, like '1 minute'"
    )
    parser.add_argument(
        "--control-customer", help="customer whose score the extract reports"
    )
    for setting in fields(Settings):
        parser.add_argument(
            f"--{setting.name.replace('_', '-')}",
            type=date.fromisoformat if setting.type is date else setting.type,
            default=setting.default,
            help="default: %(default)s",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print its summary if it has one, and return the exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        settings = Settings(
            **{field.name: getattr(options, field.name) for field in fields(Settings)}
        )
    except ValueError as error:
        parser.error(str(error))
    store = Store(build_session(f"tenura {options.job}"), options.output)
    try:
        summary = JOBS[options.job](Invocation(options, store, settings))
    except JobError as error:
        print(f"{options.job} failed: {error}", file=sys.stderr)
        return 1
    if summary is not None:
        summary.show(100, truncate=60)
    return 0
