"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offerlake.feeds import FEEDS, Feed
from offerlake.jobs import (
    daily,
    expiry,
    formatting,
    ingest,
    refresh,
    reporting,
    training,
    usage,
)
from offerlake.models.settings import FAMILIES, FOREST, ModelSettings
from offerlake.operators.labels import CHUNK_SIZE
from offerlake.operators.terms import collect_stop_words
from offerlake.plans import catalog, inputs
from offerlake.reports.adhoc import run_sql
from offerlake.session import build_session
from offerlake.sources.history import OfferHistory
from offerlake.sources.lake import FORMATTED_OFFERS, PAGE_LOG, RATINGS, TABLES, Lake
from offerlake.sources.live import FeedClient, LivePages, Requester
from offerlake.sources.pages import LoggedPages, PageSource
from offerlake.sources.raw import land_records
from offerlake.sources.recorded import ReplayRequester
from offerlake.sources.search import BulkEndpoint, BulkSender, search_table
from offerlake.sources.tables import SCHEMAS, read_table, stream_table
from offerlake.streaming import monitors, zones
from offerlake.streaming.runner import StreamRunner

Command = Callable[[SparkSession, Namespace], object]

_MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "lake": {"metavar": "ROOT", "help": "the lake's root folder or URI"},
    "day": {
        "type": date.fromisoformat,
        "help": "the day to work on, as 2024-04-15 or 20240415",
    },
    "until": {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "work on all days from --day to this one",
    },
    "feed": {
        "action": "append",
        "choices": [feed.name for feed in FEEDS],
        "help": "only this feed",
    },
    "page-log": {
        "metavar": "PATH",
        "help": "take the pages from this Parquet table of answers",
    },
    "address": {
        "action": "append",
        "metavar": "FEED=URL",
        "help": "fetch a feed's pages from this URL",
    },
    "replies": {
        "metavar": "PATH",
        "help": "ask this Parquet table of recorded replies instead of the feeds",
    },
    "last-page": {"type": int, "help": "fetch no page beyond this one"},
    "multi-line": {
        "action": "store_true",
        "help": "each raw file is one JSON value that may span lines",
    },
    "model": {"metavar": "PATH", "help": "the saved salary model"},
    "table": {
        "metavar": "PATH",
        "help": "the search table, or the table that a stream keeps",
    },
    "bulk-url": {
        "metavar": "URL",
        "help": "also post the documents to this bulk endpoint",
    },
    "retry-delay": {
        "type": float,
        "default": daily.RETRY_DELAY_SECONDS,
        "help": "seconds before a second try",
    },
    "file": {"metavar": "PATH", "help": "a salary CSV file, or a folder of them"},
    "layout": {
        "choices": ["bands", "means"],
        "default": "bands",
        "help": "which kind of salary file it is",
    },
    "family": {"choices": FAMILIES, "default": FOREST, "help": "the kind of model"},
    "buckets": {
        "type": int,
        "default": ModelSettings.buckets,
        "help": "the size of the forest's hash space",
    },
    "feature-index": {
        "type": int,
        "default": 0,
        "help": "for isotonic: which term to use, 0 being the most frequent",
    },
    "stop-words": {
        "metavar": "PATH",
        "help": "a text file with one stop word per line",
    },
    "folder": {"metavar": "PATH", "help": "the folder of chunk models"},
    "chunk-size": {
        "type": int,
        "default": CHUNK_SIZE,
        "help": "training pairs per chunk",
    },
    "members": {"type": int, "help": "how many chunk models make up the ensemble"},
    "bands": {"metavar": "PATH", "help": "a salary-band file with new training pairs"},
    "history": {"metavar": "PATH", "help": "the history of offer versions"},
    "versions-kept": {
        "type": int,
        "default": 2,
        "help": "how many versions of the table must stay readable",
    },
    "days-kept": {
        "type": int,
        "default": expiry.RETENTION_DAYS,
        "help": "how many days an offer may go unseen",
    },
    "zone": {
        "choices": list(TABLES),
        "metavar": "ZONE/TABLE",
        "help": ", ".join(TABLES),
    },
    "statement": {"metavar": "SQL", "help": "a statement over the view job"},
    "report": {
        "choices": reporting.REPORTS,
        "metavar": "NAME",
        "help": ", ".join(reporting.REPORTS),
    },
    "query": {
        "choices": list(catalog.queries()),
        "metavar": "NAME",
        "help": "a name from the list command",
    },
    "data": {"metavar": "FOLDER", "help": "the folder of input tables"},
    "checkpoint": {"metavar": "PATH", "help": "where the stream keeps its progress"},
    "interval": {
        "help": "keep running with this trigger interval, such as '5 minutes'"
    },
    "state-partitions": {
        "type": int,
        "help": "how many parts the stream's state has; about one per core",
    },
    "output": {
        "metavar": "PATH",
        "help": "write the result to this new Parquet folder instead of showing it",
    },
}

_COMMANDS: dict[str, tuple[Command, list[str], list[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, on the given session or on the one that ``spark-submit`` sets up."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("offerlake").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name}: {query.__doc__}")
        return
    result = _COMMANDS[options.command][0](
        spark or build_session(f"offerlake {options.command}"), options
    )
    if not isinstance(result, DataFrame):
        print(result)
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="offerlake", description="Job-offer analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in required + optional:
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser


def _register_command(
    name: str, required: str, optional: str = ""
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, required.split(), optional.split())
        return handler

    return register


@_register_command(
    "daily",
    "lake day model table",
    "until page-log address replies last-page bulk-url retry-delay",
)
def _daily(spark: SparkSession, options: Namespace) -> daily.RunReport:
    """Run the daily pipeline, from feed ingestion to the search table and bulk export."""
    lake = Lake(spark, options.lake)
    source = _build_page_source(lake, options)
    days = _get_date_range(options)
    return daily.run_daily(
        lake,
        source,
        days,
        options.model,
        options.table,
        _build_sender(options),
        options.retry_delay,
    )


@_register_command(
    "ingest", "lake day", "until feed page-log address replies last-page"
)
def _ingest(spark: SparkSession, options: Namespace) -> ingest.IngestResult:
    """Ingest feed pages into the raw zone."""
    lake = Lake(spark, options.lake)
    return ingest.land_pages(
        lake,
        _build_page_source(lake, options),
        _get_date_range(options),
        _select_feeds(options),
    )


@_register_command("refetch", "lake day", "until address replies output")
def _refetch(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refetch pages with no valid response in the lake's page log, and re-ingest the affected days."""
    return ingest.recover_pages(
        Lake(spark, options.lake),
        _build_client(spark, options),
        _get_date_range(options),
    )


@_register_command("load-tables", "lake data")
def _load_tables(spark: SparkSession, options: Namespace) -> str:
    """Load raw record and rating tables from a folder into the lake, overwriting the days they cover."""
    lake = Lake(spark, options.lake)
    offer_count = sum(
        land_records(lake, feed, inputs.feed_records(spark, options.data, feed)).rows
        for feed in FEEDS
    )
    rating_count = lake.replace(
        RATINGS, read_table(spark, options.data, "offer_ratings")
    ).rows
    return f"{offer_count} raw offers and {rating_count} ratings loaded"


@_register_command("format", "lake day", "until feed multi-line")
def _format(spark: SparkSession, options: Namespace) -> str:
    """Convert raw JSON to canonical offers in the formatted zone."""
    lake = Lake(spark, options.lake)
    offer_count = formatting.format_days(
        lake,
        _get_date_range(options),
        _select_feeds(options),
        multi_line=options.multi_line,
    )
    return f"{offer_count} offers formatted"


@_register_command("backfill", "lake day until", "output")
def _backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill the formatted zone for a date range, resuming any unfinished run, and report counts."""
    lake = Lake(spark, options.lake)
    formatting.backfill(lake, options.day, options.until)
    return formatting.summarize_formatted_zone(lake, _get_date_range(options)).orderBy(
        "day_key", "feed"
    )


@_register_command("combine", "lake day model", "until")
def _combine(spark: SparkSession, options: Namespace) -> str:
    """Union both formatted feeds and estimate each offer's salary."""
    return f"{daily.combine_days(Lake(spark, options.lake), _get_date_range(options), options.model)} offers combined"


@_register_command("index", "lake day table", "until")
def _index(spark: SparkSession, options: Namespace) -> str:
    """Upsert combined offers into the search table, one day at a time."""
    counts_by_day = daily.index_each_day(
        Lake(spark, options.lake), _get_date_range(options), options.table
    )
    return f"{sum(counts_by_day.values())} offers loaded"


@_register_command("expire-offers", "lake day table", "until days-kept bulk-url")
def _expire_offers(spark: SparkSession, options: Namespace) -> str:
    """Upsert a day's offers into the search table, and archive and delete offers no longer in the feeds."""
    lake = Lake(spark, options.lake)
    sender = _build_sender(options)
    stats_by_day = {
        day: expiry.upsert_and_expire_offers(
            lake, day, options.table, options.days_kept, sender
        )
        for day in _get_date_range(options)
    }
    return "\n".join(f"{day}: {stats}" for day, stats in stats_by_day.items())


@_register_command("explain", "table model", "output")
def _explain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show each word's contribution to the salary estimate of each current offer."""
    return daily.explain_offers(spark, options.table, options.model)


@_register_command("folders", "lake zone", "day until feed")
def _folders(spark: SparkSession, options: Namespace) -> str:
    """List the current day-partition folders of a lake table, for external tools to read."""
    return "\n".join(
        Lake(spark, options.lake).folders(
            TABLES[options.zone], _get_date_range(options), _select_feeds(options)
        )
    )


@_register_command("expired", "", "table lake versions-kept")
def _list_expired_folders(spark: SparkSession, options: Namespace) -> str:
    """List search table or lake folders that no retained version references, so they can be deleted."""
    if not (options.table or options.lake):
        raise SystemExit("give --table or --lake")
    folders = (
        search_table(spark, options.table).expired_folders(options.versions_kept)
        if options.table
        else []
    )
    for table in TABLES.values() if options.lake else ():
        folders += Lake(spark, options.lake).expired_folders(
            table, options.versions_kept
        )
    return "\n".join(folders)


@_register_command("record-history", "lake day history", "until")
def _record_history(spark: SparkSession, options: Namespace) -> str:
    """Merge formatted offers into the offer version history."""
    return f"{daily.record_history(Lake(spark, options.lake), _get_date_range(options), options.history)} offers recorded"


@_register_command("as-of", "history day", "output")
def _as_of(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show each offer's version as of the given day."""
    return OfferHistory(spark, options.history).as_of(options.day)


@_register_command("export", "lake day", "until bulk-url")
def _export(spark: SparkSession, options: Namespace) -> str:
    """Write combined offers as bulk files for a search index."""
    return f"{daily.export_days(Lake(spark, options.lake), _get_date_range(options), _build_sender(options))} documents exported"


@_register_command("usage", "lake day", "until")
def _usage(spark: SparkSession, options: Namespace) -> str:
    """Write the rating statistics and the ten best-rated listings to the usage zone."""
    lake = Lake(spark, options.lake)
    days = _get_date_range(options)
    return f"{usage.write_statistics(lake, days)} days summarised, {usage.write_top_rated(lake, days)} listings ranked"


@_register_command(
    "train", "file model", "layout family buckets feature-index stop-words"
)
def _train(spark: SparkSession, options: Namespace) -> str:
    """Train and save a salary model, and report its holdout error using an 80/20 split."""
    settings = replace(
        _settings(spark, options),
        buckets=options.buckets,
        feature_index=options.feature_index,
    )
    read_pairs = (
        training.read_band_pairs
        if options.layout == "bands"
        else training.read_mean_pairs
    )
    return _format_metrics(
        training.train_from_file(
            spark, options.file, options.model, settings, read_pairs
        )
    )


@_register_command("train-chunks", "file folder", "chunk-size family stop-words")
def _train_chunks(spark: SparkSession, options: Namespace) -> str:
    """Train the missing models for small consecutive chunks of a mean-salary file."""
    training.train_chunks_from_means(
        spark,
        options.file,
        options.folder,
        options.chunk_size,
        _settings(spark, options),
    )
    return f"every full chunk has a model in {options.folder}"


@_register_command("merge", "folder model", "members")
def _merge(spark: SparkSession, options: Namespace) -> str:
    """Merge all chunk models in a folder, or the first --members, into one saved model."""
    chunk_ids = None if options.members is None else range(options.members)
    return f"{training.merge_chunks(spark, options.folder, options.model, chunk_ids)} members merged into {options.model}"


@_register_command("train-ensemble", "file folder members", "family stop-words")
def _train_ensemble(spark: SparkSession, options: Namespace) -> str:
    """Train one model per equal-sized split of a mean-salary file, merge them and report the holdout error."""
    settings = _settings(spark, options)
    return _format_metrics(
        training.train_ensemble(
            spark, options.file, options.folder, options.members, settings
        )
    )


@_register_command("refresh", "file bands lake model table")
def _refresh(spark: SparkSession, options: Namespace) -> str:
    """Retrain with new salary bands; if the new model is better, promote it and rescore the stored offers."""
    lake = Lake(spark, options.lake)
    comparison = refresh.refresh_model(
        lake, options.file, options.bands, options.model, options.table
    )
    return f"RMSE {comparison.new_rmse} against {comparison.old_rmse}: {'promoted' if comparison.promoted else 'not promoted'}"


@_register_command("validate", "file model", "output")
def _validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Evaluate a saved model on a mean-salary file and return the actual and predicted values."""
    evaluation = training.validate(spark, options.file, options.model)
    print(_format_metrics(evaluation))
    return evaluation.scored


@_register_command("sql", "lake statement", "day until output")
def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run SQL over the formatted offers, exposed as the view 'job'."""
    return run_sql(
        Lake(spark, options.lake).read(FORMATTED_OFFERS, _get_date_range(options)),
        options.statement,
    )


@_register_command("report", "report lake", "table day until output")
def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a report on the lake or its search table."""
    return reporting.run_report(
        options.report,
        Lake(spark, options.lake),
        options.table,
        _get_date_range(options),
    )


@_register_command("query", "query data", "output")
def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query on a folder of input tables."""
    return catalog.queries()[options.query](spark, options.data)


@_register_command("stream-pages", "data checkpoint lake", "interval")
def _stream_pages(spark: SparkSession, options: Namespace) -> str:
    """Stream logged feed responses into the raw zone."""
    responses_df = stream_table(spark, options.data, "feed_pages")
    return _await_termination(
        zones.land_responses(
            Lake(spark, options.lake), responses_df, _build_stream_run(options)
        )
    )


@_register_command("stream-format", "data checkpoint lake", "interval")
def _stream_format(spark: SparkSession, options: Namespace) -> str:
    """Append offers to the formatted zone as they arrive."""
    return _await_termination(
        zones.append_formatted(
            Lake(spark, options.lake),
            _offers(spark, options),
            _build_stream_run(options),
        )
    )


@_register_command("stream-score", "data checkpoint lake model", "interval")
def _stream_score(spark: SparkSession, options: Namespace) -> str:
    """Score offers as they arrive and append them to the combined zone."""
    lake = Lake(spark, options.lake)
    return _await_termination(
        zones.append_scored(
            lake, _offers(spark, options), options.model, _build_stream_run(options)
        )
    )


@_register_command("stream-index", "data checkpoint table", "interval")
def _stream_index(spark: SparkSession, options: Namespace) -> str:
    """Upsert offers into the search table as they arrive."""
    return _await_termination(
        zones.upsert_offers(
            _offers(spark, options), options.table, _build_stream_run(options)
        )
    )


@_register_command(
    "stream-counts", "data checkpoint table", "interval state-partitions"
)
def _stream_counts(spark: SparkSession, options: Namespace) -> str:
    """Maintain a table of distinct offer counts per publication day and country."""
    return _await_termination(
        monitors.count_offers(
            _offers(spark, options), options.table, _build_stream_run(options)
        )
    )


@_register_command(
    "stream-errors", "data checkpoint table", "interval state-partitions"
)
def _stream_errors(spark: SparkSession, options: Namespace) -> str:
    """Maintain a table of each model's daily prediction error."""
    scores_df = stream_table(spark, options.data, "validation_scores")
    return _await_termination(
        monitors.monitor_errors(scores_df, options.table, _build_stream_run(options))
    )


def _get_date_range(options: Namespace) -> list[date] | None:
    if options.day is None:
        return None
    end_date = options.until or options.day
    if end_date < options.day:
        raise SystemExit("--until is before --day")
    return [
        options.day + timedelta(days=offset)
        for offset in range((end_date - options.day).days + 1)
    ]


def _select_feeds(options: Namespace) -> list[Feed]:
    return [feed for feed in FEEDS if not options.feed or feed.name in options.feed]


def _settings(spark: SparkSession, options: Namespace) -> ModelSettings:
    stop_words = options.stop_words and tuple(
        collect_stop_words(spark.read.text(options.stop_words).toDF("word"))
    )
    return ModelSettings(options.family, stop_words=stop_words)


def _build_client(spark: SparkSession, options: Namespace) -> Requester:
    if bool(options.address) == bool(options.replies):
        raise SystemExit("give either --address or --replies")
    if options.replies:
        return ReplayRequester(
            spark.read.schema(SCHEMAS["feed_replies"]).parquet(options.replies)
        )
    return FeedClient(dict(address.partition("=")[::2] for address in options.address))


def _build_page_source(lake: Lake, options: Namespace) -> PageSource:
    """Build a page source from live or replayed feeds or a given log, falling back to the lake's page log."""
    if options.address or options.replies:
        return LivePages(
            lake, _build_client(lake.spark, options), last_page=options.last_page
        )
    if options.page_log:
        return LoggedPages(
            lake.spark.read.schema(SCHEMAS["feed_pages"]).parquet(options.page_log)
        )
    if not set(lake.stored_days(PAGE_LOG)) & set(_get_date_range(options)):
        # Guard against a forgotten source option: ingesting zero pages would wipe these day partitions.
        raise SystemExit(
            "the lake has logged no pages for these days; give --address or --page-log"
        )
    return LoggedPages(lake.read(PAGE_LOG, _get_date_range(options)))


def _build_sender(options: Namespace) -> BulkSender | None:
    return BulkEndpoint(options.bulk_url) if options.bulk_url else None


def _format_metrics(evaluation: training.Evaluation) -> str:
    return f"RMSE {evaluation.rmse}; always guessing the mean gives {evaluation.baseline_rmse}"


def _offers(spark: SparkSession, options: Namespace) -> DataFrame:
    return inputs.offers(spark, options.data, as_stream=True)


def _build_stream_run(options: Namespace) -> StreamRunner:
    return StreamRunner(
        options.checkpoint, options.interval, getattr(options, "state_partitions", None)
    )


def _await_termination(query: StreamingQuery) -> str:
    query.awaitTermination()
    return "the stream has caught up"
