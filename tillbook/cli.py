"""Load, clean, analyse and publish retail sales with Spark.

Each job prints one JSON line reporting success or the error, and sets the exit code accordingly.
"""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import to_report_types
from tillbook.plans import dashboard, front_page, loading, refresh
from tillbook.plans.revisions import merge_revisions
from tillbook.queries.catalog import discover_queries
from tillbook.session import create_session_builder
from tillbook.sources.exports import export_table
from tillbook.sources.fetch import WEB_SCHEMES
from tillbook.sources.store import Store
from tillbook.sources.summaries import SECTION_SCHEMAS
from tillbook.sources.tables import Table, read_table_or_source
from tillbook.streaming import alerts, figures, ingest, pair_rules

_log = logging.getLogger(__name__)

_STREAMING_JOBS = {
    "refresh": ingest.incremental_refresh,
    "csv-folder": ingest.watch_csv_folder,
    "revenue": figures.live_revenue,
    "segments": figures.live_rfm_segments,
    "hourly-revenue": figures.live_hourly_revenue,
    "alerts": alerts.live_anomaly_alerts,
    "pair-rules": pair_rules.live_pair_rules,
}

Report = dict[str, object] | None


def _get_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store)


def _options(args: Namespace) -> dict[str, str]:
    return dict(option.split("=", 1) for option in args.option)


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table_or_source(spark, args.input, args.format, **_options(args))


def _get_raw_table(store: Store, args: Namespace) -> Table:
    return Table(store.spark, args.raw or store.raw.path, format=args.raw_format)


def _print_rows(df: DataFrame) -> None:
    for row in df.toJSON().toLocalIterator():
        print(row)


def _load_csv(spark: SparkSession, args: Namespace) -> Report:
    """Overwrite the raw table with the CSV exports in a directory."""
    store = _get_store(spark, args)
    raw = _get_raw_table(store, args)
    quarantine = store.quarantine("exports")
    return {"records": loading.load_csv_exports(args.folder, raw, quarantine)}


def _fetch_feed(spark: SparkSession, args: Namespace) -> Report:
    """Fetch the URLs in a (response_id, url) table and save the responses to STORE/answers."""
    responses = _get_store(spark, args).table("answers")
    url_count = loading.fetch_feed(
        _read_input(spark, args), responses, args.timeout, args.schemes
    )
    return {
        "addresses": url_count,
        "failed": responses.read().dropna(subset="error").count(),
    }


def _load_feed(spark: SparkSession, args: Namespace) -> Report:
    """Overwrite the raw table with the records from saved feed responses."""
    store = _get_store(spark, args)
    raw = _get_raw_table(store, args)
    quarantine = store.quarantine("answers")
    return {
        "records": loading.load_json_feed(_read_input(spark, args), raw, quarantine)
    }


def _load_urls(spark: SparkSession, args: Namespace) -> Report:
    """Fetch feed URLs and overwrite the raw table with their records."""
    store = _get_store(spark, args)
    record_count = loading.load_feed_urls(args.urls, store, args.timeout, args.schemes)
    return {
        "records": record_count,
        "quarantined": store.quarantine("addresses").read().count(),
    }


def _clean(spark: SparkSession, args: Namespace) -> Report:
    """Rebuild the clean table from a raw table."""
    return {
        "lines": refresh.rebuild_clean_table(
            _read_input(spark, args), _get_store(spark, args)
        )
    }


def _publish(spark: SparkSession, args: Namespace) -> Report:
    """Clean a raw table and publish its summary."""
    return {
        "outcome": refresh.publish_summary(
            _read_input(spark, args), _get_store(spark, args)
        )
    }


def _refresh(spark: SparkSession, args: Namespace) -> Report:
    """Load a directory of CSV exports, clean the records and publish the summary."""
    return {"outcome": refresh.run_full_refresh(args.folder, _get_store(spark, args))}


def _refresh_feed(spark: SparkSession, args: Namespace) -> Report:
    """Load saved feed responses, clean the records and publish the summary."""
    return {
        "outcome": refresh.run_feed_refresh(
            _read_input(spark, args), _get_store(spark, args)
        )
    }


def _merge_revisions(spark: SparkSession, args: Namespace) -> Report:
    """Merge corrected and cancelled invoices into the clean table and republish the summary."""
    store = _get_store(spark, args)
    merge_revisions(_read_input(spark, args), store)
    return {"outcome": refresh.republish(store)}


def _compact(spark: SparkSession, args: Namespace) -> Report:
    """Compact small files left by appends in the given year partitions of the clean table."""
    _get_store(spark, args).clean.compact(args.years)
    return {"years": args.years}


def _stream(spark: SparkSession, args: Namespace) -> Report:
    """Run a streaming job on new files in a directory, once or at a trigger interval."""
    store = _get_store(spark, args)
    job = _STREAMING_JOBS[args.job](args.folder, store)
    if args.publish:
        job = ingest.with_publishing(job, store)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.drain()
    return {"job": args.job}


def _export(spark: SparkSession, args: Namespace) -> Report:
    """Export the current summary as the dashboard document and chart series."""
    store = _get_store(spark, args)
    return {
        "tables": [
            dashboard.export_document(store).path,
            dashboard.export_charts(store).path,
        ]
    }


def _export_page(spark: SparkSession, args: Namespace) -> Report:
    """Export the dashboard front page (tiles, trend and charts) as JSON files."""
    front_page.export_front_page(_get_store(spark, args), args.destination)
    return {"destination": args.destination}


def _export_table(spark: SparkSession, args: Namespace) -> Report:
    """Export the current snapshot of the raw or clean table for external tools."""
    export_table(
        _get_store(spark, args),
        args.table,
        args.destination,
        args.format,
        **_options(args),
    )
    return {"destination": args.destination}


def _section(spark: SparkSession, args: Namespace) -> Report:
    """Print one section of the current summary as JSON lines."""
    entries = _get_store(spark, args).summaries.open().section(args.name)
    return _print_rows(to_report_types(entries).orderBy("position"))


def _query(spark: SparkSession, args: Namespace) -> Report:
    """Run a built-in query on a directory of input tables."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if not args.output:
        return result.show(truncate=40)
    result.write.parquet(args.output)
    return {"output": args.output}


def _build_parser() -> argparse.ArgumentParser:
    store, folder, source, raw, web = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    store.add_argument(
        "--store", required=True, help="the folder that holds all tables"
    )
    folder.add_argument("folder", help="the folder of input files")
    source.add_argument("--format", default="parquet", help="a Spark data source")
    source.add_argument("--option", action="append", default=[], metavar="KEY=VALUE")
    table = argparse.ArgumentParser(add_help=False, parents=[source])
    table.add_argument(
        "input", help="a table of a store, or any location that Spark can read"
    )
    web.add_argument("--timeout", type=float, default=30.0, help="seconds per address")
    web.add_argument(
        "--schemes", nargs="+", default=WEB_SCHEMES, help="allowed address schemes"
    )
    raw.add_argument("--raw", help="where to keep the raw table, by default STORE/raw")
    raw.add_argument(
        "--raw-format", default="parquet", choices=["parquet", "orc", "json"]
    )

    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        doc = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=doc, description=doc
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("load-csv", _load_csv, folder, store, raw)
    add_command("fetch-feed", _fetch_feed, table, store, web)
    add_command("load-urls", _load_urls, store, web).add_argument(
        "urls", nargs="+", metavar="URL"
    )
    add_command("load-feed", _load_feed, table, store, raw)
    add_command("clean", _clean, table, store)
    add_command("publish", _publish, table, store)
    add_command("refresh", _refresh, folder, store)
    add_command("refresh-feed", _refresh_feed, table, store)
    add_command("merge-revisions", _merge_revisions, table, store)
    add_command("compact", _compact, store).add_argument("years", type=int, nargs="+")
    stream = add_command("stream", _stream, folder, store)
    stream.add_argument("--job", choices=_STREAMING_JOBS, default="refresh")
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 hour'"
    )
    stream.add_argument(
        "--publish", action="store_true", help="also publish, as 'refresh' does"
    )
    add_command("export", _export, store)
    add_command("export-page", _export_page, store).add_argument("destination")
    export = add_command("export-table", _export_table, store, source)
    export.add_argument("table", choices=["raw", "clean"])
    export.add_argument(
        "destination", nargs="?", help="a folder, unless the options name a target"
    )
    add_command("section", _section, store).add_argument(
        "name", choices=SECTION_SCHEMAS
    )

    queries = discover_queries()
    query = add_command("query", _query)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {inspect.getdoc(func)}" for name, func in queries.items()
    )
    query.add_argument("name", choices=queries, metavar="NAME")
    query.add_argument("data_dir", help="the folder that holds the input tables")
    query.add_argument(
        "--output", help="write all rows here as Parquet instead of showing a few"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in the active Spark session, or a new one, and return the exit code."""
    args = _build_parser().parse_args(argv)
    try:
        report = args.run(
            SparkSession.getActiveSession() or create_session_builder().getOrCreate(),
            args,
        )
    except Exception as error:
        _log.exception("the job failed")
        print(json.dumps({"status": "error", "message": str(error)}))
        return 1
    if report is not None:
        print(json.dumps({"status": "success", **report}))
    return 0
