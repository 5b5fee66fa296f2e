"""Plan downloads, merge exports and build reports, for one subject or for millions."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucolake.errors import JobError, NoInputError
from glucolake.models import forecast, hypo_risk, meals
from glucolake.models.linear import LinearModel
from glucolake.operators import typed
from glucolake.operators.merging import merged_lines
from glucolake.plans import history, merge, merged_text, report
from glucolake.plans.downloads import plan_downloads
from glucolake.plans.refresh import merge_and_report, refresh_and_report
from glucolake.queries import analyses, downloads, learning, merges, reports
from glucolake.session import build_session
from glucolake.settings import DEFAULT_RULES, LOOKBACK_DAYS, WINDOW_DAYS, Rules
from glucolake.sources.folders import read_export_files
from glucolake.sources.tables import SCHEMAS
from glucolake.storage.scratch import OUTPUT_SETTING, scratch_path
from glucolake.storage.versioned import VersionedTable
from glucolake.streaming.ingest import ingest_folder

_QUERIES = {
    name: function
    for module in (downloads, merges, reports, analyses, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show the first rows of its result. Return exit code 1 on ``JobError`` or ``ValueError``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("glucolake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(arguments.cores)
    try:
        arguments.run(spark, arguments).show(truncate=False)
    except (JobError, ValueError) as error:
        print(f"glucolake: {error}", file=sys.stderr)
        return 1
    return 0


def _plan(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.requests:
        requests = spark.read.schema(SCHEMAS["fetch_requests"]).parquet(
            arguments.requests
        )
    else:
        request = (0, arguments.subject, None, arguments.start, arguments.end)
        requests = spark.createDataFrame([request], SCHEMAS["fetch_requests"])
        requests = requests.withColumn("requested_at", F.localtimestamp())
    windows = plan_downloads(
        requests, arguments.out, arguments.window_days, arguments.lookback_days
    )
    if windows.isEmpty():
        raise NoInputError(
            "no valid period: dates are written like 2026-01-05, and the start must not follow the end"
        )
    return windows


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    files = read_export_files(spark, arguments.exports, arguments.subject)
    merged = merge.merge_files(
        files,
        arguments.out,
        arguments.items,
        keep_index=arguments.keep_index,
        append=arguments.append,
    )
    if arguments.text:
        merged_text.write_merged_text(
            merged_lines(merged.records, merged.headers), arguments.text
        )
    return merged.audit


def _load(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return merged_text.load_merged_text(
        spark, arguments.text, arguments.out, arguments.subject
    ).audit


def _import(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    df = history.read_history(spark, arguments.rows)
    return history.compute_monthly_growth(history.import_history(df, arguments.history))


def _add(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = history.append_exports if arguments.rewrite else history.accumulate_exports
    return history.compute_monthly_growth(
        job(spark.read.parquet(arguments.rows), arguments.history)
    )


def _report(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.history:
        df = history.read_history(spark, arguments.history)
    elif arguments.merge:
        df = merge.read_merge(spark, arguments.merge).standard_rows()
    else:
        df = merged_text.load_merged_text(
            spark, arguments.file, scratch_path(spark, "merge"), 0
        ).standard_rows()
    return report.write_report(
        df, arguments.out, _build_rules(arguments), arguments.formats
    )


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    paths = (arguments.exports, arguments.history, arguments.out)
    return refresh_and_report(
        spark, *paths, arguments.subject, _build_rules(arguments), arguments.formats
    )


def _update(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    paths = (arguments.exports, arguments.merge, arguments.out)
    return merge_and_report(
        spark,
        *paths,
        arguments.subject,
        _build_rules(arguments),
        arguments.formats,
        arguments.items,
    )


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    ingest_folder(
        spark, arguments.exports, arguments.history, arguments.subject, arguments.every
    ).awaitTermination()
    return history.compute_monthly_growth(
        history.read_history(spark, arguments.history)
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    spark.conf.set(OUTPUT_SETTING, arguments.out)
    try:
        df = _QUERIES[arguments.name](spark, arguments.tables)
    finally:
        spark.conf.unset(OUTPUT_SETTING)
    return VersionedTable(spark, f"{arguments.out}/result").replace(df)


def _score(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    df = history.read_history(spark, arguments.history)
    model = LinearModel.load(spark, arguments.model)
    if arguments.kind == "meals":
        scored = meals.detect_missed_boluses(
            meals.build_quarter_hour_steps(typed.get_observations(df)), model
        )
    else:
        scored = {"forecast": forecast.forecast, "risk": hypo_risk.risk}[
            arguments.kind
        ](typed.get_valid_readings(df), model)
    return VersionedTable(spark, arguments.out).replace(scored)


def _build_rules(arguments: argparse.Namespace) -> Rules:
    low, high = arguments.target
    return Rules(target_low=low, target_high=high)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="glucolake", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of the submitted cluster",
    )
    subparsers = parser.add_subparsers(title="jobs", required=True)

    output_opts, export_opts, item_opts, history_opts, report_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    output_opts.add_argument("--out", required=True, help="where the result goes")
    export_opts.add_argument(
        "--exports",
        required=True,
        help="a folder with a subfolder per subject, or a .parquet table",
    )
    export_opts.add_argument(
        "--subject",
        type=int,
        help="take --exports as the own folder of this one subject",
    )
    item_opts.add_argument(
        "items",
        nargs="*",
        help="folders, patterns or files in a subject's folder (default: exports)",
    )
    history_opts.add_argument(
        "--history", required=True, help="the stored history; it is created if need be"
    )
    report_opts.add_argument(
        "--formats", nargs="*", choices=report.FORMATS, default=list(report.FORMATS)
    )
    default_target = (DEFAULT_RULES.target_low, DEFAULT_RULES.target_high)
    report_opts.add_argument(
        "--target",
        nargs=2,
        type=int,
        metavar=("LOW", "HIGH"),
        default=default_target,
        help="in mg/dL",
    )

    def add_command(
        name: str, handler, parents: list, summary: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        command.set_defaults(run=handler)
        return command

    add_command(
        "refresh",
        _refresh,
        [export_opts, history_opts, output_opts, report_opts],
        "add landed files to the history, then report",
    )

    command = add_command(
        "update",
        _update,
        [export_opts, item_opts, output_opts, report_opts],
        "append files to a merge, then report",
    )
    command.add_argument(
        "--merge",
        required=True,
        help="the stored merge, under any header; it is created if need be",
    )

    command = add_command(
        "plan", _plan, [output_opts], "cut periods into download windows"
    )
    request_group = command.add_mutually_exclusive_group(required=True)
    request_group.add_argument("--requests", help="a table of download requests")
    request_group.add_argument(
        "--subject", type=int, help="plan a single period, for this subject"
    )
    command.add_argument(
        "--start",
        help="first day of that period; by default the look-back before today",
    )
    command.add_argument("--end", help="last day of that period; by default today")
    command.add_argument("--window-days", type=int, default=WINDOW_DAYS)
    command.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)

    command = add_command(
        "merge",
        _merge,
        [export_opts, item_opts, output_opts],
        "merge export files, whatever their columns",
    )
    command.add_argument(
        "--append",
        action="store_true",
        help="take the merge already at --out as one more input",
    )
    command.add_argument(
        "--keep-index",
        action="store_true",
        help="keep the original Index instead of renumbering",
    )
    command.add_argument(
        "--text", help="also write each subject's history here, as an export file"
    )

    command = add_command(
        "load", _load, [output_opts], "store history files of any size as a merge"
    )
    command.add_argument(
        "--text",
        required=True,
        help="a folder with one export file in each subject's subfolder",
    )
    command.add_argument(
        "--subject", type=int, help="take --text as the file of this one subject"
    )

    command = add_command(
        "report",
        _report,
        [output_opts, report_opts],
        "write the report of every subject",
    )
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--history", help="a stored history, or a Parquet table in the standard columns"
    )
    source_group.add_argument("--merge", help="the output of the merge job")
    source_group.add_argument(
        "--file", help="one export file of any size, reported as subject 0"
    )

    command = add_command(
        "import",
        _import,
        [history_opts],
        "start a stored history from an existing table",
    )
    command.add_argument("--rows", required=True, help="a table like history_rows")

    command = add_command(
        "add", _add, [history_opts], "add unseen export rows to the history"
    )
    command.add_argument("--rows", required=True, help="a table like export_rows")
    command.add_argument(
        "--rewrite",
        action="store_true",
        help="also deduplicate, sort and renumber the whole history",
    )

    command = add_command(
        "ingest",
        _ingest,
        [export_opts, history_opts],
        "add the files that are new in a folder, as a stream",
    )
    command.add_argument(
        "--every",
        help='keep watching at this interval, like "1 hour", instead of ending',
    )

    command = add_command(
        "query",
        _query,
        [output_opts],
        "store a query's result, and the models and documents that it writes",
    )
    command.add_argument(
        "name", choices=_QUERIES, metavar="name", help=", ".join(_QUERIES)
    )
    command.add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )

    command = add_command(
        "score", _score, [output_opts], "apply a model that a query saved to a history"
    )
    command.add_argument("kind", choices=("forecast", "risk", "meals"))
    command.add_argument(
        "--model",
        required=True,
        help="the saved forecast_model, risk_model or meal_model",
    )
    command.add_argument(
        "--history",
        required=True,
        help="a stored history, or a table in the standard columns",
    )
    return parser
