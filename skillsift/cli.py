"""Command-line interface: ``python -m skillsift COMMAND``, locally or via ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skillsift.defaults import PHRASES
from skillsift.jobs import archive, collect, inspection, rebuild
from skillsift.jobs.ingest import FileLoader
from skillsift.operators.taxonomy import Taxonomy
from skillsift.plans import get_all_plans
from skillsift.sources.dataset import read_table
from skillsift.sources.keyed_table import KeyedTable
from skillsift.sources.raw_folder import read_batches, stream_batches
from skillsift.streaming.tables import live_jobs
from skillsift.workspace import cleanup_temp_folders

_MAX_DISPLAY_ROWS = 20

_ARGUMENTS = {
    "raw_dir": {"help": "folder of raw JSON batches"},
    "data_dir": {"help": "folder of the collector's Parquet tables"},
    "out_dir": {"help": "folder to write to"},
    "new_dir": {"help": "folder to create"},
    "table_dir": {"help": "folder of a table that takes updates"},
    "plan": {"help": "name of a plan, as listed by the command 'plans'"},
    "--keys": {
        "nargs": "+",
        "default": ["id"],
        "help": "the table's key columns (default: id)",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "ingestion date (default: today)",
    },
    "--taxonomy": {
        "type": Path,
        "help": "JSON file that maps categories to lists of terms",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on an unreadable date or salary",
    },
    "--max-pages": {"type": int, "help": "pages to keep per phrase (default: all)"},
    "--phrases": {
        "nargs": "+",
        "default": PHRASES,
        "help": "what to look for in titles",
    },
    "--started": {
        "type": datetime.fromisoformat,
        "help": "time of the run, UTC (default: now)",
    },
    "--every": {
        "help": "how often to look, such as '5 minutes' (default: catch up and end)"
    },
    "--set": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "an argument of the plan",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("skillsift").setLevel(logging.INFO)
    try:
        args.command(args)
    except FileNotFoundError as error:
        raise SystemExit(f"skillsift: {error}") from error
    finally:
        if spark := SparkSession.getActiveSession():
            cleanup_temp_folders(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "skillsift", description="Job-posting analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    add_command("collect", _collect, "data_dir", "raw_dir", "--max-pages")
    add_command("search", _search, "data_dir", "raw_dir", "--phrases", "--started")
    add_command("scan", _scan, "raw_dir", "new_dir")
    add_command("profile", _profile, "raw_dir")
    add_command(
        "rebuild",
        _rebuild,
        "raw_dir",
        "out_dir",
        "--run-date",
        "--taxonomy",
        "--strict",
    )
    add_command("resume", _resume, "out_dir", "--taxonomy")
    add_command("retag", _retag, "out_dir", "--taxonomy")
    add_command("ingest", _ingest, "raw_dir", "out_dir", "--run-date")
    add_command("watch", _watch, "raw_dir", "table_dir", "--every")
    add_command("compact", _compact, "table_dir", "--keys")
    add_command("archive", _archive, "raw_dir", "new_dir")
    add_command("plans", _list_plans)
    add_command("run", _run_plan, "plan", "data_dir", "--set", "--output")
    return parser


def _collect(args: argparse.Namespace) -> None:
    """Save the complete fetches in the result pages as raw batches."""
    pages = read_table(_get_spark_session(), args.data_dir, "result_pages")
    print(f"{collect.collect_batches(pages, args.raw_dir, args.max_pages)} files saved")


def _search(args: argparse.Namespace) -> None:
    """Search the feed under the default filters, and add each phrase's hits to the raw folder."""
    postings = read_table(_get_spark_session(), args.data_dir, "raw_postings")
    started_at = args.started or datetime.now(timezone.utc)
    print(
        f"{collect.run_search(postings, args.raw_dir, started_at, args.phrases)} files saved"
    )


def _scan(args: argparse.Namespace) -> None:
    """Check the raw files, and list the unreadable ones in a quarantine table."""
    report = inspection.scan_folder(_get_spark_session(), args.raw_dir, args.new_dir)
    _show(report.orderBy("readable", "file_path"))


def _profile(args: argparse.Namespace) -> None:
    """Show how complete the postings of each raw file are."""
    _show(
        inspection.profile_folder(_get_spark_session(), args.raw_dir).orderBy(
            "file_path"
        )
    )


def _rebuild(args: argparse.Namespace) -> None:
    """Rebuild jobs and job_skills from the raw folder, and show the top skills."""
    tables = rebuild.rebuild(
        _get_spark_session(),
        args.raw_dir,
        args.out_dir,
        args.run_date,
        _load_taxonomy(args),
        args.strict,
    )
    _show(tables.top_skills())


def _resume(args: argparse.Namespace) -> None:
    """Resume a rebuild that was interrupted between writing jobs and job_skills."""
    resumed = rebuild.JobTables(_get_spark_session(), args.out_dir).resume(
        _load_taxonomy(args)
    )
    print("job_skills finished" if resumed else "Nothing to finish")


def _retag(args: argparse.Namespace) -> None:
    """Rewrite job_skills from the stored jobs under another taxonomy."""
    changes = rebuild.JobTables(_get_spark_session(), args.out_dir).retag(
        _load_taxonomy(args)
    )
    _show(changes.groupBy("change").count())


def _ingest(args: argparse.Namespace) -> None:
    """Incrementally load jobs from raw files that have not been ingested yet."""
    print(
        f"{FileLoader(_get_spark_session(), args.out_dir).load(args.raw_dir, args.run_date)} files loaded"
    )


def _watch(args: argparse.Namespace) -> None:
    """Keep a jobs table current as raw files land."""
    live_table = live_jobs(
        stream_batches(_get_spark_session(), args.raw_dir), args.table_dir, args.every
    )
    live_table.query.awaitTermination()


def _compact(args: argparse.Namespace) -> None:
    """Compact a table's changes into a single snapshot for faster reads."""
    KeyedTable(_get_spark_session(), args.table_dir, args.keys).compact()


def _archive(args: argparse.Namespace) -> None:
    """Archive the raw folder as JSON Lines partitioned by day, and show the totals."""
    spark = _get_spark_session()
    archive.write_archive(read_batches(spark, args.raw_dir), args.new_dir)
    _show(
        archive.compute_archive_totals(
            archive.read_archive(spark, args.new_dir)
        ).orderBy("day_stamp")
    )


def _list_plans(args: argparse.Namespace) -> None:
    """List the built-in plans."""
    for name, plan in get_all_plans().items():
        print(f"{name:<28} {inspect.getdoc(plan)}")


def _run_plan(args: argparse.Namespace) -> None:
    """Run a plan over a dataset."""
    plan = get_all_plans().get(args.plan)
    if plan is None:
        raise SystemExit(
            f"skillsift: there is no plan {args.plan!r}; see 'skillsift plans'"
        )
    options = dict(map(_parse_plan_option, args.set or []))
    valid_options = list(inspect.signature(plan).parameters)[2:]
    if not options.keys() <= set(valid_options):
        raise SystemExit(
            f"skillsift: {args.plan} takes {', '.join(valid_options) or 'no arguments'}"
        )
    result = plan(_get_spark_session(), args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _parse_plan_option(setting: str) -> tuple[str, object]:
    """Parse NAME=VALUE, trying the value as a date, then JSON, and falling back to a string."""
    name, _, value = setting.partition("=")
    for parse in (date.fromisoformat, json.loads):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _load_taxonomy(args: argparse.Namespace) -> Taxonomy:
    if args.taxonomy is None:
        return Taxonomy.from_mapping(_get_spark_session())
    return Taxonomy.from_mapping(
        _get_spark_session(), json.loads(args.taxonomy.read_text(encoding="utf-8"))
    )


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("skillsift").getOrCreate()


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)
