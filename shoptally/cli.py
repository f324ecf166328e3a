"""Command-line interface: ``python -m shoptally COMMAND``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from shoptally.jobs import dataset
from shoptally.jobs.compaction import DEFAULT_FILE_BYTES, MonthlyEventTable
from shoptally.jobs.comparison import PAGES_FOLDER, SUMMARY_FILE
from shoptally.jobs.workspace import DATASET, REPORT, RESULTS, Workspace
from shoptally.operators.reconcile import REVENUE_TOLERANCE
from shoptally.plans.catalog import discover_plans
from shoptally.session import build_session
from shoptally.sources.event_csv import read_event_csv, stream_event_csv
from shoptally.sources.storage import Folder, overwrite_table
from shoptally.streaming.rollups import LiveRollups


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a synthetic event log as CSV files."""
    workspace = Workspace(spark, args.workspace)
    size = workspace.generate(
        args.rows, args.target_gib, seed=args.seed, output=args.output
    )
    print(
        f"{size:,} bytes ({size / dataset.GIB:.2f} GiB) in {workspace.locate(DATASET, args.output)}"
    )


def rollup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll event CSV files up by country and by category, and record the run."""
    workspace = Workspace(spark, args.workspace)
    show = partial(print, flush=True)
    job = workspace.rollup_job(args.output, args.results, mode=args.mode, show=show)
    reader = partial(read_event_csv, check_header=args.check_header)
    run = job.run(workspace.locate(DATASET, args.input), reader)
    print(
        f"{run.total_rows:,} rows in {run.wall_clock_sec:.2f} sec, recorded in {run.record_path}"
    )
    for title, rows in run.previews.items():
        print(f"\n{title}")
        for row in rows:
            print(
                " ",
                ", ".join(f"{name}={value!r}" for name, value in row.asDict().items()),
            )


def compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the latest local and cluster runs of each results directory."""
    workspace = Workspace(spark, args.workspace)
    workspace.comparison_job(args.results, args.report, args.tolerance).run()
    report = Folder(spark, workspace.locate(REPORT, args.report))
    print(report.read_text(SUMMARY_FILE))
    print(
        f"{report.path} has this page as {SUMMARY_FILE}, and all pages in {PAGES_FOLDER}/"
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep both rollups current while event CSV files land in a folder."""
    job = LiveRollups(spark, args.output)
    stream_df = stream_event_csv(spark, args.input)
    if args.every is None:
        job.catch_up(stream_df)
    else:
        job.start(stream_df, processingTime=args.every).awaitTermination()


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of an event table that has one folder per month."""
    rewritten = MonthlyEventTable(spark, args.table).compact(args.target_bytes)
    print("\n".join([f"{len(rewritten)} months rewritten", *rewritten]))


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    result_df = discover_plans()[args.name](spark, args.tables)
    if args.output is None:
        result_df.show(truncate=False)
    else:
        overwrite_table(result_df, args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="shoptally")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        action: Callable, *required_paths: str, **default_paths: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            action.__name__,
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(action=action)
        for option in required_paths:
            command.add_argument(f"--{option}", required=True, metavar="PATH")
        if default_paths:
            command.add_argument(
                "--workspace", default=".", help="by default the current folder"
            )
        for option, default_path in default_paths.items():
            command.add_argument(
                f"--{option}",
                metavar="PATH",
                help=f"by default WORKSPACE/{default_path}",
            )
        command.add_argument("--master", help="leave out under spark-submit")
        command.add_argument("--cores", type=int, help="size shuffles for one machine")
        return command

    command = add_command(generate, output=DATASET)
    size_group = command.add_mutually_exclusive_group()
    size_group.add_argument("--rows", type=int)
    size_group.add_argument(
        "--target-gib", type=float, default=dataset.DEFAULT_TARGET_GIB
    )
    command.add_argument("--seed", type=int, default=0)

    command = add_command(rollup, input=DATASET, output=RESULTS, results=RESULTS)
    command.add_argument(
        "--check-header", action="store_true", help="fail on a wrong header"
    )
    command.add_argument(
        "--mode", help="file the run under this mode, whatever the master"
    )

    command = add_command(compare, results=RESULTS, report=REPORT)
    command.add_argument("--tolerance", type=float, default=REVENUE_TOLERANCE)

    command = add_command(watch, "input", "output")
    command.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up once and stop"
    )

    command = add_command(compact, "table")
    command.add_argument("--target-bytes", type=int, default=DEFAULT_FILE_BYTES)

    command = add_command(query, "tables")
    plans = discover_plans()
    command.add_argument(
        "name", choices=plans, metavar="NAME", help="one of those listed below"
    )
    command.add_argument(
        "--output", metavar="PATH", help="store as Parquet instead of showing"
    )
    command.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(plan).splitlines()[0]}"
        for name, plan in plans.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    args.action(
        build_session(f"shoptally {args.action.__name__}", args.master, args.cores),
        args,
    )
