"""Command-line interface for the batch jobs: ``python -m hubward --help``."""

import argparse
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hubward.errors import MalformedLinesError
from hubward.jobs import ingest
from hubward.jobs.kcenter import PointInput, run_direct, run_shard_sweep, run_two_round
from hubward.jobs.popularity import run_popularity
from hubward.plans.catalog import all_queries
from hubward.sources.folders import scratch_folder
from hubward.sources.points import COMMONEST_DIM
from hubward.sources.stored import publish

_PREVIEW_ROWS = 20
_SESSION = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.ui.enabled": False,
}


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return integer


def _format_table(df: DataFrame) -> Iterable[str]:
    return ("\t".join(map(str, row)) for row in [df.columns, *df.collect()])


def _format_preview(df: DataFrame) -> Iterable[str]:
    return [f"Rows: {df.count()}", *_format_table(df.limit(_PREVIEW_ROWS))]


def _build_point_input(args: argparse.Namespace) -> PointInput:
    return PointInput(args.path, args.dim or COMMONEST_DIM, args.strict)


def _run_popularity_command(
    spark: SparkSession, args: argparse.Namespace
) -> Iterable[str]:
    report = run_popularity(
        spark, args.K, args.H, args.S, args.path, args.output, args.strict
    )
    return report.lines()


def _run_direct_command(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
    return run_direct(
        spark, _build_point_input(args), args.k, args.z, args.output
    ).lines()


def _run_two_round_command(
    spark: SparkSession, args: argparse.Namespace
) -> Iterable[str]:
    return run_two_round(
        spark, _build_point_input(args), args.k, args.z, args.L, args.output
    ).lines()


def _run_sweep_command(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
    runs = run_shard_sweep(
        spark, _build_point_input(args), args.k, args.z, args.L, args.output
    )
    return _format_table(runs.orderBy("shards"))


def _run_check_command(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
    return _format_preview(
        ingest.validate_files(spark, args.kind, args.path, args.output)
    )


def _run_load_command(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
    loader = ingest.load_points if args.kind == "points" else ingest.load_transactions
    return _format_preview(loader(spark, args.path, args.output, args.strict))


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
    result = all_queries()[args.name](spark, args.tables)
    return _format_preview(publish(result, f"{args.output}/{args.name}"))


def build_parser() -> argparse.ArgumentParser:
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="folder for results and bad lines (default: not kept)"
    )
    common_args = argparse.ArgumentParser(add_help=False, parents=[output_args])
    common_args.add_argument("--strict", action="store_true", help="fail on a bad line")

    clustering_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    clustering_args.add_argument(
        "path", help="text file, or folder of them, with one point per line"
    )
    clustering_args.add_argument("k", type=_int_at_least(1), help="most centers")
    clustering_args.add_argument("z", type=_int_at_least(0), help="outliers to ignore")
    clustering_args.add_argument(
        "--dim", type=_int_at_least(1), help="dimension (default: the commonest)"
    )

    parser = argparse.ArgumentParser(prog="hubward")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    job = subparsers.add_parser(
        "popularity", parents=[common_args], help="rank products by customers"
    )
    job.add_argument("K", type=_int_at_least(1), help="shuffle partitions")
    job.add_argument(
        "H", type=_int_at_least(0), help="products to report; 0 lists them all"
    )
    job.add_argument("S", help="a country, or 'all'")
    job.add_argument(
        "path", help="text file, or folder of them, with one transaction per line"
    )
    job.set_defaults(run=_run_popularity_command)

    job = subparsers.add_parser(
        "direct", parents=[clustering_args], help="k-center over every point"
    )
    job.set_defaults(run=_run_direct_command)

    job = subparsers.add_parser(
        "two-round", parents=[clustering_args], help="k-center through coresets"
    )
    job.add_argument("L", type=_int_at_least(1), help="shards")
    job.set_defaults(run=_run_two_round_command)

    job = subparsers.add_parser(
        "sweep", parents=[clustering_args], help="compare numbers of shards"
    )
    job.add_argument("L", type=_int_at_least(1), nargs="+", help="shards of each run")
    job.set_defaults(run=_run_sweep_command)

    file_args = argparse.ArgumentParser(add_help=False)
    file_args.add_argument(
        "kind", choices=ingest.FILE_VALIDATORS, help="what each line holds"
    )
    file_args.add_argument("path", help="text file, or folder of them")
    job = subparsers.add_parser(
        "check", parents=[output_args, file_args], help="count each file's bad lines"
    )
    job.set_defaults(run=_run_check_command)
    job = subparsers.add_parser(
        "load", parents=[common_args, file_args], help="load text into a typed table"
    )
    job.set_defaults(run=_run_load_command)

    queries = all_queries()
    job = subparsers.add_parser(
        "query",
        parents=[output_args],
        help="run a ready-made query on Parquet tables",
        epilog="\n".join(
            f"{name}: {q.__doc__.splitlines()[0]}" for name, q in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    job.add_argument(
        "tables", help="folder that holds the tables, each as NAME.parquet"
    )
    job.set_defaults(run=_run_query_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("hubward").config(map=_SESSION).getOrCreate()
    args.output = args.output or scratch_folder(spark, "job")
    try:
        for line in args.run(spark, args):
            print(line)
    except MalformedLinesError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
