"""Command-line interface for running batch jobs, streaming jobs and named queries."""

import argparse
import inspect
from collections.abc import Callable, Container, Sequence

from pyspark.sql import SparkSession

from kinpath.jobs import (
    cycles,
    dimensions,
    edge_files,
    feeds,
    lineages,
    pair_files,
    records,
    relations,
    retention,
)
from kinpath.plans import get_named_queries
from kinpath.session import session_builder
from kinpath.sources.text_records import TEXT_FORMATS
from kinpath.storage.retention import ReaderOffsets
from kinpath.storage.tables import VersionedTable
from kinpath.streaming import alerts, application, eager, followers, parent_changes
from kinpath.streaming import lineages as services
from kinpath.streaming.base import UpdateJob
from kinpath.streaming.edge_files import EdgeFileImporter
from kinpath.streaming.sinks import FolderSink, KafkaSink

BATCH_JOBS = {
    "rebuild": lineages.rebuild_lineages,
    "merge": lineages.merge_deliveries,
    "dump": lineages.dump_store,
    "history": lineages.backfill_history,
    "publish": relations.publish_relations,
    "retain": retention.retain_store,
    "retain-published": retention.retain_relations,
    "bridge": dimensions.write_bridge,
    "levels": dimensions.write_levels,
    "repair-cycles": cycles.repair_cycles,
    "refuse-cycles": cycles.replay_refusing_cycles,
    "decode": records.decode_source,
    "quarantine": records.quarantine_source,
    "compact": records.compact_source,
    "import-edges": edge_files.import_edge_files,
    "import-pairs": pair_files.import_lines,
    "import-text": pair_files.import_text,
    "store-edges": pair_files.store_edges,
    "merge-pairs": pair_files.merge_lines,
    "dump-latest": feeds.dump_latest,
    "dump-all": feeds.dump_all,
    "repair-feed": feeds.repair_feed,
}

STREAMING_JOBS = {
    "serve": services.LineageService,
    "serve-eager": eager.EagerLineagePublisher,
    "serve-deliveries": services.LineagePublisher,
    "serve-pairs": application.PairApplication,
    "mirror-edges": services.EdgeMirror,
    "follow-edges": EdgeFileImporter,
    "track-changes": parent_changes.ParentChangeTracker,
    "watch-parents": alerts.MissingParentMonitor,
    "watch-cycles": alerts.CycleMonitor,
    "tail": followers.LineageConsumer,
    "keep-sets": followers.ChildSetMaintainer,
    "keep-index": followers.AncestorIndexer,
}

# CLI arguments that are passed to the job unchanged.
_FORWARDED_ARGS = (
    "null_parent",
    "file_format",
    "through",
    "deliveries",
    "needed_from",
    "log_source",
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kinpath", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in {**BATCH_JOBS, **STREAMING_JOBS}.items():
        job_parser = subparsers.add_parser(
            name, help=_get_job_summary(job), description=inspect.getdoc(job)
        )
        job_parser.add_argument("input", help="file or folder to read")
        job_parser.add_argument("output", help="folder to write to")
        if name in STREAMING_JOBS:
            job_parser.add_argument(
                "--every",
                help="keep running at this interval, such as '1 minute'; else catch up",
            )
        if _takes_null_parent(job):
            job_parser.add_argument(
                "--null-parent",
                choices=["root", "ignore"],
                default="root",
                help="whether a null parent makes a top-level node or leaves the node where it is",
            )
        _add_job_flags(job_parser, inspect.signature(job).parameters)
        if job is services.LineageService:
            sink_group = job_parser.add_mutually_exclusive_group()
            sink_group.add_argument(
                "--brokers", help="also publish to the topics of this Kafka cluster"
            )
            sink_group.add_argument(
                "--topic-folder", help="also publish topic records to this folder"
            )
    query_parser = subparsers.add_parser(
        "query", help="Store the result of a named query."
    )
    query_parser.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name"
    )
    query_parser.add_argument("input", help="folder of input tables")
    query_parser.add_argument("output", help="folder to write to")
    advance_parser = subparsers.add_parser(
        "advance", help="Note how far a reader of a store has got."
    )
    advance_parser.add_argument("store", help="folder of the store")
    advance_parser.add_argument("reader", help="name of the reader")
    advance_parser.add_argument(
        "position", type=int, help="oldest batch that it still needs"
    )
    return parser


def _add_job_flags(parser: argparse.ArgumentParser, parameters: Container[str]) -> None:
    if "inputs" in parameters:
        parser.add_argument(
            "--format", dest="line_format", choices=TEXT_FORMATS, required=True
        )
        parser.add_argument(
            "--also",
            nargs=2,
            action="append",
            default=[],
            metavar=("INPUT", "FORMAT"),
            help="a further file or folder to read",
        )
    if "file_format" in parameters:
        formats = ["parquet", "orc", *TEXT_FORMATS]
        parser.add_argument(
            "--format", dest="file_format", choices=formats, default="parquet"
        )
    if "through" in parameters:
        parser.add_argument("--through", type=int, help="last delivery to take")
    if "deliveries" in parameters:
        parser.add_argument(
            "--deliveries", type=int, nargs="+", help="redo or add only these"
        )
    if "needed_from" in parameters:
        parser.add_argument(
            "--needed-from", type=int, help="oldest batch that readers need"
        )
    if "log_source" in parameters:
        parser.add_argument(
            "--log-source", action="store_true", help="keep the updates too"
        )


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _takes_null_parent(job: Callable) -> bool:
    if inspect.isclass(job):
        return issubclass(job, UpdateJob)
    return "null_parent" in inspect.signature(job).parameters


def _options(spark: SparkSession, args: argparse.Namespace) -> dict[str, object]:
    """Build the job's keyword arguments from the parsed CLI flags."""
    arg_values = vars(args)
    options = {name: arg_values[name] for name in _FORWARDED_ARGS if name in arg_values}
    if arg_values.get("brokers"):
        options["sink"] = KafkaSink({"kafka.bootstrap.servers": args.brokers})
    elif arg_values.get("topic_folder"):
        options["sink"] = FolderSink(spark, args.topic_folder)
    return options


def _resolve_input(args: argparse.Namespace) -> str | dict[str, str]:
    if "also" in args:
        return {args.input: args.line_format, **dict(args.also)}
    return args.input


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Execute a parsed command."""
    options = _options(spark, args)
    if args.command in BATCH_JOBS:
        BATCH_JOBS[args.command](spark, _resolve_input(args), args.output, **options)
    elif args.command in STREAMING_JOBS:
        job_class = STREAMING_JOBS[args.command]
        job = job_class(spark, _resolve_input(args), args.output, **options)
        if args.every:
            with job.running(args.every):
                spark.streams.awaitAnyTermination()
        else:
            job.drain()
    elif args.command == "advance":
        ReaderOffsets(spark, args.store).advance(args.reader, args.position)
    else:
        result = get_named_queries()[args.name](spark, args.input)
        VersionedTable(spark, args.output).replace(result)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    run(SparkSession.getActiveSession() or session_builder().getOrCreate(), args)
