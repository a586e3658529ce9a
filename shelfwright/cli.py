"""Command-line interface: one command per batch job, `stream` for streaming jobs, `query` for reports."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from shelfwright.config import Config, ConfigError
from shelfwright.operators.remote import RunPaused
from shelfwright.plans.books import jobs as books
from shelfwright.plans.catalog import jobs as catalog
from shelfwright.plans.catalog.changes import get_next_snapshot
from shelfwright.plans.gaps import jobs as gaps
from shelfwright.plans.index import jobs as index
from shelfwright.plans.index import upkeep
from shelfwright.plans.labels import jobs as labels
from shelfwright.plans.labels.models import get_latest_logged_labels
from shelfwright.plans.labels.scopes import Scope
from shelfwright.plans.learning import jobs as learning
from shelfwright.plans.marking import jobs as marking
from shelfwright.queries import all_queries
from shelfwright.session import get_session
from shelfwright.sinks.versions import RunMismatchError, VersionedFolder, publish_table
from shelfwright.sources import Tables
from shelfwright.streaming.index import (
    GapClosures,
    HistoryBackfill,
    IndexUpsert,
    LabelBackfill,
)
from shelfwright.streaming.monitoring import ReplyHealth, UnsentMarkings
from shelfwright.streaming.requests import BookExport, MarkingDispatch

EXIT_CONFIG_ERROR = 2
EXIT_PAUSED = 3

OPTIONS = {
    "--run-id": {"help": "resume the run of this name, or start it"},
    "--subject": {"type": int, "help": "only documents of this subject"},
    "--book": {"type": int, "help": "only documents of this book"},
    "--books": {"type": int, "nargs": "*", "metavar": "ID", "help": "only these books"},
    "--later": {"help": "the folder of the later snapshot; default the *_next tables"},
    "--strict-keys": {
        "action": "store_true",
        "help": "refuse rows that share a key and disagree",
    },
    "--buckets": {
        "type": int,
        "help": "the number of buckets; default the shuffle partitions",
    },
    "--deletions": {
        "required": True,
        "help": "a Parquet table of doc_id, book_id and deleted_at",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time to restore; default after all events",
    },
    "--name": {"help": "the name of the report"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time in report names; default now",
    },
    "--ignore-null-retired": {
        "action": "store_true",
        "help": "ignore retired rows without an ID",
    },
    "--summary": {"required": True, "help": "the output folder of summarize-index"},
    "--threshold": {
        "type": float,
        "default": 0.97,
        "help": "the confidence needed to mark",
    },
    "--tries": {
        "type": int,
        "default": 3,
        "help": "how often an attempt is resent at most",
    },
    "--every": {"help": "keep running, with a batch at an interval such as '1 minute'"},
    "--publish": {
        "action": "store_true",
        "help": "afterwards, publish the result as a plain table",
    },
}

STREAM_JOBS = {
    "index-upsert": lambda tables, config, folder: IndexUpsert(tables, folder),
    "label-backfill": lambda tables, config, folder: LabelBackfill(
        tables, folder, config.label_model(tables.spark)
    ),
    "history-backfill": lambda tables, config, folder: HistoryBackfill(tables, folder),
    "gap-closures": lambda tables, config, folder: GapClosures(
        tables, folder, config.excluded_publishers
    ),
    "book-export": lambda tables, config, folder: BookExport(
        tables, folder, config.layout()
    ),
    "marking-dispatch": lambda tables, config, folder: MarkingDispatch(
        tables, folder, config.marker()
    ),
    "reply-health": lambda tables, config, folder: ReplyHealth(tables, folder),
    "unsent-markings": lambda tables, config, folder: UnsentMarkings(tables, folder),
}

Arguments = argparse.Namespace
Command = Callable[[Tables, Config, Arguments], None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def register_command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given `OPTIONS`. Its docstring is the help text."""

    def decorator(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return decorator


@register_command("gap-report", "--ignore-null-retired")
def _report_gaps(tables: Tables, config: Config, args: Arguments) -> None:
    """Report eligible books that are missing from the index."""
    gaps.report_gaps(
        tables, args.output, config.excluded_publishers, not args.ignore_null_retired
    )


@register_command("work-list")
def _build_work_list(tables: Tables, config: Config, args: Arguments) -> None:
    """List the missing books with their asset paths and expected question counts."""
    gaps.plan_indexing(tables, args.output, config.excluded_publishers, config.layout())


@register_command("gap-periods", "--deletions")
def _report_gap_periods(tables: Tables, config: Config, args: Arguments) -> None:
    """List every period in which an eligible book had no indexed documents."""
    deletions = tables.spark.read.parquet(args.deletions)
    gaps.report_gap_periods(tables, deletions, args.output, config.excluded_publishers)


@register_command("summarize-index")
def _summarize_index(tables: Tables, config: Config, args: Arguments) -> None:
    """Save a compact summary of the index's book IDs."""
    gaps.summarize_index(tables, args.output)


@register_command("screen-gaps", "--summary")
def _screen_gaps(tables: Tables, config: Config, args: Arguments) -> None:
    """Screen the catalog for gaps against a saved summary, without reading the index."""
    screened = gaps.screen_for_gaps(tables, args.summary, config.excluded_publishers)
    publish_table(screened, args.output, "result")


@register_command("snapshot", "--strict-keys")
def _snapshot(tables: Tables, config: Config, args: Arguments) -> None:
    """Snapshot the relational tables for downstream jobs."""
    catalog.snapshot_catalog(tables, args.output, args.strict_keys)


@register_command("compare-snapshots", "--later")
def _compare_snapshots(tables: Tables, config: Config, args: Arguments) -> None:
    """Compare two catalog snapshots and list the books to index, reindex and remove."""
    later_catalog = _load_later_catalog(tables, args)
    catalog.compare_snapshots(
        tables, later_catalog, args.output, config.excluded_publishers, config.layout()
    )


@register_command("audit")
def _audit(tables: Tables, config: Config, args: Arguments) -> None:
    """Find broken references and conflicting rows in the catalog."""
    catalog.audit_catalog(tables, args.output)


@register_command("bucket-index", "--buckets")
def _bucket_index(tables: Tables, config: Config, args: Arguments) -> None:
    """Write the index as a bucketed table, so jobs that read it via --index avoid shuffling it."""
    index.bucket_index(tables, args.output, args.buckets)


@register_command("history", "--deletions", "--as-of")
def _build_history(tables: Tables, config: Config, args: Arguments) -> None:
    """Write the version history of every document and a point-in-time snapshot of the index."""
    index.replay_history(
        tables, tables.spark.read.parquet(args.deletions), args.output, args.as_of
    )


@register_command("ingest-hits")
def _ingest_hits(tables: Tables, config: Config, args: Arguments) -> None:
    """Parse raw documents into a typed table and quarantine invalid records."""
    index.ingest_hits(tables, args.output)


@register_command("merge-hits")
def _merge_hits(tables: Tables, config: Config, args: Arguments) -> None:
    """Merge raw documents into a new index snapshot."""
    index.merge_hits(tables, args.output)


@register_command("restore-labels")
def _restore_labels(tables: Tables, config: Config, args: Arguments) -> None:
    """Merge raw documents into a new index snapshot and restore labels cleared by the merge."""
    upkeep.restore_labels(tables, args.output)


@register_command("refresh", "--run-id")
def _refresh(tables: Tables, config: Config, args: Arguments) -> None:
    """Build one new index snapshot: merge raw documents, restore cleared labels and backfill the rest."""
    upkeep.refresh_index(
        tables, config.label_model(tables.spark), args.output, args.run_id
    )


@register_command("prune", "--later")
def _prune(tables: Tables, config: Config, args: Arguments) -> None:
    """Archive documents whose book or test was withdrawn in the later catalog snapshot."""
    later_catalog = _load_later_catalog(tables, args)
    upkeep.prune_index(
        tables.questions, tables, later_catalog, args.output, config.excluded_publishers
    )


@register_command("inventory")
def _build_inventory(tables: Tables, config: Config, args: Arguments) -> None:
    """List the indexed books with their document counts."""
    index.publish_inventory(tables, args.output)


@register_command("backfill", "--subject", "--book", "--run-id")
def _backfill(tables: Tables, config: Config, args: Arguments) -> None:
    """Backfill missing labels from history or the model and write a new index snapshot."""
    scope = Scope(args.subject, args.book)
    labels.backfill(
        tables, config.label_model(tables.spark), args.output, scope, args.run_id
    )


@register_command("backfill-live", "--subject", "--book", "--run-id")
def _backfill_live(tables: Tables, config: Config, args: Arguments) -> None:
    """Backfill missing labels directly in the live search index."""
    if config.offline:
        raise ConfigError(
            "the offline model's labels must not be written to a live index"
        )
    live_index = config.live_index(tables.spark)
    model = config.label_model(tables.spark)
    scope = Scope(args.subject, args.book)
    labels.backfill_live(
        live_index, tables.label_history, model, args.output, scope, args.run_id
    )


@register_command("backfill-requests", "--run-id")
def _backfill_requests(tables: Tables, config: Config, args: Arguments) -> None:
    """Process the logged backfill requests."""
    labels.serve_backfill_requests(
        tables, config.label_model(tables.spark), args.output, args.run_id
    )


@register_command("backfill-repeat", "--run-id")
def _backfill_until_converged(tables: Tables, config: Config, args: Arguments) -> None:
    """Repeat the backfill until a pass resolves no new labels."""
    model = config.label_model(tables.spark)
    labels.repeat_backfill(tables, lambda pass_number: model, args.output, args.run_id)


@register_command("predict", "--run-id")
def _predict(tables: Tables, config: Config, args: Arguments) -> None:
    """Run inference on every document, labeled or not, without modifying the index."""
    labels.predict_index(
        tables, config.label_model(tables.spark), args.output, args.run_id
    )


@register_command("apply-answers")
def _apply_predictions(tables: Tables, config: Config, args: Arguments) -> None:
    """Merge the logged model predictions into a new index snapshot."""
    labels.update_labels(
        tables.questions, get_latest_logged_labels(tables.service_replies), args.output
    )


@register_command("train")
def _train(tables: Tables, config: Config, args: Arguments) -> None:
    """Train a label model and evaluate it on held-out tests."""
    learning.evaluate_label_model(tables, args.output)


@register_command("trial-marking", "--threshold")
def _evaluate_marking(tables: Tables, config: Config, args: Arguments) -> None:
    """Evaluate what a trained model would mark on held-out tests at a confidence threshold."""
    learning.evaluate_confidence_threshold(tables, args.output, args.threshold)


@register_command("backfill-learned")
def _train_and_backfill(tables: Tables, config: Config, args: Arguments) -> None:
    """Train a label model on the full index and use it to backfill missing labels."""
    learning.backfill_with_learned_model(tables, args.output)


@register_command("infer-subjects")
def _infer_subjects(tables: Tables, config: Config, args: Arguments) -> None:
    """Predict the missing subjects from question text."""
    learning.predict_missing_subjects(tables, args.output)


@register_command("validate", "--books")
def _validate(tables: Tables, config: Config, args: Arguments) -> None:
    """Process the logged validation requests, or validate the listed IDs."""
    books.validate_requests(tables, args.output, args.books)


@register_command("export", "--books")
def _export(tables: Tables, config: Config, args: Arguments) -> None:
    """Export books as JSON for the logged export requests, or for the listed IDs."""
    books.export_books(tables, args.output, config.layout(), args.books)


@register_command("info", "--books")
def _write_info_reports(tables: Tables, config: Config, args: Arguments) -> None:
    """Write a report for each logged info request, or for each listed book."""
    books.describe_books(tables, args.output, config.layout(), args.books)


@register_command("diagnose", "--books")
def _diagnose(tables: Tables, config: Config, args: Arguments) -> None:
    """Write book diagnostics for each logged debug request, or for each listed book."""
    books.diagnose_books(tables, args.output, config.layout(), args.books)


@register_command("book-report", "--books", "--name")
def _write_book_report(tables: Tables, config: Config, args: Arguments) -> None:
    """Write a single report covering all books, or only the listed ones."""
    books.report_books(tables, args.output, config.layout(), args.books, args.name)


@register_command("look-up", "--books", "--name")
def _look_up_books(tables: Tables, config: Config, args: Arguments) -> None:
    """Validate, enrich and report the listed books, fetching only those from the catalog."""
    books.report_listed_books(
        tables, args.books or [], args.output, config.layout(), args.name
    )


@register_command("publisher-reports", "--run-time")
def _write_publisher_reports(tables: Tables, config: Config, args: Arguments) -> None:
    """Write one book report per publisher."""
    books.report_by_publisher(
        tables, args.output, args.run_time or datetime.now(), config.layout()
    )


@register_command("mark", "--books", "--run-id")
def _mark(tables: Tables, config: Config, args: Arguments) -> None:
    """Send the logged marking requests, or the listed books, to the marking service."""
    if args.books is None:
        marking.mark_requested_books(tables, config.marker(), args.output, args.run_id)
    else:
        marking.mark_listed_books(
            tables.spark, args.books, config.marker(), args.output, args.run_id
        )


@register_command("mark-unsent")
def _mark_unsent(tables: Tables, config: Config, args: Arguments) -> None:
    """Resume an interrupted marking run by sending the requests that have no logged call."""
    marking.resume_stopped_run(tables, config.marker(), args.output)


@register_command("mark-catalog", "--run-id")
def _mark_catalog(tables: Tables, config: Config, args: Arguments) -> None:
    """Mark every catalog book at each confidence threshold."""
    marking.mark_catalog(tables, config.marker(), args.output, args.run_id)


@register_command("mark-gaps", "--run-id")
def _mark_gaps(tables: Tables, config: Config, args: Arguments) -> None:
    """Find the missing books, resolve their paths and mark them."""
    excluded_publishers = config.excluded_publishers
    layout = config.layout()
    marking.mark_gaps(
        tables, config.marker(), args.output, excluded_publishers, layout, args.run_id
    )


@register_command("mark-retry", "--tries", "--run-id")
def _mark_retry(tables: Tables, config: Config, args: Arguments) -> None:
    """Retry the marking attempts that are still failing."""
    marking.retry_failed(tables, config.marker(), args.output, args.tries, args.run_id)


@register_command("stream", "--every", "--publish")
def _stream(tables: Tables, config: Config, args: Arguments) -> None:
    """Stream log files as they arrive. Without --every, process the available files and stop."""
    job = STREAM_JOBS[args.job](tables, config, args.output)
    streams = (config.file_source().stream(tables.spark, table) for table in job.inputs)
    job.start(*streams, every=args.every).awaitTermination()
    if args.publish:
        job.publish()


@register_command("query")
def _run_query(tables: Tables, config: Config, args: Arguments) -> None:
    """Publish the result of a named query as a Parquet table, without calling remote services."""
    # Queries read through `Tables`, which accepts any `Source` in place of a directory path.
    publish_table(
        all_queries()[args.query](tables.spark, config), args.output, "result"
    )


def _load_later_catalog(tables: Tables, args: Arguments) -> Tables:
    return Tables(tables.spark, args.later) if args.later else get_next_snapshot(tables)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        cmd = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        cmd.set_defaults(run=handler, index=None)
        cmd.add_argument("--output", required=True, help="the folder to publish to")
        cmd.add_argument("--config", help="a TOML file with sources and services")
        cmd.add_argument(
            "--data", help="the folder of tables, in place of the one in the settings"
        )
        cmd.add_argument(
            "--offline",
            action="store_true",
            help="use stand-ins for the remote services",
        )
        if name != "query":
            cmd.add_argument(
                "--index",
                help="an earlier job's output, whose index replaces the questions",
            )
        for option in options:
            cmd.add_argument(option, **OPTIONS[option])
    subparsers.choices["stream"].add_argument("job", choices=STREAM_JOBS)
    subparsers.choices["query"].add_argument(
        "query", choices=all_queries(), metavar="NAME", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its output path, and return the exit code."""
    args = _build_parser().parse_args(argv)
    try:
        config = Config.load(args.config) if args.config else Config()
        files = config.files | ({"folder": args.data} if args.data else {})
        config = replace(config, files=files, offline=config.offline or args.offline)
        spark = get_session()
        table_overrides = (
            {"questions": index.open_index(spark, args.index)} if args.index else {}
        )
        args.run(Tables(spark, config, **table_overrides), config, args)
    except (books.EmptyReportError, catalog.KeyConflictError) as error:
        raise SystemExit(str(error)) from None
    except (ConfigError, RunMismatchError, RunPaused) as error:
        print(error, file=sys.stderr)
        return EXIT_PAUSED if isinstance(error, RunPaused) else EXIT_CONFIG_ERROR
    versions = VersionedFolder(spark, args.output).versions()
    print(versions[-1].path if versions else args.output)
    return 0
