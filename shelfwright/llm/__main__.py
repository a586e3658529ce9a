"""Apply one corpus operator to a Parquet table, and publish the result."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwright.llm import recipe
from shelfwright.llm.alignment import align_tokens
from shelfwright.llm.bpe import decode_ids, encode_texts
from shelfwright.llm.clustering import cluster_vectors
from shelfwright.llm.decontamination import drop_contaminated
from shelfwright.llm.embedding_dedup import group_similar_embeddings
from shelfwright.llm.html_extraction import extract_main_text
from shelfwright.llm.link_counts import count_links
from shelfwright.llm.mixing import mix_sources
from shelfwright.llm.pii.redaction import redact_pii
from shelfwright.llm.quality import fit_quality_model
from shelfwright.llm.sharding import write_shards
from shelfwright.llm.simhash import drop_near_duplicates
from shelfwright.llm.substring_dedup import remove_duplicate_substrings
from shelfwright.llm.vocabulary import TokenizerFile
from shelfwright.llm.warc.reader import list_archives, read_warc
from shelfwright.llm.warc.writer import write_warc
from shelfwright.session import get_session
from shelfwright.sinks.formats import write_table
from shelfwright.sinks.versions import VersionedFolder, publish_table

Arguments = argparse.Namespace
# A command returns the table to publish as `result`, or None if it publishes its own output.
Command = Callable[[SparkSession, Arguments], DataFrame | None]
COMMANDS: dict[str, tuple[Command, dict[str, dict]]] = {}


def register_command(name: str, **options: dict) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given options. Its docstring is the help text."""

    def decorator(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return decorator


@register_command(
    "write-warc", fetched_at={"type": datetime.fromisoformat, "help": "default now"}
)
def _write_warc(spark: SparkSession, args: Arguments) -> None:
    """Write pages as WARC files."""
    write_warc(
        spark.read.parquet(args.input),
        args.output,
        args.fetched_at or datetime.now(UTC),
    )


@register_command(
    "read-warc",
    lenient={"action": "store_true", "help": "read a damaged file up to the damage"},
)
def _read_warc(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a directory of WARC files into a table of records."""
    return read_warc(list_archives(spark, args.input), strict=not args.lenient)


@register_command("extract")
def _extract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract the main text of each page and drop its HTML."""
    return extract_main_text(spark.read.parquet(args.input)).drop("html")


@register_command(
    "filter",
    labels={"required": True},
    threshold={"type": float, "default": recipe.QUALITY_THRESHOLD},
)
def _filter(spark: SparkSession, args: Arguments) -> DataFrame:
    """Filter documents with a quality model trained on the labels."""
    docs = spark.read.parquet(args.input)
    return fit_quality_model(docs, spark.read.parquet(args.labels)).keep_good(
        docs, args.threshold
    )


@register_command(
    "dedup-texts", max_distance={"type": int, "default": recipe.MAX_BIT_DISTANCE}
)
def _dedup_texts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(
        spark.read.parquet(args.input), max_distance=args.max_distance
    )


@register_command(
    "dedup-vectors", threshold={"type": float, "default": recipe.MIN_COSINE}
)
def _dedup_vectors(spark: SparkSession, args: Arguments) -> DataFrame:
    """Group embeddings by cosine similarity within each label."""
    return group_similar_embeddings(
        spark.read.parquet(args.input), threshold=args.threshold
    )


@register_command(
    "dedup-passages", min_bytes={"type": int, "default": recipe.MIN_REPEAT_BYTES}
)
def _dedup_passages(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace each text with the bytes left after removing duplicate passages."""
    return remove_duplicate_substrings(
        spark.read.parquet(args.input), min_bytes=args.min_bytes
    ).drop("text")


@register_command("decontaminate", benchmark={"required": True})
def _decontaminate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Drop the documents that overlap a benchmark."""
    return drop_contaminated(
        spark.read.parquet(args.input), spark.read.parquet(args.benchmark)
    )


@register_command("redact")
def _redact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace PII in each text with placeholders."""
    return (
        redact_pii(spark.read.parquet(args.input))
        .drop("text")
        .withColumnRenamed("redacted", "text")
    )


@register_command(
    "mix",
    weight={
        "nargs": 2,
        "action": "append",
        "required": True,
        "metavar": ("SOURCE", "WEIGHT"),
    },
    share={
        "type": float,
        "default": 1.0,
        "help": "the budget, as a share of all words",
    },
    max_passes={"type": float, "default": 1.0},
)
def _mix(spark: SparkSession, args: Arguments) -> DataFrame:
    """Downsample or upsample documents to match the source weights."""
    weights = {source: float(weight) for source, weight in args.weight}
    return mix_sources(
        spark.read.parquet(args.input), weights, args.share, max_passes=args.max_passes
    )


@register_command("shard", max_bytes={"type": int, "default": recipe.SHARD_BYTES})
def _shard(spark: SparkSession, args: Arguments) -> None:
    """Write documents to size-limited shards."""
    write_shards(spark.read.parquet(args.input), args.output, args.max_bytes)


@register_command(
    "encode", tokenizer={"required": True, "help": "a byte-level BPE file"}
)
def _encode(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace each text with its token IDs."""
    return encode_texts(
        spark.read.parquet(args.input), TokenizerFile.read(args.tokenizer)
    )


@register_command(
    "decode", tokenizer={"required": True, "help": "a byte-level BPE file"}
)
def _decode(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace token IDs with the decoded text."""
    return decode_ids(
        spark.read.parquet(args.input), TokenizerFile.read(args.tokenizer)
    ).drop("token_ids")


@register_command(
    "align",
    tokenizers={"nargs": 2, "required": True, "metavar": ("A", "B")},
    count={
        "action": "store_true",
        "help": "give figures on each text's links in place of its tokens",
    },
)
def _align(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace each text with its aligned tokens from two tokenizers."""
    tokenizer_a, tokenizer_b = map(TokenizerFile.read, args.tokenizers)
    docs = spark.read.parquet(args.input)
    return (
        count_links(docs, tokenizer_a, tokenizer_b, "n_groups")
        if args.count
        else align_tokens(docs, tokenizer_a, tokenizer_b).drop("text")
    )


@register_command(
    "cluster",
    clusters={"type": int, "default": recipe.CLUSTERS},
    dimensions={"type": int, "default": recipe.DIMENSIONS},
    rounds={"type": int, "default": recipe.CLUSTER_ROUNDS},
)
def _cluster(spark: SparkSession, args: Arguments) -> None:
    """Cluster embeddings and publish the cluster assignments and centroids."""
    vectors = spark.read.parquet(args.input)
    clustering = cluster_vectors(
        vectors, args.clusters, args.dimensions, rounds=args.rounds
    )
    with VersionedFolder(spark, args.output).publish() as version:
        write_table(clustering.members, f"{version}/members")
        write_table(clustering.summary(), f"{version}/centroids")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its output path."""
    parser = argparse.ArgumentParser(prog="shelfwright.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help="the table or folder to read")
        subparser.add_argument("output", help="the folder to publish to")
        for option, settings in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
    args = parser.parse_args(argv)
    spark = get_session()
    result = args.run(spark, args)
    if result is not None:
        publish_table(result, args.output, "result")
    print(VersionedFolder(spark, args.output).current())


if __name__ == "__main__":
    main()
