"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one. Intermediate results are materialized as Parquet,
so executor loss never recomputes an earlier stage. Every stage accepts null or duplicate IDs, passes
through extra columns regardless of name, and returns an empty result for an empty corpus.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.llm import recipe
from shelfwright.llm.decontamination import drop_contaminated
from shelfwright.llm.mixing import mix_sources
from shelfwright.llm.sharding import write_shards
from shelfwright.llm.simhash import drop_near_duplicates
from shelfwright.llm.tables import read_table
from shelfwright.sinks.filesystem import scratch_folder
from shelfwright.sinks.scratch import Scratch, materialize


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects.

    Null text is scored as empty, long text is not truncated, and identical texts get the same score. If
    the labels lack either class, the model cannot be trained, so the stage warns and keeps every row.
    """
    model = recipe.fit_corpus_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return model.keep_good(docs, recipe.QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest ID.

    All null and blank texts form one cluster. Long text gets a single fingerprint over all its words.
    """
    return drop_near_duplicates(
        docs, shingle_words=recipe.SHINGLE_WORDS, max_distance=recipe.MAX_BIT_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, checking each row's text independently.

    Null and empty texts are kept. An overlap anywhere in a long text drops the entire document.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Null counts as its own source.

    Texts without words are dropped, long text is never truncated, and identical rows are sampled together.
    """
    return mix_sources(
        docs, recipe.SOURCE_WEIGHTS, recipe.MIX_SHARE, max_passes=recipe.MAX_PASSES
    )


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row to a shard and return the rows with their shard assignments.

    Copies of a row are shuffled within one shard. Null and empty texts count as zero bytes, and a text
    that exceeds the shard size gets its own shard, flagged `oversized`.
    """
    return write_shards(
        docs, output or scratch_folder(spark, "shards"), recipe.SHARD_BYTES
    )


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing shards to `output` (default: shared scratch)."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (penultimate_name, penultimate_stage), (_, final_stage) = STAGES
    with Scratch(spark, "corpus") as scratch:
        for name, stage in upstream_stages:
            docs = scratch.save(stage(spark, docs, sf_dir), name)
        # The result lazily reads the final stage's input, so that input must outlive this context.
        docs = materialize(penultimate_stage(spark, docs, sf_dir), penultimate_name)
    return (
        final_stage(spark, docs, sf_dir, output)
        if output
        else final_stage(spark, docs, sf_dir)
    )
