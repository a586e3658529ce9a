"""Queries that run each corpus operator on its full table, given a Spark session and a corpus directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwright.llm import recipe
from shelfwright.llm.bpe import encode_texts
from shelfwright.llm.clustering import cluster_vectors
from shelfwright.llm.decontamination import flag_contaminated
from shelfwright.llm.embedding_dedup import group_similar_embeddings
from shelfwright.llm.frames import text_or_empty
from shelfwright.llm.html_extraction import extract_main_text
from shelfwright.llm.link_counts import LINK_METRICS, count_links
from shelfwright.llm.mixing import assign_mix, plan_mix
from shelfwright.llm.pii.redaction import redact_pii
from shelfwright.llm.pii.rules import RULE_BASED_PII_TYPES
from shelfwright.llm.sharding import SHARD_COLUMNS, write_shards
from shelfwright.llm.simhash import simhash_groups
from shelfwright.llm.substring_dedup import remove_duplicate_substrings
from shelfwright.llm.tables import read_table
from shelfwright.llm.vocabulary import TokenizerFile
from shelfwright.llm.warc.reader import read_warc, resolve_revisits
from shelfwright.llm.warc.writer import write_warc
from shelfwright.sinks.filesystem import scratch_folder
from shelfwright.sinks.scratch import materialize


def page_main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page, removing site template boilerplate."""
    extracted_df = extract_main_text(read_table(spark, corpus_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "template_subtrees")


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity, and keep one per group."""
    return group_similar_embeddings(
        read_table(spark, corpus_dir, "embeddings"), threshold=recipe.MIN_COSINE
    )


def archive_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return each record's metadata."""
    pages_df = read_table(spark, corpus_dir, "pages")
    records_df = read_warc(
        write_warc(pages_df, scratch_folder(spark, "archives"), datetime.now(UTC))
    )
    with_size_df = records_df.withColumn(
        "payload_bytes", F.length("payload").cast("bigint")
    )
    metadata_cols = ("page_id", "payload_bytes", "payload_digest")
    metadata_df = materialize(
        with_size_df.select("record_id", "record_type", "refers_to", *metadata_cols),
        "warc-records",
    )
    return resolve_revisits(metadata_df, *metadata_cols).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out labels."""
    docs = read_table(spark, corpus_dir, "documents")
    scored_df = recipe.fit_corpus_quality_model(
        docs, read_table(spark, corpus_dir, "labels")
    ).score(docs)
    predicted = (F.col("score") >= recipe.QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        recipe.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether each document overlaps the benchmark, with the matching item count and location."""
    flagged_df = flag_contaminated(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "first_item_id", "first_word", "last_word"
    )


def simhash_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, corpus_dir, "documents")
    groups_df = simhash_groups(
        docs, shingle_words=recipe.SHINGLE_WORDS, max_distance=recipe.MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove all long duplicate substrings, and report each document's removed, retained and shared content."""
    docs = read_table(spark, corpus_dir, "documents")
    deduped_df = remove_duplicate_substrings(
        docs, min_bytes=recipe.MIN_REPEAT_BYTES, shared_words=recipe.MIN_SHARED_WORDS
    )
    n_shared_words = F.aggregate(
        "shared_passages", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    n_bytes = F.octet_length(text_or_empty("text")).cast("bigint")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        n_shared_words.cast("bigint").alias("n_repeated_words"),
        (F.size("shared_passages") > 0).alias("has_repeated_passage"),
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the rule matches, plus all detected spans.

    Secrets (keys and passwords) are listed separately, and `n_spans` counts all redacted spans.
    """
    findings_df = redact_pii(read_table(spark, corpus_dir, "documents"))
    findings_df = findings_df.select(
        "doc_id", "pii", F.filter("pii", lambda span: span["by_rule"]).alias("ruled")
    )
    rule_types = F.col("ruled.kind")
    return findings_df.select(
        "doc_id",
        *(
            (F.size(rule_types) - F.size(F.array_remove(rule_types, pii_type)))
            .cast("bigint")
            .alias(f"n_{pii_type}")
            for pii_type in RULE_BASED_PII_TYPES
        ),
        F.sha2(_format_spans("ruled"), 256).alias("base_sha256"),
        _format_spans(F.filter("pii", lambda span: span["kind"] != "secret")).alias(
            "spans"
        ),
        _format_spans(F.filter("pii", lambda span: span["kind"] == "secret")).alias(
            "secret_spans"
        ),
        F.size("pii").cast("bigint").alias("n_spans"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Mix the sources by weight, and report the number of words taken from each document."""
    docs = read_table(spark, corpus_dir, "documents")
    plan = plan_mix(
        docs, recipe.SOURCE_WEIGHTS, [recipe.MIX_SHARE], max_passes=recipe.MAX_PASSES
    )
    mixed_df = assign_mix(docs, plan, recipe.MIX_SHARE)
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def shard_assignments(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the documents to size-limited shards, and return each document's shard assignment."""
    docs = read_table(spark, corpus_dir, "documents")
    return write_shards(
        docs, scratch_folder(spark, "shards"), recipe.SHARD_BYTES
    ).select("doc_id", *SHARD_COLUMNS)


def tokenizer_alignment(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document, and weight the alignment links by document frequency."""
    tokenizer_a = TokenizerFile.read(recipe.BYTE_TOKENIZER, tokenizer_dir)
    tokenizer_b = TokenizerFile.read(recipe.PIECE_TOKENIZER, tokenizer_dir)
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    token_counts = (
        F.size(f"{side}_ids").cast("bigint").alias(f"n_{side}") for side in "ab"
    )
    groups_sha256 = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    link_counts_df = count_links(
        docs, tokenizer_a, tokenizer_b, *token_counts, "n_groups", groups_sha256
    )
    return link_counts_df.select(
        "doc_id", "n_a", "n_b", "n_groups", *LINK_METRICS, "groups_sha256"
    )


def token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of the token IDs and the decoded text."""
    tokenizer = TokenizerFile.read(
        recipe.BYTE_TOKENIZER, tokenizer_dir, special_tokens=True
    )
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, tokenizer, round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _hash_int_array("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def embedding_clusters(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster the embeddings, and report each one's cluster and distance, plus per-cluster and total inertia."""
    clustering = cluster_vectors(
        read_table(spark, corpus_dir, "embeddings"),
        recipe.CLUSTERS,
        recipe.DIMENSIONS,
        rounds=recipe.CLUSTER_ROUNDS,
        scale=recipe.CLUSTER_SCALE,
        seed=recipe.CLUSTER_SEED,
    )
    # An unpartitioned window is safe: the summary has one row per cluster, regardless of the vector count.
    inertia = F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia")
    summary_df = clustering.summary().select(
        "*", inertia, _hash_int_array("centroid").alias("centroid_sha256")
    )
    return clustering.members.join(F.broadcast(summary_df), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid_sha256",
        "n_contenders",
    )


def _hash_int_array(array_col: str) -> Column:
    return F.sha2(F.array_join(F.col(array_col).cast("array<string>"), ","), 256)


def _format_spans(spans: Column | str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )
