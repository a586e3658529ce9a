"""Retired books and the editions that replaced them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.chains import resolve_terminal_nodes
from shelfwright.operators.joins import flag_matches
from shelfwright.plans.gaps.reconcile import count_documents_per_book


def _next_editions(retired: DataFrame) -> DataFrame:
    """Return the maximum `successor_id` for each retired book, or null if it has no successor."""
    retired_with_id = retired.where(F.col("book_id").isNotNull())
    return retired_with_id.groupBy("book_id").agg(
        F.max("successor_id").alias("successor_id")
    )


def _last_editions(retired: DataFrame) -> DataFrame:
    """Resolve each successor chain to its `final_book_id` and `hops`; both are null for a cycle."""
    edges = _next_editions(retired).dropna().toDF("node", "target")
    return resolve_terminal_nodes(edges).toDF("book_id", "final_book_id", "hops")


def resolve_final_editions(retired: DataFrame, books: DataFrame) -> DataFrame:
    """Resolve each retired book to its final edition through a successor chain of any length.

    The `status` is `current` if the chain ends at a catalog book that is not retired, `unknown` at an
    ID outside the catalog, `dead_end` at a retired book without a successor, and `loop` if the
    chain contains a cycle.
    """
    dead_ends = (
        _next_editions(retired)
        .where(F.col("successor_id").isNull())
        .select(
            "book_id", F.col("book_id").alias("final_book_id"), F.lit(0).alias("hops")
        )
    )
    final_editions = _last_editions(retired).unionByName(dead_ends)
    catalog_ids = books.select(F.col("book_id").alias("final_book_id"))
    for flag_col, lookup_df in (("is_dead_end", dead_ends), ("is_known", catalog_ids)):
        final_editions = flag_matches(
            final_editions, lookup_df, "final_book_id", flag_col, spread_by="book_id"
        )
    status = (
        F.when(F.col("final_book_id").isNull(), "loop")
        .when(F.col("is_dead_end"), "dead_end")
        .when(F.col("is_known"), "current")
        .otherwise("unknown")
    )
    return final_editions.select(
        "book_id", status.alias("status"), "final_book_id", "hops"
    )


def find_stale_edition_gaps(
    gaps: DataFrame, retired: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return missing books whose retired earlier editions still have documents in the index."""
    return (
        _last_editions(retired)
        .join(count_documents_per_book(questions), "book_id")
        .groupBy(F.col("final_book_id").alias("book_id"))
        .agg(
            F.count("*").alias("indexed_editions"),
            F.sum("doc_count").alias("old_doc_count"),
            F.min("hops").alias("nearest_hops"),
        )
        .join(gaps, "book_id", "left_semi")
    )
