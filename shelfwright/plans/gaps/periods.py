"""Periods in which books had no indexed documents, including gaps that fell between report runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.joins import lookup_join
from shelfwright.operators.sequences import with_running_total_and_next


def compute_gap_periods(books: DataFrame, history: DataFrame) -> DataFrame:
    """Return the maximal periods in which each of `books` had no active document version in `history`.

    A book's periods are numbered from 1 as `gap_no` and run from `opened_at` to `closed_at`; null means
    unbounded. The `cause` is `initial` if there is no start time, `deleted` if a version was deleted at the
    start time, and `moved` otherwise. Changes with the same timestamp are applied together, so a
    zero-duration version does not split a period.
    """

    def make_event(time_col: str, delta: int, is_deleted: Column) -> Column:
        return F.struct(
            F.col(time_col).alias("at"),
            F.lit(delta).alias("change"),
            is_deleted.alias("deleted"),
        )

    start = make_event("valid_from", 1, F.lit(False))
    end = make_event("valid_to", -1, F.col("state") == "deleted")
    events = history.select("book_id", F.inline(F.array(start, end))).where(
        "change > 0 OR at IS NOT NULL"
    )
    # A zero-delta sentinel with a null timestamp gives every book an initial row.
    deltas = (
        events.unionByName(
            books.select("book_id", F.lit(0).alias("change")), allowMissingColumns=True
        )
        .groupBy("book_id", "at")
        .agg(F.sum("change").alias("change"), F.bool_or("deleted").alias("deleted"))
        .where("change <> 0 OR at IS NULL")
    )
    matched_deltas = lookup_join(
        deltas, books.select("book_id"), "book_id", "left_semi", spread_by="at"
    )
    totals = with_running_total_and_next(
        matched_deltas, "book_id", ["at"], amount=F.col("change"), value=F.col("at")
    )
    cause = (
        F.when(F.col("at").isNull(), "initial")
        .when(F.col("deleted"), "deleted")
        .otherwise("moved")
    )
    gaps = totals.where(F.col("total") == 0).select(
        "book_id",
        F.col("at").alias("opened_at"),
        F.col("next").alias("closed_at"),
        cause.alias("cause"),
    )
    numbered = with_running_total_and_next(
        gaps, "book_id", ["opened_at"], amount=F.lit(1), value=F.col("opened_at")
    )
    return numbered.select("book_id", F.col("total").alias("gap_no"), *gaps.columns[1:])
