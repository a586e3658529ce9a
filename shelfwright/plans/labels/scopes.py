"""Scopes that limit a backfill to a subject, a book or both. A scope value of 0 is a wildcard."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.ids import parse_id
from shelfwright.operators.joins import lookup_join
from shelfwright.sinks.scratch import materialize
from shelfwright.sources.logs import get_endpoint_requests

# Maps each scope column to the request parameter that sets it.
SCOPE_PARAMETERS = {"subject_id": "subject_param", "book_id": "book_param"}


@dataclass(frozen=True)
class Scope:
    """The subset of the index that a backfill covers. None or 0 disables a field's filter."""

    subject_id: int | None = None
    book_id: int | None = None

    def conditions(self) -> dict[str, int]:
        """Return the required value for each filtered column."""
        return {column: value for column, value in vars(self).items() if value}

    def select(self, documents: DataFrame) -> DataFrame:
        """Return the documents in this scope."""
        for column, value in self.conditions().items():
            documents = documents.where(F.col(column) == value)
        return documents


def parse_scope_requests(api_requests: DataFrame) -> DataFrame:
    """Return each backfill request with its `status` and, if valid, its `subject_id` and `book_id`."""
    parsed_ids = {
        column: parse_id(F.col(param)) for column, param in SCOPE_PARAMETERS.items()
    }
    is_subject_valid, is_book_valid = (
        F.col(param).isNull() | parsed_ids[column].isNotNull()
        for column, param in SCOPE_PARAMETERS.items()
    )
    is_valid = is_subject_valid & is_book_valid
    return get_endpoint_requests(
        api_requests, ["backfill"], *SCOPE_PARAMETERS.values()
    ).select(
        "request_id",
        F.when(is_valid, "ok").otherwise("bad_request").alias("status"),
        *(
            F.when(is_valid, parsed_id).alias(column)
            for column, parsed_id in parsed_ids.items()
        ),
    )


def filter_in_scope(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the documents covered by at least one valid request, without duplicating rows.

    At most four scopes can cover a document, so a semi join on the scope key avoids comparing
    every request with every document.
    """
    requested_scopes = (
        requests.where(F.col("status") == "ok")
        .select(_request_scope_key().alias("scope"))
        .distinct()
    )
    document_scopes = (
        documents.select(*SCOPE_PARAMETERS)
        .distinct()
        .withColumn("scope", F.explode(_covering_scope_keys()))
    )
    document_scopes = lookup_join(
        document_scopes,
        requested_scopes,
        "scope",
        "left_semi",
        spread_by=list(SCOPE_PARAMETERS),
    )
    matched_keys = materialize(
        document_scopes.select(_request_scope_key().alias("place")).distinct(),
        "covered-places",
    )
    keyed_documents = documents.withColumn("place", _request_scope_key())
    return lookup_join(
        keyed_documents, matched_keys, "place", "left_semi", spread_by="doc_id"
    ).drop("place")


def with_scope_counts(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add the counts of processed and updated documents in each valid request's scope."""
    count_columns = ("processed_count", "updated_count")
    scope_counts = (
        decisions.groupBy(*SCOPE_PARAMETERS)
        .agg(
            F.count("*").alias("processed_count"),
            F.count_if("updated").alias("updated_count"),
        )
        .withColumn("scope", F.explode(_covering_scope_keys()))
        .groupBy("scope")
        .agg(*(F.sum(column).alias(column) for column in count_columns))
    )
    keyed_requests = requests.withColumn("scope", _request_scope_key())
    return lookup_join(
        keyed_requests, scope_counts, "scope", spread_by="request_id"
    ).select(
        *requests.columns,
        *(
            F.when(F.col("status") == "ok", F.zeroifnull(column)).alias(column)
            for column in count_columns
        ),
    )


def _scope_key(subject: Column, book: Column) -> Column:
    return F.struct(subject.alias("subject"), book.alias("book"))


def _request_scope_key() -> Column:
    return _scope_key(F.zeroifnull("subject_id"), F.zeroifnull("book_id"))


def _covering_scope_keys() -> Column:
    subjects, books = (
        (F.zeroifnull(column), F.lit(0).cast("bigint")) for column in SCOPE_PARAMETERS
    )
    return F.array_distinct(
        F.array(*(_scope_key(subject, book) for subject in subjects for book in books))
    )
