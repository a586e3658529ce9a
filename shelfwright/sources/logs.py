"""Helpers for the request and call logs, which may contain duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALL_ORDER = ("called_at", "call_id")


def deduplicate_events(events: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """Select the event ID and the given columns, and drop duplicate rows."""
    return events.select(id_column, *columns).distinct()


def get_endpoint_requests(
    api_requests: DataFrame, endpoints: Sequence[str], *columns: str
) -> DataFrame:
    """Return deduplicated requests to `endpoints`, with `request_id` and the given columns."""
    return deduplicate_events(
        api_requests.where(F.col("endpoint").isin(*endpoints)), "request_id", *columns
    )
