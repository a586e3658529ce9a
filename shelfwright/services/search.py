"""A client for the Elasticsearch and OpenSearch scroll and bulk REST APIs."""

import json
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from http.client import HTTPException
from itertools import pairwise
from urllib.parse import quote

import pyarrow as pa

from shelfwright.services.http import ConnectionConfig


class SearchError(OSError):
    """Raised when the index rejects a request or returns partial results."""


@dataclass(frozen=True)
class SearchClient:
    """Client for a single search index. Reads and updates documents in batches of `page_size`."""

    url: str
    index: str
    connection: ConnectionConfig = field(default_factory=ConnectionConfig)
    page_size: int = 1000
    keep_alive: str = "10m"

    def scan_slices(
        self, batches: Iterator[pa.RecordBatch], search: dict, slices: int
    ) -> Iterator[pa.RecordBatch]:
        """Scroll each slice ID in `batches` and yield its hits as `doc_id` and `source_json`."""
        for batch in batches:
            for slice_id in batch.column(0).to_pylist():
                slice_clause = (
                    {"slice": {"id": slice_id, "max": slices}} if slices > 1 else {}
                )
                for hits in self._pages(search | slice_clause):
                    sources = [json.dumps(hit.get("_source", {})) for hit in hits]
                    yield pa.record_batch(
                        {"doc_id": [hit["_id"] for hit in hits], "source_json": sources}
                    )

    def value_ranges(
        self, key: str, num_ranges: int
    ) -> list[tuple[int | None, int | None]]:
        """Split a numeric field into about `num_ranges` quantile ranges, unbounded at both outer ends."""
        percents = [100 * i / num_ranges for i in range(1, num_ranges)]
        percentiles = (
            self._aggregate({"percentiles": {"field": key, "percents": percents}})
            if percents
            else {}
        )
        estimates = (
            int(value)
            for value in percentiles.get("values", {}).values()
            if value is not None
        )
        return list(
            pairwise(
                [
                    None,
                    *sorted({bound for bound in estimates if abs(bound) < 2**63}),
                    None,
                ]
            )
        )

    def count_values(
        self, batches: Iterator[pa.RecordBatch], key: str
    ) -> Iterator[pa.RecordBatch]:
        """For each range (`gte`, `lt`), yield each distinct `value` of a field with its `documents` count."""
        for bounds in (bounds for batch in batches for bounds in batch.to_pylist()):
            query = {
                "range": {
                    key: {
                        op: bound for op, bound in bounds.items() if bound is not None
                    }
                }
            }
            composite = {
                "size": self.page_size,
                "sources": [{"value": {"terms": {"field": key}}}],
            }
            while buckets := (page := self._aggregate({"composite": composite}, query))[
                "buckets"
            ]:
                values = [int(bucket["key"]["value"]) for bucket in buckets]
                yield pa.record_batch(
                    {
                        "value": values,
                        "documents": [bucket["doc_count"] for bucket in buckets],
                    }
                )
                composite["after"] = page.get("after_key", buckets[-1]["key"])

    def update_field(
        self, batches: Iterator[pa.RecordBatch], key: str
    ) -> Iterator[pa.RecordBatch]:
        """Bulk update one field from (ID, value) rows. Yield each `doc_id` with its `error`, null on success."""
        for batch in batches:
            for start in range(0, batch.num_rows, self.page_size):
                ids, values = batch.slice(start, self.page_size).columns
                errors = self._bulk_update(
                    ids.to_pylist(), [{key: value} for value in values.to_pylist()]
                )
                yield pa.record_batch(
                    {"doc_id": ids, "error": pa.array(errors, pa.string())}
                )

    def _aggregate(self, aggregation: dict, query: dict | None = None) -> dict:
        search = {
            "size": 0,
            "query": query or {"match_all": {}},
            "aggs": {"found": aggregation},
        }
        page = self._request("POST", f"{quote(self.index)}/_search", search)
        return _require_complete_page(page)["aggregations"]["found"]

    def _pages(self, search: dict) -> Iterator[list[dict]]:
        initial_request = search | {"size": self.page_size, "sort": ["_doc"]}
        page = self._request(
            "POST",
            f"{quote(self.index)}/_search?scroll={self.keep_alive}",
            initial_request,
        )
        try:
            while hits := _require_complete_page(page)["hits"]["hits"]:
                yield hits
                scroll_request = {
                    "scroll": self.keep_alive,
                    "scroll_id": page["_scroll_id"],
                }
                page = self._request("POST", "_search/scroll", scroll_request)
        finally:
            # Best-effort cleanup: a scroll context that cannot be cleared expires on its own.
            with suppress(OSError):
                self._request(
                    "DELETE", "_search/scroll", {"scroll_id": page.get("_scroll_id")}
                )

    def _bulk_update(
        self, ids: Sequence[str], updates: Sequence[dict]
    ) -> list[str | None]:
        lines = []
        for doc_id, update in zip(ids, updates):
            lines += [{"update": {"_id": doc_id}}, {"doc": update}]
        try:
            items = self._request("POST", f"{quote(self.index)}/_bulk", *lines)["items"]
        except (OSError, HTTPException, ValueError) as error:
            return [f"{type(error).__name__}: {error}"] * len(ids)
        return [item["update"].get("error", {}).get("type") for item in items]

    def _request(self, method: str, path: str, *lines: dict) -> dict:
        body = "".join(f"{json.dumps(line)}\n" for line in lines)
        content_type = "application/json" if len(lines) == 1 else "application/x-ndjson"
        status, reply = self.connection.send(
            method, f"{self.url}/{path}", body, {"Content-Type": content_type}
        )
        if status != 200:
            raise SearchError(f"{method} {path} answered {status}: {reply}")
        return json.loads(reply)


def _require_complete_page(page: dict) -> dict:
    """Return the page, or raise on a timeout or shard failure. Partial results would make books look missing."""
    if page.get("timed_out") or page["_shards"]["failed"]:
        raise SearchError(f"not all shards answered: {page['_shards']}")
    return page
