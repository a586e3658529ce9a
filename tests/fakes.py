"""In-process fakes of remote services. State is shared via files because tasks run in separate processes."""

import io
import json
import sys
import time
import zlib
from collections import Counter
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlsplit

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class CallLog:
    """Records the arguments of every service call in a JSON Lines file."""

    file: str

    def note(self, *values) -> None:
        with open(self.file, "a") as log:
            log.write(json.dumps(values) + "\n")

    def watching(self, service):
        def wrapper(*args):
            self.note(*args)
            return service(*args)

        return wrapper

    def made(self) -> list[tuple]:
        lines = (
            Path(self.file).read_text().splitlines() if Path(self.file).exists() else []
        )
        return [tuple(json.loads(line)) for line in lines]


def make_slow_service(log: CallLog, seconds: float):
    """Return a fake service that repeatedly logs its argument and a timestamp for the duration of each call."""

    def service(call_id):
        deadline = time.time() + seconds
        while time.time() < deadline:
            log.note(call_id, time.time())
            time.sleep(0.005)
        return 200, "{}"

    return service


def peak_concurrency(log: CallLog) -> int:
    """Return the maximum number of concurrent calls to a service created by `make_slow_service`."""
    starts = dict(reversed(log.made()))
    ends = dict(log.made())
    return max(
        sum(starts[call] <= timestamp <= ends[call] for call in starts)
        for timestamp in starts.values()
    )


class FakeResponse(io.BytesIO):
    """Fake of the HTTP response returned by `urlopen`."""

    def __init__(self, status: int, body: str):
        super().__init__(body.encode())
        self.status = status


@dataclass(frozen=True)
class FakeSearchCluster:
    """Replacement for `urlopen` that serves search and bulk requests over a fixed set of documents."""

    documents: dict[str, dict]
    log: CallLog
    deleted: tuple[str, ...] = ()
    failed_shards: int = 0
    bulk_status: int = 200

    def __call__(self, request, timeout) -> FakeResponse:
        lines = [json.loads(line) for line in request.data.splitlines()]
        if urlsplit(request.full_url).path.endswith("/_bulk"):
            return FakeResponse(self.bulk_status, json.dumps(self._bulk(lines)))
        if request.method == "DELETE":
            self.log.note("release")
            return FakeResponse(200, "{}")
        if "aggs" in lines[0]:
            result = {"aggregations": {"found": self._aggregate(lines[0])}}
            return FakeResponse(
                200, json.dumps({"_shards": {"failed": self.failed_shards}, **result})
            )
        search, start = (
            json.loads(lines[0]["scroll_id"])
            if "scroll_id" in lines[0]
            else (lines[0], 0)
        )
        return FakeResponse(200, json.dumps(self._page(search, start)))

    def _page(self, search: dict, start: int) -> dict:
        slice_spec = search.get("slice", {"id": 0, "max": 1})
        hits = [
            {
                "_id": doc_id,
                "_source": {
                    key: source[key] for key in search["_source"] if key in source
                },
            }
            for doc_id, source in self.documents.items()
            if zlib.crc32(doc_id.encode()) % slice_spec["max"] == slice_spec["id"]
            and _matches(search["query"], source)
        ]
        end = start + search["size"]
        shards = {"failed": self.failed_shards}
        return {
            "_scroll_id": json.dumps([search, end]),
            "_shards": shards,
            "hits": {"hits": hits[start:end]},
        }

    def _aggregate(self, search: dict) -> dict:
        ((agg_type, options),) = search["aggs"]["found"].items()
        self.log.note(agg_type, search["size"])
        field = options.get("field") or options["sources"][0]["value"]["terms"]["field"]
        matches = (
            source.get(field)
            for source in self.documents.values()
            if _matches(search["query"], source)
        )
        values = sorted(int(value) for value in matches if value is not None)
        if agg_type == "percentiles":
            ranks = {
                percent: int(len(values) * percent / 100)
                for percent in options["percents"]
            }
            return {
                "values": {
                    percent: float(values[rank]) if values else None
                    for percent, rank in ranks.items()
                }
            }
        remaining_counts = Counter(
            value
            for value in values
            if "after" not in options or value > options["after"]["value"]
        )
        buckets = [
            {"key": {"value": value}, "doc_count": count}
            for value, count in remaining_counts.items()
        ]
        return {"buckets": buckets[: options["size"]]}

    def _bulk(self, lines: list[dict]) -> dict:
        items = []
        for action, payload in zip(lines[::2], lines[1::2]):
            doc_id = action["update"]["_id"]
            self.log.note("update", doc_id, payload)
            error = (
                {"error": {"type": "document_missing_exception"}}
                if doc_id in self.deleted
                else {}
            )
            items.append({"update": {"_id": doc_id, **error}})
        return {"items": items}


def _matches(query: dict, source: dict) -> bool:
    ((query_type, clause),) = query.items()
    if query_type == "match_all":
        return True
    if query_type == "bool":
        passes_filters = all(
            _matches(subquery, source) for subquery in clause["filter"]
        )
        return passes_filters and not any(
            _matches(subquery, source) for subquery in clause["must_not"]
        )
    ((field, condition),) = clause.items()
    if source.get(field) is None:
        return False
    value = int(source[field])
    if query_type == "term":
        return value == condition
    return (
        condition.get("gt", condition.get("gte", value) - 1)
        < value
        < condition.get("lt", value + 1)
    )
