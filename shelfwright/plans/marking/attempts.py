"""Planning, sending and summarizing marking attempts.

An attempt is one call for one book at one confidence threshold. It succeeds on status 200 with a JSON body.
Any other result, including a timeout or transport error, fails the attempt but not the job.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.ids import parse_id
from shelfwright.functions.payloads import with_failure_reason
from shelfwright.operators.remote import CALL_KEY, CallPolicy, call_once
from shelfwright.services.pool import Service
from shelfwright.sources.logs import get_endpoint_requests

# Schema of a failure log record.
FAILURE_SCHEMA = (
    "bookId bigint, confidence double, status_code int, error_message string"
)


@dataclass(frozen=True)
class MarkingSettings:
    """Marking request settings: confidence thresholds, URL template and spreadsheet output folder."""

    confidences: Sequence[float] = (0.97,)
    url_template: str = "https://marking.example/books/{book_id}/mark"
    sheet_folder: str = "out/marking"

    def __post_init__(self) -> None:
        if not self.confidences or not all(
            0 <= confidence <= 1 for confidence in self.confidences
        ):
            raise ValueError("give at least one confidence, each from 0 to 1")


@dataclass(frozen=True)
class MarkingClient:
    """Marking service client. `service(url, payload, call_key, retry_no)` returns a status code and body.

    Marking a book takes far longer than labeling a question, hence the long timeout and frequent checkpoints.
    """

    service: Service
    settings: MarkingSettings = MarkingSettings()
    policy: CallPolicy = CallPolicy(timeout=300.0, save_every=10.0)

    def mark(self, books: DataFrame, origin: Column, checkpoint_dir: str) -> DataFrame:
        """Send one attempt per row of `books` and confidence threshold."""
        attempts = plan_attempts(books, self.settings)
        return self.send(
            attempts, F.concat_ws("/", origin, "attempt_no"), checkpoint_dir
        )

    def send(
        self,
        attempts: DataFrame,
        origin: Column,
        checkpoint_dir: str,
        retry_no: int = 0,
    ) -> DataFrame:
        """Send attempts with no response in `checkpoint_dir`; add `status_code`, `body` and `succeeded`.

        `origin` identifies what triggered the attempt. Together with the book ID and confidence, it
        forms the key under which the response is checkpointed.
        """
        calls = with_url_and_payload(attempts, self.settings).withColumns(
            {
                CALL_KEY: F.concat_ws("/", origin, "book_id", "confidence"),
                "retry_no": F.lit(retry_no),
            }
        )
        argument_columns = ("url", "payload", CALL_KEY, "retry_no")
        responses = call_once(
            calls, self.service, argument_columns, checkpoint_dir, self.policy
        )
        return with_success(responses.drop(CALL_KEY))


def parse_marking_requests(api_requests: DataFrame) -> DataFrame:
    """Return deduplicated marking requests, with a null `book_id` if `book_param` is not a valid ID."""
    requests = get_endpoint_requests(
        api_requests, ["mark"], "received_at", "book_param"
    )
    return requests.withColumn("book_id", parse_id(F.col("book_param")))


def accepted(requests: DataFrame) -> DataFrame:
    """Return the marking requests with a non-null `book_id`. IDs are not validated against the catalog."""
    return requests.where(F.col("book_id").isNotNull()).drop("book_param")


def request_origin() -> Column:
    """Return the origin for attempts triggered by a request: `request-<request_id>`."""
    return F.concat_ws("-", F.lit("request"), "request_id")


def plan_attempts(books: DataFrame, settings: MarkingSettings) -> DataFrame:
    """Explode each row into one attempt per `confidence`, with a 1-based `attempt_no`."""
    attempts = (
        F.struct(
            F.lit(attempt_no).alias("attempt_no"),
            F.lit(float(confidence)).alias("confidence"),
        )
        for attempt_no, confidence in enumerate(settings.confidences, 1)
    )
    return books.select("*", F.inline(F.array(*attempts)))


def with_url_and_payload(attempts: DataFrame, settings: MarkingSettings) -> DataFrame:
    """Add the `url` and JSON `payload` of each attempt."""
    url = F.replace(
        F.lit(settings.url_template),
        F.lit("{book_id}"),
        F.col("book_id").cast("string"),
    )
    # Field names must match the service's API.
    payload = F.struct(
        F.col("book_id").alias("bookId"),
        F.lit(False).alias("marking"),
        F.col("confidence").alias("Confidence"),
        F.lit(settings.sheet_folder).alias("ExcelFolderPath"),
    )
    return attempts.withColumns({"url": url, "payload": F.to_json(payload)})


def with_success(responses: DataFrame) -> DataFrame:
    """Add a `succeeded` flag to each response."""
    return (
        with_failure_reason(responses)
        .withColumn("succeeded", F.isnull("reason"))
        .drop("reason")
    )


def build_failure_records(responses: DataFrame) -> DataFrame:
    """Return the failed attempts in the failure log schema."""
    return responses.where(~F.col("succeeded")).select(
        F.col("book_id").alias("bookId"),
        "confidence",
        "status_code",
        F.col("body").alias("error_message"),
    )


def attempt_count_aggs() -> list[Column]:
    """Return aggregate expressions that count total, successful and failed attempts."""
    return [
        F.count("succeeded").alias("total_attempts"),
        F.count_if("succeeded").alias("successful_attempts"),
        F.count_if(~F.col("succeeded")).alias("failed_attempts"),
    ]


def summarize_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each request's status, its attempt counts, and the response to its last attempt."""
    rejected_requests = requests.where(F.col("book_id").isNull()).select("request_id")
    status = (
        F.when(F.col("book_id").isNull(), "bad_request")
        .when(F.bool_or("succeeded"), "ok")
        .otherwise("failed")
    )
    return (
        responses.unionByName(rejected_requests, allowMissingColumns=True)
        .groupBy("request_id", "book_id")
        .agg(
            status.alias("status"),
            *attempt_count_aggs(),
            F.max_by("status_code", "attempt_no").alias("status_code"),
            F.max_by("body", "attempt_no").alias("reply"),
        )
    )


def summarize_books(responses: DataFrame) -> DataFrame:
    """Return each book's attempt counts, and its successful and failed results in attempt order."""

    def collect_results(condition: Column, *fields: Column | str) -> Column:
        numbered_result = F.struct(
            "attempt_no", F.struct("confidence", *fields).alias("result")
        )
        sorted_results = F.sort_array(
            F.collect_list(F.when(condition, numbered_result))
        )
        return F.when(F.bool_or(condition), sorted_results["result"])

    succeeded = F.col("succeeded")
    body = F.col("body")
    return responses.groupBy("book_id").agg(
        *attempt_count_aggs(),
        F.bool_or(succeeded).alias("succeeded"),
        collect_results(succeeded, body.alias("response")).alias("successful_results"),
        collect_results(~succeeded, "status_code", body.alias("error_message")).alias(
            "failed_results"
        ),
    )
