"""Parsers for JSON payloads: index documents, ID lists and remote service responses."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.ids import PADDED_INTEGER_PATTERN
from shelfwright.functions.json_values import (
    evaluate_once,
    has_value,
    json_id,
    json_string,
    parse_strict_json,
    parse_json_with_sentinel,
    unwrap_sentinel_json,
    expand_struct,
)

# Maps each column name to its JSON key in a stored index document.
DOCUMENT_KEYS = {
    "book_id": "KitapId",
    "test_id": "TestId",
    "question_no": "SoruNo",
    "subject_id": "DersId",
    "question_text": "SoruMetin",
    "label_id": "KazanimId",
}
# JSON key for the book IDs in a request body, and JSON path to the label in a model response.
ID_LIST_KEY = "kitap_ids"
MODEL_LABEL_PATH = "$.result.kazanim_id"


def with_document_fields(hits: DataFrame) -> DataFrame:
    """Parse the raw index document in `source_json`, adding a `status` and six typed columns.

    The status is `bad_json` unless the text is a single JSON object, `bad_field` if a value has the
    wrong type, and otherwise `ok`. Fields are populated only for `ok` documents. Missing question text
    defaults to an empty string, which is valid model input, while an explicit null stays null.

    Each step is a projection whose result the next one references several times. Spark does not
    collapse such projections, so the JSON is parsed once, and they all run in one codegen stage.
    """
    fields_ddl = ", ".join(f"{key}: variant" for key in DOCUMENT_KEYS.values())
    text, raw, typed, status = map(F.col, ("source_json", "_raw", "_typed", "_status"))
    fields = (F.when(status == "ok", typed[name]).alias(name) for name in DOCUMENT_KEYS)
    return (
        hits.withColumn("_items", parse_json_with_sentinel(text))
        .withColumn(
            "_raw", unwrap_sentinel_json(F.col("_items"), text, f"struct<{fields_ddl}>")
        )
        .withColumn("_typed", _parse_typed_fields(raw))
        .withColumn("_status", _get_parse_status(raw, typed))
        .select(*hits.columns, expand_struct(F.struct(status.alias("status"), *fields)))
    )


def _parse_typed_fields(raw: Column) -> Column:
    text = raw[DOCUMENT_KEYS["question_text"]]
    fields = {name: json_id(raw[key]) for name, key in DOCUMENT_KEYS.items()}
    fields["question_text"] = F.when(text.isNull(), "").otherwise(json_string(text))
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _get_parse_status(raw: Column, typed: Column) -> Column:
    type_errors = (
        has_value(raw[key]) & typed[name].isNull()
        for name, key in DOCUMENT_KEYS.items()
    )
    return (
        F.when(raw.isNull(), "bad_json")
        .when(reduce(or_, type_errors), "bad_field")
        .otherwise("ok")
    )


def parse_id_list(body: Column) -> Column:
    """Parse the book IDs in a request body, preserving order and mapping invalid elements to null.

    Returns null unless the body is a JSON object with an array under `ID_LIST_KEY`.
    """
    elements = F.try_variant_get(
        parse_strict_json(body), f"$.{ID_LIST_KEY}", "array<variant>"
    )
    return F.transform(
        elements, lambda element: json_id(element, PADDED_INTEGER_PATTERN)
    )


def parse_valid_id_list(body: Column) -> Column:
    """Parse the ID list, returning null if the body is malformed, the list is empty or any ID is invalid."""
    return evaluate_once(
        parse_id_list(body),
        lambda ids: F.when(
            (F.size(ids) > 0) & F.forall(ids, lambda id_: id_.isNotNull()), ids
        ),
    )


def with_failure_reason(replies: DataFrame) -> DataFrame:
    """Add a failure `reason` column, which is null for calls with `status_code` 200 and a valid JSON `body`.

    As in `with_document_fields`, the body is parsed once, within whole-stage codegen.
    """
    return _with_parsed_body(replies).select(
        *replies.columns, expand_struct(F.struct(_get_failure_reason().alias("reason")))
    )


def with_model_answer(replies: DataFrame) -> DataFrame:
    """Add `outcome` and `label_id` to each model response. The label is 0 unless the outcome is `labeled`."""
    label = F.col("_label")
    outcome = _get_failure_reason().when(label != 0, "labeled").otherwise("no_label")
    return (
        _with_parsed_body(replies)
        .withColumn("_member", F.try_variant_get("_body", MODEL_LABEL_PATH, "variant"))
        .withColumn(
            "_label",
            F.zeroifnull(
                F.when(F.col("status_code") == 200, json_id(F.col("_member")))
            ),
        )
        .select(
            *replies.columns,
            expand_struct(F.struct(outcome.alias("outcome"), label.alias("label_id"))),
        )
    )


def _with_parsed_body(replies: DataFrame) -> DataFrame:
    """Parse the body of HTTP 200 responses only, since error bodies do not affect the result."""
    body = F.col("body")
    parsed = replies.withColumn(
        "_items", F.when(F.col("status_code") == 200, parse_json_with_sentinel(body))
    )
    return parsed.withColumn("_body", unwrap_sentinel_json(F.col("_items"), body))


def _get_failure_reason() -> Column:
    return (
        F.when(F.isnull("status_code"), "no_reply")
        .when(F.col("status_code") != 200, "bad_status")
        .when(F.isnull("_body"), "bad_json")
    )
