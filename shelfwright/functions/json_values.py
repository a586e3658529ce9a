"""Strict JSON parsing using Spark's variant type.

`from_json` coerces types and treats a missing key as an explicit null. Results here depend on both
distinctions, which a variant preserves.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions.ids import DIGITS_PATTERN, parse_id


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive expression, evaluating it once however often it is referenced."""
    return F.transform(F.array(expr), lambda value: func(value))[0]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    With a plain projection, predicate pushdown would copy the whole expression into each downstream
    filter on a field. Those filters cannot be pushed through a generator.
    """
    return F.inline(F.array(struct))


def parse_strict_json(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one complete JSON value.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the text in an
    array, followed by a sentinel element, makes trailing content detectable. Objects with duplicate
    keys are rejected.
    """
    return evaluate_once(
        parse_json_with_sentinel(text), lambda items: unwrap_sentinel_json(items, text)
    )


def parse_json_with_sentinel(text: Column) -> Column:
    """Parse `[<text>, <sentinel>]` as a variant. This is the expensive step of `parse_strict_json`."""
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), _marker(text), F.lit("]"))
    )


def unwrap_sentinel_json(
    items: Column, text: Column, target_type: str = "variant"
) -> Column:
    """Unwrap a `parse_json_with_sentinel` result if its sentinel matches. References `items` twice."""
    sentinel_matches = F.try_variant_get(items, "$[1]", "string") == _marker(text)
    return F.when(sentinel_matches, F.try_variant_get(items, "$[0]", target_type))


def _marker(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def json_string(value: Column) -> Column:
    """Extract a JSON string, returning null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_id(value: Column, pattern: str = DIGITS_PATTERN) -> Column:
    """Convert a JSON integer or integer string to a bigint, returning null for any other value."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint")
    ).otherwise(parse_id(json_string(value), pattern))


def has_value(value: Column) -> Column:
    """Check whether a JSON field is present and not an explicit null."""
    return value.isNotNull() & ~F.is_variant_null(value)
