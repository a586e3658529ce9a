"""DuckDB SQL fragments for parsing and deduplication, shared by the SQL versions of the queries."""

from shelfwright.schemas import CATALOG_KEYS, TABLES

DIGITS_PATTERN = "[0-9]+"
PADDED_INTEGER_PATTERN = " *[+-]?[0-9]+ *"


def parse_id_sql(text: str, pattern: str = PADDED_INTEGER_PATTERN) -> str:
    """Build SQL that parses text as a BIGINT, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS BIGINT) END"


def parse_strict_json_sql(text: str) -> str:
    """Build SQL that yields strict JSON or null. DuckDB otherwise allows trailing commas, NaN and Infinity."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CAST(CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text} END AS JSON)"


def json_id_sql(value: str, pattern: str = DIGITS_PATTERN) -> str:
    """Build SQL that converts a JSON integer or integer string to a BIGINT, yielding null otherwise."""
    text = f"json_extract_string({value}, '$')"
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT)
                    WHEN json_type({value}) = 'VARCHAR' THEN {parse_id_sql(text, pattern)} END"""


def deduplicate_sql(table: str) -> str:
    """Build SQL that deduplicates a catalog table by key, preferring fewest nulls, then highest values."""
    non_null_count = " + ".join(
        f"CAST({name} IS NOT NULL AS INT)" for name in TABLES[table]
    )
    order = ", ".join(
        f"{expr} DESC NULLS LAST" for expr in (non_null_count, *TABLES[table])
    )
    return f"FROM {table} QUALIFY row_number() OVER (PARTITION BY {CATALOG_KEYS[table]} ORDER BY {order}) = 1"
