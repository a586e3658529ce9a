"""Tests for column expressions, checked against handwritten cases and Python's standard library parsers."""

import json
from datetime import datetime
from urllib.parse import parse_qs, urlsplit

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwright.functions.ids import DIGITS_PATTERN, parse_id
from shelfwright.functions.json_values import parse_strict_json
from shelfwright.functions.naming import AssetLayout, asset_path, model_url, report_name
from shelfwright.functions.payloads import (
    parse_valid_id_list,
    parse_id_list,
    with_document_fields,
    with_model_answer,
)
from shelfwright.functions.text import distinct_words
from shelfwright.functions.times import hour_start, minute_start
from tests.tables import EDGE_CASE_TEXTS, MAX_ID

TEXT_SCHEMA = "text string"


def evaluate_expression(spark, schema, inputs, expression) -> list:
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in inputs], schema
    )
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(spark, schema, cases: dict, expression) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, schema, cases, expression))) == cases
    )


def test_ids_may_be_signed_and_padded_with_spaces_only(spark):
    valid_cases = {" 12 ": 12, "+5": 5, "-7": -7, "007": 7, str(MAX_ID): MAX_ID}
    invalid_inputs = (
        None,
        "",
        " ",
        "12.5",
        "1e3",
        "1_000",
        "١٢",
        "12\n",
        "\t12",
        "+ 5",
        str(MAX_ID + 1),
    )
    assert_expression_results(
        spark,
        TEXT_SCHEMA,
        valid_cases | dict.fromkeys(invalid_inputs),
        parse_id(F.col("text")),
    )


def test_path_ids_accept_digits_only(spark):
    assert_expression_results(
        spark,
        TEXT_SCHEMA,
        {"012": 12, " 12": None, "+12": None},
        parse_id(F.col("text"), DIGITS_PATTERN),
    )


def is_single_json_value(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("abc"), children),
    max_leaves=4,
)
# JSON strings deliberately corrupted by truncation or trailing characters.
corrupted_json = st.builds(
    lambda value, max_length, suffix: json.dumps(value)[:max_length] + suffix,
    json_values,
    st.none() | st.integers(0, 12),
    st.sampled_from(["", "", " ", "\n", "]", "}", ",", ",1", ",1]", " x", '"', "[]"]),
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(corrupted_json, min_size=60, max_size=60))
def test_strict_json_validation_matches_python_parser(spark, texts):
    cases = {text: is_single_json_value(text) for text in texts}
    assert_expression_results(
        spark, TEXT_SCHEMA, cases, parse_strict_json(F.col("text")).isNotNull()
    )


def test_document_parsing_distinguishes_missing_text_from_null(spark):
    null_fields = (None,) * 6
    cases = {
        '{"KitapId": "7", "SoruNo": 0}': ("ok", 7, None, 0, None, "", None),
        '{"SoruMetin": null, "x": {"KitapId": 1}, "kitapid": 2}': ("ok", *null_fields),
        '{"SoruMetin": "\\u0130\\n", "KazanimId": -4}': (
            "ok",
            None,
            None,
            None,
            None,
            "İ\n",
            -4,
        ),
        '{"KitapId": 7, "SoruNo": 1.0}': ("bad_field", *null_fields),
        '{"KitapId": " 7"}': ("bad_field", *null_fields),
        '{"SoruMetin": 5}': ("bad_field", *null_fields),
        '{"KitapId": 7} {}': ("bad_json", *null_fields),
        "[]": ("bad_json", *null_fields),
        None: ("bad_json", *null_fields),
    }
    parsed_df = with_document_fields(
        spark.createDataFrame([(text,) for text in cases], "source_json string")
    )
    assert {text: tuple(fields) for text, *fields in parsed_df.collect()} == cases


def test_invalid_id_fails_list_validation_but_other_elements_still_parse(spark):
    mixed_body = '{"kitap_ids": [1, "12.5", " 12 ", true, null, 2.0, "+5"]}'
    assert_expression_results(
        spark,
        TEXT_SCHEMA,
        {mixed_body: [1, None, 12, None, None, None, 5]},
        parse_id_list(F.col("text")),
    )
    invalid_bodies = (
        mixed_body,
        '{"kitap_ids": []}',
        '{"kitap_ids": "[1]"}',
        '[{"kitap_ids": [1]}]',
    )
    cases = {'{"kitap_ids": [3, "3"], "x": 1}': [3, 3]} | dict.fromkeys(invalid_bodies)
    assert_expression_results(
        spark, TEXT_SCHEMA, cases, parse_valid_id_list(F.col("text"))
    )


def test_model_response_parsing_reports_reason_for_missing_label(spark):
    valid_body = '{"result": {"kazanim_id": "41"}}'
    cases = {
        (200, valid_body): ("labeled", 41),
        (202, valid_body): ("bad_status", 0),
        (None, valid_body): ("no_reply", 0),
        (200, valid_body[:-1]): ("bad_json", 0),
        (200, '{"result": {"kazanim_id": 41.0}}'): ("no_label", 0),
        (200, '{"result": {"kazanim_id": 0}}'): ("no_label", 0),
        (200, "null"): ("no_label", 0),
    }
    parsed_df = with_model_answer(
        spark.createDataFrame(list(cases), "status_code int, body string")
    )
    assert {row[:2]: row[2:] for row in parsed_df.collect()} == cases


def test_asset_paths(spark):
    cases = {
        ("www.h.example", 7, "2"): r"R\h.example\h.example\zip\7-2",
        ("www.a.www.example", 7, "0"): r"R\a.example\httpdocs\zip\7-0",
        ("WWW.h.example", 7, "2"): r"R\WWW.h.example\httpdocs\zip\7-2",
        ("wwwx.example", -7, " "): r"R\wwwx.example\httpdocs\zip\-7- ",
        ("www.", 7, "2"): r"R\\httpdocs\zip\7-2",
        ("a.example", 0, "2"): None,
        ("a.example", 7, ""): None,
        ("", 7, "2"): None,
    }
    layout = AssetLayout(root="R", hub="h.example", assets="zip")
    assert_expression_results(
        spark,
        "domain string, book_id bigint, zip_version string",
        cases,
        asset_path(layout),
    )


def test_model_url_encoding_round_trips_text(spark):
    texts = [text for text in EDGE_CASE_TEXTS if text is not None]
    inputs = [(3, text) for text in texts]
    urls = evaluate_expression(
        spark,
        "subject_id bigint, question_text string",
        inputs,
        model_url("https://m.example"),
    )
    decoded = [parse_qs(urlsplit(url).query, keep_blank_values=True) for url in urls]
    assert decoded == [{"soru_metni": [text], "ders_id": ["3"]} for text in texts]


# Dummy credentials used only in this test.
@pytest.mark.parametrize(
    "address", ["https://ann:secret@m.example/p", "https://m.example/p?key=secret"]
)
def test_model_url_rejects_credentials(address):
    with pytest.raises(ValueError, match="credentials"):
        model_url(address)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    time_col = F.col("time")
    single_book_name, multi_book_name = (
        report_name(F.lit(count), F.lit(7), time_col) for count in (1, 3)
    )
    expected = (
        datetime(2025, 3, 9, 2),
        datetime(2025, 3, 9, 2, 30),
        "kitap_7_20250309_023905",
        "kitaplar_3_adet_20250309_023905",
    )
    expression = F.struct(
        hour_start(time_col),
        minute_start(time_col, 10),
        single_book_name,
        multi_book_name,
    )
    assert_expression_results(
        spark,
        "time timestamp_ntz",
        {datetime(2025, 3, 9, 2, 39, 5, 999_999): expected},
        expression,
    )


def test_words_are_lowercased_with_turkish_casing_rules(spark):
    assert_expression_results(
        spark,
        TEXT_SCHEMA,
        {"IŞIK ışık, İki 2 iki?": ["ışık", "iki"], "": []},
        distinct_words(F.col("text")),
    )
