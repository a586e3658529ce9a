"""Builders for test input tables. All data, including the malformed JSON, is synthetic."""

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwright.functions.payloads import DOCUMENT_KEYS
from shelfwright.schemas import (
    CATALOG_KEYS,
    NEXT_CATALOG_ROWS_TABLE,
    NEXT_SNAPSHOT_SUFFIX,
    TABLES,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
MAX_ID = 2**63 - 1

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " padded ",
    "İıŞş😀",
    "é",
    "é",
    'say "hi", ok',
    "back\\slash\\",
    "\\N",
    "null",
    "two\nlines",
    "cr\r\nlf\r",
    "a&b #ç+~*%20",
    "Soru",
    "soru",
    "x" * 20_000,
)


def write_tables(folder: Path, **rows: Sequence[tuple | dict]) -> str:
    """Write every table as Parquet, empty unless rows are provided. Dict rows may omit null columns."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        write_rows(folder / f"{table}.parquet", table, rows.pop(table, []))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def write_rows(file: Path, table: str, rows: Sequence[tuple | dict]) -> None:
    """Write one Parquet file with a table's declared schema."""
    columns = TABLES[table]
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), file)


def make_eligible_catalog(*book_ids: int) -> dict[str, list[tuple]]:
    """Build a catalog in which the given books are eligible and have an asset path."""
    return {
        "publishers": [(1, "Ada", "Ada A.Ş.", "www.ada.example", True)],
        "subjects": [(1, "Fizik", 4)],
        "books": [
            (book_id, f"Kitap {book_id}", 1, 1, book_id + 500, "A", False)
            for book_id in book_ids
        ],
        "ebook_settings": [(book_id, "2", True, "v1") for book_id in book_ids],
        "book_details": [(book_id, False, None) for book_id in book_ids],
        "tests": [(book_id * 10, book_id, False, 5) for book_id in book_ids],
    }


def at(minutes: float) -> datetime:
    """Return a timestamp offset from a base time shortly before DST starts in New York."""
    return datetime(2025, 3, 9, 1, 0) + timedelta(minutes=minutes)


def make_request_row(request_id: int, endpoint: str, **fields) -> dict:
    """Build a request log row."""
    return {
        "request_id": request_id,
        "received_at": at(request_id),
        "endpoint": endpoint,
        **fields,
    }


def make_hit_row(hit_id: int, doc_id: str, minute: float, **fields) -> tuple:
    """Build a hit log row whose JSON document contains the given fields."""
    document = {DOCUMENT_KEYS[name]: value for name, value in fields.items()}
    return hit_id, doc_id, at(minute), json.dumps(document)


class EdgeCaseTables:
    """Random tables sampled from a few edge-case values, so nulls, zeros, ties and duplicates co-occur."""

    BOOKS = (0, 1, 2, 3, -3, -10, 5_000_000_000, MAX_ID, *range(4, 70))
    INDEXED_BOOKS = (None, 0, 1, 1, 1, 1, 2, 3, -3, MAX_ID, 60, 61, 62, 999)
    SUBJECTS = (None, 0, 1, 1, 1, 2, 3, -40, 77)
    LABELS = (None, 0, 11, 11, 12, 13, -5)
    BROKEN_JSON = (
        None,
        "",
        " ",
        "{",
        "<html>",
        "{} x",
        "{}{}",
        "[1]]",
        "1,2",
        "NaN",
        "{'a': 1}",
        '{"a": 1,}',
    )
    OTHER_JSON = ("null", "[]", "{}", "true", '"tamam"', "7", " {}\n")
    ODD_VALUES = (
        "null",
        "1.0",
        "1e2",
        "2.5",
        "true",
        '""',
        '"abc"',
        '"1_0"',
        '"١٢"',
        '"1\\n"',
        '"\\t1"',
        "[1]",
        '{"id": 1}',
        str(MAX_ID + 1),
        f'"{MAX_ID + 1}"',
        '" 2 "',
        '"+2"',
        '"-3"',
        "-0",
    )
    ODD_PARAMETERS = (
        None,
        "",
        " ",
        "abc",
        "1.0",
        "1\n",
        "\t1",
        "+ 1",
        "١",
        str(MAX_ID + 1),
        " 2 ",
        "+3",
        "007",
        str(-MAX_ID - 1),
        "0" * 30 + "1",
    )

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def rows(self) -> dict[str, list[tuple]]:
        """Generate rows for every table, keyed by table name."""
        base_tables = self._catalog() | self._index() | self._logs()
        return base_tables | self._later_catalog(base_tables)

    def _later_catalog(self, base_tables: dict[str, list[tuple]]) -> dict[str, list]:
        """Generate the next catalog snapshot with a few deletes and updates. Updates preserve the first column."""
        resampled = self._catalog() | self._index()
        next_snapshot = {NEXT_CATALOG_ROWS_TABLE: [{"table_name": "Subjects"}]}
        for table in CATALOG_KEYS:
            next_rows = [
                old[:1] + self._mostly(old, new)[1:]
                for old, new in zip(base_tables[table], resampled[table][:-1])
            ]
            if table + NEXT_SNAPSHOT_SUFFIX in TABLES:
                next_snapshot[table + NEXT_SNAPSHOT_SUFFIX] = next_rows[1:]
            else:
                next_snapshot[NEXT_CATALOG_ROWS_TABLE] += [
                    {"table_name": table, **dict(zip(TABLES[table], row))}
                    for row in next_rows
                ]
        return next_snapshot

    def _pick(self, *values):
        return self._random.choice(values)

    def _mostly(self, default, *alternatives):
        return default if self._random.random() < 0.85 else self._pick(*alternatives)

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self._random.choices(rows, k=len(rows) // 5)
        self._random.shuffle(rows)
        return rows

    def _book(self) -> int | None:
        return self._mostly(self._pick(*self.BOOKS), None, 999, 1)

    def _time(self) -> datetime:
        minutes = self._random.randrange(-30, 50) * 5
        return at(minutes) + timedelta(microseconds=self._pick(0, 0, 0, 1, 999_999))

    def _question(self) -> tuple:
        question_numbers = (None, 0, 1, 1, 2, 3, 5, -1, 70_000)
        return (
            self._pick(*self.INDEXED_BOOKS),
            self._pick(None, 0, 1, 1, 2, 3, 999),
            self._pick(*question_numbers),
        )

    def _catalog(self) -> dict[str, list[tuple]]:
        pick, mostly = self._pick, self._mostly
        domains = (
            "www.hub.example",
            "hub.example",
            "WWW.hub.example",
            "www.a.www.example",
            "wwwx.example",
            "wwwww.w.example",
            "www.",
            " ",
            "",
            None,
        )
        publisher_ids = (*range(1, 11), 0, 117, -1)
        versions = (
            "9",
            "9",
            "9",
            "10",
            "10",
            "010",
            "0",
            "2b",
            " ",
            "",
            None,
            "😀",
            "￮",
        )
        flags = (True, False, None)
        fixed_tests = [
            (0, 1, False, 4),
            (1, 1, False, 70_001),
            (2, 2, True, 3),
            (3, 0, False, 2),
        ]
        replacements = [
            (60, 61),
            (61, 62),
            (62, 63),
            (63, 20),
            (63, 4),
            (3, 21),
            (64, 64),
            (65, 66),
            (66, 65),
        ]
        return {
            "publishers": [
                (
                    id_,
                    pick(*EDGE_CASE_TEXTS),
                    pick(*EDGE_CASE_TEXTS),
                    domains[i % 10],
                    mostly(True, False, None),
                )
                for i, id_ in enumerate(publisher_ids)
            ],
            "subjects": [
                (0, "Sıfır", 1),
                (1, "Fizik", 1),
                (2, None, None),
                (3, "", 2),
                (-40, "Eksi", 0),
            ],
            "books": [
                (
                    book_id,
                    pick(*EDGE_CASE_TEXTS),
                    pick(*self.SUBJECTS),
                    mostly(pick(*publisher_ids), None, 55),
                )
                + (pick(None, 0, 9), pick(*EDGE_CASE_TEXTS), mostly(False, True, None))
                for book_id in self.BOOKS
            ],
            "ebook_settings": self._with_copies(
                [
                    (
                        self._book(),
                        pick(*versions),
                        pick(*flags),
                        mostly("v1", "", None),
                    )
                    for _ in range(170)
                ]
            ),
            "book_details": self._with_copies(
                [
                    (self._book(), pick(*flags), mostly(None, "", "a.exe"))
                    for _ in range(200)
                ]
            ),
            "tests": fixed_tests
            + [
                (id_, self._book(), mostly(False, *flags), mostly(6, 0, -1, None))
                for id_ in range(4, 300)
            ],
            "retired_books": self._with_copies(
                [
                    *replacements,
                    (67, 65),
                    (68, None),
                    (69, 68),
                    (999, 22),
                    (998, 997),
                    (-3, 23),
                    (-3, None),
                ]
            ),
        }

    def _index(self) -> dict[str, list[tuple]]:
        pick = self._pick
        questions = [
            (f"{pick('d', 'D', 'ş')}{i}", *self._question())
            + (pick(*self.SUBJECTS), pick(*EDGE_CASE_TEXTS), pick(*self.LABELS, None))
            for i in range(500)
        ]
        reviews = [
            (*self._question(), pick(*self.LABELS), self._mostly(self._time(), None))
            for _ in range(350)
        ]
        hits = [
            (hit_id, self._document_id(), self._time(), self._document())
            for hit_id in range(400)
        ]
        book_change_hit = make_hit_row(400, "only", 0, book_id=31)
        return {
            "questions": [*questions, ("only", 30, 1, 1, 1, "Soru", 11)],
            "label_history": self._with_copies(reviews),
            "index_hits": self._with_copies([*hits, book_change_hit]),
        }

    def _document_id(self) -> str:
        return f"{self._pick('d', 'D', 'ş')}{self._random.randrange(70)}"

    def _id_value(self, value: int | None) -> str:
        serialized = (
            "null"
            if value is None
            else self._pick(str(value), str(value), f'"{abs(value)}"')
        )
        return (
            serialized if self._random.random() < 0.95 else self._pick(*self.ODD_VALUES)
        )

    def _body(self, fields: dict[str, str]) -> str | None:
        text = (
            "{" + ", ".join(f'"{key}": {value}' for key, value in fields.items()) + "}"
        )
        return self._mostly(
            text,
            text[:-1],
            f"{text} x",
            f"[{text}]",
            *self.BROKEN_JSON,
            *self.OTHER_JSON,
        )

    def _document(self) -> str | None:
        book_id, test_id, question_no = self._question()
        numeric_fields = {
            "KitapId": self._pick(book_id, self._book()),
            "TestId": test_id,
            "SoruNo": question_no,
            "DersId": self._pick(*self.SUBJECTS),
            "KazanimId": self._pick(*self.LABELS),
        }
        fields = {key: self._id_value(value) for key, value in numeric_fields.items()}
        fields["SoruMetin"] = self._mostly(
            json.dumps(self._pick(*EDGE_CASE_TEXTS)), "5", "null", '["a"]'
        )
        fields |= {"kitapid": "4", "extra": '{"KazanimId": 9}'}
        return self._body(
            {key: value for key, value in fields.items() if self._mostly(True, False)}
        )

    def _request(self, request_id: int) -> tuple:
        endpoint = self._pick(
            "export", "validate", "info", "debug", "mark", "mark", "backfill", "Mark"
        )
        book_ids = (*self.BOOKS, *range(900, 910))
        ids = [
            self._id_value(self._pick(*book_ids))
            for _ in range(self._pick(0, 1, 1, 2, 3, 12))
        ]
        body = self._body(
            {self._mostly("kitap_ids", "kitap_ids", "Kitap_Ids"): f"[{', '.join(ids)}]"}
        )
        book_param = self._pick(
            str(self._pick(*book_ids)),
            str(self._pick(0, 1, 2)),
            self._pick(*self.ODD_PARAMETERS),
        )
        subject_param = self._pick(
            None, "0", "1", "-40", self._pick(*self.ODD_PARAMETERS)
        )
        return (
            request_id,
            self._time(),
            endpoint,
            body,
            self._mostly(book_param, None),
            subject_param,
        )

    def _call(self, call_id: int, requests: list[tuple]) -> tuple:
        request_id, received_at, *_ = self._pick(*requests[:150])
        delay = self._pick(-1, 0, 1, 599_999_999, 600_000_000, 600_000_001, 10**10)
        label_json = f'{{"kazanim_id": {self._id_value(self._pick(*self.LABELS))}}}'
        return (
            call_id,
            received_at + timedelta(microseconds=delay),
            self._pick("model", "model", "marking"),
            self._mostly(self._document_id(), None),
            self._mostly(request_id, None),
            self._pick(None, 0, 1, 2, 3, 4, -3, 20, MAX_ID),
            self._pick(None, 0.9, 0.97, 0.97),
            self._pick(200, 200, 200, 200, 200, 201, 503, None),
            self._body(
                {
                    "result": self._mostly(
                        label_json,
                        "null",
                        "{}",
                        f"[{label_json}]",
                        json.dumps(label_json),
                    )
                }
            ),
            self._mostly(self._random.randrange(20_000), None),
        )

    def _logs(self) -> dict[str, list[tuple]]:
        requests = [self._request(request_id) for request_id in range(500)]
        calls = [self._call(call_id, requests) for call_id in range(1500)]
        return {
            "api_requests": self._with_copies(requests),
            "service_replies": self._with_copies(calls),
        }
