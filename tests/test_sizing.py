"""Test the size estimates used for broadcast decisions against actual decoded data sizes."""

import io

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwright.operators.joins import lookup_join
from shelfwright.operators.parquet_sizes import SLOT_BYTES, estimate_decoded_bytes
from shelfwright.operators.sizing import exceeds_decoded_size_limit, is_small
from shelfwright.sinks.scratch import Scratch

TEXTS = [None if i % 7 == 0 else "ş" * 500 + str(i % 3) for i in range(3000)]
ARRAYS_BY_TYPE = {
    "plain": pa.array(TEXTS),
    "list": pa.array([TEXTS[i : i + 3] for i in range(0, 3000, 3)]),
    "struct in a list": pa.array([[{"a.b": text}] for text in TEXTS]),
    "bytes": pa.array(TEXTS).cast(pa.binary()),
}
ENCODINGS = {
    "dictionary": {},
    "in full": {"use_dictionary": False},
    "prefixes": {"use_dictionary": False, "column_encoding": "DELTA_BYTE_ARRAY"},
}


class ByteCountingFile(io.BytesIO):
    fetched = 0

    def read(self, size=-1):
        content = super().read(size)
        self.fetched += len(content)
        return content


def write_in_memory_parquet(columns: dict, **options) -> ByteCountingFile:
    file = ByteCountingFile()
    pq.write_table(pa.table(columns), file, write_statistics=False, **options)
    return file


@pytest.mark.parametrize("shape", ARRAYS_BY_TYPE)
@pytest.mark.parametrize("encoding", ENCODINGS)
def test_text_estimate_matches_decoded_size_regardless_of_encoding(shape, encoding):
    file = write_in_memory_parquet(
        {"the.text": ARRAYS_BY_TYPE[shape]}, row_group_size=400, **ENCODINGS[encoding]
    )
    expected = sum(SLOT_BYTES + len((text or "").encode()) for text in TEXTS)
    assert expected <= estimate_decoded_bytes(file, 10**9) <= 1.02 * expected
    assert 10**5 < estimate_decoded_bytes(file, 10**5) < expected


def test_numeric_and_unique_key_sizes_are_estimated_from_footer():
    rng = np.random.default_rng(0)
    columns = {
        "id": rng.integers(0, 1 << 62, 10**5),
        "key": [rng.bytes(16) for _ in range(10**5)],
    }
    file = write_in_memory_parquet(columns, use_dictionary=False)
    assert 32 * 10**5 <= estimate_decoded_bytes(file, 10**9) <= 37 * 10**5
    assert file.fetched < len(file.getvalue()) / 20


def test_estimate_is_zero_for_empty_parquet_and_none_for_other_formats():
    assert (
        estimate_decoded_bytes(
            write_in_memory_parquet({"id": pa.array([], pa.int64())}), 100
        )
        == 0
    )
    assert (
        estimate_decoded_bytes(io.BytesIO(b""), 100)
        is estimate_decoded_bytes(io.BytesIO(b"id,name\n1,one\n"), 100)
        is None
    )


@pytest.mark.parametrize(
    ("value", "broadcast"),
    [
        ("map('k', 'short')", True),
        ("map('k', repeat('x', 20000))", False),
        ("array(named_struct('ids', array_repeat(7, 2000)))", False),
        ("parse_json(to_json(array(repeat('x', 20000))))", False),
    ],
)
def test_intermediate_table_is_broadcast_only_if_decoded_size_is_small(
    spark, capsys, value, broadcast
):
    with Scratch(spark, "sizes") as scratch:
        lookup_df = scratch.save(
            spark.range(10_000, numPartitions=3).withColumn("value", F.expr(value)),
            "table",
        )
        lookup_join(spark.range(10**8), lookup_df, "id", spread_by="id").explain()
        assert (
            is_small(lookup_df)
            and ("Broadcast" in capsys.readouterr().out) == broadcast
        )


def test_text_file_uses_on_disk_size(spark, output):
    spark.range(100).write.json(output)
    assert not exceeds_decoded_size_limit(spark.read.schema("id bigint").json(output))
