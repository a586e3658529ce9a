"""Estimate the in-memory size of a Parquet file without fully decoding it.

The footer gives the value count of every column and the size of plain-encoded strings. Only
dictionary-encoded or prefix-encoded strings have to be read, and dictionary entries are not copied.
"""

from collections.abc import Iterator
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# Spark reserves a slot of this size for each field of a row. Strings take their own bytes in addition.
SLOT_BYTES = 8

_DICTIONARY_ENCODINGS = {"PLAIN_DICTIONARY", "RLE_DICTIONARY"}
_PREFIX_ENCODING = "DELTA_BYTE_ARRAY"


def estimate_decoded_bytes(file: BinaryIO, limit: int) -> int | None:
    """Estimate a file's decoded size, stopping once it exceeds `limit`. Return None if it is not Parquet."""
    try:
        footer = pq.read_metadata(file)
    except pa.ArrowInvalid:
        return None
    total = 0
    for total in accumulate(_sizes(file, footer)):
        if total > limit:
            break
    return total


def _sizes(file: BinaryIO, footer: pq.FileMetaData) -> Iterator[int]:
    """Yield byte counts that sum to the decoded size. Footer sizes come first and bound all later reads."""
    encoded_chunks = []
    for row_group in range(footer.num_row_groups):
        for col_index, chunk in enumerate(
            map(footer.row_group(row_group).column, range(footer.num_columns))
        ):
            yield chunk.num_values * (
                SLOT_BYTES + max(0, footer.schema.column(col_index).length)
            )
            if chunk.physical_type == "BYTE_ARRAY":
                yield chunk.total_uncompressed_size
                if {_PREFIX_ENCODING, *_DICTIONARY_ENCODINGS} & set(chunk.encodings):
                    encoded_chunks.append((row_group, chunk))
    for row_group, chunk in encoded_chunks:
        yield -chunk.total_uncompressed_size
        col_paths = [chunk.path_in_schema]
        is_prefix_encoded = _PREFIX_ENCODING in chunk.encodings
        dictionary_cols, batch_size = (
            (None, 64) if is_prefix_encoded else (col_paths, 1 << 20)
        )
        reader = pq.ParquetFile(
            file, metadata=footer, read_dictionary=dictionary_cols, pre_buffer=False
        )
        for batch in reader.iter_batches(
            batch_size, [row_group], col_paths, use_threads=False
        ):
            yield sum(map(_text_bytes, batch.columns))


def _text_bytes(values: pa.Array) -> int:
    if pa.types.is_dictionary(values.type):
        return pc.sum(
            pc.binary_length(values.dictionary).take(values.indices), min_count=0
        ).as_py()
    if pa.types.is_struct(values.type):
        return sum(map(_text_bytes, values.flatten()))
    return (
        _text_bytes(values.values) if pa.types.is_nested(values.type) else values.nbytes
    )
