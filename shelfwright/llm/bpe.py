"""Byte-level BPE encoding and decoding. Text shared between documents is encoded only once.

1. Split every text into chunks with a rolling hash, and count the chunks across the corpus.
2. Encode each chunk that occurs more than once, and join its tokens to the texts that contain it.
3. Encode each text's remaining chunks locally, and retokenize around all chunk boundaries.

The result is identical to encoding the whole text, regardless of the chunk boundaries.
"""

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import (
    split_bytes,
    flatten_to_bytes,
    iter_text_slices,
    iter_weighted_slices,
)
from shelfwright.llm.chunks import find_chunk_boundaries, retokenize_chunk_boundaries
from shelfwright.llm.frames import (
    column,
    digest,
    repartition_if_small,
    row_key,
    sanitize_utf8,
)
from shelfwright.llm.vocabulary import (
    ENCODE_BATCH_BYTES,
    TokenizerFile,
    Tokens,
    Vocabulary,
)
from shelfwright.llm.workers import prepare_workers
from shelfwright.operators.joins import lookup_join
from shelfwright.sinks.scratch import Scratch, materialize

_OUTPUT_FIELDS = {"token_ids": "array<int>", "reused_bytes": "bigint"}


def encode_texts(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = 512,
    round_trip: bool = False,
) -> DataFrame:
    """Replace each text with its `token_ids`, and add `reused_bytes`, the number of bytes in shared chunks.

    No special tokens, truncation or padding are applied. `chunk_bytes` is the mean chunk size: smaller
    chunks match shorter shared passages but leave more boundaries to retokenize. It never affects the tokens.
    With `round_trip`, the same task also adds `decoded`, which matches the output of `decode_ids`.

    A null or empty text has no tokens, and invalid UTF-8 is replaced with U+FFFD. Every row is encoded,
    including duplicates, and IDs may be null or duplicated. Other columns are preserved unless an output
    column overwrites them, and empty input returns no rows.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    prepare_workers()
    text = sanitize_utf8(text_col)
    key = row_key(id_col, text_col).alias("key")
    keyed = docs.select(key, text.alias("text"))
    chunks = keyed.select(
        F.explode(_split_into_chunks("text", chunk_bytes)).alias("chunk")
    )
    chunk_digests = keyed.select(
        "key",
        F.posexplode(_split_into_chunks("text", chunk_bytes, _digest_chunks)).alias(
            "chunk_no", "name"
        ),
    )
    with Scratch(docs.sparkSession, "chunks") as scratch:
        shared_chunks = chunks.groupBy("chunk").count().where("count > 1")
        encoded = shared_chunks.select(
            digest(F.col("chunk")), _encode_chunk("chunk", tokenizer)
        ).toDF("name", "ids")
        matched_chunks = lookup_join(
            chunk_digests,
            scratch.save(encoded, "shared"),
            "name",
            "inner",
            spread_by="key",
        )
        cached_chunks = matched_chunks.groupBy("key").agg(
            F.collect_set(F.struct("chunk_no", "ids")).alias("known")
        )
        cached_chunks = materialize(cached_chunks, "known-chunks")
    passthrough = F.struct(*(column(name) for name in docs.columns if name != text_col))
    compressed = docs.select(
        passthrough.alias("row"),
        key,
        column(id_col).alias("id"),
        _compress_text(text).alias("packed"),
    )
    fields = _OUTPUT_FIELDS | ({"decoded": "string"} if round_trip else {})
    tokens = _encode_compressed_text(tokenizer, chunk_bytes, fields).alias("tokens")
    row = F.col("row")
    for field in fields:
        row = row.withField(field, F.col("tokens")[field])
    tokenized = repartition_if_small(
        lookup_join(compressed, cached_chunks, "key", spread_by="id"), F.col("key")
    ).select("row", tokens)
    return tokenized.select(row.alias("row")).select("row.*")


def decode_ids(
    df: DataFrame,
    tokenizer: TokenizerFile,
    *,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Add the text decoded from each row's token IDs, including special tokens. No shuffle is required.

    Null and empty lists decode to an empty string, null and unknown IDs are skipped, and invalid UTF-8
    is replaced with U+FFFD. Lists may have any length, and all rows and other columns are preserved.
    """
    prepare_workers()

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(tokenizer.load(), id_lists)

    return df.withColumn(text_col, decode_udf(column(ids_col)))


def encode_with_cached_chunks(
    vocabulary: Vocabulary, texts: pa.Array, cached_chunks: pa.Array, chunk_bytes: int
) -> pa.StructArray:
    """Encode texts, reusing each text's list of already encoded chunks (`chunk_no`, `ids`)."""
    data, offsets = flatten_to_bytes(texts)
    starts = find_chunk_boundaries(data, offsets, chunk_bytes)
    text_indices = np.repeat(
        np.arange(len(texts)),
        pc.list_value_length(cached_chunks).fill_null(0).to_numpy(),
    )
    cached_indices = (
        np.searchsorted(starts, offsets)[text_indices]
        + cached_chunks.flatten().field("chunk_no").to_numpy()
    )
    uncached_indices = np.setdiff1d(np.arange(len(starts) - 1), cached_indices)
    encoded = vocabulary.encode(split_bytes(data, starts).take(uncached_indices))
    chunks = encoded.followed_by(
        Tokens.from_arrow(cached_chunks.flatten().field("ids"))
    )
    tokens = retokenize_chunk_boundaries(
        vocabulary,
        data,
        offsets,
        chunks.take(np.argsort(np.append(uncached_indices, cached_indices))),
    )
    reused_bytes = np.bincount(
        text_indices, np.diff(starts)[cached_indices], len(texts)
    ).astype(np.int64)
    return pa.StructArray.from_arrays(
        [tokens.to_arrow(), reused_bytes], list(_OUTPUT_FIELDS)
    )


def _decode_batch(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids, offsets = Tokens.from_arrow(id_lists)
    valid_indices = np.flatnonzero((ids >= 0) & (ids < len(vocabulary)))
    decoded_bytes = vocabulary.spell(
        Tokens(ids[valid_indices], np.searchsorted(valid_indices, offsets))
    )
    return pa.array(
        [text.decode(errors="replace") for text in decoded_bytes.to_pylist()],
        pa.string(),
    )


def _split_into_chunks(
    text_col: str,
    chunk_bytes: int,
    transform: Callable[[pa.Array], pa.Array] = pa.array,
) -> Column:
    """Split each text into an array of chunks, optionally applying `transform` to them."""

    def split_batch(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(texts)
        starts = find_chunk_boundaries(data, offsets, chunk_bytes)
        list_offsets = pa.array(np.searchsorted(starts, offsets), pa.int32())
        return pa.ListArray.from_arrays(
            list_offsets, transform(split_bytes(data, starts)).cast(pa.binary())
        )

    return _apply_in_batches(split_batch, "array<binary>", text_col)


def _digest_chunks(chunks: pa.Array) -> pa.Array:
    """Hash each chunk with truncated SHA-256, matching `digest`."""
    return pa.array(
        [sha256(chunk).digest()[:16] for chunk in chunks.to_numpy(zero_copy_only=False)]
    )


def _encode_chunk(chunk_col: str, tokenizer: TokenizerFile) -> Column:
    return _apply_in_batches(
        lambda chunks: tokenizer.load().encode(chunks).to_arrow(),
        "array<int>",
        chunk_col,
    )


def _apply_in_batches(
    func: Callable[[pa.Array], pa.Array], result_type: str, text_col: str
) -> Column:
    @F.arrow_udf(result_type)
    def batch_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch]) for batch in iter_text_slices(texts)]
        )

    return batch_udf(text_col)


def _compress_text(text: Column) -> Column:
    """Compress text before its only shuffle. The result is a third smaller than with the shuffle codec alone."""

    @F.arrow_udf("binary")
    def compress_udf(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(1).compress
        return pa.array(map(compress, texts.cast(pa.binary()).to_pylist()), pa.binary())

    return compress_udf(text)


def _encode_compressed_text(
    tokenizer: TokenizerFile, chunk_bytes: int, fields: dict[str, str]
) -> Column:
    """Encode the compressed `packed` column into a struct of `fields`, reusing the cached chunks in `known`."""

    def encode_batch(texts: pa.Array, cached_chunks: pa.Array) -> pa.StructArray:
        ids, reused_bytes = encode_with_cached_chunks(
            tokenizer.load(), texts, cached_chunks, chunk_bytes
        ).flatten()
        decoded = [_decode_batch(tokenizer.load(), ids)] if "decoded" in fields else []
        return pa.StructArray.from_arrays([ids, reused_bytes, *decoded], list(fields))

    @F.arrow_udf(", ".join(map(" ".join, fields.items())))
    def encode_udf(compressed: pa.Array, cached_chunks: pa.Array) -> pa.Array:
        frames = compressed.to_pylist()
        decompress = zstandard.ZstdDecompressor().decompress
        batches = iter_weighted_slices(
            np.array(list(map(zstandard.frame_content_size, frames))),
            ENCODE_BATCH_BYTES,
        )
        return pa.concat_arrays(
            [
                encode_batch(
                    pa.array(map(decompress, frames[batch])), cached_chunks[batch]
                )
                for batch in batches
            ]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every reference to the tokens.
    return encode_udf.asNondeterministic()("packed", "known")
