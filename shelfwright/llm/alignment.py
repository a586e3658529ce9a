"""Token alignment between two tokenizers, A and B, applied to the same text.

Token boundaries common to both tokenizers split the text into *groups*. A *link* is a pair of an A token
and a B token whose byte ranges overlap. `link_counts` weights the links by their corpus frequency.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfwright.llm.arrays import (
    sizes_to_offsets,
    split_bytes,
    flatten_to_bytes,
    iter_weighted_slices,
)
from shelfwright.llm.frames import column, sanitize_utf8, with_struct_fields
from shelfwright.llm.vocabulary import (
    ENCODE_BATCH_BYTES,
    TokenizerFile,
    Tokens,
    Vocabulary,
)
from shelfwright.llm.workers import prepare_workers

# Approximate token limit per alignment batch. Also caps the number of texts in a batch.
MAX_BATCH_TOKENS = 1 << 16

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
ALIGNMENT_TYPE = pa.struct(
    {
        "a_ids": _TOKEN_IDS_TYPE,
        "b_ids": _TOKEN_IDS_TYPE,
        "n_groups": pa.int64(),
        "groups": pa.string(),
    }
)

_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3
# Separator after an ID: within a side, after a group's A side, after its B side, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame,
    tokenizer_a: TokenizerFile,
    tokenizer_b: TokenizerFile,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Encode each space-prefixed text with both tokenizers, adding `a_ids`, `b_ids`, `n_groups` and `groups`.

    `groups` is serialized as `a1,a2|b1;a3|b2,b3`; `parse_groups` converts it to arrays. No shuffle is required.

    A text that is null or empty, or does not round-trip byte for byte through both tokenizers, has no tokens
    and no groups. Invalid UTF-8 is replaced with U+FFFD. Texts are never truncated, and each row is aligned
    independently. Other columns are preserved unless an output column overwrites them, and empty input
    returns no rows.
    """
    prepare_workers()

    @F.arrow_udf(from_arrow_type(ALIGNMENT_TYPE))
    def align_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                alignments
                for _, alignments in iter_aligned_batches(
                    texts, tokenizer_a.load(), tokenizer_b.load()
                )
            ]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on one of the fields.
    return with_struct_fields(
        docs,
        align_udf.asNondeterministic()(with_prefix_space(text_col)),
        *ALIGNMENT_TYPE.names,
    )


def with_prefix_space(text_col: str) -> Column:
    """Prefix the text with a space for encoding. Null or empty text becomes an empty string."""
    return F.when(
        column(text_col) != "", F.concat(F.lit(" "), sanitize_utf8(text_col))
    ).otherwise("")


def iter_aligned_batches(
    texts: pa.Array, vocab_a: Vocabulary, vocab_b: Vocabulary
) -> Iterator[tuple[slice, pa.StructArray]]:
    """Yield consecutive slices of a task's space-prefixed texts, each with its `ALIGNMENT_TYPE` array."""
    for batch in iter_weighted_slices(
        pc.binary_length(texts).to_numpy(), ENCODE_BATCH_BYTES
    ):
        a_tokens = vocab_a.encode(texts[batch])
        b_tokens = vocab_b.encode(texts[batch])
        for sub_batch in iter_weighted_slices(
            np.diff(a_tokens.bounds) + 1, MAX_BATCH_TOKENS
        ):
            alignments = _align_batch(
                texts[batch][sub_batch],
                a_tokens.part(sub_batch),
                b_tokens.part(sub_batch),
                vocab_a,
                vocab_b,
            )
            yield slice(
                batch.start + sub_batch.start, batch.start + sub_batch.stop
            ), alignments


def parse_groups(groups: Column) -> Column:
    """Parse serialized groups into an array of structs with the token IDs of each side in `a` and `b`."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            F.split(F.split(group, r"\|")[side], ",").cast("array<int>")
            for side in (0, 1)
        )
        return F.struct(a_ids.alias("a"), b_ids.alias("b"))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def find_token_links(
    a_sizes: np.ndarray, b_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B indices of all overlapping token pairs, given token sizes for the same bytes."""
    end_flags = _get_token_end_flags(a_sizes, b_sizes)
    return (
        sizes_to_offsets(end_flags != _B_ENDS)[:-1],
        sizes_to_offsets(end_flags != _A_ENDS)[:-1],
    )


def _get_token_end_flags(a_sizes: np.ndarray, b_sizes: np.ndarray) -> np.ndarray:
    """Flag each token end offset as belonging to A, B or both. Exactly one link ends at each."""
    end_flags = np.zeros(a_sizes.sum() + 1, np.uint8)
    end_flags[np.cumsum(a_sizes)] = _A_ENDS
    end_flags[np.cumsum(b_sizes)] += _B_ENDS
    return end_flags[np.flatnonzero(end_flags != 0)]


def _align_batch(
    texts: pa.Array, a: Tokens, b: Tokens, vocab_a: Vocabulary, vocab_b: Vocabulary
) -> pa.StructArray:
    texts = texts.cast(pa.large_binary())
    is_lossless = pc.and_(
        pc.equal(vocab_a.spell(a), texts), pc.equal(vocab_b.spell(b), texts)
    )
    if is_lossless.false_count:
        a, b = (
            _mask_texts(tokens, is_lossless.to_numpy(zero_copy_only=False))
            for tokens in (a, b)
        )
    end_flags = _get_token_end_flags(
        vocab_a.token_sizes[a.ids], vocab_b.token_sizes[b.ids]
    )
    a_last = np.flatnonzero(end_flags.compress(end_flags != _B_ENDS) == _BOTH_END)
    b_last = np.flatnonzero(end_flags.compress(end_flags != _A_ENDS) == _BOTH_END)
    n_groups = np.diff(np.searchsorted(a_last, a.bounds))
    groups = _serialize_groups(
        a, b, a_last, b_last, _build_id_strings(max(len(vocab_a), len(vocab_b)))
    )
    return pa.StructArray.from_arrays(
        [a.to_arrow(), b.to_arrow(), n_groups, groups], ALIGNMENT_TYPE.names
    )


def _mask_texts(tokens: Tokens, keep_mask: np.ndarray) -> Tokens:
    """Clear the tokens of each text where `keep_mask` is false."""
    sizes = np.diff(tokens.bounds)
    return Tokens(
        tokens.ids[np.repeat(keep_mask, sizes)], sizes_to_offsets(sizes * keep_mask)
    )


def _serialize_groups(
    a: Tokens, b: Tokens, a_last: np.ndarray, b_last: np.ndarray, id_strings: pa.Array
) -> pa.Array:
    """Serialize each text's groups, given the index of each group's last token in A and in B."""
    a_items = a.ids * len(_SEPARATORS)
    b_items = b.ids * len(_SEPARATORS)
    a_items[a_last] += _SEPARATORS.index("|")
    b_items[b_last] += _SEPARATORS.index(";")
    b_items[np.unique(b.bounds)[1:] - 1] += _SEPARATORS.index("") - _SEPARATORS.index(
        ";"
    )
    items = np.empty(len(a_items) + len(b_items), np.int32)
    b_before = np.repeat(np.append(0, b_last + 1)[:-1], np.diff(a_last, prepend=-1))
    a_before = np.repeat(a_last + 1, np.diff(b_last, prepend=-1))
    items[np.arange(len(a_items)) + b_before] = a_items
    items[np.arange(len(b_items)) + a_before] = b_items
    data, offsets = flatten_to_bytes(id_strings.take(items))
    return split_bytes(data, offsets[a.bounds + b.bounds]).cast(pa.string())


@lru_cache(maxsize=1)
def _build_id_strings(count: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(count)
            for separator in _SEPARATORS
        ],
        pa.large_string(),
    )
