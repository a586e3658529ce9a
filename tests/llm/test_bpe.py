"""Test that encoding with shared chunks produces exactly the same tokens as encoding the full text."""

import json
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from shelfwright.llm import queries
from shelfwright.llm.arrays import split_bytes, flatten_to_bytes
from shelfwright.llm.bpe import encode_with_cached_chunks, decode_ids, encode_texts
from shelfwright.llm.chunks import (
    HASH_WINDOW_BYTES,
    find_chunk_boundaries,
    retokenize_chunk_boundaries,
)
from tests.comparison import rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.llm.tokens import (
    override_tokenizer_fields,
    byte_file,
    make_edge_case_text,
    edge_case_texts,
    reference_token_ids,
    library_pieces,
    library_tokenizer,
    phrase_file,
    piece_file,
)

ENCODED_CHUNKS_TYPE = pa.list_(
    pa.struct({"chunk_no": pa.int32(), "ids": pa.list_(pa.int32())})
)


def split_into_chunks(texts, mean_bytes):
    data, offsets = flatten_to_bytes(pa.array(texts, pa.string()))
    return [
        chunk.decode()
        for chunk in split_bytes(
            data, find_chunk_boundaries(data, offsets, mean_bytes)
        ).to_pylist()
    ]


def encode_and_repair_chunks(tokenizer_file, texts, rng):
    """Split texts at random offsets, encode each chunk independently, and retokenize the boundaries."""
    chunks = []
    for text in texts:
        boundaries = sorted(
            {0, len(text), *(i for i in range(len(text)) if rng.random() < 0.1)}
        )
        chunks += [text[start:stop] for start, stop in pairwise(boundaries)]
    encoded_chunks = tokenizer_file.load().encode(pa.array(chunks, pa.string()))
    data, offsets = flatten_to_bytes(pa.array(texts, pa.string()))
    return (
        retokenize_chunk_boundaries(
            tokenizer_file.load(), data, offsets, encoded_chunks
        )
        .to_arrow()
        .to_pylist()
    )


@settings(deadline=None, max_examples=300)
@given(strategies.lists(edge_case_texts, max_size=4))
def test_encoding_matches_both_reference_libraries(texts):
    result = byte_file(True).load().encode(pa.array(texts, pa.string()))
    assert result.to_arrow().to_pylist() == [
        reference_token_ids(byte_file(True), text) for text in texts
    ]
    result = (
        piece_file()
        .load()
        .encode(pa.array([text and f" {text}" for text in texts], pa.string()))
    )
    assert result.to_arrow().to_pylist() == [
        library_pieces().encode(text) for text in texts
    ]


def test_encoding_matches_reference_for_unicode_and_very_long_words():
    characters = "".join(
        map(chr, [*range(0x3400), *range(0x3400, 0x110000, 37)])
    ).encode(errors="ignore")
    texts = [
        "".join(f"{char}'s  {char}." for char in characters.decode()),
        " " * 10**6 + "x",
        "ab" * 10**5,
    ]
    result = byte_file().load().encode(pa.array(texts))
    assert result.to_arrow().to_pylist() == [
        reference_token_ids(byte_file(), text) for text in texts
    ]


def test_falls_back_to_library_when_ranks_cannot_represent_merges():
    model_config = json.loads(byte_file().content)["model"]
    reordered_file = override_tokenizer_fields(
        byte_file(), model=model_config | {"merges": model_config["merges"][:999][::-1]}
    )
    text = generate_text(1, 99)
    assert reordered_file.load().encode(
        pa.array([text])
    ).ids.tolist() == reference_token_ids(reordered_file, text)


@settings(deadline=None, max_examples=300)
@given(strategies.lists(edge_case_texts, max_size=4), strategies.integers())
def test_retokenization_handles_arbitrary_chunk_boundaries(texts, seed):
    tokenizer_file, texts = byte_file(True), [*texts, make_edge_case_text(seed, 100)]
    assert encode_and_repair_chunks(tokenizer_file, texts, Random(seed)) == [
        reference_token_ids(tokenizer_file, text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_retokenization_window_expands_for_multi_word_tokens(seed):
    rng = Random(seed)
    texts = [
        " a" * 101,
        *("".join(rng.choices([" a", " a", " a", " b", "b"], k=80)) for _ in range(20)),
    ]
    assert encode_and_repair_chunks(phrase_file(), texts, rng) == [
        reference_token_ids(phrase_file(), text) for text in texts
    ]


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = generate_text(1, 2000)
    chunks = split_into_chunks([passage], 128)
    assert (
        "".join(chunks) == passage and 100 < len(passage.encode()) / len(chunks) < 200
    )
    assert (
        split_into_chunks(["é", "", passage, generate_text(2, 9)], 128)[
            1 : 1 + len(chunks)
        ]
        == chunks
    )
    assert set(chunks[2:-1]) <= set(
        split_into_chunks(
            [f"{generate_text(3, 77)}{passage}{generate_text(4, 5)}"], 128
        )
    )


def test_repetitive_text_does_not_produce_tiny_chunks():
    assert (
        len(split_into_chunks(["a" * 5000, "ab" * 2500], 1))
        <= 10_000 / HASH_WINDOW_BYTES
    )


def test_cached_chunks_are_not_reencoded():
    text = generate_text(5, 300)
    chunks = split_into_chunks([text], 256)
    tokenizer = byte_file().load()
    longest_index = max(range(len(chunks)), key=lambda i: len(chunks[i]))
    encode_inputs = []

    class SpyTokenizer:
        token_sizes = tokenizer.token_sizes

        def encode(self, texts):
            encode_inputs.extend(texts.to_pylist())
            return tokenizer.encode(texts)

    cached_chunks = pa.array(
        [
            [
                {
                    "chunk_no": longest_index,
                    "ids": reference_token_ids(byte_file(), chunks[longest_index]),
                }
            ]
        ],
        ENCODED_CHUNKS_TYPE,
    )
    (result,) = encode_with_cached_chunks(
        SpyTokenizer(), pa.array([text]), cached_chunks, 256
    ).to_pylist()
    assert result["token_ids"] == reference_token_ids(byte_file(), text)
    assert not any(
        chunks[longest_index][60:-60].encode() in part for part in encode_inputs
    )


@pytest.mark.parametrize("chunk_bytes", [1, 64, 512])
def test_encoding_matches_reference_for_corpus_with_duplicates(
    spark, as_if_large, chunk_bytes
):
    passage = generate_text(0, 400)
    texts = [
        None,
        "",
        " ",
        "é",
        "<|endoftext|>",
        " " * 3000,
        "中" * 5000,
        generate_text(1, 150_000),
    ]
    texts += [generate_text(2, 300)] * 30
    texts += [
        make_edge_case_text(seed, 40) + passage + make_edge_case_text(-seed, 400)
        for seed in range(30)
    ]
    input_rows = [
        *enumerate(texts),
        (None, passage),
        (None, passage),
        (3, "another text under a used ID"),
    ]
    tokenizer_file = byte_file(True)
    result = decode_ids(
        encode_texts(
            documents(spark, input_rows), tokenizer_file, chunk_bytes=chunk_bytes
        ),
        tokenizer_file,
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        (doc_id, text or "") for doc_id, text in input_rows
    )
    assert all(
        row.token_ids == reference_token_ids(tokenizer_file, row.text) for row in result
    )
    chunk_counts = Counter(
        split_into_chunks([text or "" for _, text in input_rows], chunk_bytes)
    )
    for row in result:
        shared_chunks = [
            chunk
            for chunk in split_into_chunks([row.text], chunk_bytes)
            if chunk_counts[chunk] > 1
        ]
        assert row.reused_bytes == len("".join(shared_chunks).encode())


def test_decoding_matches_reference_for_arbitrary_ids(spark):
    id_lists = [
        np.random.default_rng(id_limit).integers(0, id_limit, 2000).tolist()
        for id_limit in (256, 1000, 60_000)
    ]
    input_rows = list(enumerate([*id_lists, [], None, [None, -1, 64]]))
    df = spark.createDataFrame(input_rows, "n int, token_ids array<int>")
    expected = [
        library_tokenizer(byte_file()).decode(ids, skip_special_tokens=False)
        for ids in id_lists
    ]
    assert rows(decode_ids(df, byte_file()), "n", "text") == list(
        enumerate([*expected, "", "", "a"])
    )


def test_preserves_extra_columns_despite_name_collisions(spark):
    docs = with_clashing_columns(
        documents(spark, [(1, generate_text(1, 300)), (2, generate_text(1, 300))])
    )
    docs = docs.withColumns(
        {name: F.lit("own") for name in ("token_ids", "known", "packed", "tokens")}
    )
    result = encode_texts(docs, byte_file()).collect()
    assert_clashing_columns_kept(result)
    assert all((row.known, row.packed, row.tokens) == ("own",) * 3 for row in result)
    assert result[0].token_ids == reference_token_ids(
        byte_file(), generate_text(1, 300)
    )


def test_handles_invalid_utf8_and_empty_input(spark):
    # The text is deliberately invalid UTF-8.
    invalid_docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert encode_texts(
        invalid_docs, byte_file()
    ).first().token_ids == reference_token_ids(byte_file(), "a�b")
    assert (
        decode_ids(
            encode_texts(documents(spark, []), byte_file()), byte_file()
        ).collect()
        == []
    )


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="unchanged"):
        override_tokenizer_fields(
            phrase_file(), normalizer={"type": "Lowercase"}
        ).load()


def test_round_trip_report_matches_reference_on_sample_data(spark, sample_dir):
    def build_expected_row(doc_id, text):
        ids = reference_token_ids(byte_file(True), text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text or "")
        )
        return doc_id, len(ids), *digests

    docs = rows(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    result = queries.token_round_trip(spark, sample_dir)
    assert rows(result.drop("reused_bytes")) == [
        build_expected_row(*doc) for doc in docs
    ]
