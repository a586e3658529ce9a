"""Helpers for interpreting byte-level BPE tokenizer files, and a faster equivalent encoder."""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Regex, Tokenizer, normalizers

# Map vocabulary characters to bytes. Visible bytes keep their code point; the rest are numbered from 256.
_SPARE_CODE_POINTS = count(256)
_CHAR_TO_BYTE = {
    chr(
        byte
        if chr(byte).isprintable() and byte != ord(" ")
        else next(_SPARE_CODE_POINTS)
    ): byte
    for byte in range(256)
}
# Pre-tokenizer regex over letters, numbers and whitespace. `_BOUNDARY_SENTINEL` never matches, so it only splits.
_PRETOKENIZE_TEMPLATE = (
    "'(?:[sdmt]|ll|ve|re)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}{cut}]+|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_BOUNDARY_SENTINEL = chr(0xFFFF)
# Unicode has no letters, numbers or whitespace at or above this code point.
_UNASSIGNED_PLANES_START = 0x40000
# Rank-based merging can take quadratic time in the length of a word.
_MAX_WORD_LENGTH = 2000


def vocab_entry_to_bytes(entry: str) -> bytes:
    """Convert a vocabulary entry to the bytes it represents."""
    byte_values = list(map(_CHAR_TO_BYTE.get, entry))
    return entry.encode() if None in byte_values else bytes(byte_values)


def is_byte_preserving(config: dict) -> bool:
    """Return whether a tokenizer always encodes losslessly and no added token extends beyond one word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and "merges" in model
        and _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(set(token["content"]) & set(" \n.,") for token in added_tokens)
    )


@dataclass(frozen=True)
class RankEncoder:
    """Encodes a batch of short texts in one `tiktoken` call, several times faster than `tokenizers`."""

    encoding: tiktoken.Encoding
    spaces: str
    reserved: tuple[str, ...]

    @classmethod
    def like(cls, tokenizer: Tokenizer, config: dict) -> "RankEncoder | None":
        """Build an encoder equivalent to the tokenizer, or return None if equivalence is not guaranteed.

        Instead of using a merge list, it merges the adjacent pair that yields the lowest ID. This is
        equivalent if IDs increase in merge order and each merged token encodes to itself.
        """
        model = tokenizer.model
        vocab = config["model"]["vocab"]
        merged = ["".join(pair).replace(" ", "") for pair in config["model"]["merges"]]
        if (
            model.ignore_merges
            or model.dropout
            or not config["pre_tokenizer"].get("use_regex", True)
        ):
            return None
        ids_increasing = all(
            vocab[earlier] < vocab[later] for earlier, later in pairwise(merged)
        )
        if not (
            ids_increasing and all(len(model.tokenize(entry)) == 1 for entry in merged)
        ):
            return None
        classes = {
            name: _expand_char_class(pattern) for name, pattern in _CHAR_CLASSES.items()
        }
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_TEMPLATE.format(cut=_BOUNDARY_SENTINEL, **classes),
            mergeable_ranks={
                vocab_entry_to_bytes(entry): vocab[entry]
                for entry in (*_CHAR_TO_BYTE, *merged)
            },
            special_tokens={},
        )
        return cls(
            encoding,
            classes["S"],
            (
                _BOUNDARY_SENTINEL,
                *(token["content"] for token in config["added_tokens"]),
            ),
        )

    def suits(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts that are short enough and contain no added token or boundary sentinel."""
        has_reserved = pc.match_substring_regex(
            texts, "|".join(rf"\Q{text}\E" for text in self.reserved)
        )
        is_short = pc.binary_length(texts).to_numpy() <= _MAX_WORD_LENGTH
        return is_short & ~has_reserved.to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> np.ndarray:
        """Encode each text independently and concatenate the token IDs. All texts must pass `suits`."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.string())),
            _BOUNDARY_SENTINEL,
        )
        # The last space in a run belongs to the next token. Inserting a sentinel is faster than a lookahead.
        last_space_pattern = (
            f"([{self.spaces}])([{self.spaces}][^{self.spaces}{_BOUNDARY_SENTINEL}])"
        )
        (text,) = pc.replace_substring_regex(
            joined, last_space_pattern, rf"\1{_BOUNDARY_SENTINEL}\2"
        ).to_pylist()
        return self.encoding.encode_to_numpy(text, disallowed_special=()).view(np.int32)


def _expand_char_class(character_class: str) -> str:
    """Expand a class to the code point ranges `tokenizers` matches, as libraries may differ in Unicode version."""
    code_points = np.r_[:0xD800, 0xE000:_UNASSIGNED_PLANES_START].astype("<u4")
    normalizer = normalizers.Replace(Regex(f"[^{character_class}]+"), "")
    matched_chars = "".join(
        normalizer.normalize_str(batch.tobytes().decode("utf-32-le"))
        for batch in np.split(code_points, 64)
    )
    code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs)
