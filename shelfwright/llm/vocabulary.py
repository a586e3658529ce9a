"""Published tokenizers as a task uses them: on whole arrays of texts, with the bytes of every token."""

import json
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwright.llm.arrays import (
    sizes_to_offsets,
    split_bytes,
    flatten_to_bytes,
    concat_ranges,
)
from shelfwright.llm.byte_level import (
    RankEncoder,
    vocab_entry_to_bytes,
    is_byte_preserving,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Texts are best encoded about this many bytes at a time: the more at once, the more of their words repeat.
ENCODE_BATCH_BYTES = 1 << 20

# SentencePiece writes a space as this character.
_SPACE_MARK = "▁"
# Appended to a SentencePiece model, these protobuf fields stop it from adding and from dropping spaces.
_KEEP_SPACES = b"\x1a\x04\x18\x00\x20\x00"


class Tokens(NamedTuple):
    """The token IDs of several texts end to end, and the bounds between the texts."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> "Tokens":
        """Read lists of IDs. A null list is empty, and a null ID is -1."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(lists.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes))

    def to_arrow(self) -> pa.ListArray:
        """One list of IDs per text."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.ids, pa.int32())
        )

    def part(self, texts: slice) -> "Tokens":
        """The tokens of some consecutive texts, without a copy."""
        bounds = self.bounds[texts.start : texts.stop + 1]
        return Tokens(self.ids[bounds[0] : bounds[-1]], bounds - bounds[0])

    def take(self, texts: np.ndarray) -> "Tokens":
        """The tokens of the texts with these numbers, in that order."""
        sizes = np.diff(self.bounds)[texts]
        return Tokens(
            self.ids[concat_ranges(self.bounds[texts], sizes)], sizes_to_offsets(sizes)
        )

    def followed_by(self, other: "Tokens") -> "Tokens":
        """These texts and then the other's."""
        bounds = np.append(self.bounds, len(self.ids) + other.bounds[1:])
        return Tokens(np.append(self.ids, other.ids), bounds)


@dataclass(frozen=True)
class TokenizerFile:
    """A byte-level BPE file of the `tokenizers` library, or a SentencePiece model.

    Its content travels with the tasks, so the executors need no copy. With `special_tokens`, the
    string of a special token in a text is that token; otherwise it is plain text.
    """

    content: bytes = field(repr=False)
    special_tokens: bool = False

    @classmethod
    def read(
        cls, name: str, folder: str | None = None, special_tokens: bool = False
    ) -> "TokenizerFile":
        """Read a local file. A relative name starts at `folder`, or else at `$TOKENIZER_DIR`."""
        return cls(
            Path(
                folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name
            ).read_bytes(),
            special_tokens,
        )

    def load(self) -> "Vocabulary":
        """The tokenizer itself, built once per process."""
        return _load_vocabulary(self)


class Vocabulary(ABC):
    """Encodes texts as they are: no token and no space is added."""

    def __init__(self, token_bytes: list[bytes]):
        self.token_bytes = pa.array(token_bytes, pa.large_binary())
        self.token_sizes = np.array([len(token) for token in token_bytes])
        spaced = flatten_to_bytes(pa.array([b" " + token for token in token_bytes]))
        self._has_phrases = len(find_word_starts(*spaced)) > len(token_bytes) + 1

    def __len__(self) -> int:
        return len(self.token_sizes)

    def encode(self, texts: pa.Array) -> Tokens:
        """The tokens of non-null texts. Unless tokens can span words, each different word is encoded once."""
        data, bounds = flatten_to_bytes(texts)
        starts = (
            np.unique(bounds) if self._has_phrases else find_word_starts(data, bounds)
        )
        words = split_bytes(data, starts).dictionary_encode()
        ids, word_ends = self._encode_each(words.dictionary.cast(pa.large_string()))
        packed, ends = flatten_to_bytes(
            split_bytes(ids.view(np.uint8), 4 * word_ends).take(words.indices)
        )
        return Tokens(packed.view(np.int32), ends[np.searchsorted(starts, bounds)] // 4)

    def spell(self, tokens: Tokens) -> pa.Array:
        """The joined bytes of each text's tokens."""
        data, ends = flatten_to_bytes(self.token_bytes.take(tokens.ids))
        return split_bytes(data, ends[tokens.bounds])

    @abstractmethod
    def _encode_each(self, texts: pa.Array) -> Tokens:
        """Encode every text on its own."""


class _ByteLevelVocabulary(Vocabulary):
    def __init__(self, file: TokenizerFile):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(file.content)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = not file.special_tokens
        described = json.loads(file.content)
        if not is_byte_preserving(described):
            raise ValueError(
                "only byte-level BPE tokenizers that leave the text unchanged are supported"
            )
        numbers = range(max(tokenizer.get_vocab().values()) + 1)
        super().__init__(
            [
                vocab_entry_to_bytes(tokenizer.id_to_token(number) or "")
                for number in numbers
            ]
        )
        self._quick = RankEncoder.like(tokenizer, described)

    def _encode_each(self, texts: pa.Array) -> Tokens:
        if not self._quick:
            return self._ask_library(texts)
        suited = self._quick.suits(texts)
        plain = texts.filter(suited)
        ids = self._quick.encode(plain)
        tokens = Tokens(
            ids,
            np.searchsorted(
                sizes_to_offsets(self.token_sizes[ids]), flatten_to_bytes(plain)[1]
            ),
        )
        if suited.all():
            return tokens
        places = (
            np.where(suited, np.cumsum(suited), len(plain) + np.cumsum(~suited)) - 1
        )
        return tokens.followed_by(self._ask_library(texts.filter(~suited))).take(places)

    def _ask_library(self, texts: pa.Array) -> Tokens:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in _to_list(texts)
        )
        return _flatten_tokens([encoding.ids for encoding in encodings])


class _SentencePieceVocabulary(Vocabulary):
    def __init__(self, file: TokenizerFile):
        self._model = SentencePieceProcessor(model_proto=file.content + _KEEP_SPACES)
        super().__init__(
            [self._spelled(number) for number in range(self._model.get_piece_size())]
        )

    def _spelled(self, number: int) -> bytes:
        piece = self._model.id_to_piece(number)
        if self._model.is_byte(number):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_MARK, " ").encode()

    def _encode_each(self, texts: pa.Array) -> Tokens:
        return _flatten_tokens(
            self._model.encode(_to_list(texts), num_threads=1) if len(texts) else []
        )


def find_word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The offsets, text bounds included, at which byte-level BPE splits a text whatever lies further off.

    These are a space or line break after a visible character, and a stop or comma after a letter a to z.
    """
    at = np.flatnonzero(data[1:] <= ord(".")) + 1
    here, last = data[at], data[at - 1]
    blank = ((here == ord(" ")) | (here == ord("\n"))) & ~_build_whitespace_lookup()[
        data[at - 2], last
    ]
    mark = (
        ((here == ord(".")) | (here == ord(",")))
        & (last >= ord("a"))
        & (last <= ord("z"))
    )
    starts = np.zeros(len(data) + 1, bool)
    starts[at[blank | mark]] = starts[bounds] = True
    return np.flatnonzero(starts)


@lru_cache(maxsize=2)
def _load_vocabulary(file: TokenizerFile) -> Vocabulary:
    return (
        _ByteLevelVocabulary(file)
        if file.content.startswith(b"{")
        else _SentencePieceVocabulary(file)
    )


@lru_cache(maxsize=1)
def _build_whitespace_lookup() -> np.ndarray:
    """By the last two bytes before an offset, whether a tokenizer may see white space there."""
    endings = np.zeros((256, 256), bool)
    for blank in (
        *filter(str.isspace, map(chr, range(0x3001))),
        chr(0x180E),
        _SPACE_MARK,
    ):
        *before, last = blank.encode()
        endings[before[-1] if before else slice(None), last] = True
    return endings


def _to_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _flatten_tokens(lists: list[list[int]]) -> Tokens:
    sizes = np.fromiter(map(len, lists), np.int64)
    return Tokens(
        np.fromiter(chain.from_iterable(lists), np.int32), sizes_to_offsets(sizes)
    )
