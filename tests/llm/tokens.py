"""Reference tokenizers and synthetic texts that exercise token boundary edge cases."""

import json
import os
from functools import cache
from pathlib import Path
from random import Random

from hypothesis import strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from shelfwright.llm import recipe
from shelfwright.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, TokenizerFile

FRAGMENTS = [
    *"the ing un a e I Z 0 1234 . , ... !? ' 's 'll 're <s> </s> <unk> <0x41> <|endoftext|> <|endof".split(),
    *"é à ş İ ﬁ 中文 日本語 🙂".split(),
    *[" ", " ", " ", "  ", "\n", "\n\n", "\r\n", "\t"],
    *map(
        chr,
        [
            0x00,
            0x1C,
            0x85,
            0xA0,
            0x301,
            0x180E,
            0x2003,
            0x200B,
            0x2028,
            0x3000,
            0xFEFF,
            0xFFFD,
        ],
    ),
]
_FRAGMENT_STRATEGY = strategies.sampled_from(FRAGMENTS) | strategies.characters(
    codec="utf-8"
)
edge_case_texts = strategies.lists(_FRAGMENT_STRATEGY).map("".join)


def make_edge_case_text(seed: int, fragment_count: int) -> str:
    return "".join(Random(seed).choices(FRAGMENTS, k=fragment_count))


@cache
def byte_file(special_tokens: bool = False) -> TokenizerFile:
    return TokenizerFile.read(recipe.BYTE_TOKENIZER, special_tokens=special_tokens)


@cache
def piece_file() -> TokenizerFile:
    return TokenizerFile.read(recipe.PIECE_TOKENIZER)


@cache
def library_tokenizer(file: TokenizerFile) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.encode_special_tokens = not file.special_tokens
    return tokenizer


@cache
def library_pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], recipe.PIECE_TOKENIZER))
    )


def reference_token_ids(file: TokenizerFile, text: str | None) -> list[int]:
    return library_tokenizer(file).encode(text or "", add_special_tokens=False).ids


@cache
def phrase_file() -> TokenizerFile:
    """Build a BPE tokenizer with cross-word merges, so an incorrect split changes distant tokens."""
    merges = [
        ("Ġ", "a"),
        ("Ġ", "b"),
        ("Ġa", "Ġa"),
        ("Ġb", "Ġa"),
        ("Ġa", "Ġb"),
        ("ĠaĠa", "ĠaĠa"),
        ("b", "Ġb"),
    ]
    vocab = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.decoder = decoders.ByteLevel()
    return TokenizerFile(tokenizer.to_str().encode())


def override_tokenizer_fields(file: TokenizerFile, **overrides: dict) -> TokenizerFile:
    return TokenizerFile(json.dumps(json.loads(file.content) | overrides).encode())
