"""Broadcast public tokenizer vocabularies to executors and encode text with them."""

from __future__ import annotations

import base64
import json
import os
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

MAX_VOCABULARY_BYTES = 64 << 20
TOKEN_ID_DTYPE = np.dtype("<u4")

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Byte-level BPE maps printable bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
]
_CHAR_TO_BYTE = {
    **{chr(byte): byte for byte in _PRINTABLE_BYTES},
    **{
        chr(0x100 + n): byte
        for n, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
    },
}
_LONG_RUN = 2048


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file. A bare filename is resolved against `$TOKENIZER_DIR`."""
    file = (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    )
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to be a vocabulary")
    return spark.sparkContext.broadcast(file.read_bytes())


def load_tiktoken_encoding(rank_file: bytes) -> tiktoken.Encoding:
    entries = map(bytes.split, rank_file.splitlines())
    return _encoding({base64.b64decode(token): int(rank) for token, rank in entries})


def _encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def to_tiktoken_ranks(tokenizer_json: bytes) -> dict[bytes, int]:
    """Convert a `tokenizers` file to tiktoken ranks, or return {} if the token ids could differ.

    The two libraries agree for a plain byte-level BPE whose token ids follow merge order.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "add_prefix_space",
    )
    if (
        config["normalizer"]
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or not pre_tokenizer.get("use_regex", True)
        or any({**model, **pre_tokenizer}.get(option) for option in unsupported)
    ):
        return {}
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(set(ids)) or not _CHAR_TO_BYTE.keys() <= model["vocab"].keys():
        return {}
    return {
        bytes(map(_CHAR_TO_BYTE.get, tok)): model["vocab"][tok]
        for tok in [*_CHAR_TO_BYTE, *merged]
    }


class TextEncoder:
    """Encode text to token ids using a `tokenizers` file, without adding special tokens.

    When `ranks` are provided, tiktoken produces the same ids several times faster. Texts containing
    an added token or a very long run without a word break fall back to `tokenizers`.
    """

    def __init__(self, tokenizer_json: bytes, ranks: dict[bytes, int]):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            tok.content for tok in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._fast = _encoding(ranks) if ranks else None

    def encode(self, text: str) -> np.ndarray:
        chunks = (
            text[i : i + _LONG_RUN] for i in range(0, len(text) - _LONG_RUN, _LONG_RUN)
        )
        if (
            self._fast is None
            or any(token in text for token in self._added)
            or any(" " not in chunk or chunk.isspace() for chunk in chunks)
        ):
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids,
                TOKEN_ID_DTYPE,
            )
        return self._fast.encode_to_numpy(text, disallowed_special=())
