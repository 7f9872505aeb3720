"""Tokenize documents using a vocabulary from the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
import struct
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgersieve.llm.batches import map_slices, share, to_utf8_bytes
from ledgersieve.llm.vocabularies import read_vocabulary

# Each worker caches the first words it sees, which include the frequent ones. A full cache takes about 100 MB.
MAX_CACHED_WORDS = 690_000
MAX_CACHED_WORD_LENGTH = 32

# Tokenizer config that lowercases, drops whitespace, and only merges within runs of letters or runs of symbols.
WORD_CACHEABLE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Latin-1 letters followed by optional punctuation. The config above only lowercases these and splits the two parts.
_PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&*,.:;?]*)")


def tokenize(docs: DataFrame, vocabulary_path: str, end_id: int) -> DataFrame:
    """Add ``ids``: the text's token IDs followed by ``end_id``, packed as little-endian unsigned 32-bit integers.

    IDs match the library's output with special tokens, padding and truncation disabled. Null text is treated as empty.
    """
    encoder = share(docs.sparkSession, TextEncoder(read_vocabulary(vocabulary_path)))
    packed_end_id = _pack_ids([end_id])

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                encoder.value.encode(text) + packed_end_id
                for text in to_utf8_bytes(texts)
            ],
            pa.binary(),
        )

    return docs.withColumn(
        "ids", map_slices(encode_batch, F.make_valid_utf8("text"), "binary")
    )


class TextEncoder(dict):
    """Encodes UTF-8 text as packed token IDs. The dict itself is a cache from word to packed IDs."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        self._vocabulary = vocabulary
        config = json.loads(vocabulary)
        added_tokens_are_tags = all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
        self.is_wordwise = added_tokens_are_tags and all(
            config[key] == expected for key, expected in WORD_CACHEABLE_CONFIG.items()
        )

    def encode(self, text: bytes) -> bytes:
        """Return packed token IDs, encoding word by word through the cache when the vocabulary allows it."""
        return (
            b"".join(map(self.__getitem__, text.split()))
            if self.is_wordwise
            else self._by_library(text.decode())
        )

    def __missing__(self, word: bytes) -> bytes:
        if not (plain_match := _PLAIN_WORD_PATTERN.fullmatch(text := word.decode())):
            packed_ids = self._by_library(text)
        elif (letters := plain_match[1].lower()) != text:
            packed_ids = self[letters.encode()] + self[plain_match[2].encode()]
        else:
            symbols = (
                letters if letters.isascii() else letters.translate(self._byte_symbols)
            )
            packed_ids = _pack_ids([token.id for token in self._merge(symbols)])
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = packed_ids
        return packed_ids

    def _by_library(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merge(self):
        return self._tokenizer.model.tokenize

    @cached_property
    def _byte_symbols(self) -> dict[int, str]:
        """Translation table from accented lowercase letters to their byte-level symbols."""
        return {
            code_point: self._tokenizer.pre_tokenizer.pre_tokenize_str(chr(code_point))[
                0
            ][0]
            for code_point in range(0xDF, 0x100)
        }


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
