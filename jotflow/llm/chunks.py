"""Cached tokenization that encodes each distinct word once rather than at every occurrence.

A byte-level tokenizer never merges across the boundary before a word's leading space, or between a letter and a
following period or comma. Texts can therefore be split there into chunks that are encoded independently. Token ids
are packed as little-endian uint32 in one binary value per text, which a training job can read without copying.
"""

import json
import os
import re
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from jotflow.llm.arrays import from_buffers, to_buffers

ID_TYPE = np.dtype("<u4")

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
# In the Unicode blocks up to and including Cyrillic, no letter combines with the preceding one.
_SIMPLE_SCRIPTS = range(0x530)
_MAX_CACHE_ENTRIES = 1 << 19
_MAX_CACHED_CHUNK_BYTES = 32


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate and broadcast a ``tokenizers`` JSON file, so executors do not need a local copy."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers") or [
        config["pre_tokenizer"] or {}
    ]
    splits_words = any(
        step.get("type") == "Split" or step.get("use_regex") for step in pre_tokenizers
    )
    if (
        config["model"]["type"] != "BPE"
        or pre_tokenizers[-1].get("type") != "ByteLevel"
        or not splits_words
    ):
        raise ValueError(f"{path} is not a byte-level BPE tokenizer that splits words")
    for token in config["added_tokens"]:
        if " " in token["content"] or any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                f"The added token {token['content']!r} depends on the text around it"
            )
    return spark.sparkContext.broadcast(definition)


class _WordSplitter:
    """Splits a chunk into added tokens and normalized words, and encodes each word with ``encode_word``.

    Normalization and pre-tokenization use the tokenizers library with an empty vocabulary. Most chunks are a space
    followed by letters, so they take a fast path through a per-letter translation table precomputed with the library.
    """

    def __init__(self, config: dict, encode_word: Callable[[str], list[int]]):
        self._encode_word = encode_word
        tokenizer = Tokenizer.from_str(
            json.dumps(
                config | {"model": config["model"] | {"vocab": {}, "merges": []}}
            )
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        added_patterns = sorted(map(re.escape, self.added), key=len, reverse=True)
        self._split_added = re.compile(f"({'|'.join(added_patterns) or '(?!)'})").split

        space_prefix = self._words(" a")[0].removesuffix("a")
        samples = {
            code: self._words(f" a{chr(code)}a")
            for code in _SIMPLE_SCRIPTS
            if chr(code).isalpha()
        }
        letter_map = {
            code: words[0][len(space_prefix) + 1 : -1]
            for code, words in samples.items()
            if len(words) == 1
        }
        self._is_plain = re.compile(
            f" [{''.join(map(chr, letter_map))}]+" if letter_map else "(?!)"
        ).fullmatch
        self._spellings = letter_map | {ord(" "): space_prefix}

    def encode(self, chunk: str) -> bytes:
        ids = []
        for part in self._split_added(chunk):
            if part in self.added:
                ids.append(self.added[part])
            elif self._is_plain(part):
                ids += self._encode_word(part.translate(self._spellings))
            else:
                for word in self._words(part):
                    ids += self._encode_word(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]


class ChunkEncoder:
    """Encodes texts using a tokenizer config and a word encoder, with a bounded cache of encoded chunks."""

    def __init__(self, config: dict, encode_word: Callable[[str], list[int]]):
        self._splitter = _WordSplitter(config, encode_word)
        self._known: dict[bytes, bytes] = {}
        # Whitespace before an added token forms its own pre-token and must not be split.
        added_lead_bytes = [token.encode()[0] for token in self._splitter.added]
        self._begins_word = ~np.isin(
            np.arange(256), [*_WHITESPACE_LEAD_BYTES, *added_lead_bytes]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        data, offsets = to_buffers(texts)
        space_indices = np.flatnonzero(data[:-1] == 0x20)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_indices[self._begins_word[data[space_indices + 1]]]] = True
        punct_indices = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        is_boundary[
            punct_indices[data[punct_indices - 1] - np.uint8(ord("a")) < 26]
        ] = True
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = from_buffers(data, chunk_offsets).dictionary_encode()
        packed, packed_offsets = to_buffers(
            self._look_up(chunks.dictionary.to_numpy(zero_copy_only=False)).take(
                chunks.indices
            )
        )
        return (
            packed.view(ID_TYPE),
            packed_offsets[np.searchsorted(chunk_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, chunks: np.ndarray) -> pa.Array:
        cache = self._known
        packed = list(map(cache.get, chunks))
        miss_indices = [i for i, ids in enumerate(packed) if ids is None]
        if len(cache) + len(miss_indices) > _MAX_CACHE_ENTRIES:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(len(cache) // 4):
                cache.popitem()
        for i, chunk in zip(miss_indices, chunks[miss_indices]):
            packed[i] = self._splitter.encode(chunk.decode())
            if len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
                cache[chunk] = packed[i]
        return pa.array(packed, pa.large_binary())
