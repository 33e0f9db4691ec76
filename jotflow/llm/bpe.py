"""Linear-time byte-pair encoding (BPE) using backtracking, and decoding using an offset table.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, i.e. re-encodes
to the same two tokens. The encoder therefore takes the longest Aho-Corasick match at each position, falls back to
shorter tokens if the pair is incompatible, and backtracks if none fits. Failed positions are never revisited.
See van Antwerpen and Neubeck, "So many tokens, so little time" (2024).
"""

import json
import math
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from jotflow.llm.arrays import from_buffers, sizes_to_offsets, concat_ranges, to_buffers
from jotflow.llm.chunks import ID_TYPE, ChunkEncoder, broadcast_tokenizer
from jotflow.llm.corpus import select_texts
from jotflow.llm.tasks import Columns, map_texts

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE}), 0x100)
)

# Code point offset added to a word's last character when the vocabulary uses an end-of-word suffix.
_WORD_END = 0x200


def encode_texts(
    docs: DataFrame, tokenizer_file: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each input row and return its ``doc_id``, ``n_tokens`` and packed ``ids``.

    The ids match the output of the tokenizers library without special tokens, truncation or padding. As in that
    library, an added token that appears literally in a text is encoded as that token. With ``round_trip``, a
    ``decoded`` column holds the text that ``decode_ids`` would return.

    Null and empty texts produce no tokens, and long texts and words are encoded in full. Rows are independent,
    so null and duplicate ``doc_id`` values pass through. Empty input produces empty output.
    """
    encode = partial(
        _encode_batch,
        definition=broadcast_tokenizer(docs.sparkSession, tokenizer_file),
        round_trip=round_trip,
    )
    schema = "doc_id bigint, n_tokens bigint, ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return map_texts(select_texts(docs), encode, schema, portion_bytes=2 << 20)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row of packed ``ids``, keeping special tokens, and return ``doc_id`` and ``decoded``.

    If the tokenizer file defines no decoder, token strings are joined with spaces. Null ``ids`` decode to an
    empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode = partial(
        _decode_batch,
        definition=broadcast_tokenizer(encoded.sparkSession, tokenizer_file),
    )
    df = encoded.select("doc_id", coalesce("ids", lit(b"")).alias("text"))
    return map_texts(df, decode, "doc_id bigint, decoded string")


class BacktrackingEncoder:
    """Encodes single words. Tokens are indexed by rank: the base alphabet first, then the merges in order."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        end_of_word_suffix: str | None,
    ):
        self._word_end = end_of_word_suffix
        tokens = [token for token in vocabulary if len(self._spell(token)) == 1]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._n_letters = len(tokens)
        self._parts: list[tuple[int, int] | None] = [None] * len(tokens)
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            # A merge of incompatible tokens is unreachable, because earlier merges always take precedence.
            if (
                left in ranks
                and right in ranks
                and self._check(*(pair := (ranks[left], ranks[right])))
            ):
                ranks[left + right] = self._merged[pair] = len(tokens)
                tokens.append(left + right)
                self._parts.append(pair)

        patterns = [self._spell(token) for token in tokens]
        self._ids = [vocabulary[token] for token in tokens]
        self._sizes = [len(pattern) for pattern in patterns]
        self._automaton = ahocorasick.Automaton()
        for rank, pattern in enumerate(patterns):
            self._automaton.add_word(pattern, (rank, len(pattern) - 1))
        self._automaton.make_automaton()
        self._shorter = [next(self._prefixes(pattern), None) for pattern in patterns]
        # Cache pair compatibility lazily, since a full table would take gigabytes.
        self._compatible = lru_cache(1 << 17)(self._check)

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word that is already mapped to the vocabulary's alphabet."""
        if self._word_end:
            word = word[:-1] + chr(ord(word[-1]) + _WORD_END)
        # Matches are ordered by end index, so the longest one at each start position overwrites the others.
        longest_match = {
            end_index - offset: token
            for end_index, (token, offset) in self._automaton.iter(word)
        }
        sizes = self._sizes
        longest_prefix = self._shorter
        is_compatible = self._compatible
        tokens, failed_positions, pos, token = [], set(), 0, longest_match[0]
        while True:
            end = pos + sizes[token]
            if end not in failed_positions and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == len(word):
                    return [self._ids[token] for token in tokens]
                pos, token = end, longest_match[end]
            elif longest_prefix[token] is not None:
                token = longest_prefix[token]
            else:
                failed_positions.add(pos)
                token = tokens.pop()
                pos -= sizes[token]

    def _check(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes the merges at their boundary in reverse rank order to see if a merge across it would apply first.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left < self._n_letters > right:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Equal-rank merges apply left to right, so a merge across the boundary wins a tie with this one.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _spell(self, token: str) -> str:
        stem = token.removesuffix(self._word_end or "")
        return (
            stem[:-1] + chr(ord(stem[-1]) + _WORD_END)
            if stem and stem != token
            else token
        )

    def _prefixes(self, pattern: str) -> Iterator[int]:
        for size in range(len(pattern) - 1, 0, -1):
            if match := self._automaton.get(pattern[:size], None):
                yield match[0]


class _Codec:
    """Encoder and decoder for a tokenizer file. Token bytes are stored in one flat array with an offset table."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        word_encoder = BacktrackingEncoder(
            model["vocab"], merges, model["end_of_word_suffix"]
        )
        self.encode = ChunkEncoder(config, word_encoder.encode).encode

        self._joins_names = config["decoder"] is None
        if not self._joins_names and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(
                f"Decoders of type {config['decoder']['type']} are not supported"
            )
        id_to_token = {token_id: token for token, token_id in model["vocab"].items()}
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        pieces = [
            self._piece(id_to_token[token_id]) if token_id in id_to_token else b""
            for token_id in range(max(id_to_token) + 2)
        ]
        self._pieces, self._piece_offsets = to_buffers(pa.array(pieces))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        ids = np.minimum(ids, len(self._piece_offsets) - 2)
        starts = self._piece_offsets[ids]
        sizes = self._piece_offsets[ids + 1] - starts
        texts = from_buffers(
            self._pieces[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)[offsets]
        ).to_pylist()
        return [
            (text[:-1] if self._joins_names else text).decode(errors="replace")
            for text in texts
        ]

    def _piece(self, token: str) -> bytes:
        if self._joins_names:
            return f"{token} ".encode()
        is_byte_level = all(ord(char) in _CODE_POINT_TO_BYTE for char in token)
        return (
            token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
            if is_byte_level
            else token.encode()
        )


# Each worker process builds the codec once and reuses it, along with its chunk cache, across tasks.
_get_codec = lru_cache(1)(_Codec)


def _encode_batch(
    batch: pa.RecordBatch, definition: Broadcast, round_trip: bool
) -> Columns:
    codec = _get_codec(definition.value)
    ids, offsets = codec.encode(batch["text"])
    encoded = {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(offsets),
        "ids": from_buffers(ids, offsets * ids.itemsize),
    }
    return encoded | {"decoded": codec.decode(ids, offsets)} if round_trip else encoded


def _decode_batch(batch: pa.RecordBatch, definition: Broadcast) -> Columns:
    packed, offsets = to_buffers(batch["text"])
    decoded = _get_codec(definition.value).decode(
        packed.view(ID_TYPE), offsets // ID_TYPE.itemsize
    )
    return {"doc_id": batch["doc_id"], "decoded": decoded}
