"""Detect and redact secrets, including those nested in any number of encoding layers.

Each text is searched breadth-first using a queue of layers. A layer is scanned for secrets and then passed to every
applicable decoder: escapes, base64 and compression. Every decoded byte maps back to its span in the source text.
Visited layers are skipped to avoid cycles, and the search ends when decoding yields no new layers.
"""

import binascii
import bz2
import lzma
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from jotflow.llm.arrays import sizes_to_offsets
from jotflow.llm.corpus import select_texts
from jotflow.llm.tasks import Columns, map_texts

# Secret kind -> (pattern whose last group captures the secret, minimum secret length).
_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Content that exceeds the expansion limit is reported as "opaque" rather than silently skipped.
SECRET_KINDS = (*_RULES, "opaque")

_ESCAPE = (
    r"%([0-9A-Fa-f]{2})|\\x([0-9A-Fa-f]{2})"
    r"|[\\%]u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});"
    # UTF-8 sequences for full-width ASCII forms, then for NUL, the soft hyphen and zero-width characters.
    r"|(\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e])|(\x00|\xc2\xad|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf)"
    r"""|\\(["'/])|&(quot|apos|amp);"""
)
_LAST_BYTE_GROUP, _DECIMAL_GROUP, _FULL_WIDTH_GROUP, _INVISIBLE_GROUP = 2, 7, 8, 9
_ENTITIES = {b"quot": b'"', b"apos": b"'", b"amp": b"&"}

# Compression format -> (magic bytes pattern, decompressor factory).
_COMPRESSIONS = {
    "gzip": (r"\x1f\x8b\x08", partial(zlib.decompressobj, 31)),
    "zlib": (r"x[\x01\x5e\x9c\xda]", zlib.decompressobj),
    "bzip2": (r"BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": (r"\xfd7zXZ\x00", partial(lzma.LZMADecompressor, memlimit=1 << 27)),
    "zstd": (r"\x28\xb5\x2f\xfd", lambda: _ZstdDecompressor()),
}

# Feed compressed input in small chunks so that a decompressor does not copy all the data trailing its stream.
_DECOMPRESS_CHUNK_BYTES = 256

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64 = re.compile(
    rf"({_BASE64_CHAR}{{16,}}+(?:(?<={_BASE64_CHAR}{{60}})\r?\n{_BASE64_CHAR}++)*)={{0,2}}".encode()
)
_PLAIN_WORD = re.compile(rb".[a-z]+")
_URL_SAFE = bytes.maketrans(b"-_", b"+/")
_PATTERNS = {
    kind: (re.compile(pattern.encode()), min_length)
    for kind, (pattern, min_length) in _RULES.items()
}
_ESCAPES = re.compile(_ESCAPE.encode())
_COMPRESSION_HEADERS = re.compile(
    "|".join(
        f"(?P<{name}>{magic})" for name, (magic, _) in _COMPRESSIONS.items()
    ).encode()
)

# A text with no match contains neither a secret nor an encoded layer, so it skips the full scan.
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _ in [*_RULES.values(), *_COMPRESSIONS.values()]),
        _ESCAPE,
        *(
            f"{_BASE64_CHAR}[a-z]{{{n_lower}}}[A-Z0-9+/_-]{_BASE64_CHAR}{{{14 - n_lower}}}"
            for n_lower in range(15)
        ),
    ]
)
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, layers: array<string>>>"

# The total size of a text's decoded layers is capped at _EXPANSION times its size plus _ALLOWANCE bytes.
_EXPANSION, _ALLOWANCE = 32, 1 << 24


def find_secrets(docs: DataFrame, whole_matches: bool = False) -> DataFrame:
    """Return ``doc_id`` and ``spans`` of (kind, start, end, layers) for each row, with spans sorted by start, then kind.

    Offsets are in code points, with exclusive ends. The detected kinds are values assigned to a password,
    secret, token or API key, access key IDs, and long hexadecimal strings. ``layers`` lists the encodings from
    outermost to innermost, and is empty for a plaintext secret. A secret in a compressed stream spans the whole
    stream. Truncated or corrupt streams are scanned as far as they can be read. If the decoded layers exceed
    32 times the text size plus 16 MiB, the unscanned content is reported as a span of kind ``opaque``.

    With ``whole_matches``, the span of an assignment starts at its keyword rather than at its value.

    Null and empty texts have no spans, and long texts are scanned in full. Rows are processed independently, so
    null and duplicate IDs pass through, and empty input produces empty output.
    """
    return map_texts(
        select_texts(docs),
        partial(_scan_batch, whole_matches=whole_matches),
        f"doc_id bigint, spans {_SPANS_TYPE}",
    )


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace each run of overlapping or adjacent ``find_secrets`` spans with ``placeholder``.

    All rows and columns are preserved, and null texts stay null.
    """
    other_cols = struct(
        *(col(f"`{name}`") for name in docs.columns if name != "text")
    ).alias("others")
    texts_df = select_texts(
        docs.select("doc_id", "text", other_cols, isnull("text").alias("absent")),
        "others",
        "absent",
    )
    schema = texts_df.drop("doc_id").schema.toDDL().replace(" NOT NULL", "")
    redacted_df = map_texts(
        texts_df, partial(_redact_batch, placeholder=placeholder), schema
    )
    text = when(~col("absent"), col("text"))
    return redacted_df.select(
        *(
            (text if name == "text" else col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def find_secret_spans(
    text: bytes, whole_matches: bool = False
) -> list[tuple[str, int, int, tuple[str, ...]]]:
    """Return the secret spans in a single UTF-8 text. See ``find_secrets`` for the span format."""
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    queue = deque([_Layer(text, offsets[:-1], offsets[1:], ())])
    seen = set()
    findings = {}
    remaining_bytes = _EXPANSION * len(text) + _ALLOWANCE
    while queue:
        layer = queue.popleft()
        for kind, (pattern, min_length) in _PATTERNS.items():
            for match in pattern.finditer(layer.data):
                if len(match[1]) >= min_length:
                    findings.setdefault(
                        (kind, *layer.origin(*match.span(0 if whole_matches else 1))),
                        layer.encodings,
                    )
        for decoder in (
            _unescaped,
            _decode_base64_runs,
            partial(_decompress_streams, room=lambda: remaining_bytes),
        ):
            for decoded in decoder(layer):
                source_span = decoded.origin(0, len(decoded.data))
                if (
                    dedup_key := (xxhash.xxh3_128_digest(decoded.data), source_span)
                ) not in seen:
                    seen.add(dedup_key)
                    remaining_bytes -= len(decoded.data)
                    if remaining_bytes >= 0:
                        queue.append(decoded)
                    else:
                        findings.setdefault(("opaque", *source_span), decoded.encodings)
    if not findings:
        return []
    char_offsets = sizes_to_offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    spans = (
        (kind, int(char_offsets[start]), int(char_offsets[end]), encodings)
        for (kind, start, end), encodings in findings.items()
    )
    return sorted(
        spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]), span[2])
    )


@dataclass(frozen=True)
class _Layer:
    """The bytes of one decoding layer, each mapped to its span in the source text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    encodings: tuple[str, ...]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])

    def inner(
        self,
        encoding: str,
        data: bytes,
        first_indices: np.ndarray,
        last_indices: np.ndarray,
    ) -> "_Layer":
        """Create a child layer from inclusive byte ranges in this one: a range per decoded byte, or one for all."""
        starts, ends = (
            np.broadcast_to(offsets, len(data))
            for offsets in (self.starts[first_indices], self.ends[last_indices])
        )
        return _Layer(data, starts, ends, (*self.encodings, encoding))


class _ZstdDecompressor:
    """Adapts Zstandard to the standard library's decompressor interface. One chunk expands to at most 8 MiB."""

    def __init__(self):
        self._stream = zstandard.ZstdDecompressor().decompressobj()
        self.eof, self.unused_data = False, b""

    def decompress(self, data: memoryview, max_length: int) -> bytes:
        output = self._stream.decompress(data)
        self.eof, self.unused_data = self._stream.eof, self._stream.unused_data
        return output[:max_length]


def _unescaped(layer: _Layer) -> Iterator[_Layer]:
    """Decode one level of URL, Unicode and quote escapes, normalize full-width characters and strip invisible ones."""
    spans, only_url = [], True

    def replace_escape(match: re.Match) -> bytes:
        nonlocal only_url
        only_url &= match.lastindex == 1
        value = _decode_escape(match)
        spans.append((*match.span(), len(value)))
        return value

    data = _ESCAPES.sub(replace_escape, layer.data)
    if spans and data:
        repeats, last_indices = np.ones(len(layer.data), np.int64), np.arange(
            len(layer.data)
        )
        for start, end, size in spans:
            repeats[start:end], repeats[start], last_indices[start] = 0, size, end - 1
        first_indices = np.repeat(np.arange(len(layer.data)), repeats)
        yield layer.inner(
            "url" if only_url else "unicode",
            data,
            first_indices,
            last_indices[first_indices],
        )


def _decode_escape(match: re.Match) -> bytes:
    group = match.lastindex
    captured = match[match.lastindex]
    if group <= _LAST_BYTE_GROUP:
        return binascii.unhexlify(captured)
    if group > _INVISIBLE_GROUP:
        return _ENTITIES.get(captured, captured)
    if group == _INVISIBLE_GROUP:
        return b""
    if group == _FULL_WIDTH_GROUP:
        return bytes([ord(captured.decode()) - 0xFEE0])
    return chr(
        min(int(captured, 10 if group == _DECIMAL_GROUP else 16), 0x10FFFF)
    ).encode(errors="replace")


def _decode_base64_runs(layer: _Layer) -> Iterator[_Layer]:
    """Decode each base64 run at all four alignments, since it may be prefixed with unrelated text."""
    for match in _BASE64.finditer(layer.data):
        if _PLAIN_WORD.fullmatch(match[1]):
            continue
        encoded = match[1].translate(_URL_SAFE, b"\r\n")
        offsets = match.start() + np.flatnonzero(
            np.frombuffer(match[1], np.uint8) > 0x20
        )
        for shift in range(4):
            aligned = encoded[shift : len(encoded) - ((len(encoded) - shift) % 4 == 1)]
            data = binascii.a2b_base64(aligned + b"==")
            char_indices = shift + np.arange(len(data)) * 4 // 3
            last_indices = np.append(offsets[char_indices[:-1] + 1], match.end() - 1)
            yield layer.inner("base64", data, offsets[char_indices], last_indices)


def _decompress_streams(layer: _Layer, room: Callable[[], int]) -> Iterator[_Layer]:
    """Decompress each stream in the layer, within the remaining byte budget returned by ``room``.

    Stop at the first stream that exceeds the budget, extending its span to the end of the layer.
    """
    for match in _COMPRESSION_HEADERS.finditer(layer.data):
        max_bytes = max(room(), 0) + 1
        start = match.start()
        data, consumed = _decompress_with_limit(
            match.lastgroup, memoryview(layer.data)[start:], max_bytes
        )
        exceeds_budget = len(data) == max_bytes
        if data:
            end = len(layer.data) if exceeds_budget else start + consumed
            yield layer.inner(match.lastgroup, data, np.array(start), np.array(end - 1))
        if exceeds_budget:
            return


def _decompress_with_limit(
    compression: str,
    stream: memoryview,
    max_bytes: int,
    chunk_size: int = _DECOMPRESS_CHUNK_BYTES,
) -> tuple[bytes, int]:
    """Return up to ``max_bytes`` of decompressed data and the number of compressed bytes consumed."""
    decompressor = _COMPRESSIONS[compression][1]()
    output = bytearray()
    offset = 0
    try:
        while offset < len(stream) and len(output) < max_bytes and not decompressor.eof:
            chunk = stream[offset : offset + chunk_size]
            offset += len(chunk)
            output += decompressor.decompress(chunk, max_bytes - len(output))
    except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
        # The two-byte zlib header also occurs by chance, as in "x^2", in which case the output is garbage.
        if compression == "zlib":
            return b"", 0
        # A failed chunk loses all of its output, so retry byte by byte to recover data up to the corruption.
        if chunk_size > 1:
            return _decompress_with_limit(compression, stream, max_bytes, 1)
    return bytes(output), offset - len(decompressor.unused_data)


def _find_spans_by_row(texts: pa.Array, whole_matches: bool = False) -> dict[int, list]:
    raw = texts.cast(pa.large_binary())
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(raw, _PREFILTER_PATTERN)
    )
    spans = (
        find_secret_spans(text, whole_matches)
        for text in raw.take(candidate_rows).to_pylist()
    )
    return dict(zip(candidate_rows.to_pylist(), spans))


def _scan_batch(batch: pa.RecordBatch, whole_matches: bool) -> Columns:
    spans_by_row = _find_spans_by_row(batch["text"], whole_matches)
    return {
        "doc_id": batch["doc_id"],
        "spans": [spans_by_row.get(row, []) for row in range(len(batch))],
    }


def _redact_batch(batch: pa.RecordBatch, placeholder: str) -> Columns:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    for row, spans in _find_spans_by_row(batch["text"]).items():
        text, parts, cursor = texts[row].decode(), [], 0
        for _, start, end, _ in spans:
            if start > cursor or not parts:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        texts[row] = "".join([*parts, text[cursor:]])
    return {"text": texts, "others": batch["others"], "absent": batch["absent"]}
