import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from itertools import accumulate, pairwise

import pytest
import zstandard

from jotflow.llm import queries, secrets
from jotflow.llm.secrets import find_secrets, redact_secrets, find_secret_spans
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    LONG_TEXT,
    make_documents_df,
    read_sample_rows,
    with_edge_case_rows,
)

# All credentials in this file are dummy values for testing.
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
ASSIGNMENT = "password=not-a-real-one"


def percent(data):
    return "".join(f"%{byte:02X}" for byte in data).encode()


def make_compressed_encoder(compress):
    return lambda data: base64.b64encode(compress(data + b" " * 99))


ENCODERS = {
    ("url",): percent,
    ("unicode",): lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    ("base64",): base64.b64encode,
    ("url", "url", "base64"): lambda data: percent(
        percent(base64.urlsafe_b64encode(data))
    ),
    ("base64", "gzip"): make_compressed_encoder(gzip.compress),
    ("base64", "bzip2"): make_compressed_encoder(bz2.compress),
    ("base64", "xz"): make_compressed_encoder(lzma.compress),
    ("url", "zlib", "base64"): lambda data: percent(
        zlib.compress(base64.b64encode(data))
    ),
}


def find_reference_spans(text, whole_matches=False):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("layers", ENCODERS, ids="-".join)
def test_encoded_secret_maps_to_original_code_point_offsets(layers):
    encoded = ENCODERS[layers](ACCESS_KEY.encode())
    assert find_secret_spans("é🙂 ".encode() + encoded + b" end") == [
        ("access", 3, 3 + len(encoded), layers)
    ]


def test_span_covers_only_encoded_value():
    assert find_secret_spans(b"?q=token%3Dabc%2Fdef%26x") == [
        ("assign", 11, 20, ("url",))
    ]


def test_reports_decompression_bomb_without_expanding_it():
    bomb = base64.b64encode(gzip.compress(zstandard.compress(b" " * 200_000_000)))
    assert ("opaque", 0, len(bomb), ("base64", "gzip", "zstd")) in find_secret_spans(
        bomb
    )


def test_multiple_decompression_bombs_share_one_size_limit(monkeypatch):
    decoded_sizes = []
    original_inner = secrets._Layer.inner

    def spy_inner(layer, encoding, data, *args):
        decoded_sizes.append(len(data))
        return original_inner(layer, encoding, data, *args)

    monkeypatch.setattr(secrets._Layer, "inner", spy_inner)
    bombs = base64.b64encode(gzip.compress(zstandard.compress(b" " * 30_000_000) * 40))
    assert ("opaque", 0, len(bombs), ("base64", "gzip", "zstd")) in find_secret_spans(
        bombs
    )
    assert sum(decoded_sizes) < 30_000_000


@pytest.mark.parametrize(
    "name, compress",
    [
        ("gzip", gzip.compress),
        ("xz", lzma.compress),
        ("zstd", zstandard.ZstdCompressor(write_checksum=True).compress),
    ],
    ids=["gzip", "xz", "zstd"],
)
def test_detects_secret_in_stream_with_corrupt_trailer(name, compress):
    # Simulate corruption by overwriting the last four bytes of the stream.
    encoded = base64.b64encode(compress(ACCESS_KEY.encode() + b" " * 99)[:-4] + b"oops")
    assert ("access", 0, len(encoded), ("base64", name)) in find_secret_spans(encoded)


def test_concatenated_streams_get_separate_spans():
    streams = [
        percent(compress(ACCESS_KEY.encode() * 9))
        for compress in (gzip.compress, zstandard.compress, bz2.compress)
    ]
    spans = [
        span[1:3]
        for span in find_secret_spans(b"".join(streams) + b" and x^2 + x^3")
        if len(span[3]) == 2
    ]
    assert spans == list(pairwise(accumulate(map(len, streams), initial=0)))


@pytest.mark.parametrize(
    "quote", ['\\"', '\\\\\\"', "\\'", "&quot;", "&amp;quot;", "&apos;"]
)
def test_detects_assignment_with_escaped_quotes(quote):
    text = f"{{{quote}password{quote}: {quote}not-a-real-one{quote}}}"
    assert [
        text[start:end] for _, start, end, _ in find_secret_spans(text.encode())
    ] == ["not-a-real-one"]


def test_scan_terminates_when_layer_decodes_to_itself(monkeypatch):
    monkeypatch.setattr(
        secrets,
        "_unescaped",
        lambda layer: [layer.inner("url", layer.data, slice(None), slice(None))],
    )
    assert find_secret_spans(ACCESS_KEY.encode()) == [("access", 0, 20, ())]


def test_prefilter_has_no_false_negatives_and_plaintext_spans_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        *"Token apiKey API_KEY ſecret passwd AKIA ABCDEFGH 12 abcdef012345 xy %3D".split(),
        *"=:'\"é. \n",
    ]
    encoded_secrets = [
        encode(ASSIGNMENT.encode()).decode()
        for encode in (*ENCODERS.values(), make_compressed_encoder(zstandard.compress))
    ]
    encoded_secrets += [
        "\u200b".join(ACCESS_KEY),
        "".join(chr(ord(char) + 0xFEE0) for char in ACCESS_KEY),
    ]
    encoded_secrets += ["path/" + base64.b64encode(b"token=abcdef").decode()]
    encoded_secrets += [base64.encodebytes(f"{ACCESS_KEY:>70}".encode()).decode()]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
    rows = with_edge_case_rows(
        [*encoded_secrets, *random_texts, f"{LONG_TEXT} {ACCESS_KEY}"]
    )
    actual = find_secrets(make_documents_df(spark, rows)).collect()
    plaintext_spans = [
        (doc_id, [span[:3] for span in spans if not span[3]])
        for doc_id, spans in actual
    ]
    assert sorted(plaintext_spans, key=repr) == sorted(
        ((doc_id, find_reference_spans(text)) for doc_id, text in rows), key=repr
    )
    assert all(dict(actual)[doc_id] for doc_id in range(len(encoded_secrets)))


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    input_texts = [
        f"é token = '{'0f' * 20}' and {percent(ACCESS_KEY.encode()).decode()}.",
        ACCESS_KEY,
    ]
    expected_texts = ["é token = '[REDACTED]' and [REDACTED].", "[REDACTED]"]
    redacted_df = redact_secrets(
        make_documents_df(spark, with_edge_case_rows(input_texts))
    )
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        make_documents_df(spark, with_edge_case_rows(expected_texts))
    )


def test_assignment_findings_start_at_keyword(spark, tmp_path):
    # Map each text to its expected counts, plaintext spans, and the encoded spans listed after them.
    cases = {
        f"é🙂 {ASSIGNMENT}": ((1, 0, 0), "assign:3:26", ""),
        f'"API_Key" : "{ACCESS_KEY}"': ((1, 1, 0), "assign:1:33,access:13:33", ""),
        f"token={'0f' * 12}": ((1, 0, 1), "assign:0:30,hex:6:30", ""),
        f"{ASSIGNMENT} token%3Dabcdef": ((1, 0, 0), "assign:0:23", ",assign:24:38"),
        "password=short": ((0, 0, 0), "", ""),
        None: ((0, 0, 0), "", ""),
    }
    make_documents_df(spark, list(enumerate(cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(queries.secret_findings(spark, str(tmp_path))) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(plaintext_spans.encode()).hexdigest(),
            plaintext_spans + encoded_spans,
        )
        for doc_id, (counts, plaintext_spans, encoded_spans) in enumerate(
            cases.values()
        )
    ]


def test_sample_documents(spark, sample_dir):
    expected = []
    for doc_id, text, *_ in read_sample_rows(sample_dir):
        serialized_spans = ",".join(
            ":".join(map(str, span))
            for span in find_reference_spans(text, whole_matches=True)
        )
        counts = map(serialized_spans.count, ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted_rows(queries.secret_findings(spark, sample_dir)) == sorted(
        expected
    )


def test_empty_input(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []
