"""Exact substring deduplication using a radix sort of the corpus's suffixes, limited to the window length.

Suffixes that are still equal at that depth are exactly the repeated windows. Shuffling each suffix with its
window would shuffle hundreds of times the corpus size, so suffixes are grouped into segments:

- A window's anchor (minimizer) is the position of its byte n-gram with the lowest hash. Equal windows have
  equal anchors, and adjacent windows usually share one. A run of windows sharing an anchor forms a segment.
- A suffix's most significant radix digit is its core, the bytes at its anchor. Spark buckets the segments by
  core, and segments in singleton buckets are pruned before any text is shuffled.
- Tasks sort the suffixes in the remaining buckets, eight bytes at a time.
- An oversized bucket is salted into slices that are sorted separately. Its distinct segments are then split
  into shorter ones, whose windows share a longer core, and are rebucketed by that core.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, collect_list, pmod, struct, xxhash64

from jotflow.llm.arrays import (
    GOLDEN_RATIO,
    mark_first_occurrences,
    from_buffers,
    to_list_array,
    factorize,
    sizes_to_offsets,
    sizes_to_row_indices,
    slice_by_size,
    concat_ranges,
    row_sums,
    mark_run_starts,
    to_buffers,
)
from jotflow.llm.corpus import deduplicate_by_id, join_by_id, select_texts
from jotflow.llm.tasks import (
    MAX_BATCH_BYTES,
    Columns,
    map_partitions,
    map_texts,
    map_tiles,
    save,
    split_text_batches,
)
from jotflow.operators.skew import join_lookup

# Each row is a run of consecutive windows beginning at ``start``, with their anchor ``lead`` bytes after it.
# A null bucket marks windows that are confirmed duplicates.
_SEGMENTS_SCHEMA = (
    "doc_id bigint, start int, windows int, lead int, bucket bigint, content binary"
)
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"

_FAN_OUT = 8
_WINDOW_BATCH_SIZE = 1 << 15


def remove_repeated_substrings(
    docs: DataFrame, window: int = 400, tile_stretches: int = 1024
) -> DataFrame:
    """Remove repeated substrings of at least ``window`` bytes from the corpus.

    Returns one row per document: ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``window`` bytes that also occurs at another
    position in the same or any other document, overlapping or not. All occurrences are removed, so no
    tie-breaking is needed. Spans are maximal, with exclusive ends. They may split a multi-byte character, which
    is why ``kept`` is binary.

    Null texts are treated as empty, texts shorter than the window are unchanged, and long texts are searched in
    full. Document ids are handled by ``corpus.deduplicate_by_id``. Empty input returns an empty DataFrame.
    ``tile_stretches`` is the target number of segments per tile and affects only the execution plan.
    """
    if window < 1 or tile_stretches < 2:
        raise ValueError("window must be at least 1 and tile_stretches at least 2")
    texts = select_texts(deduplicate_by_id(docs))
    segments = save(
        map_partitions(texts, partial(_find_segments, window=window), _SEGMENTS_SCHEMA)
    )
    duplicate_runs = []
    for level in count(1):
        duplicate_runs.append(
            segments.filter("bucket IS NULL").select("doc_id", "start", "windows")
        )
        pending = segments.filter("bucket IS NOT NULL")
        if pending.isEmpty():
            break
        bucket_sizes = pending.groupBy("bucket").count().filter("count > 1")
        buckets = save(
            bucket_sizes.select(
                "bucket", ceil(col("count") / tile_stretches).alias("slices")
            )
        )
        candidates = join_lookup(pending, buckets, ["bucket"], spread_by="doc_id")
        if level == 1:
            candidates = _with_segment_content(candidates, texts, window)
        tile_key = xxhash64(
            "bucket", pmod(xxhash64("bucket", "doc_id", "start"), col("slices"))
        )
        sort_fn = partial(_sort_buckets, window=window, level=level)
        segments = save(
            map_tiles(
                candidates.withColumn("tile", tile_key), sort_fn, _SEGMENTS_SCHEMA
            )
        )
    runs = collect_list(struct("start", "windows")).alias("runs")
    runs_by_doc = reduce(DataFrame.union, duplicate_runs).groupBy("doc_id").agg(runs)
    return map_texts(
        join_by_id(texts, runs_by_doc, "left"),
        partial(_remove_spans, window=window),
        _CLEANED_SCHEMA,
    )


def mark_duplicate_prefixes(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first ``depth`` bytes match another suffix in the same group.

    Each pass sorts the groups by the next radix digit and splits them where it differs. Singleton groups are
    pruned, and groups whose digits are all equal skip the sort.
    """
    digits = _radix_digits(data, min(depth, 8))
    active = np.argsort(groups)
    is_group_start = mark_run_starts(groups[active])
    for offset in [*range(0, depth - 8, 8), max(depth - 8, 0)]:
        digit = digits[suffixes[active] + offset]
        is_split = mark_run_starts(digit) & ~is_group_start
        if is_split.any():
            group_ids = np.cumsum(is_group_start)
            to_sort = np.flatnonzero(
                np.isin(group_ids, group_ids[is_split], kind="table")
            )
            order = to_sort[np.lexsort((digit[to_sort], group_ids[to_sort]))]
            active[to_sort], digit[to_sort] = active[order], digit[order]
            is_group_start |= mark_run_starts(digit)
        has_match = ~(is_group_start & np.append(is_group_start[1:], True))
        active = active[has_match]
        is_group_start = is_group_start[has_match]
    is_duplicate = np.zeros(len(suffixes), bool)
    is_duplicate[active] = True
    return is_duplicate


def _radix_digits(data: np.ndarray, size: int) -> np.ndarray:
    """Read ``size`` bytes at each position as a big-endian integer, zero-padding past the end of the data."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=(1,)) >> np.uint64(
        64 - 8 * size
    )


def _core_size(window: int) -> int:
    return -(-window // 4)


def _with_segment_content(
    segments: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    segment_list = collect_list(
        struct("start", "windows", "lead", "bucket", "slices")
    ).alias("wanted")
    joined = join_by_id(texts, save(segments.groupBy("doc_id").agg(segment_list)))
    return map_texts(
        joined,
        partial(_extract_segments, window=window),
        f"{_SEGMENTS_SCHEMA}, slices bigint",
    )


def _find_segments(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Columns]:
    """Yield the segments of all texts, deduplicated map-side.

    Identical nearby segments, as in periodic text, are reported as duplicates here and only the first is bucketed.
    """
    core_size = _core_size(window)
    for batch in split_text_batches(batches):
        data, offsets = to_buffers(batch["text"])
        if len(data) < window:
            continue
        raw = data.tobytes()
        batch_doc_ids = batch["doc_id"].to_numpy()
        runs = np.concatenate(list(_find_anchored_runs(data, offsets, window)), axis=1)
        for chunk in slice_by_size(runs[1] + window, 8 * MAX_BATCH_BYTES):
            positions, n_windows, leads = runs[:, chunk]
            doc_indices = np.searchsorted(offsets, positions, "right") - 1
            doc_ids = batch_doc_ids[doc_indices]
            starts = positions - offsets[doc_indices]
            codes = factorize(
                pa.array(_slices(raw, positions, n_windows + window - 1), pa.binary())
            )
            is_duplicate = np.bincount(codes)[codes] > 1
            is_first = mark_first_occurrences(codes)
            yield _merge_adjacent_runs(
                doc_ids[is_duplicate], starts[is_duplicate], n_windows[is_duplicate]
            )
            cores = _slices(raw, (positions + leads)[is_first], core_size)
            yield {
                "doc_id": doc_ids[is_first],
                "start": starts[is_first],
                "windows": n_windows[is_first],
                "lead": leads[is_first],
                "bucket": np.fromiter(
                    map(xxhash.xxh3_64_intdigest, cores), np.uint64
                ).view(np.int64),
            }


def _find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield the position, window count and anchor offset of each run of windows sharing an anchor in one text."""
    core_size = _core_size(window)
    n_candidates = window - core_size + 1
    n_windows = len(data) - window + 1
    boundaries = np.concatenate([offsets, offsets - window + 1])
    for base in range(0, n_windows, _WINDOW_BATCH_SIZE):
        size = min(_WINDOW_BATCH_SIZE, n_windows - base)
        ngrams = _radix_digits(
            data[base : base + size + window - 1], min(core_size, 8)
        )[: size + n_candidates - 1]
        # Store the position in the low bits so the sliding minimum breaks hash ties by leftmost position.
        minimizers = (ngrams + np.uint64(1)) * GOLDEN_RATIO >> 32 << 32 | np.arange(
            len(ngrams), dtype=np.uint64
        )
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        is_run_start = mark_run_starts(minimizers)
        is_run_start[
            boundaries[(boundaries >= base) & (boundaries < base + size)] - base
        ] = True
        starts = np.flatnonzero(is_run_start)
        runs = np.array(
            [
                base + starts,
                np.diff(starts, append=size),
                minimizers[starts].astype(np.uint32) - starts,
            ]
        )
        yield runs[
            :, runs[0] + window <= offsets[np.searchsorted(offsets, runs[0], "right")]
        ]


def _extract_segments(batch: pa.RecordBatch, window: int) -> Columns:
    data, offsets = to_buffers(batch["text"])
    doc_indices = sizes_to_row_indices(batch["wanted"].value_lengths().to_numpy())
    segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
    positions = offsets[doc_indices] + segments["start"].to_numpy()
    sizes = segments["windows"].to_numpy() + window - 1
    columns = {
        "doc_id": batch["doc_id"].take(doc_indices),
        "content": _slices(data.tobytes(), positions, sizes),
    }
    return columns | dict(zip(segments.schema.names, segments.columns))


def _sort_buckets(batch: pa.RecordBatch, window: int, level: int) -> Iterator[Columns]:
    """Yield the duplicate windows in the batch, then split the segments of salted buckets for the next level."""
    doc_ids, starts, n_windows, leads = (
        batch[name].to_numpy() for name in ("doc_id", "start", "windows", "lead")
    )
    codes = factorize(batch["content"])
    is_duplicate = np.bincount(codes)[codes] > 1
    distinct_rows = np.flatnonzero(mark_first_occurrences(codes))
    yield _merge_adjacent_runs(
        doc_ids[is_duplicate], starts[is_duplicate], n_windows[is_duplicate]
    )

    # Sort each distinct segment once. Windows within a segment have different anchor offsets, so they cannot match.
    buckets = factorize(batch["bucket"].take(distinct_rows)).astype(np.int64)
    shares_bucket = np.bincount(buckets)[buckets] > 1
    rows = distinct_rows[shares_bucket]
    segment_indices = np.repeat(rows, n_windows[rows])
    shifts = concat_ranges(0, n_windows[rows])
    data, offsets = to_buffers(batch["content"])
    groups = (
        np.repeat(buckets[shares_bucket], n_windows[rows]) * window
        + leads[segment_indices]
        - shifts
    )
    is_match = (
        mark_duplicate_prefixes(data, offsets[segment_indices] + shifts, groups, window)
        & ~is_duplicate[segment_indices]
    )
    segment_indices = segment_indices[is_match]
    shifts = shifts[is_match]
    yield _merge_adjacent_runs(
        doc_ids[segment_indices], starts[segment_indices] + shifts, np.ones_like(shifts)
    )

    pending_rows = distinct_rows[batch["slices"].to_numpy()[distinct_rows] > 1]
    yield _split_segments(batch.take(pending_rows), window, level)


def _split_segments(batch: pa.RecordBatch, window: int, level: int) -> Columns:
    """Split segments where the anchor offset crosses a multiple of this level's bin width, and rebucket the parts.

    All windows whose anchor offset (``lead``) falls in one bin cover a common byte range around their anchor.
    That range is the new core, which spans the whole window once the bin width reaches 1.
    """
    max_lead = window - _core_size(window)
    bin_width = -(-(max_lead + 1) // _FAN_OUT**level)
    starts, n_windows, leads = (
        batch[name].to_numpy() for name in ("start", "windows", "lead")
    )
    last_leads = leads - n_windows + 1
    n_parts = leads // bin_width - last_leads // bin_width + 1
    segment_indices = sizes_to_row_indices(n_parts)
    bin_min = concat_ranges(last_leads // bin_width, n_parts) * bin_width
    bin_max = np.minimum(bin_min + bin_width - 1, max_lead)
    new_leads = np.minimum(leads[segment_indices], bin_max)
    new_n_windows = new_leads - np.maximum(last_leads[segment_indices], bin_min) + 1
    data, offsets = to_buffers(batch["content"])
    raw = data.tobytes()
    anchors = offsets[segment_indices] + leads[segment_indices]
    cores = _slices(raw, anchors - bin_min, window - (bin_max - bin_min))
    seeds = bin_min + level * window
    return {
        "doc_id": batch["doc_id"].take(segment_indices),
        "start": (starts + leads)[segment_indices] - new_leads,
        "windows": new_n_windows,
        "lead": new_leads,
        "bucket": np.fromiter(
            map(xxhash.xxh3_64_intdigest, cores, seeds.tolist()), np.uint64
        ).view(np.int64),
        "content": _slices(raw, anchors - new_leads, new_n_windows + window - 1),
    }


def _remove_spans(batch: pa.RecordBatch, window: int) -> Columns:
    data, offsets = to_buffers(batch["text"])
    doc_indices = sizes_to_row_indices(
        batch["runs"].value_lengths().fill_null(0).to_numpy()
    )
    starts, n_windows = (
        field.to_numpy() for field in batch["runs"].flatten().flatten()
    )
    order = np.argsort(offsets[doc_indices] + starts)
    starts = (offsets[doc_indices] + starts)[order]
    ends = np.maximum.accumulate(starts + n_windows[order] + window - 1)
    is_span_start = mark_run_starts(doc_indices)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    doc_indices = doc_indices[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    span_offsets = sizes_to_offsets(np.bincount(doc_indices, minlength=len(batch)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": to_list_array(spans, span_offsets),
        "kept": from_buffers(
            data[keep_mask], offsets - sizes_to_offsets(ends - starts)[span_offsets]
        ),
    }


def _merge_adjacent_runs(
    doc_ids: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
) -> Columns:
    """Merge contiguous runs of duplicate windows in the same document, returning one row per merged run."""
    is_run_start = mark_run_starts(doc_ids)
    is_run_start[1:] |= starts[1:] != (starts + n_windows)[:-1]
    offsets = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    return {
        "doc_id": doc_ids[is_run_start],
        "start": starts[is_run_start],
        "windows": row_sums(n_windows, offsets),
    }


def _slices(raw: bytes, starts: np.ndarray, sizes: np.ndarray | int) -> list[bytes]:
    return [
        raw[start:end] for start, end in zip(starts.tolist(), (starts + sizes).tolist())
    ]
