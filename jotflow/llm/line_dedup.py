"""Near-duplicate line removal using an exact set-similarity join.

The join follows Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
With each line's words sorted by ascending frequency, similar lines must share a word in their prefixes.
Each prefix word is a blocking key. Within a block, length, positional and bitmap filters (Sandes, Teodoro
and Melo, 2020) prune nearly every pair, and the remaining candidates are verified on their full word sets.
When a word is too frequent to be selective, lines are blocked on word pairs from a longer prefix instead.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    lit,
    min_by,
    pmod,
    posexplode,
    split,
    struct,
    xxhash64,
)

from jotflow.llm.arrays import (
    TokenizedTexts,
    from_buffers,
    to_list_array,
    mix64,
    sizes_to_offsets,
    sizes_to_row_indices,
    slice_by_size,
    concat_ranges,
    mark_run_starts,
    set_fingerprints,
    sorted_unique_pairs,
    split_lines,
    to_buffers,
)
from jotflow.llm.corpus import deduplicate_by_id, join_by_id, select_texts
from jotflow.llm.tasks import (
    Columns,
    assign_grid_tiles,
    map_partitions,
    map_texts,
    map_tiles,
    save,
    split_text_batches,
)
from jotflow.operators.relational import with_computed_columns
from jotflow.operators.skew import join_lookup

_LINE_KEY = ["doc_id", "line_no"]
_SET_BASE_SCHEMA = "doc_id bigint, line_no int, size int, bitmap binary"
_LINE_SETS_SCHEMA = (
    f"{_SET_BASE_SCHEMA}, prefix_size int, rarest array<bigint>, fingerprint binary"
)
_ENTRIES_SCHEMA = f"{_SET_BASE_SCHEMA}, block bigint, rest int"
_CANDIDATES_SCHEMA = (
    "doc_id bigint, line_no int, earlier_doc bigint, earlier_line int, difference int"
)
_CANDIDATE_GROUPS_SCHEMA = (
    "tile bigint, lines array<struct<doc_id: bigint, line_no: int, is_probe: boolean>>"
)
_CLEANED_SCHEMA = "doc_id bigint, n_lines bigint, removed_lines array<int>, text string"

_COUNTER_SHARDS = 256
_MAX_BITMAP_WORDS = 32
_PAIR_BATCH_SIZE = 1 << 20


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    counter_bits: int = 22,
    tile_lines: int = 1024,
) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus.

    Returns one row per document: ``doc_id``, ``n_lines``, ``removed_lines`` (zero-based) and the remaining ``text``.

    Texts are split on line feeds, and each line is compared as a set of ASCII-lowercased words. A line is
    removed if its Jaccard similarity with any earlier line, ordered by ``doc_id`` and line number, is at
    least the threshold, even if that earlier line is also removed. There are no false negatives.

    Lines without words are always kept, null text becomes an empty string, and lines are never truncated.
    Ids are handled by ``corpus.deduplicate_by_id``. Empty input produces empty output.

    Args:
        counter_bits: Word frequencies are counted in ``2 ** counter_bits`` hashed counters, which are
            broadcast at one byte each. More counters make the join faster and never change its result.
        tile_lines: Approximate number of lines of a block that a task compares at once. Affects only the
            execution plan.
    """
    similarity = Fraction(threshold).limit_denominator(10_000)
    texts = select_texts(deduplicate_by_id(docs))
    rarity = docs.sparkSession.sparkContext.broadcast(
        _compute_frequency_classes(texts, counter_bits)
    )
    lines = map_texts(
        texts,
        partial(_build_line_sets, rarity=rarity, similarity=similarity),
        _LINE_SETS_SCHEMA,
    )

    # Deduplicate identical word sets: only the first line can be kept, and it represents the rest in the join.
    first_line = F.min(struct(*lines.drop("fingerprint").columns)).alias("first")
    line_sets = save(lines.groupBy("fingerprint").agg(first_line).select("first.*"))
    retained_lines = line_sets.join(
        _find_near_duplicate_lines(line_sets, texts, similarity, tile_lines),
        _LINE_KEY,
        "left_anti",
    )
    retained_by_doc = retained_lines.groupBy("doc_id").agg(
        collect_list("line_no").alias("staying")
    )
    return map_texts(
        join_by_id(texts, retained_by_doc, "left"), _rebuild_texts, _CLEANED_SCHEMA
    )


def _compute_frequency_classes(texts: DataFrame, counter_bits: int) -> np.ndarray:
    """Return the log-scaled word frequency of each hashed counter."""
    counts = map_partitions(
        texts,
        partial(_count_words, bits=counter_bits),
        "shard int, slots binary, counts binary",
    )
    merge_fn = partial(_merge_counts, bits=counter_bits)
    classes = np.zeros(
        (_COUNTER_SHARDS, (1 << counter_bits) // _COUNTER_SHARDS), np.uint8
    )
    for shard, values in map_partitions(
        counts.repartition("shard"), merge_fn, "shard int, classes binary"
    ).collect():
        classes[shard] = np.frombuffer(values, np.uint8)
    return classes.ravel()


def _find_near_duplicate_lines(
    line_sets: DataFrame, texts: DataFrame, similarity: Fraction, tile_lines: int
) -> DataFrame:
    """Return the keys of lines that are similar to an earlier line.

    One match is enough, so the first pass verifies only each line's best candidate, and in an oversized block
    searches only the line's own slice. This resolves a cluster of similar lines in linear time. The second pass
    verifies all candidates of the unresolved lines: those whose best candidate failed, and those in oversized
    blocks. It emits only the lines involved in a candidate pair in each tile, never the pairs themselves.
    """
    entries = _explode_prefixes(line_sets)
    oversized_blocks = _find_oversized_blocks(line_sets, tile_lines)
    slice_no = pmod(xxhash64("block", *_LINE_KEY), col("slices"))
    sliced = join_lookup(
        entries, oversized_blocks, ["block"], "left", spread_by="doc_id"
    )
    sliced = sliced.withColumn("tile", xxhash64("block", slice_no)).drop(
        "block", "slices"
    )
    earlier_key = struct("earlier_doc", "earlier_line")
    best_candidates = save(
        map_tiles(
            sliced,
            partial(_select_best_candidates, similarity=similarity),
            _CANDIDATES_SCHEMA,
        )
        .groupBy(*_LINE_KEY)
        .agg(
            min_by(earlier_key, "difference").alias("best"),
            (F.min(earlier_key) != F.max(earlier_key)).alias("has_more"),
        )
        .select(*_LINE_KEY, "best.*", "has_more")
    )
    unpivot_expr = "stack(2, doc_id, line_no, true, earlier_doc, earlier_line, false) AS (doc_id, line_no, is_probe)"
    matched = _verify_candidates(
        best_candidates.withColumn("tile", xxhash64(*_LINE_KEY)).selectExpr(
            "tile", unpivot_expr
        ),
        texts,
        similarity,
    )

    unresolved = save(
        best_candidates.filter("has_more")
        .select(_LINE_KEY)
        .join(matched, _LINE_KEY, "left_anti")
    )
    unresolved_entries = save(
        _explode_prefixes(line_sets.join(unresolved, _LINE_KEY, "left_semi")).join(
            oversized_blocks, "block", "left_anti"
        )
    )
    hot_key_lines = (
        join_lookup(entries, oversized_blocks, ["block"], spread_by="doc_id")
        .groupBy(*_LINE_KEY)
        .agg(F.max("rest").alias("rest"))
    )
    word_pair_fn = partial(_build_word_pair_entries, similarity=similarity)
    pair_entries = save(
        map_partitions(
            line_sets.join(hot_key_lines.hint("shuffle_hash"), _LINE_KEY),
            word_pair_fn,
            _ENTRIES_SCHEMA,
        )
    )
    probes = save(
        unresolved_entries.unionByName(
            pair_entries.join(matched, _LINE_KEY, "left_anti")
        )
    )
    if probes.isEmpty():
        return matched
    probe_blocks = unresolved_entries.select("block").distinct()
    targets = join_lookup(
        entries, probe_blocks, ["block"], "left_semi", spread_by="doc_id"
    ).unionByName(pair_entries)
    tiling_columns = {"member": xxhash64(*_LINE_KEY), "weight": lit(1)}
    tiles = assign_grid_tiles(
        probes.withColumns(tiling_columns),
        targets.withColumns(tiling_columns),
        tile_lines // 2,
    ).drop("member")

    # Similar lines share many blocks. Merge tiles with the same first probe and target to verify them only once.
    candidate_groups = map_tiles(
        tiles,
        partial(_group_candidates, similarity=similarity),
        _CANDIDATE_GROUPS_SCHEMA,
    ).groupBy("tile")
    remaining = save(
        candidate_groups.agg(inline(array_distinct(flatten(collect_list("lines")))))
    )
    return (
        matched
        if remaining.isEmpty()
        else matched.union(_verify_candidates(remaining, texts, similarity))
    )


def _explode_prefixes(line_sets: DataFrame) -> DataFrame:
    """Explode each line's prefix into one row per word. ``rest`` counts the line's words from that position on."""
    prefix = F.slice("rarest", 1, col("prefix_size"))
    entries = line_sets.select(
        *_LINE_KEY, "size", "bitmap", posexplode(prefix).alias("position", "block")
    )
    return entries.withColumn("rest", col("size") - col("position")).drop("position")


def _find_oversized_blocks(line_sets: DataFrame, tile_lines: int) -> DataFrame:
    """Return the blocks larger than a tile and how many ``slices`` each needs. A sampled estimate is sufficient."""
    sample_fraction = min(1.0, 64 / tile_lines)
    block_sizes = (
        _explode_prefixes(line_sets.sample(sample_fraction, seed=0))
        .groupBy("block")
        .count()
    )
    return save(
        block_sizes.select(
            "block", ceil(col("count") / sample_fraction / tile_lines).alias("slices")
        ).filter("slices > 1")
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the probes that are similar to an earlier line in the same tile."""
    line_nos_by_doc = tiles.groupBy("doc_id").agg(
        collect_set("line_no").alias("wanted")
    )
    split_docs = with_computed_columns(
        join_by_id(texts, line_nos_by_doc), lines=split("text", "\n")
    )
    lines = save(
        split_docs.selectExpr(
            "doc_id",
            "inline(transform(wanted, n -> struct(n AS line_no, lines[n] AS text)))",
        )
    )
    tiles_with_text = join_lookup(tiles, lines, _LINE_KEY, spread_by="tile")
    return save(
        map_tiles(
            tiles_with_text,
            partial(_verify_batch, similarity=similarity),
            "doc_id bigint, line_no int",
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[Columns]:
    counters = np.zeros(1 << bits, np.float32)
    for batch in split_text_batches(batches):
        words = TokenizedTexts(pc.ascii_lower(batch["text"]))
        np.add.at(
            counters,
            words.hashes % len(counters),
            np.bincount(words.ids).astype(np.float32),
        )
    shards = {
        shard: counts
        for shard, counts in enumerate(np.split(counters, _COUNTER_SHARDS))
        if counts.any()
    }
    yield {
        "shard": list(shards),
        "slots": [np.packbits(counts > 0).tobytes() for counts in shards.values()],
        "counts": [counts[counts > 0].tobytes() for counts in shards.values()],
    }


def _merge_counts(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros((1 << bits) // _COUNTER_SHARDS))
    for batch in batches:
        for shard, slots, counts in zip(*batch.to_pydict().values()):
            nonzero_slots = np.flatnonzero(
                np.unpackbits(np.frombuffer(slots, np.uint8))
            )
            totals[shard][nonzero_slots] += np.frombuffer(counts, np.float32)
    classes = [
        (5 * np.log2(1 + counts)).astype(np.uint8).tobytes()
        for counts in totals.values()
    ]
    yield {"shard": list(totals), "classes": classes}


def _build_line_sets(
    batch: pa.RecordBatch, rarity: Broadcast, similarity: Fraction
) -> Columns:
    lines, line_counts = split_lines(pc.ascii_lower(batch["text"]))
    words = TokenizedTexts(lines)
    hash_order = np.argsort(words.hashes)
    frequency_order = hash_order[
        np.argsort(
            rarity.value[words.hashes[hash_order] % len(rarity.value)], kind="stable"
        )
    ]
    ranks = np.empty_like(frequency_order)
    ranks[frequency_order] = np.arange(len(ranks))
    line_indices, sorted_ranks = sorted_unique_pairs(words.owners, ranks[words.ids])
    hashes = words.hashes[frequency_order][sorted_ranks]

    offsets = np.append(
        np.flatnonzero(mark_run_starts(line_indices)), len(line_indices)
    )
    nonblank_lines = line_indices[offsets[:-1]]
    sizes = np.diff(offsets)
    prefix_sizes = sizes - _min_overlap(sizes, similarity) + 1
    extended_sizes = prefix_sizes + _word_class_counts(sizes, similarity)
    return {
        "doc_id": batch["doc_id"].take(
            sizes_to_row_indices(line_counts)[nonblank_lines]
        ),
        "line_no": concat_ranges(0, line_counts)[nonblank_lines],
        "size": sizes,
        "fingerprint": set_fingerprints(hashes, offsets),
        "bitmap": _build_bitmaps(hashes, sizes),
        "prefix_size": prefix_sizes,
        "rarest": to_list_array(
            hashes[concat_ranges(offsets[:-1], extended_sizes)].view(np.int64),
            sizes_to_offsets(extended_sizes),
        ),
    }


def _min_overlap(sizes: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Return each set's minimum overlap with a similar set, which is also the minimum size of a similar set."""
    return -(-sizes * similarity.numerator // similarity.denominator)


def _word_class_counts(sizes: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Return the number of word hash classes for each set size.

    This is a power of two near half the prefix size and below the minimum overlap, or 0.
    It is non-decreasing in the set size.
    """
    overlap = _min_overlap(sizes, similarity)
    _, bits = np.frexp(
        np.minimum(np.maximum((sizes - overlap + 1) // 2, 1), overlap - 1)
    )
    return 1 << bits.astype(np.int64) >> 1


def _build_word_pair_entries(
    batches: Iterator[pa.RecordBatch], similarity: Fraction
) -> Iterator[Columns]:
    """Yield entries whose blocking key is a pair of words, both among the line's last ``rest`` words.

    With prefixes extended by m words, similar lines share m + 1 prefix words. If words are hashed into m classes,
    two of these fall in the same class. Pairs within a class therefore suffice, at about three per prefix word.
    The smaller line determines m. When m can be 0, each word is also paired with itself.
    """
    for batch in batches:
        sizes, suffix_sizes = (
            batch[name].to_numpy().astype(np.int64) for name in ("size", "rest")
        )
        extended_sizes = batch["rarest"].value_lengths().to_numpy()
        starts = sizes - suffix_sizes
        line_indices, positions = sizes_to_row_indices(
            extended_sizes - starts
        ), concat_ranges(starts, extended_sizes - starts)
        word_hashes = (
            batch["rarest"]
            .flatten()
            .to_numpy()[sizes_to_offsets(extended_sizes)[line_indices] + positions]
        )
        min_class_counts = _word_class_counts(
            _min_overlap(sizes, similarity), similarity
        )[line_indices]
        class_keys = line_indices << 32 | word_hashes >> 32 & np.maximum(
            min_class_counts - 1, 0
        )
        order = np.argsort(class_keys, kind="stable")
        pair_starts = np.arange(len(order)) + (min_class_counts[order] > 0)
        pair_counts = (
            np.searchsorted(class_keys[order], class_keys[order], "right") - pair_starts
        )
        left, right = (
            order[sizes_to_row_indices(pair_counts)],
            order[concat_ranges(pair_starts, pair_counts)],
        )

        # Up to m - 1 shared words may precede the pair.
        skipped_counts = np.maximum(
            positions[left]
            - np.maximum(_word_class_counts(sizes, similarity) - 1, 0)[
                line_indices[left]
            ],
            0,
        )
        yield {
            name: batch[name].take(line_indices[left])
            for name in (*_LINE_KEY, "size", "bitmap")
        } | {
            "block": mix64(word_hashes.view(np.uint64))[left].view(np.int64)
            ^ word_hashes[right],
            "rest": sizes[line_indices[left]] - skipped_counts,
        }


def _build_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an XOR bitmap for each word set.

    Each word flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of their
    sets' symmetric difference. A bitmap has about one bit per word. Its length is a power of two so that it can
    be folded to match any shorter bitmap.
    """
    bits = np.clip(
        1 << np.ceil(np.log2(sizes)).astype(np.int64), 64, 64 * _MAX_BITMAP_WORDS
    )
    offsets = sizes_to_offsets(bits)
    bit_positions = np.repeat(offsets[:-1], sizes) + (
        (hashes >> 32).view(np.int64) & np.repeat(bits - 1, sizes)
    )
    parity = np.bincount(bit_positions, minlength=offsets[-1]).astype(np.uint8) & 1
    return from_buffers(np.packbits(parity), offsets // 8)


def _select_best_candidates(
    batch: pa.RecordBatch, similarity: Fraction
) -> Iterator[Columns]:
    """Yield each line's two closest earlier candidates by bitmap Hamming distance, per chunk of pairs."""
    doc_ids = batch["doc_id"].to_numpy()
    line_nos = batch["line_no"].to_numpy()
    for later, earlier, distances in _ordered_candidate_pairs(batch, similarity):
        pairs = np.array(
            [
                doc_ids[later],
                line_nos[later],
                distances,
                doc_ids[earlier],
                line_nos[earlier],
            ]
        )
        pairs = pairs[:, np.lexsort(pairs[::-1])]
        pairs = pairs[:, mark_run_starts(*pairs)]
        group_starts = np.flatnonzero(mark_run_starts(*pairs[:2]))
        pairs = pairs[
            :, concat_ranges(0, np.diff(group_starts, append=pairs.shape[1])) < 2
        ]
        yield dict(
            zip(
                [*_LINE_KEY, "difference", "earlier_doc", "earlier_line"],
                np.ascontiguousarray(pairs),
            )
        )


def _group_candidates(batch: pa.RecordBatch, similarity: Fraction) -> Iterator[Columns]:
    """Group the probes and targets of each tile's candidate pairs, keyed by a hash of the first probe and target."""
    is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
    in_pair = np.zeros(len(batch), bool)
    for later, earlier, _ in _ordered_candidate_pairs(batch, similarity):
        is_candidate = is_probe[later] & ~is_probe[earlier]
        in_pair[later[is_candidate]] = in_pair[earlier[is_candidate]] = True
    rows = batch.filter(in_pair).sort_by(
        [(name, "ascending") for name in ("tile", "is_probe", *_LINE_KEY)]
    )
    run_starts = np.flatnonzero(
        mark_run_starts(rows["is_probe"].to_numpy(zero_copy_only=False))
    )
    doc_ids, line_nos = (
        rows[name].to_numpy()[run_starts].astype(np.uint64) for name in _LINE_KEY
    )
    first_key_hashes = mix64(doc_ids) + line_nos
    yield {
        "tile": (mix64(first_key_hashes[::2]) + first_key_hashes[1::2]).view(np.int64),
        "lines": to_list_array(
            rows.select([*_LINE_KEY, "is_probe"]).to_struct_array(),
            np.append(run_starts[::2], len(rows)),
        ),
    }


def _ordered_candidate_pairs(
    batch: pa.RecordBatch, similarity: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the pairs from ``_find_candidate_pairs`` with the later line first, excluding self-pairs."""
    doc_ids = batch["doc_id"].to_numpy()
    line_nos = batch["line_no"].to_numpy()
    for left, right, distances in _find_candidate_pairs(batch, similarity):
        same_doc = doc_ids[left] == doc_ids[right]
        is_later = np.where(
            same_doc, line_nos[left] > line_nos[right], doc_ids[left] > doc_ids[right]
        )
        is_distinct = ~same_doc | (line_nos[left] != line_nos[right])
        yield np.where(is_later, left, right)[is_distinct], np.where(
            is_later, right, left
        )[is_distinct], distances[is_distinct]


def _find_candidate_pairs(
    batch: pa.RecordBatch, similarity: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices and bitmap Hamming distances of the candidate pairs within each tile."""
    numerator, denominator = similarity.as_integer_ratio()
    tile_keys = np.cumsum(mark_run_starts(batch["tile"].to_numpy())) << 32
    order = np.argsort(tile_keys + batch["size"].to_numpy())
    sizes, suffix_sizes = (
        batch[name].to_numpy()[order].astype(np.int64) for name in ("size", "rest")
    )
    bitmap_levels = _fold_bitmaps(batch["bitmap"].take(order))

    # Similar sets overlap in at least numerator / (numerator + denominator) of their summed sizes, and in no more
    # than either suffix size. For the smaller set, this positional filter bounds the other set's size and subsumes
    # the length filter.
    max_sizes = suffix_sizes * (numerator + denominator) // numerator - sizes
    rows = np.arange(len(sizes))
    pair_counts = np.maximum(
        np.searchsorted(tile_keys + sizes, tile_keys + max_sizes, "right") - rows - 1, 0
    )
    for chunk in slice_by_size(pair_counts, _PAIR_BATCH_SIZE):
        smaller = np.repeat(rows[chunk], pair_counts[chunk])
        larger = concat_ranges(rows[chunk] + 1, pair_counts[chunk])
        is_candidate = (
            suffix_sizes[larger] * (numerator + denominator)
            >= (sizes[smaller] + sizes[larger]) * numerator
        )
        smaller = smaller[is_candidate]
        larger = larger[is_candidate]
        distances = np.zeros(len(smaller), np.int64)
        for indices, bitmaps in bitmap_levels:
            eligible = np.flatnonzero(indices[smaller] >= 0)
            distances[eligible] = np.bitwise_count(
                bitmaps[indices[smaller[eligible]]] ^ bitmaps[indices[larger[eligible]]]
            ).sum(axis=1)
            is_candidate = distances * (numerator + denominator) <= (
                sizes[smaller] + sizes[larger]
            ) * (denominator - numerator)
            smaller = smaller[is_candidate]
            larger = larger[is_candidate]
            distances = distances[is_candidate]
        yield order[smaller], order[larger], distances


def _fold_bitmaps(bitmaps: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """XOR-fold the bitmaps to each power-of-two width, from narrowest to widest.

    Each level holds every row's index into the folded bitmaps (-1 if its bitmap is too short) and those bitmaps.
    """
    data, offsets = to_buffers(bitmaps)
    words = data.view(np.uint64)
    widths = np.diff(offsets) // 8
    levels, width = [], 1
    while (is_wide_enough := widths >= width).any():
        stacked = words[np.repeat(is_wide_enough, widths)].reshape(-1, width)
        folded = np.bitwise_xor.reduceat(
            stacked, sizes_to_offsets(widths[is_wide_enough] // width)[:-1]
        )
        levels.append(
            (np.where(is_wide_enough, np.cumsum(is_wide_enough) - 1, -1), folded)
        )
        width *= 2
    return levels


def _verify_batch(batch: pa.RecordBatch, similarity: Fraction) -> Iterator[Columns]:
    numerator, denominator = similarity.as_integer_ratio()

    def are_similar(left: set[bytes], right: set[bytes]) -> bool:
        return (
            len(left & right) * (numerator + denominator)
            >= (len(left) + len(right)) * numerator
        )

    line_keys = list(zip(*(batch[name].to_pylist() for name in _LINE_KEY)))
    is_probe = batch["is_probe"].to_pylist()
    texts = pc.ascii_lower(batch["text"]).cast(pa.binary()).to_pylist()
    matched = np.zeros(len(batch), bool)
    for _, rows in groupby(enumerate(batch["tile"].to_pylist()), itemgetter(1)):
        word_sets = {row: set(texts[row].split()) for row, _ in rows}
        for row in filter(is_probe.__getitem__, word_sets):
            matched[row] = any(
                line_keys[other] < line_keys[row]
                and are_similar(word_sets[row], word_sets[other])
                for other in word_sets
            )
    yield {name: batch[name].filter(matched) for name in _LINE_KEY}


def _rebuild_texts(batch: pa.RecordBatch) -> Columns:
    lines, line_counts = split_lines(batch["text"])
    keep_mask = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() == 0
    list_lengths = batch["staying"].value_lengths().fill_null(0).to_numpy()
    keep_mask[
        np.repeat(sizes_to_offsets(line_counts)[:-1], list_lengths)
        + batch["staying"].flatten().to_numpy()
    ] = True
    retained_counts = np.bincount(
        sizes_to_row_indices(line_counts)[keep_mask], minlength=len(batch)
    )
    return {
        "doc_id": batch["doc_id"],
        "n_lines": line_counts,
        "removed_lines": to_list_array(
            concat_ranges(0, line_counts)[~keep_mask],
            sizes_to_offsets(line_counts - retained_counts),
        ),
        "text": pc.binary_join(
            to_list_array(lines.filter(keep_mask), sizes_to_offsets(retained_counts)),
            pa.scalar("\n", lines.type),
        ),
    }
