"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Candidate pairs are never materialized as rows. LSH buckets with the same minimum document id are merged into
a block. Each task receives the texts of a block, or of a bounded part of one, intersects their full shingle
sets and emits at most one edge per document.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    struct,
    xxhash64,
)

from jotflow.llm.arrays import (
    GOLDEN_RATIO,
    TokenizedTexts,
    mark_first_occurrences,
    to_list_array,
    mix64,
    factorize_rows,
    sizes_to_offsets,
    slice_by_size,
    row_sums,
    mark_run_starts,
    set_fingerprints,
    sorted_unique_pairs,
)
from jotflow.llm.corpus import deduplicate_by_id, join_by_id, select_texts
from jotflow.llm.tasks import (
    MAX_BATCH_BYTES,
    Columns,
    assign_grid_tiles,
    map_texts,
    map_tiles,
    save,
)
from jotflow.operators.graph import connected_components
from jotflow.operators.skew import join_lookup

# Minimum document weight, in shingles. This bounds a tile's document count as well as its text size.
_MIN_WEIGHT = 1024
_EMPTY_BIN = ~np.uint64(0)


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_width: int = 6,
    tile_documents: int = 512,
) -> DataFrame:
    """Cluster near-duplicate documents and mark one per cluster to keep.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    A document's shingles are its distinct n-grams of ``shingle_words`` ASCII-lowercased words, or its whole
    word sequence if that is shorter. Two documents share an edge if the Jaccard similarity of their shingle sets
    is at least the threshold. ``component_id`` is the smallest id in the connected component, and that document
    is kept.

    Every edge is verified on the full sets. An edge of similarity s is missed with a probability of about
    ``(1 - s ** band_width) ** bands``: by default 6e-5 at 0.8, 3e-7 at 0.85 and 3e-11 at 0.9.

    Null, empty and blank texts never match, and texts are never truncated. Ids are handled by
    ``corpus.deduplicate_by_id``. Empty input produces empty output. ``tile_documents`` affects only the
    execution plan.
    """
    similarity = Fraction(threshold).limit_denominator(10_000)
    texts = select_texts(deduplicate_by_id(docs))
    sketch_fn = partial(
        _compute_band_keys,
        shingle_words=shingle_words,
        bands=bands,
        band_width=band_width,
    )
    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>"
    )
    sketches = save(map_texts(texts, sketch_fn, schema))

    # Deduplicate identical shingle sets: only the document with the smallest id takes part in the search.
    aggregations = F.min("doc_id").alias("member"), *(
        first(name).alias(name) for name in ("n_shingles", "buckets")
    )
    distinct_sets = save(
        sketches.filter("n_shingles > 0").groupBy("fingerprint").agg(*aggregations)
    )
    blocks = _merge_buckets(distinct_sets)
    candidate_texts = save(
        join_by_id(texts, blocks.selectExpr("member AS doc_id"), "left_semi").toDF(
            "member", "text"
        )
    )
    components = _CandidateVerifier(
        candidate_texts, similarity, shingle_words, tile_documents * _MIN_WEIGHT
    ).components(blocks)

    component_lookup = _with_component_id(
        distinct_sets.select("fingerprint", "member"), components
    ).select("fingerprint", "component_id")
    clustered = join_lookup(
        sketches.drop("buckets"),
        save(component_lookup),
        ["fingerprint"],
        "left",
        spread_by="doc_id",
    )
    clustered = clustered.select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )
    return clustered.withColumn("kept", col("doc_id") == col("component_id"))


def compute_similarity_sketches(
    hashes: np.ndarray, set_indices: np.ndarray, n_sets: int, n_bins: int
) -> np.ndarray:
    """Compute sketches for ``n_sets`` sets, given each element's hash and set index.

    In each of the first ``n_bins`` rounds, every element is hashed to a bin, and a bin keeps the minimum value
    from the first round that hits it. Another ``n_bins`` rounds assign all elements to each bin in turn, so that
    every bin is filled. A set is skipped once its sketch is full, which takes one round for a large set. Two
    sketches agree in a bin with probability equal to the sets' Jaccard similarity, and the number of such bins
    obeys Chernoff bounds. See Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (2017).
    """
    sketches = np.full((n_sets, n_bins), _EMPTY_BIN)
    unfilled = np.bincount(set_indices, minlength=n_sets) > 0
    for round_no, seed in enumerate(
        np.arange(1, 2 * n_bins + 1, dtype=np.uint64) * GOLDEN_RATIO
    ):
        if not len(hashes):
            break
        seeded_hashes = mix64(hashes + seed)
        bins = (
            ((seeded_hashes >> 44) * np.uint64(n_bins) >> 20).view(np.int64)
            if round_no < n_bins
            else round_no - n_bins
        )
        values = seeded_hashes & np.uint64((1 << 44) - 1) | np.uint64(round_no << 44)
        np.minimum.at(sketches.ravel(), set_indices * n_bins + bins, values)
        unfilled[unfilled] = sketches[unfilled].max(axis=1) == _EMPTY_BIN
        is_active = unfilled[set_indices]
        hashes = hashes[is_active]
        set_indices = set_indices[is_active]
    return sketches


class _ShingleSets:
    """The distinct shingles of each text in a batch, dictionary-encoded so that equal shingles share an id."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        self._words = TokenizedTexts(pc.ascii_lower(texts))
        starts, windows = self._words.windows(shingle_words)
        shingle_ids = factorize_rows(windows)
        self._shingles = windows[mark_first_occurrences(shingle_ids)]
        self.owners, self.numbers = sorted_unique_pairs(
            self._words.owners[starts], shingle_ids
        )
        self.sizes = np.bincount(self.owners, minlength=len(texts))
        self.offsets = sizes_to_offsets(self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each shingle id. A shingle's hash is stable across batches."""
        word_hashes = np.append(self._words.hashes, np.uint64(0))
        hashes = np.zeros(len(self._shingles), np.uint64)
        for word_ids in self._shingles.T:
            hashes = hashes * GOLDEN_RATIO + word_hashes[word_ids]
        return mix64(hashes)


class _CandidateVerifier:
    """Verifies candidates given as (block, member, weight) rows and finds their connected components."""

    def __init__(
        self, texts: DataFrame, similarity: Fraction, shingle_words: int, capacity: int
    ):
        self.texts = texts
        self.similarity = similarity
        self.shingle_words = shingle_words
        self.capacity = capacity

    def components(self, blocks: DataFrame) -> DataFrame:
        """Return the ``component_id`` of every ``member`` that has an edge.

        An oversized block is first split into slices that each include its smallest member. This connects a
        cluster of near duplicates in linear time. Only members left outside the block's largest component are
        then compared across slices.
        """
        slice_counts = save(
            blocks.groupBy("block").agg(
                ceil(F.sum("weight") / self.capacity).alias("slices")
            )
        )
        blocks = join_lookup(blocks, slice_counts, ["block"], spread_by="member")
        slice_ids = expr(
            "IF(member = block, sequence(0, slices - 1), array(pmod(xxhash64(member, block), slices)))"
        )
        sliced = blocks.select("block", "member", explode(slice_ids).alias("slice"))
        edges = self._links(
            sliced.select("member", xxhash64("block", "slice").alias("tile"))
        )
        components = _compute_component_ids(edges)
        if slice_counts.filter("slices > 1").isEmpty():
            return components

        oversized_blocks = save(
            _with_component_id(blocks.filter("slices > 1").drop("slices"), components)
        )
        unresolved = save(_exclude_main_component(oversized_blocks))
        if unresolved.isEmpty():
            return components
        disconnected_blocks = join_lookup(
            oversized_blocks,
            unresolved.select("block").distinct(),
            ["block"],
            "left_semi",
            spread_by="member",
        )
        singletons = self._loners(disconnected_blocks)
        probes, targets = (
            df.join(singletons, "member", "left_anti")
            for df in (unresolved, disconnected_blocks)
        )
        if probes.isEmpty():
            return components
        cross_slice_edges = self._links(
            assign_grid_tiles(probes, targets, self.capacity)
            .select("member", "tile")
            .distinct()
        )
        return _compute_component_ids(edges.union(cross_slice_edges))

    def _links(self, tiles: DataFrame) -> DataFrame:
        link_fn = partial(
            _link_tiles, similarity=self.similarity, shingle_words=self.shingle_words
        )
        return save(
            map_tiles(tiles.join(self.texts, "member"), link_fn, "a bigint, b bigint")
        )

    def _loners(self, blocks: DataFrame) -> DataFrame:
        """Return the members with too many unshared shingles to match any other member.

        These documents inflate a block because they share one passage and little else.
        """
        count_fn = partial(_count_shingle_frequencies, shingle_words=self.shingle_words)
        schema = "shingle bigint, holders bigint, member bigint, n_shingles bigint"
        shingles = map_texts(
            self.texts.join(blocks, "member", "left_semi"), count_fn, schema
        )
        doc_frequencies = shingles.groupBy("shingle").agg(
            F.sum("holders").alias("holders"),
            F.min("member").alias("member"),
            F.min("n_shingles").alias("n_shingles"),
        )
        unshared_counts = (
            doc_frequencies.filter("holders = 1")
            .groupBy("member", "n_shingles")
            .count()
        )
        numerator, denominator = self.similarity.as_integer_ratio()
        return save(
            unshared_counts.filter(
                f"{denominator} * (n_shingles - count) < {numerator} * n_shingles"
            ).select("member")
        )


def _merge_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Merge buckets with the same smallest member, so near duplicates are compared once instead of once per band."""
    weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    entries = distinct_sets.select("member", weight, explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("member").alias("block"), count("*").alias("members")
    )
    shared_buckets = save(buckets.filter("members > 1").drop("members"))
    return save(
        join_lookup(entries, shared_buckets, ["bucket"], spread_by="member")
        .select("block", "member", "weight")
        .distinct()
    )


def _compute_component_ids(edges: DataFrame) -> DataFrame:
    nodes = connected_components(edges)
    min_ids = save(nodes.groupBy("component").agg(F.min("node").alias("component_id")))
    return save(
        join_lookup(nodes, min_ids, ["component"], spread_by="node").selectExpr(
            "node AS member", "component_id"
        )
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "member", "left").withColumn(
        "component_id", coalesce("component_id", "member")
    )


def _exclude_main_component(blocks: DataFrame) -> DataFrame:
    sizes = blocks.groupBy("block", "component_id").count()
    main_components = sizes.groupBy("block").agg(
        F.max(struct("count", "component_id"))["component_id"].alias("main")
    )
    return (
        join_lookup(blocks, save(main_components), ["block"], spread_by="member")
        .filter("component_id <> main")
        .drop("main")
    )


def _compute_band_keys(
    batch: pa.RecordBatch, shingle_words: int, bands: int, band_width: int
) -> Columns:
    sets = _ShingleSets(batch["text"], shingle_words)
    hashes = sets.hashes()[sets.numbers]
    sketches = compute_similarity_sketches(
        hashes, sets.owners, len(batch), bands * band_width
    )
    band_keys = np.arange(bands, dtype=np.uint64) * GOLDEN_RATIO
    for bin_values in np.split(sketches, band_width, axis=1):
        band_keys = mix64(band_keys + bin_values)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sets.sizes,
        "fingerprint": set_fingerprints(hashes, sets.offsets),
        "buckets": to_list_array(
            band_keys.view(np.int64).ravel(), np.arange(len(batch) + 1) * bands
        ),
    }


def _count_shingle_frequencies(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    """Return each distinct shingle in the batch with its document frequency and one document that contains it."""
    sets = _ShingleSets(batch["text"], shingle_words)
    doc_frequencies = np.bincount(sets.numbers)
    doc_indices = np.zeros(len(doc_frequencies), np.int64)
    doc_indices[sets.numbers] = sets.owners
    return {
        "shingle": sets.hashes().view(np.int64),
        "holders": doc_frequencies,
        "member": batch["member"].take(doc_indices),
        "n_shingles": sets.sizes[doc_indices],
    }


def _link_tiles(
    batch: pa.RecordBatch, similarity: Fraction, shingle_words: int
) -> Iterator[Columns]:
    """Yield an edge from each member to the smallest member of its connected component within the tile."""
    tile_offsets = np.append(
        np.flatnonzero(mark_run_starts(batch["tile"].to_numpy())), len(batch)
    )
    for tile_slice in slice_by_size(
        row_sums(pc.binary_length(batch["text"]).to_numpy(), tile_offsets),
        MAX_BATCH_BYTES,
    ):
        chunk_offsets = tile_offsets[tile_slice.start : tile_slice.stop + 1]
        chunk = batch[chunk_offsets[0] : chunk_offsets[-1]]
        sets = _ShingleSets(chunk["text"], shingle_words)
        members = chunk["member"].to_numpy()
        roots = members.copy()
        for start, end in pairwise(chunk_offsets - chunk_offsets[0]):
            shingle_slice = slice(sets.offsets[start], sets.offsets[end])
            intersections = _intersection_sizes(
                sets.owners[shingle_slice] - start,
                sets.numbers[shingle_slice],
                end - start,
            )
            unions = (
                np.add.outer(sets.sizes[start:end], sets.sizes[start:end])
                - intersections
            )
            adjacency = (
                intersections * similarity.denominator >= unions * similarity.numerator
            )
            roots[start:end] = _propagate_min_labels(members[start:end], adjacency)
        yield {"a": members[roots != members], "b": roots[roots != members]}


def _intersection_sizes(
    set_indices: np.ndarray,
    element_ids: np.ndarray,
    n_sets: int,
    chunk_size: int = 4096,
) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose (valid off the diagonal only)."""
    element_ids, set_indices = sorted_unique_pairs(element_ids, set_indices)
    is_first = mark_run_starts(element_ids)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    columns = np.cumsum(is_first[is_shared]) - 1
    set_indices = set_indices[is_shared]
    intersections = np.zeros((n_sets, n_sets), np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(mark_run_starts(columns // chunk_size)), len(columns)]
    ):
        incidence = np.zeros((n_sets, columns[end - 1] % chunk_size + 1), np.float32)
        incidence[set_indices[start:end], columns[start:end] % chunk_size] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _propagate_min_labels(labels: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, labels[:, None]).min(axis=1)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels
