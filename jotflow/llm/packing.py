"""Best-fit bin packing of tokenized documents into training sequences, in bulk-synchronous iterations.

Each iteration range-sorts the unplaced pieces together with the gaps (free space) of the open sequences, by
descending size. Assignment then reduces to bracket matching: a gap is an opening bracket and a piece a closing
one, so each piece gets the smallest gap not claimed by a larger piece. Equal-sized pieces are assigned by rank.
The gaps are then updated for the next iteration. The number of unplaced pieces decreases geometrically, so a
million pieces take about ten iterations.
"""

import json
from collections import Counter
from functools import lru_cache, partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from tokenizers import Tokenizer

from jotflow.llm.arrays import (
    from_buffers,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
)
from jotflow.llm.chunks import ChunkEncoder, broadcast_tokenizer
from jotflow.llm.corpus import deduplicate_by_id, select_texts
from jotflow.llm.tasks import Columns, map_texts, save

# Each packing state row is either a gap (owner is a sequence id) or an unplaced piece (owner is a document id).
# The kind value doubles as the row's increment to the bracket depth.
_GAP, _PIECE = 1, -1


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and the packed ``ids``.

    ``end_id`` is appended to each document's token ids. Only documents longer than ``capacity`` are split, and
    every piece after the first is full. A null or empty text yields one piece containing only ``end_id``.
    Document ids are handled by ``corpus.deduplicate_by_id``. Empty input returns an empty DataFrame.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    split_fn = partial(
        _split_batch, definition=definition, capacity=capacity, end_id=end_id
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(
        select_texts(deduplicate_by_id(docs)), split_fn, schema, portion_bytes=2 << 20
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``split_into_pieces``, overwriting them if present.

    The pieces of a sequence are contiguous from offset 0 and total at most ``capacity`` tokens. Ties are broken
    by ``doc_id`` and ``piece``, so the result does not depend on the partitioning. The iterations shuffle only
    keys and lengths; all other columns are shuffled once, at the end.
    """
    pieces = save(pieces.drop("sequence_id", "offset"))
    state = pieces.selectExpr(
        f"{_PIECE} AS kind",
        "doc_id AS owner",
        "piece AS part",
        "bigint(length) AS size",
    )
    placements, n_sequences = [], 0
    while True:
        piece_counts, gap_counts = _compute_size_histograms(state)
        if not piece_counts:
            break
        if not 1 <= min(piece_counts) <= max(piece_counts) <= capacity:
            raise ValueError(f"A piece must hold 1 to {capacity} tokens")
        n_new = _min_new_sequences(piece_counts, gap_counts, capacity)
        new_gaps = pieces.sparkSession.range(
            n_sequences, n_sequences + n_new
        ).selectExpr(f"{_GAP}", "id", "0", f"{capacity}L")
        n_sequences += n_new
        matched = save(
            _shrink_gaps(
                _match_offers(
                    _build_gap_offers(
                        state.union(new_gaps),
                        piece_counts,
                        gap_counts + Counter({capacity: n_new}),
                    )
                )
            )
        )
        placements.append(
            matched.filter("taken IS NOT NULL").selectExpr(
                "taken.owner AS doc_id",
                "taken.part AS piece",
                "owner AS sequence_id",
                f"{capacity} - free AS offset",
            )
        )
        state = matched.filter("size > 0").select(state.columns)
    if not placements:
        return pieces.withColumns(
            {name: lit(0).cast("bigint") for name in ("sequence_id", "offset")}
        )
    return pieces.join(
        reduce(DataFrame.union, placements).hint("shuffle_hash"), ["doc_id", "piece"]
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate the output of ``pack_pieces`` into training sequences, one row per ``sequence_id``.

    Each row has the sequence's ``length`` and packed ``ids``, plus the ordered ``doc_ids`` and ``offsets`` of
    its pieces, which can be used to mask attention across documents. Group size is bounded by the capacity,
    regardless of the corpus. Empty input returns an empty DataFrame.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _compute_size_histograms(state: DataFrame) -> tuple[Counter, Counter]:
    """Count pieces and gaps by size. Neither histogram has more entries than the capacity."""
    counts = {_PIECE: Counter(), _GAP: Counter()}
    for kind, size, count in state.groupBy("kind", "size").count().collect():
        counts[kind][size] = count
    return counts[_PIECE], counts[_GAP]


def _min_new_sequences(
    piece_counts: Counter, gap_counts: Counter, capacity: int
) -> int:
    """Return a lower bound on the number of new sequences needed, so all can be opened at once without waste."""
    n_over_half = sum(
        count for length, count in piece_counts.items() if 2 * length > capacity
    )
    excess_tokens = accumulate(
        size * (piece_counts[size] - gap_counts[size])
        for size in sorted(piece_counts | gap_counts, reverse=True)
    )
    return n_over_half or -(-max(0, *excess_tokens) // capacity)


def _build_gap_offers(
    state: DataFrame, piece_counts: Counter, gap_counts: Counter
) -> DataFrame:
    """Explode each gap that fits the longest piece several times into multiple offers (candidate slots).

    Each offer is sized as if the preceding offers had been filled.
    """
    max_length = max(piece_counts)
    max_offers = -(
        -piece_counts.total()
        // sum(count for size, count in gap_counts.items() if size >= max_length)
    )
    n_offers = (
        f"IF(kind = {_GAP}, greatest(1, least({max_offers}, size DIV {max_length})), 1)"
    )
    exploded = state.filter(f"size >= {min(piece_counts)}").selectExpr(
        "*", f"explode(sequence(0, int({n_offers}) - 1)) AS n"
    )
    return exploded.selectExpr(
        "kind",
        "owner",
        "part + n AS part",
        f"size - n * {max_length} AS size",
        "size AS whole",
    )


def _match_offers(offers: DataFrame) -> DataFrame:
    """Record each offer's matching piece, if any, in ``taken``, and drop the rows of the matched pieces."""
    sort_keys = [desc("size"), desc("kind"), "owner", "part"]
    sorted_offers = offers.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    ranked = save(
        sorted_offers.withColumns(
            {"place": monotonically_increasing_id(), "range": spark_partition_id()}
        )
    )

    # Compute the bracket depth across partitions as a prefix sum over one row per run of equal sizes: at most
    # one per partition plus two per size. A size that spans many partitions is thus ranked in parallel.
    run_keys = ["range", "size", "kind"]
    runs = (
        ranked.groupBy(*run_keys)
        .agg(F.min("place").alias("first"), F.sum("kind").alias("rise"))
        .toArrow()
    )
    runs = runs.sort_by("first")
    depths = runs.append_column(
        "depth", pa.array(sizes_to_offsets(runs["rise"].to_numpy())[:-1])
    ).drop_columns("rise")
    with_depth = ranked.join(
        broadcast(offers.sparkSession.createDataFrame(depths)), run_keys
    )
    with_level = with_depth.withColumn(
        "level", expr("depth + kind * (place - first) + least(kind, 0)")
    )

    # Each run crosses a level at most once, so a window partition has at most two rows per size.
    level_window = Window.partitionBy("level").orderBy("place")
    next_piece = lead(
        when(col("kind") == _PIECE, struct("owner", "part", "size")), 1
    ).over(level_window)
    matched = with_level.withColumns(
        {
            "taken": when(col("kind") == _GAP, next_piece),
            "before": lag("kind", 1, _PIECE).over(level_window),
        }
    )
    return matched.filter(f"kind = {_GAP} OR before = {_PIECE}").select(
        "kind", "owner", "part", "whole", "taken"
    )


def _shrink_gaps(matched: DataFrame) -> DataFrame:
    """Add the ``free`` space before each matched piece and the new ``size``, stored on each gap's first offer."""
    owner_window = Window.partitionBy("kind", "owner").orderBy("part")
    piece_size = coalesce("taken.size", lit(0))
    used_before = (
        F.sum(piece_size).over(
            owner_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - piece_size
    )
    used_total = F.sum(piece_size).over(
        owner_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_state_row = expr(f"kind = {_PIECE} OR part = 0")
    return matched.withColumns(
        {
            "free": col("whole") - used_before,
            "size": when(is_state_row, col("whole") - used_total),
        }
    )


@lru_cache(1)
def _load_encoder(definition: str) -> ChunkEncoder:
    tokenize = Tokenizer.from_str(definition).model.tokenize
    return ChunkEncoder(
        json.loads(definition), lambda word: [token.id for token in tokenize(word)]
    )


def _split_batch(
    batch: pa.RecordBatch, definition: Broadcast, capacity: int, end_id: int
) -> Columns:
    token_ids, offsets = _load_encoder(definition.value).encode(batch["text"])
    token_ids = np.insert(token_ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_indices = sizes_to_row_indices(n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    ends = (
        doc_lengths[doc_indices]
        - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "piece": piece_indices,
        "start": ends - lengths,
        "length": lengths,
        "ids": from_buffers(token_ids, sizes_to_offsets(lengths) * token_ids.itemsize),
    }
