"""Run vectorized functions on size-bounded Arrow batches in Spark tasks and materialize the results."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, explode, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jotflow.llm.arrays import slice_by_size, mark_run_starts
from jotflow.operators.skew import join_lookup
from jotflow.session import materialize, session_setting, ship_library

Columns = dict[str, object]

# Arrays derived from a text can reach roughly a hundred times its size, and are fastest when they fit in the CPU cache.
MAX_BATCH_BYTES = 1 << 20


def save(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files, which are no longer needed."""
    with session_setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a function that maps each partition's batches to dicts of columns. Omitted columns are filled with nulls."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    portion_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Apply a function to each size-bounded batch produced by ``split_text_batches``."""
    return map_partitions(
        df,
        lambda batches: map(func, split_text_batches(batches, portion_bytes)),
        schema,
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each ``text`` column holds at most ``max_bytes``, or a single oversized text."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def map_tiles(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Repartition by the integer ``tile`` column and apply a function to batches of complete tiles.

    The caller must bound the tile size. Unlike ``applyInArrow``, this passes thousands of small tiles in one call.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_tile(batches):
            yield from func(batch)

    return map_partitions(
        df.repartition("tile").sortWithinPartitions("tile"), process_partition, schema
    )


def assign_grid_tiles(
    probes: DataFrame, targets: DataFrame, capacity: int
) -> DataFrame:
    """Replicate rows across a grid so that each probe-target pair in a ``block`` shares exactly one ``tile``.

    Both inputs have the same columns, including ``block``, ``weight`` and ``member``, which varies within a
    block. Each tile holds a total weight of about ``capacity`` per side, regardless of block size, and
    ``is_probe`` identifies the side. Blocks without probes produce no tiles.
    """
    n_buckets = ceil(F.sum("weight") / capacity)
    grid_heights = save(probes.groupBy("block").agg(n_buckets.alias("height")))
    targets = save(join_lookup(targets, grid_heights, ["block"], spread_by="member"))
    grid_shapes = save(targets.groupBy("block", "height").agg(n_buckets.alias("width")))
    combined_df = probes.withColumn("is_probe", lit(True)).unionByName(
        targets.drop("height").withColumn("is_probe", lit(False))
    )
    tile_ids = expr(
        "IF(is_probe,"
        " transform(sequence(0, width - 1), x -> xxhash64(block, pmod(xxhash64(member), height), x)),"
        " transform(sequence(0, height - 1), y -> xxhash64(block, y, pmod(xxhash64(member), width))))"
    )
    joined_df = join_lookup(
        combined_df, grid_shapes, ["block"], spread_by="member", like=targets
    )
    return joined_df.withColumn("tile", explode(tile_ids)).drop(
        "block", "weight", "height", "width"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        last_tile_start = np.flatnonzero(mark_run_starts(batch["tile"].to_numpy()))[-1]
        if last_tile_start or (buffer and buffer[-1]["tile"][0] != batch["tile"][0]):
            yield pa.concat_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    nulls = pa.nulls(len(next(iter(columns.values()))))
    typed_columns = ((columns.get(field.name, nulls), field.type) for field in schema)
    arrays = [
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
        for values, dtype in typed_columns
    ]
    return pa.record_batch(arrays, schema=schema)
