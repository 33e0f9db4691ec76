"""DataFrame helpers shared by the other operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from jotflow.functions.json_text import reparse_with_repair, parse_with_sentinel
from jotflow.session import ship_library


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the first row per key in ascending order, with optional aggregates over all rows for that key.

    Unlike a ranking window, this partially aggregates each input split before the shuffle.
    """
    return _select_row_per_key(F.min, df, key_cols, order_by, aggs)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the last row. Nulls sort first."""
    return _select_row_per_key(F.max, df, key_cols, order_by, aggs)


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With a plain projection, predicate pushdown inlines the full expression for every reference to
    the column. The single-row generator used here acts as a pushdown barrier.
    """
    computed = df.withColumns({f"_{name}": value for name, value in columns.items()})
    fields_sql = ", ".join(f"_{name} AS {name}" for name in columns)
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in columns]
    return computed.selectExpr(
        *passthrough_cols, f"inline(array(struct({fields_sql})))"
    )


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Add a ``parsed`` column using ``parse_with_sentinel``. Duplicate JSON keys resolve to the last value."""
    ship_library(df.sparkSession)
    return with_computed_columns(
        with_computed_columns(df, parsed=parse_with_sentinel(text)),
        parsed=reparse_with_repair(text, col("parsed")),
    )


def _select_row_per_key(
    agg_func, df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], aggs
) -> DataFrame:
    value_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in key_cols
    ]
    aggregated = df.groupBy(*key_cols).agg(
        agg_func(struct(*value_cols)).alias("_row"), *aggs
    )
    return aggregated.select("*", "_row.*").drop("_row")
