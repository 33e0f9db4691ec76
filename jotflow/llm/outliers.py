"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the most concentrated fraction of a group's points, found by
concentration steps (Rousseeuw and Van Driessen, 1999). The identity is added to each covariance, as in the
regularized form of Boudt et al. (2020). This keeps a feature usable even when it is constant in most of a
group. Callers set the smallest meaningful spread through the scale of each feature.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    floor,
    lit,
    log2,
    sort_array,
    struct,
)

from jotflow.llm.arrays import to_list_array, sizes_to_offsets, row_sums
from jotflow.llm.tasks import Columns, map_partitions, save
from jotflow.operators.skew import join_lookup

_ESTIMATES_SCHEMA = "scope string, center array<double>, whitening array<double>, log_det double, settled boolean"

# Points are aggregated into narrow distance buckets (shells), so the closest fraction is found without sorting them.
_SHELLS_PER_DOUBLING = 8


def fit_mcd(
    points: DataFrame, dimensions: int, support: float, tolerance: float = 0.01
) -> DataFrame:
    """Estimate each scope's ``center`` and ``whitening`` matrix from (scope, point) rows.

    ``whitening`` is a lower-triangular matrix packed in row-major order.

    Each iteration scans all points of the unconverged scopes and shuffles only sums. A scope is initialized at
    its medians and converges when an iteration reduces its log-determinant by less than the tolerance.
    """
    tril_indices = list(zip(*np.tril_indices(dimensions)))
    medians = ", ".join(
        f"percentile(rint(point[{i}] * 4) / 4, 0.5)" for i in range(dimensions)
    )
    unconverged = save(
        points.groupBy("scope").agg(
            expr(f"array({medians})").alias("center"),
            lit([float(i == j) for i, j in tril_indices]).alias("whitening"),
            lit(math.inf).alias("log_det"),
        )
    )
    terms = [
        "1D",
        *(f"point[{i}]" for i in range(dimensions)),
        *(f"point[{i}] * point[{j}]" for i, j in tril_indices),
    ]
    moments = expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias(
        "moments"
    )
    distance_bucket = floor(
        log2(1 + 16 * squared_distance(dimensions)) * _SHELLS_PER_DOUBLING
    ).alias("shell")
    c_step_fn = partial(
        _run_concentration_step,
        dimensions=dimensions,
        support=support,
        tolerance=tolerance,
    )
    converged = []
    while True:
        buckets = (
            join_lookup(points, unconverged, ["scope"], spread_by="point")
            .groupBy("scope", "log_det", distance_bucket)
            .agg(moments)
        )
        sorted_moments = sort_array(collect_list(struct("shell", "moments")))[
            "moments"
        ].alias("shells")
        estimates = save(
            map_partitions(
                buckets.groupBy("scope", "log_det").agg(sorted_moments),
                c_step_fn,
                _ESTIMATES_SCHEMA,
            )
        )
        converged.append(
            estimates.filter("settled").select("scope", "center", "whitening")
        )
        unconverged = estimates.filter("NOT settled")
        if unconverged.isEmpty():
            return reduce(DataFrame.unionByName, converged)


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, using the row's ``center`` and ``whitening``."""
    whitened_terms = (
        " + ".join(
            f"whitening[{i * (i + 1) // 2 + j}] * (point[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return expr(" + ".join(f"pow({term}, 2)" for term in whitened_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile using the Wilson-Hilferty cube-root transformation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _consistency_factor(support: float, dimensions: int) -> float:
    """Return the factor by which the central ``support`` fraction of Gaussian data underestimates its covariance."""
    cutoff = chi_square_quantile(support, dimensions)
    return support / _wilson_hilferty_distribution(dimensions + 2).cdf(
        (cutoff / (dimensions + 2)) ** (1 / 3)
    )


def _run_concentration_step(
    batches: Iterator[pa.RecordBatch], dimensions: int, support: float, tolerance: float
) -> Iterator[Columns]:
    """Re-estimate each scope from its closest distance buckets. The boundary bucket gets a fractional weight."""
    rows, columns = np.tril_indices(dimensions)
    for batch in batches:
        sizes = batch["shells"].value_lengths().to_numpy()
        offsets = sizes_to_offsets(sizes)
        moments = (
            batch["shells"].flatten().flatten().to_numpy().reshape(offsets[-1], -1)
        )
        counts = moments[:, 0]
        preceding_counts = np.cumsum(counts) - counts
        support_sizes = support * row_sums(counts, offsets, float)
        weights = np.clip(
            (
                np.repeat(support_sizes + preceding_counts[offsets[:-1]], sizes)
                - preceding_counts
            )
            / counts,
            0,
            1,
        )
        means = (
            row_sums(moments[:, 1:] * weights[:, None], offsets, float)
            / support_sizes[:, None]
        )
        center = means[:, :dimensions]
        covariance = np.zeros((len(batch), dimensions, dimensions))
        covariance[:, rows, columns] = (
            means[:, dimensions:] - center[:, rows] * center[:, columns]
        )
        cholesky_factor = np.linalg.cholesky(
            covariance * _consistency_factor(support, dimensions) + np.eye(dimensions)
        )
        log_det = 2 * np.log(np.diagonal(cholesky_factor, axis1=1, axis2=2)).sum(axis=1)
        yield {
            "scope": batch["scope"],
            "center": to_list_array(
                center.ravel(), np.arange(len(batch) + 1) * dimensions
            ),
            "whitening": to_list_array(
                np.linalg.inv(cholesky_factor)[:, rows, columns].ravel(),
                np.arange(len(batch) + 1) * len(rows),
            ),
            "log_det": log_det,
            "settled": log_det > batch["log_det"].to_numpy() - tolerance,
        }
