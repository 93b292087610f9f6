"""PCA whitening for embeddings: centre, project onto the principal axes, scale to unit variance.

Vectors are first converted to fixed point so that the covariance is computed from exact integer
sums. This makes it reproducible on any cluster and avoids precision loss when the mean is large.

Rows are dropped if their vector is null or contains a null or non-finite element. Shorter vectors
are zero-padded. Fixed-point values are clipped to a magnitude of 2^61.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    forall,
    greatest,
    least,
    lit,
    transform,
)

from rxmart.llm.bit_slices import cross_products
from rxmart.llm.columns import with_fields
from rxmart.storage.scratch import ScratchFolder

# Cross-product and model sizes are quadratic in the number of dimensions and depend on nothing else.
MAX_DIMENSIONS = 4096

_MAX_FIXED_POINT = float(1 << 61)
# Arbitrary-precision sums are split into limbs of this width so Spark can add them without overflow.
_LIMB_BITS = 32


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to `n` distinct fixed-point vectors with per-dimension `sums`.

    The columns of `axes` are unit eigenvectors of the covariance matrix, sorted by descending
    `variances` and signed so that the largest-magnitude entry is positive. `identity_error` is the
    measured maximum absolute difference between the covariance of the whitened training vectors
    and the identity matrix.
    """

    scale: int
    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component, or 0 if the total variance is 0."""
        return (self.variances / (self.total_variance or 1)).tolist()

    def project(self, vectors: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Whiten fixed-point vectors and return them with the `deviation` of each."""
        mean = np.array(
            [divmod(total, self.n) for total in self.sums], np.int64
        ).reshape(-1, 2)
        shifted = _to_matrix(vectors, len(self.sums)) - mean[:, 0]
        remainders = mean[:, 1]
        centred = shifted - remainders / max(self.n, 1)
        stddev = np.sqrt(np.where(self.variances > 0, self.variances, np.inf))
        overflows = np.square(centred * self.n).sum(axis=1) >= 2.0**63 * (1 - 1e-12)
        deviation = np.square(shifted * self.n - remainders).sum(axis=1)
        return centred @ (self.axes / stddev), pa.array(deviation, mask=overflows)


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    scale: int = 256,
) -> WhiteningModel:
    """Fit the top `components` (default: all) to vectors quantized as floor(`scale` * element).

    Quantized vectors are deduplicated so that frequent duplicates do not bias the axes. Each task
    computes partial cross-product sums, which Spark aggregates. A zero-variance axis whitens to 0,
    giving an `identity_error` of 1. Empty input produces a model with no components.
    """
    with ScratchFolder(df.sparkSession, "whitening") as scratch:
        vectors = _filter_finite_vectors(df, column).select(
            _to_fixed_point(column, scale).alias("x")
        )
        distinct_df = scratch.save(vectors.distinct())
        model = _fit_whitening(_compute_exact_moments(distinct_df), components, scale)
        return replace(model, identity_error=_max_identity_error(distinct_df, model))


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add the `whitened` components to each row with a valid vector. No shuffle is required.

    `deviation` is the exact squared distance of the fixed-point vector from the mean, multiplied
    by n^2 to keep it an integer; it is null on 64-bit overflow. Dimensions not seen during fitting
    are ignored. Null ids and duplicate rows are preserved, empty input gives empty output, and
    existing columns with the same names are overwritten.
    """

    def project(vectors: pa.Array) -> pa.Array:
        whitened, deviation = model.project(vectors)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * whitened.shape[1]
        lists = pa.ListArray.from_arrays(offsets, whitened.ravel())
        return pa.StructArray.from_arrays([lists, deviation], ["whitened", "deviation"])

    project_udf = arrow_udf(project, "whitened array<double>, deviation long")
    return with_fields(
        _filter_finite_vectors(df, column),
        project_udf(_to_fixed_point(column, model.scale)),
    )


def _filter_finite_vectors(df: DataFrame, column: str) -> DataFrame:
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    return df.filter(forall(column, lambda x: F.abs(x) < float("inf")))


def _to_fixed_point(column: str, scale: int) -> Column:
    def quantize(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return floor(
            greatest(least(scaled, lit(_MAX_FIXED_POINT)), lit(-_MAX_FIXED_POINT))
        )

    return transform(column, quantize)


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Build a matrix with one row per vector, truncated or zero-padded to `dimensions`."""
    vectors = pc.list_slice(vectors, 0, dimensions)
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.zeros((len(vectors), dimensions), np.int64)
    values[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return values


def _compute_exact_moments(vectors: DataFrame) -> np.ndarray:
    """Compute the `cross_products` matrix over all vectors."""
    partial_sums = vectors.mapInArrow(
        _compute_partial_moments, "i int, j int, limb int, amount long"
    )
    totals = partial_sums.groupBy("i", "j", "limb").sum("amount").toArrow()
    i, j, limb, amount = (column.to_numpy() for column in totals.columns)
    upper = np.zeros((j.max(initial=0) + 1,) * 2, object)
    np.add.at(upper, (i, j), amount.astype(object) << limb.astype(object) * _LIMB_BITS)
    return upper + np.triu(upper, 1).T


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((1, 1), object)
    for batch in filter(len, batches):
        dimensions = max(
            pc.max(pc.list_value_length(batch["x"])).as_py(), len(moments) - 1
        )
        if dimensions > MAX_DIMENSIONS:
            raise ValueError(
                f"vectors may have {MAX_DIMENSIONS} dimensions, not {dimensions}"
            )
        previous = moments
        moments = cross_products(_to_matrix(batch["x"], dimensions))
        moments[: len(previous), : len(previous)] += previous

    i, j = np.array(np.triu_indices(len(moments)), np.int32)
    signs = np.sign(moments[i, j])
    magnitudes = np.abs(moments[i, j])
    for limb, shift in enumerate(range(0, magnitudes.max().bit_length(), _LIMB_BITS)):
        amount = (signs * ((magnitudes >> shift) % (1 << _LIMB_BITS))).astype(np.int64)
        yield pa.record_batch(
            {"i": i, "j": j, "limb": np.full_like(i, limb), "amount": amount}
        )


def _fit_whitening(
    moments: np.ndarray, components: int | None, scale: int
) -> WhiteningModel:
    n, sums = moments[0, 0], moments[0, 1:]
    # Centre in integer arithmetic so that each entry is rounded only once, in the final division.
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    covariance = (scatter / max(n, 1) ** 2).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    variances = variances[::-1][:components]
    axes = axes[:, ::-1][:, :components]
    tolerance = len(sums) * np.finfo(float).eps * variances.max(initial=0)
    signs = np.where(axes.max(axis=0, initial=0) < -axes.min(axis=0, initial=0), -1, 1)
    variances = np.where(variances > tolerance, variances, 0.0)
    return WhiteningModel(
        scale, n, tuple(sums), axes * signs, variances, float(covariance.trace())
    )


def _max_identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    size = len(model.variances)

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        whitened = (model.project(batch["x"])[0] for batch in batches)
        total = sum((block.T @ block for block in whitened), np.zeros((size, size)))
        yield pa.record_batch(
            {"cell": np.arange(size * size), "product": total.ravel()}
        )

    identity = (col("cell") % (size + 1) == 0).cast("double")
    cells = vectors.mapInArrow(sum_cross_products, "cell long, product double").groupBy(
        "cell"
    )
    errors = cells.agg(
        F.abs(F.sum("product") / max(model.n, 1) - identity).alias("error")
    )
    return errors.agg(F.max("error")).first()[0] or 0.0
