"""Tests for exact cross-products and embedding whitening. All vectors are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit, transform

from rxmart.llm.bit_slices import cross_products
from rxmart.llm.whitening import fit_whitening, whiten
from tests.llm.corpora import table


def embeddings(spark, vectors):
    return table(spark, "embeddings", list(enumerate(vectors)))


def make_correlated_vectors(n_rows, n_dims):
    rng = np.random.default_rng(0)
    correlated = rng.normal(size=(n_rows, n_dims)) @ rng.normal(size=(n_dims, n_dims))
    return np.floor(correlated * 256) / 256


@settings(deadline=None, max_examples=40)
@given(
    st.data(),
    st.integers(1, 140),
    st.integers(0, 4),
    st.sampled_from([1, 300, 2**28, 2**63]),
)
def test_popcount_cross_products_are_exact_for_any_int64(data, n_rows, n_dims, bound):
    elements = st.integers(-bound, bound - 1)
    values = data.draw(arrays(np.int64, (n_rows, n_dims), elements=elements))
    augmented = np.column_stack([np.ones(n_rows, np.int64), values]).astype(object)
    assert (cross_products(values) == augmented.T @ augmented).all()


def test_whitened_vectors_have_identity_covariance(spark):
    df = embeddings(spark, make_correlated_vectors(300, 7).tolist())
    model = fit_whitening(df)
    whitened = np.array([row.whitened for row in whiten(df, model).collect()])
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(7), abs=1e-9)
    assert model.identity_error < 1e-9 and sum(model.explained) == pytest.approx(1)


def test_axes_are_exactly_invariant_to_partitioning_duplicates_and_offset(spark):
    vectors = make_correlated_vectors(300, 5)
    baseline = fit_whitening(embeddings(spark, vectors.tolist()).coalesce(1))
    duplicated_df = embeddings(
        spark, [*vectors.tolist(), *[vectors[0].tolist()] * 150]
    ).repartition(7)
    shifted = transform("embedding", lambda x: x.cast("double") + 2.0**40)
    variant = fit_whitening(duplicated_df.withColumn("embedding", shifted))
    assert variant.n == 300 and (variant.axes == baseline.axes).all()
    assert (variant.variances == baseline.variances).all()


def test_zero_variance_axis_whitens_to_zero(spark):
    df = embeddings(spark, [[1.0, 0.0], [-1.0], []])
    model = fit_whitening(df)
    rows = sorted(whiten(df, model).collect())
    assert [row.whitened[0] for row in rows] == pytest.approx(
        [1.5**0.5, -(1.5**0.5), 0]
    )
    assert [(row.whitened[1], row.deviation) for row in rows] == [
        (0, 768**2),
        (0, 768**2),
        (0, 0),
    ]
    assert (model.explained, model.identity_error) == ([1, 0], 1)


def test_handles_single_distinct_vector_and_extreme_values(spark):
    single_df = embeddings(spark, [[0.5, 2.0]] * 2)
    extreme_df = embeddings(spark, [[3e38], [-3e38]])
    assert whiten(single_df, fit_whitening(single_df)).first()[2:] == ([0, 0], 0)
    rows = sorted(whiten(extreme_df, fit_whitening(extreme_df)).collect())
    assert [row[2:] for row in rows] == [([1], None), ([-1], None)]


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    extra_columns = dict.fromkeys(
        ["x", "_result", "WHITENED", "deviation"], lit("mine")
    )
    df = embeddings(spark, [[1.0], [3.0]]).withColumns(extra_columns)
    row = min(whiten(df, fit_whitening(df)).collect())
    assert (row.x, row["_result"], row.whitened, row.deviation) == (
        "mine",
        "mine",
        [-1],
        512**2,
    )
