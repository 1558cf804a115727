"""Pearson correlations. A constant column yields null rather than an error."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.sqltext import quote
from loanlens.operators.blocks import single_pass_blocks
from loanlens.runtime import create_local_df


def pearson(x: str, y: str) -> Column:
    """Return an aggregate for the correlation of two columns over rows where both are non-null."""
    x, y = quote(x), quote(y)
    return F.expr(
        f"""IF(min({x}) < max({x}) AND min({y}) < max({y}),
               try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y}))), NULL)"""
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation of each ordered pair of columns, using rows where both are finite.

    A few matrix products per block give the moments of all pairs at once, which is many times
    faster than a separate aggregate for every pair.
    """
    moments = single_pass_blocks(df.select(*columns)).reduce(
        _compute_pairwise_moments, _merge_moments
    )
    if moments is None:
        moments = _compute_pairwise_moments(np.zeros((len(columns), 0)))
    n, _, sum_squares, cross_products, mins, maxs = moments
    has_variance = (mins < maxs) & (sum_squares > 0)

    def compute_correlation(a: int, b: int) -> float | None:
        if not (has_variance[a, b] and has_variance[b, a]):
            return None
        corr = cross_products[min(a, b), max(a, b)] / np.sqrt(
            sum_squares[a, b] * sum_squares[b, a]
        )
        return 1.0 if a == b else float(np.clip(corr, -1, 1))

    return create_local_df(
        df.sparkSession,
        [
            (feature_a, feature_b, int(n[a, b]), compute_correlation(a, b))
            for a, feature_a in enumerate(columns)
            for b, feature_b in enumerate(columns)
        ],
        "feature_a string, feature_b string, n bigint, correlation double",
    )


def _compute_pairwise_moments(block: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute the count, mean, centred sums of squares and cross products, minimum and maximum.
    Entry (a, b) describes column a over the rows where both a and b are finite."""
    is_finite = np.isfinite(block)
    values = np.where(is_finite, block, np.nan)
    indicators = is_finite.astype(float)
    n = indicators @ indicators.T
    shift = (np.nansum(values, axis=1) / np.maximum(n.diagonal(), 1))[:, None]
    centred = np.where(is_finite, block - shift, 0)
    sums = centred @ indicators.T
    means = sums / np.maximum(n, 1)
    pairwise_values = [values.compress(mask, axis=1) for mask in is_finite]
    return (
        n,
        shift + means,
        centred**2 @ indicators.T - means * sums,
        centred @ centred.T - means * sums.T,
        np.transpose(
            [np.fmin.reduce(rows, axis=1, initial=np.inf) for rows in pairwise_values]
        ),
        np.transpose(
            [np.fmax.reduce(rows, axis=1, initial=-np.inf) for rows in pairwise_values]
        ),
    )


def _merge_moments(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> tuple:
    """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    counts, means, sum_squares, cross_products, mins, maxs = zip(left, right)
    (n_left, n_right), (mean_left, mean_right) = counts, means
    n = n_left + n_right
    delta = mean_right - mean_left
    weight_right = n_right / np.maximum(n, 1)
    return (
        n,
        mean_left + weight_right * delta,
        sum(sum_squares) + n_left * weight_right * delta * delta,
        sum(cross_products) + n_left * weight_right * delta * delta.T,
        np.minimum(*mins),
        np.maximum(*maxs),
    )
