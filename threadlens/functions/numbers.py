"""Numeric helpers that return null where plain arithmetic would raise or produce NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TIE_DECIMALS = 12


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def is_finite_vector(values: Column, size: int) -> Column:
    """Check whether an array consists of exactly ``size`` finite numbers."""
    return (F.size(values) == size) & F.forall(values, is_finite)


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of an array's maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def desc_rounded(score: Column) -> Column:
    """Return a descending sort key, rounded so that floating-point noise does not break ties."""
    return F.rint(score * 10.0**TIE_DECIMALS).desc()


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale ``value`` so that ``low`` maps to 0 and ``high`` to 1. Return 0 if they are equal."""
    return F.when(high == low, 0.0).otherwise(F.try_divide(value - low, high - low))


def inverse_min_max_scale(scaled: Column, low: Column, high: Column) -> Column:
    """Invert ``min_max_scale``."""
    return low + scaled * (high - low)


def vector_sum(col_name: str, size: int) -> Column:
    """Aggregate a column of arrays of length ``size`` into their element-wise sum."""
    return F.expr(f"array({', '.join(f'sum(`{col_name}`[{i}])' for i in range(size))})")


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate two non-null columns into Pearson's r, or null if either is constant."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        pearson_from_moments(F.covar_pop(x, y), F.var_pop(x), F.var_pop(y)),
    )


def pearson_from_moments(
    covariance: Column, x_variance: Column, y_variance: Column
) -> Column:
    """Compute Pearson's r from moments, clamped to [-1, 1] to guard against rounding error."""
    r = F.try_divide(covariance, F.sqrt(x_variance * y_variance))
    return F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)


def seeded_digest(key: Column, seed: int) -> Column:
    """Return the hex MD5 of ``<seed>:<key>``, a pseudorandom sort key any tool can reproduce."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
