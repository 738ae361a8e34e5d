"""Exact and approximate quantiles, whole-table or per group.

Exact quantiles interpolate linearly at position ``(n - 1) * q`` of the sorted
values. A small sketch first names a narrow range of values around each
quantile. One more pass counts the rows per distinct value inside these ranges
and only the rows between them, so no task holds all distinct values of a
table or of a hot group. The approximate variant stops after the sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000  # a sketch's ranks are off by at most 1/ACCURACY of the rows
MARGIN = 4 / ACCURACY  # half the width of a range: the sketch's error, and rounded positions
# Up to this many rows a rounded position can lie outside the range, so every value is counted.
FEW_ROWS = ACCURACY


def not_null(cols: Sequence[str]) -> Column:
    """True when none of ``cols`` is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _ranges(qs: Sequence[float]) -> Column:
    """Of the column ``_v``: rows, filled rows, and the bounds of a range around each quantile."""
    edges = [min(max(q + side, 0.0), 1.0) for q in qs for side in (-MARGIN, MARGIN)]
    return F.struct(F.count(F.lit(1)).alias("rows"), F.count("_v").alias("n"),
                    F.percentile_approx("_v", F.array(*[F.lit(e) for e in edges]), ACCURACY).alias("edges"))


def _selected(values: DataFrame, keys: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """Exact quantiles ``_q0``, ``_q1``, ... per group, from values ``_v`` with their group's ``_s``."""
    above_low = sum((F.when(F.col("_v") >= F.col("_s.edges")[2 * i], 1).otherwise(0)
                     for i in range(len(qs))), F.lit(0))
    above_high = sum((F.when(F.col("_v") > F.col("_s.edges")[2 * i + 1], 1).otherwise(0)
                      for i in range(len(qs))), F.lit(0))
    # A value lies in a range when it has passed more lower than upper bounds.
    counted = F.when((F.col("_s.n") <= FEW_ROWS) | (above_low > above_high), F.col("_v"))
    runs = (values.where(F.col("_v").isNotNull())
            .select(*keys, F.col("_s.n").alias("_n"), (above_low + above_high).alias("_part"),
                    counted.alias("_v"))
            .groupBy(*keys, "_n", "_part", "_v").agg(F.count(F.lit(1)).alias("_c")))
    order = Window.partitionBy(*keys).orderBy("_part", "_v").rowsBetween(Window.unboundedPreceding, 0)
    runs = runs.withColumn("_end", F.sum("_c").over(order))

    def value_at(rank: Column) -> Column:
        found = (rank >= F.col("_end") - F.col("_c")) & (rank < F.col("_end"))
        return F.max(F.when(found, F.col("_v")))

    picked = []
    for i, q in enumerate(qs):
        position = (F.col("_n") - 1) * F.lit(float(q))
        picked += [value_at(F.floor(position)).alias(f"_lo{i}"), value_at(F.ceil(position)).alias(f"_hi{i}"),
                   F.max(position - F.floor(position)).alias(f"_part{i}")]
    found = runs.groupBy(*keys).agg(*picked)

    def between(i: int) -> Column:
        low, high, part = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_part{i}")
        outside = F.raise_error(F.lit("a quantile lies outside the range of its sketch"))
        # Interpolating between equal values can land just beside them.
        return (F.when(part.isNull(), F.lit(None))
                 .when(low.isNull() | high.isNull(), outside.cast("double"))
                 .when((part == 0) | (low == high), low)
                 .otherwise((F.lit(1.0) - part) * low + part * high).cast("double"))

    return found.select(*keys, *[between(i).alias(f"_q{i}") for i in range(len(qs))])


def quantiles(df: DataFrame, value: str, qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row of exact, interpolated quantiles of ``value`` over all non-null values.

    All are null when there is no value. ``qs`` ascend.
    """
    values = df.select(F.col(value).alias("_v"))
    ranges = values.select(_ranges(qs).alias("_s")).scalar()
    found = _selected(values.withColumn("_s", ranges), [], qs)
    return found.select(*[F.col(f"_q{i}").alias(n) for i, n in enumerate(names)])


def quantile_scalar(df: DataFrame, value: str, q: float) -> Column:
    """The exact quantile of ``value`` as a scalar subquery column (evaluated once, lazily)."""
    return quantiles(df, value, [q], ["quantile"]).scalar()


def group_quantile(df: DataFrame, keys: Sequence[str], value: str, q: float, *,
                   out: str = "quantile", null_if_any_missing: bool = True,
                   count_name: str = "rows") -> DataFrame:
    """Exact quantile of ``value`` per group of ``keys``.

    Rows with a null key belong to no group. With ``null_if_any_missing`` a
    group that holds a null value gets a null quantile, and ``count_name``
    counts all its rows; otherwise only non-null values are counted and used,
    and groups without any are left out.
    """
    keys = list(keys)
    values = df.where(not_null(keys)).select(*keys, F.col(value).alias("_v"))
    groups = values.groupBy(*keys).agg(_ranges([q]).alias("_s"))
    complete = F.col("_s.n") == F.col("_s.rows") if null_if_any_missing else F.col("_s.n") > 0
    found = _selected(values.join(groups.where(complete), keys), keys, [q])
    if null_if_any_missing:
        return groups.join(found, keys, "left").select(*keys, F.col("_s.rows").alias(count_name),
                                                       F.col("_q0").alias(out))
    return groups.join(found, keys).select(*keys, F.col("_s.n").alias(count_name), F.col("_q0").alias(out))


def approx_group_quantile(df: DataFrame, keys: Sequence[str], value: str, q: float, *,
                          out: str = "quantile", count_name: str = "rows",
                          accuracy: int = ACCURACY, keep_null_keys: bool = False) -> DataFrame:
    """Approximate quantile per group with rank error at most ``1/accuracy`` of the group size.

    The result is always one of the group's values. Only non-null values count;
    groups without any are left out.
    """
    base = df if keep_null_keys else df.where(not_null(keys))
    return (base.where(F.col(value).isNotNull())
                .groupBy(*keys)
                .agg(F.count(F.col(value)).alias(count_name),
                     F.percentile_approx(F.col(value), float(q), accuracy).alias(out)))
