"""Small column builders for conditional aggregation.

Most features are many conditional counts over one grouping. Building them as
``count_if``/``sum(when(...))`` expressions lets a single ``agg`` (one scan, one
shuffle with map-side partial aggregation) produce a whole feature block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel import config


def is_type(code: int) -> Column:
    return F.col("type") == F.lit(code)


def count_where(condition: Column) -> Column:
    """Number of rows meeting the condition, as a bigint (0 when none)."""
    return F.count_if(condition)


def events_where(condition: Column) -> Column:
    """Number of events meeting the condition, where each row stands for ``events`` of them (0 when none)."""
    return F.coalesce(F.sum(F.when(condition, F.col("events"))), F.lit(0)).cast("bigint")


def type_counts_exprs(prefix: str = "n_", suffix: str = "", condition: Column | None = None, count=count_where) -> list[Column]:
    """One count per action type, named ``{prefix}{type}{suffix}``."""
    out = []
    for code, name in config.ACTION_TYPES.items():
        cond = is_type(code) if condition is None else (condition & is_type(code))
        out.append(count(cond).alias(f"{prefix}{name}{suffix}"))
    return out


def side_by_side(cells: DataFrame, keys: list[str], *also: Column) -> DataFrame:
    """One row per key from one row per key and action type, with a struct column named after each type.

    The struct holds the other columns of the type's row and is NULL without one. Wide features are summed by type first
    and then set side by side, as an aggregation of hundreds of conditional sums does them all for every event."""
    values = F.struct(*[c for c in cells.columns if c not in (*keys, "type")])
    return cells.groupBy(*keys).agg(*also, *[F.first(F.when(is_type(code), values), ignorenulls=True).alias(name)
                                             for code, name in config.ACTION_TYPES.items()])


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """As safe_ratio, but 0.0 where the ratio is undefined."""
    return F.coalesce(safe_ratio(numerator, denominator), F.lit(0.0))


def smoothed_ratio(numerator: Column, denominator: Column, scale: float = 1.0,
                   epsilon: float = config.EPSILON) -> Column:
    """scale * numerator / (denominator + epsilon)."""
    return F.lit(scale) * numerator.cast("double") / (denominator.cast("double") + F.lit(epsilon))


def flag(condition: Column) -> Column:
    """A 0/1 int column."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))
