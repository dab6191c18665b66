"""Column expressions shared by the jobs.

Everything here is a plain ``Column`` built from ``pyspark.sql.functions``, so
it stays inside whole-stage code generation. Sessions run with ANSI mode on,
where ``x / 0`` raises; the helpers below spell out the IEEE results that the
feature definitions need instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Constant used in the cyclical encodings of calendar parts: sin(2 * 3.14159 * x / period).
# It is 3.14159, not pi, and the encodings must keep it to reproduce the features.
CYCLE_PI = 3.14159

# Periods of the cyclical encodings: day of month, month, weekday, ISO week.
CYCLE_PERIODS = {"day": 31, "month": 12, "weekday": 7, "week": 52}

# Finite stand-ins for infinities when model inputs are cleaned.
NONFINITE_CAP = 1e6


def ieee_div(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` with IEEE results on a zero denominator.

    x / 0 is +inf for x > 0, -inf for x < 0 and NaN for 0 or NaN; a null on
    either side gives null.
    """
    num = numerator.cast("double")
    den = denominator.cast("double")
    return F.when(den == 0, num * F.lit(INF)).otherwise(num / den)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def sanitize_nonfinite(c: Column, cap: float = NONFINITE_CAP) -> Column:
    """Null and NaN become 0, +inf becomes ``cap``, -inf ``-cap``; finite values stay."""
    return (F.when(c.isNull() | F.isnan(c), F.lit(0.0))
            .when(c == F.lit(INF), F.lit(cap))
            .when(c == F.lit(-INF), F.lit(-cap))
            .otherwise(c))


def round_clip(c: Column) -> Column:
    """Round half to even, floor at zero, as a whole number (null stays null)."""
    x = c.cast("double")
    return F.when(x.isNotNull(), F.greatest(F.bround(x, 0), F.lit(0.0)).cast("long"))


def route_text(srcid: Column | str = "srcid", destid: Column | str = "destid") -> Column:
    """Route id ``<srcid>_<destid>``; null if either side is null."""
    return F.concat(F.col(srcid).cast("string") if isinstance(srcid, str) else srcid.cast("string"),
                    F.lit("_"),
                    F.col(destid).cast("string") if isinstance(destid, str) else destid.cast("string"))


def iso_weekday(d: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(d) + 1).cast("int")


def date_part_columns(d: Column) -> dict[str, Column]:
    """Calendar parts of a date. ``week`` is the ISO week, ``year`` the calendar year."""
    return {
        "weekday": iso_weekday(d),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "week": F.weekofyear(d).cast("int"),
        "day_of_year": F.dayofyear(d).cast("int"),
        "year": F.year(d).cast("int"),
    }


def cyclic_sin(x: Column, period: int) -> Column:
    return F.sin(F.lit(2 * CYCLE_PI) * x / F.lit(float(period)))


def cyclic_cos(x: Column, period: int) -> Column:
    return F.cos(F.lit(2 * CYCLE_PI) * x / F.lit(float(period)))


def min_skip_nan(c: Column) -> Column:
    """Minimum over non-NaN values; NaN if only NaN values are present."""
    kept = F.min(F.when(~F.isnan(c), c))
    return F.when(kept.isNull() & (F.count(c) > 0), F.lit(float("nan"))).otherwise(kept)


def max_skip_nan(c: Column) -> Column:
    """Maximum over non-NaN values; NaN if only NaN values are present."""
    kept = F.max(F.when(~F.isnan(c), c))
    return F.when(kept.isNull() & (F.count(c) > 0), F.lit(float("nan"))).otherwise(kept)


def sum_or_zero(c: Column) -> Column:
    """Sum that is 0, not null, when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0.0))
