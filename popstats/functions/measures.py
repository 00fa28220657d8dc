"""Column expressions shared by the analyses.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation. Divisions go through ``try_divide`` so a zero or NULL divisor
gives NULL instead of an error under ANSI mode. Values that a report rounds
"half up" are computed in exact decimal arithmetic first, so a true tie such
as 12.345 becomes 12.35 regardless of binary floating-point error.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from popstats.layouts import REGION_NAMES, SQ_MILES_PER_SQ_METRE

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """part / whole as a double; NULL when whole is 0 or either side is NULL."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """part / whole * 100, unrounded; NULL when whole is 0 or NULL."""
    return ratio(part, whole) * F.lit(100.0)


def pct_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """(current - previous) / previous * 100, unrounded; NULL for a 0 or NULL previous."""
    cur, prev = _col(current), _col(previous)
    return F.try_divide((cur - prev).cast("double"), prev.cast("double")) * F.lit(100.0)


def exact_quotient(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator of whole numbers as a decimal with 14 fraction digits."""
    num = _col(numerator).cast("decimal(24,0)")
    den = _col(denominator).cast("decimal(19,0)")
    return F.try_divide(num, den)


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(value, scale).cast("double")


def growth_rounded(later: ColumnOrName, earlier: ColumnOrName, scale: int = 2) -> Column:
    """(later - earlier) / earlier * 100 rounded half up, computed exactly.

    NULL when either value is NULL or ``earlier`` is 0.
    """
    diff_times_100 = (_col(later) - _col(earlier)) * F.lit(100)
    return round_half_up(exact_quotient(diff_times_100, earlier), scale)


def square_miles_exact(square_metres: ColumnOrName) -> Column:
    """Square metres times 3.861e-7 as an exact decimal."""
    factor = F.lit(Decimal(SQ_MILES_PER_SQ_METRE))
    return _col(square_metres).cast("decimal(20,0)") * factor


def square_miles_rounded(square_metres: ColumnOrName, scale: int = 2) -> Column:
    """Square miles rounded half up, kept as a decimal for later exact sums."""
    return F.round(square_miles_exact(square_metres), scale)


def square_miles(square_metres: ColumnOrName) -> Column:
    """Unrounded square miles as a double."""
    return _col(square_metres).cast("double") * F.lit(float(SQ_MILES_PER_SQ_METRE))


def decade(year: ColumnOrName = "YEAR") -> Column:
    """floor(year / 10) * 10 as a bigint."""
    return (F.floor(_col(year) / F.lit(10)) * F.lit(10)).cast("bigint")


def region_name(region: ColumnOrName = "REGION") -> Column:
    """Census region name of a region code; NULL for other codes."""
    expr = None
    for code, name in REGION_NAMES.items():
        cond = _col(region) == F.lit(code)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def diversity_index(groups: list[ColumnOrName], total: ColumnOrName) -> Column:
    """Gini-Simpson index 1 - sum((group / total)^2).

    NULL when total is 0 or NULL or any group is NULL.
    """
    squares = [F.pow(ratio(g, total), F.lit(2.0)) for g in groups]
    summed = squares[0]
    for sq in squares[1:]:
        summed = summed + sq
    return F.lit(1.0) - summed


def sum_all(columns: list[ColumnOrName]) -> Column:
    """a + b + ...; NULL as soon as one operand is NULL."""
    out = _col(columns[0])
    for c in columns[1:]:
        out = out + _col(c)
    return out


def as_int_code(code: ColumnOrName) -> Column:
    """A numeric code as an integer, so '7' and '007' compare equal; NULL if not numeric."""
    return F.trim(_col(code)).try_cast("int")
