"""Money, rounding and percentage expressions.

Money is summed as DECIMAL(28,6) so totals do not depend on the order in which
partitions are combined.  Reported figures are rounded half-up to two places by
way of a decimal, which avoids the binary-fraction surprises of rounding a
double directly (1.005 would otherwise round down).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,6)"
ROUNDING = "decimal(38,9)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c: str | Column) -> Column:
    """A money amount as an exact decimal, ready to be summed."""
    return _col(c).cast(MONEY)


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round half-up to `places` decimals and return a double."""
    return F.round(_col(c).cast(ROUNDING), places).cast("double")


def round_money(total: str | Column, places: int = 2) -> Column:
    """Round a decimal money total half-up and return a double."""
    return F.round(_col(total), places).cast("double")


def pct(numerator: str | Column, denominator: str | Column) -> Column:
    """100 x numerator / denominator as a double; NULL when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * _col(numerator), _col(denominator).cast("double"))


def item_total_value(price: str | Column, freight: str | Column) -> Column:
    """Price plus freight, each NULL read as 0: the revenue of one order line."""
    return F.coalesce(_col(price), F.lit(0.0)) + F.coalesce(_col(freight), F.lit(0.0))


def numeric_value(c: str | Column) -> Column:
    """Text read as a number, 0 when it is not one."""
    return F.coalesce(_col(c).cast("string").try_cast("double"), F.lit(0.0))
