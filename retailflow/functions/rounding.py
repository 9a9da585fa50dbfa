"""Exact money arithmetic and half-away-from-zero rounding.

Marts report sums, means and ratios rounded half away from zero to two
decimals.  Summing doubles gives answers that depend on partition order, and
dividing Spark decimals rounds the quotient once before the final rounding,
which can flip a half-cent.  These helpers keep every aggregate exact:

* measures are summed as ``DECIMAL(38, 6)`` (exact for money and percentages),
* a ratio ``factor * num / den`` is rounded with integer arithmetic on the
  exact operands, so the result is the correctly rounded value of the true
  quotient, whatever the engine or the partitioning.

Everything is a built-in Column expression and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,6)"
_INT = "decimal(38,0)"
_MICRO = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A measure as an exact decimal with six places, ready to be summed."""
    return _col(c).cast(MONEY)


def round_decimal(c: Column | str, scale: int = 2) -> Column:
    """Round an exact decimal half away from zero and return it as a double."""
    return F.round(_col(c), scale).cast("double")


def _micro_units(c: Column) -> Column:
    # an exact decimal (or integer) scaled to an integer count of millionths
    return (c.cast(MONEY) * F.lit(_MICRO).cast(_INT)).cast(_INT)


def exact_ratio(num: Column | str, den: Column | str, factor: int = 1, scale: int = 2) -> Column:
    """``round(factor * num / den, scale)`` computed exactly, half away from zero.

    ``num`` and ``den`` must be exact (integers or decimals with at most six
    places, such as the sum of :func:`money` values).  Returns a double, or NULL
    when either operand is NULL or ``den`` is zero.
    """
    n = _micro_units(_col(num))
    d = _micro_units(_col(den))
    unit = 10**scale
    a = F.abs(n) * F.lit(2 * factor * unit).cast(_INT) + F.abs(d)
    b = F.abs(d) * F.lit(2).cast(_INT)
    quotient = ((a - a % b) / b).cast("long")
    sign = F.signum(n) * F.signum(d)
    value = (quotient * sign).cast("double") / F.lit(float(unit))
    return F.when(d != 0, value)


# --- the same arithmetic written as DuckDB SQL, for the oracles ---------------------


def sql_money(expr: str) -> str:
    """SQL for :func:`money`."""
    return f"CAST({expr} AS DECIMAL(38,6))"


def sql_round_double(expr: str, scale: int = 2) -> str:
    """SQL rounding a double the way Spark does: on its shortest decimal text."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {scale}) AS DOUBLE)"


def sql_round_decimal(expr: str, scale: int = 2) -> str:
    """SQL for :func:`round_decimal`."""
    return f"CAST(round({expr}, {scale}) AS DOUBLE)"


def sql_exact_ratio(num: str, den: str, factor: int = 1, scale: int = 2) -> str:
    """SQL for :func:`exact_ratio`, with HUGEINT integer division."""
    n = f"CAST(CAST({num} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    d = f"CAST(CAST({den} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    unit = 10**scale
    q = f"((abs({n}) * {2 * factor * unit} + abs({d})) // (2 * abs({d})))"
    return f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * {q} AS DOUBLE) / {float(unit)} END)"
