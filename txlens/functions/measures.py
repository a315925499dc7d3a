"""Column expressions shared by every report.

All of them are plain Spark expressions, so they stay inside whole-stage
codegen and aggregate partially before any shuffle.

Populations differ between reports (all rows, finished rows, successful rows)
and each operator names its own; these helpers only spell the predicates and
measures once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "OK", "FAIL", "DONE_STATES", "STATES", "PEAK", "NORMAL",
    "col", "is_ok", "is_fail", "is_done", "hour_of", "period_of",
    "round_half_away", "exact_round_ratio", "exact_mean_rounded", "err_pct", "ok_volume",
    "count_where", "mean_where", "pct", "safe_div", "money", "instant",
]

# Transaction states used by the reports.
OK = "exitosa"
FAIL = "fallida"
DONE_STATES = (OK, FAIL)
STATES = ("pendiente", "procesando", "exitosa", "fallida", "cancelada")

# Period labels: peak hours are 18:00 to 23:59 inclusive.
PEAK = "Hora Pico"
NORMAL = "Hora Normal"
PEAK_FIRST_HOUR = 18
PEAK_LAST_HOUR = 23


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ok(estado: str | Column = "estado") -> Column:
    """Exactly ``exitosa``; dirty variants such as ``EXITOSA`` do not count."""
    return col(estado) == F.lit(OK)


def is_fail(estado: str | Column = "estado") -> Column:
    return col(estado) == F.lit(FAIL)


def is_done(estado: str | Column = "estado") -> Column:
    return col(estado).isin(*DONE_STATES)


def hour_of(ts: str | Column = "timestamp_inicio") -> Column:
    return F.hour(col(ts))


def period_of(hour: str | Column, first: int = PEAK_FIRST_HOUR,
              last: int = PEAK_LAST_HOUR) -> Column:
    """``Hora Pico`` for hours ``first..last`` inclusive, else ``Hora Normal``."""
    return F.when(col(hour).between(first, last), F.lit(PEAK)).otherwise(F.lit(NORMAL))


def round_half_away(c: str | Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, ties away from zero.

    Binary doubles cannot hold most decimal ties (94.865 is stored as
    94.86499999...), so a tolerance of 1e-6 in the scaled value treats values
    that close to a tie as the tie.  Exact integer and decimal means use
    :func:`exact_mean_rounded` instead.
    """
    x = col(c).cast("double")
    scale = float(10 ** digits)
    return (F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5 + 1e-6)) / F.lit(scale))


def exact_round_ratio(num: str | Column, den: str | Column, digits: int = 2,
                      num_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places, exactly.

    ``num`` is an integer or a decimal with ``num_scale`` fractional digits and
    ``den`` a positive count.  The quotient is formed with integer arithmetic
    on decimal(38,0), so ties round correctly however large the inputs are.
    NULL when ``den`` is 0 or NULL or ``num`` is NULL.
    """
    k = max(digits, num_scale)
    u = (col(num) * F.lit(10 ** k)).cast("decimal(38,0)")
    d = (col(den) * F.lit(10 ** (k - digits))).cast("decimal(38,0)")
    a = F.abs(u) * 2 + d
    b = d * 2
    q = (a - F.pmod(a, b)) / b
    return F.when(d > 0, (F.signum(u) * q.cast("double")) / F.lit(float(10 ** digits)))


def exact_mean_rounded(c: str | Column, digits: int = 2, scale: int = 0) -> Column:
    """Aggregate: mean of an integer (``scale`` 0) or decimal column rounded
    half away from zero, computed exactly from its sum and count.

    NULL values are skipped; a mean over no values is NULL.
    """
    x = col(c)
    return exact_round_ratio(F.sum(x), F.count(x), digits, scale)


def count_where(cond: Column) -> Column:
    """Aggregate: rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def mean_where(cond: Column, c: str | Column) -> Column:
    """Aggregate: mean of non-NULL ``c`` over rows where ``cond`` holds."""
    return F.avg(F.when(cond, col(c)))


def safe_div(a: Column, b: Column) -> Column:
    """Division that gives NULL instead of failing on a zero denominator."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def pct(part: Column, whole: Column) -> Column:
    return safe_div(part * F.lit(100.0), whole)


def err_pct(estado: str | Column = "estado") -> Column:
    """Aggregate: 100 x failed rows / all rows of the group, unrounded."""
    return pct(count_where(is_fail(estado)), F.count(F.lit(1)))


def money(c: Column) -> Column:
    """Sums of decimal(15,2) amounts keep Spark's widened decimal(25,2)."""
    return c.cast("decimal(25,2)")


def ok_volume(amount: str | Column = "monto_usd", estado: str | Column = "estado") -> Column:
    """Aggregate: sum of amounts of successful rows; 0 for a group without
    any, NULL when the input has no rows at all."""
    s = F.sum(F.when(is_ok(estado), col(amount)))
    return money(F.when(F.count(F.lit(1)) > 0, F.coalesce(s, F.lit(0))))


def instant(value: str | dt.date | dt.datetime) -> Column:
    """A date or time without zone.  It goes through text, as a datetime
    literal would be shifted by the time zone of the machine that plans the
    query; a datetime that has a zone is taken in UTC."""
    if isinstance(value, dt.datetime) and value.tzinfo:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(str(value)).cast("timestamp_ntz")
