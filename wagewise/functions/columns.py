"""Column expressions used across the jobs.

Everything here is a plain ``pyspark.sql.functions`` composition, so it runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagewise.config import LIMIT_CAP


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loan_limit(salary: Column | str, cap: int = LIMIT_CAP) -> Column:
    """Average salary capped at ``cap``; a NULL salary stays NULL.

    Written as a CASE on purpose: ``least`` skips NULL and would grant the
    whole cap to an account without a salary.
    """
    s = _col(salary)
    return F.when(s > F.lit(cap), F.lit(cap).cast("decimal(18,2)")).otherwise(s)


def wall_clock(ts) -> Column:
    """A TIMESTAMP_NTZ literal of a naive datetime, independent of any time zone.

    ``lit(datetime)`` would build a zoned timestamp whose wall clock shifts
    with the session time zone; going through text keeps the wall clock.
    """
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def month_start(date: Column | str) -> Column:
    """First day of the month of ``date``."""
    return F.trunc(_col(date), "MM")


def canonical_text(text: Column | str) -> Column:
    """Text without outer white space, upper-cased."""
    return F.upper(F.btrim(_col(text), F.lit(" \t\n\x0b\x0c\r")))


def direction(dr_cr: Column | str) -> Column:
    """Normalised debit/credit marker: 'C' for C or CR, 'D' for D or DR, else NULL."""
    t = canonical_text(dr_cr)
    return (F.when(t.isin("C", "CR"), F.lit("C"))
            .when(t.isin("D", "DR"), F.lit("D")))


def count_text(c: Column | str) -> Column:
    """A count rendered as a plain integer."""
    return _col(c).cast("bigint").cast("string")


def money_text(c: Column | str) -> Column:
    """An amount rendered with two decimals, never in scientific notation."""
    return _col(c).cast("decimal(28,2)").cast("string")


def ts_text(c: Column | str) -> Column:
    """A timestamp rendered as 'yyyy-MM-dd HH:mm:ss'."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def winner(*cols: str) -> Column:
    """Greatest row by the listed columns in order, NULL lowest.

    ``max`` over a struct compares field by field and orders NULL first, so
    this picks the winning version of a key in one aggregation, with partial
    (map-side) aggregation instead of a full sort of every row.
    """
    return F.max(F.struct(*[F.col(c) for c in cols]))
