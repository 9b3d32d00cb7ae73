"""Column expressions for period labels.

Providers write periods in several shapes: ``2020M01`` in workbooks, ``2020Q1``
or ``2020.0`` in monitor sheets, ``2020-01``/``2020-Q1``/``2020`` in release
files.  Published labels keep the provider's shape; typed ``period_start`` and
``period_end`` dates are added for ranges and ordering.  Everything here is a
built-in Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quarter codes and the month-day of the quarter's last day, as monitor sheets
# label a quarterly observation.
QUARTER_END_DAYS = {"Q1": "-03-31", "Q2": "-06-30", "Q3": "-09-30", "Q4": "-12-31"}

# Release period labels by frequency code: month, quarter, year.
MONTH_LABEL_RE = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
QUARTER_LABEL_RE = r"^[0-9]{4}-Q[1-4]\z"
YEAR_LABEL_RE = r"^[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(c: Column | str) -> Column:
    """``2020M01`` -> ``2020-01``: every ``M`` becomes ``-``, no padding added."""
    return F.replace(_col(c), F.lit("M"), F.lit("-"))


def quarter_end(c: Column | str) -> Column:
    """``2020Q1`` -> ``2020-03-31``; a label not ending in Q1..Q4 gives null."""
    c = _col(c)
    ends = F.create_map(*[F.lit(x) for kv in QUARTER_END_DAYS.items() for x in kv])
    return F.concat(F.substring(c, 1, 4), F.try_element_at(ends, F.right(c, F.lit(2))))


def year_start(c: Column | str) -> Column:
    """``2020`` or ``2020.0`` -> ``2020-01-01``."""
    return F.concat(F.substring(_col(c), 1, 4), F.lit("-01-01"))


def normalize_period(c: Column | str, frequency: Column | str) -> Column:
    """Monitor-sheet period label by sheet frequency.

    ``monthly`` sheets use :func:`month_label`, ``quarterly`` sheets
    :func:`quarter_end`, and every other sheet :func:`year_start`.
    """
    c, frequency = _col(c), _col(frequency)
    return (
        F.when(frequency == "monthly", month_label(c))
        .when(frequency == "quarterly", quarter_end(c))
        .otherwise(year_start(c))
    )


def _year(t: Column) -> Column:
    return F.substring(t, 1, 4).try_cast("int")


def period_start(time: Column | str, frequency: Column | str | None = None) -> Column:
    """First day of the month, quarter or year a release label names.

    ``YYYY-MM`` -> first of that month, ``YYYY-Qn`` -> first day of the
    quarter, ``YYYY`` -> 1 January.  Other text gives null.  With
    ``frequency`` (``M``/``Q``/``A``), a label must also match its frequency.
    """
    t = _col(time)
    is_m, is_q, is_a = t.rlike(MONTH_LABEL_RE), t.rlike(QUARTER_LABEL_RE), t.rlike(YEAR_LABEL_RE)
    if frequency is not None:
        f = _col(frequency)
        is_m, is_q, is_a = is_m & (f == "M"), is_q & (f == "Q"), is_a & (f == "A")
    month = F.substring(t, 6, 2).try_cast("int")
    quarter = F.substring(t, 7, 1).try_cast("int")
    return (
        F.when(is_m, F.make_date(_year(t), month, F.lit(1)))
        .when(is_q, F.make_date(_year(t), quarter * 3 - 2, F.lit(1)))
        .when(is_a, F.make_date(_year(t), F.lit(1), F.lit(1)))
    )


def period_end(time: Column | str, frequency: Column | str | None = None) -> Column:
    """Last day of the month, quarter or year a release label names."""
    t = _col(time)
    start = period_start(t, frequency)
    return (
        F.when(t.rlike(MONTH_LABEL_RE), F.last_day(start))
        .when(t.rlike(QUARTER_LABEL_RE), F.last_day(F.add_months(start, 2)))
        .when(t.rlike(YEAR_LABEL_RE), F.last_day(F.add_months(start, 11)))
    )


def period_label(start: Column | str, frequency: Column | str) -> Column:
    """Release label of a period start: ``YYYY-MM``, ``YYYY-Qn`` or ``YYYY``."""
    d, f = _col(start), _col(frequency)
    return (
        F.when(f == "M", F.date_format(d, "yyyy-MM"))
        .when(f == "Q", F.concat(F.date_format(d, "yyyy"), F.lit("-Q"), F.quarter(d).cast("string")))
        .when(f == "A", F.date_format(d, "yyyy"))
    )


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole months from one month start to another, as an integer."""
    a, b = _col(later), _col(earlier)
    return (F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)


def month_index(start: Column | str) -> Column:
    """Months since year 0 of a date; consecutive months differ by one."""
    d = _col(start)
    return F.year(d) * 12 + F.month(d) - 1


def frequency_step_months(frequency: Column | str) -> Column:
    """Months per period for frequency codes ``M``, ``Q`` and ``A``."""
    f = _col(frequency)
    return F.when(f == "M", 1).when(f == "Q", 3).when(f == "A", 12)
