"""Column expressions that read numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, an
# optional exponent.  Spark's own cast also takes ``1d``, ``Infinity`` and the
# like, which providers never mean as numbers.
NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True when the text, surrounding spaces removed, is a plain number."""
    return F.trim(_col(c)).rlike(NUMBER_RE)


def parse_number(
    c: Column | str,
    markers: tuple[str, ...] = (),
    strict: bool = True,
    what: str = "number",
    thousands: bool = True,
) -> Column:
    """Reads text like ``1,234.5`` as a double.

    Thousands commas are removed, unless ``thousands`` is false, and
    surrounding spaces ignored.  Text equal
    to one of ``markers`` (such as ``..``) and null give null.  Any other text
    that is not a number fails the job when ``strict``; otherwise it is null.
    """
    raw = _col(c)
    text = F.trim(F.replace(raw, F.lit(","), F.lit("")) if thousands else raw)
    ok = text.rlike(NUMBER_RE)
    bad = (
        F.raise_error(F.concat(F.lit(f"not a {what}: "), raw))
        if strict
        else F.lit(None)
    )
    parsed = F.when(raw.isNull(), F.lit(None)).when(ok, text.cast("double"))
    for m in markers:
        parsed = parsed.when(raw == F.lit(m), F.lit(None))
    return parsed.otherwise(bad).cast("double")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so means skip it as pandas does."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def usable(c: Column | str) -> Column:
    """True for a value that is neither null nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)
