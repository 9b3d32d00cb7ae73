"""Column expressions for labels, file names and split codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind, Unicode included.
_SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Removes surrounding white space, tabs and Unicode spaces included."""
    return F.regexp_replace(_col(c), _SURROUNDING_SPACE, "")


def squeeze_double_spaces(c: Column | str) -> Column:
    """Replaces each pair of spaces by one in a single left-to-right pass.

    Three spaces become two, as a one-pass ``str.replace`` does.
    """
    return F.replace(_col(c), F.lit("  "), F.lit(" "))


def clean_item_label(c: Column | str, cut_at_hyphen: bool = True) -> Column:
    """Short item label of a commodity column.

    Keeps the text before the first ``-`` (the whole text if none), squeezes
    double spaces once, then strips surrounding white space.
    """
    c = _col(c)
    if cut_at_hyphen:
        c = F.substring_index(c, "-", 1)
    return strip_space(squeeze_double_spaces(c))


def file_stem(path: Column | str, folder: str = "", suffix: str = ".xlsx") -> Column:
    """File name without its folder and suffix (``monitor/a,b.xlsx`` -> ``a,b``)."""
    p = _col(path)
    if folder:
        p = F.when(p.startswith(folder), F.substring(p, len(folder) + 1, 1 << 30)).otherwise(p)
    name = F.regexp_extract(p, r"([^/]*)$", 1)
    if suffix:
        cut = F.regexp_extract(p, r"([^/]*)" + _regex_quote(suffix) + "$", 1)
        name = F.when(p.endswith(suffix), cut).otherwise(name)
    return name


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def split_parts(c: Column | str, sep: str, n: int, limit: int = -1) -> list[Column]:
    """First ``n`` pieces of a text split at a literal separator.

    Pieces are not trimmed; missing pieces are null.  ``limit=2`` splits once.
    """
    parts = F.split(_col(c), _regex_quote(sep), limit)
    return [F.get(parts, i) for i in range(n)]


def coverage_label(start: Column | str, end: Column | str) -> Column:
    """``start~end``; null when either side is null."""
    return F.concat(_col(start), F.lit("~"), _col(end))
