"""Text column expressions with the splitting and trimming rules of the logs.

The log formats were produced and checked by tools that split text the way
Java's ``String.split`` does: trailing empty pieces are dropped, a line
made only of separators has no pieces, and an empty line has one empty
piece.  Spark's ``split`` keeps trailing empties, so these helpers strip
them first.  Patterns end in ``\\z``: in Java ``$`` also matches before a
final line feed.  Everything stays a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, sep_regex: str) -> Column:
    """Split on every match of a one-character separator pattern and drop
    trailing empty pieces.

    ``''`` gives ``['']``; a value made only of separators gives ``[]``;
    ``'a||b||'`` split on ``\\|`` gives ``['a', '', 'b']``.  Null stays null.
    """
    col = _col(c)
    stripped = F.regexp_replace(col, f"(?:{sep_regex})+\\z", "")
    pieces = F.split(stripped, sep_regex, -1)
    return (F.when(col == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(pieces))


def java_trim(c: Column | str) -> Column:
    """Trim every character up to U+0020 from both ends, as Java's ``trim``."""
    return F.btrim(_col(c), F.lit("".join(map(chr, range(0x21)))))


def is_digits(c: Column | str, min_len: int = 1, max_len: int | None = None,
              signed: bool = False) -> Column:
    """True when the text is ASCII digits only (optionally after one '-')."""
    upper = "" if max_len is None else str(max_len)
    sign = "-?" if signed else ""
    return F.coalesce(_col(c).rlike(f"^{sign}[0-9]{{{min_len},{upper}}}\\z"), F.lit(False))


def is_decimal_text(c: Column | str, max_scale: int = 2) -> Column:
    """ASCII digits, optionally followed by '.' and 1 to ``max_scale`` digits."""
    return F.coalesce(_col(c).rlike(f"^[0-9]+(\\.[0-9]{{1,{max_scale}}})?\\z"), F.lit(False))


def with_prefix(c: Column | str, prefix: str = "str_") -> Column:
    """The value as text behind a fixed prefix, e.g. ``str_3110457``."""
    return F.concat(F.lit(prefix), _col(c).cast("string"))


def or_placeholder(c: Column | str, placeholder: str = "无") -> Column:
    """Replace null by a placeholder text; reports use '无' ("none")."""
    return F.coalesce(_col(c), F.lit(placeholder))


def try_cast(c: Column | str, data_type: str) -> Column:
    """Cast that gives null instead of failing on a value that does not fit."""
    return _col(c).try_cast(data_type)
