"""Text expressions for the export's multi-value fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(c: ColumnOrName, sep: str = ";") -> Column:
    """Split a delimited list on a literal separator, keeping empty tokens.

    NULL stays NULL and ``''`` gives an empty array (Spark's ``split`` would
    give ``['']``); ``'a;'`` gives ``['a', '']``.
    """
    c = _col(c)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(
        F.split(c, re.escape(sep), -1)
    )


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip U+0020 spaces at both ends; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def list_tokens(c: ColumnOrName, sep: str = ";") -> Column:
    """The trimmed tokens of a delimited list, as an array (NULL for NULL)."""
    return F.transform(split_list(c, sep), lambda t: trim_spaces(t))


def concat_text(*cols: ColumnOrName) -> Column:
    """Concatenate text; any NULL input gives NULL (unlike ``concat_ws``)."""
    return F.concat(*(_col(c) for c in cols))


# Leading or trailing white space in the Unicode sense: spaces, tabs,
# no-break spaces and line breaks.
_EDGE_WHITE_SPACE = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"


def trim_white_space(c: ColumnOrName) -> Column:
    """Strip white space of any kind at both ends, line breaks and no-break spaces included."""
    return F.regexp_replace(_col(c), _EDGE_WHITE_SPACE, "")


def fold_name(c: ColumnOrName) -> Column:
    """Fold a name for spelling comparison: lower case, edge white space removed."""
    return trim_white_space(F.lower(_col(c)))
