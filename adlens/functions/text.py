"""Text predicates and splitting that match the log's conventions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_blank(c: Column) -> Column:
    """True when ``c`` is not null and holds a character that is not white space.

    White space follows the JVM's definition: tab, line breaks, U+001C-U+001F
    and Unicode space/line/paragraph separators except the no-break spaces
    (U+00A0, U+2007, U+202F). ``trim`` would miss tabs and U+3000. Most values begin
    with a visible ASCII character, which settles them without a pattern match.
    """
    return F.coalesce(F.ascii(c).between(0x21, 0x7E) | c.rlike(r"\P{javaWhitespace}"), F.lit(False))


def split_all(c: Column, sep: str) -> Column:
    """Split on every occurrence of the literal ``sep``, keeping empty fields.

    A string with k separators always gives k + 1 fields; '' gives [''].
    """
    return F.split(c, re.escape(sep), -1)


def split_tokens(c: Column, sep: str) -> Column:
    """Split on the literal ``sep`` and drop empty tokens (no trimming)."""
    return F.filter(split_all(c, sep), lambda t: t != F.lit(""))
