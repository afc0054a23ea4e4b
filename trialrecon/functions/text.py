"""Text expressions used to clean keys, headers, notes and labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialrecon.spec import PROGRAM_MARKER

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# en quad to hair space block U+2000-U+200A, line separator, paragraph
# separator, narrow no-break space, medium mathematical space and ideographic
# space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression class, written so that both Java
# regular expressions (Spark) and RE2 (DuckDB) read it the same way.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Title separator: a semicolon together with any whitespace around it.
TITLE_SEPARATOR = WHITESPACE_CLASS + "*;" + WHITESPACE_CLASS + "*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and no-break spaces too).

    Spark's plain ``trim`` removes only ASCII spaces, so the character set is
    passed explicitly.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_prefix(c: Column | str, prefix: str = PROGRAM_MARKER) -> Column:
    """Remove one leading ``prefix`` (case-sensitive); other values pass unchanged."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def normalize_header(c: Column | str) -> Column:
    """Header form used for comparisons: trimmed of Unicode whitespace, lower-cased."""
    return F.lower(strip_ws(c))


def first_number(c: Column | str) -> Column:
    """The first run of ASCII digits as a double; null when there is none.

    ``'до 1 500'`` gives 1 and ``'2.5 тыс.'`` gives 2: only the first run counts.
    """
    digits = F.regexp_extract(_col(c), "([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("double"))


def partition_label(c: Column | str, width: int = 31) -> Column:
    """A short label for a team: ``:``, ``\\`` and ``/`` removed, cut to ``width`` characters."""
    return F.substring(F.translate(_col(c), ":\\/", ""), 1, width)


def whole_number_text(c: Column | str) -> Column:
    """Write numbers stored with a zero fraction (``'12345.0'``) as integers (``'12345'``)."""
    return F.regexp_replace(_col(c), r"^(-?[0-9]+)\.0+$", "$1")
