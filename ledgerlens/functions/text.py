"""Text cleanup as native Column expressions.

Exports arrive with leading and trailing white space of many kinds (tabs,
no-break spaces, ideographic spaces).  Spark's one-argument ``trim`` only
removes ASCII spaces, so trimming here passes the full set of Unicode
``White_Space`` code points as trim characters; deleting characters uses
``translate``.  Both are plain character scans, several times cheaper per
cell than a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space code points: ASCII tab to carriage return and space,
# next line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CODEPOINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)

# The same set as a regular-expression class, in a syntax Java and RE2 both accept.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Cell values that a spreadsheet export writes for an empty cell; a cell equal
# to one of these, byte for byte, is read as null.
SHEET_NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None", "<NA>")

# Values that still mean "empty" once a text cell has been trimmed.  The check
# is case-sensitive: lower-case "none" is a real value.
TEXT_NULL_TOKENS = ("", "nan", "None")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove Unicode white space at both ends of a string (a character-set trim, no regex)."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def remove_whitespace(c: Column | str) -> Column:
    """Remove every Unicode white-space character from a string."""
    return F.translate(_col(c), WHITESPACE_CHARS, "")


def sheet_null(c: Column | str) -> Column:
    """Null a raw cell that is exactly a spreadsheet null token; keep anything else as is."""
    col = _col(c)
    return F.when(col.isin(*SHEET_NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def null_text_tokens(trimmed: Column | str) -> Column:
    """Null a trimmed value that is empty, ``nan`` or ``None`` (case-sensitive)."""
    t = _col(trimmed)
    return F.when(t.isin(*TEXT_NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def clean_text(c: Column | str) -> Column:
    """Trim Unicode white space; empty, ``nan`` and ``None`` become null, case is kept."""
    return null_text_tokens(strip_whitespace(c))
