"""Terms of UTF-8 texts: runs of letters (or letters and digits), with A-Z in lower case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _kept(digits: bool) -> bytes:
    return bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 or (digits and 48 <= b <= 57) else 32 for b in range(256))


#: What becomes of each byte: every other one separates terms.  All bytes of characters beyond ASCII belong to terms.
LETTERS = _kept(digits=False)
LETTERS_AND_DIGITS = _kept(digits=True)


def terms(text: bytes, kept: bytes) -> list[bytes]:
    return text.translate(kept).split()


def utf8_text(column: str) -> Column:
    """A text column as bytes, null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")
