"""Keyword tokenizers for the import and supplier catalogs.

Both clean the whole text first and split it last, with built-in string
functions only, so they stay inside whole-stage codegen.

Two different rules are kept on purpose, because the two catalogs are
tokenized differently:

* :func:`space_tokens` (imports): split at every single U+0020 space, keeping
  empty pieces, then delete commas and lower-case. ``"nuts,bolts"`` stays one
  token, ``"nutsbolts"``.
* :func:`punctuation_tokens` (suppliers): every character that is neither
  whitespace nor an ASCII letter or digit, together with the whitespace around
  it, becomes a delimiter, and so does every remaining space. Accented letters
  are delimiters too. Whitespace runs inside a piece collapse to one space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() defines it: ASCII tab to carriage
# return, the information separators U+001C-U+001F, space, next line, no-break
# space, and the Unicode space separators and line/paragraph separators.
WHITESPACE_CLASS = (
    r"\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A character that is neither whitespace nor an ASCII letter or digit, with
# the whitespace directly around it.
PUNCTUATION_DELIMITER = f"[{WHITESPACE_CLASS}]*[^A-Za-z0-9{WHITESPACE_CLASS}][{WHITESPACE_CLASS}]*"

WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"

PIECE_SEPARATOR = "|"


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_text(a, b) -> Column:
    """``a`` and ``b`` joined by one space; NULL when either is NULL."""
    return F.concat(_as_column(a), F.lit(" "), _as_column(b))


def space_tokens(text) -> Column:
    """Import keyword tokens: pieces between single spaces, commas deleted,
    lower-cased; empty pieces kept; NULL text gives NULL."""
    return F.split(F.lower(F.replace(_as_column(text), F.lit(","), F.lit(""))), " ", -1)


def punctuation_tokens(headline, keywords) -> Column:
    """Supplier keyword tokens of ``headline + ' ' + keywords``; NULL when
    either text is NULL."""
    text = join_text(headline, keywords)
    delimited = F.regexp_replace(
        F.regexp_replace(text, PUNCTUATION_DELIMITER, PIECE_SEPARATOR), " ", PIECE_SEPARATOR
    )
    return F.split(F.lower(F.regexp_replace(delimited, WHITESPACE_RUN, " ")), r"\|", -1)
