"""Column expressions for review text. All of them run inside the JVM.

The character classes follow Python's ``str`` semantics, which the rating
model's text rules are written in:

* white space is what ``str.isspace`` accepts: tab to carriage return,
  the four information separators U+001C..U+001F, NEL U+0085 and every
  Unicode separator (``\\p{Z}``: spaces, no-break spaces, line and
  paragraph separators). The byte-order mark is not white space.
* a term character is a Unicode letter, a Unicode digit or underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Java regex class body matching exactly the characters Python treats as white space.
WHITESPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"

#: A term of the TF-IDF vectorizer: two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

#: A word for shingling: one or more letters, digits or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Lower-case (full Unicode mapping), then delete every ',' and '.'."""
    return F.translate(F.lower(_col(c)), ",.", "")


def strip_symbols(c: Column | str) -> Column:
    """Keep only ASCII letters, ASCII digits and white space; nothing is inserted."""
    return F.regexp_replace(_col(c), rf"[^a-zA-Z0-9{WHITESPACE_CLASS}]", "")


def trim_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space in the ``str.strip()`` sense."""
    return F.regexp_replace(_col(c), rf"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def collapse_whitespace(c: Column | str) -> Column:
    """Trim and turn every inner run of white space into one space."""
    return F.regexp_replace(trim_whitespace(c), rf"[{WHITESPACE_CLASS}]+", " ")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or white space only (null stays null)."""
    return F.length(trim_whitespace(c)) == 0


def terms(c: Column | str) -> Column:
    """Array of terms in text order, from text that is already normalized."""
    return F.regexp_extract_all(_col(c), F.lit(TERM_PATTERN), 0)


def words(c: Column | str) -> Column:
    """Array of words of the lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)


def has_non_ascii(c: Column | str) -> Column:
    return _col(c).rlike(r"[^\x00-\x7f]")


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(_col(c)).cast("long")
