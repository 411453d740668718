"""Text column expressions used when records are extracted from pages.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation instead of a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space a browser's String.trim removes: ASCII white space, every Unicode
# space separator (no-break space included) and the byte-order mark U+FEFF.
TRIM_CHARS = r"[\s\p{Z}\x{FEFF}]"

# A listing id is the first run of lower-case letters and digits after '---'.
LISTING_ID_PATTERN = r"---([a-z0-9]+)"

# A leading integer: optional white space and sign, then digits.
LEADING_INT_PATTERN = r"^[\s\p{Z}\x{FEFF}]*([+-]?[0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim white space, newlines, Unicode spaces and U+FEFF at both ends."""
    return F.regexp_replace(_col(c), f"^{TRIM_CHARS}+|{TRIM_CHARS}+$", "")


def join_title(parts: Column | str) -> Column:
    """Trim each heading and join them with one space; no headings give ''."""
    return F.array_join(F.transform(_col(parts), clean_text), " ")


def remove_first(c: Column | str, token: str) -> Column:
    """Remove the first occurrence of ``token`` only."""
    quoted = "\\Q" + token + "\\E"
    return F.array_join(F.split(_col(c), quoted, 2), "")


def keyword_flag(c: Column | str, word: str) -> Column:
    """True when the lower-cased text contains ``word`` anywhere."""
    return F.lower(_col(c)).contains(word.lower())


def absolute_url(href: Column | str, origin: str) -> Column:
    """Prefix ``origin`` with no URL resolution; NULL for a missing or empty href."""
    return F.concat(F.lit(origin), F.nullif(_col(href), F.lit("")))


def clean_badges(texts: Column | str) -> Column:
    """Per badge: trim, then drop the first 'undefined'. Empties and repeats stay."""
    return F.transform(_col(texts), lambda t: remove_first(clean_text(t), "undefined"))


def listing_id(href: Column | str) -> Column:
    """First run of [a-z0-9] after '---' in a URL, else NULL."""
    return F.nullif(F.regexp_extract(_col(href), LISTING_ID_PATTERN, 1), F.lit(""))


def leading_int(c: Column | str, strip_commas: bool = False) -> Column:
    """The leading signed integer of a text, ignoring what follows; NULL if none."""
    text = _col(c)
    if strip_commas:
        text = F.regexp_replace(text, ",", "")
    digits = F.nullif(F.regexp_extract(text, LEADING_INT_PATTERN, 1), F.lit(""))
    return digits.try_cast("long")


def falsy_to_null(c: Column | str, zero) -> Column:
    """Map the type's falsy value ('' , 0 or false) to NULL."""
    return F.nullif(_col(c), F.lit(zero))
