"""Text clean-up of product names, as native Spark column expressions.

Spark SQL has no Unicode normaliser, so canonical decomposition (NFD) followed
by removal of nonspacing marks is expressed as one ``translate`` with a table
generated from the Unicode database of the running Python (every precomposed
character that decomposes into a single base character plus marks), a few
``replace`` calls for the characters that decompose into two base characters,
and a regular expression that drops any remaining ``\\p{Mn}`` mark. Characters
without a canonical decomposition (œ, æ, ß, ligatures, fractions) are left as
they are. Texts with characters from U+3400 on (Hangul, whose decomposition is a
rule, and a few others) are rare in names; only these are decomposed in Python.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points whose canonical decompositions are put in tables.
_TABLED = range(0x00C0, 0x3400)
_BEYOND_TABLES = r"[\x{3400}-\x{10FFFF}]"

# Unicode white space inside regular expressions, in Java's Unicode mode.
WS_TRIM = r"(?U)^\s+|\s+$"
WS_RUN = r"(?U)\s+"


def _without_marks(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")


def _decomposed(col: Column) -> Column:
    @F.pandas_udf("string")
    def strip(texts: pd.Series) -> pd.Series:
        return texts.map(_without_marks, na_action="ignore")
    return strip(col)


@lru_cache(maxsize=1)
def decomposition_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """(from, to) strings for ``translate`` and pairs for multi-character bases."""
    src, dst, multi = [], [], []
    for ch in map(chr, _TABLED):
        base = _without_marks(ch)
        if base == ch or unicodedata.category(ch) == "Mn":
            continue
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        else:
            multi.append((ch, base))
    return "".join(src), "".join(dst), tuple(multi)


def strip_accents(col: Column) -> Column:
    """Decompose (NFD) and drop every nonspacing mark; NULL stays NULL."""
    src, dst, multi = decomposition_tables()
    out = col
    for ch, base in multi:
        out = F.replace(out, F.lit(ch), F.lit(base))
    out = F.translate(out, src, dst)
    rare = F.when(col.rlike(_BEYOND_TABLES), col)
    return F.coalesce(_decomposed(rare), F.regexp_replace(out, r"\p{Mn}", ""))


def trim_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...)."""
    return F.regexp_replace(col, WS_TRIM, "")


def collapse_spaces(col: Column) -> Column:
    """Replace every run of Unicode white space by a single space."""
    return F.regexp_replace(col, WS_RUN, " ")


def normalize_name(col: Column) -> Column:
    """Trim, strip accents, collapse spaces, upper-case, join a digit to its G unit.

    ``500 G`` becomes ``500G`` while ``2 GROS`` is unchanged. NULL and empty
    names are returned as they are.
    """
    out = collapse_spaces(strip_accents(trim_unicode(col)))
    out = F.upper(out)
    return F.regexp_replace(out, r"(?U)(\d) G(?!\w)", "$1G")


BULK_MARKER = r"(?U)\s*\(?(?:EN )?VRAC\)?\s*"
BULK_PREFIX = "V - "


def bulk_goods_name(normalized: Column) -> Column:
    """Name of a bulk product: marker removed, spaces collapsed, ``V - `` prefixed once."""
    cleaned = trim_unicode(collapse_spaces(F.regexp_replace(normalized, BULK_MARKER, " ")))
    return (F.when(normalized.startswith(BULK_PREFIX), normalized)
            .otherwise(F.concat(F.lit(BULK_PREFIX), cleaned)))


def is_bulk_category(label: Column) -> Column:
    """The bulk category ``... / Vrac`` and any of its subcategories."""
    return label.endswith(" / Vrac") | label.contains(" / Vrac / ")


def empty_to_null(col: Column) -> Column:
    """Empty text becomes NULL."""
    return F.when(col == F.lit(""), F.lit(None).cast("string")).otherwise(col)
