"""Text helpers: white space, Unicode normal form and LIKE patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property (Java regex class).
WHITE_SPACE = r"\p{IsWhite_Space}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c) -> Column:
    """Remove leading and trailing Unicode white space, ideographic space
    and line breaks included."""
    return F.regexp_replace(_col(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def is_blank(c) -> Column:
    """Non-empty and made only of white space."""
    return _col(c).rlike(rf"^{WHITE_SPACE}+$")


def is_padded(c) -> Column:
    """Not blank, but starting or ending with white space."""
    col = _col(c)
    return ~is_blank(col) & col.rlike(rf"^{WHITE_SPACE}|{WHITE_SPACE}$")


def nfkc(c) -> Column:
    """Unicode NFKC normal form (compatibility composition).

    Spark has no normalisation function, but it ships ICU for collations;
    ICU's static composer is called through ``reflect``, so the work stays
    in the JVM with no Python round trip. NULL stays NULL.
    """
    col = _col(c)
    return F.when(col.isNotNull(), F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"),
                                                   F.lit("compose"), col, F.lit(True)))


def like_contains_pattern(keyword: str) -> str:
    """Pattern for ``ILIKE`` matching values that contain ``keyword``.

    ``%`` and ``_`` in the keyword stay wildcards. A backslash before
    ``%``, ``_`` or a backslash escapes that character; any other backslash
    is literal, so it is doubled for Spark's escape rules.
    """
    out = []
    i = 0
    while i < len(keyword):
        ch = keyword[i]
        if ch == "\\":
            nxt = keyword[i + 1] if i + 1 < len(keyword) else None
            if nxt in ("%", "_", "\\"):
                out.append("\\" + nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"
