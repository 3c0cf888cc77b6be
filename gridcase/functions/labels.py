"""Label cleaning and object naming."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that lookup sheets use for "no value".
NULL_TOKENS = ("#N/A", "None", "")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_if_token(col, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the trimmed text is one of ``tokens``, otherwise the text."""
    col = _c(col)
    return F.when(F.trim(col).isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def normalize_end_use(label, area) -> Column:
    """Upper-case, drop every ``_{AREA}``, then trim surrounding blanks.

    ``Res_SpaceHeat_qaaa `` and ``Res_SpaceHeat _QAAA`` both become
    ``RES_SPACEHEAT`` for area ``QAAA``.
    """
    upper = F.upper(_c(label))
    return F.trim(F.replace(upper, F.concat(F.lit("_"), F.upper(_c(area))), F.lit("")))


def normalize_key(col) -> Column:
    """Trimmed, upper-cased text used as a join key for end uses and products."""
    return F.upper(F.trim(_c(col)))


def clean_label(col) -> Column:
    """Remove square brackets and turn spaces into underscores."""
    return F.translate(F.translate(_c(col), "[]", ""), " ", "_")


def clean_region(col) -> Column:
    """Turn ``-`` and ``/`` anywhere in a region label into underscores."""
    return F.translate(_c(col), "-/", "__")


def object_name(*parts) -> Column:
    """Parts joined with ``_``; null when any part is null."""
    cols = []
    for i, part in enumerate(parts):
        if i:
            cols.append(F.lit("_"))
        cols.append(_c(part))
    return F.concat(*cols)


def alternation(tokens: Iterable[str]) -> str:
    """Regex alternation of literal tokens, longest first.

    With the longest token first, the regex engine picks the longest token at
    the leftmost position where any token matches.
    """
    unique = sorted({t for t in tokens if t}, key=lambda t: (-len(t), t))
    return "|".join(re.escape(t) for t in unique)


def extract_token(col, tokens: Iterable[str]) -> Column:
    """Leftmost token found anywhere in the text (longest at a tie); null if none."""
    pattern = alternation(tokens)
    if not pattern:
        return F.lit(None).cast("string")
    return F.regexp_substr(_c(col), F.lit(f"({pattern})"))


def strip_codes(col, pattern_col) -> Column:
    """Remove every code matched by ``pattern_col`` with one optional ``_`` on each side.

    ``pattern_col`` holds an alternation such as the one built by
    :func:`alternation` (or its SQL twin), so the codes may differ per row.
    """
    regex = F.concat(F.lit("_?(?:"), _c(pattern_col), F.lit(")_?"))
    return F.regexp_replace(_c(col), regex, F.lit(""))
