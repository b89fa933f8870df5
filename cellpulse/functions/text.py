"""Keys that unify free-text province and technology spellings."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_EDGE_SPACE = rf"^{_SPACE}+|{_SPACE}+\z"


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Precomposed letters and their bare base letters, built by rule.

    Every Basic Multilingual Plane character whose canonical decomposition
    is one base character plus combining marks maps to that base character;
    d with stroke (đ, Đ), which has no decomposition, maps to d and D.
    """
    source, target = ["đ", "Đ"], ["d", "D"]
    for code in range(0x80, 0x10000):
        char = chr(code)
        decomposed = unicodedata.normalize("NFD", char)
        if decomposed == char:
            continue
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if len(base) == 1 and base != char:
            source.append(char)
            target.append(base)
    return "".join(source), "".join(target)


def strip_space(col: Column) -> Column:
    """``col`` without leading and trailing white space of any kind."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def remove_accents(col: Column) -> Column:
    """``col`` with letters decomposed and combining marks dropped."""
    source, target = _accent_table()
    return F.regexp_replace(F.translate(col, source, target), r"\p{M}+", "")


def province_key(col: Column) -> Column:
    """Province spelling unified: accents removed, lower case, trimmed.

    ``Tân Hòa``, ``' tan hoa '`` and ``TAN HOA`` all give ``tan hoa``.
    """
    return strip_space(F.lower(remove_accents(col)))


def technology_key(col: Column) -> Column:
    """Radio technology trimmed and upper-cased (`` 4G`` and ``4g`` give ``4G``)."""
    return F.upper(strip_space(col))
