"""Label cleaning: trim Unicode white space, lower-case, map empty tokens to NULL."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Leading or trailing Unicode white space (tabs, no-break spaces and the like).
EDGE_SPACE = r"(?U)^\s+|\s+$"

# Texts that mean "no value" once trimmed and lower-cased.
NULL_TOKENS = ["", "nan", "none"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c: str | Column) -> Column:
    """Trim Unicode white space, lower-case, and turn '', 'nan', 'none' into NULL.

    Inner spaces and accents are kept, so 'Cama Mesa' and 'cama mesa' meet but
    'cama_mesa' stays apart.
    """
    cleaned = F.lower(F.regexp_replace(_col(c).cast("string"), EDGE_SPACE, ""))
    return F.when(~cleaned.isin(*NULL_TOKENS), cleaned)


def fill_unknown(c: str | Column) -> Column:
    """Replace NULL with the 'unknown' label."""
    return F.coalesce(_col(c), F.lit(UNKNOWN))


@cache
def _accented() -> tuple[str, str]:
    """Every letter of the basic plane that is another one with accents, and that letter."""
    decomposed = {chr(code): unicodedata.normalize("NFD", chr(code)) for code in range(0xC0, 0xD800)}
    pairs = [(letter, parts[0]) for letter, parts in decomposed.items() if unicodedata.combining(parts[-1])]
    return "".join(p[0] for p in pairs), "".join(p[1] for p in pairs)


def fold_text(c: str | Column) -> Column:
    """Lower case without accents: 'Não', 'NAO' and 'não' meet."""
    return F.regexp_replace(F.translate(F.lower(_col(c)), *_accented()), r"\p{M}", "")
