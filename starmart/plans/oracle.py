"""Independent DuckDB SQL that states what each warehouse query returns.

The statements live in ``starmart/plans/sql/<name>.sql`` and read the raw
tables under their stored names (shop_orders, order_items, ...).  They are an
independent second implementation used by the tests: a query that also has a
statement here must return the same rows.

A statement may build on others: its first line ``-- uses: a, b`` names them,
and :func:`reference_sql` prepends them as common table expressions (in
dependency order).  ``NORM(column)`` stands for the label normalisation:
trim Unicode white space, lower-case, and turn '', 'nan' and 'none' into NULL.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Leading or trailing Unicode white space, written for DuckDB's regular expressions.
_EDGE_SPACE = r"^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$"
NORM_SQL = (
    "NULLIF(NULLIF(NULLIF(lower(regexp_replace(CAST(<column> AS VARCHAR), "
    f"'{_EDGE_SPACE}', '', 'g')), ''), 'nan'), 'none')"
)
_NORM = re.compile(r"NORM\(([\w.]+)\)")
_USES = re.compile(r"^--\s*uses:(.*)$", re.MULTILINE)


def names() -> list[str]:
    """Names of all reference statements."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@cache
def _load(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    m = _USES.search(text)
    uses = [u.strip() for u in m.group(1).split(",") if u.strip()] if m else []
    body = _USES.sub("", text).strip().rstrip(";")
    body = _NORM.sub(lambda mm: NORM_SQL.replace("<column>", mm.group(1)), body)
    return uses, body


def _order(name: str, seen: list[str]) -> None:
    for dep in _load(name)[0]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for `name`, its dependencies inlined."""
    deps: list[str] = []
    _order(name, deps)
    body = _load(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_load(d)[1]}\n)" for d in deps)
    if re.match(r"(?is)^WITH\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
