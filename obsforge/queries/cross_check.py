"""DuckDB statements of what the queries return, written the plain way to cross-check them.

`sql/<query>.sql` states one query over views named after the input tables. A first line
`-- uses: a, b=c` names the relations that it needs: other queries or files in `sql/shared/`,
with `c` standing in for `b`. `$name(column)` is one of the expressions below.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_USES_PREFIX = "-- uses:"
_SPACE = r"[\s\p{Z}\x0B\x85]"
# DuckDB has no NFKD. For Latin names it comes to this: no accents, no full-width forms.
_ASCII = "".join(map(chr, range(0x28, 0x7F)))
_FULL_WIDTH = "".join(chr(ord(character) + 0xFEE0) for character in _ASCII)
_TRIM = f"regexp_replace(@@, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
_TO_HALF_WIDTH = f"translate({_TRIM}, '\xa0{_FULL_WIDTH}', ' {_ASCII}')"
_NORMALISE = f"replace(lower(strip_accents({_TO_HALF_WIDTH})), 'ß', 'ss')"
_EXPRESSIONS = {
    "trim": _TRIM,
    "plain": _NORMALISE,
    "key": f"regexp_replace({_NORMALISE}, '{_SPACE}+', ' ', 'g')",
    "number": rf"""CASE WHEN regexp_full_match({_TRIM}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({_TRIM} AS DOUBLE)) THEN try_cast({_TRIM} AS DOUBLE) + 0.0 END""",
    "date": r"CASE WHEN regexp_full_match(@@, '\d{4}-\d\d-\d\d') THEN try_cast(@@ AS DATE) END",
}


def _resolve_sql_dependencies(file: Path, shared: dict[str, str]) -> str:
    """The file's statement; the relations that it needs are added to `shared`, in order."""
    text = file.read_text(encoding="utf-8").strip()
    if text.startswith(_USES_PREFIX):
        first_line, _, text = text.partition("\n")
        for use in first_line.removeprefix(_USES_PREFIX).replace(",", " ").split():
            name, _, stand_in = use.partition("=")
            if name not in shared:
                (source,) = SQL_FOLDER.rglob(f"{stand_in or name}.sql")
                shared[name] = _resolve_sql_dependencies(source, shared)
    return re.sub(
        r"\$(\w+)\(([\w.]+)\)", lambda m: _EXPRESSIONS[m[1]].replace("@@", m[2]), text
    )


def build_duckdb_sql(query: str, folder: Path = SQL_FOLDER) -> str:
    """One self-contained statement for the named query."""
    shared: dict[str, str] = {}
    statement = _resolve_sql_dependencies(folder / f"{query}.sql", shared)
    if not shared:
        return statement
    relations = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text}\n)" for name, text in shared.items()
    )
    return f"WITH {relations}\nSELECT * FROM (\n{statement}\n)"
