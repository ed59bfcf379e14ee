"""Plain-SQL statements of what several jobs compute, for checking them with DuckDB.

Each statement is a `.sql` file beside the operator it describes. A file may
start with `-- uses: a, b`, naming other statements it reads as if they were
tables; `reference_sql(name)` inlines them as common table expressions so the
result is one self-contained query over the report tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.M)


def _path(name: str) -> Path:
    hits = sorted(_ROOT.rglob(f"{name}.sql"))
    if len(hits) != 1:
        raise KeyError(f"no single statement named {name!r}")
    return hits[0]


def _body(name: str) -> tuple[list[str], str]:
    text = _path(name).read_text(encoding="utf-8")
    m = _USES.search(text)
    deps = [d.strip() for d in m.group(1).split(",")] if m else []
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return deps, "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: dict[str, None]) -> None:
    deps, _ = _body(name)
    for d in deps:
        if d not in seen:
            _order(d, seen)
    seen[name] = None


def reference_sql(name: str) -> str:
    """One DuckDB query for statement `name`, with every statement it uses inlined."""
    seen: dict[str, None] = {}
    _order(name, seen)
    ctes = [f"{d} AS (\n{_body(d)[1]}\n)" for d in seen if d != name]
    body = _body(name)[1]
    if not ctes:
        return body
    if re.match(r"(?i)^with\s", body):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body
