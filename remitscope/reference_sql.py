"""Reference SQL stating what some jobs return, as DuckDB queries over the stored tables.

Each ``.sql`` file sits beside the operators it checks and is named for the job.
Tests run them with the tables registered as views under their own names.

A file whose name starts with ``_`` is a shared fragment: one or more named
common table expressions.  A job's SQL writes ``{{name}}`` where the fragment
``_name.sql`` belongs, typically right after ``WITH``.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("remitscope.operators", "remitscope.plans", "remitscope.sources", "remitscope.streaming")
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _sql_files() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every reference query shipped with the package."""
    files = _sql_files()
    fragments = {name[1:]: text.strip() for name, text in files.items() if name.startswith("_")}

    def expand(match: re.Match) -> str:
        return fragments[match.group(1)]

    return {
        name: _PLACEHOLDER.sub(expand, text)
        for name, text in sorted(files.items())
        if not name.startswith("_")
    }
