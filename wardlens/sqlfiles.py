"""Reference SQL kept beside the code it checks.

Each ``<name>.sql`` file states in plain SQL (DuckDB dialect, over views named ``encounters``,
``pending_encounters`` and ``encounter_csv``) what the job of the same name returns. Tests run
both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ["functions", "operators", "sources", "plans"]


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a reference SQL file."""
    names = []
    for folder in _FOLDERS:
        names += [p.stem for p in sorted((_ROOT / folder).glob("*.sql"))]
    return sorted(names)


def reference_sql(name: str) -> str:
    """The reference SQL of one job."""
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)
