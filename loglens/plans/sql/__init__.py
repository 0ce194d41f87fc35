"""Reference results of the log jobs written as DuckDB SQL.

Each ``<job>.sql`` states what the job of that name returns, directly over
the input tables (``log_files``, ``log_lines``, ``saved_interval_reports``,
``report_requests``, registered as views). The test suite runs them with
DuckDB and compares the rows with the Spark jobs. A file that starts with
``-- @records`` uses the shared ``lines``, ``records``, ``clocked``,
``labelled`` and ``measured`` definitions of ``_records.sql``; ``-- @dated``
on the next line adds ``dated`` and ``once`` of ``_dated.sql``.
"""

from __future__ import annotations

from importlib import resources

_SHARED = {"-- @records": "_records", "-- @dated": "_dated"}


def _read(name: str) -> str:
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def expand(text: str) -> str:
    """A query with the shared definitions in place of their marks."""
    for mark, shared in _SHARED.items():
        text = text.replace(mark, _read(shared).rstrip())
    return text


def reference_sql(name: str) -> str:
    """The complete DuckDB query stating the result of job ``name``."""
    return expand(_read(name))


def reference_names() -> list[str]:
    """Jobs that have a reference query."""
    root = resources.files(__package__)
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
