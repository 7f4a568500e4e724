"""Reference SQL for the jobs, used to validate their results against a second engine.

Each statement is stored next to its job as ``<job>.sql``, uses the DuckDB dialect, and queries
views named after the source tables. It may use the relations in ``sources/shared_relations.sql``.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_SQL_PATH = _PACKAGE / "sources" / "shared_relations.sql"


def load_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each job that has one, keyed by job name."""
    shared_sql = _SHARED_SQL_PATH.read_text(encoding="utf-8")
    return {
        path.stem: f"{shared_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(_PACKAGE.rglob("*.sql"))
        if path != _SHARED_SQL_PATH
    }
