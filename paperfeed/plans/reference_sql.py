"""Reference SQL for DuckDB, one ``.sql`` file per report in the ``sql`` folder beside this module.

Each file computes a report over the raw tables registered as views under their own names
(``rated_papers``, ``implicit_interactions``, ``paper_catalog``, ...). The SQL takes a
deliberately different route where it can (self-joins instead of windows, for example), so
that agreement with the Spark jobs means something.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name to its DuckDB SQL text."""
    folder = resources.files("paperfeed.plans") / "sql"
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
