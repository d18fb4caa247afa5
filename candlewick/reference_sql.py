"""DuckDB statements that state what some jobs return, used to test them.

Each statement lives in a ``.sql`` file beside the operator module that implements
the job and is named for the job. The statements read the project's tables as views
under their own names.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Map of job name to its SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
