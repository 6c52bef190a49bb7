"""Reference SQL that states what some jobs return, for testing them.

Each ``<job>.sql`` file beside the job code is DuckDB SQL over the raw
extracts registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
