"""DuckDB SQL stating the expected result of queries, one `.sql` file per query
beside the plans that compute it. The tables are views under their own names."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

ORACLES: dict[str, str] = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
