"""Reference SQL for the relational queries, kept beside the code that
implements each query as ``<query>.sql`` and used to test it in DuckDB.

A file whose first line is ``-- uses: enriched`` reads the view ``enriched``;
its definition (``enriched.sql``: distinct actions of known games with sides,
possession types, deltas, margins, weights, counts and clock drops) is put in
front as a common table expression.
"""

from __future__ import annotations

from pathlib import Path

ROOT = Path(__file__).resolve().parent
FOLDERS = ["operators", "plans"]
PREFIX = "-- uses: enriched"


def _read(path: Path) -> str:
    return path.read_text(encoding="utf-8").strip().rstrip(";")


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over the tables actions, games, boxscores, rosters, teams."""
    enriched = _read(ROOT / "operators" / "enriched.sql")
    out = {}
    for folder in FOLDERS:
        for path in sorted((ROOT / folder).glob("*.sql")):
            if path.stem == "enriched":
                continue
            body = _read(path)
            if body.startswith(PREFIX):
                body = f"WITH enriched AS (\n{enriched}\n)\n" + body[len(PREFIX) :].lstrip()
            out[path.stem] = body
    return out
