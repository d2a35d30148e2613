"""DuckDB SQL that states what a job returns, kept beside the job code as ``<job>.sql``.

Each statement reads the input tables by name (``listing_lines``, ``bonus_prices``,
``upload_events``). Tests run it over the same data and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def load_sql() -> dict[str, str]:
    """Every ``<job>.sql`` of this package, keyed by job name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
