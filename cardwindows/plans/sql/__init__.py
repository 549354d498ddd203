"""DuckDB statements that state what a query returns, one ``.sql`` file per query.

Each statement reads the tables as views named after them (``card_txns``,
``index_snapshot``, ...).  Tests run the statement and the Spark job over
the same small tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
