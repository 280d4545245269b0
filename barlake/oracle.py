"""DuckDB statements that restate what some jobs return, used to test those jobs.

Each statement reads the input tables as views named after them (``fetch_attempts``,
``history_rows``, ``json_payloads``, ``lake_bars``, ``tickers``, ``provider_priority``)
with the session time zone set to UTC.  The statements live beside the code of the jobs
they restate; this module only gathers them by job name.
"""

from __future__ import annotations


def oracle_statements() -> dict[str, str]:
    from barlake.operators import statements as ops
    from barlake.plans import statements as plans
    from barlake.sources import statements as sources

    out: dict[str, str] = {}
    for module in (ops, plans, sources):
        out.update(module.STATEMENTS)
    return out
