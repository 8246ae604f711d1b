"""Reference SQL of the queries, for checking them against an independent engine.

Plan modules define ``<QUERY>_SQL`` constants beside the query code: DuckDB
SQL stating what one query returns, over the input tables registered as
views under their names. Tests run the SQL and compare it with the Spark job.
"""

from __future__ import annotations

from types import ModuleType

from roadpulse.plans import api_usage, app_logs, log_panels, readings, roads, routes, task_logs, text, traffic, warehouse
from roadpulse.streaming import alerts
from roadpulse.streaming import jobs as streaming

_MODULES: tuple[ModuleType, ...] = (routes, readings, traffic, warehouse, roads, api_usage, app_logs, log_panels, task_logs, text, streaming, alerts)

# Shared fragments, not queries of their own.
_FRAGMENTS = {"CHOSEN_ROUTE_SQL", "GEODESIC_SQL", "KEPT_POINTS_SQL", "ENTRIES_SQL", "TASK_ENTRIES_SQL", "OBSERVATIONS_SQL"}


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has reference SQL."""
    out: dict[str, str] = {}
    for mod in _MODULES:
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and name not in _FRAGMENTS and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out
