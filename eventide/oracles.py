"""Reference SQL of every job that has one, by job name (DuckDB dialect)."""

from __future__ import annotations

from eventide.plans.log_sql import LOG_SQL
from eventide.plans.slot_sql import SLOT_SQL
from eventide.plans.text_sql import TEXT_SQL


def oracle_queries() -> dict[str, str]:
    """Job name to SQL stating its result over the tables registered as views."""
    return {**TEXT_SQL, **SLOT_SQL, **LOG_SQL}
