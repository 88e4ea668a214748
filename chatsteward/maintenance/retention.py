"""Retention rules for history tables. Rows with a null timestamp are retained."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsteward.functions.clock import days_before
from chatsteward.maintenance.rule import deletes
from chatsteward.maintenance.scope import Scope

# The timestamp column that determines row age in each history table.
AGE_COLUMNS = {
    "audits": "createat",
    "jobs": "createat",
    "linkmetadata": "timestamp",
    "channelmemberhistory": "leavetime",
}


def _is_past_retention(scope: Scope, table: str) -> Column:
    return F.col(AGE_COLUMNS[table]) < days_before(
        scope.settings.now, scope.settings.history_days
    )


@deletes("R1", "audits")
def purge_old_audits(scope: Scope) -> Column:
    """Delete audit entries older than the retention period."""
    return _is_past_retention(scope, "audits")


@deletes("R2", "jobs")
def purge_old_jobs(scope: Scope) -> Column:
    """Delete successful background jobs past retention. Failed and unfinished jobs are kept for troubleshooting."""
    return _is_past_retention(scope, "jobs") & (F.col("status") == "success")


@deletes("R3", "linkmetadata")
def purge_old_link_metadata(scope: Scope) -> Column:
    """Delete cached link previews older than the retention period."""
    return _is_past_retention(scope, "linkmetadata")


@deletes("R4", "channelmemberhistory")
def purge_old_member_history(scope: Scope) -> Column:
    """Delete history records for channel memberships that ended before the retention cutoff."""
    return _is_past_retention(scope, "channelmemberhistory")


RULES = (
    purge_old_audits,
    purge_old_jobs,
    purge_old_link_metadata,
    purge_old_member_history,
)
