"""DataFrame-to-DataFrame building blocks: enrichment, dedup, reports, audits, merge."""

from rigsight.operators.enrich import (
    attach_equipment,
    attach_sensor_owner,
    measured,
    dedup_by_key,
    dedup_rows,
    enrich_events,
    project_serving_columns,
)
from rigsight.operators.merge import remove_matching_keys, union_slices, upsert_rows
from rigsight.operators.reports import (
    failure_counts,
    group_failure_stats,
    sensor_ranking,
    top_equipment,
    total_failures,
)

__all__ = [
    "attach_equipment",
    "attach_sensor_owner",
    "measured",
    "dedup_by_key",
    "dedup_rows",
    "enrich_events",
    "failure_counts",
    "group_failure_stats",
    "project_serving_columns",
    "remove_matching_keys",
    "sensor_ranking",
    "top_equipment",
    "total_failures",
    "union_slices",
    "upsert_rows",
]
