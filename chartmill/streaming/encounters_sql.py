"""DuckDB reference queries for the expected final output of the encounter streaming jobs."""

from chartmill.plans.feed_sql import MERGED_ENCOUNTERS
from chartmill.plans.wide_sql import ROWS_BY_YEAR

STREAMED_ROWS_BY_YEAR = ROWS_BY_YEAR

CURRENT_ENCOUNTERS = MERGED_ENCOUNTERS

DAILY_MESSAGE_COUNTS = """
SELECT changed_at::DATE AS change_date, op, count(DISTINCT message_id) AS n_messages,
       count(DISTINCT message_id) FILTER (arrived_at > changed_at + INTERVAL 1 HOUR) AS n_late,
       count(DISTINCT message_id) FILTER (encounter_id IS NULL) AS n_null_key
FROM encounter_feed GROUP BY ALL
"""
