"""DuckDB SQL for the final results of the streaming queries, where they differ from the batch results."""

from pagetide.queries.shared_sql import (
    EVENTS_CTE,
    SLICE_STATES_CTE,
    rank_correlation_sql,
    requested_days_sql,
)

MONTHLY_CORRELATIONS = f"""
WITH newest AS (
    SELECT project, article, ts::DATE AS view_date, all_access_views AS views FROM raw_views
    WHERE ts::DATE >= interval_start AND ts::DATE < interval_end
    QUALIFY row_number() OVER (
        PARTITION BY project, article, ts::DATE ORDER BY landed_at DESC, all_access_views DESC NULLS LAST) = 1
), {requested_days_sql("newest")}
{rank_correlation_sql("days", "project_a, page_a, project_b, page_b, period", "paired_days")}
"""

SLICE_STATE_COUNTS = f"""
WITH {SLICE_STATES_CTE}
SELECT interval_start, count(*) FILTER (state = 'waiting') AS waiting_slices,
       count(*) FILTER (state = 'ready') AS ready_slices,
       count(*) FILTER (state = 'loaded') AS loaded_slices, max(last_logged_at) AS last_logged_at
FROM states GROUP BY ALL
"""

DAILY_MARTS = f"""
WITH {EVENTS_CTE}
SELECT event_date, count(*) AS event_count, avg(magnitude) AS avg_mag FROM events
WHERE event_date IS NOT NULL GROUP BY ALL
"""

REVISED_MART = f"""
WITH {EVENTS_CTE}
SELECT event_date, count(*) AS event_count, avg(magnitude) AS avg_mag FROM (
    FROM events WHERE event_date IS NOT NULL AND event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY loaded_at DESC, event_date DESC, magnitude DESC NULLS LAST) = 1
) GROUP BY ALL
"""
