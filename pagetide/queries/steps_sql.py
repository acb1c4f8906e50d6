"""DuckDB SQL equivalents of the individual job steps."""

from pagetide.queries.correlation_sql import REQUEST_SUMS_CTE
from pagetide.queries.shared_sql import (
    DIRECTORY_CTE,
    EVENTS_CTE,
    VIEW_COUNT_COLUMNS,
    LATEST_LANDINGS_CTE,
    RESPONSES_CTE,
    DEDUPED_DAYS_CTE,
    rank_sql,
    date_trunc_sql,
)

PARSED_RESPONSES = f"""
WITH {RESPONSES_CTE}
SELECT response_id, nullif(nullif(outcome, 'ok'), 'empty') AS problem,
       CASE WHEN problem IS NULL THEN count(item_index)::INT END AS item_count,
       min(ts) FILTER (outcome = 'ok') AS first_ts, max(ts) FILTER (outcome = 'ok') AS last_ts
FROM responses LEFT JOIN items USING (response_id) GROUP BY response_id, outcome
"""

ALIGNED_CHANNELS = f"""
WITH {RESPONSES_CTE}
FROM landed
NATURAL JOIN (SELECT project, article, interval_start, max(fetched_at) AS landed_at FROM chosen GROUP BY ALL)
"""

CHANNEL_TOTALS = "SELECT *, desktop_views + mobile_web_views + mobile_app_views AS channel_total FROM fact_views"

DAYS_TO_APPEND = f"WITH {LATEST_LANDINGS_CTE} SELECT project, article, interval_start, view_date, {VIEW_COUNT_COLUMNS} FROM latest"

DAYS_TO_MERGE = f"""
WITH {DIRECTORY_CTE}, {DEDUPED_DAYS_CTE}
SELECT project, article, view_date, page_id, {VIEW_COUNT_COLUMNS} FROM winners LEFT JOIN directory USING (project, article)
"""

NAMED_FACTS = f"""
WITH {DIRECTORY_CTE}
SELECT project, article, fact_views.* FROM fact_views JOIN directory USING (page_id) WHERE project IS NOT NULL
"""

TRACKED_SERIES = (
    f"FROM ({NAMED_FACTS}) SEMI JOIN tracked_pages USING (project, article)"
)

FACTS_IN_REPORT_RANGE = (
    "FROM fact_views WHERE view_date BETWEEN DATE '2020-01-01' AND DATE '2026-01-01'"
)

FACT_PERIODS = f"""
SELECT grain, {date_trunc_sql("grain")} AS period, count(DISTINCT view_date) AS days, count(*) AS row_count
FROM fact_views, unnest(['day', 'week', 'month', 'quarter', 'year', 'decade', 'century', 'millennium']) grains(grain)
WHERE view_date IS NOT NULL GROUP BY grain, period
"""

REQUEST_SUMS = f"""
WITH {REQUEST_SUMS_CTE} SELECT * REPLACE (views_a::BIGINT AS views_a, views_b::BIGINT AS views_b) FROM sums
"""

REQUEST_RANKS = f"WITH {REQUEST_SUMS_CTE} SELECT * EXCLUDE (views_a, views_b) FROM {rank_sql('sums', 'request_id, period')}"

EVENTS_TO_REFRESH = f"WITH {EVENTS_CTE} SELECT event_id, event_date, magnitude FROM events WHERE event_date >= '2025-05-01'"

DAILY_COUNTS = f"SELECT event_date, count(*) AS event_count FROM ({EVENTS_TO_REFRESH}) GROUP BY ALL"

DAILY_MEANS = f"SELECT event_date, avg(magnitude) AS avg_mag FROM ({EVENTS_TO_REFRESH}) GROUP BY ALL"

UNTOUCHED_MART_ROWS = (
    f"FROM count_mart ANTI JOIN ({EVENTS_TO_REFRESH}) USING (event_date)"
)
