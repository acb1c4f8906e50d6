"""DuckDB SQL equivalents of the data quality queries."""

from pagetide.queries.shared_sql import DIRECTORY_CTE, VIEW_COUNT_COLUMNS, RESPONSES_CTE

RESPONSE_QUALITY = f"""
WITH {RESPONSES_CTE}
SELECT project, interval_start, channel, outcome, count(DISTINCT response_id) AS responses,
       count(DISTINCT article) AS articles
FROM responses GROUP BY ALL
"""

CHANNEL_ALIGNMENT_LOSS = f"""
WITH {RESPONSES_CTE}, moments AS (
    SELECT project, article, interval_start, sum(views) AS views, count(views) = 3 AS counted,
           bool_or(channel = 'desktop') AS anchored
    FROM (SELECT project, article, interval_start, channel, ts, max(views) AS views FROM chosen_items GROUP BY ALL)
    GROUP BY project, article, interval_start, ts
)
SELECT project, article, interval_start, coalesce(sum(views) FILTER (counted), 0)::BIGINT AS counted_views,
       coalesce(sum(views) FILTER (NOT anchored), 0)::BIGINT AS unanchored_views,
       coalesce(sum(views) FILTER (anchored AND NOT counted), 0)::BIGINT AS incomplete_views
FROM (SELECT DISTINCT project, article, interval_start FROM chosen)
LEFT JOIN moments USING (project, article, interval_start)
GROUP BY ALL
"""

RESTATED_VIEWS = """
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY project, article, interval_start ORDER BY landed_at) AS turn
    FROM raw_views
), days AS (
    SELECT project, article, interval_start, turn, ts::DATE AS view_date, max(all_access_views) AS views,
           true AS present
    FROM numbered WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT project, article, interval_start, landed_at, view_date,
       CASE WHEN earlier.present IS NULL THEN 'added' WHEN later.present IS NULL THEN 'removed'
            WHEN earlier.views IS DISTINCT FROM later.views THEN 'changed' END AS change_kind,
       earlier.views AS old_views, later.views AS new_views
FROM (SELECT * REPLACE (turn + 1 AS turn) FROM days) earlier
FULL JOIN days later USING (project, article, interval_start, turn, view_date)
JOIN (SELECT DISTINCT project, article, interval_start, turn, landed_at FROM numbered WHERE turn > 1)
    USING (project, article, interval_start, turn)
WHERE change_kind IS NOT NULL
"""

RAW_TO_FACT_RECONCILIATION = f"""
WITH {DIRECTORY_CTE}, slices AS (
    SELECT project, article, interval_start, interval_end, max(landed_at) AS landed_at FROM raw_views GROUP BY ALL
), landed AS (
    SELECT project, article, interval_start, interval_end, ts::DATE AS view_date, max(all_access_views) AS views,
           true AS present
    FROM slices NATURAL JOIN raw_views WHERE ts::DATE >= interval_start AND ts::DATE < interval_end GROUP BY ALL
), loaded AS (
    SELECT project, article, interval_start, interval_end, view_date, max(all_access_views) AS views, true AS present
    FROM slices JOIN directory USING (project, article) JOIN fact_views USING (page_id)
    WHERE view_date >= interval_start AND view_date < interval_end GROUP BY ALL
), days AS (
    SELECT project, article, interval_start, interval_end,
           CASE WHEN loaded.present IS NULL THEN 'raw' WHEN landed.present IS NULL THEN 'fact'
                WHEN landed.views IS DISTINCT FROM loaded.views THEN 'different' ELSE 'equal' END AS kind
    FROM landed FULL JOIN loaded USING (project, article, interval_start, interval_end, view_date)
)
SELECT project, article, interval_start, interval_end, count(*) FILTER (kind = 'equal') AS days_equal,
       count(*) FILTER (kind = 'different') AS days_different, count(*) FILTER (kind = 'raw') AS days_raw_only,
       count(*) FILTER (kind = 'fact') AS days_fact_only
FROM slices LEFT JOIN days USING (project, article, interval_start, interval_end) GROUP BY ALL
"""

FACT_QUALITY = f"""
WITH marked AS (
    SELECT *, page_id IS NOT NULL AND view_date IS NOT NULL AS has_key, row_number() OVER page_day AS copy_number,
           count(DISTINCT ({VIEW_COUNT_COLUMNS})) OVER page_day AS versions
    FROM fact_views WINDOW page_day AS (PARTITION BY page_id, view_date)
)
SELECT date_trunc('month', view_date)::DATE AS view_month, count(*) AS row_count,
       count(*) FILTER (page_id IS NULL) AS null_pages, count(*) FILTER (all_access_views IS NULL) AS null_totals,
       count(*) FILTER (all_access_views IS DISTINCT FROM desktop_views + mobile_web_views + mobile_app_views)
           AS wrong_totals,
       count(*) FILTER (has_key AND copy_number > 1) AS surplus_rows,
       count(*) FILTER (has_key AND copy_number = 1 AND versions > 1) AS conflicting_days
FROM marked GROUP BY ALL
"""

SERIES_GAPS = """
SELECT page_id, view_date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - view_date - 1)::INT AS missing_days
FROM (
    SELECT page_id, view_date, lead(view_date) OVER (PARTITION BY page_id ORDER BY view_date) AS next_date
    FROM fact_views WHERE page_id IS NOT NULL AND view_date IS NOT NULL
) WHERE next_date - view_date > 1
"""

KEY_VIOLATIONS = """
WITH key_values AS (
    SELECT 'fact_views' AS table_name, page_id::VARCHAR AS key_1, view_date::VARCHAR AS key_2,
           page_id IS NULL OR view_date IS NULL AS holds_null FROM fact_views
    UNION ALL SELECT 'count_mart', event_date::VARCHAR, NULL, event_date IS NULL FROM count_mart
    UNION ALL SELECT 'avg_mart', event_date::VARCHAR, NULL, event_date IS NULL FROM avg_mart
    UNION ALL SELECT 'tracked_pages', project, article, false FROM tracked_pages
    WHERE project IS NOT NULL AND article IS NOT NULL
)
SELECT table_name, key_1, key_2, CASE WHEN holds_null THEN 'null_key' ELSE 'repeated' END AS problem,
       count(*) AS row_count
FROM key_values GROUP BY table_name, key_1, key_2, holds_null HAVING holds_null OR count(*) > 1
"""

MISSING_PARENTS = """
SELECT 'dim_page' AS child_table, project_id AS missing_id, count(*) AS row_count FROM dim_page
WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM dim_project) GROUP BY ALL
UNION ALL SELECT 'fact_views', page_id, count(*) FROM fact_views
WHERE page_id IS NOT NULL AND page_id NOT IN (SELECT id FROM dim_page) GROUP BY ALL
"""
