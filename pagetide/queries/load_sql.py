"""DuckDB reference SQL for the load queries. New surrogate keys are null because SQL cannot predict them."""

from pagetide.queries.shared_sql import (
    DIRECTORY_CTE,
    VIEW_COUNT_COLUMNS,
    LATEST_LANDINGS_CTE,
    RESPONSES_CTE,
    SLICE_STATES_CTE,
    DEDUPED_DAYS_CTE,
    rank_correlation_sql,
    requested_days_sql,
)

RESTORED_ROW_COUNTS = """
WITH page_checks AS (
    SELECT id, project_id IS NULL OR project_id IN (SELECT id FROM dim_project) AS passes FROM dim_page
), fact_checks AS (
    SELECT page_id IS NULL OR page_id IN (SELECT id FROM page_checks WHERE passes) AS passes FROM fact_views
)
SELECT 'ods.projects' AS table_name, count(*) AS rows_stored, 0::BIGINT AS rows_rejected FROM dim_project
UNION ALL SELECT 'ods.pages', count(*) FILTER (passes), count(*) FILTER (NOT passes) FROM page_checks
UNION ALL SELECT 'ods.fct_views', count(*) FILTER (passes), count(*) FILTER (NOT passes) FROM fact_checks
"""

REGISTERED_PAGES = """
SELECT DISTINCT project, article, j.id AS project_id, p.id AS page_id, j.id IS NULL AS new_project,
       p.id IS NULL AS new_page
FROM tracked_pages LEFT JOIN dim_project j ON j.project_name = project
LEFT JOIN dim_page p ON p.project_id = j.id AND p.page_name = article
WHERE project IS NOT NULL AND article IS NOT NULL
"""

NAMED_FACT_COLUMNS = f"project, article, page_id, view_date, {VIEW_COUNT_COLUMNS}"

APPENDED_FACT = f"""
WITH {DIRECTORY_CTE}, {LATEST_LANDINGS_CTE}
SELECT {NAMED_FACT_COLUMNS} FROM fact_views LEFT JOIN directory USING (page_id)
UNION ALL SELECT {NAMED_FACT_COLUMNS} FROM latest LEFT JOIN directory USING (project, article)
"""

MERGED_FACT = f"""
WITH {DIRECTORY_CTE}, {DEDUPED_DAYS_CTE},
incoming AS (SELECT {NAMED_FACT_COLUMNS} FROM winners LEFT JOIN directory USING (project, article))
SELECT {NAMED_FACT_COLUMNS} FROM fact_views ANTI JOIN incoming USING (page_id, view_date) LEFT JOIN directory USING (page_id)
UNION ALL FROM incoming
"""

PAGE_STATES_AFTER_LOAD = f"""
WITH {DIRECTORY_CTE}, {RESPONSES_CTE}, afterwards AS (
    SELECT project, article, view_date, all_access_views, false AS added FROM fact_views JOIN directory USING (page_id)
    UNION ALL SELECT project, article, ts::DATE, all_access_views, true FROM landed
)
SELECT project, article, count(*) FILTER (added) AS rows_added, count(*) AS fact_rows, max(view_date) AS last_date,
       sum(all_access_views)::BIGINT AS total_views
FROM afterwards GROUP BY ALL HAVING rows_added > 0
"""

RESUMED_SLICES = f"""
WITH {DIRECTORY_CTE}, {SLICE_STATES_CTE}, {LATEST_LANDINGS_CTE}, days AS (
    SELECT DISTINCT project, article, interval_start, view_date FROM latest
    WHERE view_date >= interval_start AND view_date < interval_end
)
SELECT project, article, interval_start, count(DISTINCT view_date) AS days_loaded, count(page_id) AS rows_replaced
FROM states LEFT JOIN days USING (project, article, interval_start)
LEFT JOIN (FROM fact_views JOIN directory USING (page_id)) USING (project, article, view_date)
WHERE state = 'ready' GROUP BY ALL
"""

CORRELATION_OF_RESPONSES = f"""
WITH {RESPONSES_CTE}, totals AS (
    SELECT project, article, ts::DATE AS view_date, max(all_access_views) AS views FROM landed
    WHERE ts::DATE >= interval_start AND ts::DATE < interval_end GROUP BY ALL
), {requested_days_sql("totals")}
{rank_correlation_sql("days", "project_a, page_a, project_b, page_b, period")}
"""

CONTROL_TOTALS = """
SELECT date_trunc('month', view_date)::DATE AS view_month, count(*) AS row_count, count(DISTINCT page_id) AS page_count,
       sum(desktop_views)::BIGINT AS desktop_views, sum(mobile_web_views)::BIGINT AS mobile_web_views,
       sum(mobile_app_views)::BIGINT AS mobile_app_views, sum(all_access_views)::BIGINT AS all_access_views
FROM fact_views GROUP BY ALL
"""
