"""DuckDB reference SQL for the operations queries."""

from pagetide.queries.shared_sql import DIRECTORY_CTE, EVENTS_CTE

GAP_REFETCH_REQUESTS = f"""
WITH {DIRECTORY_CTE}, calendar AS (
    SELECT page_id, unnest(generate_series(min(view_date), max(view_date), INTERVAL 1 DAY))::DATE AS view_date
    FROM fact_views GROUP BY page_id
), missing AS (
    SELECT page_id, date_trunc('month', view_date)::DATE AS interval_start, count(*) AS missing_days
    FROM calendar ANTI JOIN fact_views USING (page_id, view_date) GROUP BY ALL
)
SELECT project, article, interval_start, last_day(interval_start) + 1 AS interval_end, missing_days, channel,
       concat_ws('/', 'https://metrics.example.org/api/rest_v1/metrics/pageviews/per-article',
                 url_encode(replace(project, ' ', '_')), channel, 'all-agents', url_encode(replace(article, ' ', '_')),
                 'daily', strftime(interval_start, '%Y%m%d'), strftime(interval_end, '%Y%m%d')) AS url
FROM missing JOIN directory USING (page_id), unnest(['desktop', 'mobile-web', 'mobile-app']) channels(channel)
WHERE project IS NOT NULL AND article IS NOT NULL
"""

PAGE_FRESHNESS = f"""
WITH {DIRECTORY_CTE}, spans AS (
    SELECT page_id, max(view_date) AS last_date, (max(max(view_date)) OVER () - last_date)::INT AS days_behind
    FROM fact_views WHERE page_id IS NOT NULL GROUP BY page_id
)
SELECT DISTINCT project, article, page_id, last_date, days_behind,
       CASE WHEN page_id IS NULL THEN 'unregistered' WHEN last_date IS NULL THEN 'never_loaded'
            WHEN days_behind > 1 THEN 'behind' ELSE 'current' END AS status
FROM tracked_pages LEFT JOIN directory USING (project, article) LEFT JOIN spans USING (page_id)
WHERE project IS NOT NULL AND article IS NOT NULL
"""

LOAD_LATENCY = """
WITH per_slice AS (
    SELECT interval_start, count(*) FILTER (run_state = 'failed') AS failures,
           min(date_sub('second', interval_end::TIMESTAMP, logged_at) / 3600)
               FILTER (job = 'load' AND run_state = 'success') AS delay
    FROM slice_runs GROUP BY project, article, interval_start
)
SELECT interval_start, count(*) AS slices, count(delay) AS loaded_slices, sum(failures)::BIGINT AS failed_attempts,
       avg(delay) AS mean_hours, max(delay) AS max_hours
FROM per_slice GROUP BY ALL
"""

MART_DISCREPANCIES = f"""
WITH {EVENTS_CTE}, feed AS (
    SELECT unnest(['count_mart', 'avg_mart']) AS mart, event_date, unnest([count(*), avg(magnitude)]) AS feed_value
    FROM events GROUP BY event_date
), held AS (
    SELECT 'count_mart' AS mart, event_date, count(*) AS copies, max(event_count) AS stored_value
    FROM count_mart GROUP BY event_date
    UNION ALL SELECT 'avg_mart', event_date, count(*), max(avg_mag) FROM avg_mart GROUP BY event_date
)
SELECT mart, event_date,
       CASE WHEN copies IS NULL THEN 'missing' WHEN copies > 1 THEN 'doubled' WHEN feed.mart IS NULL THEN 'no_events'
            WHEN coalesce(abs(stored_value - feed_value) > 1e-9, stored_value IS DISTINCT FROM feed_value) THEN 'stale'
       END AS problem, stored_value, feed_value
FROM held FULL JOIN feed USING (mart, event_date) WHERE event_date IS NOT NULL AND problem IS NOT NULL
"""

NEAR_DUPLICATE_PAGES = f"""
WITH {DIRECTORY_CTE}, known AS (SELECT project, article FROM tracked_pages UNION SELECT project, article FROM directory)
SELECT project, article, first(project) OVER alike AS group_project, first(article) OVER alike AS group_article,
       count(*) OVER alike AS spellings
FROM known WHERE project IS NOT NULL AND article IS NOT NULL
WINDOW alike AS (
    PARTITION BY lower(trim(replace(nfc_normalize(project), '_', ' '))),
                 lower(trim(replace(nfc_normalize(article), '_', ' ')))
    ORDER BY project, article ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY spellings > 1
"""
