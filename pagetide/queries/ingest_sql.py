"""DuckDB reference SQL for the ingest queries."""

from pagetide.queries.shared_sql import (
    LATEST_LANDINGS_CTE,
    RESPONSES_CTE,
    SLICE_STATES_CTE,
)

BACKFILL_SLICES = """
SELECT DISTINCT project, article, first_day::DATE AS interval_start,
       (first_day + INTERVAL 1 MONTH)::DATE AS interval_end
FROM (SELECT project, article, coalesce(start_date, DATE '2020-01-01') AS start FROM tracked_pages),
     unnest(generate_series(date_trunc('month', start), DATE '2026-07-15', INTERVAL 1 MONTH)) months(first_day)
WHERE project IS NOT NULL AND article IS NOT NULL AND first_day >= start AND interval_end <= DATE '2026-07-15'
"""

REQUEST_URLS = """
SELECT DISTINCT project, article, channel,
       'https://metrics.example.org/api/rest_v1/metrics/pageviews/per-article/'
       || url_encode(replace(project, ' ', '_'))
       || '/' || channel || '/all-agents/' || url_encode(replace(article, ' ', '_'))
       || '/daily/20260601/20260701' AS url
FROM tracked_pages, unnest(['desktop', 'mobile-web', 'mobile-app']) channels(channel)
WHERE project IS NOT NULL AND article IS NOT NULL AND (start_date IS NULL OR start_date <= DATE '2026-06-01')
"""

REQUESTS_TO_RETRY = f"""
WITH {RESPONSES_CTE}, needed AS (
    SELECT DISTINCT project, article, interval_start, channels.channel
    FROM api_responses, unnest(['desktop', 'mobile-web', 'mobile-app']) channels(channel)
)
SELECT project, article, interval_start, channel, count(response_id) AS attempts,
       last(http_status ORDER BY fetched_at, response_id) AS last_status,
       CASE WHEN attempts BETWEEN 1 AND 3 THEN max(fetched_at) + INTERVAL 1 HOUR END AS retry_at,
       attempts >= 4 AS exhausted
FROM needed LEFT JOIN responses USING (project, article, interval_start, channel)
GROUP BY project, article, interval_start, channel HAVING count(*) FILTER (outcome IN ('ok', 'empty')) = 0
"""

PENDING_SLICES = f"""
WITH {SLICE_STATES_CTE}, unfinished AS (
    SELECT *, CASE state WHEN 'waiting' THEN 'ingest' ELSE 'load' END AS next_job FROM states WHERE state <> 'loaded'
)
SELECT project, article, interval_start, next_job,
       count(*) FILTER (job = next_job AND run_state = 'failed' AND turn > landing) AS failed_attempts,
       failed_attempts >= 4 AS exhausted
FROM unfinished JOIN attempts USING (project, article, interval_start)
GROUP BY project, article, interval_start, next_job
"""

DOCUMENT_ITEMS = f"""
WITH {RESPONSES_CTE}
SELECT response_id, item_index::INT AS item_index, ts, views
FROM items JOIN responses USING (response_id) WHERE outcome = 'ok'
"""

LANDED_RESPONSES = f"WITH {RESPONSES_CTE} SELECT * EXCLUDE (interval_end) FROM landed"

PUBLISHED_LANDINGS = (
    f"WITH {LATEST_LANDINGS_CTE} SELECT * EXCLUDE (view_date) FROM latest"
)

REPLAYED_REQUESTS = f"""
WITH requests AS (
    SELECT *, concat_ws('/', url_encode(replace(project, ' ', '_')), channel, 'all-agents',
                        url_encode(replace(article, ' ', '_')), 'daily',
                        strftime(interval_start, '%Y%m%d'), strftime(interval_end, '%Y%m%d')) AS url_path
    FROM ({BACKFILL_SLICES}), unnest(['desktop', 'mobile-web', 'mobile-app']) channels(channel)
), given AS (
    FROM service_answers
    WINDOW earlier AS (PARTITION BY url_path ORDER BY answer_id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
    QUALIFY count(*) OVER earlier < 4
        AND count(*) FILTER (http_status < 500 AND http_status NOT IN (408, 429)) OVER earlier = 0
), api_responses AS (
    SELECT *, answer_id AS response_id, answer_id AS fetched_at FROM requests JOIN given USING (url_path)
), {RESPONSES_CTE}
SELECT project, article, interval_start, interval_end, channel, count(*) AS attempts,
       bool_or(outcome IN ('ok', 'empty')) AS answered
FROM responses GROUP BY ALL
"""

IMPORTED_OBJECTS = """
WITH named AS (
    SELECT *, string_split(object_key, '/') AS parts, parts[3] AS project, array_to_string(parts[4:-3], '/') AS article,
           try_strptime(parts[-2], '%Y%m%d')::DATE AS interval_start
    FROM raw_objects WHERE starts_with(object_key, 'raw/metrics.example.org/') AND records IS NOT NULL
), newest AS (
    FROM named WHERE article != '' AND day(interval_start) = 1 AND parts[-1] LIKE parts[-2] || '%.parquet'
    QUALIFY row_number() OVER (
        PARTITION BY project, article, interval_start ORDER BY modified_at DESC, object_id DESC) = 1
)
SELECT project, article, interval_start, (interval_start + INTERVAL 1 MONTH)::DATE AS interval_end,
       unnest(records, recursive := true), modified_at AS landed_at
FROM newest
"""
