"""Common table expressions and helpers shared by the DuckDB queries."""

VIEW_COUNT_COLUMNS = (
    "desktop_views, mobile_web_views, mobile_app_views, all_access_views"
)

DIRECTORY_CTE = """
directory AS (
    SELECT p.id AS page_id, p.project_id, j.project_name AS project, p.page_name AS article
    FROM dim_page p LEFT JOIN dim_project j ON j.id = p.project_id
)"""

DAILY_VIEWS_CTE = """
daily AS (
    SELECT page_id, view_date, max(all_access_views) AS views FROM fact_views
    WHERE page_id IS NOT NULL AND view_date IS NOT NULL AND all_access_views IS NOT NULL GROUP BY ALL
)"""

EVENTS_CTE = r"""
events AS (
    SELECT *, try_strptime(regexp_extract(event_time, '^ *(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE AS event_date,
           CASE WHEN regexp_full_match(mag, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(mag AS DOUBLE)) THEN try_cast(mag AS DOUBLE) END AS magnitude
    FROM quake_events
)"""

RESPONSES_CTE = r"""
documents AS (
    SELECT DISTINCT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS document FROM api_responses
), item_texts AS (
    SELECT response_id, unnest(list) AS item, generate_subscripts(list, 1) - 1 AS item_index
    FROM (SELECT response_id, json_extract(document, '$.items[*]') AS list FROM documents)
), items AS (
    SELECT response_id, item_index, item ->> 'views' AS views_text,
           CASE WHEN regexp_full_match(item ->> 'timestamp', '\d{10}')
                THEN try_strptime(item ->> 'timestamp', '%Y%m%d%H') END AS ts,
           CASE WHEN regexp_full_match(views_text, '[+-]?\d+') THEN try_cast(views_text AS BIGINT) END AS views
    FROM item_texts
), responses AS (
    SELECT * EXCLUDE (document), CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(document, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items'
        WHEN response_id IN (
            SELECT response_id FROM items WHERE ts IS NULL OR (views_text IS NOT NULL AND views IS NULL)
        ) THEN 'bad_item'
        WHEN json_array_length(document, '$.items') = 0 THEN 'empty'
        ELSE 'ok' END AS outcome
    FROM documents
), chosen AS (
    SELECT * FROM (
        SELECT * FROM responses
        WHERE outcome IN ('ok', 'empty') AND channel IN ('desktop', 'mobile-web', 'mobile-app')
        QUALIFY row_number() OVER (
            PARTITION BY project, article, interval_start, channel ORDER BY fetched_at DESC, response_id DESC) = 1
    ) QUALIFY count(*) OVER (PARTITION BY project, article, interval_start) = 3
), chosen_items AS (
    SELECT * FROM chosen JOIN items USING (response_id)
), landed AS (
    SELECT project, article, interval_start, d.interval_end, ts, d.views AS desktop_views,
           w.views AS mobile_web_views, a.views AS mobile_app_views, d.views + w.views + a.views AS all_access_views
    FROM (FROM chosen_items WHERE channel = 'desktop') d
    LEFT JOIN (FROM chosen_items WHERE channel = 'mobile-web') w USING (project, article, interval_start, ts)
    LEFT JOIN (FROM chosen_items WHERE channel = 'mobile-app') a USING (project, article, interval_start, ts)
)"""

LATEST_LANDINGS_CTE = """
latest AS (
    SELECT *, ts::DATE AS view_date FROM raw_views
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY project, article, interval_start)
)"""

DEDUPED_DAYS_CTE = """
winners AS (
    SELECT *, ts::DATE AS view_date FROM raw_views WHERE ts::DATE >= interval_start AND ts::DATE < interval_end
    QUALIFY row_number() OVER (
        PARTITION BY project, article, ts::DATE
        ORDER BY landed_at DESC, desktop_views DESC NULLS LAST, mobile_web_views DESC NULLS LAST,
                 mobile_app_views DESC NULLS LAST, all_access_views DESC NULLS LAST) = 1
)"""

SLICE_STATES_CTE = """
attempts AS (
    SELECT *, row_number() OVER (PARTITION BY project, article, interval_start ORDER BY logged_at, run_id) AS turn
    FROM slice_runs
), states AS (
    SELECT project, article, interval_start, max(logged_at) AS last_logged_at,
           coalesce(max(turn) FILTER (job = 'ingest' AND run_state = 'success'), 0) AS landing,
           CASE WHEN landing IS DISTINCT FROM max(turn) FILTER (job = 'ingest') THEN 'waiting'
                WHEN max(turn) FILTER (job = 'load' AND run_state = 'success') > landing THEN 'loaded'
                ELSE 'ready' END AS state
    FROM attempts GROUP BY project, article, interval_start
)"""

RANK_CORRELATION_EXPR = """
CASE WHEN min(rank_a) < max(rank_a) AND min(rank_b) < max(rank_b) THEN round(corr(rank_a, rank_b), 9) END"""


def date_bound_sql(text_expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text_expr}, '\d\d\d\d-\d\d-\d\d|\d\d\.\d\d\.\d\d\d\d')
                     THEN try_strptime({text_expr}, ['%Y-%m-%d', '%m.%d.%Y'])::DATE END"""


def date_trunc_sql(unit: str, date_col: str = "view_date") -> str:
    """Build SQL that truncates a date to the unit given by the SQL expression ``unit``. Unknown units yield null."""
    return f"""CASE
        WHEN lower({unit}) IN ('microseconds', 'milliseconds', 'second', 'minute', 'hour', 'day') THEN {date_col}
        WHEN lower({unit}) = 'week' THEN date_trunc('week', {date_col})::DATE
        WHEN lower({unit}) = 'month' THEN date_trunc('month', {date_col})::DATE
        WHEN lower({unit}) = 'quarter' THEN date_trunc('quarter', {date_col})::DATE
        WHEN lower({unit}) = 'year' THEN date_trunc('year', {date_col})::DATE
        WHEN lower({unit}) = 'decade' THEN make_date(year({date_col}) // 10 * 10, 1, 1)
        WHEN lower({unit}) = 'century' THEN make_date((year({date_col}) - 1) // 100 * 100 + 1, 1, 1)
        WHEN lower({unit}) = 'millennium' THEN make_date((year({date_col}) - 1) // 1000 * 1000 + 1, 1, 1) END"""


def requested_days_sql(source: str) -> str:
    """Build CTEs joining each requested page pair by date. ``source`` has (project, article, view_date, views)."""
    return f"""left_days AS MATERIALIZED (
        SELECT DISTINCT project_a, page_a, project_b, page_b, view_date, views AS views_a
        FROM report_requests JOIN {source} ON project = project_a AND article = page_a
    ), days AS (
        SELECT a.*, date_trunc('month', a.view_date)::DATE AS period, views AS views_b
        FROM left_days a JOIN {source} b ON project = project_b AND article = page_b AND b.view_date = a.view_date
    )"""


def weekly_sums_by_quarter_sql(source: str, keys: str) -> str:
    return f"""(
        SELECT {keys}, date_trunc('quarter', view_date)::DATE AS period,
               date_trunc('week', view_date)::DATE AS subperiod,
               count(DISTINCT view_date) AS paired_days, sum(views_a) AS views_a, sum(views_b) AS views_b
        FROM {source} GROUP BY ALL)"""


def rank_sql(source: str, keys: str) -> str:
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY views_a NULLS LAST) AS rank_a,
                  rank() OVER (PARTITION BY {keys} ORDER BY views_b NULLS LAST) AS rank_b
        FROM {source})"""


def rank_correlation_sql(source: str, keys: str, count_alias: str | None = None) -> str:
    count_expr = f"count(*) AS {count_alias}, " if count_alias else ""
    return f"SELECT {keys}, {count_expr}{RANK_CORRELATION_EXPR} AS spearman_correlation FROM {rank_sql(source, keys)} GROUP BY {keys}"
