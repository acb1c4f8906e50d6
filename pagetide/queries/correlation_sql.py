"""DuckDB reference SQL for the correlation queries. Rows are paired with brute-force joins, including duplicates."""

from pagetide.queries.shared_sql import (
    DAILY_VIEWS_CTE,
    DIRECTORY_CTE,
    EVENTS_CTE,
    RANK_CORRELATION_EXPR,
    date_bound_sql,
    rank_correlation_sql,
    rank_sql,
    date_trunc_sql,
    weekly_sums_by_quarter_sql,
)

PAIR_ID_COLUMNS = "page_id_a, page_id_b"
PAIR_NAME_COLUMNS = "project_a, page_a, project_b, page_b"

REQUESTS_CTE = f"""
{DIRECTORY_CTE}, calls AS (
    SELECT r.*, a.page_id AS page_id_a, b.page_id AS page_id_b,
           {date_bound_sql("start_text")} AS start_date, {date_bound_sql("end_text")} AS end_date
    FROM report_requests r
    LEFT JOIN directory a ON a.project = project_a AND a.article = page_a
    LEFT JOIN directory b ON b.project = project_b AND b.article = page_b
), pairs AS (
    SELECT DISTINCT {PAIR_NAME_COLUMNS}, {PAIR_ID_COLUMNS} FROM calls WHERE page_id_a IS NOT NULL AND page_id_b IS NOT NULL
)"""

STORED_ROWS_CTE = f"""
{REQUESTS_CTE}, left_rows AS MATERIALIZED (
    SELECT pairs.*, view_date, all_access_views AS views_a FROM pairs JOIN fact_views ON page_id = page_id_a
), stored_rows AS (
    SELECT a.*, b.all_access_views AS views_b
    FROM left_rows a JOIN fact_views b ON b.page_id = page_id_b AND b.view_date = a.view_date
), report_rows AS (
    FROM stored_rows WHERE view_date BETWEEN DATE '2020-01-01' AND DATE '2026-01-01'
)"""

PAIRED_DAYS_CTE = f"""
{REQUESTS_CTE}, {DAILY_VIEWS_CTE}, left_days AS MATERIALIZED (
    SELECT {PAIR_ID_COLUMNS}, view_date, views AS views_a FROM pairs JOIN daily ON page_id = page_id_a
), days AS (
    SELECT a.*, b.views AS views_b FROM left_days a JOIN daily b ON b.page_id = page_id_b AND b.view_date = a.view_date
), weekly AS (
    SELECT {PAIR_ID_COLUMNS}, date_trunc('week', view_date)::DATE AS week_start, count(*) AS paired_days,
           sum(views_a) AS views_a, sum(views_b) AS views_b
    FROM days GROUP BY ALL
)"""


def _quarterly_correlation_sql(
    daily_table: str, keys: str, count_alias: str | None = None
) -> str:
    return rank_correlation_sql(
        weekly_sums_by_quarter_sql(daily_table, keys), f"{keys}, period", count_alias
    )


SPEARMAN_BY_PERIOD = f"WITH {STORED_ROWS_CTE} {_quarterly_correlation_sql('report_rows', PAIR_NAME_COLUMNS)}"

REQUEST_SUMS_CTE = f"""
{STORED_ROWS_CTE}, sums AS (
    SELECT request_id, {date_trunc_sql("period_unit")} AS period, {date_trunc_sql("subperiod_unit")} AS subperiod,
           sum(views_a) AS views_a, sum(views_b) AS views_b
    FROM calls JOIN stored_rows USING ({PAIR_ID_COLUMNS})
    WHERE view_date BETWEEN start_date AND end_date AND period IS NOT NULL AND subperiod IS NOT NULL
    GROUP BY request_id, period, subperiod
)"""

REQUEST_CORRELATIONS = (
    f"WITH {REQUEST_SUMS_CTE} {rank_correlation_sql('sums', 'request_id, period')}"
)

REQUEST_VALIDATION_RESULTS = f"""
WITH {REQUESTS_CTE}
SELECT request_id, start_date, end_date, {PAIR_ID_COLUMNS}, CASE
    WHEN {date_trunc_sql("subperiod_unit", "DATE '2020-01-01'")} IS NULL
      OR {date_trunc_sql("period_unit", "DATE '2020-01-01'")} IS NULL THEN 'bad_unit'
    WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_bound'
    WHEN page_id_a IS NULL OR page_id_b IS NULL THEN 'unknown_page'
    WHEN start_date > end_date THEN 'empty_range' ELSE 'ok' END AS verdict
FROM calls
"""

PAIR_SERIES = f"""
WITH {PAIRED_DAYS_CTE}
SELECT request_id, view_date, views_a, views_b FROM calls JOIN days USING ({PAIR_ID_COLUMNS})
WHERE view_date BETWEEN start_date AND end_date
"""

PAIRED_BUCKET_RANKS = f"""
WITH {STORED_ROWS_CTE}
SELECT * REPLACE (views_a::BIGINT AS views_a, views_b::BIGINT AS views_b)
FROM {rank_sql(weekly_sums_by_quarter_sql("report_rows", PAIR_ID_COLUMNS), f"{PAIR_ID_COLUMNS}, period")}
"""

DOUBLE_LOAD_IMPACT = f"""
WITH {STORED_ROWS_CTE}, clean_days AS (
    SELECT {PAIR_ID_COLUMNS}, view_date, max(views_a) AS views_a, max(views_b) AS views_b FROM stored_rows GROUP BY ALL
), extra AS (
    SELECT {PAIR_ID_COLUMNS}, date_trunc('quarter', view_date)::DATE AS period,
           count(*) - count(DISTINCT view_date) AS extra_combinations
    FROM stored_rows GROUP BY ALL
)
SELECT extra.*, s.spearman_correlation AS stored_correlation, c.spearman_correlation AS clean_correlation
FROM extra JOIN ({_quarterly_correlation_sql("stored_rows", PAIR_ID_COLUMNS)}) s USING ({PAIR_ID_COLUMNS}, period)
JOIN ({_quarterly_correlation_sql("clean_days", PAIR_ID_COLUMNS)}) c USING ({PAIR_ID_COLUMNS}, period)
"""

PEARSON_BY_QUARTER = f"""
WITH {PAIRED_DAYS_CTE}
SELECT {PAIR_ID_COLUMNS}, date_trunc('quarter', view_date)::DATE AS period, count(*) AS paired_days,
       CASE WHEN min(views_a) < max(views_a) AND min(views_b) < max(views_b)
            THEN round(corr(views_a, views_b), 9) END AS pearson_correlation,
       CASE WHEN min(views_a) < max(views_a) THEN round(regr_slope(views_b, views_a), 9) END AS slope
FROM days GROUP BY ALL
"""

TEXTBOOK_SPEARMAN = f"""
WITH {PAIRED_DAYS_CTE}, averaged AS (
    SELECT {PAIR_ID_COLUMNS}, period, rank_a + (count(*) OVER (PARTITION BY {PAIR_ID_COLUMNS}, period, views_a) - 1) / 2 AS rank_a,
           rank_b + (count(*) OVER (PARTITION BY {PAIR_ID_COLUMNS}, period, views_b) - 1) / 2 AS rank_b
    FROM {rank_sql(weekly_sums_by_quarter_sql("days", PAIR_ID_COLUMNS), f"{PAIR_ID_COLUMNS}, period")}
)
SELECT {PAIR_ID_COLUMNS}, period, count(*) AS weeks, {RANK_CORRELATION_EXPR} AS spearman_correlation FROM averaged GROUP BY ALL
"""

CHANGE_CORRELATION = f"""
WITH {PAIRED_DAYS_CTE}, whole_weeks AS (FROM weekly WHERE paired_days = 7), changes AS (
    SELECT {PAIR_ID_COLUMNS}, date_trunc('year', later.week_start)::DATE AS period,
           later.views_a - earlier.views_a AS views_a, later.views_b - earlier.views_b AS views_b
    FROM whole_weeks later JOIN whole_weeks earlier USING ({PAIR_ID_COLUMNS}) WHERE later.week_start = earlier.week_start + 7
)
{rank_correlation_sql("changes", f"{PAIR_ID_COLUMNS}, period", "weeks")}
"""

ROLLING_CORRELATION = f"""
WITH {PAIRED_DAYS_CTE}, windows AS (
    SELECT {PAIR_ID_COLUMNS}, newest.week_start, member.views_a, member.views_b
    FROM weekly newest JOIN weekly member USING ({PAIR_ID_COLUMNS})
    WHERE member.week_start BETWEEN newest.week_start - 84 AND newest.week_start
)
{rank_correlation_sql("windows", f"{PAIR_ID_COLUMNS}, week_start", "weeks")}
"""

LAGGED_CORRELATION = f"""
WITH {PAIRED_DAYS_CTE}, shifted AS MATERIALIZED (
    SELECT {PAIR_ID_COLUMNS}, shift::INT AS lag_days, view_date + shift::INT AS later, views_a
    FROM left_days, range(-7, 8) shifts(shift)
), matches AS (
    SELECT shifted.*, views AS views_b FROM shifted JOIN daily ON page_id = page_id_b AND view_date = later
)
SELECT *, spearman_correlation IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY {PAIR_ID_COLUMNS} ORDER BY spearman_correlation DESC NULLS LAST, abs(lag_days), lag_days) AS is_best
FROM ({rank_correlation_sql("matches", f"{PAIR_ID_COLUMNS}, lag_days", "paired_days")})
"""

# Ranks that the tests use to compute permutation p-values independently.
QUARTERLY_RANK_LISTS = f"""
WITH {PAIRED_DAYS_CTE}
SELECT {PAIR_ID_COLUMNS}, period, {RANK_CORRELATION_EXPR} AS spearman_correlation, list([rank_a, rank_b]) AS ranks
FROM {rank_sql(weekly_sums_by_quarter_sql("days", PAIR_ID_COLUMNS), f"{PAIR_ID_COLUMNS}, period")} GROUP BY ALL HAVING spearman_correlation IS NOT NULL
"""

CORRELATED_GROUPS = f"""
WITH RECURSIVE {PAIRED_DAYS_CTE}, strong AS MATERIALIZED (
    SELECT {PAIR_ID_COLUMNS} FROM ({rank_correlation_sql("weekly", PAIR_ID_COLUMNS, "weeks")})
    WHERE weeks >= 13 AND spearman_correlation >= 0.7 AND page_id_a <> page_id_b
), links AS MATERIALIZED (
    SELECT unnest([page_id_a, page_id_b]) AS page_id, unnest([page_id_b, page_id_a]) AS other FROM strong
), reach AS (
    FROM links UNION SELECT reach.page_id, links.other FROM reach JOIN links ON links.page_id = reach.other
)
SELECT page_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""

TOP_CORRELATED_PAGES = f"""
WITH {DAILY_VIEWS_CTE}, members AS (
    SELECT project_id, daily.* FROM daily JOIN dim_page ON id = page_id WHERE project_id IS NOT NULL
), anchors AS (
    SELECT page_id FROM members GROUP BY project_id, page_id
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY sum(views) DESC, page_id) = 1
), anchor_days AS MATERIALIZED (
    FROM members SEMI JOIN anchors USING (page_id)
), days AS (
    SELECT project_id, a.page_id AS anchor_page_id, b.page_id, view_date, a.views AS views_a, b.views AS views_b
    FROM anchor_days a JOIN members b USING (project_id, view_date) WHERE a.page_id <> b.page_id
)
SELECT project_id, period,
       row_number() OVER (PARTITION BY project_id, period ORDER BY spearman_correlation DESC, page_id)::INT AS place,
       anchor_page_id, page_id, spearman_correlation
FROM ({_quarterly_correlation_sql("days", "project_id, anchor_page_id, page_id", "weeks")})
WHERE weeks >= 10 AND spearman_correlation IS NOT NULL QUALIFY place <= 10
"""

CROSS_PROJECT_CORRELATION = f"""
WITH {DAILY_VIEWS_CTE}, {DIRECTORY_CTE}, named AS (FROM daily JOIN directory USING (page_id)), days AS (
    SELECT article AS page_name, a.project AS project_a, b.project AS project_b, view_date, a.views AS views_a,
           b.views AS views_b
    FROM named a JOIN named b USING (article, view_date) WHERE a.project < b.project
)
{_quarterly_correlation_sql("days", "page_name, project_a, project_b", "weeks")}
"""

PROJECT_CORRELATION_MATRIX = f"""
WITH {DAILY_VIEWS_CTE}, {DIRECTORY_CTE}, totals AS (
    SELECT project, view_date, sum(views) AS views FROM daily JOIN directory USING (page_id) GROUP BY ALL
), days AS (
    SELECT a.project AS project_a, b.project AS project_b, view_date, a.views AS views_a, b.views AS views_b
    FROM totals a JOIN totals b USING (view_date) WHERE a.project < b.project
)
{_quarterly_correlation_sql("days", "project_a, project_b", "weeks")}
"""

CHANNEL_CORRELATION = f"""
WITH days AS (
    SELECT page_id, view_date, date_trunc('quarter', view_date)::DATE AS period,
           max(desktop_views) AS views_a, max(mobile_web_views + mobile_app_views) AS views_b
    FROM fact_views
    WHERE page_id IS NOT NULL AND view_date IS NOT NULL
      AND desktop_views + mobile_web_views + mobile_app_views IS NOT NULL
    GROUP BY ALL
)
{rank_correlation_sql("days", "page_id, period", "days")}
"""

VIEWS_EVENT_CORRELATION = f"""
WITH {DAILY_VIEWS_CTE}, {EVENTS_CTE}, days AS (
    SELECT page_id, date_trunc('quarter', view_date)::DATE AS period, views AS views_a, views_b
    FROM daily JOIN (SELECT event_date, count(*) AS views_b FROM events GROUP BY ALL) ON event_date = view_date
)
{rank_correlation_sql("days", "page_id, period", "days")}
"""

# All qualifying pairs from an exhaustive comparison; the approximate search may miss a few.
ALL_CORRELATED_PAIRS = f"""
WITH {DAILY_VIEWS_CTE}, profiles AS (
    SELECT page_id, iso_year, week, rank() OVER (PARTITION BY page_id, iso_year ORDER BY views) AS place
    FROM (SELECT page_id, isoyear(view_date) AS iso_year, week(view_date) AS week, avg(views) AS views
          FROM daily GROUP BY ALL)
    QUALIFY count(*) OVER (PARTITION BY page_id, iso_year) = week(make_date(iso_year, 12, 28))
), compared AS (
    SELECT iso_year::INT AS iso_year, a.page_id AS page_id_a, b.page_id AS page_id_b, a.place AS rank_a,
           b.place AS rank_b
    FROM profiles a JOIN profiles b USING (iso_year, week) WHERE a.page_id < b.page_id
)
SELECT iso_year, {PAIR_ID_COLUMNS}, {RANK_CORRELATION_EXPR} AS spearman_correlation FROM compared
GROUP BY ALL HAVING spearman_correlation >= 0.9
"""
