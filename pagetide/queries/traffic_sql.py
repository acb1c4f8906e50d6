"""DuckDB SQL equivalents of the traffic queries, plus exact reference values for validating estimates and models."""

from pagetide.queries.shared_sql import DAILY_VIEWS_CTE, DIRECTORY_CTE

NAMED_DAYS_CTE = f"""
{DAILY_VIEWS_CTE}, {DIRECTORY_CTE}, named AS (
    SELECT *, date_trunc('month', view_date)::DATE AS view_month FROM daily JOIN directory USING (page_id)
    WHERE project IS NOT NULL
)"""

VIEWS_ROLLUP = f"""
WITH {NAMED_DAYS_CTE}
SELECT grain, CASE WHEN grain <> 'all' THEN project END AS project,
       CASE WHEN grain IN ('month', 'year') THEN year(view_date)::INT END AS view_year,
       CASE WHEN grain = 'month' THEN month(view_date)::INT END AS view_month,
       sum(views)::BIGINT AS total_views, count(*) AS page_days, count(DISTINCT page_id) AS page_count
FROM named, unnest(['month', 'year', 'project', 'all']) grains(grain) GROUP BY ALL
"""

CHANNEL_MIX = f"""
WITH {DIRECTORY_CTE}, days AS (
    SELECT page_id, view_date, coalesce(max(desktop_views), 0) AS desktop, coalesce(max(mobile_web_views), 0) AS web,
           coalesce(max(mobile_app_views), 0) AS app
    FROM fact_views WHERE view_date IS NOT NULL GROUP BY ALL
)
SELECT project, date_trunc('month', view_date)::DATE AS view_month, sum(desktop)::BIGINT AS desktop_views,
       sum(web)::BIGINT AS mobile_web_views, sum(app)::BIGINT AS mobile_app_views,
       sum(web + app) / nullif(sum(desktop + web + app), 0) AS mobile_share
FROM days JOIN directory USING (page_id) WHERE project IS NOT NULL GROUP BY ALL
"""

TOP_PAGES_BY_MONTH = f"""
WITH {NAMED_DAYS_CTE}, places AS (
    SELECT project, view_month,
           row_number() OVER (PARTITION BY project, view_month ORDER BY sum(views) DESC, page_id)::INT AS place,
           page_id, article, sum(views)::BIGINT AS total_views
    FROM named GROUP BY project, view_month, page_id, article
)
SELECT later.*, earlier.place AS previous_place FROM places later
LEFT JOIN places earlier ON earlier.page_id = later.page_id AND earlier.view_month + INTERVAL 1 MONTH = later.view_month
WHERE later.place <= 10
"""

ROLLING_VIEWS = f"""
WITH {DAILY_VIEWS_CTE}
SELECT *, avg(views) OVER one_week AS mean_7, avg(views) OVER four_weeks AS mean_28, count(*) OVER four_weeks AS days_28
FROM daily
WINDOW one_week AS (PARTITION BY page_id ORDER BY view_date RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (PARTITION BY page_id ORDER BY view_date RANGE INTERVAL 27 DAYS PRECEDING)
"""

YEAR_OVER_YEAR = f"""
WITH {DAILY_VIEWS_CTE}, months AS (
    SELECT page_id, date_trunc('month', view_date)::DATE AS view_month, count(*) AS days, avg(views) AS mean_views
    FROM daily GROUP BY ALL
)
SELECT later.*, earlier.mean_views AS previous_mean, later.mean_views / nullif(earlier.mean_views, 0) AS growth_ratio
FROM months later
LEFT JOIN months earlier ON earlier.page_id = later.page_id AND earlier.view_month + INTERVAL 1 YEAR = later.view_month
"""

SEASONAL_PROFILE = f"""
WITH {DAILY_VIEWS_CTE}
SELECT *, mean_views / nullif(avg(mean_views) OVER (PARTITION BY page_id), 0) AS seasonal_index
FROM (SELECT page_id, month(view_date)::INT AS month_of_year, avg(views) AS mean_views FROM daily GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY page_id) = 12
"""

VIEW_SPIKES = f"""
WITH {DAILY_VIEWS_CTE}
SELECT *, median(views::DOUBLE) OVER earlier AS baseline, views / baseline AS spike_ratio FROM daily
WINDOW earlier AS (
    PARTITION BY page_id ORDER BY view_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY count(*) OVER earlier >= 14 AND baseline > 0 AND views > 3 * baseline
"""

LEVEL_SHIFTS = f"""
WITH {DAILY_VIEWS_CTE}, splits AS (
    SELECT page_id, view_date AS shift_date, avg(level) OVER earlier AS level_before,
           avg(level) OVER later AS level_after,
           1 - (regr_sxx(level, level) OVER earlier + regr_sxx(level, level) OVER later)
               / regr_sxx(level, level) OVER page AS explained_share
    FROM (SELECT *, ln(1 + views) AS level FROM daily WHERE views >= 0)
    WINDOW page AS (PARTITION BY page_id),
           earlier AS (PARTITION BY page_id ORDER BY view_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY page_id ORDER BY view_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER earlier >= 28 AND count(*) OVER later >= 28 AND min(views) OVER page < max(views) OVER page
)
SELECT page_id, shift_date, round(level_before, 9) AS level_before, round(level_after, 9) AS level_after,
       round(explained_share, 9) AS explained_share
FROM splits
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY round(splits.explained_share, 12) DESC, shift_date) = 1
"""

SORTED_DAILY_VALUES = f"""
WITH {NAMED_DAYS_CTE} SELECT project, view_month, list(views ORDER BY views) FROM named GROUP BY ALL
"""

EXACT_ACTIVE_PAGES = """
SELECT grain, date_trunc(grain, view_date)::DATE AS period, count(DISTINCT page_id) AS active_pages
FROM fact_views, unnest(['week', 'month', 'quarter', 'year']) grains(grain)
WHERE page_id IS NOT NULL AND view_date IS NOT NULL
  AND (desktop_views > 0 OR mobile_web_views > 0 OR mobile_app_views > 0)
GROUP BY ALL
"""

FORECAST_BASELINE = f"""
WITH {DAILY_VIEWS_CTE}, usable AS (FROM daily WHERE views >= 0), wanted AS (
    SELECT page_id, avg(views) FILTER (view_date >= DATE '2026-01-01') AS baseline FROM usable
    WHERE view_date < DATE '2026-02-01' GROUP BY ALL HAVING count(*) >= 56 AND baseline IS NOT NULL
)
SELECT page_id, view_date, baseline, views AS actual
FROM (SELECT *, DATE '2026-02-01' + ahead::INT AS view_date FROM wanted, range(28) days(ahead))
LEFT JOIN usable USING (page_id, view_date)
"""

IMPUTATION_BASELINE = """
WITH days AS (
    SELECT page_id, view_date, max(mobile_app_views) FILTER (mobile_app_views >= 0) AS app,
           max(desktop_views) FILTER (desktop_views >= 0)
               + max(mobile_web_views) FILTER (mobile_web_views >= 0) AS known,
           app IS NOT NULL AND day(view_date) NOT IN (10, 20) AS teaches
    FROM fact_views WHERE page_id IS NOT NULL AND view_date IS NOT NULL
    GROUP BY page_id, view_date HAVING known IS NOT NULL
)
SELECT page_id, view_date, known * (SELECT sum(app) / sum(known) FROM days WHERE teaches) AS baseline, app AS actual
FROM days WHERE NOT teaches
"""

WEEKDAY_MEANS = f"""
WITH {DAILY_VIEWS_CTE}
SELECT page_id, list(views ORDER BY weekday) AS means FROM (
    SELECT page_id, isodow(view_date) AS weekday, avg(views) AS views FROM daily WHERE views >= 0
    GROUP BY ALL HAVING count(*) >= 8
) GROUP BY ALL HAVING count(*) = 7 AND avg(views) > 0 ORDER BY page_id
"""

MONTHLY_LOG_MEANS = f"""
WITH {DAILY_VIEWS_CTE}
SELECT list(ln(1 + views) ORDER BY month) AS levels FROM (
    SELECT page_id, year(view_date) AS year, month(view_date) AS month, avg(views) AS views FROM daily WHERE views >= 0
    GROUP BY ALL
) GROUP BY page_id, year HAVING count(*) = 12
"""
