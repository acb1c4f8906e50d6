"""DuckDB reference SQL for the earthquake queries."""

from pagetide.queries.shared_sql import EVENTS_CTE

TYPED_EVENTS = f"""
WITH {EVENTS_CTE}
SELECT event_id, loaded_at, event_date, magnitude,
       CASE WHEN event_time IS NOT NULL AND event_date IS NULL THEN 'bad_time'
            WHEN mag IS NOT NULL AND magnitude IS NULL THEN 'bad_mag' END AS problem
FROM events
"""


def _refreshed_mart_sql(mart: str, agg_expr: str) -> str:
    return f"""
    WITH {EVENTS_CTE}, fresh AS (SELECT event_date, {agg_expr} FROM events WHERE event_date >= DATE '2025-05-01' GROUP BY ALL)
    SELECT * FROM {mart} ANTI JOIN fresh USING (event_date) UNION ALL FROM fresh
    """


REFRESHED_COUNT_MART = _refreshed_mart_sql("count_mart", "count(*)")
REFRESHED_AVG_MART = _refreshed_mart_sql("avg_mart", "avg(magnitude)")

REBUILT_MARTS = f"""
WITH {EVENTS_CTE}
SELECT event_date, count(*) AS event_count, avg(magnitude) AS avg_mag FROM events
WHERE event_date IS NOT NULL OR event_time IS NULL GROUP BY ALL
"""

BACKFILLED_DAYS = f"""
WITH {EVENTS_CTE}, complete AS (
    SELECT interval_start, interval_end FROM slice_runs WHERE job = 'load' GROUP BY ALL
    HAVING count(DISTINCT (project, article)) = count(DISTINCT (project, article)) FILTER (run_state = 'success')
), ready AS (
    SELECT event_date, count(*) AS event_count, avg(magnitude) AS avg_mag FROM events
    WHERE event_date >= DATE '2025-05-01'
      AND EXISTS (FROM complete WHERE event_date >= interval_start AND event_date < interval_end)
    GROUP BY ALL
)
SELECT 'count_mart' AS mart, event_date, event_count::DOUBLE AS mart_value
FROM ready ANTI JOIN count_mart USING (event_date)
UNION ALL SELECT 'avg_mart', event_date, avg_mag FROM ready ANTI JOIN avg_mart USING (event_date)
"""

DAYS_WITH_LATE_EVENTS = f"""
WITH {EVENTS_CTE}, held AS (SELECT event_date FROM count_mart UNION ALL SELECT event_date FROM avg_mart)
SELECT event_date, count(*) FILTER (loaded_at > TIMESTAMP '2026-01-16 02:00:00') AS new_rows, count(*) AS event_count,
       avg(magnitude) AS avg_mag, (SELECT count(*) FROM held WHERE held.event_date = events.event_date) AS rows_replaced
FROM events WHERE event_date IS NOT NULL GROUP BY event_date HAVING new_rows > 0
"""

MARTS_AFTER_DAILY_RUNS = f"""
WITH {EVENTS_CTE}, fresh AS (
    SELECT event_date, count(*) AS event_count, avg(magnitude) AS avg_mag FROM events
    WHERE event_date = DATE '2026-01-14' AND loaded_at <= TIMESTAMP '2026-01-15 02:00:00'
       OR event_date = DATE '2026-01-15'
    GROUP BY ALL
), marts AS (
    SELECT 'count_mart' AS mart, event_date, event_count::DOUBLE AS mart_value FROM fresh
    UNION ALL SELECT 'avg_mart', event_date, avg_mag FROM fresh
    UNION ALL SELECT 'count_mart', * FROM count_mart ANTI JOIN fresh USING (event_date)
    UNION ALL SELECT 'avg_mart', * FROM avg_mart ANTI JOIN fresh USING (event_date)
)
SELECT *, (SELECT count(*) FROM events WHERE events.event_date = marts.event_date) AS stored_events FROM marts
"""

MART_DRIFT = f"""
WITH {EVENTS_CTE}
SELECT event_date, count(*) FILTER (seen) AS scheduled_count, count(*) AS final_count,
       avg(magnitude) FILTER (seen) AS scheduled_avg, avg(magnitude) AS final_avg, max(loaded_at) AS last_loaded_at
FROM (SELECT *, loaded_at <= event_date + 1 + TIME '02:00:00' AS seen FROM events WHERE event_date IS NOT NULL)
GROUP BY ALL
"""

EVENT_PERIOD_ROLLUP = f"""
WITH {EVENTS_CTE}
SELECT grain, date_trunc(grain, event_date)::DATE AS period, count(*) AS event_count, avg(magnitude) AS avg_mag,
       max(magnitude) AS max_mag, count(DISTINCT event_date) AS active_days,
       first(event_date ORDER BY day_rows DESC, event_date) AS busiest_date
FROM (SELECT *, count(*) OVER (PARTITION BY event_date) AS day_rows FROM events WHERE event_date IS NOT NULL),
     unnest(['week', 'month', 'quarter']) grains(grain)
GROUP BY ALL
"""

# Exact values used to validate the approximate quantiles.
SORTED_MAGNITUDES = f"""
WITH {EVENTS_CTE}
SELECT event_date, list(magnitude ORDER BY magnitude) FROM events
WHERE event_date IS NOT NULL AND magnitude IS NOT NULL GROUP BY ALL
"""
