"""Report serving: batch requests, the SQL table function and the dashboard mart."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.analytics.correlation_report import (
    ERROR_VERDICTS,
    answer_requests,
    validate_requests,
)
from pagetide.analytics.estimates import mean_absolute_log_errors
from pagetide.analytics.traffic import views_rollup
from pagetide.functions.dates import (
    DAY_UNITS,
    DOTTED_DATE,
    ISO_DATE,
    LONG_UNITS,
    SHORT_UNITS,
)
from pagetide.functions.statistics import DECIMALS
from pagetide.operators.dimensions import StarSchema
from pagetide.sources.scratch import materialize
from pagetide.sources.table import MONTH, TableSpec, require_no_partial_overwrite
from pagetide.sources.warehouse import Warehouse

VIEWS_ROLLUP = TableSpec(
    "dm",
    "views_rollup",
    "grain string, project string, view_year int, view_month int, "
    "total_views bigint, page_days bigint, page_count bigint",
    sorted_by=("grain", "project", "view_year", "view_month"),
)

REPORT_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(
    subperiod_unit STRING, period_unit STRING, project_a STRING, page_a STRING,
    project_b STRING, page_b STRING, start_text STRING, end_text STRING)
RETURNS TABLE (period DATE, spearman_correlation DOUBLE)
RETURN
WITH named AS (
    SELECT page.id, project_name = project_a AND page_name = page_a AS is_a,
           project_name = project_b AND page_name = page_b AS is_b
    FROM {pages} AS page JOIN {projects} AS project ON project.id = page.project_id
), sides AS (
    -- Two rows at most, since names are unique keys.
    SELECT * FROM named WHERE is_a OR is_b
), facts AS (
    SELECT /*+ BROADCAST(sides) */ {period} AS period, {subperiod} AS subperiod, view_date, is_a, is_b,
           all_access_views AS views
    FROM {fact} JOIN sides ON id = page_id
    WHERE view_date BETWEEN {first} AND {last} AND {month} BETWEEN trunc({first}, 'month') AND {last}
), days AS (
    SELECT period, subperiod,
           CAST(sum(views) FILTER (WHERE is_a) AS DECIMAL(19, 0)) * count_if(is_b) AS views_a,
           CAST(sum(views) FILTER (WHERE is_b) AS DECIMAL(19, 0)) * count_if(is_a) AS views_b
    FROM facts GROUP BY period, subperiod, view_date HAVING bool_or(is_a) AND bool_or(is_b)
), ranks AS (
    SELECT period, rank() OVER (PARTITION BY period ORDER BY sum(views_a) NULLS LAST) AS a,
           rank() OVER (PARTITION BY period ORDER BY sum(views_b) NULLS LAST) AS b
    FROM days GROUP BY period, subperiod
)
SELECT period, round(try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b))), {decimals})
FROM ranks GROUP BY period ORDER BY period
"""


class ReportRequest(NamedTuple):
    """The eight unparsed report arguments. Date bounds are ``yyyy-MM-dd`` or ``MM.dd.yyyy``, both inclusive."""

    subperiod_unit: str
    period_unit: str
    project_a: str
    page_a: str
    project_b: str
    page_b: str
    start_text: str
    end_text: str


def _truncation_sql(unit: str) -> str:
    exprs = {name: "view_date" for name in DAY_UNITS} | {
        name: f"trunc(view_date, '{name}')" for name in SHORT_UNITS
    }
    for name, (years, first_year) in LONG_UNITS.items():
        exprs[name] = (
            f"make_date(year(view_date) - pmod(year(view_date) - {first_year}, {years}), 1, 1)"
        )
    cases = " ".join(f"WHEN '{name}' THEN {expr}" for name, expr in exprs.items())
    return f"CASE lower({unit}) {cases} ELSE raise_error(concat_ws(' ', 'Unknown calendar unit', {unit})) END"


def _date_bound_sql(text: str) -> str:
    iso = f"regexp_replace({text}, r'{DOTTED_DATE}', '$3-$1-$2')"
    parsed = f"try_cast(regexp_extract({iso}, r'{ISO_DATE}', 0) AS DATE)"
    return f"coalesce({parsed}, raise_error(concat_ws(' ', 'Unreadable date', {text})))"


def register_report_function(
    spark: SparkSession,
    fact: str,
    pages: str,
    projects: str,
    name: str = "page_correlation",
) -> None:
    """Register the correlation report as a session-scoped SQL table function over the given tables or views.

    Usage: ``SELECT * FROM page_correlation('week', 'quarter', project, page, project, page, start, end)``.
    An unknown unit or an unparseable date raises an error; an unknown project or page returns no rows.

    Partially overwritten tables are rejected. After another process has written to a table, call its ``refresh``.
    """
    for table in (fact, pages, projects):
        require_no_partial_overwrite(spark, table)
    spark.sql(
        REPORT_FUNCTION_SQL.format(
            name=name,
            fact=fact,
            pages=pages,
            projects=projects,
            period=_truncation_sql("period_unit"),
            subperiod=_truncation_sql("subperiod_unit"),
            first=_date_bound_sql("start_text"),
            last=_date_bound_sql("end_text"),
            month=MONTH if MONTH in spark.table(fact).columns else "view_date",
            decimals=DECIMALS,
        )
    )


def correlate_pages(warehouse: Warehouse, call: ReportRequest) -> DataFrame:
    """Run one report request on the warehouse, reading only its months and pages. Periods are in ascending order."""
    arguments = {name: F.lit(text) for name, text in call._asdict().items()}
    request = warehouse.spark.range(1).toDF("request_id").withColumns(arguments)
    validated = materialize(validate_requests(request, warehouse.directory()))
    parsed = validated.first()
    if parsed.verdict in ERROR_VERDICTS:
        raise ValueError(f"{parsed.verdict}: {call}")
    fact = warehouse.star(parsed.start_date, parsed.end_date).fact
    return answer_requests(fact, validated).drop("request_id")


def run_report_requests(
    warehouse: Warehouse, star: StarSchema, requests: DataFrame, run_key: str = "latest"
) -> DataFrame:
    """Run a batch of requests. Those with an unknown unit or an unparseable date are reported as ``request_errors``."""
    validated = materialize(validate_requests(requests, star.directory))
    errors = validated.filter(F.col("verdict").isin(*ERROR_VERDICTS)).select(
        *requests.columns, "verdict"
    )
    warehouse.reports.write("request_errors", run_key, errors)
    return answer_requests(star.fact, validated)


def publish_views_rollup(warehouse: Warehouse, star: StarSchema) -> DataFrame:
    """Overwrite the dashboard mart ``dm.views_rollup`` and return it."""
    warehouse.table(VIEWS_ROLLUP).overwrite(views_rollup(star))
    return warehouse.table(VIEWS_ROLLUP).read()


def report_accuracy(
    warehouse: Warehouse,
    model: str,
    estimates: DataFrame,
    estimate_col: str,
    actual_col: str,
) -> DataFrame:
    """Log the model and baseline errors, write them to the ``model_errors`` report, and return the estimates."""
    estimates = materialize(estimates)
    warehouse.reports.write(
        "model_errors",
        model,
        mean_absolute_log_errors(estimates, estimate_col, actual_col),
    )
    logging.getLogger(__name__).info(
        "%s: %s", model, warehouse.reports.read("model_errors", model).first().asDict()
    )
    return estimates.drop("baseline")
