import inspect
from datetime import date

import pytest

from pagetide import cli
from pagetide.queries import catalog, quality_sql, steps_sql
from pagetide.sources.warehouse import COUNT_MART
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_daily_facts,
    make_star,
    store,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def job(warehouse):
    def run(command: str, *options: str):
        cli.main(
            [
                command,
                "--warehouse",
                warehouse.root,
                "--namespace",
                warehouse.namespace,
                *options,
            ]
        )

    return run


def test_every_query_is_listed_and_accepts_spark_and_data_dir(capsys):
    cli.main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.QUERIES)
    for query in catalog.QUERIES.values():
        assert query.__doc__ and list(inspect.signature(query).parameters)[:2] == [
            "spark",
            "data_dir",
        ]


def test_query_writes_result_to_parquet(spark, small, tmp_path):
    cli.main(
        ["query", "series_gaps", "--input", small, "--output", str(tmp_path / "gaps")]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "gaps")),
        connect_duckdb(small).sql(quality_sql.SERIES_GAPS),
    )


def test_ingest_to_report_end_to_end(warehouse, job, small, capsys):
    job("ingest", "--source", small, "--interval", "2026-05-01")
    job("resume-load")
    job("resume-load")
    assert warehouse.reports.read("resume_load").count() > 0
    page = warehouse.directory().first()[:2]
    capsys.readouterr()
    job("correlate", "day", "month", *page, *page, "01.01.2026", "2026-12-31")
    output = capsys.readouterr().out
    assert "2026-05-01" in output and "2026-06-01" not in output


@pytest.mark.parametrize("from_feed", [True, False])
def test_refresh_marts_defaults_to_one_day(warehouse, job, small, from_feed):
    expected = (
        connect_duckdb(small)
        .sql(f"{steps_sql.DAILY_COUNTS} ORDER BY event_date LIMIT 1")
        .fetchall()
    )
    if not from_feed:
        job("load-events", "--input", small)
    job(
        "refresh-marts",
        "--first",
        str(expected[0][0]),
        *(["--source", small] if from_feed else []),
    )
    assert warehouse.table(COUNT_MART).read().collect() == expected


def test_long_report_is_not_truncated(spark, warehouse, job, capsys):
    store(
        warehouse, make_star(spark, make_daily_facts(1, range(2200), date(2020, 1, 1)))
    )
    job("correlate", "day", "month", "en", "A", "en", "A", "2020-01-01", "2026-01-01")
    lines = capsys.readouterr().out.splitlines()
    assert (len(lines), lines[1], lines[-1]) == (
        1 + 73,
        "2020-01-01\t1.0",
        "2026-01-01\t",
    )


def test_register_page_is_idempotent(job, capsys):
    for page in ("Tea", "Coffee", "Tea"):
        job("register-page", "en", page)
    assert capsys.readouterr().out.split() == ["1", "2", "1"]


def test_export_filters_by_month(spark, warehouse, job, monkeypatch, capsys):
    store(warehouse, make_star(spark, make_daily_facts(1, [1, 2], date(2024, 1, 31))))
    monkeypatch.setattr(
        cli.export, "export_fact", lambda fact_df, *_: fact_df.select("view_date")
    )
    job("export", "--url", "jdbc:none", "--table", "views", "--interval", "2024-02-01")
    assert capsys.readouterr().out.split() == ["view_date", "2024-02-01"]
