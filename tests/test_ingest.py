"""Tests for fetching and raw-layer ingestion. The service, response bodies and failures are all synthetic."""

import io
import urllib.error
from datetime import UTC, date, datetime, timedelta
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet
import pytest

from pagetide.operators.worklists import build_backfill_slices
from pagetide.plans import ingest
from pagetide.schemas import VIEW_COUNTS
from pagetide.sources import view_service
from pagetide.sources.archives import Archive
from pagetide.sources.view_service import RecordedService, ViewService
from tests.support import (
    FEB,
    JAN,
    MAR,
    NOON,
    SimulatedCrash,
    answers,
    bag,
    body,
    make_df,
    make_raw_rows,
    make_response,
)

LATER = NOON + timedelta(days=1)
EDGE_CASE_NAMES = [
    "O'Brien",
    "AC/DC",
    "007",
    "Дед_Мороз",
    "100% + more?",
    "Talk:x=y",
    "case",
    "Case",
    "space ",
    ".NET",
    "_x",
]


def test_backfill_lists_complete_intervals_from_earliest_start(spark):
    starts = [
        ("A", MAR),
        ("A", date(2023, 12, 31)),
        ("B", date(2024, 2, 28)),
        ("C", date(2030, 1, 1)),
        (None, JAN),
    ]
    tracked_pages = make_df(spark, "tracked_pages", [("en", *row) for row in starts])
    assert bag(build_backfill_slices(tracked_pages, MAR).drop("project")) == bag(
        [("A", JAN, FEB), ("A", FEB, MAR)]
    )
    daily_slices = (
        build_backfill_slices(tracked_pages, MAR, "day")
        .filter("article = 'B'")
        .drop("project", "article")
    )
    assert bag(daily_slices) == bag(
        [(date(2024, 2, 28), date(2024, 2, 29)), (date(2024, 2, 29), MAR)]
    )
    with pytest.raises(ValueError, match="grain"):
        build_backfill_slices(tracked_pages, MAR, "week")


def test_fetch_stores_every_attempt_and_rerun_requests_only_missing_responses(
    spark, warehouse
):
    requested_urls = set()

    def flaky_get(url):
        if "/Down/" in url:
            raise TimeoutError(url)
        if "/Gone/" in url:
            return 404, "{}"
        if url not in requested_urls:
            requested_urls.add(url)
            return 429, "{}"
        return 200, '{"items": []}'

    def read_status_counts():
        responses = warehouse.table(ingest.RESPONSES).read()
        assert responses.select("response_id").distinct().count() == responses.count()
        return bag(responses.select("article", "http_status"))

    tracked_pages = make_df(
        spark,
        "tracked_pages",
        [("en", article, JAN) for article in ("Busy", "Down", "Gone")],
    )
    ingest.fetch_missing_responses(
        warehouse,
        tracked_pages,
        FEB,
        ViewService(flaky_get, connections=2, first_pause_seconds=0),
    )
    initial_counts = {
        ("Busy", 429): 3,
        ("Busy", 200): 3,
        ("Down", None): 12,
        ("Gone", 404): 3,
    }
    assert read_status_counts() == initial_counts
    healthy_service = ViewService(lambda url: (200, '{"items": []}'))
    ingest.fetch_missing_responses(warehouse, tracked_pages, FEB, healthy_service)
    assert read_status_counts() == initial_counts | {("Gone", 200): 3}
    stale_cutoff = datetime.now(UTC)
    for _ in range(2):
        ingest.fetch_missing_responses(
            warehouse,
            tracked_pages,
            FEB,
            healthy_service,
            refetch=[JAN],
            stale_before=stale_cutoff,
        )
        assert read_status_counts() == initial_counts | {
            ("Busy", 200): 6,
            ("Down", 200): 3,
            ("Gone", 200): 6,
        }


def test_interrupted_fetch_preserves_completed_batches(spark, warehouse):
    tracked_pages = make_df(
        spark, "tracked_pages", [("en", f"Page {number}", JAN) for number in range(20)]
    )
    service = ViewService(lambda url: (200, '{"items": []}'), connections=2)
    batch_sizes = []

    def crash_on_third_batch(requests):
        if len(batch_sizes) == 2:
            raise SimulatedCrash
        batch_sizes.append(requests.count())
        return service.fetch(requests)

    with pytest.raises(SimulatedCrash):
        ingest.fetch_missing_responses(
            warehouse,
            tracked_pages,
            FEB,
            SimpleNamespace(fetch=crash_on_third_batch),
            wave_size=20,
        )
    assert 0 < warehouse.table(ingest.RESPONSES).read().count() == sum(batch_sizes) < 60
    ingest.fetch_missing_responses(warehouse, tracked_pages, FEB, service)
    assert (
        sorted(
            bag(
                warehouse.table(ingest.RESPONSES).read().select("article", "channel")
            ).values()
        )
        == [1] * 60
    )


def test_recorded_service_replays_attempts_in_order_across_runs(spark, warehouse):
    statuses = {"desktop": [429, 404, None, 200, 200], "mobile-web": [503] * 4 + [200]}
    paths = {
        channel: f"en/{channel}/all-agents/A_B/daily/20240101/20240201"
        for channel in statuses
    }
    rows = [
        (n, paths[channel], status, body())
        for channel in paths
        for n, status in enumerate(statuses[channel])
    ]
    tracked_pages = make_df(spark, "tracked_pages", [("en", "A B", JAN)])
    for desktop_statuses in ([429, 404], [429, 404, None, 200]):
        ingest.fetch_missing_responses(
            warehouse,
            tracked_pages,
            FEB,
            RecordedService(make_df(spark, "service_answers", rows)),
        )
        stored_df = (
            warehouse.table(ingest.RESPONSES).read().orderBy("channel", "fetched_at")
        )
        assert [row.http_status for row in stored_df.collect()] == desktop_statuses + [
            503
        ] * 4


def test_connections_limit_fetch_task_count(spark):
    requests = (
        make_df(spark, "api_responses", answers(1, "A", ""))
        .withColumnRenamed("body", "url")
        .repartition(8)
    )
    assert (
        ViewService(connections=3)
        .fetch(requests.selectExpr("*", "0 AS attempts"))
        .rdd.getNumPartitions()
        == 3
    )


def test_retries_use_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(view_service.time, "sleep", delays.append)
    assert len(list(ViewService(lambda url: (503, "")).ask("anything"))) == 4
    assert delays == [1, 2, 4]


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_not_found(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 404, "Not Found", None, io.BytesIO("нет".encode())
        )

    monkeypatch.setattr(view_service.urllib.request, "urlopen", raise_not_found)
    assert view_service.http_get("https://metrics.example.org/") == (404, "нет")


def test_rerun_overwrites_only_selected_slices_even_with_empty_responses(
    spark, warehouse
):
    def read_raw_views():
        return bag(
            warehouse.raw.read().select("article", "interval_start", "all_access_views")
        )

    initial_rows = [
        row
        for index, name in enumerate("ABC")
        for row in answers(10 * index, name, body(("2024010100", 1)))
    ]
    initial_rows += answers(30, "A", body(("2024020100", 1)), start=FEB)
    ingest.ingest_responses(warehouse, make_df(spark, "api_responses", initial_rows))
    rerun_rows = answers(40, "A", body(("2024010200", 2)), fetched_at=LATER) + answers(
        50, "B", body(), fetched_at=LATER
    )
    rerun_rows += answers(60, "A", body(("2024020100", 9)), start=FEB, fetched_at=LATER)
    ingest.ingest_responses(
        warehouse, make_df(spark, "api_responses", rerun_rows), [JAN]
    )
    assert read_raw_views() == bag([("A", JAN, 6), ("C", JAN, 3), ("A", FEB, 3)])


def test_invalid_responses_and_unlanded_slices_are_recorded_once(spark, warehouse):
    responses = [make_response(1, "A", "desktop", body(("2024010100", 1)))] + [
        make_response(2, "A", "mobile-web", "<html>")
    ] * 2
    for _ in range(2):
        assert ingest.ingest_responses(
            warehouse, make_df(spark, "api_responses", responses)
        ).isEmpty()
    rejected_df = warehouse.table(ingest.REJECTED_RESPONSES).read()
    assert bag(rejected_df.select("response_id", "body", "problem")) == bag(
        [(2, "<html>", "bad_json")]
    )
    [unlanded_slice] = warehouse.reports.read("unlanded_slices").collect()
    assert unlanded_slice.missing_channels == ["mobile-web", "mobile-app"]


def test_publish_preserves_article_names_and_overwrites_entire_slice(spark, warehouse):
    rows = [row for name in EDGE_CASE_NAMES for row in make_raw_rows(name, JAN, days=2)]
    ingest.publish_landings(warehouse, make_df(spark, "raw_views", rows))
    updated_rows = make_raw_rows("case", JAN, 5, LATER, days=1)
    ingest.publish_landings(warehouse, make_df(spark, "raw_views", updated_rows))
    assert bag(warehouse.raw.read()) == bag(
        [row for row in rows if row[1] != "case"] + updated_rows
    )
    slice_keys = make_df(
        spark,
        "project string, article string, interval_start date",
        [("en", "case", JAN)],
    )
    assert bag(ingest.read_slices(warehouse, slice_keys)) == bag(updated_rows)


def test_stale_landing_does_not_overwrite_newer_landing(spark, warehouse):
    newer_rows = make_raw_rows("A", JAN, 5, LATER, days=1)
    other_rows = make_raw_rows("B", JAN, days=1)
    for rows in (newer_rows, make_raw_rows("A", JAN) + other_rows):
        ingest.publish_landings(warehouse, make_df(spark, "raw_views", rows))
    assert bag(warehouse.raw.read()) == bag(newer_rows + other_rows)


def test_manifest_replaces_directory_listing(spark, tmp_path):
    (tmp_path / "more").mkdir()
    for name in ("1.json", "2.json", "more/3.json"):
        (tmp_path / name).write_text("{}")
    manifest = make_df(spark, "path string", [("1.json",), ("more/",)])
    assert bag(
        Archive.at(tmp_path.as_uri()).documents(spark, manifest).select("response_id")
    ) == bag([(1,), (3,)])


def test_every_document_is_parsed_or_quarantined(spark, warehouse, tmp_path):
    documents = {
        "7.json": body(("2024010100", 3)).replace(", ", ",\n"),
        "8.json": '{"items": [',
        "9.json": "",
        "x": "{}",
    }
    for name, text in documents.items():
        (tmp_path / name).write_text(text)
    items = ingest.parse_documents(
        warehouse, Archive.at(str(tmp_path)).documents(spark)
    )
    assert bag(items) == bag([(7, 0, datetime(2024, 1, 1), 3)])
    rejection_reasons = {
        row.path.split("/")[-1]: row.problem
        for row in warehouse.quarantine.read("documents").collect()
    }
    assert rejection_reasons == {
        "8.json": "bad_json",
        "9.json": "bad_json",
        "x": "no_items",
    }


def write_object(directory, filename="20240101_00-00-00.gz.parquet"):
    directory.mkdir(parents=True, exist_ok=True)
    counts = {column: pa.array([2], pa.int32()) for column in VIEW_COUNTS}
    with open(directory / filename, "wb") as output_file:
        pa.parquet.write_table(
            pa.table({"timestamp": [datetime(2024, 1, 5)], **counts}), output_file
        )


def test_archive_import_derives_names_from_paths(spark, warehouse, tmp_path):
    for name in EDGE_CASE_NAMES:
        write_object(tmp_path / "en" / name / "20240101")
    for _ in range(2):
        ingest.import_raw_objects(
            warehouse, Archive.at(tmp_path.as_uri()).objects(spark)
        )
    expected = [
        ("en", name, JAN, FEB, datetime(2024, 1, 5), 2, 2, 2, 2)
        for name in EDGE_CASE_NAMES
    ]
    stored_df = warehouse.raw.read()
    assert bag(stored_df.drop("landed_at")) == bag(expected)
    assert len(stored_df.inputFiles()) == len(warehouse.raw.parts_of(stored_df))


def test_archive_import_decodes_escaped_names_and_quarantines_invalid_files(
    spark, warehouse, tmp_path
):
    write_object(tmp_path / "en" / "AC%2FDC+100%25" / "20240101")
    write_object(tmp_path / "en" / "stray")
    (tmp_path / "en" / "AC%2FDC+100%25" / "20240101" / "20240101.parquet").write_text(
        "cut off"
    )
    ingest.import_raw_objects(
        warehouse, Archive.at(str(tmp_path)).objects(spark), escaped=True
    )
    assert bag(warehouse.raw.read().select("article")) == bag([("AC/DC+100%",)])
    assert bag(warehouse.quarantine.read("objects").select("problem")) == bag(
        [("bad_key",), ("unreadable",)]
    )


def test_imports_latest_readable_object_per_slice_unless_stored_landing_is_newer(
    spark, warehouse
):
    def make_key(article, start="20240101", filename="20240101_00-00-00.gz.parquet"):
        return f"raw/main/en/{article}/{start}/{filename}"

    def make_daily_rows(views):
        return [(datetime(2024, 1, 1), views, 0, 0, views)]

    newer_rows = make_raw_rows("Fresh", JAN, 9, LATER, days=1)
    warehouse.raw.append(
        make_df(spark, "raw_views", newer_rows + make_raw_rows("Emptied", JAN))
    )
    versions = [
        (make_key("A"), NOON, make_daily_rows(1), None),
        (make_key("A"), NOON, make_daily_rows(2), None),
        (make_key("A"), LATER, None, "unreadable"),
        (make_key("Fresh"), NOON, make_daily_rows(3), None),
        (make_key("Emptied"), LATER, [], None),
        (
            make_key("A").replace("main", "mirror"),
            LATER,
            make_daily_rows(4),
            "outside_prefix",
        ),
        (make_key("A", filename="_SUCCESS"), LATER, [], "bad_key"),
        (make_key("A", "20240201"), LATER, make_daily_rows(5), "bad_key"),
        (None, LATER, make_daily_rows(6), "bad_key"),
        (
            make_key("A", "20240115", "20240115.parquet"),
            LATER,
            make_daily_rows(7),
            "bad_start",
        ),
        (
            make_key("A", "20241301", "20241301.parquet"),
            LATER,
            make_daily_rows(8),
            "bad_start",
        ),
    ]
    objects = make_df(
        spark,
        "raw_objects",
        [(object_id, *version[:3]) for object_id, version in enumerate(versions)],
    )
    ingest.import_raw_objects(warehouse, objects, "raw/main/")
    assert bag(warehouse.raw.read()) == bag(
        newer_rows + make_raw_rows("A", JAN, 2, days=1)
    )
    rejection_reasons = dict(
        warehouse.quarantine.read("objects").select("object_id", "problem").collect()
    )
    assert rejection_reasons == {
        object_id: version[3]
        for object_id, version in enumerate(versions)
        if version[3]
    }
