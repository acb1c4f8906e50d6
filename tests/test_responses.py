"""Tests for API response parsing and channel alignment. All response bodies, including malformed ones, are synthetic."""

from datetime import datetime, timedelta

from pagetide.analytics.quality import channel_alignment_loss
from pagetide.operators.responses import (
    align_channels,
    explode_channel_items,
    get_latest_responses,
    parse_responses,
    filter_valid_responses,
)
from pagetide.operators.worklists import get_requests_to_retry
from pagetide.schemas import VIEW_COUNTS
from tests.support import NOON, answers, bag, body, make_df, make_response

DAY = "2024010100"
EXPECTED_PROBLEM_BY_BODY = {
    '{"items": []}': None,
    '\n{"cache": {"items": 1},\n "items": [{"views": "7", "more": [1], "timestamp": "2024010100"}]}\n': None,
    '{"items": [{"timestamp": "2024010100"}]}': None,
    body((DAY, None)): None,
    None: "bad_json",
    "": "bad_json",
    "null": "bad_json",
    "<html></html>": "bad_json",
    '[{"items": []}]': "bad_json",
    "{'items': []}": "bad_json",
    '{"items": []} trailing': "bad_json",
    '{"items": []}{"items": []}': "bad_json",
    '{"items": []},{"items": []}': "bad_json",
    '{"items": []}]}': "bad_json",
    '{"items": []}],"x":[1': "bad_json",
    '{"items": []}],"closed":true} <html>': "bad_json",
    '{"items": []},{"seal":"0"}]} <html>': "bad_json",
    '{"items": [], "more": [1': "bad_json",
    '{"items": [], "seal": {"of": "its own"}}': None,
    body((DAY, 1))[:-1]: "bad_json",
    body((DAY, float("nan"))): "bad_json",
    "{}": "no_items",
    '{"items": null}': "no_items",
    '{"items": "[]"}': "no_items",
    '{"Items": []}': "no_items",
    '{"items": {"timestamp": "2024010100"}}': "no_items",
    '{"items": [1]}': "bad_item",
    '{"items": [null]}': "bad_item",
    '{"items": [{"views": 1}]}': "bad_item",
    body((DAY, 1), ("2024023000", 1)): "bad_item",
    body((DAY, 1.5)): "bad_item",
    body((DAY, "")): "bad_item",
    body((DAY, [1])): "bad_item",
    body((DAY, 2**63)): "bad_item",
}


def parse_response_rows(spark, responses):
    return parse_responses(make_df(spark, "api_responses", responses))


def collect_aligned_views(spark, responses):
    aligned_df = align_channels(
        explode_channel_items(
            get_latest_responses(
                filter_valid_responses(parse_response_rows(spark, responses))
            )
        )
    )
    return bag(aligned_df.selectExpr("day(ts)", *VIEW_COUNTS))


def make_daily_views_body(*daily_views: tuple[int, int | None]) -> str:
    return body(*[(f"202401{day:02}00", count) for day, count in daily_views])


def make_channel_responses(
    desktop_body: str, web_body: str, app_body: str
) -> list[tuple]:
    bodies = {"desktop": desktop_body, "mobile-web": web_body, "mobile-app": app_body}
    return [
        make_response(index, "A", channel, bodies[channel])
        for index, channel in enumerate(bodies)
    ]


def test_classifies_malformed_response_bodies(spark):
    rows = parse_response_rows(
        spark,
        [
            make_response(index, "A", "desktop", text)
            for index, text in enumerate(EXPECTED_PROBLEM_BY_BODY)
        ],
    ).collect()
    assert {row.body: row.problem for row in rows} == EXPECTED_PROBLEM_BY_BODY
    assert all((row.problem is None) == (row["items"] is not None) for row in rows)


def test_validates_http_status_before_body(spark):
    parsed_df = parse_response_rows(
        spark,
        [
            make_response(1, "A", "desktop", body(), status=status)
            for status in (None, 503)
        ],
    )
    assert dict(parsed_df.select("http_status", "problem").collect()) == {
        None: "no_answer",
        503: "http_error",
    }


def test_alignment_keeps_desktop_days_and_nulls_total_when_channel_is_missing(spark):
    responses = make_channel_responses(
        make_daily_views_body((1, 10), (2, 20), (3, 30), (5, 2**31 - 1), (6, None)),
        make_daily_views_body((1, 1), (2, 2), (4, 4), (5, 1), (6, 6)),
        make_daily_views_body((1, 100), (3, 300), (4, 400), (5, 0)),
    )
    assert collect_aligned_views(spark, responses) == bag(
        [
            (1, 10, 1, 100, 111),
            (2, 20, 2, None, None),
            (3, 30, None, 300, None),
            (5, 2**31 - 1, 1, 0, 2**31),
            (6, None, 6, None, None),
        ]
    )
    assert channel_alignment_loss(parse_response_rows(spark, responses)).first()[
        3:
    ] == (111 + 2**31, 404, 22 + 330 + 6)


def test_alignment_loss_is_zero_for_empty_responses(spark):
    assert channel_alignment_loss(
        parse_response_rows(spark, answers(1, "A", body()))
    ).first()[3:] == (0, 0, 0)


def test_duplicate_timestamps_fan_out_across_channels(spark):
    responses = make_channel_responses(
        make_daily_views_body((1, 10), (1, 20)),
        make_daily_views_body((1, 1), (1, None)),
        make_daily_views_body((1, 0)),
    )
    expected = [
        (1, 10, 1, 0, 11),
        (1, 10, None, 0, None),
        (1, 20, 1, 0, 21),
        (1, 20, None, 0, None),
    ]
    assert collect_aligned_views(spark, responses) == bag(expected)


def test_keeps_latest_valid_response_with_id_as_tiebreaker(spark):
    later = NOON + timedelta(hours=1)
    responses = answers(10, "A", make_daily_views_body((1, 1))) * 2 + [
        make_response(
            1, "A", "desktop", make_daily_views_body((1, 9)), fetched_at=later
        ),
        make_response(
            2, "A", "desktop", make_daily_views_body((1, 5)), fetched_at=later
        ),
        make_response(3, "A", "desktop", "cut off", fetched_at=later),
        make_response(
            4, "A", "television", make_daily_views_body((1, 7)), fetched_at=later
        ),
    ]
    assert collect_aligned_views(spark, responses) == bag([(1, 5, 1, 1, 7)])


def test_retries_requests_three_times_with_one_hour_delay(spark):
    last_attempt_at = datetime(2024, 3, 10, 1, 30)
    responses = [
        make_response(index, "A", "desktop", None, status=503) for index in range(4)
    ]
    responses += [make_response(4, "A", "mobile-web", None, status=429)]
    responses += [
        make_response(
            5, "A", "mobile-web", None, status=None, fetched_at=last_attempt_at
        )
    ] * 2
    assert bag(
        row[3:]
        for row in get_requests_to_retry(
            parse_response_rows(spark, responses)
        ).collect()
    ) == bag(
        [
            ("desktop", 4, 503, None, True),
            ("mobile-web", 2, None, datetime(2024, 3, 10, 2, 30), False),
            ("mobile-app", 0, None, None, False),
        ]
    )
