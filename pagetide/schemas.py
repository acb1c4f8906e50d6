"""Column groups and input table schemas.

A *page* is a (project, article) pair. A *slice* is one page over one interval, usually a month. A *landing* is one
write of a slice to the raw layer. Names are always matched exactly, and timestamps are timezone-naive UTC.
"""

PAGE_KEYS = ["project", "article"]
SLICE_KEYS = [*PAGE_KEYS, "interval_start"]
PAGE_DAY_KEYS = ["page_id", "view_date"]
PAIR_ID_KEYS = ["page_id_a", "page_id_b"]
PAIR_NAME_KEYS = ["project_a", "page_a", "project_b", "page_b"]

# Maps each pageviews API access channel to its view count column.
CHANNELS = {
    "desktop": "desktop_views",
    "mobile-web": "mobile_web_views",
    "mobile-app": "mobile_app_views",
}
CHANNEL_COUNTS = list(CHANNELS.values())
VIEW_COUNTS = [*CHANNEL_COUNTS, "all_access_views"]

VIEW_COUNTS_DDL = ", ".join(f"{name} bigint" for name in VIEW_COUNTS)
SLICE_DDL = "project string, article string, interval_start date, interval_end date"
OBJECT_RECORDS_DDL = f"array<struct<ts timestamp_ntz, {VIEW_COUNTS_DDL}>>"

INPUT_SCHEMAS = {
    "tracked_pages": "project string, article string, start_date date",
    "api_responses": (
        f"response_id bigint, {SLICE_DDL}, channel string, fetched_at timestamp_ntz, "
        "http_status int, body string"
    ),
    "raw_views": f"{SLICE_DDL}, ts timestamp_ntz, {VIEW_COUNTS_DDL}, landed_at timestamp_ntz",
    "dim_project": "id bigint, project_name string",
    "dim_page": "id bigint, project_id bigint, page_name string",
    "fact_views": f"view_date date, page_id bigint, {VIEW_COUNTS_DDL}",
    "report_requests": (
        "request_id bigint, subperiod_unit string, period_unit string, project_a string, page_a string, "
        "project_b string, page_b string, start_text string, end_text string"
    ),
    "slice_runs": f"run_id bigint, job string, {SLICE_DDL}, run_state string, logged_at timestamp_ntz",
    "key_changes": (
        "change_id bigint, change_kind string, project_id bigint, page_id bigint, "
        "new_project_id bigint, new_page_id bigint"
    ),
    "quake_events": "event_id bigint, event_time string, mag string, loaded_at timestamp_ntz",
    "count_mart": "event_date date, event_count bigint",
    "avg_mart": "event_date date, avg_mag double",
    "service_answers": "answer_id bigint, url_path string, http_status int, body string",
    "raw_objects": f"object_id bigint, object_key string, modified_at timestamp_ntz, records {OBJECT_RECORDS_DDL}",
}
