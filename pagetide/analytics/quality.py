"""Data quality reports for each stage: the API responses, the raw layer and the warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.dates import month_start, in_date_range
from pagetide.functions.numbers import total_views
from pagetide.operators.constraints import key_violations, find_orphan_keys
from pagetide.operators.dimensions import StarSchema, attach_page_id
from pagetide.operators.keyed import union_all
from pagetide.operators.landings import (
    clip_to_interval,
    with_view_date,
    is_within_interval,
    get_latest_landings,
)
from pagetide.operators.responses import (
    explode_channel_items,
    get_latest_responses,
    aggregate_per_channel,
    filter_valid_responses,
)
from pagetide.operators.sequences import with_next_position
from pagetide.operators.series import (
    aggregate_page_days,
    max_measure,
    drop_null_keys,
    pack_weeks,
    presence_measure,
    unpack_weeks,
)
from pagetide.operators.tuning import disable_broadcast
from pagetide.schemas import CHANNEL_COUNTS, VIEW_COUNTS, PAGE_DAY_KEYS, SLICE_KEYS
from pagetide.sources.scratch import materialize
from pagetide.sources.tasks import run_with_small_splits


def _sum_where(condition: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def response_quality(parsed: DataFrame) -> DataFrame:
    """Count responses and articles by project, interval, channel and ``outcome`` (a problem, ``empty`` or ``ok``)."""
    outcome = F.coalesce(
        "problem", F.when(F.size("items") == 0, "empty").otherwise("ok")
    )
    group_keys = ["project", "interval_start", "channel", "outcome"]
    responses = (
        parsed.withColumn("outcome", outcome)
        .select(*group_keys, "article", "response_id")
        .distinct()
    )
    return responses.groupBy(*group_keys).agg(
        F.count("*").alias("responses"), F.count_distinct("article").alias("articles")
    )


def channel_alignment_loss(parsed: DataFrame) -> DataFrame:
    """For each complete slice, sum the views counted in totals and those lost to a missing desktop or other channel."""
    items = explode_channel_items(get_latest_responses(filter_valid_responses(parsed)))
    channel_aggs = aggregate_per_channel(F.max, F.col("views"))
    by_timestamp = items.groupBy(*SLICE_KEYS, "ts").agg(
        *channel_aggs, F.bool_or(F.col("channel") == "desktop").alias("anchored")
    )
    reported_views = sum(F.coalesce(name, F.lit(0)) for name in CHANNEL_COUNTS)
    has_total = total_views().isNotNull()
    has_desktop = F.col("anchored")
    return by_timestamp.groupBy(*SLICE_KEYS).agg(
        _sum_where(has_total, reported_views).alias("counted_views"),
        _sum_where(~has_desktop, reported_views).alias("unanchored_views"),
        _sum_where(has_desktop & ~has_total, reported_views).alias("incomplete_views"),
    )


def _compare_days(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each side's maximum total (``old_views``, ``new_views``) and presence flag per key and day."""
    columns = [*keys, "view_date", "all_access_views"]
    sides = ((old_df, False), (new_df, True))
    combined = union_all(
        df.select(*columns, F.lit(is_new).alias("is_new")) for df, is_new in sides
    )
    return combined.groupBy(*keys, "view_date").agg(
        F.bool_or(~F.col("is_new")).alias("in_old"),
        F.bool_or("is_new").alias("in_new"),
        F.max(F.when(~F.col("is_new"), F.col("all_access_views"))).alias("old_views"),
        F.max(F.when(F.col("is_new"), F.col("all_access_views"))).alias("new_views"),
    )


def _change_type() -> Column:
    return (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(~F.col("old_views").eqNullSafe(F.col("new_views")), "changed")
        .otherwise("equal")
    )


def restated_views(raw: DataFrame) -> DataFrame:
    """Return the days ``added``, ``removed`` or ``changed`` between consecutive landings of each slice."""
    landing_keys = [*SLICE_KEYS, "landed_at"]
    epoch_hour = 24 * F.unix_date(F.col("landed_at").cast("date")) + F.hour("landed_at")
    landing_pairs = materialize(
        with_next_position(
            raw.select(*landing_keys).distinct(),
            SLICE_KEYS,
            "landed_at",
            epoch_hour,
            F.lit(True),
        ).dropna()
    )
    days = with_view_date(raw).dropna(subset="view_date")
    old_df = days.join(landing_pairs, landing_keys).withColumn(
        "landed_at", F.col("next")
    )
    new_df = days.join(
        landing_pairs.select(*SLICE_KEYS, F.col("next").alias("landed_at")),
        landing_keys,
        "left_semi",
    )
    return (
        _compare_days(old_df, new_df, landing_keys)
        .select(
            *landing_keys,
            "view_date",
            _change_type().alias("change_kind"),
            "old_views",
            "new_views"
        )
        .filter(F.col("change_kind") != "equal")
    )


def _totals_in_span(slices: DataFrame, fact: DataFrame) -> DataFrame:
    start_date, end_date = slices.agg(
        F.min("interval_start"), F.max("interval_end")
    ).first()
    return (
        drop_null_keys(fact)
        .filter(in_date_range("view_date", start_date, end_date))
        .select(*PAGE_DAY_KEYS, "all_access_views")
    )


def _stored_days(slices: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the maximum of the fact table's ``totals`` for each stored day within each slice's interval."""
    weeks = pack_weeks(
        totals, ["page_id"], stored=presence_measure(), all_access_views=max_measure()
    )
    week_starts = F.sequence(
        F.trunc("interval_start", "week"),
        F.col("interval_end"),
        F.expr("INTERVAL 7 DAYS"),
    )
    slice_weeks = slices.filter("interval_start < interval_end").withColumn(
        "week_start", F.explode(week_starts)
    )
    days = unpack_weeks(
        disable_broadcast(slice_weeks).join(weeks, ["page_id", "week_start"]),
        ["stored", "all_access_views"],
    )
    return days.filter(F.col("stored") & is_within_interval())


def reconcile_raw_to_fact(raw: DataFrame, star: StarSchema) -> DataFrame:
    """Compare each slice's latest landing with the fact table, counting equal, different and unmatched days."""
    keys = [*SLICE_KEYS, "interval_end"]
    slices = materialize(attach_page_id(raw.select(*keys).distinct(), star.directory))
    latest_landings = clip_to_interval(get_latest_landings(raw, keys))
    count_columns = {
        "equal": "days_equal",
        "changed": "days_different",
        "added": "days_raw_only",
        "removed": "days_fact_only",
    }
    count_aggs = [
        F.count_if(_change_type() == change_type).alias(name)
        for change_type, name in count_columns.items()
    ]

    def reconcile(totals: DataFrame) -> DataFrame:
        counts = (
            _compare_days(_stored_days(slices, totals), latest_landings, keys)
            .groupBy(*keys)
            .agg(*count_aggs)
        )
        return (
            slices.select(*keys).join(disable_broadcast(counts), keys, "left").fillna(0)
        )

    return run_with_small_splits(_totals_in_span(slices, star.fact), reconcile)


def _profile_months(fact: DataFrame) -> DataFrame:
    # Duplicates conflict if a count column has different values or is null in only some of the rows.
    conflict_checks = [
        (F.min(name) < F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in VIEW_COUNTS
    ]
    days = fact.groupBy(*PAGE_DAY_KEYS).agg(
        F.count("*").alias("copies"),
        F.count_if(F.isnull("all_access_views")).alias("null_totals"),
        F.count_if(~total_views().eqNullSafe(F.col("all_access_views"))).alias(
            "wrong_totals"
        ),
        F.greatest(*conflict_checks).alias("conflicting"),
    )
    has_key = F.isnotnull("page_id") & F.isnotnull("view_date")
    return days.groupBy(month_start("view_date").alias("view_month")).agg(
        F.sum("copies").alias("row_count"),
        _sum_where(F.isnull("page_id"), F.col("copies")).alias("null_pages"),
        F.sum("null_totals").alias("null_totals"),
        F.sum("wrong_totals").alias("wrong_totals"),
        _sum_where(has_key, F.col("copies") - 1).alias("surplus_rows"),
        F.count_if(has_key & F.col("conflicting")).alias("conflicting_days"),
    )


def fact_quality(fact: DataFrame) -> DataFrame:
    """Count null keys, null or incorrect totals, duplicate rows and conflicting page-days per month."""
    return run_with_small_splits(
        fact.select(*PAGE_DAY_KEYS, *VIEW_COUNTS), _profile_months
    )


def series_gaps(fact: DataFrame) -> DataFrame:
    """Find the missing date ranges between each page's first and last stored day."""
    previous_date = F.lag("view_date").over(
        Window.partitionBy("page_id").orderBy("view_date")
    )
    days = aggregate_page_days(
        fact, by_page=True, stored=presence_measure()
    ).withColumn("previous", previous_date)
    gaps = days.select(
        "page_id",
        F.date_add("previous", 1).alias("gap_start"),
        F.date_sub("view_date", 1).alias("gap_end"),
        (F.datediff("view_date", "previous") - 1).alias("missing_days"),
    )
    return gaps.filter(F.col("missing_days") > 0)


def key_violation_report(
    table_name: str, df: DataFrame, keys: Sequence[str], primary: bool
) -> DataFrame:
    """Report violations of a one- or two-column key, casting values to strings so reports can be unioned."""
    key_columns = [*map(F.col, keys), F.lit(None)]
    return key_violations(df, keys, primary).select(
        F.lit(table_name).alias("table_name"),
        key_columns[0].cast("string").alias("key_1"),
        key_columns[1].cast("string").alias("key_2"),
        "problem",
        "row_count",
    )


def orphan_report(star: StarSchema) -> DataFrame:
    """Report orphaned foreign keys in the page dimension and the fact table, with a row count for each."""
    orphans = {
        "dim_page": find_orphan_keys(star.pages, "project_id", star.projects),
        "fact_views": find_orphan_keys(star.fact, "page_id", star.pages),
    }
    return union_all(
        df.toDF("missing_id", "row_count").select(
            F.lit(child_table).alias("child_table"), "*"
        )
        for child_table, df in orphans.items()
    )
