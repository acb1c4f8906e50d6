"""Load the raw layer into the fact table. New projects and pages are always stored before their facts."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.constraints import require_no_violations
from pagetide.operators.dimensions import attach_page_id
from pagetide.operators.landings import (
    LATEST_LANDING_ORDER,
    Intervals,
    with_view_date,
    filter_intervals,
    get_latest_landings,
    winning_days,
)
from pagetide.plans.members import registered
from pagetide.schemas import PAGE_DAY_KEYS
from pagetide.sources.warehouse import Warehouse


def _require_valid_facts(
    facts_df: DataFrame, pages_df: DataFrame, one_per_day: bool
) -> None:
    key_counts_df = facts_df.groupBy(
        *(PAGE_DAY_KEYS if one_per_day else ["page_id"])
    ).count()
    key_counts_df = key_counts_df.join(
        pages_df.selectExpr("id AS page_id", "true AS page_is_stored"),
        "page_id",
        "left",
    )
    is_violation = F.isnull("page_is_stored")
    if one_per_day:
        is_violation |= F.isnull("view_date") | (F.col("count") > 1)
    require_no_violations(
        {"keys and references of the facts": key_counts_df.filter(is_violation)}
    )


@contextmanager
def checked_facts(
    warehouse: Warehouse, days: DataFrame, one_per_day: bool
) -> Iterator[DataFrame]:
    """Register the pages in ``days`` and yield the staged fact rows, raising if they violate a key constraint."""
    with (
        registered(warehouse, days) as page_lookup_df,
        warehouse.fact.staged(attach_page_id(days, page_lookup_df), "load") as batch_df,
    ):
        _require_valid_facts(batch_df, warehouse.pages.read(), one_per_day)
        yield batch_df


def append_raw(
    warehouse: Warehouse,
    raw: DataFrame,
    intervals: Intervals = None,
    once: bool = False,
) -> None:
    """Append each slice's latest landing without clipping to its interval, so days shared by slices are duplicated.

    By default, a rerun appends the rows again. With ``once``, rows previously added by the same slices are deleted
    first, which makes retries idempotent whether or not the earlier run reached its append.
    """
    days = with_view_date(get_latest_landings(filter_intervals(raw, intervals)))
    with checked_facts(warehouse, days, one_per_day=False) as batch_df:
        if once:
            warehouse.fact.delete(
                batch_df.select("page_id", "interval_start"),
                warehouse.fact.parts_of(batch_df),
            )
        warehouse.fact.append(batch_df)


def merge_raw(
    warehouse: Warehouse,
    raw: DataFrame,
    intervals: Intervals = None,
    order: Sequence[str] = LATEST_LANDING_ORDER,
) -> None:
    """Clip slices to their intervals and upsert one row per page and day, replacing all stored rows for that key.

    Only partitions containing replaced rows are rewritten. The load is idempotent.
    """
    with checked_facts(
        warehouse,
        winning_days(filter_intervals(raw, intervals), order),
        one_per_day=True,
    ) as batch_df:
        warehouse.fact.replace_scope(batch_df.select(*PAGE_DAY_KEYS), batch_df)
