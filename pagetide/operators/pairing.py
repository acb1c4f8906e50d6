"""Join the time series of two pages, for any number of requested pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import in_date_range
from pagetide.operators.series import (
    Measure,
    max_measure,
    drop_null_keys,
    select_measures,
    pack_weeks,
    unpack_weeks,
)
from pagetide.operators.tuning import is_broadcastable
from pagetide.schemas import PAIR_NAME_KEYS, PAGE_DAY_KEYS, PAIR_ID_KEYS
from pagetide.sources.scratch import materialize
from pagetide.sources.tasks import get_input_bytes, short_splits, limit_task_size

SIDES = ("a", "b")
DATE_BOUND_COLUMNS = ("start_date", "end_date")
PAIRS_PER_SHARD = 1000
# For very large inputs the shard size increases, so that fewer than this many pages are ever sharded.
MAX_SPLIT_PAGES = 10_000
# Maximum number of page ids to push down to the scan as an IN filter.
MAX_LISTED_PAGES = 10


def resolve_pages(
    requests: DataFrame, directory: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``page_id_a`` and ``page_id_b`` by exact match on each side's project and page names."""
    for side in SIDES:
        join_keys = [f"project_{side}", f"page_{side}"]
        page_lookup = directory.select("project", "article", "page_id").toDF(
            *join_keys, f"page_id_{side}"
        )
        requests = requests.join(page_lookup, join_keys, how)
    return requests


def add_side_suffix(
    series: DataFrame, side: str, shared_cols: Sequence[str] = ()
) -> DataFrame:
    """Append ``_<side>`` to every column name except those in ``shared_cols``."""
    return series.toDF(
        *[name if name in shared_cols else f"{name}_{side}" for name in series.columns]
    )


def explode_paired_days(paired_weeks: DataFrame) -> DataFrame:
    """Explode weekly ``views_a`` and ``views_b`` into daily rows, keeping the days where both are non-null."""
    return unpack_weeks(paired_weeks, ["views_a", "views_b"]).dropna(
        subset=["views_a", "views_b"]
    )


class PagePairs:
    """Page pairs (``page_id_a``, ``page_id_b``), with each row uniquely identified by ``keys``.

    Optional ``start_date`` and ``end_date`` columns bound each pair's days, and their overall range the fact scan.

    A page that appears in many pairs would skew the join, so it is split into shards (salted): its series is
    replicated once per shard and each of its pairs joins one replica, spreading the load across tasks.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str] = tuple(PAIR_ID_KEYS),
        pairs_per_shard: int = PAIRS_PER_SHARD,
    ):
        self.rows, self.keys = materialize(df), list(keys)
        ref_counts = (
            self.rows.select(F.explode(F.array(*PAIR_ID_KEYS)).alias("page_id"))
            .groupBy("page_id")
            .count()
        )
        self._pages = ref_counts.select("page_id")
        self._tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        has_date_bounds = set(DATE_BOUND_COLUMNS) <= set(df.columns)
        self._span = (
            self.rows.agg(
                F.min(DATE_BOUND_COLUMNS[0]), F.max(DATE_BOUND_COLUMNS[1])
            ).first()
            if has_date_bounds
            else None
        )
        self._page_count, total_refs, max_refs = (
            ref_counts.agg(F.count("*"), F.sum("count"), F.max("count"))
            .fillna(0)
            .first()
        )
        shard_size = max(pairs_per_shard, total_refs / MAX_SPLIT_PAGES)
        shards = ref_counts.select(
            "page_id", F.ceil(F.col("count") / shard_size).alias("shards")
        ).filter("shards > 1")
        self._shards = F.broadcast(shards) if max_refs > shard_size else None

    @classmethod
    def requested(cls, requests: DataFrame, directory: DataFrame) -> "PagePairs":
        """Build from the distinct ordered name pairs in ``requests`` where both pages exist."""
        return cls(
            resolve_pages(requests.select(*PAIR_NAME_KEYS).distinct(), directory)
        )

    def restrict(self, series: DataFrame) -> DataFrame:
        """Keep only pages referenced by a pair. Spark pushes this below an aggregate if the page list is small."""
        if self._page_count <= MAX_LISTED_PAGES:
            return series.filter(
                F.col("page_id").isin([page_id for (page_id,) in self._pages.collect()])
            )
        return series.join(self._pages, "page_id", "left_semi")

    def attach(
        self,
        series: DataFrame,
        shared_cols: Sequence[str] = (),
        condition: Column | bool = True,
    ) -> DataFrame:
        """Join each pair to both pages' rows in ``series``, matching the two sides on ``shared_cols``.

        ``condition`` is a predicate on the pair and the shared columns. It is applied in the first of the two joins.
        """
        # Full series produce wide rows, so repartition the pairs before the join while they are still narrow.
        pairs = (
            self.rows if shared_cols else self.rows.repartition(self._tasks, *self.keys)
        )
        shards, join_keys = self._shards, ["page_id"]
        if shards is not None:
            for side in SIDES:
                shard = F.pmod(
                    F.hash(*self.keys), F.coalesce(f"shards_{side}", F.lit(1))
                )
                pairs = pairs.join(
                    add_side_suffix(shards, side), f"page_id_{side}", "left"
                ).withColumn(f"shard_{side}", shard)
            shard_ids = F.explode(
                F.sequence(F.lit(0), F.coalesce("shards", F.lit(1)) - 1)
            )
            series = (
                series.join(shards, "page_id", "left")
                .withColumn("shard", shard_ids)
                .drop("shards")
            )
            join_keys.append("shard")
        return (
            pairs.join(
                add_side_suffix(series, "a", shared_cols),
                [f"{name}_a" for name in join_keys],
            )
            .filter(F.lit(condition))
            .join(
                add_side_suffix(series, "b", shared_cols),
                [*(f"{name}_b" for name in join_keys), *shared_cols],
            )
            .drop("shards_a", "shards_b", "shard_a", "shard_b")
        )

    def _weeks(self, fact: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        """Pack the referenced pages by week. Both sides read the result, so materialize it unless the fact is tiny."""
        if is_broadcastable(fact.select(*PAGE_DAY_KEYS)):
            return self.restrict(pack_weeks(fact, ["page_id"], **measures))
        # Join a large page list after the weekly aggregation. Joining first would send all of a page's rows to one task.
        filter_early = self._page_count <= MAX_LISTED_PAGES or is_broadcastable(
            self._pages
        )
        measure_df, measures = select_measures(
            self.restrict(fact) if filter_early else fact, measures
        )
        with limit_task_size(fact.sparkSession, get_input_bytes(fact)), short_splits(
            measure_df
        ) as df:
            weeks = pack_weeks(df, ["page_id"], **measures)
            return materialize(weeks if filter_early else self.restrict(weeks))

    def days(self, fact: DataFrame, **measures: Measure) -> DataFrame:
        """Return one row per pair and day in its date range where the first measure is non-null for both pages.

        Each measure appears as ``<name>_a`` and ``<name>_b``. A pair's rows, at most one per calendar day, are
        co-located in one partition, so per-pair sums, ranks and correlations need no further shuffle.
        """
        fact = drop_null_keys(fact)
        week_filter = F.lit(True)
        day_filter = F.lit(True)
        if self._span:
            start_date, end_date = map(F.col, DATE_BOUND_COLUMNS)
            fact = fact.filter(in_date_range("view_date", *self._span))
            week_filter = F.col("week_start").between(
                F.date_sub(start_date, 6), end_date
            )
            day_filter = F.col("view_date").between(start_date, end_date)
        weeks = self._weeks(fact, measures)
        measure_cols = [f"{name}_{side}" for name in measures for side in SIDES]
        paired = self.attach(weeks, ["week_start"], week_filter).repartition(
            self._tasks, *self.keys
        )
        return (
            unpack_weeks(paired, measure_cols)
            .filter(day_filter)
            .dropna(subset=measure_cols[:2])
        )

    def daily_views(self, fact: DataFrame) -> DataFrame:
        """Return daily ``views_a`` and ``views_b`` for the days on which both pages have a value."""
        return self.days(fact, views=max_measure())
