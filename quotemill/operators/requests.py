"""Chart requests, each consisting of selected companies (picks), a date range and two display flags.

A single `Selection` becomes a filter that is pushed down to the scan. A table of requests is processed
in one batch by joining the picks to the fact tables.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence

from quotemill.functions.aggregates import aggregate
from quotemill.functions.times import DateTimeLike, as_datetime, month_index, wall_clock
from quotemill.plans.pruning import PeriodTest
from quotemill.plans.scratch import stage_with_metrics
from quotemill.plans.series import Transform
from quotemill.plans.skew import broadcast_if_small, salted_join
from quotemill.plans.tiles import member_pairs

# Ranges longer than this many days are charted from daily bars instead of ticks.
MAX_TICK_DAYS = 4

# Maximum number of (pick, month) rows for which the company filter is pushed down to the scan.
_MAX_PUSHDOWN_PICKS = 200


@dataclass(frozen=True)
class Selection:
    """Company ids and an inclusive range. Dates mean midnight, so the end day's bar is included but its ticks are not."""

    cids: tuple[int, ...]
    start: datetime | None
    end: datetime | None

    @classmethod
    def of(
        cls, cids: Iterable[int], start: DateTimeLike | None, end: DateTimeLike | None
    ) -> "Selection":
        """Create a selection, deduplicating and sorting the ids. Bounds may be dates, datetimes or ISO strings."""
        bounds = (
            None if bound is None else as_datetime(bound) for bound in (start, end)
        )
        return cls(tuple(sorted({int(cid) for cid in cids})), *bounds)

    @property
    def is_complete(self) -> bool:
        """Whether at least one company and both dates are set."""
        return bool(self.cids) and self.start is not None and self.end is not None

    @property
    def is_long(self) -> bool:
        """Whether the range is too long to be charted from ticks."""
        return self.is_complete and (self.end - self.start).days > MAX_TICK_DAYS

    def rows_of(self, facts: DataFrame) -> DataFrame:
        """Filter ticks or bars to this selection. Return no rows if the selection is incomplete."""
        if not self.is_complete:
            return facts.limit(0)
        in_range = col("date").between(wall_clock(self.start), wall_clock(self.end))
        return facts.filter(col("cid").isin(*self.cids) & in_range)


def get_dated_picks(requests: DataFrame, picks: DataFrame) -> DataFrame:
    """Return one row per distinct pick of each request that has both a start and an end date.

    Rows include the range, the display flags, whether the range is ``long`` and whether it is the only pick (``alone``).
    """
    dated_requests = requests.filter(
        "start_date IS NOT NULL AND end_date IS NOT NULL"
    ).selectExpr(
        "request_id",
        "CAST(start_date AS TIMESTAMP_NTZ) AS range_start",
        "CAST(end_date AS TIMESTAMP_NTZ) AS range_end",
        "coalesce(candles, false) AS candles",
        "coalesce(bands, false) AS bands",
        f"datediff(end_date, start_date) > {MAX_TICK_DAYS} AS long",
    )
    enriched_requests = dated_requests.join(
        aggregate(picks, ["request_id"], alone="min(cid) = max(cid)"), "request_id"
    )
    return (
        picks.select("request_id", "cid")
        .distinct()
        .join(enriched_requests, "request_id")
    )


def get_comparison_picks(requests: DataFrame, picks: DataFrame) -> DataFrame:
    """Return the ids and ranges from `get_dated_picks` for requests with more than one company."""
    return (
        get_dated_picks(requests, picks)
        .filter("NOT alone")
        .select("request_id", "cid", "range_start", "range_end")
    )


def build_period_filter(requests: DataFrame) -> PeriodTest:
    """Build a predicate that tests whether a period overlaps any request.

    Only one range per start date is collected to the driver, so the calendar bounds the result size.
    """
    ranges = aggregate(
        requests.filter("start_date <= end_date"),
        ["start_date"],
        end_date="max(end_date)",
    ).collect()
    return lambda period_start, period_end: any(
        start <= period_end.date() and period_start.date() <= end
        for start, end in ranges
    )


def join_facts_to_picks(
    facts: DataFrame, picks: DataFrame, pre_aggregate: Transform | None = None
) -> DataFrame:
    """Join each tick or bar to every pick from `get_dated_picks` that covers it, adding that pick's other columns.

    The picks' overall date range is pushed down to the scan, as are their companies if there are few. The join key
    includes the month as well as the company, which spreads a hot company over several keys and compares each row
    only with requests that overlap its month. ``pre_aggregate`` is applied to the rows matching those keys before
    they fan out to the picks.
    """
    exploded_months = explode(
        sequence(month_index("range_start"), month_index("range_end"))
    )
    pick_months, metrics = stage_with_metrics(
        picks.filter("range_start <= range_end").withColumn("month", exploded_months),
        start="min(range_start)",
        end="max(range_end)",
        size="count(*)",
    )
    if metrics["size"] <= _MAX_PUSHDOWN_PICKS:
        cids = (cid for (cid,) in pick_months.select("cid").dropna().collect())
        facts = Selection.of(cids, metrics["start"], metrics["end"]).rows_of(facts)
    else:
        facts = facts.filter(
            col("date").between(
                wall_clock(metrics["start"]), wall_clock(metrics["end"])
            )
        )
    pick_months, is_small = broadcast_if_small(pick_months)

    def join_pick_months(df: DataFrame, how: str) -> DataFrame:
        with_month = df.withColumn("month", month_index("date"))
        join_keys = ["cid", "month"]
        return (
            with_month.join(pick_months, join_keys, how)
            if is_small
            else salted_join(with_month, pick_months, join_keys, how)
        ).drop("month")

    matched = join_pick_months(
        pre_aggregate(join_pick_months(facts, "left_semi")) if pre_aggregate else facts,
        "inner",
    )
    return matched.filter("date BETWEEN range_start AND range_end").drop(
        "range_start", "range_end"
    )


def get_compared_pairs(picks: DataFrame) -> DataFrame:
    """Return the distinct pairs ``cid_a < cid_b`` that appear together in at least one request."""
    return (
        member_pairs(picks.select("request_id", "cid").distinct(), ["request_id"])
        .drop("request_id")
        .distinct()
    )
