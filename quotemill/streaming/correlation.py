"""Streaming price correlations for the company pairs that users compare."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from quotemill.functions.statistics import correlation
from quotemill.functions.times import to_day, wall_clock
from quotemill.operators.prices import mean_prices, filter_priced_ticks
from quotemill.operators.requests import get_compared_pairs
from quotemill.plans.moments import (
    MOMENT_COLUMNS,
    PAIR_COLUMNS,
    daily_moments,
    merge_moments,
)
from quotemill.plans.scratch import stage, stage_with_count, stage_with_metrics
from quotemill.plans.skew import broadcast_if_small, join_lookup, salted_join
from quotemill.schemas import INTEGER, NUMBER, PRICED_TICKS, TIME, schema
from quotemill.sources.changes import Transaction
from quotemill.sources.tables import Table
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import StreamJob

PAIR_CORRELATIONS = Table(
    "pair_correlations",
    schema(cid_a=INTEGER, cid_b=INTEGER, points=INTEGER, last_date=TIME, corr=NUMBER),
    order=PAIR_COLUMNS,
)

_WATCHED_TICKS = Table("pair_ticks", PRICED_TICKS, order=("cid", "date"), grain="day")
_DAILY_MOMENTS = Table(
    "pair_moments",
    schema(cid_a=INTEGER, cid_b=INTEGER, last_date=TIME, **MOMENT_COLUMNS),
    order=PAIR_COLUMNS,
    grain="day",
    time="last_date",
)
# Each pair's moments, merged over all stored days except the latest.
_FINALIZED_MOMENTS = Table(
    "pair_settled_moments", _DAILY_MOMENTS.schema, order=PAIR_COLUMNS
)


def pair_correlation(ticks: DataFrame, picks: DataFrame) -> StreamJob:
    """Maintain the correlation of each compared pair over its common timestamps in `PAIR_CORRELATIONS`.

    A duplicate tick changes the mean price, so running sums are not enough. Moments are stored per pair and
    day instead, and each batch recomputes them for the affected days and pairs. All days except the latest are
    also stored pre-aggregated, so a pair's earlier days are only reread when a tick arrives late.
    """
    pairs = stage(get_compared_pairs(picks))
    pair_members = pairs.selectExpr("*", "explode(array(cid_a, cid_b)) AS cid")
    watched_cids, is_small = broadcast_if_small(pair_members.select("cid").distinct())
    # A small lookup filters the stream directly, which avoids staging each batch. Salting only works on a batch.
    source = (
        filter_priced_ticks(ticks).join(watched_cids, "cid", "left_semi")
        if is_small
        else filter_priced_ticks(ticks)
    )

    def process_batch(batch: DataFrame, warehouse: Warehouse, txn: Transaction) -> None:
        new_ticks = (
            batch
            if is_small
            else stage(salted_join(batch, watched_cids, ["cid"], "left_semi"))
        )
        batch_cids, batch_days, new_count = _get_tick_coverage(new_ticks)
        if not new_count:
            return
        stored_days = set(warehouse.periods(_WATCHED_TICKS))
        latest_day = max(stored_days, default=min(batch_days))
        affected_pairs = stage(
            join_lookup(pair_members, batch_cids, ["cid"], "left_semi")
            .select(*PAIR_COLUMNS)
            .distinct()
        )
        affected_cids = affected_pairs.selectExpr(
            "explode(array(cid_a, cid_b)) AS cid"
        ).distinct()
        stored_ticks = join_lookup(
            warehouse.read_periods(_WATCHED_TICKS, batch_days & stored_days),
            affected_cids,
            ["cid"],
            "left_semi",
        )
        stored_ticks, stored_count = (
            stage_with_count(stored_ticks)
            if batch_days & stored_days
            else (stored_ticks, 0)
        )

        moment_days = set(warehouse.periods(_DAILY_MOMENTS))

        def read_moments(periods: Iterable[date]) -> DataFrame:
            return warehouse.read_periods(
                _DAILY_MOMENTS, moment_days.intersection(periods)
            )

        recomputed = daily_moments(
            new_ticks.unionByName(stored_ticks),
            affected_pairs,
            mean_prices,
            new_count + stored_count,
        )
        updated_daily = stage(
            recomputed.unionByName(
                join_lookup(
                    read_moments(batch_days), affected_pairs, PAIR_COLUMNS, "left_anti"
                )
            )
        )
        combined_daily = updated_daily.unionByName(
            read_moments(
                (stored_days if min(batch_days) < latest_day else {latest_day})
                - batch_days
            )
        )
        finalized = warehouse.read(_FINALIZED_MOMENTS)
        is_finalized = col("last_date") < wall_clock(latest_day)
        if min(batch_days) < latest_day:
            restated = join_lookup(
                combined_daily.filter(is_finalized),
                affected_pairs,
                PAIR_COLUMNS,
                "left_semi",
            )
            finalized = join_lookup(
                finalized, affected_pairs, PAIR_COLUMNS, "left_anti"
            ).unionByName(restated)
        partial_moments = finalized.unionByName(combined_daily.filter(~is_finalized))

        txn.append(_WATCHED_TICKS, new_ticks)
        txn.replace_periods(_DAILY_MOMENTS, updated_daily, moment_days & batch_days)
        if batch_days != {latest_day}:
            # Merge the days once, into two rows per pair, and reuse the result for both tables.
            flagged = partial_moments.withColumn(
                "settled", col("last_date") < wall_clock(max(latest_day, *batch_days))
            )
            partial_moments = stage(_merge_pair_moments(flagged, "settled"))
            txn.replace(_FINALIZED_MOMENTS, partial_moments.filter("settled"))
        txn.replace(
            PAIR_CORRELATIONS,
            _merge_pair_moments(partial_moments).select("*", correlation()),
        )

    return StreamJob("pair_correlation", source, process_batch)


def _get_tick_coverage(ticks: DataFrame) -> tuple[DataFrame, set[date], int]:
    """Return the distinct company IDs, the distinct days and the tick count, computed in a single pass."""
    grouped = ticks.select("cid", to_day("date")).groupingSets(
        [["cid"], ["day"]], "cid", "day"
    )
    counts, metrics = stage_with_metrics(
        grouped.agg(count("*").alias("ticks")),
        days="collect_set(day)",
        size="sum(if(cid IS NULL, 0, ticks))",
    )
    return counts.select("cid").dropna(), set(metrics["days"]), metrics["size"] or 0


def _merge_pair_moments(moments: DataFrame, *extra_keys: str) -> DataFrame:
    return merge_moments(
        moments, [*PAIR_COLUMNS, *extra_keys], last_date="max(last_date)"
    )
