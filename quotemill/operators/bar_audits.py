"""Data quality checks for the stored daily bars, including reconciliation against ticks."""

from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from quotemill import schemas
from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.times import to_day, wall_clock
from quotemill.operators.facts import union_facts
from quotemill.operators.prices import (
    DAILY_WINDOW_SPEC,
    filter_known_companies,
    trading_calendar,
)
from quotemill.plans.scratch import stage
from quotemill.plans.skew import join_lookup

_BAR_DEFECTS = {
    "missing_range": "high IS NULL OR low IS NULL",
    "inverted": "high < low",
    "non_positive": "open <= 0 OR close <= 0",
    "open_outside": "low <= high AND open NOT BETWEEN low AND high",
    "close_outside": "low <= high AND close NOT BETWEEN low AND high",
}


def audit_bar_integrity(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Count each company's duplicate bars, dates with conflicting bars, and bars with invalid values."""
    distinct_bars = aggregate(bars, schemas.BARS.names, copies="count(*)")
    counts_by_date = aggregate(
        distinct_bars,
        ["cid", "date"],
        bars="sum(copies)",
        variants="count(*)",
        **{
            defect: f"sum(if({condition}, copies, 0))"
            for defect, condition in _BAR_DEFECTS.items()
        },
    )
    count_exprs = {
        "bars": "sum(bars)",
        "repeated": "sum(bars - variants)",
        "conflicting_dates": "count_if(variants > 1)",
        **{defect: f"sum({defect})" for defect in _BAR_DEFECTS},
    }
    known_companies = companies.selectExpr("id AS cid", "true AS known")
    counts_by_company = aggregate(counts_by_date, ["cid"], **count_exprs).join(
        known_companies, "cid", "left"
    )
    return counts_by_company.selectExpr(
        "cid", "coalesce(known, false) AS known", *count_exprs
    )


def find_bar_gaps(bars: DataFrame) -> DataFrame:
    """Find each company's runs of trading days without a bar, such as those caused by halts or missing files."""
    bar_days = (
        filter_known_companies(bars)
        .select("cid", to_day("date"))
        .distinct()
        .join(trading_calendar(bars), "day")
    )
    return bar_days.selectExpr(
        "cid",
        "day AS last_seen",
        f"lead(day) OVER ({DAILY_WINDOW_SPEC}) AS next_seen",
        f"lead(session) OVER ({DAILY_WINDOW_SPEC}) - session - 1 AS missing_days",
    ).filter("missing_days > 0")


def error_dates(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Find the weekdays on which a fact table has missing ('empty') or incomplete ('thin') data.

    A 'thin' day has less than half the maximum company count of the previous seven days. There is no
    holiday calendar, so holidays are reported as 'empty'.
    """

    def count_daily_companies(facts: DataFrame, source: str) -> DataFrame:
        company_days = facts.select("cid", to_day("date")).distinct()
        daily_counts = aggregate(
            company_days, ["day"], companies=f"count_if(cid != {schemas.UNKNOWN_ID})"
        )
        return daily_counts.withColumn("source", lit(source))

    # From here on there is one row per table and day, so window partition size is bounded by the number of days.
    counts = count_daily_companies(ticks, "stocks").unionByName(
        count_daily_companies(bars, "daystocks")
    )
    window_spec = "PARTITION BY source ORDER BY day"
    gaps = extend(
        counts, until_next=f"coalesce(datediff(lead(day) OVER ({window_spec}), day), 1)"
    )
    gap_filled = gaps.selectExpr(
        "*", "explode(sequence(0, until_next - 1)) AS later"
    ).selectExpr(
        "source",
        "date_add(day, later) AS day",
        "if(later = 0, companies, 0) AS companies",
    )
    with_expected = gap_filled.selectExpr(
        "source",
        "day",
        "if(companies = 0, 'empty', 'thin') AS kind",
        "companies",
        f"coalesce(max(companies) OVER ({window_spec} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS expected",
    )
    return with_expected.filter(
        "weekday(day) < 5 AND (companies = 0 OR 2 * companies < expected)"
    )


def daily_ranges(bars: DataFrame) -> DataFrame:
    """Return the bar count, minimum low and maximum high per company and day."""
    return aggregate(
        filter_known_companies(bars),
        ["cid", to_day("date")],
        bars="count(*)",
        bar_low="min(low)",
        bar_high="max(high)",
    )


def reconcile_ticks_with_bars(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Reconcile ticks with bars per company and day, over their overlapping date range.

    The daily min and max reveal whether any tick is out of range, so outliers are counted only on affected days.
    """
    join_keys = ["cid", "day"]
    in_overlap = _date_overlap_filter(ticks, bars)
    tick_values = (
        filter_known_companies(ticks)
        .filter(in_overlap)
        .select("cid", to_day("date"), "value")
    )
    tick_stats = aggregate(
        tick_values,
        join_keys,
        ticks="count(*)",
        tick_low="min(value)",
        tick_high="max(value)",
    )
    daily_stats = stage(
        tick_stats.join(daily_ranges(bars.filter(in_overlap)), join_keys, "full_outer")
    )
    breaches = daily_stats.filter("tick_low < bar_low OR tick_high > bar_high").select(
        *join_keys, "bar_low", "bar_high"
    )
    outliers = join_lookup(tick_values, breaches, join_keys).filter(
        "value < bar_low OR value > bar_high"
    )
    with_counts = daily_stats.join(
        aggregate(outliers, join_keys, outside="count(*)"), join_keys, "left"
    )
    metrics = with_counts.select(
        *join_keys,
        "ticks",
        "bars",
        "tick_low",
        "tick_high",
        "bar_low",
        "bar_high",
        "outside",
    )
    return extend(
        metrics.fillna(0, ["ticks", "bars", "outside"]),
        status="""CASE WHEN ticks = 0 THEN 'no_ticks'
                       WHEN bars = 0 THEN 'no_bar'
                       WHEN outside > 0 THEN 'outside'
                       ELSE 'ok' END""",
    )


def _date_overlap_filter(ticks: DataFrame, bars: DataFrame) -> Column:
    """Build a predicate for the tables' overlapping date range that can be pushed down to the scans."""
    date_ranges = aggregate(
        union_facts(ticks, bars), ["source"], first="min(date)", last="max(date)"
    ).collect()
    if len(date_ranges) < 2:
        return lit(False)
    start_date = max(row.first for row in date_ranges).date()
    end_date = min(row.last for row in date_ranges).date()
    return col("date").between(
        wall_clock(start_date), wall_clock(datetime.combine(end_date, time.max))
    )
