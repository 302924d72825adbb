"""Build the daily summary table and format it for reports."""

from pyspark.sql import DataFrame

from quotemill.functions.aggregates import aggregate
from quotemill.functions.numbers import format_two_decimals
from quotemill.functions.times import format_day
from quotemill.operators.requests import Selection, get_dated_picks, join_facts_to_picks

_METRIC_COLUMNS = ("min_low", "max_high", "begin_price", "end_price", "mean", "std")


def summarise_bars(bars: DataFrame, *group_keys: str) -> DataFrame:
    """Return the low, high, open and close per company and day. Duplicate bars are merged; conflicting bars stay separate."""
    renamed = bars.withColumnsRenamed({"open": "begin_price", "close": "end_price"})
    keys = [*group_keys, "date", "cid", "begin_price", "end_price", "mean", "std"]
    return aggregate(renamed, keys, min_low="min(low)", max_high="max(high)").select(
        *group_keys, "date", "cid", *_METRIC_COLUMNS
    )


def selection_summary(bars: DataFrame, selection: Selection) -> DataFrame:
    """Summarise the bars of one selection, ordered by date."""
    return summarise_bars(selection.rows_of(bars)).orderBy("date", "cid")


def request_summaries(
    requests: DataFrame, picks: DataFrame, bars: DataFrame
) -> DataFrame:
    """Summarise the bars of every request, ordered by request and date."""
    ranges = get_dated_picks(requests, picks).select(
        "request_id", "cid", "range_start", "range_end"
    )
    return summarise_bars(join_facts_to_picks(bars, ranges), "request_id").orderBy(
        "request_id", "date", "cid"
    )


def format_report(summary: DataFrame) -> DataFrame:
    """Sort a summary by date and format it as text, with date-only values and metrics to two decimal places."""
    formatted_metrics = (
        format_two_decimals(column).alias(column) for column in _METRIC_COLUMNS
    )
    return summary.orderBy("date", "cid").select(
        format_day("date").alias("day"), "cid", *formatted_metrics
    )
