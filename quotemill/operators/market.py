"""Market-level analytics: top movers, indices and betas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, product

from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.statistics import (
    CONSTANT_RANGE_TOLERANCE,
    correlation,
    correlation_aggregates,
)
from quotemill.operators.facts import join_company_columns
from quotemill.operators.prices import daily_returns
from quotemill.schemas import UNKNOWN_ID


def top_movers(bars: DataFrame, companies: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` gainers and losers per market and day."""
    returns = _with_market_id(
        daily_returns(bars).filter("daily_return != 0"), companies, "name"
    )
    movers = extend(returns, side="if(daily_return > 0, 'gainer', 'loser')")
    # Round so that returns differing only by floating-point noise tie, then break ties by company id.
    window_sql = (
        "PARTITION BY day, mid, side ORDER BY round(abs(daily_return), 9) DESC, cid"
    )
    return movers.selectExpr(
        "day",
        "mid",
        "side",
        f"row_number() OVER ({window_sql}) AS position",
        "cid",
        "name",
        "price",
        "daily_return",
    ).filter(col("position") <= count)


def market_index(
    bars: DataFrame, companies: DataFrame, base: float = 100.0
) -> DataFrame:
    """Compute an equal-weighted daily index for each market, with counts of advancers and decliners."""
    daily_stats = aggregate(
        _with_market_id(daily_returns(bars), companies),
        ["mid", "day"],
        members="count(*)",
        advancers="count_if(daily_return > 0)",
        decliners="count_if(daily_return < 0)",
        mean_return="avg(daily_return)",
    )
    cumulative_growth = product(expr("1 + mean_return")).over(
        Window.partitionBy("mid").orderBy("day")
    )
    return daily_stats.withColumn("index_level", cumulative_growth * base)


def market_beta(bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Regress each company's daily returns on the average return of all other companies.

    This leave-one-out mean subtracts the company's own return from the daily total, which avoids a pairwise join.
    """
    returns = daily_returns(bars)
    daily_totals = aggregate(
        returns, ["day"], total="sum(daily_return)", members="count(*)"
    ).filter("members > 1")
    # The totals have one row per calendar day, so they are small enough to broadcast.
    with_market = extend(
        returns.join(broadcast(daily_totals), "day"),
        market="(total - daily_return) / (members - 1)",
    )
    moments = aggregate(
        with_market, ["cid"], **correlation_aggregates("daily_return", "market")
    ).filter(col("points") >= min_days)
    betas = extend(
        moments,
        beta=f"CASE WHEN high_b - low_b > {CONSTANT_RANGE_TOLERANCE} THEN covariance / variance_b END",
    )
    return betas.select("*", correlation()).selectExpr(
        "cid",
        "points AS days",
        "beta",
        "mean_a - beta * mean_b AS alpha",
        "corr * corr AS r_squared",
    )


def _with_market_id(
    returns: DataFrame, companies: DataFrame, *columns: str
) -> DataFrame:
    return extend(
        join_company_columns(returns, companies, "mid", *columns),
        mid=f"coalesce(mid, {UNKNOWN_ID})",
    )
