"""The company table: initial build from both feeds, incremental updates, and entity resolution across renames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag

from quotemill import schemas
from quotemill.functions.aggregates import aggregate, extend
from quotemill.operators.cleaning import IS_EURO, PREFIX_LENGTH
from quotemill.plans.graphs import connected_components
from quotemill.plans.numbering import number_rows
from quotemill.plans.scratch import stage
from quotemill.plans.series import Series
from quotemill.plans.skew import skew_aware_full_join, join_lookup
from quotemill.session import run_concurrently

_IDENTITY_COLUMNS = ("symbol", "name", "prefix", "isin", "ticker")

# Maps the predicate for a quote-only or listing-only identity to that feed's company key columns.
_PARTIAL_IDENTITY_KEYS = {
    "isin IS NULL": ("symbol", "name", "prefix"),
    "isin IS NOT NULL AND prefix IS NULL": ("isin", "ticker"),
}


def markets_by_prefix(markets: DataFrame) -> DataFrame:
    """Return the lowest market id (``mid``) for each ``prefix``, truncated to the length the loader uses."""
    return aggregate(
        markets, [expr(f"left(prefix, {PREFIX_LENGTH}) AS prefix")], mid="min(id)"
    )


def resolve_symbols(symbols: DataFrame, markets: DataFrame) -> DataFrame:
    """Add the ``mid`` and ``ticker`` of each ``symbol``, using the longest matching market prefix.

    A ``*`` in a prefix is a placeholder for the ticker, and splits the prefix into a head and a tail. The
    market table is small and fixed, so it is applied as a single array of rules, longest prefix first.
    """

    def build_length_expr(rule: str) -> str:
        return f"length(symbol) - length({rule}.head) - length({rule}.tail)"

    head = "substring_index(prefix, '*', 1)"
    rule_struct = f"struct(-length(prefix) AS rank, id, {head} AS head, substr(prefix, length({head}) + 2) AS tail)"
    rules = markets.selectExpr(f"sort_array(collect_list({rule_struct}))").scalar()
    match_condition = f"startswith(symbol, r.head) AND endswith(symbol, r.tail) AND {build_length_expr('r')} > 0"
    with_rule = extend(
        symbols.withColumn("rules", rules),
        rule=f"get(filter(rules, r -> {match_condition}), 0)",
    )
    return extend(
        with_rule,
        mid=f"coalesce(rule.id, {schemas.UNKNOWN_ID})",
        ticker=f"substr(symbol, length(rule.head) + 1, {build_length_expr('rule')})",
    ).drop("rules", "rule")


def build_companies(
    quotes: DataFrame, listings: DataFrame, markets: DataFrame
) -> DataFrame:
    """Reconcile the identities in cleaned quotes and listings into a company table with ids starting at 0.

    Identities are full outer joined on quote symbol and listing ticker. An unmatched identity becomes
    its own company, and one with multiple matches produces a row per match.
    """
    sort_keys = ["symbol", "quoted_name", "prefix", "isin", "listed_name"]
    return number_rows(
        _reconcile_identities(quotes, listings, markets), sort_keys, "id"
    ).select(*schemas.COMPANIES.names)


def find_new_companies(
    quotes: DataFrame,
    listings: DataFrame,
    markets: DataFrame,
    companies: DataFrame,
    partial: bool = False,
) -> DataFrame:
    """Return the identities in the cleaned feeds that are not in ``companies``, with ids following its maximum id.

    ``partial`` feeds contain only the latest files, so a known share may appear in just one of them. Such a
    single-feed identity is then new only if its key in that feed matches no existing company.
    """
    identity_expr = f"struct({', '.join(_IDENTITY_COLUMNS)}) AS identity"
    candidates = (
        _reconcile_identities(quotes, listings, markets)
        .drop("quoted_name", "listed_name")
        .distinct()
    )
    # Join on a struct for null-safe equality, since identities missing from one feed have null fields.
    existing_identities = companies.selectExpr(identity_expr).distinct()
    new_companies = candidates.selectExpr("*", identity_expr).join(
        existing_identities, "identity", "left_anti"
    )
    if partial:
        for single_feed_condition, key_columns in _PARTIAL_IDENTITY_KEYS.items():
            feed_key_expr = f"struct({', '.join(key_columns)}) AS half"
            with_feed_key = new_companies.selectExpr(
                "*", feed_key_expr, f"{single_feed_condition} AS alone"
            )
            existing_keys = companies.selectExpr(
                feed_key_expr, "true AS alone"
            ).distinct()
            new_companies = with_feed_key.join(
                existing_keys, existing_keys.columns, "left_anti"
            ).drop(*existing_keys.columns)
    (next_id,) = companies.selectExpr("coalesce(max(id) + 1, 0)").first()
    return number_rows(
        new_companies.drop("identity"), _IDENTITY_COLUMNS, "id", next_id
    ).select(*schemas.COMPANIES.names)


def _reconcile_identities(
    quotes: DataFrame, listings: DataFrame, markets: DataFrame
) -> DataFrame:
    """Join both feeds' identities into company rows without ids, keeping the name from each feed."""
    quote_identities, listing_identities = run_concurrently(
        quotes.sparkSession,
        lambda: stage(
            quotes.selectExpr("symbol", "name AS quoted_name", "prefix").distinct()
        ),
        lambda: stage(
            listings.selectExpr("ticker", "name AS listed_name", "isin").distinct()
        ),
    )
    with_market = join_lookup(
        quote_identities, markets_by_prefix(markets), ["prefix"], "left"
    )
    return extend(
        skew_aware_full_join(
            with_market, extend(listing_identities, symbol="ticker"), ["symbol"]
        ),
        name="coalesce(quoted_name, listed_name)",
        mid=f"coalesce(mid, {schemas.UNKNOWN_ID})",
        pea="false",
        sector1="''",
        sector2="''",
        sector3="''",
    )


def with_current_pea(companies: DataFrame, listings: DataFrame) -> DataFrame:
    """Set ``pea`` from the currency of each ISIN's latest raw listing, adding ``as_of`` and ``changed``.

    A company that was never listed with a currency keeps its existing flag.
    """
    valid_listings = listings.filter(
        "isin IS NOT NULL AND date IS NOT NULL AND currency IS NOT NULL"
    )
    eligibility = aggregate(
        valid_listings,
        ["isin"],
        as_of="max(date)",
        eligible=f"max(date) <=> max(if({IS_EURO}, date, NULL))",
    )
    joined = join_lookup(companies, eligibility, ["isin"], "left")
    return extend(
        joined,
        changed="coalesce(eligible != pea, false)",
        pea="coalesce(eligible, pea)",
    ).drop("eligible")


def company_directory(companies: DataFrame) -> DataFrame:
    """Return all companies with a display ``label`` and a 1-based ``position`` ordered by name."""
    labelled = companies.selectExpr(
        "id", "name", "symbol", "concat(name, '-', symbol) AS label"
    )
    return number_rows(labelled, ["name", "id"], "position", start=1)


def build_listing_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ISIN's name and ticker. Each version is valid until the next begins.

    Listings are deduplicated to one row per ISIN and day before the window functions are applied.
    """
    valid_listings = listings.filter(
        "isin IS NOT NULL AND date IS NOT NULL AND name IS NOT NULL AND ticker IS NOT NULL"
    )
    daily_identities = aggregate(
        valid_listings, ["isin", "date"], identity="min(struct(name, ticker))"
    )
    window = Window.partitionBy("isin").orderBy("date")
    with_previous = daily_identities.withColumn(
        "previous", lag("identity").over(window)
    )
    with_version = with_previous.withColumn(
        "version", expr("count_if(NOT identity <=> previous)").over(window).cast("int")
    )
    versions = aggregate(
        with_version,
        ["isin", "version", "identity"],
        valid_from="min(date)",
        days="count(*)",
    )
    return versions.selectExpr(
        "isin",
        "version",
        "identity.*",
        "valid_from",
        "lead(valid_from) OVER (PARTITION BY isin ORDER BY version) AS valid_to",
        "days",
    )


def group_by_security(companies: DataFrame, markets: DataFrame) -> DataFrame:
    """Apply `group_linked_identities` by ISIN and ticker. Quote-only companies get their ticker from the symbol."""
    symbols = companies.selectExpr(
        "id", "isin", "ticker AS listed", "concat(prefix, symbol) AS symbol"
    )
    return group_linked_identities(
        extend(resolve_symbols(symbols, markets), code="coalesce(listed, ticker)"),
        ["isin", "code"],
    )


def group_linked_identities(
    companies: DataFrame, link_columns: Sequence[str] = ("name", "isin", "ticker")
) -> DataFrame:
    """Group companies into connected components, linking rows that share a value in any of ``link_columns``.

    Each row is linked only to the lowest id with the same value, so the edge count stays linear for common values.
    """
    link_values = companies.unpivot("id", list(link_columns), "kind", "value").filter(
        "value != ''"
    )
    edges = (
        Series.split(link_values, ["kind", "value"])
        .attach(b="min(id)")
        .rows()
        .selectExpr("id AS a", "b")
    )
    components = connected_components(companies.selectExpr("id AS node"), edges)
    return components.selectExpr(
        "node AS id", "component AS group_id", "size AS group_size"
    )
