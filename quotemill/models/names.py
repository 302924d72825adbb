"""Name-based matching of quoted companies to listings, for symbols that do not match a ticker.

Companies whose symbol does match show how listings alter names: which suffixes they add, such as
legal forms, and at which widths they truncate. Every quoted name is expanded into those variants and
looked up with an equi-join, so names are never compared pairwise. A variant's precision on the known
matches is used as its confidence score.
"""

import logging
from dataclasses import dataclass
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    desc,
    length,
    lit,
    pandas_udf,
    posexplode,
    regexp_replace,
    substring,
    trim,
    when,
)
from pyspark.sql.types import StringType

from quotemill.functions.aggregates import aggregate, extend
from quotemill.operators.cleaning import SYMBOL_TICKER
from quotemill.operators.feed_audits import resolve_symbols
from quotemill.plans.scratch import stage
from quotemill.plans.skew import join_lookup
from quotemill.session import run_concurrently

log = logging.getLogger(__name__)

# A suffix or truncation width is used only if it accounts for at least this share of all name differences.
_MIN_PATTERN_SHARE = 0.02


@dataclass(frozen=True)
class NameVariant:
    """A transformation from a quoted name to a listed name: append ``ending``, then truncate to ``width`` characters."""

    ending: str = ""
    width: int | None = None

    def apply(self, name_column: str) -> Column:
        """Return this variant of a normalized name, or null if ``width`` is set but truncation does not apply."""
        suffixed = concat(name_column, lit(self.ending))
        if self.width is None:
            return suffixed
        can_truncate = (length(suffixed) > self.width) & (
            (length(name_column) < self.width) | lit(not self.ending)
        )
        return when(can_truncate, substring(suffixed, 1, self.width))


@dataclass(frozen=True)
class NameMatches:
    """Proposed matches, the name variants used, and metrics evaluated against the markets' full symbol prefixes."""

    rows: DataFrame
    spellings: list[NameVariant]
    listed_found: float | None
    unlisted_refused: float | None


def match_company_names(
    snapshots: DataFrame, listings: DataFrame, markets: DataFrame
) -> NameMatches:
    """Propose an ``isin``, with a ``score`` from 0 to 1, for each quoted symbol and name without a matching ticker.

    Both are null if no listed name matches. Case, surrounding whitespace, accents and Unicode form are ignored.
    """
    quoted, listed = run_concurrently(
        snapshots.sparkSession,
        lambda: extend(
            _normalize_identities(snapshots, "symbol"), ticker=SYMBOL_TICKER
        ),
        lambda: _normalize_identities(listings, "isin", "ticker"),
    )
    variants = _learn_name_variants(quoted, listed)
    candidates = stage(_generate_candidates(quoted, listed, variants))
    identities = _with_is_listed(quoted, listed)
    labelled = _validate_candidates(
        identities.where("is_listed").join(candidates, "folded"), listed
    )
    joined = join_lookup(
        identities.where("NOT is_listed"),
        _select_best_candidates(candidates, labelled),
        ["folded"],
        "left",
    )
    matches = stage(joined.select("symbol", "name", "best.isin", "best.score"))

    recall, specificity = aggregate(
        _validate_candidates(
            _with_is_listed(resolve_symbols(matches, markets), listed), listed
        ),
        [],
        listed_found="avg(CAST(correct AS INT)) FILTER (WHERE is_listed)",
        unlisted_refused="avg(CAST(isin IS NULL AS INT)) FILTER (WHERE NOT is_listed)",
    ).first()
    log.info(
        "name matching: share of listed found %s, of unlisted refused %s",
        recall,
        specificity,
    )
    return NameMatches(matches, variants, recall, specificity)


def _normalize_identities(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate the non-null names and keys, and add ``folded``: the name case-folded, trimmed and unaccented."""

    @pandas_udf(StringType())
    def normalize(names: pd.Series) -> pd.Series:
        return (
            names.str.normalize("NFKD")
            .str.upper()
            .str.casefold()
            .str.normalize("NFKD")
            .str.strip()
        )

    identities = rows.select("name", *keys).dropna().distinct()
    return stage(
        identities.withColumn("folded", regexp_replace(normalize("name"), r"\p{M}", ""))
    )


def _words(name_column: Column | str) -> Column:
    """Collapse punctuation and whitespace in a normalized name to single spaces, as the feeds space it differently."""
    return trim(regexp_replace(name_column, r"[^\p{L}\p{N}]+", " "))


def _learn_name_variants(quoted: DataFrame, listed: DataFrame) -> list[NameVariant]:
    """Return all combinations of the suffixes and widths frequent among known matches, the unchanged name first."""
    additions = _find_name_suffixes(listed, quoted).select("ending")
    truncations = _find_name_suffixes(quoted, listed).select("width")
    differences = additions.unionByName(truncations, allowMissingColumns=True)
    counts = differences.groupingSets(
        [["ending", "width"], []], "ending", "width"
    ).count()
    top_counts = counts.orderBy(desc("count"), "ending", "width").take(
        int(1 / _MIN_PATTERN_SHARE) + 1
    )
    patterns = [
        row
        for row in top_counts[1:]
        if row["count"] >= _MIN_PATTERN_SHARE * top_counts[0]["count"]
    ]
    suffixes = [pattern.ending for pattern in patterns if pattern.ending]
    widths = [pattern.width for pattern in patterns if pattern.width]
    return [
        NameVariant(suffix, width)
        for width, suffix in product([None, *widths], ["", *suffixes])
    ]


def _find_name_suffixes(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Return the prefix ``width`` and remaining ``ending`` of names that extend a shorter name with the same ticker.

    Each name's prefixes, from its first word on, are used as join keys to avoid pairing all names of a hot ticker.
    """
    widths = "sequence(length(substring_index(folded, ' ', 1)), length(folded))"
    exploded = (
        longer.select("ticker", "folded")
        .distinct()
        .selectExpr("*", f"explode({widths}) AS width")
    )
    prefixes = exploded.where("width < length(folded)").selectExpr(
        "ticker",
        "left(folded, width) AS beginning",
        "width",
        "substr(folded, width + 1) AS ending",
    )
    short_names = shorter.selectExpr("ticker", "folded AS beginning").distinct()
    return join_lookup(prefixes, short_names, ["ticker", "beginning"])


def _generate_candidates(
    quoted: DataFrame, listed: DataFrame, variants: list[NameVariant]
) -> DataFrame:
    """Return the matching ISIN for each quoted name and variant, and the number of tickers sharing that listed name."""
    exploded = posexplode(
        array(*(variant.apply("folded") for variant in variants))
    ).alias("spelling", "text")
    variant_names = (
        quoted.select("folded")
        .distinct()
        .select("folded", exploded)
        .withColumn("words", _words("text"))
    )
    lookup = aggregate(
        listed,
        [_words("folded").alias("words")],
        isin="max(isin)",
        holders="count(DISTINCT ticker)",
    )
    matches = join_lookup(variant_names.where("words != ''"), lookup, ["words"])
    return matches.select("folded", "spelling", "isin", "holders")


def _select_best_candidates(candidates: DataFrame, labelled: DataFrame) -> DataFrame:
    """Select the ``best`` candidate for each normalized name, scored by its variant's precision on ``labelled``."""
    smoothed_precision = "(count_if(correct) + 1) / (count(*) + 2)"
    stats = aggregate(
        labelled, ["spelling"], hits="count_if(correct)", precision=smoothed_precision
    )
    scored = extend(
        join_lookup(candidates, stats, ["spelling"], "left"),
        score="coalesce(precision, 0.5) / holders",
    )
    # If several variants match, the one the feed uses most often is the most likely to be correct.
    return aggregate(
        scored,
        ["folded"],
        best="max(struct(coalesce(hits, 0), -spelling, isin, score))",
    )


def _with_is_listed(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Add an ``is_listed`` flag for whether the row's ``ticker`` appears in ``listed``."""
    tickers = extend(listed.select("ticker").distinct(), is_listed="true")
    return extend(
        join_lookup(rows, tickers, ["ticker"], "left"),
        is_listed="coalesce(is_listed, false)",
    )


def _validate_candidates(candidates: DataFrame, listed: DataFrame) -> DataFrame:
    """Add a ``correct`` flag for whether the candidate ``isin`` is listed under the row's ``ticker``."""
    ground_truth = extend(listed.select("ticker", "isin").distinct(), correct="true")
    return extend(
        join_lookup(candidates, ground_truth, ["ticker", "isin"], "left"),
        correct="coalesce(correct, false)",
    )
