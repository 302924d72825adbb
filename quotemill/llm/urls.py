"""URL classification by host and path rules, falling back to a weighted vocabulary when no rule matches."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
    when,
)

from quotemill.llm.frames import nest_columns, unnest_columns

ALLOW, BLOCK = "allow", "block"

# A single one of these terms flags a URL as pornography, gambling, drug spam or piracy.
STRICT_TERMS = (
    "porn",
    "porno",
    "pornography",
    "xxx",
    "hentai",
    "camgirl",
    "camgirls",
    "sexcam",
    "casino",
    "casinos",
    "sportsbook",
    "viagra",
    "cialis",
    "warez",
    "keygen",
)

# Terms from the same categories, plus spam and advertising, that also appear in harmless URLs.
SOFT_TERMS = (
    "adult",
    "x",
    "sex",
    "sexy",
    "nude",
    "naked",
    "erotic",
    "escort",
    "fetish",
    "webcam",
    "dating",
    "bet",
    "bets",
    "betting",
    "poker",
    "slots",
    "jackpot",
    "lottery",
    "win",
    "bonus",
    "pills",
    "pharmacy",
    "steroids",
    "crack",
    "torrent",
    "replica",
    "free",
    "cheap",
    "prize",
    "payday",
    "loans",
    "spam",
    "farm",
    "ads",
    "click",
    "track",
    "tracker",
    "popup",
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW!r} or {BLOCK!r}, got {self.verdict!r}"
            )


def build_term_weights(
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_hits: int = 2,
) -> dict[str, float]:
    """Build term weights so that one strict term, or ``soft_hits`` distinct soft terms, add up to 1."""
    return {term.lower(): 1 / soft_hits for term in soft} | {
        term.lower(): 1.0 for term in strict
    }


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Mapping[str, float] | None = None,
    *,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``verdict``, and the matched ``terms`` with their ``weight``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path follows it
    up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    The longest matching rule applies; ties go to the longer host, then to a block rule. If no rule matches, a URL is
    blocked when the weights of its distinct terms sum to at least 1. An Aho-Corasick automaton searches the whole
    percent-decoded, lowercased URL. A term matches only between non-letter characters, so ``essex`` has no match.
    Terms that differ only in case are merged, keeping the highest weight, and empty terms are ignored. A null or
    empty URL is allowed. Rows are classified independently, without a shuffle.
    """
    url = coalesce(col(url_column), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = nest_columns(
        pages,
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
        _find_terms(
            build_term_weights() if vocabulary is None else vocabulary, url
        ).alias("found"),
    )
    with_rule = parsed.withColumn(
        "rule", _match_longest_rule(rules, col("host"), col("path"))
    )
    fallback_verdict = when(col("found.weight") >= 1, BLOCK).otherwise(ALLOW)
    return unnest_columns(
        with_rule,
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", fallback_verdict),
        terms=col("found.terms"),
        weight=col("found.weight"),
    )


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``.

    Matching takes one lookup per host label, regardless of the number of rules.
    """
    rules_by_host: dict[str, list[tuple[str, str]]] = {}
    for rule in rules:
        rules_by_host.setdefault(rule.host.lower(), []).append(
            (rule.path, rule.verdict)
        )
    max_labels = max((name.count(".") + 1 for name in rules_by_host), default=0)

    def match_rule(host: str, path: str) -> dict:
        labels = host.rsplit(".", max_labels)
        candidates = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain in (".".join(labels[start:]) for start in range(len(labels)))
            for prefix, verdict in rules_by_host.get(domain, ())
            if path.startswith(prefix)
        ]
        *_, verdict, name = max(candidates, default=(None, None))
        return {"name": name, "verdict": verdict}

    def match_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(map(match_rule, hosts.to_pylist(), paths.to_pylist()))
        return pa.array(
            matches, pa.struct({"name": pa.string(), "verdict": pa.string()})
        )

    return arrow_udf(match_batch, "struct<name: string, verdict: string>")(host, path)


def _find_terms(vocabulary: Mapping[str, float], url: Column) -> Column:
    """Return the sorted, distinct ``terms`` found in a URL and their total ``weight``."""
    weights = {
        term.lower(): vocabulary[term]
        for term in sorted(vocabulary, key=vocabulary.get)
        if term
    }

    def score_url(automaton: ahocorasick.Automaton, url: str) -> dict:
        text = f" {unquote(url).lower()} "
        hits = automaton.iter(text) if weights else ()
        terms = sorted(
            {
                term
                for end, term in hits
                if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
            }
        )
        # Round off floating-point error so that fractional weights such as thirds sum to 1.
        return {
            "terms": terms,
            "weight": round(sum(weights[term] for term in terms), 9),
        }

    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            matches = [score_url(automaton, url) for url in urls.to_pylist()]
            yield pa.array(
                matches,
                pa.struct({"terms": pa.list_(pa.string()), "weight": pa.float64()}),
            )

    return arrow_udf(find_terms, "struct<terms: array<string>, weight: double>")(url)
