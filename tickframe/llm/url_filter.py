"""URL filtering using explicit rules, with a fallback to gradient-boosted trees on lexical features.

Feature extraction, training and scoring use only built-in DataFrame functions.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.boosting import Boosting, Ensemble
from tickframe.llm.columns import let, null_to_empty, stash_columns, restore_columns
from tickframe.sources.workspace import Workspace

ALLOW, BLOCK = "allow", "block"

# Hostname tokens that indicate advertising, link farms, gambling, pharmacy spam and adult sites.
SPAM_TERMS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "payday",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PRIOR_WEIGHT = 20


def _url_components() -> dict[str, Column]:
    url = null_to_empty("url")
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    return {
        "url": url,
        "host": host,
        "path": path,
        "suffix": F.substring_index(host, ".", -1),
    }


def _count(text: Column | str, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of ``text`` in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - let(probability, lambda p: F.coalesce(p * F.log2(p), F.lit(0.0)))

    return F.when(text == "", 0.0).otherwise(
        F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term)
    )


def _url_features() -> dict[str, Column]:
    url, host = F.col("url"), F.col("host")
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": _count(host, r"[^.]+"),
        "path_depth": _count("path", r"[^/]+"),
        "host_hyphens": _count(host, "-"),
        "digit_ratio": _count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "host_digit_ratio": _count(host, "[0-9]")
        / F.greatest(F.length(host), F.lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "[^&]+"),
        "suffix_share": F.coalesce("share", F.lit(0.0)),
        "suffix_block_lift": F.coalesce("block_lift", F.lit(0.0)),
    }


def _with_features(parsed_urls: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    """Add feature columns via a generator, so each is evaluated once regardless of how many tree splits use it."""
    features = F.struct(
        *(column.cast("double").alias(name) for name, column in _url_features().items())
    )
    return parsed_urls.join(suffix_stats, "suffix", "left").select(
        "*", F.inline(F.array(features))
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest rule matching ``host`` and ``path`` with its verdict, breaking ties by longest domain."""
    host = F.col("host")
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    match_exprs = []
    for rule in sorted(rules, key=lambda pattern: (-len(pattern), -pattern.find("/"))):
        domain, slash, path = rule.partition("/")
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"the verdict of {rule} must be {ALLOW} or {BLOCK}")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & F.col(
            "path"
        ).startswith(slash + path)
        match_exprs.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
                ),
            )
        )
    return F.coalesce(*match_exprs, no_match)


def generate_seed_labels(
    pages: DataFrame, rules: Mapping[str, str], spam_terms: Sequence[str] = SPAM_TERMS
) -> DataFrame:
    """Generate weak labels (``url``, ``blocked``) for a crawl without manual labels.

    A URL is labelled blocked if a hostname token is a spam term; otherwise it is labelled allowed if a rule allows it.
    Block rules produce no labels because they encode policy, such as unwanted languages, unrelated to lexical features.
    """
    is_spam = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(spam_terms)).cast("array<string>")
    )
    seed_urls = stash_columns(pages, **_url_components()).filter(
        is_spam | (_longest_matching_rule(rules)["verdict"] == ALLOW)
    )
    return seed_urls.select("url", is_spam.alias("blocked"))


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble with statistics per host suffix: crawl share and block-rate lift over the base rate."""

    ensemble: Ensemble
    suffixes: DataFrame


def fit_url_model(
    labelled: DataFrame, pages: DataFrame, boosting: Boosting = Boosting()
) -> UrlModel:
    """Train on all ``labelled`` URLs (``url``, ``blocked``), with suffix frequencies from all ``pages``.

    Rows with null labels are dropped, and duplicate rows add weight. Single-class labels produce a model that always
    predicts that class. With no labels, the model blocks nothing.
    """
    materialize = Workspace(pages.sparkSession).pin
    examples = stash_columns(
        labelled, **_url_components(), blocked=F.col("blocked").cast("boolean")
    ).dropna(subset="blocked")
    base_rate = examples.agg(F.avg(F.col("blocked").cast("int"))).first()[0] or 0.0
    lift = (F.count_if("blocked") - base_rate * F.count("*")) / (
        F.count("*") + _PRIOR_WEIGHT
    )
    suffix_shares = (
        stash_columns(pages, **_url_components())
        .groupBy("suffix")
        .agg((F.count("*") / max(pages.count(), 1)).alias("share"))
    )
    suffix_stats = materialize(
        suffix_shares.join(
            examples.groupBy("suffix").agg(lift.alias("block_lift")), "suffix", "full"
        )
    )
    return UrlModel(
        boosting.fit(
            _with_features(examples, suffix_stats), list(_url_features()), "blocked"
        ),
        suffix_stats,
    )


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each ``url`` as allowed or blocked.

    ``rules`` maps ``domain/path`` to a verdict. A rule matches its domain and all subdomains by path prefix, and the
    longest match takes precedence. If no rule matches, the URL is blocked when ``block_score`` exceeds ``threshold``.
    Adds ``host``, ``path``, ``rule``, ``block_score`` and ``verdict``, overwriting input columns with those names.

    A URL that is null or lacks ``://`` has an empty host and path and falls back to the model. Rows are classified
    independently, so duplicate rows and nulls in other columns are preserved. Empty input produces empty output.
    """
    scored = _with_features(stash_columns(pages, **_url_components()), model.suffixes)
    scored = scored.withColumns(
        {
            "ruling": _longest_matching_rule(rules),
            "block_score": model.ensemble.probability(),
        }
    )
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    classified = scored.withColumns(
        {
            "rule": F.col("ruling.rule"),
            "verdict": F.coalesce("ruling.verdict", model_verdict),
        }
    )
    return restore_columns(
        classified, pages, "host", "path", "rule", "block_score", "verdict"
    )
