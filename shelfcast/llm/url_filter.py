"""Allow or block URLs by rule, falling back to boosted trees over URL features.

Parsing, features, statistics and scoring all use Spark SQL functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    log2,
    lower,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from shelfcast.functions.hints import let
from shelfcast.llm.learning import BoostedTrees, TreeSettings, bounded_sample, sigmoid
from shelfcast.operators.joins import unique_column_name, lookup_join
from shelfcast.sources.scratch import materialize

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Weight, in URLs, of the prior that smooths each suffix's block rate towards the overall rate.
SUFFIX_PRIOR_URLS = 20
SUFFIX_FOLDS = 5


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block") or not self.host:
            raise ValueError(f"{self} must allow or block a host")


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return translate(
        _url_part(url, HOST_AND_PATH_PATTERN, 1), UPPER_CASE, UPPER_CASE.lower()
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, HOST_AND_PATH_PATTERN, 2)


def match_rule(url: Column | str, rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` (host and path) and ``verdict`` of the longest matching rule, or null.

    Ties are broken by the longer host, then by preferring block over allow.
    """

    def find_longest_match(parts: Column) -> Column:
        matches = [
            when(
                parts["host"].endswith(f".{rule.host}")
                & parts["path"].startswith(rule.path),
                struct(lit(rule.host + rule.path), lit(rule.verdict)),
            )
            for rule in sorted(rules, key=_precedence, reverse=True)
        ]
        return coalesce(*matches, lit(None)).cast(
            "struct<rule: string, verdict: string>"
        )

    dotted_host = concat(lit("."), url_host(url))
    return let(
        struct(dotted_host.alias("host"), url_path(url).alias("path")),
        find_longest_match,
    )


def lexical_features(url: Column | str) -> dict[str, Column]:
    """Compute lengths, depths, character ratios, entropies and parameter counts (0 if null)."""
    full_url = coalesce(url, lit(""))
    host = url_host(url)
    path = url_path(url)
    query = _url_part(url, r"^[^?#]*\?([^#]*)", 1)

    def count(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def ratio(text: Column, pattern: str) -> Column:
        return count(text, pattern) / greatest(length(text), lit(1))

    return {
        "length": length(full_url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count(host, "[^.]+"),
        "path_depth": count(path, "[^/]+"),
        "host_hyphens": count(host, "-"),
        "digit_ratio": ratio(full_url, "[0-9]"),
        "host_digit_ratio": ratio(host, "[0-9]"),
        "escape_ratio": ratio(full_url, "%[0-9A-Fa-f]{2}"),
        "entropy": _entropy(full_url),
        "host_entropy": _entropy(host),
        "parameters": count(query, "[^&]+"),
        "tracking_parameters": count(query, "(?:^|&)(?:utm_[a-z]+|ref|gclid|fbclid)="),
    }


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees over a URL's lexical features and the block rates of its suffixes.

    ``suffix_rates`` has the ``kind``, ``suffix`` hash and ``rate`` of every labelled suffix.
    """

    trees: BoostedTrees
    suffix_rates: DataFrame
    base_rate: float

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "UrlModel":
        """Fit on the distinct URLs of ``labelled_df``, labelled by a boolean ``blocked`` column.

        Suffix rates use all URLs; the trees are trained on at most ``settings.max_rows``.
        Rows with a null in either column are ignored, and conflicting labels resolve to blocked.
        If there are no examples, the model allows everything. Training examples use out-of-fold
        suffix rates to avoid target leakage.
        """
        urls = labelled_df.select(
            "url", col("blocked").cast("int").alias("label")
        ).dropna()
        urls = materialize(urls.groupBy("url").agg(F.max("label").alias("label")))
        urls = urls.withColumn("fold", pmod(F.hash("url"), lit(SUFFIX_FOLDS)))
        sample = materialize(
            bounded_sample(urls, "url", settings.max_rows, settings.seed)
        )
        base_rate = urls.agg(avg("label")).first()[0] or 0.0

        def rate(n_blocked: Column, n_urls: Column) -> Column:
            smoothed = (n_blocked + SUFFIX_PRIOR_URLS * base_rate) / (
                n_urls + SUFFIX_PRIOR_URLS
            )
            return smoothed.alias("rate")

        def oof_sum(col_name: str) -> Column:
            return F.sum(col_name).over(Window.partitionBy("suffix")) - col(col_name)

        counts = materialize(
            urls.select(
                "*", posexplode(array(*_suffix_hashes("url"))).alias("kind", "suffix")
            )
            .groupBy("kind", "suffix", "fold")
            .agg(F.sum("label").alias("n_blocked"), F.count("*").alias("n_urls"))
        )
        rates = counts.groupBy("kind", "suffix").agg(
            rate(F.sum("n_blocked"), F.sum("n_urls"))
        )
        oof_rates = counts.select(
            "kind",
            xxhash64("suffix", "fold"),
            rate(oof_sum("n_blocked"), oof_sum("n_urls")),
        )
        join_keys = [xxhash64(suffix, "fold") for suffix in _suffix_hashes("url")]
        examples = _with_features(
            sample, "features", join_keys, materialize(oof_rates), base_rate
        )
        trees = BoostedTrees.fit(
            materialize(examples.select("features", "label")), settings
        )
        return cls(trees, materialize(rates), base_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``verdict`` column, ``allow`` or ``block``, for each ``url`` in ``pages``.

    Also adds ``host``, ``path``, the model's ``block_score`` in [0, 1], and the matching ``rule``,
    if any. If no rule matches, URLs scoring at least ``threshold`` are blocked. A URL that is null
    or has no ``://`` has an empty host and path, matches no rule, and falls back to the model. Rows
    are classified independently, so duplicate URLs get the same result.
    """
    features_col = unique_column_name("_features", pages)
    suffixes = _suffix_hashes("url")
    features_df = _with_features(
        pages, features_col, suffixes, model.suffix_rates, model.base_rate
    )
    scored_df = features_df.withColumns(
        {
            "host": url_host("url"),
            "path": url_path("url"),
            "rule": match_rule("url", rules),
            "block_score": sigmoid(model.trees.log_odds(features_col)),
        }
    )
    model_verdict = when(col("block_score") >= threshold, "block").otherwise("allow")
    result_cols = {
        "rule": col("rule.rule"),
        "verdict": coalesce("rule.verdict", model_verdict),
    }
    return scored_df.withColumns(result_cols).drop(features_col)


def _url_part(url: Column | str, pattern: str, group: int) -> Column:
    return coalesce(regexp_extract(url, pattern, group), lit(""))


def _precedence(rule: Rule) -> tuple:
    return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a text's characters, in bits."""

    def compute_entropy(text: Column) -> Column:
        def add_term(acc: Column, character: Column) -> Column:
            probability = 1 - length(replace(text, character)) / length(text)
            return acc - probability * log2(probability)

        characters = array_distinct(split(text, ""))
        return when(text != "", aggregate(characters, lit(0.0), add_term)).otherwise(
            0.0
        )

    return let(text, compute_entropy)


def _suffix_hashes(url: Column | str) -> list[Column]:
    """Hash the host's last one, two and three labels, and the path's file extension."""
    file_name = substring_index(url_path(url), "/", -1)
    extension = when(
        file_name.contains("."), lower(substring_index(file_name, ".", -1))
    )
    suffixes = [
        *(substring_index(url_host(url), ".", -depth) for depth in (1, 2, 3)),
        extension,
    ]
    return [xxhash64(lit(kind), suffix) for kind, suffix in enumerate(suffixes)]


def _with_features(
    df: DataFrame,
    output_col: str,
    join_keys: list[Column],
    rates: DataFrame,
    default_rate: float,
) -> DataFrame:
    """Add the feature array ``output_col``: the lexical features, then one rate per join key.

    Each key is joined only to the rates of its own kind, so a kind with few suffixes is broadcast
    regardless of the number of hosts.
    """
    temp_cols = []
    features = list(lexical_features("url").values())
    for kind, join_key in enumerate(join_keys):
        key, rate = (
            unique_column_name(f"_{stem}_{kind}", df) for stem in ("suffix", "rate")
        )
        lookup_df = rates.filter(col("kind") == kind).drop("kind").toDF(key, rate)
        df = lookup_join(
            df.withColumn(key, join_key), lookup_df, [key], spread_by="url"
        )
        temp_cols += [key, rate]
        features.append(coalesce(rate, lit(default_rate)))
    return df.withColumn(output_col, array(*features).cast("array<double>")).drop(
        *temp_cols
    )
