"""Score document quality with a hierarchical empirical Bayes model.

A logistic regression on surface statistics gives each document's likelihood ratio. Quality rates
are then partially pooled by site: a host's rate of high-quality documents is shrunk towards the
corpus rate, and each path's rate towards its host's. The amount of shrinkage is estimated from the
variance between hosts and between paths. A document's prior is the leave-one-out rate of its path,
which Bayes' rule combines with the likelihood ratio to give the posterior.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    zip_with,
)

from shelfcast.functions.arrays import array_sum
from shelfcast.functions.hints import let
from shelfcast.llm.arrays import is_run_start
from shelfcast.llm.learning import prepare_training_data, sample_labelled_texts, sigmoid
from shelfcast.llm.words import Tokens, text_features
from shelfcast.operators.joins import (
    unique_column_name,
    lookup_join,
    with_group_aggregates,
)
from shelfcast.sources.scratch import materialize

# Each pattern defines a feature: the fraction of a text's tokens that match it.
TOKEN_PATTERNS = {
    "capitals": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "no_letters": r"^\PL+$",
    "digits": r"\pN",
    "symbols": r"[\pS#%&*@\\_{}]",
    "runs_of_marks": r"[\pP\pS]{2}",
    "sentence_ends": r"[\pL\pN][.?!]$",
    "overlong": r"^.{25}",
}

# Prior strength, as a pseudo-count of documents, for a level with no between-group variance.
MAX_PRIOR_STRENGTH = 1e6

# Priors are clipped away from 0 and 1 so that a document's text can still outweigh its site.
MIN_PRIOR = 1e-3


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model and the ``base_rate`` of positives in its training data."""

    weights: tuple[float, ...]
    intercept: float
    base_rate: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = 40_000, seed: int = 0
    ) -> "QualityClassifier":
        """Train on at most ``max_rows`` documents that have a ``quality`` of 0 or 1 in ``labels``.

        If either class is missing, the model is intercept-only: every text gets the smoothed base
        rate, which is 0.5 when there are no examples at all.
        """
        sample = sample_labelled_texts(docs, labels, "quality", max_rows, seed)
        examples = materialize(
            sample.select(_features("text").alias("features"), "label")
        )
        n_rows, n_positive = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        base_rate = (n_positive + 1) / (n_rows + 2)
        if n_positive in (0, n_rows):
            return cls((), log(base_rate / (1 - base_rate)), base_rate)

        # Skip standardization: all features are fractions, so one penalty suits them all and rare
        # features are not amplified.
        estimator = LogisticRegression(
            regParam=1e-4, standardization=False, maxIter=60, tol=1e-5
        )
        model = estimator.fit(prepare_training_data(examples))
        return cls(
            tuple(model.coefficients.toArray().tolist()), model.intercept, base_rate
        )

    def log_odds(self, text: Column | str) -> Column:
        """Return the log odds that a document is high quality, based on its text alone."""
        if not self.weights:
            return lit(self.intercept)
        terms = zip_with(_features(text), lit(list(self.weights)), lambda x, w: x * w)
        return array_sum(terms) + self.intercept


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each document's probability of being high quality, given its ``host`` and ``path``.

    Adds ``text_score`` (the classifier alone), ``host_prior`` and ``path_prior`` (the shrinkage
    estimates), ``quality`` (the posterior) and ``keep`` (``quality >= threshold``).

    Null hosts and paths are grouped like any other value. Null and blank texts score 0 and are
    excluded from site statistics. Ids do not affect scores, and duplicate rows are each counted.
    """
    scored, scores_col = _with_quality_scores(docs, classifier, host, path)
    scores = {
        name: col(scores_col)[name] for name in scored.schema[scores_col].dataType.names
    }
    return scored.withColumns({**scores, "keep": scores["quality"] >= threshold}).drop(
        scores_col
    )


def filter_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``keep``, preserving the input schema."""
    scored, scores_col = _with_quality_scores(docs, classifier, host, path)
    return scored.filter(col(scores_col)["quality"] >= threshold).drop(scores_col)


def _features(text: Column | str) -> Column:
    return text_features(_surface_statistics, text)


def _surface_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    tokens = Tokens(texts)
    doc_token_keys = tokens.owners * len(tokens.forms) + tokens.codes
    n_distinct = tokens.count(is_run_start(np.sort(doc_token_keys)))
    return {
        **tokens.shares_matching(TOKEN_PATTERNS),
        "single_characters": tokens.share(
            tokens.each(pc.utf8_length(tokens.forms)) == 1
        ),
        "stutters": tokens.share(~is_run_start(doc_token_keys)),
        "repetitiveness": 1 - np.log(n_distinct + 2) / np.log(tokens.counts + 2),
    }


def _with_quality_scores(
    docs: DataFrame, classifier: QualityClassifier, host: Column, path: Column
) -> tuple[DataFrame, str]:
    """Add a struct column of scores to ``docs`` and return the DataFrame and that column's name.

    Texts are scored twice, once for the site aggregates and once per document, to avoid shuffling
    or persisting them.
    """
    site_col, totals_col, scores_col = (
        unique_column_name(prefix, docs) for prefix in ("_site", "_totals", "_verdict")
    )
    with_site = docs.withColumn(
        site_col, struct(host.alias("host"), path.alias("path"))
    )
    has_text = coalesce(col("text").rlike(r"(?U)\S"), lit(False))
    log_odds = classifier.log_odds("text")
    site_totals = _site_totals(
        with_site.filter(has_text).select(site_col, log_odds).toDF("site", "log_odds")
    )
    corpus_rate, host_strength, path_strength = _fit_priors(site_totals)

    def compute_scores(log_odds: Column) -> Column:
        text_score = when(has_text, sigmoid(log_odds)).otherwise(0.0)

        def shrink_rate(level: str, prior_mean: Column, strength: float) -> Column:
            n_others = coalesce(col(totals_col)[f"{level}_n"], lit(0)) - has_text.cast(
                "int"
            )
            other_positives = (
                coalesce(col(totals_col)[f"{level}_good"], lit(0.0)) - text_score
            )
            return (other_positives + strength * prior_mean) / (n_others + strength)

        host_prior = shrink_rate("host", lit(corpus_rate), host_strength)
        path_prior = shrink_rate("path", host_prior, path_strength)
        log_likelihood_ratio = log_odds - _log_odds(lit(classifier.base_rate))
        quality = when(
            has_text, sigmoid(log_likelihood_ratio + _log_odds(path_prior))
        ).otherwise(0.0)
        return struct(
            text_score.alias("text_score"),
            host_prior.alias("host_prior"),
            path_prior.alias("path_prior"),
            quality.alias("quality"),
        )

    site_lookup = site_totals.select(
        "site", struct("host_n", "host_good", "path_n", "path_good")
    )
    joined = lookup_join(
        with_site,
        site_lookup.toDF(site_col, totals_col),
        [site_col],
        spread_by="doc_id",
    )
    return (
        joined.withColumn(scores_col, let(log_odds, compute_scores)).drop(
            site_col, totals_col
        ),
        scores_col,
    )


def _log_odds(rate: Column) -> Column:
    clipped = least(greatest(rate, lit(MIN_PRIOR)), lit(1 - MIN_PRIOR))
    return F.log(clipped / (1 - clipped))


def _site_totals(scored: DataFrame) -> DataFrame:
    """Compute the document count and expected high-quality count for each path and its host."""
    path_totals = scored.groupBy("site").agg(
        count("*").alias("path_n"), F.sum(sigmoid(col("log_odds"))).alias("path_good")
    )
    path_totals = materialize(path_totals.withColumn("host", struct("site.host")))
    return materialize(
        with_group_aggregates(
            path_totals,
            ["host"],
            spread_by="site",
            host_n=(F.sum, "path_n"),
            host_good=(F.sum, "path_good"),
        )
    )


def _fit_priors(site_totals: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus rate and the host and path beta prior strengths by method of moments."""
    path_n = col("path_n").cast("double")
    host_n = col("host_n").cast("double")
    path_rate = col("path_good") / path_n
    host_rate = col("host_good") / host_n
    stats = site_totals.agg(
        F.sum(path_n).alias("n"),
        F.sum("path_good").alias("good"),
        count("*").alias("n_paths"),
        F.round(F.sum(path_n / host_n)).alias("n_hosts"),
        F.sum(path_n * host_rate * host_rate).alias("host_squares"),
        F.sum(path_n * host_n).alias("host_size_squares"),
        F.sum(path_n * F.pow(path_rate - host_rate, 2)).alias("path_spread"),
        F.sum(path_n - path_n * path_n / host_n).alias("path_size"),
    ).first()
    if not stats.n:
        return 0.5, MAX_PRIOR_STRENGTH, MAX_PRIOR_STRENGTH
    corpus_rate = stats.good / stats.n
    host_strength = _estimate_prior_strength(
        spread=stats.host_squares - stats.n * corpus_rate**2,
        variance=corpus_rate * (1 - corpus_rate),
        freedom=stats.n_hosts - 1,
        size=stats.n - stats.host_size_squares / stats.n,
    )
    path_strength = _estimate_prior_strength(
        spread=stats.path_spread,
        variance=(stats.good - stats.host_squares) / stats.n,
        freedom=stats.n_paths - stats.n_hosts,
        size=stats.path_size,
    )
    return corpus_rate, host_strength, path_strength


def _estimate_prior_strength(
    spread: float, variance: float, freedom: float, size: float
) -> float:
    """Estimate the strength ``s`` of a beta prior from the variation between group rates.

    ``spread`` is the size-weighted sum of squared deviations of the rates, and ``freedom`` is its
    degrees of freedom. The expected value of ``spread`` is
    ``variance * (freedom + (size - freedom) / (s + 1))``.
    """
    overdispersion = spread - variance * freedom
    if overdispersion <= 0 or freedom < 1 or size - freedom < 0.5:
        return MAX_PRIOR_STRENGTH
    return min(
        max(variance * (size - freedom) / overdispersion - 1, 1.0), MAX_PRIOR_STRENGTH
    )
