"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The labelled sample is split into folds. To avoid target leakage, each fold's features use a lexicon
learned from the other folds only, so the trees see how a lexicon performs on unseen texts. The
trees are trained on all folds but one, which is held out for calibration.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.functions.hints import let
from shelfcast.functions.statistics import total
from shelfcast.llm.arrays import text_chunks
from shelfcast.llm.learning import (
    BoostedTrees,
    TreeSettings,
    sample_labelled_texts,
    sigmoid,
)
from shelfcast.llm.toxicity_features import MILD, STRONG, Lexicon, term_counts
from shelfcast.llm.words import text_features
from shelfcast.operators.joins import unique_column_name
from shelfcast.sources.scratch import materialize

FOLDS = 5
CALIBRATION_FOLD = 0
TEXTS_PER_TASK = 4000

# A learned term must occur in at least this many toxic texts and pass a G-test at p = 0.001.
# Neither threshold scales with the sample, so common languages do not crowd out rare ones' terms.
MIN_TOXIC_TEXTS = 3
MIN_G_STATISTIC = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, boosted trees, and a calibration curve of (raw, calibrated) score points."""

    lexicon: Lexicon
    trees: BoostedTrees
    raw_scores: tuple[float, ...]
    calibrated_scores: tuple[float, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "ToxicityModel":
        """Fit on at most ``settings.max_rows`` documents with ``toxic`` 0 or 1 in ``labels``.

        If there are no toxic examples, the model scores every text as non-toxic.
        """
        sample = sample_labelled_texts(
            docs, labels, "toxic", settings.max_rows, settings.seed
        )
        fold = pmod(xxhash64(lit(settings.seed), "text"), lit(FOLDS))
        sample = materialize(sample.withColumn("fold", fold))
        sample = sample.coalesce(1 + sample.count() // TEXTS_PER_TASK)
        *oof_lexicons, lexicon = _learn_lexicons(sample)
        fold_dfs = (
            sample.filter(col("fold") == fold).select(
                "fold",
                "label",
                text_features(oof_lexicon.features, "text").alias("features"),
            )
            for fold, oof_lexicon in enumerate(oof_lexicons)
        )
        examples = materialize(reduce(DataFrame.union, fold_dfs))
        is_holdout = col("fold") == CALIBRATION_FOLD
        trees = BoostedTrees.fit(examples.filter(~is_holdout), settings)
        score = sigmoid(trees.log_odds("features")).alias("features")
        return cls(
            lexicon,
            trees,
            *_calibrate(examples.filter(is_holdout).select(score, "label"))
        )

    def calibrated(self, raw_score: Column) -> Column:
        """Calibrate a raw score in [0, 1] by linear interpolation along the calibration curve."""
        xs = lit(list(self.raw_scores))
        ys = lit(list(self.calibrated_scores))

        def interpolate(score: Column, idx: Column) -> Column:
            fraction = (score - xs[idx - 1]) / (xs[idx] - xs[idx - 1])
            return ys[idx - 1] + (ys[idx] - ys[idx - 1]) * fraction

        def apply_curve(score: Column) -> Column:
            upper_idx = greatest(F.size(F.filter(xs, lambda x: x < score)), lit(1))
            return let(upper_idx, lambda idx: interpolate(score, idx))

        return least(let(raw_score, apply_curve), lit(1.0))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column to ``docs`` with the probability that each text is toxic.

    The score depends only on the text, so duplicate texts score the same. A null text is scored as
    an empty one, whose features are all 0.
    """
    features_col = unique_column_name("_features", docs)
    features_df = docs.withColumn(
        features_col, text_features(model.lexicon.features, "text")
    )
    score = model.calibrated(sigmoid(model.trees.log_odds(features_col)))
    return features_df.withColumn("toxicity", score).drop(features_col)


def _learn_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Return the out-of-fold lexicon for each fold, followed by the full-sample lexicon."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield from term_counts(
                chunk["text"], chunk["group"].to_numpy(), 2 * FOLDS
            ).to_batches()

    grouped = sample.select("text", (2 * col("fold") + col("label")).alias("group"))
    counts = grouped.mapInArrow(
        count_terms, "length long, term string, group long, n_texts long"
    )
    sums = [
        total(when(col("group") == group, col("n_texts"))) for group in range(2 * FOLDS)
    ]
    terms = counts.filter(col("term") != "").groupBy("length", "term")
    terms = terms.agg(
        array(*sums[0::2]).alias("clean"), array(*sums[1::2]).alias("toxic")
    )
    sizes = Counter(dict(grouped.groupBy("group").count().collect()))

    def lift(held_out_fold: int) -> Column:
        """Return a term's toxic-to-clean frequency ratio, or 0 if it is not significant."""
        folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
        clean, toxic = (
            sum(col(name)[fold] for fold in folds) for name in ("clean", "toxic")
        )
        n_clean, n_toxic = (
            sum(sizes[2 * fold + label] for fold in folds) for label in (0, 1)
        )
        ratio = toxic / max(n_toxic, 1) * n_clean / (clean + 0.5)
        is_significant = (
            _g_statistic((clean, toxic), (n_clean, n_toxic)) >= MIN_G_STATISTIC
        )
        return when((toxic >= MIN_TOXIC_TEXTS) & is_significant, ratio).otherwise(0)

    lifts = terms.select(
        "length", "term", array(*map(lift, range(FOLDS + 1))).alias("lifts")
    )
    selected_terms = lifts.filter(array_max("lifts") >= MILD)
    lexicons = [defaultdict(list) for _ in range(FOLDS + 1)]
    for row, strength in product(selected_terms.collect(), (MILD, STRONG)):
        for lexicon, term_lift in zip(lexicons, row.lifts):
            if term_lift >= strength:
                lexicon[row.length, strength].append(row.term)
    return [Lexicon(dict(lexicon)) for lexicon in lexicons]


def _g_statistic(counts: Sequence[Column], sizes: Sequence[int]) -> Column:
    """Compute the G-test statistic of a term's per-class ``counts`` given the class ``sizes``."""
    pooled_rate = sum(counts) / max(sum(sizes), 1)
    return 2 * sum(
        coalesce(count * log(try_divide(count, pooled_rate * size)), lit(0))
        for count, size in zip(counts, sizes)
    )


def _calibrate(scored_df: DataFrame) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Fit an isotonic curve to raw scores and labels, adding endpoints at 0 and 1."""
    endpoints = scored_df.sparkSession.range(2).select(col("id").cast("double"), "id")
    model = IsotonicRegression().fit(scored_df.union(endpoints).coalesce(1))
    return tuple(model.boundaries.toArray().tolist()), tuple(
        model.predictions.toArray().tolist()
    )
