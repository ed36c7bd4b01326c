"""A document quality filter trained on pairwise preferences with the Bradley-Terry model (1952).

A document's raw score (``merit``) is a weighted sum of its text features. The probability that one document is
preferred to another is the sigmoid of their score difference. This gives a ranking but no cutoff, so the filter
threshold is a quantile of the raw scores across the whole corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from overpaint.functions.arrow import to_arrow, to_numpy
from overpaint.functions.losses import sigmoid
from overpaint.llm.quality_features import (
    NUM_STATISTICS,
    VOCABULARY_BINS,
    extract_text_features,
)
from overpaint.llm.texts import decoded, map_texts
from overpaint.operators.ranking import first_per_group
from overpaint.runtime import materialize

# Raw scores are quantized to the step and clipped to the limit, which bounds the size of their exact histogram.
_MERIT_STEP, _MERIT_LIMIT = 2**-10, 64
# Clip z-scores so that a single outlier feature cannot determine a document's rank.
_MAX_Z_SCORE = 6


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with a centre, scale and weight for each feature."""

    centres: np.ndarray
    scales: np.ndarray
    weights: np.ndarray

    def standardize(self, features: np.ndarray) -> np.ndarray:
        """Centre, scale and clip the features in place."""
        features -= self.centres
        features /= self.scales
        return features.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE, out=features)

    def merit(self, text: Column | str) -> Column:
        """Compute the raw score of the full text, independently of other rows. Null is treated as empty text."""

        def score_batch(texts: list[bytes]) -> np.ndarray:
            scores = (
                self.standardize(extract_text_features(decoded(texts))) * self.weights
            ).sum(axis=1)
            return (np.round(scores / _MERIT_STEP) * _MERIT_STEP).clip(
                -_MERIT_LIMIT, _MERIT_LIMIT
            )

        return map_texts(score_batch, "double", text)


@dataclass(frozen=True)
class QualityThreshold:
    """The minimum raw score to keep a document, the fraction of the corpus below it, and the calibration slope."""

    merit: float
    rejected_share: float
    slope: float

    def score(self, raw_score: Column) -> Column:
        """Map a raw score to the range 0 to 1 with a sigmoid that equals 0.5 at the threshold."""
        return 1 / (1 + F.exp(self.slope * (self.merit - raw_score)))


def build_preference_pairs(
    labels: DataFrame,
    label: str = "quality",
    *,
    max_per_class: int = 10_000,
    pairs_per_doc: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Build ``winner, loser`` pairs from documents labelled 1 and 0, for corpora without preference data.

    Samples at most ``max_per_class`` documents per label by a hash of ``doc_id``. Each is paired with at least
    ``pairs_per_doc`` documents of the other label, if that many exist. Other labels and null IDs are ignored.
    """
    sort_keys = (F.xxhash64(F.lit(seed), "doc_id"), "doc_id")

    def sample_class(label_value: int, alias: str) -> tuple[DataFrame, int]:
        doc_ids = (
            labels.filter(F.col(label) == label_value)
            .select("doc_id")
            .dropna()
            .distinct()
        )
        sample = doc_ids.orderBy(*sort_keys).limit(max_per_class)
        row_index = (
            F.row_number().over(
                Window.partitionBy(F.lit(label_value)).orderBy(*sort_keys)
            )
            - 1
        )
        indexed_df = materialize(
            sample.select(
                F.col("doc_id").alias(alias), row_index.alias(f"{alias}_place")
            )
        )
        return indexed_df, indexed_df.count()

    (winners, winner_count), (losers, loser_count) = sample_class(
        1, "winner"
    ), sample_class(0, "loser")
    pair_indices = labels.sparkSession.range(
        max(winner_count, loser_count) * pairs_per_doc
    ).selectExpr(
        f"(id div {pairs_per_doc}) % {max(winner_count, 1)} as winner_place",
        f"(id div {pairs_per_doc} + id % {pairs_per_doc}) % {max(loser_count, 1)} as loser_place",
    )
    pairs = pair_indices.join(F.broadcast(winners), "winner_place").join(
        F.broadcast(losers), "loser_place"
    )
    return pairs.select("winner", "loser")


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    max_pairs: int = 80_000,
    l2_penalty: float = 1e-3,
    steps: int = 200,
    seed: int = 42,
) -> Ranker:
    """Fit a ranker by minimising logistic loss on the feature differences of ``winner, loser`` key pairs.

    Samples at most ``max_pairs`` pairs by hash and collects features to the driver for only their documents. Pairs with
    an unmatched or null key are ignored, and duplicate keys use their first text in sort order. If there are no valid
    pairs, all raw scores are 0.
    """
    sort_keys = (F.xxhash64(F.lit(seed), "winner", "loser"), "winner", "loser")
    sample = materialize(
        preferences.select("winner", "loser")
        .dropna()
        .orderBy(*sort_keys)
        .limit(max_pairs)
    )
    doc_ids = F.broadcast(
        sample.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
    )
    texts = documents.select(
        F.col(key).alias("doc_id"), F.col(text).alias("text")
    ).join(doc_ids, "doc_id", "left_semi")
    features_col = map_texts(_half_precision_features, "binary", "text").alias(
        "features"
    )
    examples = (
        first_per_group(texts, ["doc_id"], ["text"])
        .select("doc_id", features_col)
        .toArrow()
        .sort_by("doc_id")
    )

    pairs = sample.toArrow().sort_by([("winner", "ascending"), ("loser", "ascending")])
    indices = np.array(
        [
            pc.index_in(ids, examples["doc_id"]).fill_null(-1).to_numpy()
            for ids in pairs.columns
        ],
        int,
    )
    winners, losers = indices[:, (indices >= 0).all(axis=0)]
    centres, scales = (
        np.full(NUM_STATISTICS + VOCABULARY_BINS, value, np.float32) for value in (0, 1)
    )
    ranker = Ranker(centres, scales, np.zeros(len(centres)))
    if len(winners):
        features = to_numpy(examples["features"]).view(np.float16).astype(np.float32)
        centres[:NUM_STATISTICS] = features[:, :NUM_STATISTICS].mean(axis=0)
        scales[:NUM_STATISTICS] = np.maximum(
            features[:, :NUM_STATISTICS].std(axis=0), 0.02
        )
        ranker.weights[:] = _fit_pairwise_weights(
            ranker.standardize(features), winners, losers, l2_penalty, steps
        )
    return ranker


def find_quality_threshold(
    scored_df: DataFrame,
    label: Column | None = None,
    rejected_share: float | None = None,
) -> QualityThreshold:
    """Find the rejection threshold as a quantile of the ``merit`` column over all rows.

    ``rejected_share`` defaults to the expected fraction of low-quality documents. Rows with a ``label`` of 0 or 1
    calibrate raw scores to a probability of low quality, which is averaged over all rows, so a corpus that is cleaner
    than its labelled subset has a lower rejection rate. This default rejects nothing unless both labels are present.
    Tied scores are kept or rejected together, whichever comes closer to the target fraction.
    """
    label = F.lit(None) if label is None else label
    grouped = scored_df.filter("merit is not null").groupBy("merit")
    histogram = grouped.agg(
        F.count("*"), F.count_if(label == 0), F.count_if(label == 1)
    ).collect()
    if not histogram:
        return QualityThreshold(0.0, 0.0, 1.0)
    scores, counts, neg_counts, pos_counts = np.array(sorted(histogram), float).T
    if neg_counts.any() and pos_counts.any():
        slope, intercept = _fit_platt_scaling(scores, neg_counts, pos_counts)
        expected_share = counts @ sigmoid(-slope * scores - intercept) / counts.sum()
    else:
        slope, expected_share = 1.0, 0.0
    cdf = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
    cutoff = np.argmin(
        np.abs(cdf - (expected_share if rejected_share is None else rejected_share))
    )
    edges = np.concatenate([[scores[0] - 2], scores, [scores[-1] + 2]])
    return QualityThreshold(
        float(edges[cutoff : cutoff + 2].mean()),
        float(cdf[cutoff]),
        float(np.clip(slope, 0.1, 2)),
    )


def _half_precision_features(texts: list[bytes]) -> pa.Array:
    return to_arrow(
        extract_text_features(decoded(texts)).astype(np.float16).view(np.uint8)
    )


def _fit_pairwise_weights(
    features: np.ndarray,
    winners: np.ndarray,
    losers: np.ndarray,
    l2_penalty: float,
    steps: int,
) -> np.ndarray:
    """Fit weights with full-batch Adam, summing gradients per document to avoid materializing feature differences."""
    weights, moment1, moment2 = np.zeros((3, features.shape[1]), np.float32)
    for step in range(1, steps + 1):
        scores = features @ weights
        pair_grad = sigmoid(scores[losers] - scores[winners]) / len(winners)
        score_grad = np.bincount(losers, pair_grad, len(features)) - np.bincount(
            winners, pair_grad, len(features)
        )
        weight_grad = score_grad.astype(np.float32) @ features + l2_penalty * weights
        moment1 += 0.1 * (weight_grad - moment1)
        moment2 += 0.01 * (weight_grad**2 - moment2)
        learning_rate = 0.1 * (1 - (step - 1) / steps)
        weights -= (
            learning_rate
            * (moment1 / (1 - 0.9**step))
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-6)
        )
    return weights


def _fit_platt_scaling(
    scores: np.ndarray, neg_counts: np.ndarray, pos_counts: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept of a logistic calibration curve by Newton's method on Platt's smoothed targets."""
    counts = neg_counts + pos_counts
    inputs = np.column_stack([scores, np.ones(len(scores))])
    targets = pos_counts * (pos_counts.sum() + 1) / (
        pos_counts.sum() + 2
    ) + neg_counts / (neg_counts.sum() + 2)

    def loss(params: np.ndarray) -> float:
        return counts @ np.logaddexp(0, inputs @ params) - targets @ (inputs @ params)

    params = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(inputs @ params)
        hessian = (
            inputs.T * counts * probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        direction = np.linalg.solve(
            hessian, (targets - counts * probabilities) @ inputs
        )
        params = min(
            (params + step_size * direction for step_size in (1, 0.5, 0.1, 0)), key=loss
        )
    return params
