"""Text quality classifier trained with positive-unlabelled (PU) learning.

Trusted texts are the positives, and unlabelled web text is a mixture of positives and negatives.
The class prior is estimated first (Garg et al., 2021). The risk on negatives is then the risk on
unlabelled text minus the positives' contribution, clamped at zero (Kiryo et al., 2017).
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, posexplode, xxhash64
from xxhash import xxh3_64_intdigest

from stressledger.llm.tasks import each_value, list_array, split_batches_by_size, utf8
from stressledger.llm.training import sample_by_hash, minimize_with_adam, sigmoid
from stressledger.sources.scratch import materialize

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASS_MASKS = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in (
            string.ascii_uppercase.encode(),
            string.digits.encode(),
            b".,;:",
            b"!?",
            b"#$%&*+<=>@\\^_`{|}~",
            b" \t",
            b"\n",
            bytes(range(0x80, 0x100)),
        )
    ],
    np.float64,
)
_N_STATISTICS = len(_BYTE_CLASS_MASKS) + 6
_N_WORD_BINS = 256
_N_RAMPS = 12
_N_FEATURES = _N_STATISTICS * _N_RAMPS + _N_WORD_BINS

# Sums use fixed-point arithmetic so that results do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-26
_RISK_TOLERANCE = 1e-6
_ROW_BATCH_SIZE = 512

# A BatchAggregator maps feature rows and their fold ids (0 or 1) to an integer array.
# A DatasetAggregator sums a BatchAggregator's output over all unlabelled rows.
BatchAggregator = Callable[[np.ndarray, np.ndarray], np.ndarray]
DatasetAggregator = Callable[[BatchAggregator], np.ndarray]


def _count_hash_occurrences(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return np.diff(
        np.flatnonzero(
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1], [True]])
        )
    )


def extract_raw_features(text: bytes) -> np.ndarray:
    """Return byte-class ratios, repetition ratios, a length feature and hashed word frequencies."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    word_counts = _count_hash_occurrences(word_hashes)
    trigram_counts = _count_hash_occurrences(
        word_hashes[:-2] * 961 + word_hashes[1:-1] * 31 + word_hashes[2:]
    )
    lines = [line for line in text.splitlines() if line]
    # Smooth the denominators so that a single character cannot dominate a very short text.
    n_words = len(word_hashes) + 2
    n_bytes = len(text) + 10
    word_bins = np.bincount(
        (word_hashes % _N_WORD_BINS).astype(np.int64), minlength=_N_WORD_BINS
    )
    features = np.concatenate(
        [
            _BYTE_CLASS_MASKS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes,
            [
                (word_counts - 1).sum() / n_words,
                (word_counts - 1).max() / n_words,
                (trigram_counts - 1).sum() / n_words,
                np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
                (len(lines) - len(set(lines))) / (len(lines) + 1),
                (np.log(n_words) / 16) ** 2,
            ],
            word_bins / n_words,
        ]
    )
    return np.sqrt(features, dtype=np.float32)


def _expand_features(raw_features: np.ndarray) -> np.ndarray:
    """Expand each statistic into a piecewise-linear basis so a linear model can fit nonlinearities."""
    statistics, word_bins = np.hsplit(raw_features, [_N_STATISTICS])
    ramps = (
        statistics[:, :, None] * _N_RAMPS - np.arange(_N_RAMPS, dtype=np.float32)
    ).clip(0, 1)
    return np.hstack([ramps.reshape(-1, _N_STATISTICS * _N_RAMPS), word_bins])


def estimate_prior(
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    aggregator: DatasetAggregator | None = None,
) -> float:
    """Estimate the fraction of positives among the unlabelled rows with best bin estimation.

    A linear discriminant is fitted on each of two folds and scores the held-out fold. Above a
    threshold that only positives reach, the ratio of the unlabelled and trusted tail fractions
    equals the prior. The threshold with the lowest upper confidence bound on that ratio is used.
    If `unlabelled` is only a sample, `aggregator` computes the score histogram over all rows.
    """
    if min(len(trusted), len(unlabelled)) < 2:
        return 1.0
    weights = np.empty((2, trusted.shape[1]))
    for train_fold, holdout_fold in ((0, 1), (1, 0)):
        x_trusted = trusted[train_fold::2]
        x_unlabelled = unlabelled[train_fold::2]
        covariance = np.cov(x_trusted.T, bias=True) + 0.2 * np.cov(
            x_unlabelled.T, bias=True
        )
        ridge = np.diag(x_trusted.var(axis=0) + 1e-3) * 30 / np.sqrt(len(x_trusted))
        weights[holdout_fold] = np.linalg.solve(
            covariance + ridge, x_trusted.mean(axis=0) - x_unlabelled.mean(axis=0)
        )
    thresholds = np.sort((trusted * weights[np.arange(len(trusted)) % 2]).sum(axis=1))

    def compute_histogram(features: np.ndarray, folds: np.ndarray) -> np.ndarray:
        bin_indices = np.searchsorted(
            thresholds, (features * weights[folds]).sum(axis=1), "right"
        )
        return np.bincount(bin_indices, minlength=len(thresholds) + 1)

    counts = (
        aggregator(compute_histogram)
        if aggregator
        else compute_histogram(unlabelled, np.arange(len(unlabelled)) % 2)
    )
    trusted_tail = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    ratios = (1 - counts.cumsum()[:-1] / counts.sum()) / trusted_tail
    std_error = np.sqrt(
        (1 / trusted_tail - 1) * (1 / len(thresholds) + 1 / counts.sum())
    )
    return float(min(ratios[(ratios + 2 * std_error).argmin()], 1))


def _mean_score_and_gradient(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the mean score followed by its gradient. The last weight is the bias."""
    scores = sigmoid(
        features @ weights[:-1].astype(features.dtype) + float(weights[-1])
    )
    derivatives = scores * (1 - scores) / len(features)
    return np.concatenate(
        [[scores.mean(dtype=np.float64)], derivatives @ features, [derivatives.sum()]]
    )


def _global_mean_score_and_gradient(
    aggregator: DatasetAggregator, weights: np.ndarray
) -> np.ndarray:
    def sum_batch(features: np.ndarray, _: np.ndarray) -> np.ndarray:
        scores = sigmoid(
            (features * weights[:-1].astype(features.dtype)).sum(axis=1)
            + float(weights[-1])
        )
        derivatives = scores * (1 - scores) / _FIXED_POINT_UNIT
        terms = np.column_stack(
            [scores / _FIXED_POINT_UNIT, derivatives[:, None] * features, derivatives]
        )
        return np.append(np.rint(terms).sum(axis=0, dtype=np.int64), len(features))

    sums = aggregator(sum_batch)
    return sums[:-1] * _FIXED_POINT_UNIT / sums[-1]


def _minimize_risk(
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    aggregator: DatasetAggregator | None = None,
) -> np.ndarray:
    """Minimize the non-negative PU risk under the sigmoid loss. The last weight is the bias.

    With an `aggregator`, the risk covers the full dataset, and the `unlabelled` sample only
    reduces the number of passes over it. Each step minimizes a surrogate: the sample risk,
    corrected to match the global value and gradient (Jordan et al., 2019). A step that does not
    lower the global risk is retried with more damping.
    """
    weight_decay = np.append(
        np.full(trusted.shape[1], 0.02 / np.sqrt(len(trusted))), 1e-4
    )

    def compute_risk(
        weights: np.ndarray, unlabelled_stats: np.ndarray
    ) -> tuple[float, np.ndarray]:
        positive_stats = prior * _mean_score_and_gradient(trusted, weights)
        loss = (unlabelled_stats[0] > positive_stats[0]) * (
            unlabelled_stats - positive_stats
        ) - positive_stats
        return (
            prior + loss[0] + weight_decay @ weights**2 / 2,
            loss[1:] + weight_decay * weights,
        )

    weights = minimize_with_adam(
        lambda w: compute_risk(w, _mean_score_and_gradient(unlabelled, w))[1],
        len(weight_decay),
        300,
        0.1,
    )
    if aggregator is None:
        return weights

    def compute_surrogate_risk(step: np.ndarray) -> tuple[float, np.ndarray]:
        corrected_stats = (
            _mean_score_and_gradient(unlabelled, weights + step) + correction
        )
        corrected_stats[0] += correction[1:] @ step
        value, gradient = compute_risk(weights + step, corrected_stats)
        return value + damping * step @ step / 2, gradient + damping * step

    global_stats, damping = _global_mean_score_and_gradient(aggregator, weights), 0.0
    while True:
        current_risk, correction = compute_risk(weights, global_stats)[
            0
        ], global_stats - _mean_score_and_gradient(unlabelled, weights)
        step = minimize_with_adam(
            lambda delta: compute_surrogate_risk(delta)[1],
            len(weight_decay),
            steps=300,
            rate=0.01,
        )
        if current_risk - compute_surrogate_risk(step)[0] < _RISK_TOLERANCE:
            return weights
        trial_stats = _global_mean_score_and_gradient(aggregator, weights + step)
        if compute_risk(weights + step, trial_stats)[0] < current_risk:
            weights, global_stats, damping = weights + step, trial_stats, damping / 2
        else:
            damping = 4 * damping + weight_decay[0]


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier over text features, with the estimated fraction of high-quality web text."""

    weights: np.ndarray
    bias: float
    prior: float | None

    def scores(self, raw_features: np.ndarray) -> np.ndarray:
        return sigmoid(
            (_expand_features(raw_features) * self.weights).sum(axis=1) + self.bias
        )


def _featurize_distinct_texts(docs_df: DataFrame) -> DataFrame:
    """Return the hash (`key`) and packed raw features (`values`) of each distinct text."""

    @arrow_udf("binary")
    def pack_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_raw_features(text).tobytes() for text in each_value(texts)],
            pa.binary(),
        )

    text_col = utf8("text")
    return docs_df.select(
        xxhash64(text_col).alias("key"), pack_features(text_col).alias("values")
    ).distinct()


def _unpack_features(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    raw_features = np.frombuffer(b"".join(values.to_pylist()), np.float32)
    return _expand_features(raw_features.reshape(-1, _N_STATISTICS + _N_WORD_BINS))


def _sample_by_key(df: DataFrame, key: Column, max_keys: int) -> DataFrame:
    """Sample rows by key, using a broadcast semi join to avoid shuffling unsampled rows."""
    sampled_keys_df = broadcast(
        sample_by_hash(df.select(key.alias("chosen")), max_keys)
    )
    return df.join(sampled_keys_df, key == col("chosen"), "left_semi")


def _collect_features(features_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = features_df.toArrow().sort_by("key")
    return table["key"].to_numpy(), _unpack_features(table["values"])


def _make_dataset_aggregator(
    features_df: DataFrame, feature_means: np.ndarray, sample_keys: np.ndarray
) -> DatasetAggregator:
    """Return a function that sums a batch aggregator's output over `features_df` in Spark.

    Folds are assigned by position in `sample_keys`, so sampled rows keep their fold from the sample.
    """

    def aggregate(batch_aggregator: BatchAggregator) -> np.ndarray:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = 0
            for batch in batches:
                for start in range(0, len(batch), _ROW_BATCH_SIZE):
                    chunk = batch.slice(start, _ROW_BATCH_SIZE)
                    folds = np.searchsorted(sample_keys, chunk["key"].to_numpy()) % 2
                    sums += batch_aggregator(
                        _unpack_features(chunk["values"]) - feature_means, folds
                    )
            if np.ndim(sums):
                yield pa.record_batch([list_array([sums], np.int64)], ["sums"])

        partial_sums_df = features_df.mapInArrow(
            aggregate_partition, "sums array<bigint>"
        ).select(posexplode("sums"))
        totals_df = partial_sums_df.groupBy("pos").agg(F.sum("col").alias("total"))
        return totals_df.toArrow().sort_by("pos")["total"].to_numpy()

    return aggregate


def fit_quality_model(
    trusted_df: DataFrame, unlabelled_df: DataFrame, max_texts: int = 10_000
) -> QualityModel:
    """Fit a model on at most `max_texts` distinct trusted `text` values and all unlabelled ones.

    If there are more than `max_texts` distinct unlabelled texts, they are aggregated in Spark
    from a materialized feature table. If either input is empty, the returned model scores every
    text 0.5.
    """
    trusted_sample_df = _sample_by_key(
        trusted_df.select("text"), xxhash64(utf8("text")), max_texts
    )
    _, x_trusted = _collect_features(_featurize_distinct_texts(trusted_sample_df))
    if not len(x_trusted) or unlabelled_df.isEmpty():
        return QualityModel(np.zeros(_N_FEATURES), 0.0, None)
    features_df = materialize(_featurize_distinct_texts(unlabelled_df))
    sample_keys, x_unlabelled = _collect_features(
        _sample_by_key(features_df, col("key"), max_texts)
    )
    feature_means = x_trusted.mean(axis=0)
    x_trusted = x_trusted - feature_means
    x_unlabelled = x_unlabelled - feature_means
    aggregator = (
        _make_dataset_aggregator(features_df, feature_means, sample_keys)
        if features_df.count() > len(sample_keys)
        else None
    )
    prior = estimate_prior(x_trusted, x_unlabelled, aggregator)
    *weights, bias = _minimize_risk(x_trusted, x_unlabelled, prior, aggregator)
    return QualityModel(np.array(weights), float(bias - feature_means @ weights), prior)


def score_quality(
    docs_df: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add a quality score from 0 to 1 for each `text`; higher means closer to the trusted texts.

    The score depends only on the full text, and null is scored as an empty string. All rows are
    preserved, including duplicates, as are all columns except an existing `output_col`.
    """

    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches_by_size(batches):
            yield pa.array(
                model.scores(
                    np.stack([extract_raw_features(text) for text in each_value(texts)])
                )
            )

    return docs_df.withColumn(output_col, score_batches(utf8("text")))
