"""Score document quality using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition sums
the normal equations of its labelled rows, so the fit uses all labels while only one small matrix is
collected to the driver. Isotonic regression on leave-one-out scores then calibrates the scores as
probabilities.

Scores depend only on the text; null text is scored as an empty string. Rows with a null id or label
are excluded from training, and multiple labels for an id are averaged. Without any labels, every
text scores 1. Duplicate rows are scored individually, other columns are ignored, and empty input
produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, count, stddev_pop

from bankfolio.llm.buffers import list_column, slice_by_bytes
from bankfolio.llm.fitting import Isotonic
from bankfolio.llm.frames import (
    SLICE_BYTES,
    prepare_for_python_workers,
    map_texts,
    text_of,
    find_skewed_keys,
)
from bankfolio.llm.text_statistics import STATISTICS, compute_text_statistics
from bankfolio.operators.skew import lookup_join
from bankfolio.sources.scratch import materialize

THRESHOLD = 0.3
_BLOCK_ROWS = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose dot product approximates a Gaussian kernel, followed by an intercept term."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, length_scales: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        samples = np.random.default_rng(seed).standard_normal(
            (len(centre), num_features // 2)
        )
        return cls(centre, samples / length_scales[:, None])

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Maps text statistics to the probability that a text is high quality."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Isotonic

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return self.calibration(self.features(statistics) @ self.weights)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_column(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = batch.slice(start, _BLOCK_ROWS)
            yield _to_matrix(block["statistics"]), block["label"].to_numpy()


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Compute and materialize (`doc_id`, `statistics`) in a single pass over the texts."""

    def compute_batch(texts: pa.Array) -> list[pa.Array]:
        return [_to_list_array(compute_text_statistics(texts))]

    return materialize(
        map_texts(docs, ["doc_id"], text_of(), compute_batch, "statistics array<float>")
    )


def _normal_equations(examples: DataFrame, feature_map: FourierFeatures) -> np.ndarray:
    """Compute [Z'Z | Z'y] by summing within partitions, then merging the sums by matrix row."""
    shape = (feature_map.width, feature_map.width + 1)

    def to_batch(row_indices: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"row": row_indices, "sums": _to_list_array(sums[row_indices])}
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for statistics, labels in _iter_blocks(batches):
            features = feature_map(statistics)
            sums += features.T @ np.column_stack([features, labels])
        yield to_batch(np.flatnonzero(sums.any(axis=1)), sums)

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            batch_sums = batch["sums"].flatten().to_numpy().reshape(-1, shape[1])
            np.add.at(sums, batch["row"].to_numpy(), batch_sums)
        yield to_batch(np.flatnonzero(sums.any(axis=1)), sums)

    schema = "row long, sums array<double>"
    # The matrix is larger than a small partition, so coalesce to shuffle only one per core.
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    partial_sums = examples.coalesce(num_cores).mapInArrow(sum_partition, schema)
    total = np.zeros(shape)
    for row, sums in (
        partial_sums.repartition("row").mapInArrow(merge_sums, schema).collect()
    ):
        total[row] = sums
    return total


def _calibrate(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> Isotonic:
    """Fit an isotonic calibration on the ridge model's leave-one-out scores."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for statistics, labels in _iter_blocks(batches):
            features = feature_map(statistics)
            leverage = ((features @ gram_inverse) * features).sum(axis=1)
            scores = (features @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch(
                {"score": scores.clip(-1, 2).round(3), "label": labels}
            )

    # Clipping and rounding limit the collected result to 3,001 bins.
    scored = examples.mapInArrow(score_leave_one_out, "score double, label double")
    return Isotonic.fit(
        scored.groupBy("score").agg(count("*"), F.sum("label")).collect()
    )


def fit_quality(
    doc_stats: DataFrame,
    labels: DataFrame,
    num_features: int = 384,
    bandwidth: float = 5.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on `compute_document_statistics` output and 0/1 (`doc_id`, `quality`) labels.

    `bandwidth` is the kernel's length scale, in standard deviations of each statistic.
    """
    targets = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    labelled = lookup_join(
        doc_stats, targets, ["doc_id"], hot=find_skewed_keys(doc_stats, "doc_id")
    )
    examples = materialize(labelled.select("statistics", "label"))
    columns = [col("statistics")[index] for index in range(len(STATISTICS))]
    num_examples, means, stddevs = examples.agg(
        count("*"), array(*map(avg, columns)), array(*map(stddev_pop, columns))
    ).first()
    # Round to remove summation-order noise; floor the scale to stabilize near-constant statistics.
    centre, scale = np.nan_to_num(np.array([means, stddevs], float)).round(6)
    feature_map = FourierFeatures.draw(
        centre, bandwidth * scale.clip(0.02), num_features, seed
    )
    if not num_examples:
        return QualityModel(
            feature_map, np.zeros(feature_map.width), Isotonic.fit([(0, 1, 1)])
        )
    equations = _normal_equations(examples, feature_map)
    gram_inverse = np.linalg.inv(equations[:, :-1] + ridge * np.eye(feature_map.width))
    weights = gram_inverse @ equations[:, -1]
    return QualityModel(
        feature_map, weights, _calibrate(examples, feature_map, weights, gram_inverse)
    )


def score_quality(
    doc_stats: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score` >= `threshold`) for each document."""

    @arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model(_to_matrix(statistics)))

    scored = doc_stats.select("doc_id", score("statistics").alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, preserving all columns."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model(compute_text_statistics(texts[chunk]))
            for chunk in slice_by_bytes(texts, SLICE_BYTES)
        ]
        return pa.array(np.concatenate([[], *scores]))

    return prepare_for_python_workers(docs).filter(score(text_of()) >= threshold)
