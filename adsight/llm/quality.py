"""A quality classifier made of two compressors.

One zstandard dictionary is trained on good labelled texts and one on bad ones. A text
compresses better with the dictionary of its own kind, so the difference of its two
compressed sizes, as a share of their sum, says which kind it resembles. Short texts say
little and repetitive ones compress too well with either; a logistic model with these two
facts beside the difference, fitted on labelled texts that the dictionaries haven't seen,
turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.llm.compression import PrimedCompressor, pieces, sample_pieces, train_dictionary
from adsight.llm.workers import kept

SAMPLE_PER_CLASS = 4000
DICTIONARY_BYTES = 64 * 1024
MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    bad: bytes
    good: bytes
    weights: tuple[float, ...] = ()
    base: float = 0.5  # score of everything while there is nothing to learn from


def _evidence(model: QualityModel, texts: list[bytes]) -> np.ndarray:
    """For each whole text: constant, relative size difference, the same for short texts
    only, and how well it compresses."""
    bad, good = kept(model, lambda: (PrimedCompressor(model.bad), PrimedCompressor(model.good)))
    rows = np.zeros((len(texts), 4))
    for i, text in enumerate(texts):
        parts = pieces(text)
        with_bad, with_good = sum(map(bad.size, parts)), sum(map(good.size, parts))
        difference = (with_bad - with_good) / (with_bad + with_good)
        rows[i] = (1, 10 * difference, 10 * difference / (1 + len(text) / 200),
                   (with_bad + with_good) / (2 * len(text) + 40))
    return rows


def _logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        chance = _chance(rows, weights)
        slope = rows.T @ (labels - chance) - ridge * weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def _chance(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality", sample_per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Learn from at most ``sample_per_class`` labelled rows of each kind, those with the
    smallest hashed keys: half of them for the dictionaries, half for the calibration.

    NULL texts count as empty; rows with a label other than 0 and 1 are ignored. If a kind
    has no example, every score is the share of good labels (0.5 without any labels).
    """
    known = labels.select(key, F.col(label).cast("int").alias("label"))
    kinds = [known.where(F.col("label") == kind).orderBy(F.xxhash64(key, F.lit("quality")), key).limit(sample_per_class)
             for kind in (0, 1)]
    chosen = F.broadcast(kinds[0].unionByName(kinds[1]))  # bounded by the sample size
    sample = docs.select(key, F.col(text).alias("text")).join(chosen, key).withColumn(
        "calibrates", F.pmod(F.xxhash64(key), F.lit(2)) == 1)
    bad, good = (train_dictionary(sample_pieces(sample.where((F.col("label") == kind) & ~F.col("calibrates"))),
                                  DICTIONARY_BYTES) for kind in (0, 1))
    model = QualityModel(bad, good)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _evidence(model, [t or b"" for t in batch.column(0).to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch.column(1)],
                                             ["evidence", "label"])

    seen = sample.where("calibrates").select(F.col("text").cast("binary"), "label").mapInArrow(
        run, "evidence array<double>, label int").toPandas()
    if seen["label"].nunique() < 2 or not (bad and good):
        share = seen["label"].mean() if len(seen) else 0.5
        return QualityModel(bad, good, base=float(share))
    weights = _logistic(np.stack(seen["evidence"]), seen["label"].to_numpy())
    return QualityModel(bad, good, tuple(map(float, weights)))


def _scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    if not model.weights:
        return np.full(len(texts), model.base)
    return _chance(_evidence(model, [t or b"" for t in texts.to_pylist()]), np.array(model.weights))


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row and ``score``, the chance from 0 to 1 that the
    whole text is good. NULL and empty texts get the same score as each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scores(model, batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names)

    names = [*keep, "score"]
    rows = docs.select(*keep, F.col(text).cast("binary").alias("_text"))
    return rows.mapInArrow(run, docs.select(*keep).withColumn("score", F.lit(0.0)).schema)


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``min_score``."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column(place).cast(pa.binary())) >= min_score))

    return docs.mapInArrow(run, docs.schema)
