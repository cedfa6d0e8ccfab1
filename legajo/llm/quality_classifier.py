"""Document quality by a factorisation machine.

Features are hashed word frequencies and figures of a text's structure.  The machine scores every
pair of features through low-rank factors; since the sum over pairs of ``<v_i, v_j> x_i x_j`` is
half of ``|sum v_i x_i|^2 - sum |v_i x_i|^2``, a score costs time linear in the features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legajo.llm.shingles import joined_texts, text_buffer, word_hashes
from legajo.llm.tables import read_corpus_table, small_batches, text_slices

WORD_BUCKETS = 1024
FACTORS = 8
# The machine is fitted on at most this many labelled documents, drawn by hash of their id.
TRAINING_DOCUMENTS = 8_000
THRESHOLD = 0.3
# Texts whose features are held at once, over a thousand numbers each.
SLICE_ROWS = 512

_KINDS = np.zeros((4, 256), dtype=np.float32)
_KINDS[0, ord("A"):ord("Z") + 1] = 1
_KINDS[1, ord("0"):ord("9") + 1] = 1
_KINDS[2, [c for c in range(33, 127) if not chr(c).isalnum()]] = 1
_KINDS[3, 128:] = 1


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of word frequencies and structure figures for each text; null is empty."""
    data, offsets = joined_texts(texts)
    hashes, start, end, first = word_hashes(data, offsets)
    words, n = np.diff(first), len(texts)
    doc = np.repeat(np.arange(n), words)
    bucket = (hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int64)
    counts = np.bincount(doc * WORD_BUCKETS + bucket, minlength=n * WORD_BUCKETS).reshape(n, WORD_BUCKETS)
    total = np.maximum(words, 1)[:, None]
    raw, cuts = text_buffer(texts)
    lines = _sums((raw == 10).astype(np.float32), cuts)
    size = np.maximum(np.diff(cuts), 1)
    letters = np.bincount(doc, weights=end - start, minlength=n)
    again = np.bincount(doc[1:][(hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])], minlength=n)
    figures = np.column_stack([
        np.log1p(words), np.log1p(lines), np.log1p(words / (lines + 1)), letters / total[:, 0] / 10,
        (counts > 0).sum(1) / np.minimum(total[:, 0], WORD_BUCKETS), counts.max(1, initial=0) / total[:, 0],
        again / total[:, 0],
        *(_sums(kind[raw], cuts) / size for kind in _KINDS)])
    return np.concatenate([np.sqrt(counts / total), figures], axis=1).astype(np.float32)


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[cuts[1:]] - total[cuts[:-1]]


@dataclass
class FactorisationMachine:
    """Weights of a factorisation machine over standardised features."""
    mean: np.ndarray
    scale: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        x = (features - self.mean) / self.scale
        return _sigmoid(self._margin(x))

    def _margin(self, x: np.ndarray) -> np.ndarray:
        sums = x @ self.factors
        return self.bias + x @ self.linear + 0.5 * ((sums ** 2).sum(1) - (x ** 2) @ (self.factors ** 2).sum(1))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_machine(features: np.ndarray, labels: np.ndarray, factors: int = FACTORS, epochs: int = 40,
                rate: float = 0.01, penalty: float = 1e-4, seed: int = 5) -> FactorisationMachine:
    """Fit by Adam on logistic loss.  Without rows every score is 0.5."""
    rng = np.random.default_rng(seed)
    width = features.shape[1]
    mean, scale = np.zeros(width, np.float32), np.ones(width, np.float32)
    if len(features):
        mean = features.mean(0)
        # Rare words keep small values; figures get unit variance.
        scale = np.maximum(features.std(0), 0.02)
        scale[:WORD_BUCKETS] *= np.sqrt(WORD_BUCKETS) / 4
    share = (labels.sum() + 1) / (len(labels) + 2)
    machine = FactorisationMachine(mean, scale, float(np.log(share / (1 - share))),
                                   np.zeros(width), rng.normal(0, 0.01, (width, factors)))
    x_all = (features - mean) / scale
    moments = [np.zeros((2, *np.shape(w))) for w in (machine.bias, machine.linear, machine.factors)]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x_all))
        for at in range(0, len(order), 256):
            x, y = x_all[order[at:at + 256]], labels[order[at:at + 256]]
            error = (_sigmoid(machine._margin(x)) - y) / len(y)
            grads = (error.sum(), x.T @ error + penalty * machine.linear,
                     x.T @ (error[:, None] * (x @ machine.factors))
                     - ((x ** 2).T @ error)[:, None] * machine.factors + penalty * machine.factors)
            step += 1
            moves = []
            for m, g in zip(moments, grads):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g ** 2
                moves.append(rate * m[0] / (1 - 0.9 ** step) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8))
            machine.bias -= float(moves[0])
            machine.linear -= moves[1]
            machine.factors -= moves[2]
    return machine


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", max_documents: int = TRAINING_DOCUMENTS) -> FactorisationMachine:
    """Fit on at most ``max_documents`` labelled documents; rows without a label are left out."""
    sample = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
              .dropna().orderBy(F.xxhash64("_id"), "_id").limit(max_documents))
    chosen = docs.sparkSession.createDataFrame(sample.collect(), sample.schema)
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .join(F.broadcast(chosen), "_id").select("_label", "_text"))

    def extract(batches):
        for part in text_slices(batches, "_text", 1 << 18, SLICE_ROWS):
            found = text_features(part.column("_text")).astype("<f4")
            yield pa.RecordBatch.from_arrays(
                [part.column("_label"), pa.array([r.tobytes() for r in found], pa.binary())],
                names=["label", "features"])

    table = rows.transform(small_batches).mapInArrow(extract, "label double, features binary").toArrow()
    width = text_features(pa.array([""])).shape[1]
    features = np.frombuffer(b"".join(table["features"].to_pylist()), dtype="<f4").reshape(-1, width)
    return fit_machine(features, table["label"].to_numpy())


def score_quality(docs: DataFrame, model: FactorisationMachine, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """Replace ``text_col`` by ``score_col``, from 0 to 1; null and empty texts get a score too."""
    kept = [c for c in docs.columns if c not in (text_col, score_col)]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for part in text_slices(batches, text_col, 1 << 18, SLICE_ROWS):
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in kept),
                 pa.array(shared.value.score(text_features(part.column(text_col))), pa.float64())],
                names=[*kept, score_col])

    return docs.transform(small_batches).mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept),
                                              T.StructField(score_col, T.DoubleType())]))


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fifth of documents, by checksum of their id, that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from a machine fitted on the labelled ones."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, tables_dir, "labels").filter(~is_held_out())
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
