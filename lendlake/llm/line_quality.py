"""Document quality from a linear-chain conditional random field over its lines.

Every line is good or bad.  The field scores a line by its own features, those
of the lines before and after it, and the change of label between lines.  The
marginal probabilities of its forward-backward pass, weighted by the length of
the lines, give the share of the document that reads well; a logistic curve
fitted on the labelled documents turns that share into the probability of the
label "good".
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.columns import in_slices, utf8_texts
from lendlake.sources.tables import read_export

# Upper limits of the bins of each line feature; a value falls into the first bin that reaches it.
BINS = {
    "words": (0, 2, 5, 10, 20, 50, 200),
    "word_bytes": (2, 3, 4, 5, 6, 8, 12, 20),
    "distinct_words": (0.1, 0.25, 0.4, 0.55, 0.7, 0.8, 0.9, 0.99),
    "repeated_words": (0, 0.01, 0.03, 0.1, 0.3, 0.6),
    "capitals": (0, 0.005, 0.01, 0.02, 0.05, 0.1, 0.3, 0.6),
    "digits": (0, 0.005, 0.02, 0.05, 0.1, 0.3),
    "stops": (0, 0.005, 0.01, 0.02, 0.04, 0.08, 0.15),
    "symbols": (0, 0.002, 0.01, 0.03, 0.08, 0.2),
    "lone_symbols": (0, 0.02, 0.1, 0.3),
    "seen_before": (0,),
}
WIDTH = 10  # columns kept for the bins of one feature
SIZE = len(BINS) * WIDTH

# a: letters and other bytes, A: capitals, 0: digits, '.': usual punctuation, '#': other symbols, ' ': white space
CLASSES = bytes(
    b"A0. a#"[
        0 if 65 <= c <= 90 else 1 if 48 <= c <= 57 else 2 if c in b".,;:'\"?-()" else 3 if c in b" \t\n\v\f\r" else 4 if c >= 97 and c <= 122 or c >= 128 else 5
    ]
    for c in range(256)
)


def line_features(lines: list[bytes]) -> np.ndarray:
    """The bin of every feature (columns, in the order of ``BINS``) of every line of one document."""
    seen: set[bytes] = set()
    rows = []
    for line in lines:
        words = line.split()
        n, size = len(words), max(1, len(line))
        kinds = line.translate(CLASSES)
        rows.append(
            (
                n,
                sum(map(len, words)) / max(1, n),
                len(set(words)) / max(1, n),
                sum(map(bytes.__eq__, words, words[1:])) / max(1, n),
                kinds.count(b"A") / size,
                kinds.count(b"0") / size,
                kinds.count(b".") / size,
                kinds.count(b"#") / size,
                kinds.count(b" # ") / max(1, n),
                line in seen and n > 2,
            )
        )
        seen.add(line)
    values = np.array(rows, float)
    return np.stack([np.searchsorted(edges, values[:, i]) for i, edges in enumerate(BINS.values())], 1)


@dataclass
class Lines:
    """The lines of several documents, one after another: bins and length of each, and number of lines per document."""

    bins: np.ndarray
    bytes: np.ndarray
    per_doc: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes | None]) -> Lines:
        docs = [(t or b"").split(b"\n") for t in texts]
        return cls(
            np.concatenate([np.empty((0, len(BINS)), np.int64), *map(line_features, docs)]),
            np.array([len(x) + 1 for lines in docs for x in lines], float),
            np.array([len(lines) for lines in docs], np.int64),
        )

    def columns(self) -> np.ndarray:
        """Weight positions of every line: its own features, then those of the line before and of the line after."""
        own = self.bins + np.arange(len(BINS)) * WIDTH
        ends = np.cumsum(self.per_doc)
        before, after = np.full_like(own, 3 * SIZE), np.full_like(own, 3 * SIZE)  # the last weight stays 0: no such line
        before[1:] = own[:-1] + SIZE
        after[:-1] = own[1:] + 2 * SIZE
        before[(ends - self.per_doc)[self.per_doc > 0]] = 3 * SIZE
        after[(ends - 1)[self.per_doc > 0]] = 3 * SIZE
        return np.concatenate([own, before, after], 1)


@dataclass
class QualityModel:
    """Line weights for the label good, the score of keeping a label from line to line, and the curve's two numbers."""

    weights: np.ndarray
    stay: float = 0.0
    curve: tuple[float, float] = (0.0, 1.0)

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """For every line the probabilities that it is good, and that it has the label of the line before it."""
        emission = self.weights[lines.columns()].sum(1)
        return forward_backward(emission, lines.per_doc, self.stay)

    def good_share(self, lines: Lines) -> np.ndarray:
        """Log odds of the length-weighted share of good lines of every document."""
        good, _ = self.marginals(lines)
        doc = np.repeat(np.arange(len(lines.per_doc)), lines.per_doc)
        size = np.bincount(doc, lines.bytes, len(lines.per_doc))
        share = np.clip(np.bincount(doc, lines.bytes * good, len(lines.per_doc)) / np.maximum(size, 1), 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def score(self, lines: Lines) -> np.ndarray:
        """The probability that each document is of good quality."""
        return 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * self.good_share(lines))))


def forward_backward(emission: np.ndarray, per_doc: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of two-label chains laid end to end: P(good) of each line, and P(same label as the line before).

    ``emission`` is the log odds of good of each line by itself, ``stay`` the
    log odds of keeping the label.  Works on the k-th line of all documents at
    once, so the number of steps is that of the longest document.
    """
    order = np.argsort(-per_doc, kind="stable")
    starts = (np.cumsum(per_doc) - per_doc)[order]
    lengths = per_doc[order]
    steps = [starts[: np.searchsorted(-lengths, -k)] + k for k in range(int(lengths[0]) if len(lengths) else 0)]
    keep, change = np.logaddexp(0, -stay), np.logaddexp(0, stay)  # minus the log of each probability
    forward, backward = emission.copy(), np.zeros_like(emission)  # log odds of good

    def passed(odds: np.ndarray) -> np.ndarray:
        """Log odds of good after one change of line."""
        return np.logaddexp(odds - keep, -change) - np.logaddexp(odds - change, -keep)

    for at in steps[1:]:
        forward[at] += passed(forward[at - 1])
    for at in reversed(steps[1:]):
        backward[at - 1] = passed(backward[at] + emission[at])
    good = 1 / (1 + np.exp(-np.clip(forward + backward, -60, 60)))
    same = np.ones_like(emission)
    if len(steps) > 1:
        at = np.concatenate(steps[1:])
        a, b = forward[at - 1], backward[at] + emission[at]
        kept = np.logaddexp(a + b, 0) - keep
        changed = np.logaddexp(a, b) - change
        same[at] = 1 / (1 + np.exp(np.clip(changed - kept, -60, 60)))
    return good, same


def train(lines: Lines, labels: np.ndarray, rounds: int = 120) -> QualityModel:
    """Fits the field by gradient ascent, with each document's label on all its lines, then the curve."""
    truth = np.repeat(labels.astype(float), lines.per_doc)
    share = np.repeat(1 / np.maximum(np.bincount(np.repeat(np.arange(len(labels)), lines.per_doc)), 1), lines.per_doc)
    inner = np.ones(len(truth), bool)
    inner[(np.cumsum(lines.per_doc) - lines.per_doc)] = False
    columns = lines.columns()
    model = QualityModel(np.zeros(3 * SIZE + 1), 0.0)
    state = np.zeros((2, 3 * SIZE + 2))
    for k in range(1, rounds + 1):  # Adam
        good, same = model.marginals(lines)
        each = (truth - good) * share
        slope = np.bincount(columns.ravel(), np.repeat(each, columns.shape[1]), 3 * SIZE + 1) / len(labels)
        slope = np.append(slope - 1e-4 * model.weights, ((1 - same) * share)[inner].sum() / len(labels) - 1e-3 * model.stay)
        slope[-2] = 0
        state = np.array([0.9, 0.99])[:, None] * state + np.array([0.1, 0.01])[:, None] * np.stack([slope, slope**2])
        step = 0.1 * (state[0] / (1 - 0.9**k)) / (np.sqrt(state[1] / (1 - 0.99**k)) + 1e-8)
        model.weights += step[:-1]
        model.stay += step[-1]
    x = np.stack([np.ones(len(labels)), model.good_share(lines)], 1)
    w = np.array([0.0, 1.0])
    for _ in range(50):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - labels) + 0.1 * w)
        w -= np.clip(step, -1, 1)
    model.curve = (float(w[0]), max(0.0, float(w[1])))
    return model


def held_out() -> F.Column:
    """True for the fifth of the documents, by the CRC-32 of the id as text, that training never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, sample: int = 4000, sample_lines: int = 1000) -> QualityModel:
    """A model from up to ``sample`` labelled documents, those with the smallest hash of their ids.

    Of each it learns from ``sample_lines`` lines at most, so that one very long
    document neither slows training nor fills the memory where it runs.
    Scores always take in whole texts.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Held-out rows,
    null labels and labels without a document are left out.  Only line
    features, not texts, reach the driver.  Without any labelled document the
    score is 0.5 throughout.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    chosen = usable.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            parts = [Lines.of([t]) for t in utf8_texts(batch.column(2))]
            blobs = [pa.array([x(p).tobytes() for p in parts], pa.binary()) for x in (lambda p: p.bins[:sample_lines].astype(np.int8), lambda p: p.bytes[:sample_lines])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *blobs], ["doc_id", "quality", "bins", "sizes"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = (
        texts.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
        .mapInArrow(extract, "doc_id long, quality int, bins binary, sizes binary")
        .collect()
    )
    if not rows:
        return QualityModel(np.zeros(3 * SIZE + 1), 0.0, (0.0, 0.0))
    rows.sort(key=lambda r: (r.doc_id, bytes(r.bins), bytes(r.sizes)))
    bins = np.frombuffer(b"".join(r.bins for r in rows), np.int8).reshape(-1, len(BINS)).astype(np.int64)
    sizes = np.frombuffer(b"".join(r.sizes for r in rows), float)
    per_doc = np.array([len(r.sizes) // 8 for r in rows], np.int64)
    return train(Lines(bins, sizes, per_doc), np.array([r.quality for r in rows]))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; null texts count as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            scores = model.score(Lines.of(utf8_texts(batch.column(1)))) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, unchanged."""
    model = fit(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            if batch.num_rows:
                texts = utf8_texts(batch.column(batch.schema.get_field_index("text")))
                yield batch.filter(pa.array(model.score(Lines.of(texts)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it belongs to the held-out fifth; 0.3 and above counts as good."""
    docs = read_export(spark, data_dir, "documents")
    scored = score_documents(docs, fit(docs, read_export(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
