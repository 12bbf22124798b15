"""Document quality by co-training: one classifier reads the text, one the page's metadata.

Both start from the same labelled documents. In each round, either view labels all the unlabelled
documents that it is sure about, and the other view learns from them. In the end, both are
calibrated on labelled documents that neither has learned from, and their evidence is added up.

Unlabelled documents never leave their tasks: a view learns from sums over them, which are as
large for ten thousand documents as for ten billion.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..operators.joins import materialize
from .words import Texts, slices, span_hashes, texts_of, words_of

WORD_BUCKETS = 256
_VALUE_BUCKETS = 64
_SIZE_STEPS = 16


def text_features(texts: Texts) -> np.ndarray:
    """Per document: how its letters, marks, words and lines are distributed, and which words it uses."""
    n = len(texts)
    words = words_of(texts)
    size = np.maximum(np.diff(texts.offsets), 1).astype(float)
    data = texts.data
    doc_of = lambda at: np.searchsorted(texts.offsets, at, "right") - 1
    share = lambda mask: np.bincount(doc_of(np.flatnonzero(mask)), minlength=n) / size
    n_words = np.bincount(words.doc, minlength=n)
    some = np.maximum(n_words, 1)
    hashes = span_hashes(data, words.start, words.end)
    # A word's repeats within its document, and the repeats of pairs of neighbouring words.
    keyed = hashes ^ (words.doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    distinct = np.bincount(words.doc[np.unique(keyed, return_index=True)[1]], minlength=n) / some
    within = words.doc[:-1] == words.doc[1:]
    neighbours = np.unique((keyed[:-1] * np.uint64(3) + keyed[1:])[within], return_index=True)[1]
    pairs = np.bincount(words.doc[:-1][within][neighbours], minlength=n) / some
    length = (words.end - words.start).astype(float)
    mean = np.bincount(words.doc, weights=length, minlength=n) / some
    spread = np.sqrt(np.maximum(np.bincount(words.doc, weights=length**2, minlength=n) / some - mean**2, 0))
    buckets = np.bincount(words.doc * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64),
                          minlength=n * WORD_BUCKETS).reshape(n, WORD_BUCKETS)
    return np.column_stack([
        share((data >= 65) & (data <= 90)), share((data >= 97) & (data <= 122)), share((data >= 48) & (data <= 57)),
        share(data >= 128), share(data == 10), share((data > 32) & (data < 48)), share((data > 57) & (data < 65)),
        share((data > 90) & (data < 97) | (data > 122) & (data < 128)),
        distinct, pairs, np.log1p(mean), np.log1p(spread), np.log1p(n_words), n_words == 0,
        np.sqrt(buckets / some[:, None]),
    ]).astype(np.float64)


def metadata_features(columns: list[pa.Array]) -> np.ndarray:
    """Each value as one of a fixed number of buckets; numbers by their magnitude."""
    parts = []
    for column in columns:
        if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
            value = np.nan_to_num(column.cast(pa.float64(), safe=False).fill_null(0).to_numpy(zero_copy_only=False),
                                  nan=0, posinf=0, neginf=0)
            bucket = np.minimum(np.log2(np.abs(value) + 1), _SIZE_STEPS - 1).astype(int)
            parts.append(np.eye(_SIZE_STEPS)[bucket])
        else:
            column = column.cast(pa.string()).dictionary_encode()
            codes = [zlib.crc32(v.encode()) % (_VALUE_BUCKETS - 1) + 1 for v in column.dictionary.to_pylist()]
            index = column.indices.fill_null(len(codes)).to_numpy(zero_copy_only=False)
            parts.append(np.eye(_VALUE_BUCKETS)[np.array([*codes, 0])[index]])
    return np.hstack(parts) if parts else np.zeros((0, 0))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


@dataclass
class Taught:
    """What a view learns from documents that the other one labelled, as sums over them.

    With a leading 1 in every document's features: ``products`` are the features times each other,
    ``errors`` the features times (label - the chance that the learning view gave).
    """

    products: np.ndarray
    errors: np.ndarray

    @staticmethod
    def weighed(by_label: dict[int, np.ndarray], labelled: np.ndarray, width: int) -> Taught:
        """Both labels' sums, each counting at most as much as the true labels of its kind."""
        total = np.zeros((width + 2, width + 1))
        for label, sums in by_label.items():
            total += sums * min(1.0, np.count_nonzero(labelled == label) / max(sums[0, 0], 1.0))
        return Taught(total[:-1], total[-1])


@dataclass
class Logistic:
    """Logistic regression on standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, penalty: float = 10.0, steps: int = 12) -> Logistic:
        width = x.shape[1]
        start = Logistic(np.zeros(width), np.ones(width), np.zeros(width + 1))
        return start.learn(x, y, Taught(np.zeros((width + 1, width + 1)), np.zeros(width + 1)), penalty, steps)

    def learn(self, x: np.ndarray, y: np.ndarray, taught: Taught, penalty: float = 10.0, steps: int = 12) -> Logistic:
        """The model fitted to labelled rows and to the sums taken with the present model.

        A logistic likelihood never bends more than a quarter of the features' products. With that
        curvature the sums stand for a lower bound that touches the likelihood at the present
        model, so each round moves towards the documents behind the sums and never past them.
        """
        n = len(x) + taught.products[0, 0]
        centre = (x.sum(0) + taught.products[0, 1:]) / n
        square = ((x**2).sum(0) + np.diag(taught.products)[1:]) / n
        scale = np.sqrt(np.maximum(square - centre**2, 0)) + 1e-3
        standard = np.diag(np.append(1, 1 / scale))
        standard[1:, 0] = -centre / scale
        bend = standard @ taught.products @ standard.T / 4
        pull = standard @ taught.errors
        slope = self.weights[1:] / self.scale
        start = np.append(self.weights[0] + (centre - self.centre) @ slope, slope * scale)

        z = _with_one((x - centre) / scale)
        ridge = np.full(z.shape[1], penalty)
        ridge[0] = 1e-3
        w = start.copy()
        for _ in range(steps):
            p = _chance(z @ w)
            curve = np.maximum(p * (1 - p), 1e-4)
            uphill = z.T @ (y - p) + pull - bend @ (w - start) - ridge * w
            step = np.linalg.solve((z * curve[:, None]).T @ z + bend + np.diag(ridge), uphill)
            w = w + step
            if np.abs(step).max() < 1e-6:
                break
        return Logistic(centre, scale, w)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.weights[0] + ((x - self.centre) / self.scale) @ self.weights[1:], -30, 30)


@dataclass
class QualityModel:
    """Two trained views, their calibrations, and the log odds of a good document in general."""

    metadata: list[str]
    views: list[Logistic]
    calibration: list[Logistic]
    prior: float

    def log_odds(self, features: list[np.ndarray]) -> list[np.ndarray]:
        return [c.log_odds(v.log_odds(x)[:, None]) for v, c, x in zip(self.views, self.calibration, features)]


def _features(batch: pa.RecordBatch, text_at: int, metadata_at: list[int]) -> list[np.ndarray]:
    """Both views of a batch of documents, given where its columns are."""
    parts = [text_features(part) for _, _, part in slices(texts_of(batch.column(text_at)))]
    return [np.vstack(parts), metadata_features([batch.column(k) for k in metadata_at])]


_SUMS = "view int, label int, line int, sums binary"


def _lines(totals: dict[tuple[int, int, int], np.ndarray]) -> pa.RecordBatch:
    keys = np.array(list(totals), np.int32).reshape(-1, 3)
    return pa.RecordBatch.from_arrays(
        [*(pa.array(keys[:, k]) for k in range(3)), pa.array([v.tobytes() for v in totals.values()], pa.binary())],
        names=["view", "label", "line", "sums"],
    )


def _add_up(batches):
    """Add up the lines of sums that have the same key, as they come."""
    totals = {}
    for batch in batches:
        keys = zip(*(batch.column(k).to_pylist() for k in range(3)))
        for key, line in zip(keys, batch.column(3)):
            values = np.frombuffer(line.as_buffer())
            totals[key] = totals[key] + values if key in totals else values.copy()
    yield _lines(totals)


def _teach(rows: DataFrame, views: list[Logistic], sure: float) -> list[dict[int, np.ndarray]]:
    """For each view and label, the sums over all ``rows`` that the other view is sure about.

    ``rows`` has the text first and then the metadata. A task sends its sums line by line, and
    equal lines are added up before the driver gets them: some 800 lines for any number of rows.
    """
    least = float(np.log(sure / (1 - sure)))

    def sums(batches):
        totals = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            features = _features(batch, 0, list(range(1, batch.num_columns)))
            odds = [v.log_odds(x) for v, x in zip(views, features)]
            for view, x in enumerate(features):
                teacher = odds[1 - view]
                for label, chosen in ((1, teacher >= least), (0, teacher <= -least)):
                    if chosen.any():
                        one = _with_one(x[chosen])
                        new = np.vstack([one.T @ one, (label - _chance(odds[view][chosen])) @ one])
                        totals[view, label] = totals.get((view, label), 0) + new
        yield _lines({(*key, k): line for key, total in totals.items() for k, line in enumerate(total)})

    lines = rows.mapInArrow(sums, _SUMS).repartition("view", "label", "line").mapInArrow(_add_up, _SUMS)
    found = [{}, {}]
    for r in sorted(lines.collect(), key=lambda r: r.line):
        found[r.view].setdefault(r.label, []).append(np.frombuffer(r.sums))
    return [{label: np.vstack(parts) for label, parts in view.items()} for view in found]


def train_quality(
    docs: DataFrame, labels: DataFrame, metadata: list[str], id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", rounds: int = 3, labelled_rows: int = 8_000, sure: float = 0.95,
) -> QualityModel | None:
    """Train both views on at most ``labelled_rows`` labelled documents and on all others.

    The labelled documents are those with the smallest hashes of their ids, so a rerun picks the
    same; labelled documents beyond the bound count as unlabelled. In each round, a document
    teaches a view when the other view gives it a chance of at least ``sure`` to be good or bad.
    Labels other than 0 and 1 are ignored. Without documents of both labels there is nothing to
    learn, and the result is None.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("y"))
    known = known.groupBy("id").agg(F.max("y").cast("double").alias("y"))
    ids = docs.select(F.col(id_col).alias("id")).distinct()
    # At most labelled_rows rows, stored so that no round has to find them again.
    chosen = F.broadcast(materialize(ids.join(known, "id").orderBy(F.xxhash64("id")).limit(labelled_rows)))

    def sample(batches):
        for batch in batches:
            if batch.num_rows:
                text, page = _features(batch, 1, list(range(2, 2 + len(metadata))))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).cast(pa.string()), batch.column(batch.num_columns - 1),
                    pa.array([r.tobytes() for r in text.astype(np.float32)]),
                    pa.array([r.tobytes() for r in page.astype(np.float32)]),
                ], names=["id", "y", "text", "page"])

    columns = [F.col(text_col).alias("text"), *[F.col(c).alias(f"m{k}") for k, c in enumerate(metadata)]]
    rows = docs.select(F.col(id_col).alias("id"), *columns)
    got = sorted(rows.join(chosen, "id").mapInArrow(sample, "id string, y double, text binary, page binary").collect())
    y = np.array([r.y for r in got])
    if not (np.any(y == 0) and np.any(y == 1)):
        return None
    views = [np.vstack([np.frombuffer(r[k], np.float32) for r in got]).astype(float) for k in (2, 3)]

    held = np.array([zlib.crc32(r.id.encode()) % 5 == 0 for r in got])
    learn = ~held
    if len(np.unique(y[held])) < 2 or len(np.unique(y[learn])) < 2:
        held = learn = np.ones(len(y), bool)  # too few labels to keep some apart
    models = [Logistic.fit(x[learn], y[learn]) for x in views]
    others = rows.join(chosen, "id", "left_anti").drop("id")
    for _ in range(rounds):
        taught = [Taught.weighed(t, y[learn], x.shape[1]) for t, x in zip(_teach(others, models, sure), views)]
        models = [m.learn(x[learn], y[learn], t) for m, x, t in zip(models, views, taught)]
    calibration = [Logistic.fit(m.log_odds(x[held])[:, None], y[held], 1.0) for m, x in zip(models, views)]
    good = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    return QualityModel(metadata, models, calibration, float(np.log(good / (1 - good))))


def score_quality(
    docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text",
    keep_from: float = 0.5,
) -> DataFrame:
    """The chance that each document is good, by text, by metadata and by both.

    Returns the rows of ``docs`` with ``text_score``, ``metadata_score``, ``quality_score`` and
    ``kept`` (the combined chance is at least ``keep_from``); these replace columns of the same
    names. Null and empty texts are scored like others. Without a model all scores are null and
    every document is kept.
    """
    new = ["text_score", "metadata_score", "quality_score"]
    docs = docs.drop(*new, "kept")
    if model is None:
        return docs.withColumns({c: F.lit(None).cast("double") for c in new} | {"kept": F.lit(True)})

    text_at, metadata_at = docs.columns.index(text_col), [docs.columns.index(c) for c in model.metadata]

    def score(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            odds = model.log_odds(_features(batch, text_at, metadata_at))
            odds.append(odds[0] + odds[1] - model.prior)
            scores = [pa.array(1 / (1 + np.exp(-o))) for o in odds]
            yield pa.RecordBatch.from_arrays([*batch.columns, *scores], names=[*batch.schema.names, *new])

    fields = [*docs.schema.fields, *[StructField(c, DoubleType()) for c in new]]
    scored = docs.mapInArrow(score, StructType(fields))
    return scored.withColumn("kept", F.col("quality_score") >= keep_from)
