"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.batches import (SPACE, byte_class, flat_bytes, pieces, read_table, runs, segment_sums, text_slices)
from sparkfolio.llm.language import id_bucket

#: Labelled documents used to fit, at most.
SAMPLE_DOCUMENTS = 4000
THRESHOLD = 0.3
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>@^~=+_\\/{}[]", np.uint8))
UPPER, LETTER, DIGIT = byte_class((65, 90)), byte_class((65, 90), (97, 122), (0x80, 0xFF)), byte_class((48, 57))
CLOSING = np.isin(np.arange(256), np.frombuffer(b".!?:;\"')", np.uint8))
OWN = 10  # features of a line by itself


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with a word, bytes of each line, and the border of each text in the lines.

    A line has ten features of its own, those of the lines before and after it (zero beyond the text) and a constant.
    """
    data, bounds = flat_bytes(column)
    solid = ~SPACE[data]
    word_start, word_end = runs(solid, bounds)
    start, end = runs(data != 10, bounds)
    first, last = np.searchsorted(word_start, start), np.searchsorted(word_start, end)
    worded = last > first
    start, end, first, last = (x[worded] for x in (start, end, first, last))
    border = np.searchsorted(start, bounds)

    def count(table: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(table[data], dtype=np.int64)))
        return total[end] - total[start]

    words = pieces(data, word_start, word_end, solid).dictionary_encode().indices.to_numpy()
    again = np.concatenate(([False], words[1:] == words[:-1]))
    again = np.concatenate(([0], np.cumsum(again)))
    text = np.repeat(np.arange(len(border) - 1), np.diff(border))
    lines = np.zeros(len(data), bool)
    step = np.zeros(len(data) + 1, np.int64)
    np.add.at(step, start, 1)
    np.add.at(step, end, -1)
    lines = np.cumsum(step[:-1]) > 0
    code = pieces(data, start, end, lines).dictionary_encode().indices.to_numpy().astype(np.int64)
    _, place, copies = np.unique(text << 32 | code, return_inverse=True, return_counts=True)
    n, size = last - first, np.maximum(end - start, 1)
    letters = np.maximum(count(LETTER), 1)
    repeats = (again[last] - again[np.minimum(first + 1, last)]) / np.maximum(n - 1, 1)
    marks = count(CLOSING) / n
    own = np.stack([
        count(SYMBOLS) / n, (count(SYMBOLS) > 0.1 * n), count(UPPER) / letters, repeats, np.minimum(marks, 3),
        count(DIGIT) / size, np.log1p(n) / 5, np.minimum(size / n, 30) / 10,
        CLOSING[data[word_end[last - 1] - 1]] if len(last) else np.zeros(0), copies[place] > 1], axis=1).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    if len(own):
        before[1:], after[:-1] = own[:-1], own[1:]
        some = border[:-1][np.diff(border) > 0]
        before[some] = 0
        after[np.concatenate((some[1:], [len(own)])) - 1] = 0
    return np.concatenate((own, before, after, np.ones((len(own), 1))), axis=1), size, border


def marginals(unary: np.ndarray, border: np.ndarray, switch: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once: P(good) of each line, P(it differs from the line before), log Z of each text.

    Labels score ``unary`` for good and 0 for bad; a change of label between lines costs ``switch``.
    """
    n = np.diff(border)
    order = np.argsort(-n, kind="stable")
    order = order[n[order] > 0]
    begin, n = border[:-1][order], n[order]
    length = int(n.max(initial=0))
    alive = np.searchsorted(-n, -np.arange(length), side="left")  # texts with a line at each place
    ahead, back = np.zeros((len(unary), 2)), np.zeros((len(unary), 2))
    score = np.stack((np.zeros_like(unary), unary), axis=1)
    for t in range(length):
        at = begin[:alive[t]] + t
        if t:
            a = ahead[at - 1]
            ahead[at] = np.logaddexp(a, a[:, ::-1] - switch)
        ahead[at] += score[at]
    for t in range(length - 2, -1, -1):
        at = begin[:alive[t + 1]] + t
        b = back[at + 1] + score[at + 1]
        back[at] = np.logaddexp(b, b[:, ::-1] - switch)
    total = np.logaddexp(*ahead[begin + n - 1].T) if len(n) else np.zeros(0)
    whole = np.zeros(len(unary))
    log_z = np.zeros(len(border) - 1)
    log_z[order] = total
    whole = np.repeat(log_z, np.diff(border))
    good = np.exp(np.minimum(ahead[:, 1] + back[:, 1] - whole, 0))
    change = np.zeros(len(unary))
    inner = np.ones(len(unary), bool)
    inner[border[:-1][np.diff(border) > 0]] = False
    at = np.flatnonzero(inner)
    right = back[at] + score[at]
    change[at] = np.exp(np.logaddexp(ahead[at - 1, 0] + right[:, 1], ahead[at - 1, 1] + right[:, 0]) - switch - whole[at])
    return good, change, log_z


def fit_chain(features: np.ndarray, border: np.ndarray, label: np.ndarray, steps: int = 150, decay: float = 1e-3) -> dict:
    """Weights by gradient ascent (Adam) on the mean log-likelihood, every line carrying its document's label."""
    mean, spread = features.mean(axis=0), features.std(axis=0)
    mean[spread < 1e-9], spread[spread < 1e-9] = 0, 1
    x = (features - mean) / spread
    y = np.repeat(label, np.diff(border)).astype(float)
    w = np.zeros(x.shape[1] + 1)
    w[-1] = 1.0
    fast, slow = np.zeros_like(w), np.zeros_like(w)
    texts = max(1, len(border) - 1)
    for k in range(1, steps + 1):
        good, change, _ = marginals(x @ w[:-1], border, w[-1])
        gradient = np.append(x.T @ (y - good), change.sum()) / texts - decay * w
        fast, slow = 0.9 * fast + 0.1 * gradient, 0.99 * slow + 0.01 * gradient**2
        w += 0.1 * (fast / (1 - 0.9**k)) / (np.sqrt(slow / (1 - 0.99**k)) + 1e-8)
        w[-1] = np.clip(w[-1], 0, 5)
    return {"weights": w, "mean": mean, "spread": spread, "prior": float(label.mean())}


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> dict:
    """Fit the field on ``SAMPLE_DOCUMENTS`` labelled documents at most, chosen by a hash of their key.

    ``labels`` has (key, label 0 or 1); rows with a null in either are left out.  Without labelled texts of both
    kinds, every document scores the share of good labels (1 if there are none).
    """
    drawn = (labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).dropna()
             .orderBy(F.xxhash64("_key"), "_key").limit(SAMPLE_DOCUMENTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found, _, border = line_features(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("_label"), pa.array([found[a:b].astype("<f4").tobytes() for a, b in zip(border, border[1:])], pa.binary())],
                names=["label", "lines"])

    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(drawn), "_key")
            .select("_label", "text").mapInArrow(run, "label int, lines binary").toArrow())
    label_of = rows.column("label").to_numpy()
    lines = [np.frombuffer(x, "<f4").reshape(-1, 3 * OWN + 1) for x in rows.column("lines").to_pylist()]
    border = np.concatenate(([0], np.cumsum([len(x) for x in lines], dtype=np.int64))).astype(np.int64)
    if not border[-1] or len(set(label_of.tolist())) < 2:
        return {"weights": None, "prior": float(label_of.mean()) if len(label_of) else 1.0}
    return fit_chain(np.concatenate(lines).astype(np.float64), border, label_of)


def score_quality(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``quality_score``: the chance of a line to be good, averaged over the text by the lines' lengths.

    Null texts and texts without a word get the share of good labels in the fit.
    """
    kept = docs.drop("quality_score")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "quality_score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            score = np.full(part.num_rows, model["prior"])
            if model["weights"] is not None:
                found, size, border = line_features(part.column(text))
                good, _, _ = marginals((found - model["mean"]) / model["spread"] @ model["weights"][:-1], border, model["weights"][-1])
                whole = segment_sums(size, border)
                total = np.concatenate(([0.0], np.cumsum(good * size)))[border]
                score = np.where(whole > 0, np.diff(total) / np.maximum(whole, 1), score)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.clip(score, 0, 1))], names=[*part.schema.names, "quality_score"])

    return kept.mapInArrow(run, schema)


def held_out_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held = id_bucket("doc_id", 5) == 0
    model = fit_quality(docs, read_table(spark, base_dir, "labels").where(~held))
    return score_quality(docs, model).select("doc_id", held.alias("held_out"), F.col("quality_score").alias("score"),
                                             (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
