"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document carries a label. Each
passage is encoded by how its characters follow one another and how often its
words repeat. A small network learns gated attention weights over the
passages together with the classifier of the weighted passage representation,
so one bad stretch in a long document can decide its score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.llm.common import byte_view, labelled_texts, logistic, row_groups

PASSAGE_BYTES = 600
GROUP_BYTES = 1 << 21
#: Character classes: control, lower case, upper case, digit, space, line end, stop, comma, bar, exclamation, symbol, other mark, non-ASCII.
CLASSES = 13


def _class_table() -> np.ndarray:
    table = np.full(256, 11, np.int64)
    table[:32], table[128:] = 0, 12
    for i, chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",", "|", "!?", "#$%&*@^~_=+<>/\\")):
        for c in chars:
            table[ord(c)] = i + 1
    return table


CLASS_OF = _class_table()
WORD_MIX = np.random.default_rng(7).integers(1, 1 << 62, 256, dtype=np.int64)
FEATURES = CLASSES * CLASSES + 4


@dataclass
class QualityModel:
    """Parameters of the attention network and the scaling of its inputs."""

    mean: np.ndarray
    scale: np.ndarray
    params: dict[str, np.ndarray]


def encode_passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage and the index of each text's first one; an empty text has one blank passage."""
    sizes = np.diff(bounds)
    parts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.concatenate(([0], np.cumsum(parts)))
    rows = int(first[-1])
    inside = np.arange(rows) - np.repeat(first[:-1], parts)
    starts = np.repeat(bounds[:-1], parts) + inside * np.repeat(sizes, parts) // np.repeat(parts, parts)
    ends = np.append(starts[1:], bounds[-1])
    x = np.zeros((rows, FEATURES), np.float32)
    if len(data) > 1:
        passage = np.repeat(np.arange(rows), ends - starts)
        kind = CLASS_OF[data]
        pair = (passage[1:] * CLASSES + kind[:-1]) * CLASSES + kind[1:]
        counts = np.bincount(pair[passage[1:] == passage[:-1]], minlength=rows * CLASSES * CLASSES)
        x[:, : CLASSES * CLASSES] = np.sqrt(counts.reshape(rows, -1) / np.maximum(ends - starts, 1)[:, None])
        blank = (kind == 0) | (kind == 4) | (kind == 5)
        begin = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1] | (np.diff(passage) > 0))))
        if len(begin):
            word = np.add.reduceat(np.where(blank, 0, WORD_MIX[data]), begin)
            home = passage[begin]
            words = np.maximum(np.bincount(home, minlength=rows), 1)
            same = (word[1:] == word[:-1]) & (home[1:] == home[:-1])
            order = np.lexsort((word, home))
            again = (word[order][1:] == word[order][:-1]) & (home[order][1:] == home[order][:-1])
            x[:, -4] = np.bincount(home[1:][same], minlength=rows) / words
            x[:, -3] = np.bincount(home[order][1:][again], minlength=rows) / words
            x[:, -2] = np.log1p((ends - starts) / words)
    x[:, -1] = np.log1p(np.repeat(sizes, parts)) / 10
    return x, first


def encode_texts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passages of many texts, encoded a few megabytes at a time."""
    features, first = [np.zeros((0, FEATURES), np.float32)], [np.zeros(1, np.int64)]
    for a, b in row_groups(bounds, GROUP_BYTES):
        own = bounds[a : b + 1]
        x, starts = encode_passages(data[own[0] : own[-1]], own - own[0])
        features.append(x)
        first.append(starts[1:] + first[-1][-1])
    return np.concatenate(features), np.concatenate(first)


def _forward(x: np.ndarray, first: np.ndarray, p: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Encode passages, weigh them within each text and classify the weighted sum."""
    starts, parts = first[:-1], np.diff(first)
    h = np.tanh(x @ p["encode"] + p["encode_b"])
    v, u = np.tanh(h @ p["look"]), logistic(h @ p["gate"])
    raw = (v * u) @ p["weigh"]
    raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), parts))
    a = raw / np.repeat(np.add.reduceat(raw, starts), parts)
    z = np.add.reduceat(h * a[:, None], starts)
    return {"h": h, "v": v, "u": u, "a": a, "z": z, "out": z @ p["answer"] + p["answer_b"][0]}


def _gradients(x: np.ndarray, first: np.ndarray, error: np.ndarray, p: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    f, starts, parts = _forward(x, first, p), first[:-1], np.diff(first)
    d_out = (logistic(f["out"]) - error[0]) * error[1]
    d_z = np.repeat(d_out[:, None] * p["answer"], parts, axis=0)
    pull = (d_z * f["h"]).sum(axis=1)
    d_raw = f["a"] * (pull - np.repeat(np.add.reduceat(f["a"] * pull, starts), parts))
    d_vu = d_raw[:, None] * p["weigh"]
    d_v, d_u = d_vu * f["u"] * (1 - f["v"] ** 2), d_vu * f["v"] * f["u"] * (1 - f["u"])
    d_h = (d_z * f["a"][:, None] + d_v @ p["look"].T + d_u @ p["gate"].T) * (1 - f["h"] ** 2)
    return {
        "encode": x.T @ d_h, "encode_b": d_h.sum(axis=0), "look": f["h"].T @ d_v, "gate": f["h"].T @ d_u,
        "weigh": (f["v"] * f["u"]).T @ d_raw, "answer": f["z"].T @ d_out, "answer_b": np.array([d_out.sum()]),
    }


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
    sample_size: int = 5000, width: int = 24, epochs: int = 40,
) -> QualityModel:
    """Learn from about ``sample_size`` texts of ``docs`` that ``labels`` marks 0 or 1; nulls are left out.

    Without any labelled row, every text scores 0.5.
    """
    table = labelled_texts(docs, labels, key, text, label, sample_size).toArrow()
    rng = np.random.default_rng(11)
    shapes = {"encode": (FEATURES, width), "encode_b": (width,), "look": (width, 12), "gate": (width, 12), "weigh": (12,), "answer": (width,), "answer_b": (1,)}
    p = {k: rng.normal(0, 0.3 / np.sqrt(s[0]), s) if k != "answer_b" else np.zeros(s) for k, s in shapes.items()}
    if not table.num_rows:
        p["answer"] = np.zeros(width)
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), p)
    y = np.array(table[label].to_pylist(), float)
    x, first = encode_texts(*byte_view(table[text]))
    mean, scale = x.mean(axis=0), x.std(axis=0) + 0.02
    x = (x - mean) / scale
    moment, second, step = {k: np.zeros(s) for k, s in shapes.items()}, {k: np.zeros(s) for k, s in shapes.items()}, 0
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(len(y)), max(1, len(y) // 128)):
            parts = first[batch + 1] - first[batch]
            own = np.concatenate(([0], np.cumsum(parts)))
            at = np.repeat(first[batch] - own[:-1], parts) + np.arange(own[-1])
            g = _gradients(x[at], own, (y[batch], 1 / len(batch)), p)
            step += 1
            for k in p:
                g[k] += 1e-4 * p[k]
                moment[k] = 0.9 * moment[k] + 0.1 * g[k]
                second[k] = 0.99 * second[k] + 0.01 * g[k] ** 2
                p[k] = p[k] - 0.01 * (1 - epoch / epochs) * (moment[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return QualityModel(mean, scale, p)


def score_texts(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """Probability of label 1 for each text."""
    data, bounds = byte_view(texts)
    out = np.zeros(len(bounds) - 1)
    for first, end in row_groups(bounds, GROUP_BYTES):
        own = bounds[first : end + 1]
        x, parts = encode_passages(data[own[0] : own[-1]], own - own[0])
        out[first:end] = logistic(_forward((x - model.mean) / model.scale, parts, model.params)["out"])
    return out


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The score (0 to 1, higher is better) of a whole text; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(model, texts))

    return score(F.col(text))
