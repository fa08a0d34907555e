"""Language identification in two steps: the language family first, then the language within it.

Texts are described by the shares of their byte trigrams. One-against-rest
linear support vector machines choose the family; within a family, one
machine for each pair of languages votes. All machines are linear in the
trigram counts, so a whole text of any length is scored in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topuplens.llm.common import byte_view, even_sample, logistic, row_groups, span_sums, with_fields, within_bytes

#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNKNOWN = "und"

BIN_BITS = 12
SCALE = 100.0
LOWER = np.arange(256, dtype=np.uint32)
LOWER[ord("A") : ord("Z") + 1] += 32
GROUP_BYTES = 1 << 21
RESULT = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


@dataclass
class LanguageModel:
    """Linear machines over trigram shares: a column of weights and an offset for each."""

    languages: list[str]
    families: list[list[int]]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    offsets: np.ndarray


def _trigram_bins(data: np.ndarray) -> np.ndarray:
    low = LOWER[data]
    code = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BIN_BITS)


def trigram_shares(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of scaled trigram shares for each text."""
    out = np.zeros((len(bounds) - 1, 1 << BIN_BITS), np.float32)
    for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if end - start >= 3:
            counts = np.bincount(_trigram_bins(data[start:end]), minlength=1 << BIN_BITS)
            out[i] = counts * (SCALE / (end - start - 2))
    return out


def fit_svm(x: np.ndarray, positive: np.ndarray, reg: float = 1e-3, steps: int = 200) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, both classes weighing the same; accelerated gradient steps."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(12):
        probe = x.T @ (share * (x @ probe))
        norm = float(np.linalg.norm(probe)) or 1.0
        probe /= norm
    rate = 1.0 / (2.2 * (norm + 1.0) + reg)
    w = ahead = np.zeros(x.shape[1], np.float32)
    b = ahead_b = 0.0
    for step in range(steps):
        slack = np.maximum(0.0, 1.0 - y * (x @ ahead + ahead_b)) * share * y
        new, new_b = ahead + rate * (2 * (x.T @ slack) - reg * ahead), ahead_b + rate * 2 * float(slack.sum())
        push = step / (step + 3.0)
        ahead, ahead_b = new + push * (new - w), new_b + push * (new_b - b)
        w, b = new, new_b
    return w, b


def fit_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample_size: int = 4000
) -> LanguageModel:
    """Learn from about ``sample_size`` rows that have both a text and a language, with an equal part for each language.

    Of very long texts, only the shortest are taken, so the sample is bounded in bytes too.

    Without any such row the model knows no language and answers ``und``.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    rows = within_bytes(even_sample(known, key, lang, sample_size).select(text, lang), text).toArrow()
    names = np.array(rows[lang].to_pylist(), dtype=object)
    languages = sorted(set(names.tolist()))
    x = trigram_shares(*byte_view(rows[text])) if len(names) else np.zeros((0, 1 << BIN_BITS), np.float32)
    y = np.array([languages.index(n) for n in names], dtype=int)
    by_family: dict[str, list[int]] = {}
    for i, code in enumerate(languages):
        by_family.setdefault(FAMILY_OF.get(code.lower()[:2], code), []).append(i)
    families = list(by_family.values())
    pairs = [p for members in families for p in combinations(members, 2)]
    machines = [fit_svm(x, np.isin(y, members)) for members in families if len(families) > 1]
    for a, b in pairs:
        either = (y == a) | (y == b)
        machines.append(fit_svm(x[either], y[either] == a))
    weights = np.array([w for w, _ in machines], np.float32).reshape(len(machines), 1 << BIN_BITS)
    return LanguageModel(languages, families, pairs, weights, np.array([b for _, b in machines]))


def margins(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Margins of every machine for every text."""
    out = np.tile(model.offsets, (len(bounds) - 1, 1))
    for first, end in row_groups(bounds, GROUP_BYTES):
        part = data[bounds[first] : bounds[end]]
        if len(part) < 3:
            continue
        bins = _trigram_bins(part)
        starts = np.minimum(bounds[first:end] - bounds[first], len(bins))
        ends = np.minimum(bounds[first + 1 : end + 1] - bounds[first] - 2, len(bins))
        scale = SCALE / np.maximum(ends - starts, 1)
        for m, weights in enumerate(model.weights):
            out[first:end, m] += span_sums(weights[bins], starts, ends) * scale
    return out


def choose(model: LanguageModel, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language index and certainty from the margins: best family, then most votes, then largest summed margin."""
    rows = len(found)
    language, score = np.zeros(rows, int), np.ones(rows)
    count = len(model.families)
    family = found[:, :count].argmax(axis=1) if count > 1 else np.zeros(rows, int)
    if count > 1:
        score *= logistic(2 * found[np.arange(rows), family])
    pair_margins = found[:, count if count > 1 else 0 :]
    for f, members in enumerate(model.families):
        votes = np.zeros((rows, len(members)))
        for p, (a, b) in enumerate(model.pairs):
            if a in members:
                m = pair_margins[:, p]
                lean = np.tanh(m) / 4 / len(members)  # settles equal votes
                votes[:, members.index(a)] += (m >= 0) + lean
                votes[:, members.index(b)] += (m < 0) - lean
        mine = family == f
        language[mine] = np.array(members)[votes.argmax(axis=1)][mine]
    for p, (a, b) in enumerate(model.pairs):
        for side, sign in ((a, 2), (b, -2)):
            at = language == side
            score[at] *= logistic(sign * pair_margins[at, p])
    return language, score


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    A text that is null, empty or without any letter is ``und`` with score 0. Columns of these names are replaced.
    """

    @F.arrow_udf(RESULT)
    def predict(texts: pa.Array) -> pa.Array:
        found = margins(model, *byte_view(texts)) if model.languages else np.zeros((len(texts), 0))
        language, score = choose(model, found) if model.languages else (None, np.zeros(len(texts)))
        names, sure = [], np.zeros(len(texts))
        for i, value in enumerate(texts):
            value = value.as_py()
            if language is None or not value or not any(map(str.isalpha, value)):
                names.append(UNKNOWN)
            else:
                names.append(model.languages[language[i]])
                sure[i] = score[i]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure)], ["lang_pred", "score"])

    return with_fields(docs, predict(F.col(text)), ["lang_pred", "score"])
