"""Toxicity scores from a weighted lexicon matched on folded text.

Texts are folded first: case, accents, look-alike letters of other scripts and
digits that stand for letters all become one plain letter, and everything
else a blank. A single Aho-Corasick pass then finds every lexicon entry. The
entries and their weights come from labelled texts, as do the exception
phrases: word pairs in which an entry is harmless. The summed weight is
normalised by text length and turned into a probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.llm.common import labelled_texts, logistic

#: Letters of other scripts that look like the Latin letter at the same place of the second string.
LOOKALIKES = ("авекмнорстухіѕјԁԛԝһαβεηικνορτυχωı", "abekmhopctyxisjdqwhabenikvoptuxwi")
#: Digits and signs that stand for letters; "l" joins "i" because "1" can mean either.
SUBSTITUTES = ("01345789l", "oieastbgi")
SIGNS = re.compile(r"(?<=[^\W_])[@$!](?=[^\W_])")
SIGN_LETTERS = {"@": "a", "$": "s", "!": "i"}


class _Folding(dict):
    """Folds one character; worked out by rule when it is first met."""

    def __missing__(self, point: int) -> str | None:
        char = chr(point)
        if unicodedata.category(char) in ("Cf", "Mn"):
            folded = None
        else:
            base = unicodedata.normalize("NFKD", char).lower()
            base = "".join(c for c in base if not unicodedata.combining(c))
            for seen, meant in (LOOKALIKES, SUBSTITUTES):
                base = base.translate(str.maketrans(seen, meant))
            folded = base if base.isalpha() else " "
        if len(self) < 200_000:
            self[point] = folded
        return folded


FOLDING = _Folding()


def fold(text: str) -> str:
    """The folded text between two blanks."""
    if "@" in text or "$" in text or "!" in text:
        text = SIGNS.sub(lambda m: SIGN_LETTERS[m[0]], text)
    return f" {text.translate(FOLDING)} "


@dataclass
class ToxicityModel:
    """Lexicon entries (a blank marks a word's edge) with weights, harmless word pairs, and the final scaling."""

    lexicon: dict[str, float]
    exceptions: set[tuple[str, str]]
    slope: float
    offset: float


def _choose_entries(toxic: list[str], clean: list[str], least: int, odds: float) -> dict[str, float]:
    """Whole words, and word beginnings shared by several words, that are far likelier in toxic texts."""
    counts = [Counter(), Counter()]
    for side, texts in enumerate((toxic, clean)):
        for text in texts:
            words = set(text.split())
            found = {f" {w} " for w in words}
            for w in words:
                found.update(f" {w[:n]}" for n in range(4, min(len(w), 10) + 1))
            counts[side].update(found)

    def weight(entry: str) -> float:
        a, b = counts[0][entry] + 0.1, counts[1][entry] + 0.5
        return math.log(a / (len(toxic) + 1)) - math.log(b / (len(clean) + 1))

    strong = {e: weight(e) for e, n in counts[0].items() if n >= least}
    strong = {e: w for e, w in strong.items() if w >= odds}
    widest = Counter()
    for e in strong:
        if e.endswith(" "):
            for n in range(4, len(e)):
                widest[e[:n]] = max(widest[e[:n]], counts[0][e])
    chosen: dict[str, float] = {}
    for entry in sorted(strong, key=lambda e: (len(e), e)):
        if any(entry[:n] in chosen for n in range(4, len(entry))):
            continue
        if entry.endswith(" ") or widest[entry] < 0.8 * counts[0][entry]:
            chosen[entry] = strong[entry]
    return chosen


class Matcher:
    """Finds the lexicon's entries in folded texts."""

    def __init__(self, model: ToxicityModel):
        self.model, self.entries = model, ahocorasick.Automaton()
        for entry, weight in model.lexicon.items():
            self.entries.add_word(entry, (len(entry), weight))
        if model.lexicon:
            self.entries.make_automaton()

    def hits(self, folded: str) -> list[tuple[str, str, str, float]]:
        """Word before, matched word, word after and weight of each match."""
        found = []
        for end, (size, weight) in self.entries.iter(folded) if self.model.lexicon else ():
            start = end - size + 2
            stop = folded.find(" ", start)
            before, after = folded[max(0, start - 60) : start].split(), folded[stop : stop + 60].split()
            found.append((before[-1] if before else "", folded[start:stop], after[0] if after else "", weight))
        return found

    def density(self, text: str) -> float:
        """Summed weight of the matches outside exception phrases, per root of the length in 100 words."""
        folded, harmless = fold(text), self.model.exceptions
        total = sum(w for a, word, b, w in self.hits(folded) if (a, word) not in harmless and (word, b) not in harmless)
        return total / math.sqrt(1 + folded.count(" ") / 100) if total else 0.0

    def score(self, text: str | None) -> float:
        return float(logistic(np.float64(self.model.slope * self.density(text or "") + self.model.offset)))


def _fit_scaling(density: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic slope and offset, both classes weighing the same, with a little pull to 0."""
    share = np.where(label == 1, 0.5 / max((label == 1).sum(), 1), 0.5 / max((label == 0).sum(), 1))
    x, w = np.stack([density, np.ones(len(density))], axis=1), np.zeros(2)
    for _ in range(60):
        p = logistic(x @ w)
        pull = np.array([1e-4, 1e-4])
        slope = x.T @ (share * (p - label)) + pull * w
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + np.diag(pull)
        w = w - np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(w[0]), float(w[1])


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
    sample_size: int = 4000, least: int = 5, share: float = 0.01, odds: float = 3.0,
) -> ToxicityModel:
    """Learn from about ``sample_size`` texts of ``docs`` for each label (0 and 1) in ``labels``; nulls are left out.

    Equal texts count once. An entry needs a log-odds of ``odds`` and at least ``least`` toxic texts that are also at
    least this ``share`` of them. Without toxic texts, everything scores 0.01.
    """
    toxic, clean = (
        sorted({fold(t) for t in labelled_texts(docs, labels.where(F.col(label) == side), key, text, label, sample_size).toArrow()[text].to_pylist()})
        for side in (1, 0)
    )
    if not toxic:
        return ToxicityModel({}, set(), 0.0, -4.6)
    lexicon = _choose_entries(toxic, clean, max(least, math.ceil(share * len(toxic))), odds)
    model = ToxicityModel(lexicon, set(), 1.0, 0.0)
    matcher, seen = Matcher(model), [Counter(), Counter()]
    for side, texts in enumerate((toxic, clean)):
        for t in texts:
            pairs = {p for a, word, b, _ in matcher.hits(t) for p in ((a, word), (word, b)) if all(p)}
            seen[side].update(pairs)
    model.exceptions = {p for p, n in seen[1].items() if n >= 2 and n / len(clean) > 4 * seen[0][p] / len(toxic)}
    density = np.array([matcher.density(t) for t in toxic + clean])
    model.slope, model.offset = _fit_scaling(density, np.repeat([1, 0], [len(toxic), len(clean)]))
    return model


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """The score (0 to 1, higher is more toxic) of a whole text; null counts as empty."""
    held: list[Matcher] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(Matcher(model))
        return pa.array([held[0].score(t.as_py()) for t in texts], pa.float64())

    return score(F.col(text))
