"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut in two places, counted in characters, words or lines. Both cuts are located by a wavelet matrix over the
classes of the text's bytes: the number of units that start before a byte is the sum of a few ranks, and bisection on
it finds the byte where a given unit starts. One matrix serves a whole batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topuplens.llm.common import byte_view, row_groups

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
GROUP_BYTES = 1 << 21

#: Classes of a text's bytes. All but the first begin a character.
INSIDE, CHARACTER, WORD, LINE, LINE_AND_WORD = range(5)
LEVELS = 3
#: The classes that begin a unit.
UNITS = {"character": [CHARACTER, WORD, LINE, LINE_AND_WORD], "word": [WORD, LINE_AND_WORD], "line": [LINE, LINE_AND_WORD]}
BLANKS = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of UTF-8 texts that start at ``starts``."""
    blank = BLANKS[data]
    after_blank, after_break = np.ones(len(data), bool), np.ones(len(data), bool)
    after_blank[1:], after_break[1:] = blank[:-1], data[:-1] == 10
    starts = starts[starts < len(data)]
    after_blank[starts] = after_break[starts] = True
    classes = CHARACTER + (after_blank & ~blank) + 2 * after_break.astype(np.uint8)
    return np.where(data & 0xC0 == 0x80, INSIDE, classes).astype(np.uint8)


class WaveletMatrix:
    """Counts how often a class occurs in any stretch, in constant time and about half a byte for each byte of text."""

    def __init__(self, classes: np.ndarray):
        self.levels = []
        for level in reversed(range(LEVELS)):
            bits = (classes >> level & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            words = np.zeros(len(bits) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((level, words, before, len(bits) - int(bits.sum())))
            classes = np.concatenate((classes[~bits], classes[bits]))

    def count(self, kind: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How many bytes of class ``kind`` lie in each stretch from ``first`` to before ``end``."""
        at = np.stack((first, end))
        for level, words, before, zeros in self.levels:
            word, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            at = zeros + ones if kind >> level & 1 else at - ones
        return at[1] - at[0]

    def units(self, unit: str, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How many units start in each stretch."""
        return sum(self.count(kind, first, end) for kind in UNITS[unit])

    def cut(self, unit: str, first: np.ndarray, end: np.ndarray, taken: np.ndarray) -> np.ndarray:
        """For each text: the last place before which exactly ``taken`` units start."""
        low, high = first.copy(), end.copy()
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            fits = self.units(unit, first, middle) <= taken
            low, high = np.where(open_ & fits, middle, low), np.where(open_ & ~fits, middle - 1, high)
        return low


def draw(seed: int, key: str, place: int) -> Column:
    """A number below 2^32 that depends on seed and key alone: the group of 8 digits at ``place`` of their sha256."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, unit: str = "character", seed: int = 1, changed_percent: int = 90, suffix_first_percent: int = 20, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``form``, ``n_units``, ``prefix_chars``, ``middle_chars`` and ``output``, replacing columns of those names.

    About ``changed_percent`` of the texts are cut into prefix, middle and suffix between units (``character``,
    ``word`` or ``line``), and written as ``psm`` (prefix, suffix, middle) or, for ``suffix_first_percent`` of them,
    ``spm`` (suffix, prefix, middle), each part after its mark. The others stay as they are (``plain``), as do texts
    that are empty or hold a mark; these have no lengths of parts. A null text counts as empty. Blanks stay with the
    unit before them.

    All choices follow from ``seed`` and the key, so reruns agree, and rows that repeat a key are drawn alike. A null
    key counts as an empty one.
    """
    added = {"form": "string", "n_units": "long", "prefix_chars": "long", "middle_chars": "long", "output": "string"}
    kept = [c for c in docs.columns if c.lower() not in added or c == text]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | whole.contains(mark)
    plain = (whole == "") | marked | (draw(seed, key, 2) % 100 >= changed_percent)
    form = F.when(plain, PLAIN).when(draw(seed, key, 3) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    held = docs.select(*[F.col(f"`{c}`") for c in kept], form.alias("drawn_form"), draw(seed, key, 0).alias("one_cut"), draw(seed, key, 1).alias("other_cut"))
    column, fields = kept.index(text), [f for f, c in zip(held.schema.fields, kept) if c.lower() not in added]
    passed = [i for i, c in enumerate(kept) if c.lower() not in added]
    schema = T.StructType([*fields, *[T.StructField(n, T.StringType() if t == "string" else T.LongType()) for n, t in added.items()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in row_groups(byte_view(batch.column(column))[1], GROUP_BYTES):
                part = batch.slice(first, end - first)
                data, bounds = byte_view(part.column(column))
                starts, ends = bounds[:-1], bounds[1:]
                matrix = WaveletMatrix(byte_classes(data, starts))
                n = matrix.units(unit, starts, ends)
                forms = part.column(len(kept)).to_pylist()
                draws = [part.column(len(kept) + i).to_numpy() % (n + 1) for i in (1, 2)]
                a = matrix.cut(unit, starts, ends, np.minimum(*draws))
                b = matrix.cut(unit, starts, ends, np.maximum(*draws))
                held = data.tobytes()
                output = []
                for kind, s, x, y, e in zip(forms, starts.tolist(), a.tolist(), b.tolist(), ends.tolist(), strict=True):
                    if kind == PLAIN:
                        output.append(held[s:e])
                        continue
                    parts = [PREFIX.encode(), held[s:x], SUFFIX.encode(), held[y:e]]
                    parts = parts if kind == PREFIX_FIRST else parts[2:] + parts[:2]
                    output.append(b"".join([*parts, MIDDLE.encode(), held[x:y]]))
                untouched = np.array([kind == PLAIN for kind in forms])
                sizes = [pa.array(matrix.units("character", *ab), pa.int64(), mask=untouched) for ab in ((starts, a), (a, b))]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(i) for i in passed], pa.array(forms, pa.string()), pa.array(n), *sizes, pa.array(output, pa.binary()).cast(pa.string())], schema.fieldNames()
                )

    return held.mapInArrow(run, schema)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    parts = F.split(F.col(output), MARKS, -1)
    prefix_first = F.concat(parts[1], parts[3], parts[2])
    suffix_first = F.concat(parts[2], parts[3], parts[1])
    return F.when(F.col(form) == PREFIX_FIRST, prefix_first).when(F.col(form) == SUFFIX_FIRST, suffix_first).otherwise(F.col(output))
