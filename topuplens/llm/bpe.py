"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word there is exactly one token that can end its
encoding. An automaton over the vocabulary reports all tokens that are a
suffix of the prefix; the right one is the one that may follow the last token
of the shorter prefix before it. Following the stored tokens back from the
end of the word gives the ids that merging pair by pair would give, in time
linear in the word's length.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from topuplens.llm.common import byte_view, row_groups

WORD_END = "</w>"
END_SHIFT = 0x1000  # a byte letter that carries the word end is written as one letter, this much higher
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Blanks for str.split() that are ordinary characters for the tokenizer.
SEPARATORS = "\x1c\x1d\x1e\x1f"
GROUP_BYTES = 1 << 21
# Bounds of what a task remembers: about 150 MB in all.
CACHED_WORDS = 300_000
KNOWN_PAIRS = 300_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Tokenizer:
    """A vocabulary with word ends and its merges, read from a tokenizer's JSON text."""

    def __init__(self, source: str):
        held = json.loads(source)
        vocabulary, merges = held["model"]["vocab"], held["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.names = [""] * size
        for name, i in (*vocabulary.items(), *self.special.items()):
            self.names[i] = name
        self.letters = byte_letters()
        self.suffixes = ahocorasick.Automaton()
        for name, i in vocabulary.items():
            written = self._written(name)
            self.suffixes.add_word(written, (len(written), i))
        self.suffixes.make_automaton()
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        for r, (a, b) in enumerate(map(lambda m: m.split(" ") if isinstance(m, str) else m, merges)):
            pair = vocabulary[a], vocabulary[b]
            self.rank.setdefault(pair, r)
            self.parts.setdefault(vocabulary[a + b], pair)
            self.made.setdefault(vocabulary[a + b], r)
        self.fits: dict[tuple[int, int], bool] = {}
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    @staticmethod
    def _written(name: str) -> str:
        if name.endswith(WORD_END) and len(name) > len(WORD_END):
            name = name[: -len(WORD_END)]
            return name[:-1] + chr(ord(name[-1]) + END_SHIFT)
        return name

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts that ever lie at one edge of a token, each with the rank of the merge that uses it up."""
        edge, until = [], float("inf")
        while True:
            edge.append((token, until))
            if token not in self.parts:
                return edge
            until, token = self.made[token], self.parts[token][side]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' joined text gives back exactly these two tokens.

        It does unless some merge across the border comes before the merges that use up its two parts; of equal
        pairs the leftmost is merged first.
        """
        begins = self._edge(right, 0)
        fits = not any(
            (r := self.rank.get((a, b))) is not None and r < a_until and r <= b_until
            for a, a_until in self._edge(left, 1)
            for b, b_until in begins
        )
        if len(self.fits) >= KNOWN_PAIRS:
            self.fits.clear()
        self.fits[left, right] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Ids of one pre-split word."""
        text = "".join(self.letters[b] for b in word.encode())
        text = text[:-1] + chr(ord(text[-1]) + END_SHIFT)
        sizes, last, fits = [0] * (len(text) + 1), [-1] * (len(text) + 1), self.fits.get
        for end, (size, token) in self.suffixes.iter(text):
            end += 1
            if sizes[end]:
                continue
            if size != end:
                before = last[end - size]
                follows = fits((before, token))
                if not (self.may_follow(before, token) if follows is None else follows):
                    continue
            sizes[end], last[end] = size, token
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= sizes[at]
        return ids[::-1]

    def forget(self) -> None:
        """Release what was remembered of the texts encoded so far."""
        for held in (self.cache, self.older, self.fits):
            held.clear()

    def _keep(self, word: str, ids: bytes) -> bytes:
        """Remember a word's ids; when the cache is full, the words not met since the last time are forgotten."""
        if len(word) <= 64:
            if len(self.cache) >= CACHED_WORDS:
                self.older = self.cache.copy()
                self.cache.clear()
            self.cache[word] = ids
        return ids

    def _word_ids(self, word: str) -> bytes:
        ids = self.cache.get(word)
        if ids is None:
            ids = self._keep(word, self.older.get(word) or array("i", self.encode_word(word)).tobytes())
        return ids

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids, as 32-bit integers, of a stretch without blanks."""
        known = self.older.get(chunk)
        if known is None:
            found = []
            for piece in self.marks.split(chunk) if self.marks and self.marks.search(chunk) else [chunk]:
                if piece in self.special:
                    found.append(array("i", [self.special[piece]]).tobytes())
                    continue
                # The tokenizer lowers letter by letter, so a sigma is never a final one.
                low = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                found.extend(map(self._word_ids, SPLIT.findall(low)))
            known = b"".join(found)
        return self._keep(chunk, known)

    def encode(self, text: str) -> bytes:
        """Ids, as 32-bit integers, of a whole text."""
        chunks = regex.split(r"[\t-\r \x85\xa0]+", text) if any(c in text for c in SEPARATORS) else text.split()
        known, fresh = self.cache.get, self._encode_chunk
        return b"".join([i if (i := known(c)) is not None else fresh(c) for c in chunks])


_LOADED: dict[int, Tokenizer] = {}


def load(source: str) -> Tokenizer:
    """The tokenizer of a JSON text, kept for the life of the process. Tasks let it forget their texts as they end."""
    key = hash(source)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Tokenizer(source)
    return _LOADED[key]


def tokenize(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (the tokens of every whole text) and ``decoded`` (the text that the ids give back).

    No special tokens are added; those written in a text are recognised. Decoding writes the tokens' names with a
    blank between them. A null text counts as empty: no ids, and an empty decoded text. Columns named ``ids`` or
    ``decoded`` are replaced. The file is read where the job starts and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in docs.columns if c.lower() not in ("ids", "decoded")]
    carried = docs.select(*[f"`{c}`" for c in kept])
    schema = T.StructType([*carried.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    column = kept.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(shared.value)
        names = pa.array(tokenizer.names, pa.string())
        try:
            for batch in batches:
                bounds = byte_view(batch.column(column))[1]
                for first, end in row_groups(bounds, GROUP_BYTES):
                    part = batch.slice(first, end - first)
                    coded = [tokenizer.encode(t.as_py() or "") for t in part.column(column)]
                    offsets = pa.array(np.concatenate(([0], np.cumsum([len(c) // 4 for c in coded]))), pa.int32())
                    flat = pa.array(np.frombuffer(b"".join(coded), np.int32))
                    decoded = pc.binary_join(pa.ListArray.from_arrays(offsets, names.take(flat)), " ")
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(offsets, flat), decoded], schema.fieldNames())
        finally:
            tokenizer.forget()

    return carried.mapInArrow(run, schema)
