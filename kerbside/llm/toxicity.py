"""Toxicity of texts whose insults may be disguised.

Writers hide words by replacing letters with look-alikes (``1d10t``), by
spacing letters out (``i d i o t``) and by repeating them (``idiiiot``). Each
disguised span becomes a lattice of the letters it may stand for, and a
Viterbi search picks the reading that is likeliest under a character trigram
model of the corpus. A sparse logistic model then scores the restored words
and their beginnings, so that inflected forms of a known word count as well.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.common import labelled_texts
from kerbside.llm.hashed_logit import Features, HashedLogit, train
from kerbside.llm.words import Words, blocks, split_words

DIMENSIONS = 1 << 20

# Letters that a digit or symbol inside a word may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou",
}

# The alphabet of the character model: a word bound, a-z, the letters U+00DF to U+00FF, any other letter.
ALPHABET = 1 + 26 + 33 + 1

_LETTER = np.zeros(256, np.uint8)
_LETTER[[*range(97, 123), *range(128, 256)]] = 1
_SUBSTITUTE = np.zeros(256, bool)
_SUBSTITUTE[[ord(c) for c in LOOK_ALIKES]] = True
_ENDING = np.zeros(256, bool)
_ENDING[[ord(c) for c in LOOK_ALIKES if c.isdigit() or c in "$@"]] = True
_TOKEN = (_LETTER.astype(bool) | _SUBSTITUTE).astype(np.uint8)
_BEGINNINGS = (4, 6)


def _code(c: str) -> int:
    o = ord(c)
    return o - 96 if 97 <= o <= 122 else o - 0xDF + 27 if 0xDF <= o <= 0xFF else ALPHABET - 1 if c.isalpha() else 0


class CharacterModel:
    """Log probability of a letter after the two before it, from trigram counts.

    Counts are smoothed towards those after one letter, and these towards
    the letters' overall shares.
    """

    def __init__(self, counts: np.ndarray, strength: float = 5.0) -> None:
        three = counts.reshape(ALPHABET, ALPHABET, ALPHABET).astype(float)
        two, one = three.sum(0), three.sum((0, 1))
        p1 = (one + 1) / (one.sum() + ALPHABET)
        p2 = (two + strength * p1) / (two.sum(1, keepdims=True) + strength)
        p3 = (three + strength * p2[None]) / (three.sum(2, keepdims=True) + strength)
        self.log_p = np.log(p3).tolist()

    @staticmethod
    def count(texts: DataFrame) -> np.ndarray:
        """Trigram counts of ``texts.text``; at most ``ALPHABET ** 3`` rows reach the driver."""
        table = np.zeros(0x110000, np.int64)
        table[97:123], table[0xDF:0x100] = np.arange(1, 27), np.arange(27, 60)
        others = [i for i in range(0x100, 0x3000) if chr(i).isalpha()]
        table[others] = ALPHABET - 1

        def trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(ALPHABET**3, np.int64)
            for batch in batches:
                texts = pc.utf8_lower(pc.fill_null(batch.column("text"), ""))
                for at in range(0, len(texts), 256):
                    # Of the trigrams between two texts, none has a letter in its last two places.
                    joined = "   ".join(texts.slice(at, 256).to_pylist())
                    c = table[np.frombuffer(f"  {joined} ".encode("utf-32-le"), np.uint32)]
                    code = (c[:-2] * ALPHABET + c[1:-1]) * ALPHABET + c[2:]
                    total += np.bincount(code[(c[1:-1] > 0) | (c[2:] > 0)], minlength=ALPHABET**3)
            code = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"code": code, "n": total[code]})

        counts = np.zeros(ALPHABET**3, np.int64)
        rows = texts.select("text").mapInArrow(trigrams, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
        for row in rows.collect():
            counts[row["code"]] = row["n"]
        return counts

    def restore(self, span: str) -> str:
        """The likeliest reading of one disguised span."""
        lattice, i = [], 0
        while i < len(span):
            c, j = span[i], i + 1
            while j < len(span) and span[j] == c:
                j += 1
            if c in LOOK_ALIKES:
                lattice += [[(x, -np.log(len(LOOK_ALIKES[c]))) for x in LOOK_ALIKES[c]]] * (j - i)
            elif c.isalpha():
                lattice.append([(c, 0.0)] if j == i + 1 else [(c * 2, 0.0), (c, -3.0)] if j == i + 2
                               else [(c, -0.5), (c * 2, -1.0)])
            i = j  # what is neither a letter nor a look-alike only spaces letters out
        best = {(0, 0): (0.0, None)}
        for choices in lattice:
            ahead: dict = {}
            for (a, b), (score, path) in best.items():
                for letters, cost in choices:
                    x, y, total = a, b, score + cost
                    for c in letters:
                        k = _code(c)
                        total += self.log_p[x][y][k]
                        x, y = y, k
                    if (x, y) not in ahead or total > ahead[x, y][0]:
                        ahead[x, y] = (total, (letters, path))
            best = ahead
        _, path = max(((s + self.log_p[a][b][0], p) for (a, b), (s, p) in best.items()), key=lambda r: r[0])
        out = []
        while path:
            letters, path = path
            out.append(letters)
        return "".join(reversed(out))


def disguised_spans(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, str]]:
    """``(text, span)`` of every place in lower-cased texts where letters seem disguised."""
    words = split_words(data, offsets, _TOKEN)
    if not len(words.start):
        return []
    letter, after = _LETTER[data].astype(bool), np.zeros(len(data), bool)
    after[:-1] = letter[1:]
    odd = _SUBSTITUTE[data] & after
    same = data[1:] == data[:-1]
    odd[:-2] |= same[1:] & same[:-1] & letter[2:] & (data[2:] < 128)
    seen = np.concatenate([[0], np.cumsum(odd)])
    hidden = seen[words.end] > seen[words.start]
    # One or two look-alikes may also end a word; longer runs there are decoration.
    length = words.end - words.start
    for run in (1, 2):
        at = np.maximum(words.end - run, 0)
        hidden |= (length > run) & _ENDING[data[at]] & _ENDING[data[words.end - 1]] & letter[np.maximum(at - 1, 0)]
    letters = np.concatenate([[0], np.cumsum(letter)])
    hidden &= letters[words.end] > letters[words.start]
    spans = [(words.text[k], words.start[k], words.end[k]) for k in np.flatnonzero(hidden)]
    # Three or more single characters with one or two others between them are one spaced-out word.
    near = (length[1:] == 1) & (length[:-1] == 1) & (words.start[1:] - words.end[:-1] <= 2)
    near &= words.text[1:] == words.text[:-1]
    edge = np.flatnonzero(np.diff(np.concatenate([[False], near, [False]]).astype(np.int8)))
    spans += [(words.text[a], words.start[a], words.end[b]) for a, b in zip(edge[::2], edge[1::2])
              if b - a >= 2 and letters[words.end[b]] > letters[words.start[a]]]
    return [(int(t), bytes(data[a:b]).decode("utf-8", "ignore")) for t, a, b in spans]


class RestoredWords:
    """Feature extractor: words of the restored texts and the beginnings of these words."""

    def __init__(self, characters: CharacterModel) -> None:
        self.characters = characters

    def __call__(self, texts: pa.Array) -> Iterator[Features]:
        restore = functools.lru_cache(50_000)(self.characters.restore)
        for data, offsets in blocks(pc.utf8_lower(texts)):
            spans = disguised_spans(data, offsets)
            parts = [split_words(data, offsets, _LETTER)]
            if spans:
                restored = pa.array([restore(span) for _, span in spans], pa.string())
                source, done = np.array([t for t, _ in spans]), 0
                for more, cuts in blocks(restored):
                    words = split_words(more, cuts, _LETTER)
                    words.text = source[words.text + done]
                    done += len(cuts) - 1
                    parts.append(words)
            yield self.features(parts, len(offsets) - 1)

    @staticmethod
    def features(parts: list[Words], texts: int) -> Features:
        text, index = [], []
        for words in parts:
            text += [words.text] * (1 + len(_BEGINNINGS))
            index.append(words.hashes())
            index += [words.hashes(n) + np.uint64(n) for n in _BEGINNINGS]
        text, index = np.concatenate(text), (np.concatenate(index) & np.uint64(DIMENSIONS - 1)).astype(np.int64)
        return Features(text, index, np.ones(len(text)), texts)


def fit_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column | None = None) -> HashedLogit:
    """Learn ``labels.toxic`` from all labelled documents and letters from all texts, but those ``held_out``.

    ``model.score(column)`` then gives every text its probability of being
    toxic. Null and empty texts score the model's intercept; texts are read
    whole, whatever their length.
    """
    known = documents if held_out is None else documents.where(~held_out)
    extract = RestoredWords(CharacterModel(CharacterModel.count(known)))
    return train(labelled_texts(documents, labels, "toxic", held_out), extract, DIMENSIONS, presence=True, epochs=2, l1=2.0)
