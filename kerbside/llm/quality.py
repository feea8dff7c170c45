"""Document quality: hashed word n-gram logistic regression.

A text is cut into runs of letters and digits and runs of other symbols,
case kept, so that shouting and symbol noise are features too. Single tokens
and neighbouring pairs are hashed into a fixed space, where every token that
repeats itself at once, or after one other, is the same feature. A score is
the sparse dot product of a text's n-grams with the learned weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from kerbside.llm.common import labelled_texts
from kerbside.llm.hashed_logit import Features, HashedLogit, train
from kerbside.llm.words import SPACE, blocks, mixed, split_words

DIMENSIONS = 1 << 18

# 0 white space, 1 letters, digits and everything beyond ASCII, 2 other symbols.
_KINDS = np.where(SPACE, 0, 2).astype(np.uint8)
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def word_ngrams(texts: pa.Array) -> Iterator[Features]:
    """Hashed tokens and token pairs; values give each text unit length however long it is."""
    for data, offsets in blocks(texts):
        words = split_words(data, offsets, _KINDS)
        one = words.hashes()
        text, grams = [words.text], [one]
        for apart in (1, 2):
            pair = words.text[:-apart] == words.text[apart:]
            first, second = one[:-apart][pair], one[apart:][pair]
            repeat = first == second
            text.append(words.text[:-apart][pair] if apart == 1 else words.text[:-apart][pair][repeat])
            grams.append(np.where(repeat, np.uint64(apart), mixed(first * np.uint64(3) + second)) if apart == 1
                         else np.full(repeat.sum(), apart, np.uint64))
        text, index = np.concatenate(text), (np.concatenate(grams) & np.uint64(DIMENSIONS - 1)).astype(np.int64)
        yield Features(text, index, 1 / np.sqrt(np.bincount(text, minlength=words.texts))[text], words.texts)


def fit_quality(documents: DataFrame, labels: DataFrame, held_out: Column | None = None) -> HashedLogit:
    """Learn ``labels.quality`` from all labelled documents but those ``held_out``.

    ``model.score(column)`` then gives every text its probability of being
    good. Null and empty texts score the model's intercept; texts are read
    whole, whatever their length.
    """
    return train(labelled_texts(documents, labels, "quality", held_out), word_ngrams, DIMENSIONS)
