"""Packing token streams into fixed windows: concatenate and cut.

The first pass tokenises every document and counts tokens, each partition
from zero. Running sums over the partitions' totals then give every document
its place in one endless stream, which is cut into windows of equal length.
No document moves between machines; only one total per partition does.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.common import stored

WINDOW = 2048
END_OF_TEXT = 1
VOCABULARY_FILE = "word_bpe_49k.json"
# Words whose ids each worker remembers.
REMEMBERED_WORDS = 1_000_000

# Latin letters between symbols. The tokenizer always splits ASCII symbols from letters, and never from each
# other, except for the apostrophe, which may belong to the letters after it.
_SYMBOLS = r"([!-&(-/:-@\[-`{-~]*)"
_PLAIN = re.compile(rf"{_SYMBOLS}([A-Za-zÀ-ÖØ-öø-įı-ɏ]*){_SYMBOLS}")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Letters(dict):
    """Code points beyond ASCII with their letter as the model's vocabulary spells it, for ``str.translate``."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer

    def __missing__(self, point: int) -> str:
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(chr(point)))
        self[point] = "".join(part for part, _ in split)
        return self[point]


class WordIds(dict):
    """Little-endian 32-bit ids of space-free pieces of text, worked out once per piece.

    The tokenizer drops white space and never merges across it, so a text's
    ids are those of its pieces in turn.
    """

    def __init__(self, vocabulary: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts: dict[str, bytes] = {"": b""}
        self.letters = Letters(self.tokenizer)

    def _part(self, part: str) -> bytes:
        if part not in self.parts:
            self.parts[part] = _packed([t.id for t in self.model.tokenize(part)])
        return self.parts[part]

    def __missing__(self, piece: str) -> bytes:
        if len(self) + len(self.parts) > REMEMBERED_WORDS:
            self.clear()
            self.parts = {"": b""}
        plain = _PLAIN.fullmatch(piece)
        # Of plain pieces, only those that begin with a symbol can hold a special token.
        if plain and not (plain[1] and any(s in piece for s in self.special)):
            before, letters, after = plain.groups()
            letters = letters.lower() if letters.isascii() else letters.translate(self.letters)
            ids = self.parts.get(letters) or self._part(letters)
            if before or after:
                ids = self._part(before) + ids + self._part(after)
        elif any(s in piece for s in self.special):
            ids = _packed(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        else:
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(piece))
            ids = b"".join([self._part(part) for part, _ in split])
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def tokenised(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """``(doc_id, ids, part, before)``: each document's ids and its tokens' place within its partition."""
    with open(vocabulary_path, "rb") as f:
        vocabulary = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, before = WordIds(vocabulary), TaskContext.get().partitionId(), 0
        end = _packed([END_OF_TEXT])
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = [words.encode(t.as_py() or "") + end for t in rows.column("text")]
                ends = list(accumulate((len(i) // 4 for i in ids), initial=before))
                before = ends.pop()
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(ids, pa.binary()), pa.array([part] * len(ids), pa.int32()), pa.array(ends, pa.int64())],
                    ["doc_id", "ids", "part", "before"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, part int, before long")


def pack(documents: DataFrame, vocabulary_path: str | None = None, window: int = WINDOW) -> DataFrame:
    """A row per piece: ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``.

    Every row of ``documents(doc_id, text)`` becomes its ids and an end mark;
    a null text has the end mark alone. ``start`` counts the document's ids
    before the piece, ``offset`` those before it in its sequence. All
    sequences are full but the last, so padding is less than one window
    whatever the input. ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    rows = stored(tokenised(documents, path), "token-ids")
    sizes = rows.groupBy("part").agg(F.sum(F.length("ids") / 4).cast("long").alias("tokens")).orderBy("part").collect()
    firsts = dict(zip([r["part"] for r in sizes], accumulate((r["tokens"] for r in sizes), initial=0)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows, out = batch.slice(at, 1000), []
                for k, (ids, part, before) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("ids", "part", "before")))):
                    first, size = firsts[part] + before, len(ids) // 4
                    edges = [first, *range((first // window + 1) * window, first + size, window), first + size]
                    out += [(k, a - first, b - a, ids[4 * (a - first):4 * (b - first)], size, a // window, a % window)
                            for a, b in zip(edges, edges[1:])]
                index, *columns = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(index)), *map(pa.array, columns)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
