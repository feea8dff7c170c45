"""Text probability under a probabilistic suffix tree over words.

The next word depends on the longest known context before it. A longer
context enters the tree only if it was seen twice and its next-word
distribution diverges from that of the context one word shorter by more
than its own noise; every distribution is smoothed towards its parent's.

The top of the tree, the contexts that hold a large share of all tokens, is
kept in memory. Its symbols are the frequent words, the beginnings of all
others, and an end of text. Given its symbol, a word has the probability that
its count in the training texts gives it, with one added to every count, so
a rare word profits from what the context says about words like it.

All other contexts, whose number grows with the texts, are spread over the
cluster: every place in the texts goes to where all places meet that share the
shortest context not in memory, and with it all longer ones. There contexts
are counted, judged and applied. They consist of whole words, however rare.
Words that are not frequent meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.common import stored
from kerbside.llm.words import LOWER, Words, blocks, mixed, split_words

DEPTH = 3
BEGINNING_BYTES = 3
# Uses in training that a context needs before it is judged.
CONTEXT_USES = 2
# Places in the texts that are judged together.
PLACES = 1_000_000
# Shares of all training tokens. Each bounds what is held in memory: at most 2,000 words
# and 1,000 beginnings as symbols, 1,000 contexts of each depth, and 2,000,000 words to look up.
SYMBOL_WORD_SHARE = 5e-4
SYMBOL_BEGINNING_SHARE = 1e-3
CONTEXT_SHARE = 1e-3
LOOKED_UP_SHARE = 5e-7
# Symbols that stand for no frequent word or beginning.
END, OTHER = 0, 1


def _learns(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("learn").to_numpy(zero_copy_only=False)


def _beginnings(words: Words) -> np.ndarray:
    """A 32-bit hash of each word's beginning; there are too few beginnings to need more."""
    return (words.hashes(BEGINNING_BYTES) >> np.uint64(32)).astype(np.int64)


def vocabulary(documents: DataFrame) -> DataFrame:
    """``(word, beginning, n)``: every distinct word, by hash, of ``documents(text, learn)`` and its uses where ``learn`` holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn, done, found = _learns(batch), 0, []
            for data, offsets in blocks(batch.column("text")):
                words = split_words(LOWER[data], offsets)
                word, first, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
                found.append((word, _beginnings(words)[first], np.bincount(place, learn[done + words.text], len(word))))
                done += words.texts
            if found:
                word, beginning, n = map(np.concatenate, zip(*found))
                word, first, place = np.unique(word, return_index=True, return_inverse=True)
                yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "beginning": beginning[first],
                                                  "n": np.bincount(place, n, len(word)).astype(np.int64)})

    return documents.mapInArrow(count, "word long, beginning long, n long").groupBy("word", "beginning").agg(F.sum("n").alias("n"))


class Lookup:
    """Numbers by 64-bit key, for whole arrays of keys; ``missing`` where there is none."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float) -> None:
        order = np.argsort(keys)
        self.keys, self.values = np.append(keys[order], np.iinfo(np.int64).max), np.append(values[order], missing)
        self.missing = missing

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[place] == keys, self.values[place], self.missing)


@dataclass
class Symbols:
    """The tree's alphabet: the symbol of each frequent word and beginning, and the weight of all words of a symbol."""

    words: Lookup
    beginnings: Lookup
    weights: np.ndarray
    frequent: int  # symbols below this number, but for OTHER, stand for one word

    @staticmethod
    def choose(words: DataFrame, tokens: int, texts: int) -> Symbols:
        """Pick symbols from ``words(word, beginning, n)``; a word weighs its count and one, as does one unseen word per beginning."""
        weight = F.sum(F.when(F.col("n") > 0, F.col("n") + 1).otherwise(0)).alias("weight")
        frequent = F.col("n") >= max(1.0, SYMBOL_WORD_SHARE * tokens)
        one = words.where(frequent).select("word", (F.col("n") + 1).alias("weight")).orderBy(F.desc("weight"), "word").toArrow()
        rest = words.where(~frequent)
        many = rest.groupBy("beginning").agg(weight).where(F.col("weight") >= max(1.0, SYMBOL_BEGINNING_SHARE * tokens))
        many = many.orderBy(F.desc("weight"), "beginning").toArrow()
        one, one_weight, many, many_weight = (t.column(i).to_numpy() for t in (one, many) for i in (0, 1))
        other = (rest.agg(weight).first()[0] or 0) - many_weight.sum()
        first = 2 + len(one)
        return Symbols(Lookup(one, np.arange(2, first), OTHER), Lookup(many, np.arange(first, first + len(many)), OTHER),
                       np.concatenate([[texts + 1, other + 1], one_weight, many_weight + 1]).astype(float), first)


class Numbers:
    """A number for each word looked up in memory; any other word has that of its symbol.

    ``symbol`` leads from numbers to symbols, ``n`` to a word's uses, and
    ``share`` to what part of the symbol's weight belongs to the number.
    """

    def __init__(self, symbols: Symbols, word: np.ndarray, beginning: np.ndarray, n: np.ndarray) -> None:
        size, own = len(symbols.weights), symbols.words(word)
        more = own == OTHER
        number = np.where(more, size - 1 + np.cumsum(more), own)
        self.words, self.beginnings = Lookup(word, number, END), symbols.beginnings
        self.symbol = np.concatenate([np.arange(size), symbols.beginnings(beginning[more])])
        self.n = np.zeros(len(self.symbol), np.int64)
        self.n[number] = n
        weight = np.concatenate([symbols.weights, n[more] + 1.0])
        weight[:size] -= np.bincount(self.symbol[size:], weight[size:], size)
        self.share = weight / symbols.weights[self.symbol]
        self.one_word = (np.arange(len(self.symbol)) < symbols.frequent) | (np.arange(len(self.symbol)) >= size)
        self.one_word[OTHER] = False

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of words, and which of them were looked up."""
        number = self.words(words.hashes().view(np.int64))
        known = number != END
        return np.where(known, number, self.beginnings(_beginnings(words))).astype(np.uint32), known


class SuffixTree:
    """Contexts by number, the empty one being 0, each with the log10 shares of its next symbols.

    ``longer`` leads from a context to the one with an older symbol more; its
    last row stands for all contexts that are not known.
    """

    def __init__(self, weights: np.ndarray, symbol: np.ndarray) -> None:
        self.symbol = symbol  # of each number in the texts
        self.p = [weights / weights.sum()]
        self.longer = np.ones((2, len(weights)), np.int32)
        self.recent: list[tuple[int, ...]] = [()]  # each context's symbols, the latest first

    def contexts(self, symbols: np.ndarray, since: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
        """The longest known context before each place, and its length; an end of text stands before each text."""
        older = [np.where(since >= back, np.roll(symbols, back), END) for back in range(1, depth + 1)]
        return self.follow(older, since)

    def follow(self, older: list[np.ndarray], since: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same from the symbols before each place, the latest first, of which ``since`` lie in its text."""
        none = len(self.longer) - 1
        state, best, length = (np.zeros(len(since), np.int64) for _ in range(3))
        for back, symbol in enumerate(older):
            state = np.where(since >= back, self.longer[state, symbol], none)
            best, length = np.where(state < none, state, best), length + (state < none)
        return best, length

    def extend(self, found: list[tuple[int, ...]]) -> None:
        number = {c: k for k, c in enumerate(self.recent)}
        known, added = len(self.recent), sorted(found)
        number |= {c: known + k for k, c in enumerate(added)}
        longer = np.full((known + len(added) + 1, self.longer.shape[1]), known + len(added), np.int32)
        for c, k in number.items():
            if c:
                longer[number[c[:-1]], c[-1]] = k
        self.longer, self.recent = longer, self.recent + added

    def learn(self, texts: DataFrame, depth: int) -> np.ndarray:
        """Count what follows each context of ``depth`` symbols in ``texts(numbers)`` and set its distribution."""
        contexts, width = [k for k, c in enumerate(self.recent) if len(c) == depth], self.longer.shape[1]
        first, tree = contexts[0], self

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(contexts) * width, np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    numbers, since, _ = number_stream(batch.column("numbers").slice(at, 500))
                    symbols = tree.symbol[numbers]
                    state, length = tree.contexts(symbols, since, depth)
                    whole = length == depth
                    total += np.bincount((state[whole] - first) * width + symbols[whole], minlength=len(total))
            code = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"code": code, "n": total[code]})

        counts = texts.select("numbers").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
        n = np.zeros(len(contexts) * width)
        n[counts.column("code").to_numpy()] = counts.column("n").to_numpy()
        n = n.reshape(len(contexts), width)
        for k, follows in zip(contexts, n):
            parent, size, kinds = self.p[self._parent(k)], follows.sum(), np.count_nonzero(follows)
            seen = follows > 0
            divergence = np.sum(follows[seen] * np.log(follows[seen] / size / parent[seen]))
            # By chance alone a context would diverge by about half a nat per kind of word after it.
            self.p.append((follows + kinds * parent) / (size + kinds) if divergence > kinds else parent)
        return n

    def _parent(self, context: int) -> int:
        state = 0
        for symbol in self.recent[context][:-1]:
            state = self.longer[state, symbol]
        return state

    @staticmethod
    def grow(texts: DataFrame, weights: np.ndarray, symbol: np.ndarray) -> SuffixTree:
        """Learn contexts from the shortest up, with one pass over ``texts(numbers)`` per length.

        A context can only be frequent if it is one without its latest
        symbol, so the counts of one length name the contexts of the next.
        """
        tree, least = SuffixTree(weights, symbol), max(CONTEXT_USES, CONTEXT_SHARE * weights.sum())
        found = [(int(s),) for s in np.flatnonzero(weights >= least)]
        for depth in range(1, DEPTH + 1):
            if not found:
                break
            tree.extend(found)
            contexts = tree.recent[-len(found):]
            n = tree.learn(texts, depth)
            found = [(int(s), *contexts[c]) for c, s in zip(*np.nonzero(n >= least)) if s != END]
        tree.p = np.log10(np.array(tree.p)).astype(np.float32)
        return tree


def number_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of texts' words end to end, how many precede each in its text, and the text of each."""
    texts = texts.to_pylist()
    sizes = np.array([len(t) // 4 for t in texts], np.int64)
    numbers = np.frombuffer(b"".join(texts), np.uint32).astype(np.int64)
    return numbers, np.arange(len(numbers)) - np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(np.arange(len(sizes)), sizes)


# A word in a context is its number, if it was looked up or stands for itself; any other word has
# its symbol's number and 32 bits of its hash above these.
NUMBER_BITS = 21


def _planes(values: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of each value, all first bytes first: bytes of a kind stand together, and so compress well."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


class Places:
    """Places as bytes: the words before each, the latest first, its own number and its text's row."""

    def __init__(self, one_word: np.ndarray) -> None:
        self.one_word = one_word

    def pack(self, before: list[np.ndarray], number: np.ndarray, row: np.ndarray) -> bytes:
        low = [b & ((1 << NUMBER_BITS) - 1) for b in before]
        # A number tells whether a hash belongs to it, so hashes are sent for those words only.
        hashes = [_planes(b[~self.one_word[n]] >> NUMBER_BITS, 4) for b, n in zip(before, low)]
        return b"".join([*[_planes(n, 3) for n in low], _planes(number, 3), _planes(np.diff(row, prepend=0), 8), *hashes])

    def unpack(self, data: bytes, count: int) -> list[np.ndarray]:
        at = 0

        def values(size: int, count: int) -> np.ndarray:
            nonlocal at
            out = np.zeros((count, 8), np.uint8)
            out[:, :size] = np.frombuffer(data, np.uint8, size * count, at).reshape(size, count).T
            at += size * count
            return out.view("<i8")[:, 0]

        *before, number = [values(3, count) for _ in range(DEPTH + 1)]
        row = np.cumsum(values(8, count))
        for b in before:
            hashed = ~self.one_word[b]
            b[hashed] |= values(4, np.count_nonzero(hashed)) << NUMBER_BITS
        return [*before, number, row]


class Gains:
    """What a part adds to each text of a block, as bytes: the texts' rows and the sums, rounded to single precision."""

    def pack(self, row: np.ndarray, more: np.ndarray) -> tuple[int, bytes]:
        row, place = np.unique(row[more != 0], return_inverse=True)
        sums = np.bincount(place, more[more != 0], len(row)).astype("<f4")
        return len(row), pa.compress(_planes(np.diff(row, prepend=0), 8) + _planes(sums.view("<i4"), 4), "zstd", asbytes=True)

    def unpack(self, data: bytes, count: int) -> tuple[np.ndarray, np.ndarray]:
        planes = np.frombuffer(pa.decompress(data, 12 * count, "zstd", asbytes=True), np.uint8).reshape(12, count)
        row, sums = (np.ascontiguousarray(p.T) for p in (planes[:8], planes[8:]))
        return np.cumsum(row.view("<i8")[:, 0]), sums.view("<f4")[:, 0].astype(float)


def _longer(context: np.ndarray, older: np.ndarray) -> np.ndarray:
    """The hash of each context with one older word."""
    return mixed(context * np.uint64(0x9E3779B97F4A7C15) + older.view(np.uint64) + np.uint64(1))


def judged(before: list[np.ndarray], word: np.ndarray, learn: np.ndarray, first: np.ndarray, last: np.ndarray, p: np.ndarray) -> np.ndarray:
    """The probability of ``word`` at each place, given ``p`` without the contexts of more than ``first`` and up to ``last`` words.

    All places that share such a context must be present. With many possible
    next words, most of a small context's divergence is chance. So a context
    counts only if it predicts its own uses better than its parent does when
    each use in turn is left out of the counts.
    """
    p, without = p.copy(), p.copy()
    context, at = np.zeros(len(p), np.uint64), np.arange(len(p))
    for length, older in enumerate(before, 1):
        context = _longer(context, older)
        new = at[(first[at] < length) & (last[at] >= length)]
        # Cheap and lossless: a context used often enough fills its slot that often.
        slot = (context[new] >> np.uint64(43)).astype(np.int64)
        new = new[np.bincount(slot, learn[new], 1 << 21)[slot] >= CONTEXT_USES]
        _, one, pair = np.unique(_longer(context[new], word[new]), return_index=True, return_inverse=True)
        _, group = np.unique(context[new][one], return_inverse=True)
        n = np.bincount(pair, learn[new], len(one))
        size, kinds = np.bincount(group, n), np.bincount(group, n > 0)
        often = size[group[pair]] >= CONTEXT_USES
        new, pair = new[often], pair[often]
        group = group[pair]
        n, size, kinds, used = n[pair], size[group], kinds[group], learn[new]
        others = kinds - (used & (n == 1))
        left_out = (n - used + others * without[new]) / (size - used + others)
        better = np.bincount(group, used * np.log(left_out / without[new]))[group] > 0
        p[new[better]] = ((n + kinds * p[new]) / (size + kinds))[better]
        without[new[better]] = left_out[better]
        # A longer context is used no more often than this one.
        at = np.concatenate([at[first[at] >= length], new])
    return p


def context_gains(texts: DataFrame, tree: SuffixTree, numbers: Numbers, tokens: int) -> DataFrame:
    """``(row, more)``: what contexts beyond those of ``tree`` add to the log10 probability of ``texts(row, learn, numbers, rare)``."""
    parts = 1 + tokens // PLACES
    places, gains = Places(numbers.one_word), Gains()
    alone = numbers.one_word & (np.arange(len(numbers.one_word)) < len(tree.p[0]))

    def place_in_tree(before: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of each place: the context in memory, how many words it and the longest context have, and the hash of the shortest not in memory."""
        number = [b & ((1 << NUMBER_BITS) - 1) for b in before]
        since = sum((b != END).astype(np.int64) for b in before)
        state, known = tree.follow([tree.symbol[n] for n in number], since)
        first, whole, context = np.zeros(len(since), np.int64), np.ones(len(since), bool), np.zeros(len(since), np.uint64)
        for back, (b, n) in enumerate(zip(before, number), 1):
            context = np.where(whole, _longer(context, b), context)
            whole &= (known >= back) & (alone[n] | (b == END))
            first += whole
        return state, first, np.minimum(since + 1, DEPTH), context

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch.column("numbers")).to_numpy(zero_copy_only=False)) // (4 * PLACES)
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                some = batch.slice(a, b - a)
                number, since, text = number_stream(some.column("numbers"))
                word, rare = number.copy(), some.column("rare").flatten().to_numpy()
                word[~numbers.one_word[number]] |= ((rare.view(np.uint64) >> np.uint64(32)) << np.uint64(NUMBER_BITS)).astype(np.int64)
                before = [np.where(since >= back, np.roll(word, back), END) for back in range(1, DEPTH + 1)]
                _, first, last, context = place_in_tree(before)
                part = (context % np.uint64(parts)).astype(np.int64)
                open_ = np.flatnonzero(first < last)
                order = open_[np.argsort(part[open_], kind="stable")]
                row = (2 * some.column("row").to_numpy() + _learns(some))[text]
                columns = [c[order] for c in (*before, number, row)]
                ends = np.flatnonzero(np.diff(part[order], append=-1)) + 1
                begins = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else ends
                packed = [places.pack([c[i:j] for c in columns[:DEPTH]], *(c[i:j] for c in columns[DEPTH:])) for i, j in zip(begins, ends)]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(part[order][begins]), "block": pa.array(np.full(len(begins), some.column("row")[0].as_py())),
                    "places": pa.array(ends - begins), "bytes": pa.array([len(d) for d in packed], pa.int64()),
                    "data": pa.array([pa.compress(d, "zstd", asbytes=True) for d in packed], pa.binary())})

    def judge(table: pa.Table) -> pa.Table:
        found = [places.unpack(pa.decompress(data, size, "zstd", asbytes=True), count)
                 for count, size, data in zip(*(table.column(c).to_pylist() for c in ("places", "bytes", "data")))]
        *before, number, row = map(np.concatenate, zip(*found))
        row, learn = row >> 1, row % 2 > 0
        state, first, last, _ = place_in_tree(before)
        p = 10.0 ** tree.p[state, tree.symbol[number]] * numbers.share[number]
        more = np.log10(judged(before, number, learn, first, last, p) / p)
        ends = np.cumsum(table.column("places").to_numpy())
        answers = [gains.pack(row[i:j], more[i:j]) for i, j in zip([0, *ends[:-1]], ends)]
        return pa.table({"block": table.column("block"), "rows": pa.array([n for n, _ in answers], pa.int64()),
                         "data": pa.array([d for _, d in answers], pa.binary())})

    def together(table: pa.Table) -> pa.Table:
        row, more = map(np.concatenate, zip(*[gains.unpack(d, n) for n, d in zip(*(table.column(c).to_pylist() for c in ("rows", "data")))]))
        row, place = np.unique(row, return_inverse=True)
        return pa.table({"row": row, "more": np.bincount(place, more, len(row))})

    # Answers go back by the block of texts that asked, as each text has places in many parts.
    return (texts.select("row", "learn", "numbers", "rare").mapInArrow(spread, "part long, block long, places long, bytes long, data binary")
            .groupBy("part").applyInArrow(judge, "block long, rows long, data binary")
            .groupBy("block").applyInArrow(together, "row long, more double"))


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``documents(doc_id, text)``.

    The model learns from rows where ``training`` holds. Tokens are runs of
    anything but ASCII white space with A-Z in lower case, then one end mark
    per text. ``score`` is the tree's log10 probability of the text;
    ``base_score`` is that of single words with one added to every count, and
    ``n_known`` counts tokens seen in training. A null text scores like an
    empty one. Words are known by a 64-bit hash.
    """
    documents = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("learn"))
    texts = documents.where("learn").count()
    words = stored(vocabulary(documents), "vocabulary")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    tokens, kinds = tokens + texts, kinds + (texts > 0)
    total = float(tokens + kinds + 1)
    symbols = Symbols.choose(words, tokens, texts)
    common = F.col("n") >= max(1.0, LOOKED_UP_SHARE * tokens)
    known = words.where(common).select("word", "beginning", "n").orderBy(F.desc("n"), "word").toArrow()
    numbers = Numbers(symbols, *(c.to_numpy() for c in known.columns))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in blocks(batch.column("text")):
                found = split_words(LOWER[data], offsets)
                number, hit = numbers.of(found)
                n, own = numbers.n[number], number.tobytes()
                cuts = np.searchsorted(found.text, np.arange(found.texts + 1))
                rare = np.concatenate([[0], np.cumsum(~hit)])[cuts].astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[done:done + found.texts], "learn": batch.column("learn")[done:done + found.texts],
                    "n_tokens": np.diff(cuts) + 1, "known": np.diff(cuts) - np.diff(rare) + (texts > 0),
                    "base": found.per_text(np.log10((n + 1) / total) * hit) + np.log10((texts + 1) / total),
                    "rare": pa.ListArray.from_arrays(pa.array(rare), pa.array(found.hashes().view(np.int64)[~hit])),
                    "numbers": [own[4 * a:4 * b] + bytes([END, 0, 0, 0]) for a, b in zip(cuts[:-1], cuts[1:])]})
                done += found.texts

    ids = documents.schema["doc_id"].dataType.simpleString()
    read = stored(documents.mapInArrow(look_up, f"doc_id {ids}, learn boolean, n_tokens long, known long, base double, "
                                                "rare array<long>, numbers binary")
                  .withColumn("row", F.monotonically_increasing_id()), "read-texts")
    tree = SuffixTree.grow(read.where("learn"), symbols.weights, numbers.symbol)
    # What the context adds to a word's own probability.
    own = np.log10(symbols.weights / total)

    @F.arrow_udf("double")
    def gain(column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for at in range(0, len(column), 500):
            stream, since, text = number_stream(column.slice(at, 500))
            stream = tree.symbol[stream]
            context, _ = tree.contexts(stream, since)
            out.append(np.bincount(text, tree.p[context, stream] - own[stream]))
        return pa.array(np.concatenate(out), pa.float64())

    nothing = F.lit(0.0)
    rest = (read.select("row", F.explode("rare").alias("word")).join(words.where(~common).select("word", "n"), "word")
            .select("row", (F.col("n") > 0).cast("long").alias("known"), F.log10((F.col("n") + 1) / total).alias("base"), nothing.alias("more"))
            .unionByName(context_gains(read, tree, numbers, tokens).select("row", F.lit(0).cast("long").alias("known"), nothing.alias("base"), "more"))
            .groupBy("row").agg(F.sum("known").alias("rare_known"), F.sum("base").alias("rare_base"), F.sum("more").alias("more")))
    base = F.col("base") + F.coalesce("rare_base", nothing)
    return (read.select("row", "doc_id", "n_tokens", "known", "base", gain("numbers").alias("gain")).join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("gain") + F.coalesce("more", nothing)).alias("score")))
