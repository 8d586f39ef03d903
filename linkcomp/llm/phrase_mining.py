"""Collocations: phrases whose words stand together more often than apart.

Most phrases of a corpus are rare, and there are too many to count them all. So the
texts are read twice. The first reading sums up the hashes of all phrases in
Misra-Gries summaries, one for each part of the hash space: a summary keeps a
limited number of counters and, when it overflows, lowers all of them alike. With
more counters than its part has occurrences divided by the least count, no frequent
phrase can be lost. Summaries of different tasks are merged in the same way. What
survives goes into a filter of fixed size, and the second reading counts exactly
those phrases that pass it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkcomp.workspace import fresh_work_dir

#: Bytes of text taken apart at once.
SLICE_BYTES = 1 << 20
#: Words after which a task numbers them afresh, so that three numbers fit in 63 bits.
MOST_WORDS = 1 << 20
#: Phrases held in a task before they are summed up.
HELD = 1 << 21
#: Occurrences of phrases in a part of the hash space, about.
PART_MASS = 1 << 22
#: Bits of a hash that say where it stands in the filter of the second reading. A larger
#: corpus fills the filter more. Rare phrases then pass and are counted too, but a
#: frequent one is never kept back.
FILTER_BITS = 27
#: Name of the language of texts without one.
UNKNOWN = "und"

# Bytes that end a piece become 0xFF, which UTF-8 never has; tabs become spaces.
_ENDS, _END = b".,;:!?\n\x0b\x0c\r", b"\xff"
_TO_ENDS = bytes.maketrans(_ENDS + b"\t", _END * len(_ENDS) + b" ")
_MIX = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_NONE = (1 << 21) - 1  # in place of the words that a shorter phrase lacks


def _slices(texts: Iterable[str | None]) -> Iterator[bytes]:
    """The texts one after another in slices that end between words."""
    held, size = [], 0
    for text in texts:
        data, at = (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_ENDS), 0
        while len(data) - at > SLICE_BYTES:
            upto = at + SLICE_BYTES
            cut = max(data.rfind(b" ", at, upto), data.rfind(_END, at, upto)) + 1
            if not cut:  # one very long word
                cut = min((k for k in (data.find(b" ", upto), data.find(_END, upto)) if k >= 0), default=len(data))
            yield b"".join([*held, data[at:cut]])
            held, size, at = [], 0, cut
        held += [data[at:], _END]
        size += len(data) - at + 1
        if size > SLICE_BYTES:
            yield b"".join(held)
            held, size = [], 0
    if held:
        yield b"".join(held)


class _Numbers(dict):
    """Numbers words as they come; the end of a piece is -1."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self) - 1
        return n


class Phrases:
    """Phrases of two and three words, as numbers and as hashes."""

    def __init__(self):
        self.restart()

    def restart(self) -> None:
        """Forget all words. Phrases read before can't be told any more."""
        self.numbers, self.words, self.hashes = _Numbers({_END: -1}), [], np.zeros(1, np.uint64)

    @property
    def full(self) -> bool:
        return len(self.numbers) > MOST_WORDS

    def read(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each slice of the texts, the last words of all phrases and the two words before them."""
        before = [_END, _END]
        for data in _slices(texts):
            words = before + data.replace(_END, b" \xff ").split()
            found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
            before = words[-2:]
            new = list(islice(self.numbers, len(self.words) + 1, None))
            self.words += new
            self.hashes = np.concatenate([
                self.hashes[:-1], np.fromiter(map(xxhash.xxh3_64_intdigest, new), np.uint64, len(new)), self.hashes[-1:]])
            yield found[:-2], found[1:-1], found[2:]

    def hashed(self, first: np.ndarray, middle: np.ndarray, last: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the phrases of two words and of those of three."""
        def mixed(h, k):
            h = h * _MIX[k]
            return h ^ (h >> np.uint64(32))

        a, b, c = (self.hashes[k] for k in (first, middle, last))
        seed = np.uint64(seed)
        return mixed(mixed(b ^ seed, 0) + c, 1), mixed(mixed(mixed(a ^ seed, 0) + b, 1) + c, 2)

    def text(self, packed: int) -> bytes:
        """The phrase of three packed numbers."""
        parts = packed >> 42, packed >> 21 & _NONE, packed & _NONE
        return b" ".join([self.words[k] for k in parts if k != _NONE])


def _by_language(batch: pa.RecordBatch) -> dict[str, list]:
    texts = defaultdict(list)
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        texts[lang].append(text)
    return texts


def _seed(lang: str) -> int:
    return xxhash.xxh3_64_intdigest(lang.encode("utf-8", "surrogatepass"))


def _hash_counts(parts_log2: int):
    """For each part of the hash space its occurrences, and the phrases' next 32 bits with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, held, size = Phrases(), [], 0

        def summed() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            parts, starts = np.unique(keys >> np.uint64(32), return_index=True)
            keys, counts = np.split(keys.astype(np.uint32), starts[1:]), np.split(counts.astype(np.uint32), starts[1:])
            return pa.RecordBatch.from_arrays([
                pa.array(parts.astype(np.int32)), pa.array([int(c.sum()) for c in counts], pa.int64()),
                pa.array([k.tobytes() for k in keys], pa.binary()), pa.array([c.tobytes() for c in counts], pa.binary())],
                names=["part", "mass", "keys", "counts"])

        for batch in batches:
            for lang, texts in _by_language(batch).items():
                seed = _seed(lang)
                for first, middle, last in phrases.read(texts):
                    twos, threes = phrases.hashed(first, middle, last, seed)
                    whole = (middle >= 0) & (last >= 0)
                    held += [h[w] >> np.uint64(32 - parts_log2) for h, w in ((twos, whole), (threes, whole & (first >= 0)))]
                    size += len(held[-1]) + len(held[-2])
                    if phrases.full:
                        phrases.restart()
                    if size > HELD:
                        yield summed()
                        held, size = [], 0
        if size:
            yield summed()
    return run


class Summary:
    """A Misra-Gries summary that others can be merged into.

    No count is too high, and none is too low by more than ``lowered``, which stays
    at most the number of all occurrences divided by ``capacity + 1``."""

    def __init__(self, capacity: int):
        self.capacity, self.lowered = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts.astype(np.int64)))
        if sum(len(k) for k, _ in self.waiting) > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys, counts = (np.concatenate(c) for c in zip((self.keys, self.counts), *self.waiting))
        self.waiting = []
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1)) if len(keys) else np.empty(0, np.int64)
        keys, counts = keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts
        if len(keys) > self.capacity:
            # The largest count without a counter.
            cut = np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1]
            counts = counts - cut
            keys, counts = keys[counts > 0], counts[counts > 0]
            self.lowered += int(cut)
        self.keys, self.counts = keys, counts

    def frequent(self, least: int) -> np.ndarray:
        """The keys that may have ``least`` occurrences or more."""
        self.merge()
        return self.keys[self.counts + self.lowered >= least]


def _survivors(least: int, bits: int):
    """For each part the piece of the filter that its frequent phrases set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def piece(part: int, summary: Summary) -> pa.RecordBatch:
            marks = np.zeros(1 << bits, bool)
            marks[summary.frequent(least) >> np.uint32(32 - bits)] = True
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()),
                                               "filter": pa.array([np.packbits(marks).tobytes()], pa.binary())})

        at, summary = None, None
        for batch in batches:
            for part, mass, keys, counts in zip(*(c for c in batch.columns)):
                if part.as_py() != at:
                    if summary:
                        yield piece(at, summary)
                    at, summary = part.as_py(), Summary(mass.as_py() // least + 1)
                summary.add(np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.uint32))
        if summary:
            yield piece(at, summary)
    return run


def _exact_counts(sent):
    """``lang, phrase, size, n`` of single words and of phrases that pass the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(sent.value, np.uint8)
        phrases, held, size = Phrases(), defaultdict(list), 0

        def passes(hashes: np.ndarray) -> np.ndarray:
            place = hashes >> np.uint64(64 - FILTER_BITS)
            return marks[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8)) & 1 > 0

        def summed() -> Iterator[pa.RecordBatch]:
            for lang, arrays in held.items():
                packed, counts = np.unique(np.concatenate(arrays), return_counts=True)
                for k in range(0, len(packed), 100_000):
                    some = packed[k:k + 100_000]
                    sizes = 3 - (some >> 42 == _NONE).astype(np.int32) - (some >> 21 & _NONE == _NONE)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([lang] * len(some), pa.string()),
                        pa.array(list(map(phrases.text, some.tolist())), pa.binary()).cast(pa.string()),
                        pa.array(sizes.astype(np.int32)), pa.array(counts[k:k + 100_000])], names=["lang", "phrase", "size", "n"])

        for batch in batches:
            for lang, texts in _by_language(batch).items():
                seed = _seed(lang)
                for first, middle, last in phrases.read(texts):
                    twos, threes = phrases.hashed(first, middle, last, seed)
                    two = (middle >= 0) & (last >= 0) & passes(twos)
                    three = (first >= 0) & (middle >= 0) & (last >= 0) & passes(threes)
                    held[lang] += [(_NONE << 42 | _NONE << 21) | last[last >= 0], (_NONE << 42) | middle[two] << 21 | last[two],
                                   first[three] << 42 | middle[three] << 21 | last[three]]
                    size += sum(map(len, held[lang][-3:]))
                    if size > HELD or phrases.full:
                        yield from summed()
                        held, size = defaultdict(list), 0
                        if phrases.full:
                            phrases.restart()
        yield from summed()
    return run


def phrase_counts(docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = 10,
                  work_dir: str | None = None) -> DataFrame:
    """``lang, phrase, size, a``: exact counts of all phrases of one to three words that a
    language has ``least`` times or more. Its count of all words stands in a row with size 0."""
    spark = docs.sparkSession
    work_dir = fresh_work_dir(spark, "phrases", work_dir)
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).cast("string").alias("text")) \
        .where("text is not null")
    # A phrase takes some three bytes of text, counted over both sizes.
    n_bytes = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    parts_log2 = min(FILTER_BITS - 3, max(0, math.ceil(math.log2(max(1, n_bytes / 3 / PART_MASS)))))

    sums = texts.mapInArrow(_hash_counts(parts_log2), "part int, mass bigint, keys binary, counts binary")
    # The window brings a part's sums together, with its number of occurrences beside each.
    sums = sums.withColumn("mass", F.sum("mass").over(Window.partitionBy("part")))
    pieces = sums.mapInArrow(_survivors(least, FILTER_BITS - parts_log2), "part int, filter binary")
    marks = bytearray(1 << FILTER_BITS - 3)
    for piece in pieces.toLocalIterator():
        at = piece.part * len(piece.filter)
        marks[at:at + len(piece.filter)] = piece.filter

    sent = spark.sparkContext.broadcast(bytes(marks))
    counts = texts.mapInArrow(_exact_counts(sent), "lang string, phrase string, size int, n bigint") \
        .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("a"))
    counts.write.parquet(f"{work_dir}/counts")
    counts = spark.read.parquet(f"{work_dir}/counts")
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("a").alias("a"))
    return counts.where(F.col("a") >= least).unionByName(
        totals.select("lang", F.lit("").alias("phrase"), F.lit(0).alias("size"), "a"))


def _score(a: str, left: str, right: str) -> Column:
    """Millionths of ``a * a / (left * right)``, rounded down; exact for counts of up to 15 digits."""
    exact = lambda c: f"cast({c} as decimal(15,0))"
    return F.expr(f"(1000000BD * {exact(a)} * {exact(a)}) div ({exact(left)} * {exact(right)})")


def collocations(docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = 10, most: int = 2000,
                 work_dir: str | None = None) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` strongest phrases of each language.

    Phrases are two or three words within a piece of text between punctuation marks
    or line ends, A-Z in lower case, found ``least`` times or more. ``a`` counts
    the phrase, ``l`` and ``r`` its two parts at the weakest cut (the first of equals),
    and ``n`` all words of the language. The score compares ``a`` with its parts. A phrase
    is left out if a longer one has half of its occurrences or more. Ties go to the more
    frequent phrase, then to the smaller one in byte order.

    NULL and empty texts have no phrases, texts without a language are ``und``, and
    repeated rows count each time.
    """
    counts = phrase_counts(docs, text=text, lang=lang, least=least, work_dir=work_dir)
    found = counts.where("size >= 2").withColumn("words", F.split("phrase", " "))
    part = lambda first, n: F.array_join(F.slice("words", first, n), " ")
    cut = lambda k: F.struct(F.lit(k).alias("k"), part(1, k).alias("left"), part(k + 1, 3 - k).alias("right"))
    cuts = found.select("lang", "phrase", "size", "a", F.inline(F.when(F.col("size") == 2, F.array(cut(1))).otherwise(F.array(cut(1), cut(2)))))
    # Parts are at least as frequent as the phrase, so they were counted too.
    known = counts.where("size between 1 and 2")
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
        .withColumn("score", _score("a", "l", "r"))
        .groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inside = found.where("size = 3").select("lang", "a", F.explode(F.array(part(1, 2), part(2, 2))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        (F.col("size") == 3) | F.col("longer").isNull() | (100 * F.col("longer") < 50 * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return top.join(counts.where("size = 0").select("lang", F.col("a").alias("n")), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
