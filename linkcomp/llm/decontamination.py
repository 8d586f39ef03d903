"""Finding benchmark passages in documents.

Test items are normalised to words and cut into windows of consecutive words.
All windows of a bounded part of the benchmark form one Aho-Corasick automaton,
whose letters are whole words, and each text is scanned once by it. Matches are carried back from the
normalised text to word numbers and to offsets in the original.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcomp.llm.texts import map_texts
from linkcomp.workspace import fresh_work_dir

#: Bytes of benchmark text in one automaton; a larger benchmark is scanned for in parts. An automaton
#: takes some 100 bytes of memory for each.
MAX_BENCHMARK_BYTES = 2 << 20

# In UTF-8: ASCII letters and digits, and every byte of other characters.
_BLANKED = bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80))
_TO_SPACES = bytes.maketrans(_BLANKED, b" " * len(_BLANKED))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text: A-Z in lower case, cut at other ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_SPACES).split()


class Windows:
    """The windows of ``(item id, text)`` rows in one automaton; a shorter item is one window.

    Each word of the benchmark is one letter to the automaton, and all other words are NUL."""

    def __init__(self, items: Sequence[tuple[str, str]], window: int):
        self.letters: dict[bytes, str] = {}
        owners = defaultdict(set)
        for item, text in items:
            words = self._spelt(normal_words(text))
            for k in range(max(1, len(words) - window + 1) if words else 0):
                owners[words[k:k + window]].add(item)
        self.automaton = ahocorasick.Automaton()
        for pattern, ids in owners.items():
            self.automaton.add_word(pattern, (len(pattern), tuple(ids)))
        if owners:
            self.automaton.make_automaton()

    def _spelt(self, words: list[bytes]) -> str:
        for word in words:
            if word not in self.letters:
                n = len(self.letters) + 1
                self.letters[word] = chr(n if n < 0xD800 else n + 0x800)  # surrogates are no letters
        return "".join(map(self.letters.__getitem__, words))

    def scan(self, words: list[bytes]) -> tuple[list[int], set]:
        """Numbers of the words inside any match, ascending, and the items matched."""
        items, change = set(), np.zeros(len(words) + 1, np.int64)
        if not words or not self.letters:
            return [], items
        letter = self.letters.get
        for end, (length, ids) in self.automaton.iter("".join([letter(w, "\0") for w in words])):
            change[end - length + 1] += 1
            change[end + 1] -= 1
            items.update(ids)
        return np.flatnonzero(np.cumsum(change)[:-1]).tolist() if items else [], items


def located(text: str, hits: Sequence[int]) -> list[dict]:
    """Each hit word's number and its character offsets in the original text."""
    at = [m.span() for m in _WORD.finditer(text)] if hits else []
    return [{"word": k, "start": at[k][0], "end": at[k][1]} for k in hits]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, *, keep: Sequence[str] = ("doc_id",),
                   text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 10,
                   max_benchmark_bytes: int = MAX_BENCHMARK_BYTES) -> DataFrame:
    """``keep..., n_words, hits, items``: what of every text occurs in the benchmark.

    ``hits`` are the words inside any occurrence of ``window`` consecutive words
    of an item (of the whole item, if it is shorter): the word's number and its
    offsets in the original text. ``items`` are the sorted ids of such items.
    NULL and empty texts have no words and no hits; items without a word match
    nothing, and an item without an id is matched but not listed. Repeated rows
    each give a row. A benchmark of more than ``max_benchmark_bytes`` is scanned
    for in as many passes as it needs. Each pass takes a part of its items to the tasks,
    and what it found is stored before the next part is read.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = max(1, math.ceil(size / max_benchmark_bytes))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(n_parts))
    work_dir = fresh_work_dir(spark, "benchmark")

    hit = "array<struct<word:int,start:int,end:int>>"
    state = docs.select(F.struct(*keep).alias("kept"), F.col(text).cast("string").alias("text"),
                        F.array().cast(hit).alias("hits"), F.array().cast("array<string>").alias("items"))
    for k in range(n_parts):
        sent = spark.sparkContext.broadcast([(r.item, r.text) for r in items.where(part == k).collect()])

        def start(sent=sent):
            windows = Windows(sent.value, window)

            def work(texts):
                n_words, hits, found = [], [], []
                for t in texts:
                    words = normal_words(t)
                    numbers, matched = windows.scan(words)
                    n_words.append(len(words))
                    hits.append(located(t, numbers))
                    found.append([i for i in matched if i is not None])
                return n_words, hits, found
            return work

        last = k == n_parts - 1
        found = map_texts(state, ["kept", "hits", "items"] + ["text"] * (not last), "text",
                          f"n_words bigint, new_hits {hit}, new_items array<string>", start)
        state = found.select("kept", *["text"] * (not last), "n_words", F.array_union("hits", "new_hits").alias("hits"),
                             F.array_union("items", "new_items").alias("items"))
        if not last:
            state.write.mode("overwrite").parquet(f"{work_dir}/{k % 2}")
            state = spark.read.parquet(f"{work_dir}/{k % 2}")
            sent.destroy()
    return state.select("kept.*", "n_words", F.array_sort("hits").alias("hits"),
                        F.array_sort("items").alias("items"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without a word in a passage of the benchmark, with their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    found = benchmark_hits(rows, benchmark, keep=["row"], text="text", **options)
    return found.where(F.size("hits") == 0).select("row.*")
