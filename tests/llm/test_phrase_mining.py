"""Phrase mining against counting everything."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linkcomp.llm import phrase_mining
from tests.llm.conftest import table


def count_all(rows, least, most):
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {part for p, a in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * frequent[part]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found += [(lang, k, p.decode(), -a, left, right, totals[lang], -score)
                  for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], start=1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(4)
    words = ["The", "old", "river", "bank\tis", "Été", "\U0001f600", "a", "b"] + [f"w{k}" for k in range(40)]
    odds = 1 / np.arange(2, len(words) + 2)
    lines = [" ".join(draw.choice(words, 30, p=odds / odds.sum())) + draw.choice([".", ",x", "\n", "\r\n", "\x0b", ""]) for _ in range(500)]
    return [("en", x) for x in lines] + [(None, x) for x in lines[:200]] + [("de", None), ("de", ""), ("fr", " .. ,"), ("en", "New York, new york " * 40)]


def documents(spark, texts):
    rows = [(k, t, lang, 1, 2, "x") for k, (lang, t) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, a int, part int, phrase string")


@pytest.mark.parametrize("least, most", [(10, 2000), (2, 50)])
def test_collocations(spark, texts, least, most):
    got = phrase_mining.collocations(documents(spark, texts), least=least, most=most)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == count_all(texts, least, most)


def test_no_documents(spark, no_docs):
    assert phrase_mining.collocations(no_docs).count() == 0
    assert phrase_mining.collocations(table(spark, [(1, None)])).count() == 0


def test_summaries_keep_what_is_frequent():
    """Whatever the order and the split into summaries."""
    draw = np.random.default_rng(8)
    for _ in range(50):
        all_keys = np.minimum(draw.zipf(1.3, 5000), 4000).astype(np.uint32)
        least = int(draw.integers(2, 60))
        summary = phrase_mining.Summary(len(all_keys) // least + 1)
        for part in np.array_split(draw.permutation(all_keys), draw.integers(1, 40)):
            summary.add(*np.unique(part, return_counts=True))
        kept = set(summary.frequent(least).tolist())
        assert {k for k, n in Counter(all_keys.tolist()).items() if n >= least} <= kept
        assert summary.lowered < least and len(summary.keys) <= summary.capacity


def test_phrases_across_slices(monkeypatch, texts):
    """Texts cut into many slices, and words numbered afresh, give the same hashes."""
    def read():
        batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": [t for _, t in texts]})
        found = Counter()
        for sums in phrase_mining._hash_counts(3)(iter([batch])):
            for part, _, keys, counts in zip(*(c.to_pylist() for c in sums.columns)):
                for key, n in zip(np.frombuffer(keys, np.uint32).tolist(), np.frombuffer(counts, np.uint32).tolist()):
                    found[part, key] += n
        return found

    whole = read()
    for name, value in (("SLICE_BYTES", 50), ("HELD", 300), ("MOST_WORDS", 20)):
        monkeypatch.setattr(phrase_mining, name, value)
    assert read() == whole


def test_scores_are_exact(spark):
    counts = [(10**14 + 7, 10**14 + 9, 10**14 + 11), (3, 7, 11), (999_999_999_999_999, 999_999_999_999_999, 999_999_999_999_999)]
    df = spark.createDataFrame(counts, "a bigint, l bigint, r bigint")
    got = [r.score for r in df.select(phrase_mining._score("a", "l", "r").alias("score")).collect()]
    assert got == [1_000_000 * a * a // (left * right) for a, left, right in counts]


def test_a_task_holds_little_besides_its_words():
    draw = np.random.default_rng(3)
    texts = [" ".join(map(str, draw.integers(0, 5000, 100_000))) for _ in range(30)]
    batch = pa.record_batch({"lang": ["en"] * len(texts), "text": texts})
    tracemalloc.start()
    try:
        assert sum(sum(part["mass"].to_pylist()) for part in phrase_mining._hash_counts(2)(iter([batch]))) == 30 * (99_999 + 99_998)
        assert tracemalloc.get_traced_memory()[1] < 250e6
    finally:
        tracemalloc.stop()
