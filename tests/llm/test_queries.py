"""The corpus jobs over stored tables: every column of every row, against plain Python on the same rows."""

import base64
import hashlib
import os
import re
from collections import defaultdict
from itertools import groupby

import pytest
import sentencepiece
import tokenizers

from linkcomp.llm import line_dedup, queries
from tests.llm.conftest import prose, table
from tests.llm.test_group_operators import simhash
from tests.union_find import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def found(df, *columns):
    rows = [tuple(r) for r in df.select(*columns).collect()]
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r[1:] for r in rows}


def test_quality_measurements(spark, folder, docs):
    want = {}
    for i, text in docs.items():
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = defaultdict(list)
        for k in range(len(words) - 2):
            windows[tuple(words[k:k + 3])].append(k)
        again = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(3)}
        n = len(words)
        want[i] = (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again),
                   n < 50 or 100 * len(again) > 50 * n)
    ledger = queries.quality_ledger(spark, folder)
    assert found(ledger, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert ledger.where("kept and base_failed").isEmpty()


def test_token_counts(spark, folder, docs):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    count = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in docs.items()}
    got = found(queries.document_token_counts(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert got == {i: (len((t or "").encode()), count[i], count[i] > 512) for i, t in docs.items()}


def test_near_duplicate_groups(spark, folder, docs):
    prints = {i: simhash(t) for i, t in docs.items()}
    links = [(a, b) for a in docs for b in docs if a > b and (prints[a] ^ prints[b]).bit_count() <= 2]
    label = components(docs, links)
    got = found(queries.near_duplicate_documents(spark, folder), "doc_id", "fingerprint", "component_id")
    assert got == {i: (f"{prints[i]:016x}", label[i]) for i in docs}


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    got = found(queries.archived_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    for i, page in pages.items():
        revisit = first[page] != i
        assert got.pop(i) == (len(page), base64.b32encode(hashlib.sha1(page).digest()).decode(),
                              "revisit" if revisit else "response", first[page] if revisit else None)
    assert not got


def test_contaminated_documents(spark, folder, docs):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = split(r.text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(str(r.item_id))
    want = {}
    for i, text in docs.items():
        words, hit, items = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    items |= windows[tuple(words[k:k + size])]
        want[i] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert found(queries.contaminated_documents(spark, folder),
                 "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_secret_spans(spark, folder, docs):
    kinds = {
        "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
                   lambda m: len(m[2]) >= 8),
        "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
        "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 32)}
    got = found(queries.document_secrets(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assert got.keys() == docs.keys()
    for i, text in docs.items():
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, (rule, long)) in enumerate(kinds.items())
                 for m in rule.finditer(text or "") if long(m)]
        *counts, digest, every = got[i]
        assert counts == [sum(s[1] == k for s in spans) for k in range(3)], i
        assert digest == sha(",".join(s[2] for s in sorted(spans)))
        assert {s[2] for s in spans} <= set(every.split(","))


def test_encoded_documents(spark, folder, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECES))
    want = {}
    for i, text in docs.items():
        ids = library.encode(text or "", add_eos=True)
        want[i] = (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))
    assert found(queries.encoded_documents(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_quality_scores_and_verdicts(spark, folder, docs):
    rows = queries.document_quality_scores(spark, folder).collect()
    assert {r.doc_id for r in rows} == docs.keys() and len(rows) == len(docs)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_passages_of_long_lines(spark):
    """Lines of five words or more, shared by chance in runs of all lengths."""
    shared = [prose(900 + k, 9) for k in range(60)]
    texts = []
    for i in range(80):
        lines = []
        for k in range(6):
            at, n = (i * 7 + k * 11) % 50, (i + 3 * k) % 8
            lines += [prose(2000 + 10 * i + k, 12), *shared[at:at + n], ""]
        texts.append((i, "\n".join(lines)))
    owner = {}
    for i, text in texts:
        for line in text.split("\n"):
            owner.setdefault(line, i)
    want = {}
    for i, text in texts:
        kept = []
        for repeated, run in groupby(text.split("\n"), lambda line: not line or owner[line] < i):
            run = list(run)
            if repeated and sum(len(line.split()) for line in run) >= 40:
                run = [""] * (not run[0]) + [""] * (not run[-1])  # blank lines around a passage stay
            kept += run
        want[i] = "\n".join(kept)
    got = line_dedup.without_repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id: r.text for r in got} == want
    assert sum(want[i] != t for i, t in texts) > 20
