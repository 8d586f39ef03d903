"""Operators that compare rows with each other, against brute force on the same rows."""

import base64
import gzip
import hashlib
import io
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from linkcomp.llm import line_dedup, packing, simhash_dedup, warc
from tests.llm.conftest import prose, table
from tests.union_find import components


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, odd_texts, no_docs):
    base = prose(50, 300).split()
    near = [(100 + k, " ".join([*base[:k], "changed", *base[k + 1:]])) for k in range(0, 300, 7)]
    texts = [x for x in odd_texts if x[0] != 8] + near
    got = simhash_dedup.near_duplicates(table(spark, texts)).collect()
    prints = [simhash(t) for _, t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a + 1) if (prints[a] ^ prints[b]).bit_count() <= 2]
    label = components(range(len(texts)), links)
    smallest = defaultdict(list)
    for k, (i, _) in enumerate(texts):
        smallest[label[k]].append(i)
    want = Counter((i, prints[k], min((j for j in smallest[label[k]] if j is not None), default=None)) for k, (i, _) in enumerate(texts))
    assert Counter((r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in got) == want
    kept = simhash_dedup.without_near_duplicates(table(spark, texts))
    assert Counter(r.doc_id for r in kept.collect()) == Counter({min((j for j in g if j is not None), default=None): 1 for g in smallest.values()}.keys())
    assert kept.columns == table(spark, texts).columns
    assert simhash_dedup.near_duplicates(no_docs).count() == simhash_dedup.without_near_duplicates(no_docs).count() == 0


def test_links_join_all_close_fingerprints(spark):
    """Crowded shards too: values that share most of their bits."""
    draw = np.random.default_rng(9)
    values = {int(v) for v in draw.integers(0, 1 << 14, 1500)} | {int(v) for v in draw.integers(-(1 << 62), 1 << 62, 200)}
    values |= {v ^ 5 << 40 for v in list(values)[:50]}
    table_ = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    from linkcomp.workspace import fresh_work_dir
    links = simhash_dedup.near_links(table_, fresh_work_dir(spark, "test"), crowded=100).collect()
    bits = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert all(bits(r.src, r.dst) <= 2 for r in links)
    ordered = sorted(values)
    u = np.array(ordered, np.int64)
    true = [(a, ordered[j]) for k, a in enumerate(ordered) for j in np.flatnonzero(np.bitwise_count((u[:k] ^ u[k]).view(np.uint64)) <= 2)]
    assert components(values, true) == components(values, [(r.src, r.dst) for r in links])


def test_archives_round_trip(spark, scratch):
    pages = [(3, "u3", "<p>same</p>"), (1, "u1\r\nX: y", "<p>same</p>"), (2, None, None), (4, "u4", ""), (5, "é", "WARC/1.1\r\n\r\n\r\n\r\nü" * 40),
             (5, "é", "WARC/1.1\r\n\r\n\r\n\r\nü" * 40), (None, "n", "<p>same</p>"), (6, "l", "x" * 3_000_000), (7, "t", "a\r\n\r\n")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, digest string")
    warc.write_archives(df, f"{scratch}/warc")
    records = warc.read_archives(spark, f"{scratch}/warc")
    payloads = {r.payload_digest: bytes(r.payload) for r in records.collect() if r.record_type == "response"}
    for r in warc.resolve_revisits(records).collect():
        assert r.payload_bytes == len(payloads[r.payload_digest])
        assert base64.b32encode(hashlib.sha1(payloads[r.payload_digest]).digest()).decode() == r.payload_digest
    assert Counter(payloads.values()) == Counter({(h or "").encode() for _, _, h in pages})
    got = Counter((r.record_id, r.record_type, r.refers_to) for r in records.collect())
    u = lambda k: None if k is None else f"<urn:record:{k}>"
    assert got[u(3), "revisit", u(1)] == got[u(4), "revisit", u(2)] == got[u(1), "response", None] == 1
    assert got[u(5), "response", None] == 2 and sum(got.values()) == len(pages)
    warc.write_archives(df.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
    with pytest.raises(ValueError):
        list(warc.parse_warc(io.BytesIO(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nab")))


def test_repeated_passages_leave_later_documents(spark, odd_texts, no_docs):
    passage = "\n".join(prose(60 + k, 15) for k in range(4))
    licence = "\n".join(prose(70 + k, 6) for k in range(12))
    body = lambda k: "\n".join(prose(200 + 9 * k + j, 30) for j in range(8))
    texts = [(1, f"{body(1)}\n{passage}\n{body(2)}"), (2, f"{body(3)}\n{passage}\n{body(4)}"), (3, f"{passage}\n{body(5)}"),
             (4, f"{body(6)}\n{licence}"), (5, f"{body(7)}\nx\n{licence}\n{body(8)}"), (6, body(9)), (7, body(9)), (8, f"{body(10)}\n{prose(60, 15)}"),
             (None, "alone"), (9, None), (10, ""), (2, f"{body(3)}\n{passage}\n{body(4)}")]
    df = table(spark, texts)
    got = line_dedup.without_repeated_passages(df)
    assert got.schema == df.schema
    out = defaultdict(list)
    for r in got.collect():
        out[r.doc_id].append(r.text)
    same = dict(texts)
    assert out[1] == [same[1]] and out[2] == [f"{body(3)}\n{body(4)}"] * 2 and out[3] == [body(5)]
    assert out[4] == [same[4]] and len(out[5][0].split()) <= len(same[5].split()) - 60 and body(7) in out[5][0] and body(8) in out[5][0]
    assert [out[k] for k in (6, 8, None, 9, 10)] == [[same[k]] for k in (6, 8, None, 9, 10)]
    assert out[7] == [""]  # a whole copy repeats nothing but passages
    assert line_dedup.without_repeated_passages(no_docs).count() == 0
    assert line_dedup.without_repeated_passages(table(spark, odd_texts)).count() == len(odd_texts)


def test_passages_of_short_lines_leave_whole(spark):
    lines = lambda start, n: [f"verse {start + k} of many" for k in range(n)]
    passages = [lines(5000 + 50 * k, 13) for k in range(30)]
    texts = [(100 * d + k, "\n".join([*lines(100_000 * d + 90 * k, 9), *p, *lines(100_000 * d + 90 * k + 40, 9)]))
             for k, p in enumerate(passages) for d in (1, 2)]
    for r in line_dedup.without_repeated_passages(table(spark, texts)).collect():
        text = dict(texts)[r.doc_id].split("\n")
        assert r.text.split("\n") == (text if r.doc_id < 200 else text[:9] + text[-9:])


def test_near_duplicates_lose_what_their_first_loses(spark):
    """An edited copy stays near its first document, and a passage stays in a document that is kept."""
    body = [prose(300 + k, 30) for k in range(60)]
    passage = [prose(60 + k, 15) for k in range(4)]
    edited = [f"{x} x" if k % 12 == 5 else x for k, x in enumerate(body)]
    texts = [(1, "\n".join(passage)), (2, "\n".join([*body, *passage])), (3, "\n".join([*edited, *passage]))]
    groups = simhash_dedup.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in groups} == {1: 1, 2: 2, 3: 2}
    got = line_dedup.without_repeated_passages(table(spark, texts), copies_follow=True)
    assert {r.doc_id: r.text for r in got.collect()} == {1: texts[0][1], 2: "\n".join(body), 3: "\n".join(edited)}


def test_chunks_resist_shifts():
    lines = [prose(k, 4) for k in range(200)]
    one, two = (Counter(c["hash"] for c in line_dedup.line_chunks("\n".join(x))) for x in (lines, ["new line", *lines[:90], "another", *lines[90:]]))
    assert sum((one - two).values()) <= 4


def test_packing(spark, odd_texts, no_docs):
    texts = [*odd_texts, *[(100 + k, prose(k % 40, 5 + k % 60)) for k in range(400)]]
    got = packing.packed(table(spark, texts), 1000, part_rows=150).collect()
    rest = Counter((i, len(t or "")) for i, t in texts)
    total = Counter()
    for r in got:
        total[r.doc_id] += r.length
    want = Counter()
    for (i, n), c in rest.items():
        want[i] += n * c
    assert total == want
    bins = defaultdict(list)
    for r in got:
        if r.length:
            bins[r.bin].append((r.offset, r.length, r.doc_id))
    for parts in bins.values():
        parts.sort()
        assert all(a + n <= b for (a, n, _), (b, _, _) in zip(parts, parts[1:])) and parts[-1][0] + parts[-1][1] <= 1000
        held = [dict(texts)[i] for _, n, i in parts if n < 1000]
        assert len(held) == len(set(held))  # no two copies in one sequence
    assert packing.packed(no_docs, 1000).count() == 0


def test_empty_texts_share_bins(spark):
    empty = spark.range(20_000).selectExpr("id doc_id", "if(id % 2 = 0, null, '') text", "'s' source")
    assert packing.packed(empty, 1000).select("bin").distinct().count() == 1
    bins = {r.doc_id: r.bin for r in packing.packed(table(spark, [(1, ""), (2, None), (3, "ab"), (4, "ab")]), 1000).collect()}
    assert bins[3] != bins[4]


def test_tightest_compatible_bin():
    """Each document against a search of all open bins."""
    draw = np.random.default_rng(2)
    bins, rooms = packing.Bins(100), []
    for _ in range(500):
        length, bits = int(draw.integers(1, 60)), 1 << int(draw.integers(0, 6))
        fits = [(room, k) for k, (room, held) in enumerate(rooms) if room >= length and room and not held & bits]
        found = bins.tightest(length, bits)
        assert found == (min(fits) if fits else (None, None))
        k, _ = bins.put(*found, length, bits)
        if k == len(rooms):
            rooms.append((100, 0))
        rooms[k] = (rooms[k][0] - length, rooms[k][1] | bits)
