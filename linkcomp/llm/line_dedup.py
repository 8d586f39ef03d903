"""Removing passages that repeat across documents.

Texts are cut into chunks of lines at places that the lines themselves choose: a
rolling hash over the hashes of neighbouring lines says where a chunk ends, and
a line of some length stands alone. An inserted line therefore shifts only the
chunks around it, and a passage is cut alike wherever it stands. Where a passage
ends inside a chunk, the chunk beside it is also looked up with the lines that
follow or precede it, one more at a time. A chunk found in several documents
stays in the one with the smallest id. In the others it goes if, together with
what repeats beside it, it is long enough to be a passage. Hashes only propose
chunks; their bytes are compared before any goes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcomp.llm.simhash_dedup import first_of_copies
from linkcomp.llm.texts import map_texts
from linkcomp.workspace import fresh_work_dir

#: Words from which a line is a chunk of its own.
LONG_LINE = 5
#: One in so many places between short lines ends a chunk.
MEAN_SHORT_LINES = 2
#: Short lines with words after which a chunk ends in any case, as in a refrain of equal lines.
MOST_SHORT_LINES = 16

CHUNK = "first:int,end:int,hash:binary"


def _chunk(lines: Sequence[str], first: int, end: int) -> dict:
    data = "\n".join(lines[first:end]).encode("utf-8", "surrogatepass")
    return {"first": first, "end": end, "hash": xxhash.xxh3_128_digest(data)}


def line_chunks(text: str | None) -> list[dict]:
    """The chunks of a text: its lines from ``first`` up to ``end`` and a hash of
    their bytes. Chunks without a word are left out."""
    lines = (text or "").split("\n")
    chunks, first, n_words, n_lines, before = [], 0, 0, 0, 0

    def close(end: int) -> None:
        if n_words:
            chunks.append(_chunk(lines, first, end))

    for k, line in enumerate(lines):
        own = len(line.split())
        if own >= LONG_LINE:
            close(k)
            first, n_words = k, own
            close(k + 1)
            first, n_words, n_lines, before = k + 1, 0, 0, 0
            continue
        n_words += own
        n_lines += own > 0
        here = xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass"))
        rolled = (before * 0x9E3779B97F4A7C15 + here) >> 7
        before = here
        if rolled % MEAN_SHORT_LINES == 0 or n_lines == MOST_SHORT_LINES:
            close(k + 1)
            first, n_words, n_lines = k + 1, 0, 0
    close(len(lines))
    return chunks


def extended_chunks(text: str | None) -> list[dict]:
    """The chunks of a text, and each chunk with the first or last short lines beside it."""
    lines, chunks = (text or "").split("\n"), line_chunks(text)
    short = [[k for k in range(c["first"], c["end"]) if 0 < len(lines[k].split()) < LONG_LINE] for c in chunks]
    found = chunks[:]
    for k, (one, two) in enumerate(pairwise(chunks)):
        found += [_chunk(lines, one["first"], line + 1) for line in short[k + 1]]
        # Whether a chunk ends after a passage's first line also hangs on the line before it.
        further = short[k - 1] if k and short[k] else []
        found += [_chunk(lines, line, two["end"]) for line in further + short[k]]
    return found


def lines_to_drop(lines: Sequence[str], repeated: Sequence[tuple[int, int]], min_words: int) -> list[tuple[int, int]]:
    """Ranges of ``lines`` that go: ``repeated`` ranges that overlap or have only blank
    lines between them are one passage, which goes if it has ``min_words`` words."""
    passages: list[list[int]] = []
    for first, end in sorted(repeated):
        if passages and not any(map(str.strip, lines[passages[-1][1]:first])):
            passages[-1][1] = max(passages[-1][1], end)
        else:
            passages.append([first, end])
    return [(a, b) for a, b in passages if sum(len(line.split()) for line in lines[a:b]) >= min_words]


def without_repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_words: int = 40,
                              copies_follow: bool = False, work_dir: str | None = None) -> DataFrame:
    """The rows and columns of ``docs``, with repeated passages taken out of ``text``.

    A passage of at least ``min_words`` words in repeated chunks stays in the
    document with the smallest id, one without an id first, and leaves the others,
    so nothing is left of a later copy. Rows with the same id and text are one document and
    are treated alike. NULL texts stay NULL; a text of which nothing is left is empty.

    With ``copies_follow``, for a search for near-duplicates that comes next, a
    near-duplicate loses only what the first document of its group loses too. It
    stays as close to that document as it was, and a passage stays in a document
    that the search will keep.
    """
    spark = docs.sparkSession
    work_dir = fresh_work_dir(spark, "line-dedup", work_dir)
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")) \
        .withColumn("version", F.xxhash64("text"))

    def start():
        return lambda texts: [[extended_chunks(t) for t in texts]]

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    def owners(chunks: DataFrame) -> DataFrame:
        """``hash, owner`` of the chunks that several documents have."""
        return chunks.groupBy("hash").agg(F.min("doc").alias("owner"), F.max("doc").alias("last")).where(
            ~F.col("owner").eqNullSafe(F.col("last"))).select("hash", "owner")

    found = map_texts(rows, ["id", "version"], "text", f"chunks array<struct<{CHUNK}>>", start)
    chunks = stored(found.select(F.struct("id", "version").alias("doc"), F.inline("chunks")), "chunks")
    marks = chunks.join(stored(owners(chunks), "repeated"), "hash")
    if copies_follow:
        copies = first_of_copies(rows.select(F.struct("id", "version").alias("doc"), "id", "text"), f"{work_dir}/copies")
        # Structs with NULL fields are equal to themselves, so they can be joined.
        marks = stored(marks.drop("owner").join(copies, "doc", "left")
                       .withColumn("leader", F.coalesce("leader", "doc")), "shared")
        leading = marks.where(F.col("leader") == F.col("doc"))
        marks = marks.join(stored(leading.select("hash", "leader").distinct(), "leading"), ["hash", "leader"]) \
            .join(stored(owners(leading), "owners"), "hash")
    else:
        marks = marks.withColumn("leader", F.col("doc"))
    goes = ~F.col("owner").eqNullSafe(F.col("leader"))
    marks = marks.groupBy("doc").agg(F.collect_set(F.struct("first", "end", "hash", goes.alias("goes"))).alias("marks"))
    marks = marks.select(F.col("doc.id").alias("mark_id"), F.col("doc.version").alias("mark_version"), "marks")
    # The text travels and is stored once, inside its row.
    marked = stored(rows.drop("text").join(
        marks, F.col("id").eqNullSafe(F.col("mark_id")) & (F.col("version") == F.col("mark_version")), "left")
        .select("row", "marks"), "marked").withColumn("text", F.col("row")[text].cast("string"))

    def bytes_of_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {}
            for t, ms in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lines = t.split("\n")
                seen.update(((m["hash"], "\n".join(lines[m["first"]:m["end"]])), None) for m in ms)
            yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in seen], pa.binary()),
                                              pa.array([c for _, c in seen], pa.string())], names=["hash", "chunk"])

    repeated = marked.where(F.col("marks").isNotNull()).select("text", "marks")
    unequal = repeated.mapInArrow(bytes_of_chunks, "hash binary, chunk string").distinct() \
        .groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    # Hashes of 128 bits that two different chunks share: none, in all likelihood.
    spared = {bytes(r.hash) for r in unequal.toLocalIterator()}

    schema = docs.schema
    place, names = schema.names.index(text), schema.names

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for t, ms in zip(*(c.to_pylist() for c in batch.columns[1:])):
                if ms:
                    repeated = [(m["first"], m["end"]) for m in ms if m["goes"] and m["hash"] not in spared]
                    lines = t.split("\n")
                    for first, end in reversed(lines_to_drop(lines, repeated, min_words)):
                        del lines[first:end]
                    t = "\n".join(lines)
                texts.append(t)
            columns = batch.column(0).flatten()
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return marked.select("row", "text", "marks").mapInArrow(cleaned, schema)
