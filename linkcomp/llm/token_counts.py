"""Token counts of whole texts.

Texts are cut where a tokenizer's own split pattern always cuts too, between a
character that is no white space and the space, tab or newline after it, so
the counts of the pieces add up to the count of the text. Pieces are encoded in
batches of about equal bytes, and only their lengths are kept. Natural text
repeats its words, so each task remembers the lengths of short pieces.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcomp.llm.texts import map_texts

#: Bytes of text given to the tokenizer at once.
BATCH_BYTES = 1 << 20
#: Characters up to which a piece's length is remembered, and how many are.
SHORT_PIECE, REMEMBERED = 48, 400_000

# A piece starts at the front or at a space, tab or newline behind a character
# that is no white space. Rarer white space never starts a piece, as libraries
# differ on what counts as white space there.
_PIECE = re.compile(r"\s*\S+(?:[^\S \t\n]\s*\S*)*|\s+")


def batches_by_bytes(texts: Iterable[str], limit: int = BATCH_BYTES) -> Iterable[list[str]]:
    """``texts`` in lists of about ``limit`` UTF-8 bytes; a longer text is alone."""
    batch, size = [], 0
    for text in texts:
        n = len(text.encode("utf-8", "surrogatepass"))
        if batch and size + n > limit:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += n
    if batch:
        yield batch


def _splits_at_spaces(config: dict) -> bool:
    """Whether the tokenizer splits byte-level words and changes no text first."""
    pre = config.get("pre_tokenizer") or {}
    return (config.get("normalizer") is None and pre.get("type") == "ByteLevel"
            and pre.get("use_regex", True) and not pre.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"])
                        for t in config.get("added_tokens", [])))


def load_counter(path: str) -> Callable[[Sequence[str]], list[int]]:
    """A function from texts to their token counts, for a ``tokenizers`` JSON
    file or a ``sentencepiece`` model file. No special tokens are added."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for b in batches_by_bytes(texts)
                              for ids in model.encode(b, num_threads=1)]

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    # A file may ask for texts of one length, which would be counted instead.
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Iterable[str]) -> list[int]:
        return [len(e) for b in batches_by_bytes(texts)
                for e in tokenizer.encode_batch_fast(b, add_special_tokens=False)]

    with open(path, encoding="utf-8") as file:
        if not _splits_at_spaces(json.load(file)):
            return encode
    known: dict[str, int] = {}

    def count(texts: Sequence[str]) -> list[int]:
        if len(known) > REMEMBERED:
            known.clear()
        totals = []
        for group in batches_by_bytes(texts, 8 * BATCH_BYTES):
            pieces = [_PIECE.findall(t) for t in group]
            new = list({p for ps in pieces for p in ps if p not in known})
            known.update(zip(new, encode(new)))
            totals += [sum(map(known.__getitem__, ps)) for ps in pieces]
            for piece in new:
                if len(piece) > SHORT_PIECE:
                    del known[piece]
        return totals

    return count


def token_counts(docs: DataFrame, tokenizer_path: str, *, text: str = "text",
                 keep: Sequence[str] = ("doc_id",), max_tokens: int = 512) -> DataFrame:
    """``keep..., n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``n_bytes`` are the text's UTF-8 bytes; ``over_limit`` says whether it has
    more than ``max_tokens`` tokens. A NULL text counts as empty. Repeated rows
    each give a row, and no other column of ``docs`` is read. The tokenizer's
    file is sent to the executors, so only the driver needs to see its path.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def start():
        count = load_counter(SparkFiles.get(name))
        return lambda texts: [count([t or "" for t in texts])]

    counts = map_texts(docs.withColumn("_n_bytes", F.octet_length(F.coalesce(F.col(text), F.lit("")))),
                       [*keep, "_n_bytes"], text, "n_tokens bigint", start)
    return counts.select(*keep, F.col("_n_bytes").cast("bigint").alias("n_bytes"), "n_tokens",
                         (F.col("n_tokens") > max_tokens).alias("over_limit"))
