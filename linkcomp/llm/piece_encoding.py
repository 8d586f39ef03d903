"""SentencePiece encoding by backtracking over longest matches.

Merging pairs one by one until nothing merges gives every text one encoding. The
same encoding is found from left to right: take the longest piece that matches,
check that it can stand beside the piece before it, and fall back to shorter ones.
Two pieces can stand beside each other if merging their joined text again gives
just these two. A place from which no piece leads on is remembered in a bitfield
and never tried again, so the work stays in proportion to the text.

No piece goes on across the start of a word, so texts are cut there. Natural text
repeats its words, and each task remembers how they were encoded.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from linkcomp.llm.texts import map_texts

#: Stands for a space inside pieces.
SPACE = "▁"
#: Characters up to which a word's encoding is remembered, and how many are.
SHORT_WORD, REMEMBERED = 48, 400_000
#: Pairs of pieces whose check is remembered.
REMEMBERED_PAIRS = 1 << 20


class PieceEncoder:
    """Encodes normalized text into the pieces of a merge-type (BPE) vocabulary.

    ``scores`` maps each piece to its score. Of all neighbours that join to a piece,
    the pair with the highest score merges first, the leftmost of equals.
    Characters that are no piece stand alone."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        # A piece that merging never makes can't be in any encoding.
        reachable = {p for p in scores if len(p) == 1 or self.merged(p) == [p]}
        # The next shorter match at the same place; one character always matches.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if n == 1 or p[:n] in reachable), None) for p in reachable}
        self.matches = ahocorasick.Automaton()
        for piece in reachable:
            self.matches.add_word(piece, (len(piece) - 1, piece))
        if reachable:
            self.matches.make_automaton()
        self.fits = lru_cache(REMEMBERED_PAIRS)(lambda a, b: self.merged(a + b) == [a, b])

    def merged(self, text: str) -> list[str]:
        """The encoding of a short text, by merging its characters."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not ranked:
                break
            k = min(ranked)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def encode(self, text: str) -> list[str]:
        """The same for a text of any length, by backtracking."""
        longest = list(text)
        if self.shorter:
            for end, (before, piece) in self.matches.iter(text):
                longest[end - before] = piece  # matches come by their ends, so the longest comes last
        failed = bytearray(len(text) // 8 + 1)
        found, at = [], 0
        piece = longest[0] if text else None
        while at < len(text):
            end = at + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and (not found or self.fits(found[-1], piece)):
                found.append(piece)
                at = end
                piece = longest[at] if at < len(text) else None
                continue
            piece = self.shorter.get(piece)
            while piece is None:  # nothing leads on from here
                failed[at >> 3] |= 1 << (at & 7)
                last = found.pop()
                at -= len(last)
                piece = self.shorter.get(last)
        return found


@lru_cache(1)  # a worker keeps it, and the words it knows, from task to task
def load_codec(path: str) -> tuple[Callable[[str], np.ndarray], Callable[[np.ndarray], str]]:
    """Functions from a text to its ids, an end id last, and from ids to their text.

    ``path`` is a ``sentencepiece`` model of merge type with byte fallback, whose own
    normalizer is applied first and whose own decoder turns ids back into text."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    processor = SentencePieceProcessor(model_file=path)
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(processor.serialized_model_proto())
    kinds = model.SentencePiece
    special = {p.type for p in model.pieces} - {kinds.NORMAL, kinds.UNKNOWN, kinds.CONTROL, kinds.BYTE}
    if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback or special:
        raise ValueError(f"{path} is no merge-type model with byte fallback and plain pieces")

    ids = {p.piece: k for k, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
    encoder = PieceEncoder({p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL})
    byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    end = np.int32(processor.eos_id()).tobytes()
    # Words can be encoded apart if no piece has a space behind another character, and so
    # can characters that are in no longer piece, such as line ends.
    longer = [piece for piece in ids if len(piece) > 1]
    joining = re.escape("".join(sorted(set("".join(longer)) - {SPACE})))
    apart = joining and not any(SPACE in piece.lstrip(SPACE) for piece in longer)
    word = re.compile(f"{SPACE}+[{joining}]*|[{joining}]+|[^{SPACE}{joining}]+" if apart else r"(?s:.+)")
    known: dict[str, bytes] = {}

    def encoded(part: str) -> bytes:
        found: list[int] = []
        for piece in encoder.encode(part):
            found += [ids[piece]] if piece in ids else [byte_ids[b] for b in piece.encode("utf-8", "surrogatepass")]
        return array("i", found).tobytes()

    def encode(text: str) -> np.ndarray:
        if len(known) > REMEMBERED:
            known.clear()
        parts = []
        for part in word.findall(processor.normalize(text)):
            if (found := known.get(part)) is None:
                found = encoded(part)
                if len(part) <= SHORT_WORD:
                    known[part] = found
            parts.append(found)
        return np.frombuffer(b"".join([*parts, end]), np.int32)

    return encode, lambda found: processor.decode(found.tolist())


def encoded_texts(docs: DataFrame, model_path: str, *, keep: Sequence[str] = ("doc_id",), text: str = "text",
                  decoded: bool = True) -> DataFrame:
    """``keep..., ids, decoded`` for every row of ``docs``: the ids of its whole text, an
    end id last, and the text they decode to (left out unless ``decoded``).

    A NULL text counts as empty and has the end id alone. Repeated rows each give a
    row, and no other column of ``docs`` is read. The model's file is sent to the
    executors, so only the driver needs to see its path.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def start():
        encode, decode = load_codec(SparkFiles.get(name))

        def work(texts):
            ids = [encode(t or "") for t in texts]
            return (ids, list(map(decode, ids))) if decoded else (ids,)
        return work

    return map_texts(docs, keep, text, "ids array<int>" + ", decoded string" * decoded, start)
