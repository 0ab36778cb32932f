"""Pack tokenized documents into fixed-size training windows.

Sum-of-squares online packing: an array counts the partly filled windows at
each fill level, and a document goes to the level whose change keeps the sum of
squared counts smallest. That keeps all levels in supply, so that most
documents find a window they fill exactly. Each task packs the documents it
reads, so nothing is shuffled and the work scales with the number of tasks.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.words import find_words, slices

WINDOW = 2048
END_OF_DOCUMENT = 1
PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                "token_ids binary")

# Splits where the vocabulary's own pre-tokenizer splits, for texts of ASCII and Latin letters.
_LETTERS = "a-zß-öø-ſ"
_PIECES = re.compile(rf"[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\s0-9{_LETTERS}]+")
_OTHER_SCRIPT = re.compile(r"<\||[^\x21-\x7eÀ-ÖØ-öø-ſ]|İ")
_REMEMBERED_PIECES = 400_000
_REMEMBERED_WORDS = 2_000_000


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies use for the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{b: chr(b) for b in shown}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}


class _PieceIds(dict):
    """Token ids of pre-tokenized pieces, filled on demand."""

    def __init__(self, model):
        super().__init__()
        self.model, self.letters = model, _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _REMEMBERED_PIECES:
            self.clear()
        spelled = piece.encode().decode("latin-1").translate(self.letters)
        ids = self[piece] = np.array([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes()
        return ids


class WordTokenizer:
    """Token ids of whole texts for a vocabulary that never joins words.

    Such a vocabulary gives a text the ids of its words one after the other,
    so a word is encoded when a worker first meets it and looked up by its
    64-bit hash from then on. Words of ASCII and Latin letters go straight to
    the merge model, piece by piece; others take the full encoder.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = _PieceIds(self.tokenizer.model)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)     # sorted
        self.first = np.zeros(0, np.int64)       # where a word's ids start in self.ids
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def _word(self, word: str) -> bytes:
        if _OTHER_SCRIPT.search(word):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.pieces.__getitem__, _PIECES.findall(word.lower())))

    def _learn(self, hashes: np.ndarray, spelled: list[str]) -> None:
        encoded = [self._word(w) for w in spelled]
        count = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(encoded), "<u4")])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first, self.count = np.insert(self.first, at, first), np.insert(self.count, at, count)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null texts have none."""
        found = find_words(texts)
        distinct, example, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > _REMEMBERED_WORDS:
            self._forget()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            self._learn(distinct[new], [found.spelled(i) for i in example[new]])
        known = np.searchsorted(self.hashes, distinct)[which]
        count = self.count[known]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.first[known] - ends[:-1], count)]
        cuts = ends[found.bounds]
        return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer a Python worker, so that later tasks find its pieces remembered."""
    return WordTokenizer(path)


class WindowPacker:
    """Places pieces into windows; ``close`` hands out what is still open."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)       # open windows by fill level
        self.open: dict[int, list[list]] = {}               # fill level -> windows, each a list of pieces

    def level_for(self, size: int) -> int:
        """The fill level to put ``size`` tokens on; 0 opens a window."""
        levels = self.counts[:self.window - size + 1]
        after = self.counts[size:].copy()
        after[-1] = 0                                       # full windows are not counted
        change = 2 * (after - levels) + 2
        change[-1] -= 1                                     # a full window adds no square of its own
        change[0] = 2 * after[0] + 1 if size < self.window else 0
        change[1:][levels[1:] == 0] = np.iinfo(np.int64).max
        best = change.min()
        return int(np.flatnonzero(change == best)[-1])      # on ties the fullest window

    def add(self, piece: tuple, size: int) -> list | None:
        """Place a piece; returns the window if that fills it."""
        level = self.level_for(size)
        if level:
            self.counts[level] -= 1
            held = self.open[level].pop()
        else:
            held = []
        held.append(piece)
        if level + size == self.window:
            return held
        self.counts[level + size] += 1
        self.open.setdefault(level + size, []).append(held)
        return None

    def close(self) -> Iterator[list]:
        """The open windows' pieces, joined end to end and cut so that only the last window is partly filled."""
        rest = [p for level in sorted(self.open, reverse=True) for held in self.open[level] for p in held]
        current, room = [], self.window
        for doc, start, ids, total in rest:
            while len(ids):
                part = ids[:4 * room]
                current.append((doc, start, part, total))
                start, ids, room = start + len(part) // 4, ids[len(part):], room - len(part) // 4
                if not room:
                    yield current
                    current, room = [], self.window
        if current:
            yield current


def _packed(batches: Iterator[pa.RecordBatch], tokenizer_path: str, window: int) -> Iterator[pa.RecordBatch]:
    tokenize, packer = _tokenizer(tokenizer_path), WindowPacker(window)
    next_id = TaskContext.get().partitionId() << 40
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    rows: list[tuple] = []
    held_bytes = 0

    def emit(pieces: list) -> None:
        nonlocal next_id, held_bytes
        offset = 0
        for doc, start, ids, total in pieces:
            rows.append((doc, start, len(ids) // 4, total, next_id, offset, ids))
            offset += len(ids) // 4
            held_bytes += len(ids)
        next_id += 1

    def batch() -> pa.RecordBatch:
        nonlocal rows, held_bytes
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
        kinds = [pa.int64()] * 6 + [pa.binary()]
        out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        rows, held_bytes = [], 0
        return out

    for given in batches:
        for lo, hi in slices(given.column(1)):
            texts = given.column(1).slice(lo, hi - lo)
            for doc, ids in zip(given.column(0).slice(lo, hi - lo).to_pylist(), tokenize(texts)):
                ids += end
                total = len(ids) // 4
                for at in range(0, total, window):
                    part = ids[4 * at:4 * (at + window)]
                    if full := packer.add((doc, at, part, total), len(part) // 4):
                        emit(full)
                if held_bytes >= 4 << 20:
                    yield batch()
    for pieces in packer.close():
        emit(pieces)
    if rows:
        yield batch()


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW) -> DataFrame:
    """Cut and place every document's tokens into windows of ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document's tokens are its text's ids and one end mark (id 1), so a null or
    empty text is the mark alone. Repeated rows are packed as often as they
    occur. Only documents longer than a window are cut, and the few that share
    a task's last, partly filled windows. One row per piece:

    ``start``/``length`` its place in the document, ``doc_tokens`` the
    document's total, ``sequence_id``/``offset`` its place in a window (filled
    from 0 without gaps), ``token_ids`` little-endian unsigned 32-bit ids.
    An empty table gives no rows.

    ``tokenizer_path``: a vocabulary file readable on every executor, by
    default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names. It
    must split at white space.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(lambda batches: _packed(batches, path, window), PIECE_SCHEMA))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into windows of 2,048 tokens; ids are given by their CRC-32."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
