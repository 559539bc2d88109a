"""Packing documents into fixed-length token sequences, in order, by dynamic programming.

The tokens of a task's documents form one stream.  It is cut into windows of at
most ``length`` tokens at the ends of documents or sentences, such that padding
plus truncation penalties are smallest.  The best start of the window that ends
at a cut is the minimum of a sliding range of earlier cuts, kept in a monotone
queue, so the work is linear in the number of cuts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.word_tokens import REMEMBERED_WORDS, gather_runs, text_slices, word_tokenizer
from tidewater.llm.worker_memory import releasing
from tidewater.session import ship_package

SLICE_BYTES = 2 << 20
STREAM_TOKENS = 1 << 19
SENTENCE_MARKS = set(".!?…。！？")


def best_cuts(cuts: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Positions that split ``cuts[0]..cuts[-1]`` into windows of at most ``length`` at the least cost.

    A window costs its padding up to ``length`` plus the penalty of the cut that
    ends it.  Neighbouring cuts must lie at most ``length`` apart.
    """
    places, costs = cuts.tolist(), penalties.tolist()
    came_from = [0] * len(places)
    queue = deque([(places[0], places[0], 0)])
    for j in range(1, len(places)):
        end = places[j]
        while queue[0][1] < end - length:
            queue.popleft()
        value, _, came_from[j] = queue[0]
        value += costs[j] + length
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, end, j))
    path, j = [], len(places) - 1
    while j > 0:
        path.append(places[j])
        j = came_from[j]
    return path[::-1]


def cut_places(doc_ends: np.ndarray, sentence_ends: np.ndarray, length: int, sentence_penalty: float,
               hard_penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Allowed cuts and their penalties; a sentence over a 32nd of ``length`` may be cut inside too."""
    costs = np.full(int(doc_ends[-1]) + 1, np.nan)
    costs[0] = costs[sentence_ends] = sentence_penalty
    costs[doc_ends] = 0.0
    places = np.flatnonzero(~np.isnan(costs))
    gaps = np.diff(places)
    step = max(1, length // 64)
    long = np.flatnonzero(gaps > length // 32)
    inside = (gaps[long] - 1) // step
    costs[np.repeat(places[long], inside) + step * gather_runs(np.ones_like(inside), inside)] = hard_penalty
    every = np.flatnonzero(~np.isnan(costs))
    return every, costs[every]


def padded_length(tokens: int, length: int) -> int:
    """A sequence is padded to ``length`` unless it holds a power of two of tokens."""
    return tokens if tokens & (tokens - 1) == 0 else length


def last_windows(start: int, end: int, length: int, hard_penalty: float) -> list[int]:
    """Ends of the stream's last windows: one padded window, or unpadded powers of two if that costs less."""
    left, sizes = end - start, []
    powers = [1 << k for k in reversed(range(left.bit_length())) if left >> k & 1]
    if padded_length(left, length) - left > hard_penalty * (len(powers) - 1):
        sizes = powers
    return [start + int(x) for x in np.cumsum(sizes or [left])]


class _Stream:
    """Tokens not yet packed, and the documents they belong to."""

    def __init__(self, length: int, sentence_penalty: float, hard_penalty: float, enders: np.ndarray) -> None:
        self.length, self.sentence, self.hard, self.enders = length, sentence_penalty, hard_penalty, enders
        self.ids, self.docs = [np.array([], dtype="<u4")], []
        self.totals, self.lefts = [np.array([], dtype=np.int64)], [np.array([], dtype=np.int64)]
        self.size, self.sequences = 0, TaskContext.get().partitionId() << 33

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        self.ids.append(ids)
        self.docs.append(doc_ids)
        self.totals.append(counts)
        self.lefts.append(counts)
        self.size += len(ids)

    def pack(self, final: bool, names: list[str]) -> pa.RecordBatch | None:
        """Pieces of the windows that are settled; all of them if ``final``."""
        if not self.size:
            return None
        ids, docs = np.concatenate(self.ids), pa.concat_arrays(self.docs)
        totals, lefts = np.concatenate(self.totals), np.concatenate(self.lefts)
        doc_ends = np.cumsum(lefts)
        ends = best_cuts(*cut_places(doc_ends, np.flatnonzero(np.isin(ids, self.enders)) + 1, self.length,
                                     self.sentence, self.hard), self.length)
        if final:
            ends[-1:] = last_windows(ends[-2] if len(ends) > 1 else 0, ends[-1], self.length, self.hard)
        else:
            ends = ends[:max(1, len(ends) - 8)]
        done = ends[-1]
        bounds = np.unique(np.concatenate([[0], doc_ends[doc_ends < done], ends])).astype(np.int64)
        starts, stops = bounds[:-1], bounds[1:]
        doc = np.searchsorted(doc_ends, starts, side="right")
        sequence = np.searchsorted(ends, starts, side="right")
        first = np.concatenate([[0], ends])[sequence]
        data = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer((bounds * 4).astype(np.int32).tobytes()), pa.py_buffer(ids[:done].tobytes())])
        out = pa.RecordBatch.from_arrays([
            docs.take(pa.array(doc)), pa.array(totals[doc] - doc_ends[doc] + starts), pa.array(stops - starts),
            pa.array(totals[doc]), pa.array(self.sequences + sequence), pa.array(starts - first), data], names=names)
        self.sequences += len(ends)
        keep = int(np.searchsorted(doc_ends, done, side="right"))
        left = lefts[keep:].copy()
        if len(left):
            left[0] = doc_ends[keep] - done
        self.ids, self.docs, self.totals, self.lefts = [ids[done:]], [docs.slice(keep)], [totals[keep:]], [left]
        self.size = len(ids) - done
        return out


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                   doc_id: str = "doc_id", text: str = "text",
                   sentence_penalty: float = 4.0, hard_penalty: float = 16.0,
                   remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """Pieces of documents, placed in sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizers JSON file of the kind that drops
    white space.  A document's tokens are the ids of its text, then ``end_id``;
    a null or empty text has only ``end_id``.  Each row is one piece: ``doc_id``,
    ``start`` (tokens of the document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (its place in the sequence) and ``ids``
    (little-endian unsigned 32-bit token ids).

    Documents keep their order and every token lies in exactly one piece.  Long
    sentences may be cut inside, at a higher penalty.  Repeated
    rows are packed one by one.  An empty table gives no pieces.

    Workers remember the ids of up to twice ``remembered_words`` words; fewer take
    less memory and more time, with the same pieces.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    @releasing
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(shared.value, remembered_words)
        vocabulary = words.tokenizer.get_vocab()
        enders = np.array([end_id] + [n for piece, n in vocabulary.items()
                                      if set(piece.removesuffix("</w>")) <= SENTENCE_MARKS and piece != "</w>"])
        stream = _Stream(length, sentence_penalty, hard_penalty, enders)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1), SLICE_BYTES):
                ids, counts = words.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                stream.add(batch.column(0).slice(at, len(texts)), ids, counts + 1)
                at += len(texts)
                if stream.size >= STREAM_TOKENS:
                    yield stream.pack(False, names)
        last = stream.pack(True, names)
        if last is not None:
            yield last

    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    schema = (f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(pack, schema)
