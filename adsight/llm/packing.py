"""Packing documents into training sequences with related documents side by side.

A document's full windows are sequences as they are. Its last, shorter piece is packed with
others: the longest piece not yet used opens a sequence, a BM25 index over token ids finds
the unused pieces most like it, and they fill the window best match first. The last one is
cut where the window ends, and what is left of it waits for another sequence, so there is
no padding.

Token frequencies are counted over the whole corpus. The index is sharded: pieces are
sorted by a min-hash of their ids, which brings like to like, and dealt out in that order in
shards of ``SHARD_PIECES``. So the work for a piece doesn't grow with the corpus, and a
large group of copies fills many shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.llm.tokens import encode_column, ids_as_bytes
from adsight.session import materialize

WINDOW = 2048
SHARD_PIECES = 1024
K1, B = 1.2, 0.75
COMMON_SHARE = 8  # an id is common if one piece in so many holds it
SEQUENCE = "`{key}` {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass
class Piece:
    key: object
    start: int
    doc_tokens: int
    ids: np.ndarray


class Bm25Index:
    """An inverted index over the token ids of a shard's pieces. Ids that many pieces hold make up
    most postings; their part of the scores comes from one matrix product for all pieces."""

    def __init__(self, pieces: list[Piece], rarity: np.ndarray, mean_length: float):
        terms, owners, weights = [], [], []
        for i, piece in enumerate(pieces):
            own, times = np.unique(piece.ids, return_counts=True)
            terms.append(own)
            owners.append(np.full(len(own), i))
            weights.append(rarity[own] * times * (K1 + 1) / (times + K1 * (1 - B + B * len(piece.ids) / mean_length)))
        every, owners, weights = np.concatenate(terms), np.concatenate(owners), np.concatenate(weights)
        common = np.bincount(every, minlength=len(rarity)) >= max(2, len(pieces) / COMMON_SHARE)
        shared, row = common[every], np.cumsum(common) - 1
        usual = np.zeros((int(common.sum()), len(pieces)))
        usual[row[every[shared]], owners[shared]] = weights[shared]
        self._usual = (usual > 0).T.astype(float) @ usual
        self.terms, self.count = [own[~common[own]].astype(np.int64) for own in terms], len(pieces)
        every, owners, weights = every[~shared], owners[~shared], weights[~shared]
        order = np.argsort(every, kind="stable")
        self._owners, self._weights = owners[order], weights[order]
        self._starts = np.searchsorted(every[order], np.arange(len(rarity) + 1))

    def scores(self, piece: int) -> np.ndarray:
        """BM25 score of every piece for the terms of one."""
        starts = self._starts[self.terms[piece]]
        lengths = self._starts[self.terms[piece] + 1] - starts
        postings = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return self._usual[piece] + np.bincount(self._owners[postings], self._weights[postings], minlength=self.count)


def pack_shard(pieces: list[Piece], rarity: np.ndarray, mean_length: float, window: int = WINDOW,
               last: bool = True) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences of exactly ``window`` ids, and the pieces left over. If this is the
    ``last`` shard, those too are packed, into sequences as long as powers of two."""
    pieces = list(pieces)
    index = Bm25Index(pieces, rarity, mean_length) if pieces else None
    lengths = np.array([len(p.ids) for p in pieces], dtype=np.int64)
    sequences = []
    left = int(lengths.sum())
    while left >= window or last and left:
        room = min(window, 1 << left.bit_length() - 1)
        left -= room
        seed = int(lengths.argmax())
        scores = np.where(lengths > 0, index.scores(seed), -1.0)
        scores[seed] = np.inf
        sequence = []
        for i in np.argsort(-scores, kind="stable"):
            piece, size = pieces[i], min(room, int(lengths[i]))
            sequence.append(Piece(piece.key, piece.start, piece.doc_tokens, piece.ids[:size]))
            pieces[i] = Piece(piece.key, piece.start + size, piece.doc_tokens, piece.ids[size:])
            lengths[i] -= size
            room -= size
            if not room:
                break
        sequences.append(sequence)
    return sequences, [p for p in pieces if len(p.ids)]


def _rows(sequences: list[list[Piece]], first_id: int, key: str, kind: pa.DataType) -> pa.RecordBatch:
    rows = [(p, first_id + n, at) for n, sequence in enumerate(sequences)
            for p, at in zip(sequence, np.cumsum([0, *(len(p.ids) for p in sequence)]))]
    return pa.RecordBatch.from_arrays([
        pa.array([p.key for p, _, _ in rows], kind), pa.array([p.start for p, _, _ in rows], pa.int64()),
        pa.array([len(p.ids) for p, _, _ in rows], pa.int64()), pa.array([p.doc_tokens for p, _, _ in rows], pa.int64()),
        pa.array([n for _, n, _ in rows], pa.int64()), pa.array([int(at) for _, _, at in rows], pa.int64()),
        pa.array([ids_as_bytes(p.ids) for p, _, _ in rows], pa.binary()),
    ], [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def _pieces(batch: pa.RecordBatch) -> Iterator[Piece]:
    """The unpacked tails in a batch of ``(key, start, doc_tokens, ids)``."""
    for key, start, doc_tokens, ids in zip(*(batch.column(i).to_pylist() for i in range(4))):
        yield Piece(key, start, doc_tokens, np.frombuffer(ids, "<u4"))


def _document_counts(tails: DataFrame) -> tuple[np.ndarray, int, int]:
    """For each token id the number of tails that hold it, the number of tails and of their
    ids. One row per id comes to the driver: the vocabulary bounds it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        pieces = ids = 0
        for batch in batches:
            for piece in _pieces(batch):
                own = np.unique(piece.ids)
                if own[-1] >= len(counts):
                    counts = np.concatenate([counts, np.zeros(int(own[-1]) + 1 - len(counts), np.int64)])
                counts[own] += 1
                pieces, ids = pieces + 1, ids + len(piece.ids)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"id": [-2, -1, *held], "n": [ids, pieces, *counts[held]]})

    rows = tails.mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    found = dict(zip(rows["id"], rows["n"]))
    counts = np.zeros(max(found, default=-1) + 1 if found else 0, dtype=np.int64)
    for token, n in found.items():
        if token >= 0:
            counts[token] = n
    return counts, int(found.get(-1, 0)), int(found.get(-2, 0))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, key: str = "doc_id", text: str = "text",
                   window: int = WINDOW, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Pieces of documents in training sequences of ``window`` token ids.

    A row per piece: ``key``, ``start`` (ids of its document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in its sequence) and ``ids`` as
    little-endian unsigned 32-bit numbers. Every document is followed by ``end_id``, and
    each of its ids lies in exactly one piece. The few sequences shorter than ``window``
    have a power of two as their length. NULL and empty texts consist of the end id.
    Repeated rows are documents of their own; other columns are left out. An empty table
    gives no rows.
    """
    kind = docs.schema[key].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document as its full windows in one row and its tail in another."""
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                some = batch.slice(i, 1024)
                rows = []
                for own, ids in zip(some.column(0).to_pylist(), encode_column(some.column(1), tokenizer, end_id)):
                    full = len(ids) // window * window
                    if full:
                        rows.append((own, 0, len(ids), ids_as_bytes(ids[:full]), None))
                    if full < len(ids):
                        spread = (ids[full:] + np.uint32(1)) * np.uint32(2654435761)  # scatters the ids
                        rows.append((own, full, len(ids), ids_as_bytes(ids[full:]), int(spread.min())))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([
                    pa.array(columns[0], batch.schema.field(0).type), pa.array(columns[1], pa.int64()),
                    pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.binary()),
                    pa.array(columns[4], pa.int64())], [key, "start", "doc_tokens", "ids", "likeness"])

    tokens = materialize(docs.select(key, text).mapInArrow(
        tokenize, f"`{key}` {kind}, start long, doc_tokens long, ids binary, likeness long"), "packing-tokens")
    tails = tokens.where("likeness IS NOT NULL")
    counts, pieces, ids = _document_counts(tails.drop("likeness"))
    rarity = np.log1p((pieces - counts + 0.5) / (counts + 0.5))
    mean_length = ids / max(1, pieces)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 2 * TaskContext.get().partitionId() << 32
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                sequences = [[Piece(p.key, at, p.doc_tokens, p.ids[at:at + window])]
                             for p in _pieces(batch.slice(i, 256)) for at in range(0, len(p.ids), window)]
                yield _rows(sequences, number, key, batch.schema.field(0).type)
                number += len(sequences)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 2 * TaskContext.get().partitionId() + 1 << 32
        waiting: list[Piece] = []
        of_key = pa.int64()
        for batch in batches:
            of_key = batch.schema.field(0).type
            for piece in _pieces(batch):
                waiting.append(piece)
                if len(waiting) >= shard_pieces:
                    sequences, waiting = pack_shard(waiting, rarity, mean_length, window, last=False)
                    yield _rows(sequences, number, key, of_key)
                    number += len(sequences)
        sequences, _ = pack_shard(waiting, rarity, mean_length, window)
        yield _rows(sequences, number, key, of_key)

    schema = SEQUENCE.format(key=key, kind=kind)
    ordered = tails.repartitionByRange("likeness", F.xxhash64(key)).sortWithinPartitions("likeness", key)
    return tokens.where("likeness IS NULL").drop("likeness").mapInArrow(windows, schema).unionByName(
        ordered.drop("likeness").mapInArrow(pack, schema))
