"""Token files: a corpus as one long array of token ids, cut into shards.

A shard holds the ids of consecutive documents without gaps, in two bytes each where the
vocabulary allows it, and two Elias-Fano sequences: where each document ends, and the
documents' keys. A trainer maps the file and finds any document with a few reads; there is
no table of offsets. Layout, little-endian::

    8 bytes  "TOKENS1\\0"
    8 bytes  bytes per id (2 or 4)
    8 bytes  number of ids
    ids, padded to 8 bytes
    document ends (Elias-Fano)
    document keys (Elias-Fano)

Documents lie in ascending order of their keys, over shards too. A task writes its shards
to the shared folder under a temporary name and renames them when complete, so a task that
runs again replaces its own files by equal ones.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsight.llm.elias_fano import EliasFano
from adsight.llm.tokens import encode_column, encoder, ids_as_bytes
from adsight.session import materialize

MAGIC = b"TOKENS1\0"
SHARD_IDS = 32 * 2 ** 20
READ_BYTES = 8 * 2 ** 20
_HEADER = struct.Struct("<8sQQ")


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_shard(path: str, keys: list[int], documents: list[np.ndarray], id_bytes: int) -> int:
    """Write one token file; returns its number of ids."""
    ids = ids_as_bytes(np.concatenate(documents), f"<u{id_bytes}")
    ends = np.cumsum([len(d) for d in documents])
    system, place = _file_system(path)
    unfinished = f"{place}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as out:
        out.write(_HEADER.pack(MAGIC, id_bytes, int(ends[-1])))
        out.write(ids + bytes(-len(ids) % 8))
        out.write(EliasFano.encode(ends))
        out.write(EliasFano.encode(np.array(keys)))
    system.move(unfinished, place)
    return int(ends[-1])


class TokenShard:
    """One token file, opened for reading."""

    def __init__(self, path: str):
        system, place = _file_system(path)
        with system.open_input_file(place) as file:
            data = memoryview(file.read_buffer())
        magic, id_bytes, count = _HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.ids = np.frombuffer(data, f"<u{id_bytes}", count, _HEADER.size)
        self.ends = EliasFano(data, _HEADER.size + len(self.ids) * id_bytes + -len(self.ids) * id_bytes % 8)
        self.keys = EliasFano(data, self.ends.end)

    def __len__(self) -> int:
        return len(self.ends)

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document."""
        return self.ids[self.ends[i - 1] if i else 0:self.ends[i]]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, key: str = "doc_id",
                      text: str = "text", shard_ids: int = SHARD_IDS, names_are_text: bool = False) -> DataFrame:
    """Encode every document, append ``end_id`` to each, and write token files to ``folder``.

    ``folder`` is a path or address that all executors reach; ``tokenizer`` is a tokenizer
    file's path, and ``names_are_text`` is as in ``TextEncoder``. Returns the written shards: ``path``, ``documents``, ``ids`` and ``start``,
    the number of ids in the shards before. NULL and empty texts have just the end id. Keys
    are longs; rows without one are left out, rows that repeat one each become a document.
    Other columns are ignored. An empty table writes no files.
    """
    system, place = _file_system(folder)
    system.create_dir(place, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_bytes = 2 if encoder(tokenizer).vocabulary_size <= 2 ** 16 else 4
        part, number = TaskContext.get().partitionId(), 0
        keys, documents, held = [], [], 0

        def flush() -> pa.RecordBatch:
            path = f"{folder}/shard-{part:06d}-{number:04d}.tokens"
            ids = write_shard(path, keys, documents, id_bytes)
            return pa.RecordBatch.from_pydict({"path": [path], "documents": [len(keys)], "ids": [ids]})

        for batch in batches:
            for own, ids in zip(batch.column(0).to_pylist(), encode_column(batch.column(1), tokenizer, end_id, names_are_text)):
                if held and held + len(ids) > shard_ids:
                    yield flush()
                    keys, documents, held, number = [], [], 0, number + 1
                keys.append(own)
                documents.append(ids)
                held += len(ids)
        if held:
            yield flush()

    rows = docs.select(F.col(key).cast("long").alias(key), text).where(F.col(key).isNotNull())
    shards = materialize(rows.repartitionByRange(key).sortWithinPartitions(key).mapInArrow(
        run, "path string, documents long, ids long"), "token-shards")
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    return shards.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(shards: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, start, n_tokens, ids)`` of every document in the shards that
    ``write_token_files`` returned; ``start`` counts the ids of all documents before it and
    ``ids`` are little-endian unsigned 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard = TokenShard(path)
                keys, ends = shard.keys.values(), shard.ends.values()
                starts = ends - np.diff(ends, prepend=0)
                first = 0
                while first < len(keys):
                    last = max(first + 1, int(np.searchsorted(ends, starts[first] + READ_BYTES // 4, side="right")))
                    ids = [ids_as_bytes(shard.ids[starts[i]:ends[i]]) for i in range(first, last)]
                    yield pa.RecordBatch.from_pydict({
                        key: keys[first:last], "start": start + starts[first:last],
                        "n_tokens": (ends - starts)[first:last], "ids": pa.array(ids, pa.binary())})
                    first = last

    return shards.select("path", "start").repartition("path").mapInArrow(
        run, f"`{key}` long, start long, n_tokens long, ids binary")
