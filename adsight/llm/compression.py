"""Zstandard dictionaries from samples of text, as models of what such text looks like."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 256
PIECES_PER_TEXT = 16
LEVEL = 3


def pieces(text: bytes, size: int = PIECE_BYTES) -> list[bytes]:
    """The whole text in pieces of ``size`` bytes; one empty piece for an empty text."""
    return [text[i:i + size] for i in range(0, len(text), size)] or [b""]


def sample_pieces(texts: DataFrame, text: str = "text") -> list[bytes]:
    """Up to ``PIECES_PER_TEXT`` pieces spread evenly over each text, to train a dictionary
    from. They come to the driver, so pass a bounded number of texts. They are sorted, so
    that reruns train the same dictionary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(0).to_pylist():
                own = pieces(value or b"")
                found += own[::-(-len(own) // PIECES_PER_TEXT)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["piece"])

    rows = texts.select(F.col(text).cast("binary")).mapInArrow(run, "piece binary").toArrow()
    return sorted(p for p in rows.column(0).to_pylist() if p)


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary of about ``size`` bytes; samples too few to train on are it themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


class PrimedCompressor:
    """Compressed sizes of short texts, given a dictionary."""

    def __init__(self, dictionary: bytes, level: int = LEVEL):
        primer = None
        if len(dictionary) >= 8:
            primer = zstandard.ZstdCompressionDict(dictionary)
            primer.precompute_compress(level=level)
        self._compress = zstandard.ZstdCompressor(
            level=level, dict_data=primer, write_content_size=False, write_dict_id=False).compress

    def size(self, text: bytes) -> int:
        return len(self._compress(text))
