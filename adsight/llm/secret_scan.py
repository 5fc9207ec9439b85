"""Finding credentials in texts: three known forms, and strings that look like nothing else.

Beside assignments to names such as ``password``, cloud access keys and long hexadecimal
strings, a long string with digits after a sensitive word is a secret if it can't be guessed.
That is measured by compression: a zstandard dictionary made of the corpus's most frequent
words and identifiers knows them, and the string's novelty is how many bytes it adds to the
compressed text around it. Words, paths and usual names add few bytes for their length; keys add
nearly one byte per character. Other long strings around it are left out, or a key that
stands there twice would make itself look known. A long string is measured in pieces: in a
whole one, zstandard would also save what its alphabet leaves unused of each byte. A string
that goes on beyond a secret of a known form, such as a key with many digits in a row, is
sensitive for that reason alone, and measured and reported as a whole beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.llm.compression import PIECE_BYTES, PrimedCompressor, pieces, train_dictionary
from adsight.session import materialize

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

LONG_STRING = r"(?=[A-Za-z+/_=.~-]*[0-9])[A-Za-z0-9+/_=.~-]{16,}"  # with a digit in it
CANDIDATE = re.compile(LONG_STRING)
SENSITIVE = re.compile(r"(?i)passw|pwd|secret|token|credential|auth|bearer|private|login|\bkey|[_-]key", re.ASCII)
CONTEXT_CHARACTERS = 48
MIN_NOVELTY = 0.8
DICTIONARY_BYTES = 32 * 1024
DICTIONARY_WORDS = 50_000
LONGEST_WORD = 64

Span = tuple[int, int, int]  # start, number of the kind, end


def known_spans(text: str) -> list[Span]:
    """Secrets of the three known forms; positions in code points, the end exclusive."""
    spans = []
    if ":" in text or "=" in text:  # cheaper than the pattern, and it needs one of them
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def novel_spans(text: str, known: list[Span], compressor: PrimedCompressor,
                min_novelty: float = MIN_NOVELTY) -> list[Span]:
    """Further strings after a sensitive word, or around one of the ``known`` secrets, that add
    at least ``min_novelty`` compressed bytes per character to the words around them."""
    spans = []
    words = None  # the text with its long strings blanked
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        before = text[max(0, start - CONTEXT_CHARACTERS):start]
        touching = [(s, e) for s, _, e in known if s < end and start < e]
        if not (touching or SENSITIVE.search(before)) or any(s <= start and end <= e for s, e in touching):
            continue
        if words is None:
            words = CANDIDATE.sub(lambda m: " " * len(m[0]), text)
        around = (words[max(0, start - CONTEXT_CHARACTERS):start] + words[end:end + CONTEXT_CHARACTERS]).encode()
        alone = compressor.size(around)
        added = sum(compressor.size(around + piece) - alone for piece in pieces(match[0].encode()))
        if added >= min_novelty * (end - start):
            spans.append((start, 3, end))
    return spans


def fit_dictionary(docs: DataFrame, text: str = "text", words: int = DICTIONARY_WORDS) -> bytes:
    """A dictionary of the corpus's usual words and identifiers: up to ``words`` of the most
    frequent ones of all documents, of ``LONGEST_WORD`` characters at most. Long strings with digits are
    left out of it, so that no key of the corpus counts as usual."""
    usual = F.split(F.regexp_replace(text, LONG_STRING, " "), r"[^\p{L}\p{N}_.-]+")
    counts = materialize(docs.select(F.explode(usual).alias("word")).where(F.length("word").between(2, LONGEST_WORD))
                         .groupBy("word").agg(F.count("*").alias("n")).where("n > 1"), "secret-words")
    size = F.length(F.bin("n"))  # words whose counts have as many binary digits come in together or not at all
    held, least = 0, None
    for digits, n in counts.groupBy(size.alias("digits")).count().orderBy(F.desc("digits")).collect():  # 64 rows at most
        held += n
        if held > words:
            break
        least = digits
    top = [] if least is None else counts.where(size >= least).orderBy(F.desc("n"), "word").collect()  # bounded by ``words``
    # A word stands in the more of the samples the more frequent it is.
    samples, held, size = [], [], 0
    for turn in range(max((row["n"].bit_length() for row in top), default=0)):
        for word in (row["word"] for row in top if row["n"].bit_length() > turn):
            held.append(word)
            size += len(word) + 1
            if size >= PIECE_BYTES:
                samples.append(" ".join(held).encode())
                held, size = [], 0
    return train_dictionary(samples + [" ".join(held).encode()], DICTIONARY_BYTES)


def find_secrets(docs: DataFrame, dictionary: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, spans)`` of every row: ``spans`` is an array of ``(kind, start, end)`` by
    start, then kind as in ``KINDS``. NULL and empty texts have none; repeated rows are
    scanned like any others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = PrimedCompressor(dictionary)
        for batch in batches:
            spans = []
            for value in batch.column(1).to_pylist():
                known = known_spans(value or "")
                found = sorted(known + novel_spans(value or "", known, compressor))
                spans.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], [key, "spans"])

    of_key = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {of_key}, spans array<struct<kind:string,start:long,end:long>>")


def mask_secrets(docs: DataFrame, dictionary: bytes, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping secrets
    become one mask. All rows and columns stay, NULL texts stay NULL."""
    columns = docs.columns
    place = columns.index(text)

    def clean(value: str | None, compressor: PrimedCompressor) -> str | None:
        if not value:
            return value
        known = known_spans(value)
        out, done = [], 0
        for start, _, end in sorted(known + novel_spans(value, known, compressor)):
            if start >= done:
                out += [value[done:start], mask]
            done = max(done, end)
        return "".join(out) + value[done:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = PrimedCompressor(dictionary)
        for batch in batches:
            texts = pa.array([clean(t, compressor) for t in batch.column(place).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:place], texts, *batch.columns[place + 1:]], columns)

    return docs.mapInArrow(run, docs.schema)
