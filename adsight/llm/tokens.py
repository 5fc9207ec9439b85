"""Turning texts into token ids with the tokenizers library, quickly.

Text repeats its words, so each task keeps a bounded memo from a word to its ids and only
sends words it has not met to the tokenizer. A full memo drops the words that were met
only once, which are most of them. A byte-level tokenizer with the usual split
pattern never lets a token cross the start of the space before a word, which makes the ids of a text
the ids of its words in a row, each with its space. Nor does one cross from a letter to a punctuation mark or a
line's end, so words are also cut there, and one with a comma isn't new. Texts with runs of white space or names of special tokens,
where that does not hold, and tokenizers of any other kind are encoded whole.

Words are cut and told apart in the Arrow column that holds the texts, so only the different
words of some megabytes of text become Python objects and are looked up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import compress, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adsight.llm.workers import kept

BYTE_BPE = "byte_bpe_50k.json"
MEMO_WORDS = 900_000

TEXT_BYTES = 4 * 2 ** 20  # encoded at once, or one text if it is longer

_ANY, _LETTER, _MARK = 1, 2, 4
_KIND = np.full(256, _ANY, dtype=np.uint8)  # of a byte
_KIND[[b for b in range(128) if chr(b).isalpha()]] |= _LETTER
_KIND[list(b".,;:!?")] |= _MARK
_CUT_AFTER = np.zeros(256, dtype=np.uint8)  # the kinds of bytes after which a byte begins a word
_CUT_AFTER[list(b" ")] = _ANY
_CUT_AFTER[list(b".,;:!?")] = _LETTER
_CUT_AFTER[list(b"\n")] = _LETTER | _MARK
_BYTE_LEVEL_SPACE = "Ġ"  # how byte-level vocabularies write a space


def tokenizer_file(name: str = BYTE_BPE, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, with the spaces before them, and where each text's end.
    The words lie in the texts' own memory."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first, ends = int(ends[0]), ends - ends[0]
    if not ends[-1]:
        return pa.array([], pa.binary()), np.zeros(len(texts), dtype=np.int64)
    own = np.frombuffer(data, np.uint8)[first:first + ends[-1]]
    opens = np.empty(len(own), dtype=bool)
    np.not_equal(_CUT_AFTER[own[1:]] & _KIND[own[:-1]], 0, out=opens[1:])
    opens[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.flatnonzero(opens)
    bounds = np.append(starts, len(own)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), data.slice(first)])
    return words, np.searchsorted(starts, ends[1:])


def _as_bytes(words: pa.Array) -> list[bytes]:
    """The words as Python objects; much quicker than ``to_pylist`` for so many short ones."""
    if not len(words):
        return []
    _, offsets, data = words.buffers()
    data, bounds = data.to_pybytes(), np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].tolist()
    return [data[a:b] for a, b in pairwise(bounds)]


class TextEncoder:
    """Encodes texts to ``uint32`` ids. Special tokens are never added. Their names in a text
    are read as these tokens, as the tokenizers library does, or with ``names_are_text`` as
    ordinary text, so that a text can't forge an end marker."""

    def __init__(self, path: str, memo_words: int = MEMO_WORDS, names_are_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = names_are_text
        self._of_new = Tokenizer.from_file(path)  # for new words, which the library's own cache would only slow down
        self._of_new.encode_special_tokens = names_are_text
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._names = [token.content for token in added if not (names_are_text and token.special)]
        self._memo_words = memo_words
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self.vocabulary_size = max(vocabulary.values(), default=0) + 1
        self._opens_word = np.zeros(self.vocabulary_size, dtype=bool)
        for token, number in vocabulary.items():
            self._opens_word[number] = token.startswith(_BYTE_LEVEL_SPACE)
        with open(path, encoding="utf-8") as file:
            split = json.load(file).get("pre_tokenizer") or {}
        self._by_word = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                         and split.get("use_regex", True) and self._tokenizer.normalizer is None)
        if self._by_word:
            self._of_new.model._resize_cache(0)
        self._forget()

    def _forget(self) -> None:
        self._memo: dict[bytes, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._ends = np.zeros(1, dtype=np.int64)  # of each known word's ids; word n's start at the end of n - 1
        self._met_again = np.zeros(1, dtype=bool)  # by number of the word

    def _forget_rare(self) -> None:
        """Drop the words that haven't been met again since they were learned or last kept."""
        again, sizes = self._met_again[1:], np.diff(self._ends)
        words = list(compress(self._memo, again))  # the memo holds words in the order of their numbers
        ids = self._ids[:self._ends[-1]][np.repeat(again, sizes)]
        self._forget()
        self._remember(words, ids, np.cumsum(sizes[again]))

    def _remember(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        used = self._ends[-1]
        if used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(len(self._ids), len(ids)), np.uint32)])
        self._ids[used:used + len(ids)] = ids
        self._memo.update(zip(words, range(len(self._ends), len(self._ends) + len(words))))
        self._ends = np.concatenate([self._ends, used + ends])
        self._met_again = np.concatenate([self._met_again, np.zeros(len(words), dtype=bool)])

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words together, as texts whose ids are cut before each token that
        opens a word. Words with no space before them are encoded one by one."""
        spaced, kept, ids, sizes = [w for w in words if w[0] == 32], [], [], []
        groups = [spaced[i:i + 256] for i in range(0, len(spaced), 256)]
        encoded = self._of_new.encode_batch_fast([b"".join(g).decode() for g in groups], add_special_tokens=False)
        for group, result in zip(groups, encoded):
            own = np.array(result.ids, dtype=np.uint32)
            starts = np.flatnonzero(self._opens_word[own])
            if len(starts) != len(group):
                parts = [self._whole(w.decode()) for w in group]
                own, starts = np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])
            kept += group
            ids.append(own)
            sizes.append(np.diff(np.append(starts, len(own))))
        others = [w for w in words if w[0] != 32]
        for word, result in zip(others, self._of_new.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)):
            kept.append(word)
            ids.append(np.array(result.ids, dtype=np.uint32))
            sizes.append([len(ids[-1])])
        self._remember(kept, np.concatenate(ids), np.cumsum(np.concatenate(sizes)))

    def encode(self, texts: list[str] | pa.Array) -> list[np.ndarray]:
        """The ids of each text, in order; an empty text has none."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.string())
        if not self._by_word:
            return [self._whole(t) for t in texts.to_pylist()]
        if len(self._memo) > self._memo_words:
            self._forget_rare()
        named = {i for name in self._names for i in np.flatnonzero(pc.match_substring(texts, name))}
        words, text_ends = _words(texts)
        words = words.dictionary_encode()
        places, different = words.indices.to_numpy(), _as_bytes(words.dictionary)
        numbers = np.fromiter(map(self._memo.get, different, repeat(0)), dtype=np.int64, count=len(different))
        self._met_again[numbers] = True
        unseen = np.flatnonzero(numbers == 0)
        if len(unseen):
            # White space after a word's space, or nothing, comes from a run of it.
            odd = np.zeros(len(different), dtype=bool)
            odd[unseen] = [w[0] == 32 and (len(w) == 1 or w[1:5].decode(errors="ignore")[:1].isspace())
                           for w in map(different.__getitem__, unseen)]
            named.update(np.searchsorted(text_ends, np.flatnonzero(odd[places]), side="right"))
            new = unseen[~odd[unseen]]
            if len(new):
                self._learn([different[i] for i in new])
                numbers[new] = [self._memo[different[i]] for i in new]
        whole = {int(i): self._whole(texts[int(i)].as_py()) for i in named}
        starts = self._ends[np.maximum(numbers - 1, 0)]
        lengths = (self._ends[numbers] - starts)[places]
        ends = np.cumsum(lengths)
        ids = self._ids[np.repeat(starts[places] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        parts = np.split(ids, np.append(0, ends)[text_ends[:-1]])
        return [whole.get(i, part) for i, part in enumerate(parts[:len(texts)])]


def encoder(path: str, names_are_text: bool = False) -> TextEncoder:
    """This process's encoder for a tokenizer file, kept until it does other work."""
    return kept(("encoder", path, names_are_text), lambda: TextEncoder(path, names_are_text=names_are_text))


def ids_as_bytes(ids: np.ndarray, kind: str = "<u4") -> bytes:
    return ids.astype(kind).tobytes()


def encode_column(column: pa.Array, path: str, end_id: int, names_are_text: bool = False) -> Iterator[np.ndarray]:
    """The ids of each text of a string column, followed by ``end_id``; NULL is empty."""
    end = np.array([end_id], dtype=np.uint32)
    column = pc.fill_null(column, "")
    sizes = np.cumsum(pc.binary_length(column).to_numpy(), dtype=np.int64)
    first = 0
    while first < len(column):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + TEXT_BYTES, side="right")))
        for ids in encoder(path, names_are_text).encode(column.slice(first, last - first)):
            yield np.concatenate([ids, end])
        first = last
