"""Encoding of whole texts with a ``tokenizers`` file, one distinct word at a time.

A tokenizer splits a text into words before it merges bytes, so the ids of a
text are the ids of its words in order. Words repeat far more often than texts
do: each task therefore encodes a distinct word once and afterwards copies its
ids with numpy. The cuts are only made where both sides of the cut are encoded
alike with or without each other, so the ids equal those of the whole text.
"""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A single blank or line feed between two non-blank characters: the word after
# it takes the blank along (byte-level files) or loses it (word files).
_SPACED_CUT = re.compile(r"(?<=\S) (?=\S)|(?<=\S)(?=\n\S)")
_SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
# Any white space but a blank or line feed between two words, or what may begin a special token.
_IRREGULAR = (r"[\t\x0b\x0c\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
              r"|[ \n][ \n]|\A[ \n]|[ \n]\z|\A\z|<\|")
# A word's last letter, and the signs after it up to a blank.
_CLOSING = r"([0-9A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{12f}\x{131}-\x{24f}])([.,;:!?]+)([ \n]|\z)"
_WORDS_AT_ONCE = 30_000
_IDLE_SECONDS = 3
_ASCII_BLANKS = re.compile(r"[ \t-\r]+")


class _Codes(dict):
    """Word -> running number; a word not seen before gets the next one."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        code = len(self)
        self[word] = code
        self.new.append(word)
        return code


def load_tokenizer(path: str):
    """A ``tokenizers`` file without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Ids of texts as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them.

    ``keeps_blanks`` says that the tokenizer is byte-level and a word includes
    the blank before it; otherwise blanks only separate words. The table of
    known words is emptied when it holds ``max_words`` of them, which bounds
    memory and changes no result.
    """

    def __init__(self, path: str, keeps_blanks: bool, max_words: int = 1_200_000, block_chars: int = 8_000_000):
        self.tokenizer = load_tokenizer(path)
        self.small_ids = self.tokenizer.get_vocab_size() <= 2**16
        self.keeps_blanks = keeps_blanks
        self.max_words = max_words
        self.block_chars = block_chars
        self._forget()

    def _forget(self) -> None:
        self._codes = _Codes()
        self._starts = np.zeros(0, np.int32)
        self._lengths = np.zeros(0, np.int32)
        self._ids = np.zeros(0, np.uint32)

    def _irregular(self, text: str, opening: bool) -> list[str]:
        """The words of a text with other white space than single blanks and line feeds."""
        if not self.keeps_blanks:
            return [w for w in _ASCII_BLANKS.split(text) if w]
        pieces = _SPACED_CUT.split(text)
        return ["\r" + pieces[0], *pieces[1:]] if opening else pieces

    def _split(self, texts: pa.Array, opening: pa.Array) -> pa.ListArray:
        """The words of regular texts; signs that end a word are words, too.

        For byte-level files, a carriage return marks a word that no blank comes before.
        """
        if not self.keeps_blanks:
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), _CLOSING, r"\1 \2\3")
            return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        texts = pc.replace_substring(pc.replace_substring_regex(texts, _CLOSING, "\\1 \r\\2\\3"), "\n", " \n")
        return pc.split_pattern(pc.binary_join_element_wise(pc.if_else(opening, "\r", ""), texts, ""), " ")

    def _learn(self) -> None:
        """Encode the words seen for the first time, a few at a time to keep memory low."""
        new, self._codes.new = self._codes.new, []
        starts, lengths, ids, at = [self._starts], [self._lengths], [self._ids], len(self._ids)
        for lo in range(0, len(new), _WORDS_AT_ONCE):
            words = new[lo:lo + _WORDS_AT_ONCE]
            if self.keeps_blanks:
                words = [w[1:] if w[:1] == "\r" else w if w[:1] == "\n" else " " + w for w in words]
            found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            lengths.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(words)).astype(np.int32))
            starts.append((at + np.cumsum(lengths[-1]) - lengths[-1]).astype(np.int32))
            at += len(ids[-1])
        if new:
            self._starts, self._lengths, self._ids = map(np.concatenate, (starts, lengths, ids))

    def _slices(self, text: str) -> Iterator[tuple[str, bool]]:
        """Parts of about ``block_chars`` characters, cut at a single blank, which is left out."""
        # A text that begins with a single blank is like the rest of one that was cut there.
        start = int(text[:1] == " " and text[1:2].strip() != "")
        while len(text) - start > self.block_chars:
            cut = _SINGLE_BLANK.search(text, start + self.block_chars)
            if not cut:
                break
            yield text[start:cut.start()], start == 0
            start = cut.end()
        yield text[start:], start == 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each text)."""
        counts, done, block, chars = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint32)], [], 0
        for i, text in enumerate(texts):
            for part, opening in self._slices(text):
                block.append((part, opening, i))
                chars += len(part)
                if chars >= self.block_chars:
                    done.append(self._encode_block(block, counts))
                    block, chars = [], 0
        if block:
            done.append(self._encode_block(block, counts))
        pa.default_memory_pool().release_unused()
        return np.concatenate(done), counts

    def _encode_block(self, block: list[tuple[str, bool, int]], counts: np.ndarray) -> np.ndarray:
        parts, opening, owners = zip(*block)
        texts, opening = pa.array(parts, pa.string()), pa.array(opening)
        odd = pc.match_substring_regex(texts, _IRREGULAR)
        ids, lengths = self._copy(self._split(texts.filter(pc.invert(odd)), opening.filter(pc.invert(odd))))
        odd = np.flatnonzero(odd)
        if len(odd):
            more, more_lengths = self._copy(pa.array([self._irregular(parts[i], block[i][1]) for i in odd.tolist()],
                                                     pa.list_(pa.string())))
            plain = np.split(ids, np.cumsum(lengths)[:-1]) if len(lengths) else []
            for i, own in zip(odd.tolist(), np.split(more, np.cumsum(more_lengths)[:-1])):
                plain.insert(i, own)  # ascending, so each lands in its place
            ids, lengths = np.concatenate(plain), np.array([len(x) for x in plain])
        np.add.at(counts, np.array(owners), lengths)
        if len(self._codes) > self.max_words:
            self._forget()
        return ids

    def _copy(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all lists of words, number of ids of each list)."""
        distinct = words.flatten().dictionary_encode()
        known = distinct.dictionary.to_pylist()
        codes = np.fromiter(map(self._codes.__getitem__, known), np.int64, len(known))
        self._learn()
        place = distinct.indices.to_numpy()
        starts, lengths = self._starts[codes][place], self._lengths[codes][place]
        ends = np.cumsum(lengths, dtype=np.int32)
        ids = self._ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)]
        offsets = words.offsets.to_numpy()
        return ids, np.diff(np.concatenate([[0], ends])[offsets - offsets[0]])


_idle: dict[tuple, object] = {}


@contextmanager
def kept_for_next_task(make: Callable, *args) -> Iterator:
    """``make(*args)``, or what an earlier task of this Python worker made, with the words it knows.

    It is dropped when no task has taken it again for a few seconds: workers live
    on through later stages, which need the memory.
    """
    key = make, *args
    made = _idle.pop(key, None) or make(*args)
    yield made
    _idle[key] = made
    del made
    timer = Timer(_IDLE_SECONDS, _drop, [key])
    timer.daemon = True
    timer.start()


def _drop(key: tuple) -> None:
    if _idle.pop(key, None) is not None:  # else a task is using it
        release_memory()


def release_memory() -> None:
    """Give unused memory back to the system: a worker that waits for its next task should be small."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc keeps freed memory otherwise
    if trim:
        trim(0)
