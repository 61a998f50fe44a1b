"""Encoding of texts through a memory of their chunks.

A text is cut at blanks.  Tokenizers never join what stands before such a cut with what follows, so
each distinct chunk is encoded once and its ids are looked up afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_CHARS = 5_000_000
PORTION = 4 << 20  # bytes of text worked on at once


def portions(batch: pa.RecordBatch, text: str, most_bytes: int = PORTION) -> Iterator[pa.RecordBatch]:
    """A batch in consecutive slices of about ``most_bytes`` of text, or of one longer text.

    What a task holds besides the batch itself then depends on neither the number of rows in a batch
    nor the length of most texts.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


def pick(starts: np.ndarray, data: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``which`` of ``data`` (run i is data[starts[i]:starts[i + 1]]).

    Returns the joined items and the end of each run in them.
    """
    lengths = starts[which + 1] - starts[which]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    at = np.repeat(starts[which] - ends + lengths, lengths)
    at += np.arange(total)
    return data[at], ends


class _Codes(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __init__(self):
        self.new: list = []

    def __missing__(self, key):
        self.new.append(key)
        self[key] = code = len(self)
        return code


class ChunkEncoder:
    """Encodes texts with ``encode``, which gives the ids of each of a list of chunks.

    ``is_open`` tells whether a blank after this chunk belongs to it, as it does in a run of blanks.
    Chunks after the first are passed with their leading blank.  Memory is bounded: past
    ``most_chars`` characters of chunks everything is forgotten and learned again.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]],
                 is_open: Callable[[str], bool], most_chars: int = MOST_CHARS):
        self.encode, self.is_open, self.most_chars = encode, is_open, most_chars
        self._forget()

    def _forget(self) -> None:
        self.codes, self.chars = _Codes(), 0
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)
        self.open = np.zeros(0, bool)

    def _learn(self) -> None:
        new, self.codes.new = self.codes.new, []
        if not new:
            return
        plain = [key[0] if isinstance(key, tuple) else " " + key for key in new]
        found = [np.asarray(ids, np.int32) for ids in self.encode(plain)]
        ends = np.cumsum([len(ids) for ids in found]) + self.starts[-1]
        self.starts = np.concatenate([self.starts, ends])
        self.ids = np.concatenate([self.ids, *found])
        self.open = np.concatenate([self.open, [self.is_open(x) for x in plain]])
        self.chars += sum(map(len, plain))

    def _closed(self, parts: list[str]) -> list:
        """The parts with every open one joined to what follows it."""
        joined, held, first = [], [parts[0]], True
        for part in parts[1:]:
            last = held[-1] or (" " if len(held) > 1 or not first else "")
            if last == "" or self.is_open(last):
                held.append(part)
                continue
            joined.append((" ".join(held),) if first else " ".join(held))
            held, first = [part], False
        joined.append((" ".join(held),) if first else " ".join(held))
        return joined

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text end."""
        if self.chars > self.most_chars:
            self._forget()
        look, coded = self.codes.__getitem__, []
        for text in texts:
            parts = text.split(" ")
            parts[0] = (parts[0],)
            coded.append(np.fromiter(map(look, parts), np.int64, len(parts)))
        self._learn()
        odd = [i for i, codes in enumerate(coded) if self.open[codes[:-1]].any()]
        for i in odd:
            parts = self._closed(texts[i].split(" "))
            coded[i] = np.fromiter(map(look, parts), np.int64, len(parts))
        self._learn()
        if not coded:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        ids, ends = pick(self.starts, self.ids, np.concatenate(coded))
        return ids, ends[np.cumsum([len(codes) for codes in coded]) - 1]
