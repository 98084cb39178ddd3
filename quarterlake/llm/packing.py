"""Pack tokenised documents into training sequences of a fixed length.

Every input partition is packed on its own in one pass, so nothing is
shuffled: a fixed number of windows stays open, each piece goes to the open
window that it fills best, the fullest window is written out when no window
has room, and the windows left at the end of the partition are merged.
"""

from __future__ import annotations

import json
import os
import re
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 4  # bytes of a token id
REMEMBERED = 100_000  # words, about 35 MB; up to twice as many while older ones are still at hand
SCHEMA = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
          "sequence_id long, offset long")

#: Characters at which Python splits words and the tokenizer does not, the mark of a word's end, and the start of a special token.
_WHOLE = re.compile("[\0\x1c-\x1f]|<\\|")
#: Below this character nothing is recomposed by Unicode normalisation.
_LATIN_END = "\u0250"


class _Memory(dict):
    """A dictionary that forgets, when full, what was not used since it was last full."""

    def __init__(self) -> None:
        self._old: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        self[key] = value = self._old[key]
        return value

    def missing(self, keys: set[str]) -> list[str]:
        if len(self) > REMEMBERED:
            self._old = dict(self)
            self.clear()
        return [k for k in keys if k not in self and k not in self._old]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary: itself if it prints, else the next one from U+0100 on."""
    prints = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordTokenizer:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    Made for tokenizers that compose characters, lower-case, drop white space,
    split the rest by a pattern and merge pairs of bytes in the order of their ids,
    a part's last byte being marked. A text's ids are then those of its words in a
    row. Words that are not remembered are encoded all at once, in one text where a
    null character marks the end of each part.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        steps = json.loads(self._tokenizer.to_str())
        kinds, mark = [n["type"] for n in steps["normalizer"]["normalizers"]], steps["model"]["end_of_word_suffix"]
        vocabulary = steps["model"]["vocab"]
        merged = [vocabulary["".join(pair)] for pair in steps["model"]["merges"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or not mark or merged != list(range(512, 512 + len(merged))):
            raise ValueError(f"{path}: expected a tokenizer that composes, collapses white space, lower-cases and marks word ends")
        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, t.removesuffix(mark))) + b"\0" * t.endswith(mark): i for t, i in vocabulary.items() if i < 512 + len(merged)}
        self._merge = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
        self._between = ranks[b" \0"]
        self._split = regex.compile(steps["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ").findall
        self._words = _Memory()

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        joined = " ".join(words)
        if not joined.isascii() and max(joined) >= _LATIN_END:
            rest = [w for w in words if not w.isascii() and max(w) >= _LATIN_END]
            self._words.update(zip(rest, self._plain(rest)))
            words = list(set(words).difference(rest))
            joined = " ".join(words)
        if words:
            found = self._merge("\0".join([*self._split(joined.lower()), " ", ""])).astype("<u4")
            ends = (np.flatnonzero(found == self._between) * WIDTH).tolist()
            starts = [0, *[end + WIDTH for end in ends]]
            self._words.update(zip(words, map(found.tobytes().__getitem__, map(slice, starts, ends))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; call it with some hundred texts at a time."""
        words = [[] if _WHOLE.search(t) else t.split() for t in texts]
        self._learn(self._words.missing(set().union(*words)))
        known = self._words.__getitem__
        return [b"".join(map(known, ws)) if ws else self._plain([t])[0] for ws, t in zip(words, texts)]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One for each Python worker, which keeps what it remembers from task to task."""
    return WordTokenizer(path)


class Windows:
    """The open windows of one partition; closed ones are handed back as lists of pieces.

    A piece is ``(doc_id, start, ids, doc_tokens)``.
    """

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self._free: list[tuple[int, int]] = []  # (room, window), the fullest first
        self._pieces: dict[int, list[tuple]] = {}
        self._next = 0

    def add(self, piece: tuple) -> list[tuple] | None:
        """Place one piece of at most ``length`` tokens; return a window if one had to be closed."""
        need, closed = len(piece[2]) // WIDTH, None
        at = bisect_left(self._free, (need, -1))
        if at < len(self._free):
            room, window = self._free.pop(at)
        else:
            if len(self._free) == self.most:
                closed = self._pieces.pop(self._free.pop(0)[1])
            room, window = self.length, self._next
            self._next += 1
            self._pieces[window] = []
        self._pieces[window].append(piece)
        if room == need:
            full = self._pieces.pop(window)
            if closed is None:
                return full
            self._pieces[window] = full
        insort(self._free, (room - need, window))
        return closed

    def merged(self) -> Iterator[list[tuple]]:
        """Empty all windows: their pieces in a row, cut where a sequence is full."""
        sequence, room = [], self.length
        for _, window in sorted(self._free):
            for doc_id, start, ids, total in self._pieces[window]:
                while ids:
                    head, ids = ids[:room * WIDTH], ids[room * WIDTH:]
                    sequence.append((doc_id, start, head, total))
                    start += len(head) // WIDTH
                    room -= len(head) // WIDTH
                    if not room:
                        yield sequence
                        sequence, room = [], self.length
        if sequence:
            yield sequence
        self._free, self._pieces = [], {}


def _packer(tokenizer_path: str, length: int, open_windows: int, end_id: int, together: int = 256):
    """The function that packs one partition; rows leave it in small batches."""
    types = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                       ("token_ids", pa.binary()), ("doc_tokens", pa.int64()),
                       ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        windows = Windows(length, open_windows)
        sequence_id = TaskContext.get().partitionId() << 36
        end = struct.pack("<I", end_id)
        rows: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence_id
            offset = 0
            for doc_id, start, ids, total in pieces:
                n = len(ids) // WIDTH
                rows.append((doc_id, start, n, ids, total, sequence_id, offset))
                offset += n
            sequence_id += 1

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)
            rows.clear()
            return batch

        for batch in batches:
            for at in range(0, len(batch), together):
                some = batch.slice(at, together)
                texts = [t or "" for t in some.column(1).to_pylist()]
                for doc_id, ids in zip(some.column(0).to_pylist(), tokenizer.encode(texts)):
                    ids += end
                    total = len(ids) // WIDTH
                    for start in range(0, total, length):
                        piece = (doc_id, start, ids[start * WIDTH:(start + length) * WIDTH], total)
                        if closed := windows.add(piece):
                            close(closed)
                if rows:
                    yield flush()
        for sequence in windows.merged():
            close(sequence)
        if rows:
            yield flush()

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, open_windows: int = 128,
                   end_id: int = 1) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack all tokens into sequences of at most ``length``.

    Returns one row per piece of a document: ``start`` is its first token
    within the document, ``token_ids`` its ids (little-endian unsigned 32-bit
    numbers), ``doc_tokens`` the document's tokens with the end id,
    ``sequence_id`` the sequence it lies in and ``offset`` its place there.
    Each token lies in exactly one piece and sequences have no gaps.

    A null or empty text is a document of the end id alone. Repeated rows are
    packed once each, a null ``doc_id`` stays null, other columns are ignored,
    and an empty table gives no rows. Memory is bounded by the open windows
    and the longest text. ``tokenizer_path`` must be readable on every
    executor and name a tokenizer that ignores white space.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return rows.mapInArrow(_packer(tokenizer_path, length, open_windows, end_id), SCHEMA)
