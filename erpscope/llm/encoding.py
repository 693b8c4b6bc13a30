"""Token ids of whole texts, computed once per distinct piece of text.

Natural text repeats its words, so a batch of texts is cut into pieces, every
distinct piece is encoded once, and the ids are gathered back in text order
with array operations. Cuts are made only where the pre-tokenizers served here
always end a token: after a letter that no letter or combining mark follows,
and in front of a space that follows a character other than white space. So
the ids equal those of the uncut text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The cut mark; a text that holds it itself is encoded in one piece.
_CUT = "\x00"
_AFTER_WORD = r"(\p{L})([^\p{L}\p{M}])"
# This letter gets a mark when lower-cased, and that belongs to what follows: no cut there.
_GROWING = "\u0130"
# The class lists Unicode white space, as RE2 writes it.
_BEFORE_SPACE = r"([^\s\v\x{1c}-\x{1f}\x{85}\p{Z}\x00]) "
# Pieces, and ids of pieces, remembered between batches of one Python worker.
# The first ones hold nearly all common words; later ones are mostly rare.
_REMEMBERED, _REMEMBERED_IDS = 500_000, 4_000_000
# Pieces given to the library in one call.
_TOGETHER = 1000
# Characters of text handled at once in a worker.
SLICE_CHARS = 2_000_000

EncodePieces = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class PieceEncoder:
    """Encodes batches of texts with ``encode``, which maps pieces to their ids.

    ``encode`` returns the ids of all pieces one after the other, and the
    number of ids of each piece.
    """

    def __init__(self, encode: EncodePieces) -> None:
        self._encode = encode
        self._place: dict[str, int] = {}
        self._start, self._size = np.zeros(1024, np.int64), np.zeros(1024, np.int32)
        self._ids, self._used = np.zeros(4096, np.uint32), 0

    def _learn(self, pieces: list[str]) -> None:
        """Append the ids of new pieces to those of the remembered ones."""
        ids, size = self._encode(pieces)
        n, end = len(self._place), self._used + len(ids)
        self._start = _room(self._start, n + len(pieces))
        self._size = _room(self._size, n + len(pieces))
        self._ids = _room(self._ids, end)
        self._ids[self._used : end] = ids
        self._size[n : n + len(pieces)] = size
        self._start[n : n + len(pieces)] = self._used + np.cumsum(size) - size
        self._used = end

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, one after the other; where each text starts, and the end).

        A null text counts as empty.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if pc.any(pc.match_substring(texts, _CUT)).as_py():
            return self._one_by_one(texts)
        cut = pc.replace_substring_regex(texts, _AFTER_WORD, "\\1" + _CUT + "\\2")
        if pc.any(pc.match_substring(texts, _GROWING)).as_py():
            cut = pc.replace_substring(cut, _GROWING + _CUT, _GROWING)
        cut = pc.replace_substring_regex(cut, _BEFORE_SPACE, "\\1" + _CUT + " ")
        lists = pc.split_pattern(cut, _CUT)
        ends = lists.offsets.to_numpy()
        coded = lists.flatten().dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        known, used = len(self._place), self._used
        place = np.fromiter(map(self._place.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(place < 0)
        new = [pieces[i] for i in missing]
        if new:
            self._learn(new)
            place[missing] = np.arange(known, known + len(new))
        use = place[coded.indices.to_numpy()]
        size = self._size[use].astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(size)])[ends - ends[0]]
        ids = gather(self._ids, self._start[use], size)
        if known > _REMEMBERED or used > _REMEMBERED_IDS:  # the new pieces served this call only
            self._used = used
        else:
            self._place.update(zip(new, range(known, known + len(new))))
        return ids, bounds

    def _one_by_one(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As above where some texts hold the cut mark: those are encoded uncut."""
        parts = []
        for i, text in enumerate(texts.to_pylist()):
            parts.append(self._encode([text])[0] if _CUT in text else self(texts.slice(i, 1))[0])
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of ``values``, given by start and size, one after the other."""
    at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    at += np.arange(len(at))
    return values[at]


def _room(values: np.ndarray, n: int) -> np.ndarray:
    """The array itself, or a larger copy with room for at least ``n`` values."""
    if n <= len(values):
        return values
    out = np.zeros(max(n, len(values) * 3 // 2), values.dtype)
    out[: len(values)] = values
    return out


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a record batch so that each part holds about SLICE_CHARS bytes of text at most.

    Afterwards Arrow's free memory goes back to the system: a Python worker
    waits for its next task beside the executor's JVM, which may need it.
    """
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size) // SLICE_CHARS
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def library_encoder(path: str) -> PieceEncoder:
    """An encoder for a file of the ``tokenizers`` library, one per worker process.

    Strings that look like special tokens are encoded as ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], []
        for i in range(0, len(pieces), _TOGETHER):
            some = pieces[i : i + _TOGETHER]
            # Each piece counts as a text of its own, but one result holds them all.
            found = tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            of = np.array(found.word_ids, np.int64)
            sizes.append(np.bincount(of, minlength=len(some)))
        return np.concatenate(ids), np.concatenate(sizes)

    return PieceEncoder(encode)
