"""Small helpers that the text operators share: Arrow batches, bounded memos and word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: UTF-8 bytes worked on at a time by the array code, which bounds its memory.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32
_MASK = (1 << 64) - 1


class Memo(dict):
    """``function`` of short keys, remembered for at most ``limit`` keys; longer keys are worked out each time."""

    def __init__(self, function: Callable, limit: int = 600_000, longest: int = 64) -> None:
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def map_texts(
    df: DataFrame, id_col: str, text_col: str, function: Callable[[list], dict[str, list]], schema: str
) -> DataFrame:
    """Add the columns that ``function`` makes of each batch of texts to the ids.

    ``schema`` describes the result; its first column is the id.  Null texts
    reach ``function`` as "".
    """
    names = [f.name for f in df.sparkSession.createDataFrame([], schema).schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = function(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(made[n]) for n in names[1:])], names=names)

    return df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(run, schema)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit integers, so that every input bit moves every output bit."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(256, dtype=np.uint64), 7)
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, dtype=np.uint64))


def _chunk_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of each word of lower-cased bytes that no word runs beyond."""
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    letters = np.flatnonzero(inside)
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    terms = _BYTE_CODES[data[letters]] * _POWERS[place & 4095]
    if len(place) and place.max() > 4095:
        terms = np.where(place > 4095, mix(terms + place.astype(np.uint64)), terms)
    return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


def word_hashes(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """64-bit hashes of the words of whole texts, a bounded run of texts at a time.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    Yields (index of the run's first text, hashes, number of words per text).
    """
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass")
        if run and size + len(raw) > CHUNK_BYTES:
            yield first, *_run_hashes(run)
            first, run, size = i, [], 0
        run.append(raw)
        size += len(raw) + 1
    if run:
        yield first, *_run_hashes(run)


def _run_hashes(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    if len(raws) == 1 and len(raws[0]) > 2 * CHUNK_BYTES:
        parts = [_chunk_hashes(_ASCII_LOWER[np.frombuffer(p, np.uint8)]) for p in _pieces(raws[0])]
        hashes = np.concatenate(parts)
        return hashes, np.array([len(hashes)])
    data = _ASCII_LOWER[np.frombuffer(b" ".join(raws), dtype=np.uint8)]
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    bounds = np.cumsum([len(r) + 1 for r in raws])
    return _chunk_hashes(data), np.diff(np.searchsorted(starts, bounds), prepend=0)


def _pieces(raw: bytes) -> Iterator[bytes]:
    """Cut a very long text at white space into pieces of about a chunk."""
    at = 0
    while at < len(raw):
        end = at + CHUNK_BYTES
        while end < len(raw) and not _SPACE[raw[end]]:
            end += 1
        yield raw[at:end]
        at = end
