"""SentencePiece encoding and decoding with a unigram model.

The most likely segmentation of a text into vocabulary pieces is found by the
Viterbi algorithm; pieces are looked up in a double-array trie.  Characters
outside the vocabulary become byte pieces, so decoding gives the text back.
"""

from __future__ import annotations

import math
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsite.llm.token_counts import LONE_SPACE
from gridsite.llm.words import Memo
from gridsite.sources.reports import read_table

#: Stands for a space inside pieces.
MARKER = chr(0x2581)


def build_trie(keys: dict[bytes, int]) -> tuple[list[int], list[int], list[int]]:
    """Double-array trie of byte strings: base, check and value (-1: no key ends here) of each state.

    The child of state s under byte b is base[s] + b, if check there is s.
    """
    children: dict[bytes, list[int]] = {b"": []}
    for key in sorted(keys):
        for i in range(len(key)):
            if key[: i + 1] not in children:
                children[key[: i + 1]] = []
                children[key[:i]].append(key[i])
    size = 2 * len(children) + 512
    base, check, value = [0] * size, [-1] * size, [-1] * size
    check[0] = 0
    states, lowest, dense = [(b"", 0)], 256, 256
    for prefix, state in states:
        value[state] = keys.get(prefix, -1)
        following = children[prefix]
        if not following:
            continue
        while check[lowest] >= 0:
            lowest += 1
        first = (lowest if len(following) == 1 else max(lowest, dense)) - following[0]
        at = first
        while any(check[at + b] >= 0 for b in following):
            at += 1
            if at + 512 > len(check):
                for array, empty in ((base, 0), (check, -1), (value, -1)):
                    array.extend([empty] * size)
        if at - first > 16:  # little room before here: later branches start their search further on
            dense = at + following[0]
        base[state] = at
        for b in following:
            check[at + b] = state
            states.append((prefix + bytes([b]), at + b))
    return base, check, value


@dataclass
class PieceModel:
    """A vocabulary with the log-probability of each piece."""

    pieces: list[bytes]
    scores: list[float]
    byte_ids: list[int]
    trie: tuple[list[int], list[int], list[int]]
    #: Whether every piece has its markers in front, so that texts can be cut at single spaces.
    by_word: bool


def load_pieces(vocabulary: bytes, *, ranked: bool = True) -> PieceModel:
    """The pieces of a SentencePiece file.

    ``ranked`` files list merged pieces by frequency and have no probabilities;
    these then follow Zipf's law over the ranks.  Otherwise the file's own
    scores are used.
    """
    from sentencepiece import SentencePieceProcessor

    file = SentencePieceProcessor(model_proto=vocabulary)
    ids = range(file.get_piece_size())
    names = [file.id_to_piece(i) for i in ids]
    usual = [i for i in ids if not (file.is_byte(i) or file.is_control(i) or file.is_unknown(i) or file.is_unused(i))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(usual))))
    scores = [0.0] * len(names)
    for rank, i in enumerate(usual):
        scores[i] = -math.log(rank + 1) - total if ranked else file.get_score(i)
    byte_ids = [file.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    pieces = [n.encode() for n in names]
    for b, i in enumerate(byte_ids):
        pieces[i] = bytes([b])
    by_word = not any(MARKER in names[i].lstrip(MARKER) for i in usual)
    return PieceModel(pieces, scores, byte_ids, build_trie({pieces[i]: i for i in usual}), by_word)


class PieceCodec:
    """Encodes texts as little-endian 32-bit ids, and back."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.unknown = min(model.scores) - 10
        self.chunk = Memo(lambda chunk: self.best_path(MARKER + chunk.replace(" ", MARKER)))

    def best_path(self, text: str) -> bytes:
        """Ids of the segmentation with the highest sum of scores; of equal ones, that whose last piece is longest."""
        raw, scores, unknown = text.encode("utf-8", "replace"), self.model.scores, self.unknown
        base, check, value = self.model.trie
        n = len(raw)
        best, came, piece = [-math.inf] * (n + 1), [0] * (n + 1), [-1] * (n + 1)
        best[0], start = 0.0, 0
        while start < n:
            here, first = best[start], raw[start]
            end_of_character = start + (1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4)
            state, at, single = 0, start, False
            while at < n:
                following = base[state] + raw[at]
                if check[following] != state:
                    break
                state, at = following, at + 1
                if (i := value[state]) >= 0:
                    single |= at == end_of_character
                    if here + scores[i] > best[at]:
                        best[at], came[at], piece[at] = here + scores[i], start, i
            if not single and here + unknown > best[end_of_character]:
                best[end_of_character], came[end_of_character], piece[end_of_character] = here + unknown, start, -1
            start = end_of_character
        ids, end = [], n
        while end:
            start = came[end]
            ids.extend([piece[end]] if piece[end] >= 0 else [self.model.byte_ids[b] for b in reversed(raw[start:end])])
            end = start
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        return b"".join(map(self.chunk.__getitem__, LONE_SPACE.split(text) if self.model.by_word else [text]))

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        raw = b"".join(map(self.model.pieces.__getitem__, ids))
        return raw.decode("utf-8", "replace").replace(MARKER, " ")[1:]


_codecs: dict[int, PieceCodec] = {}


def encode_pieces(
    df: DataFrame, vocabulary_path: str, *, ranked: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Piece ids of every whole text.

    Returns the id, piece_ids, n_pieces and restored (whether decoding gives
    the text back; only texts that hold the space marker itself are not), one
    row for each input row.  Null and empty texts have no pieces.
    """
    with open(vocabulary_path, "rb") as f:
        model = load_pieces(f.read(), ranked=ranked)
    shared = df.sparkSession.sparkContext.broadcast(model)
    names = [id_col, "piece_ids", "n_pieces", "restored"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (key := id(shared.value)) not in _codecs:
            _codecs.clear()
            _codecs[key] = PieceCodec(shared.value)
        codec = _codecs[key]
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = batch.column(1).to_pylist()
                found = [codec.encode(t) for t in texts]
                sizes = np.array([len(x) // 4 for x in found])
                flat = np.frombuffer(b"".join(found), dtype="<i4")
                ends = np.concatenate([[0], np.cumsum(sizes)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))
                ids = flat.tolist()
                restored = [codec.decode(ids[a:b]) == t for a, b, t in zip(ends, ends[1:], texts)]
                yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(sizes), pa.array(restored)], names=names)

    kind = df.schema[id_col].dataType.simpleString()
    texts = df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))
    return texts.mapInArrow(run, f"`{id_col}` {kind}, piece_ids array<int>, n_pieces long, restored boolean")


def encode_pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, folder, "documents"), path)
