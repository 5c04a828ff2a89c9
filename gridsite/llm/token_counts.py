"""Exact token counts of byte-pair vocabularies, without producing token ids.

A text's count is the number of its bytes minus the number of merges that the
vocabulary makes.  Merging keeps a heap of adjacent pairs by rank and a linked
list of the symbols left.
"""

from __future__ import annotations

import json
import os
import re
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame, SparkSession

from gridsite.llm.words import Memo, map_texts
from gridsite.sources.reports import read_table

#: White space as Unicode defines it; Python's own classes hold four control characters more.
SPACE = r"\p{White_Space}"
#: How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: A single space between two other characters always begins a new part, so texts can be cut there.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeCounter:
    """Counts the tokens of texts under one vocabulary file in JSON form."""

    def __init__(self, vocabulary: str) -> None:
        spec, alphabet = json.loads(vocabulary), byte_alphabet()
        pairs = [
            tuple(bytes(map(alphabet.__getitem__, side)) for side in (m if isinstance(m, list) else m.split(" ")))
            for m in spec["model"]["merges"]
        ]
        numbers = {bytes([b]): b for b in range(256)}
        for left, right in pairs:
            numbers.setdefault(left + right, len(numbers))
        self.ranks = {(numbers[a], numbers[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [numbers[a + b] for a, b in pairs]
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.part = Memo(self.merged)
        self.after_space = Memo(lambda chunk: self.plain(" " + chunk))

    def merged(self, part: str) -> int:
        """Symbols left of one part after all merges."""
        rank_of, joined = self.ranks.get, self.joined
        symbols = list(part.encode("utf-8", "surrogatepass"))
        n = left = len(symbols)
        heap = [(r, i) for i, r in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if r is not None]
        heapify(heap)
        following, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            rank, i = heappop(heap)
            j = following[i]
            if j >= n or rank_of((symbols[i], symbols[j])) != rank:
                continue  # one side has merged with another symbol meanwhile
            symbols[i], symbols[j] = joined[rank], -1
            k, h = following[j], before[i]
            following[i] = k
            left -= 1
            if k < n:
                before[k] = i
                if (r := rank_of((symbols[i], symbols[k]))) is not None:
                    heappush(heap, (r, i))
            if h >= 0 and (r := rank_of((symbols[h], symbols[i]))) is not None:
                heappush(heap, (r, h))
        return left

    def plain(self, text: str) -> int:
        """Tokens of a text, each added token's string in it counting as one."""
        if self.added is None:
            return sum(map(self.part.__getitem__, SPLIT.findall(text)))
        parts = self.added.split(text)
        return len(parts) - 1 + sum(self.part[p] for part in parts for p in SPLIT.findall(part))

    def __call__(self, text: str) -> int:
        first, *rest = LONE_SPACE.split(text)
        return self.plain(first) + sum(map(self.after_space.__getitem__, rest))


_counters: dict[int, MergeCounter] = {}


def count_tokens(
    df: DataFrame, vocabulary_path: str, *, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Number of tokens of every whole text.

    Returns the id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens above
    ``limit``), one row for each input row, repeated rows and null ids
    included.  Null and empty texts have 0 tokens.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = df.sparkSession.sparkContext.broadcast(f.read())

    def count(texts: list[str]) -> dict[str, list]:
        if (key := hash(vocabulary.value)) not in _counters:
            _counters.clear()
            _counters[key] = MergeCounter(vocabulary.value)
        tokens = list(map(_counters[key], texts))
        return {
            "n_bytes": [len(t.encode("utf-8", "surrogatepass")) for t in texts],
            "n_tokens": tokens,
            "over_limit": [n > limit for n in tokens],
        }

    kind = df.schema[id_col].dataType.simpleString()
    return map_texts(df, id_col, text_col, count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document under the byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), path)
