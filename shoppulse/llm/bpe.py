"""Byte-level BPE encoding and decoding by prefix tables.

For every prefix of a piece of text there is exactly one token that can end its
encoding.  Storing that token for each prefix gives the encoding of the whole
piece by walking back from its end.  Appending bytes only adds entries, and after
an edit only entries behind the edited place are computed again.  A token may
follow another exactly if merging the bytes of the two yields these two tokens.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The published split pattern of the byte-level vocabularies; pieces are encoded separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# White space with the text behind it.  No piece runs from text into white space, so these
# stretches can be split into pieces one by one; most of them occur again and again.
STRETCH = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
CACHED_STRETCHES = 1 << 18
CACHED_PIECES = 1 << 16
CACHED_PREFIXES = 1 << 18
CACHED_PAIRS = 1 << 18
LONGEST_CACHED_PIECE = 64
TEXTS_AT_ONCE = 256  # bounds what a worker holds beside its input
START = -1  # stands before the first token


class Vocabulary:
    """Token ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self._last: dict[bytes, int] = {}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._edges: dict[tuple[int, int], list] = {}
        self._pieces = TokenCache(CACHED_PIECES, lambda piece: self.piece(
            piece.encode("utf-8", "surrogatepass")))
        self._stretches: dict[regex.Pattern, TokenCache] = {}

    def forget(self) -> None:
        """Drop what was kept for further texts; the tokens and their ranks stay."""
        for kept in (self._last, self._pairs, self._edges, self._pieces, *self._stretches.values()):
            kept.clear()

    def merged(self, data: bytes, below: int | None = None) -> list[int]:
        """Plain BPE: join the neighbouring parts of least joint rank until none is left.

        With ``below``, only merges of smaller rank take place.
        """
        below = len(self.ranks) if below is None else below
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            best = min(ranked)
            if best >= below:
                break
            i = ranked.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int, float]]:
        """The parts that stand at one end of a token while it is merged from bytes.

        ``side`` is 0 for its start and -1 for its end.  Each part comes with its rank and
        the rank of the merge that ends it; single bytes are there from the beginning.
        """
        key = token, side
        found = self._edges.get(key)
        if found is None:
            found, until = [], float("inf")
            while True:
                data = self.tokens[token]
                found.append((data, token if len(data) > 1 else -1, until))
                if len(data) == 1:
                    break
                until, token = token, self.merged(data, token)[side]
            self._edges[key] = found
        return found

    def may_follow(self, first: int, second: int) -> bool:
        """Whether ``second`` can stand right after ``first`` (or ``START``) in an encoding.

        It cannot if parts on both sides of their border merge before either is merged
        into its own token.  Merges happen in the order of ranks, from left to right.
        """
        if first == START:
            return True
        known = self._pairs.get((first, second))
        if known is None:
            if len(self._pairs) >= CACHED_PAIRS:
                self._pairs.clear()
            known = True
            for left, left_rank, left_until in self._edge(first, -1):
                for right, right_rank, right_until in self._edge(second, 0):
                    rank = self.ranks.get(left + right)
                    if rank is not None:
                        merge = max(rank, left_rank, right_rank)
                        if merge < left_until and merge <= right_until:
                            known = False
            self._pairs[first, second] = known
        return known

    def piece(self, data: bytes) -> tuple[int, ...]:
        """The tokens of one piece."""
        return (self._encode(data) if len(data) <= LONGEST_CACHED_PIECE
                else tuple(PrefixTable(self, data).encoding()))

    def last_token(self, prefix: bytes) -> int:
        """The one token that can end the encoding of ``prefix``, kept for all pieces."""
        token = self._last.get(prefix)
        if token is None:
            if len(self._last) >= CACHED_PREFIXES:
                self._last.clear()
            for start in range(len(prefix)):
                token = self.ranks.get(prefix[start:])
                if token is not None and self.may_follow(
                        self.last_token(prefix[:start]) if start else START, token):
                    break
            self._last[prefix] = token
        return token

    def _encode(self, data: bytes) -> tuple[int, ...]:
        out = []
        while data:
            out.append(self.last_token(data))
            data = data[:-self.lengths[out[-1]]]
        return tuple(out[::-1])

    def encode(self, text: str, pattern: regex.Pattern) -> np.ndarray:
        """The tokens of a text, each match of ``pattern`` encoded separately.

        No match may run from text into the white space behind it.
        """
        stretches = self._stretches.get(pattern)
        if stretches is None:
            stretches = self._stretches[pattern] = TokenCache(CACHED_STRETCHES, lambda part: tuple(
                chain.from_iterable(map(self._pieces.__getitem__, pattern.findall(part)))))
        found = map(stretches.__getitem__, STRETCH.findall(text))
        return np.fromiter(chain.from_iterable(found), dtype=np.int32)

    def decode(self, ids) -> bytes:
        """The bytes of a token sequence."""
        return b"".join(map(self.tokens.__getitem__, ids))


class TokenCache(dict):
    """The tokens of up to ``most`` short texts, encoded when first asked for."""

    def __init__(self, most: int, encoded: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.most, self.encoded = most, encoded

    def __missing__(self, text: str) -> tuple[int, ...]:
        found = self.encoded(text)
        if len(text) <= LONGEST_CACHED_PIECE:
            if len(self) >= self.most:
                self.clear()
            self[text] = found
        return found


class PrefixTable:
    """The last token of every prefix of a growing, editable piece of bytes.

    Entries are worked out when an encoding first needs them and then kept.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = data
        self.last: dict[int, int] = {0: START}

    def append(self, more: bytes) -> None:
        """Extend the piece; entries of earlier prefixes stay as they are."""
        self.data += more

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Replace ``data[start:end]``, keeping the entries of the prefixes before it."""
        self.data = self.data[:start] + new + self.data[end:]
        self.last = {at: token for at, token in self.last.items() if at <= start}

    def _fill(self, end: int) -> None:
        """Find the last token of the prefix ``data[:end]``, and of those it builds on."""
        data, last, vocabulary = self.data, self.last, self.vocabulary
        ranks, may_follow, longest = vocabulary.ranks, vocabulary.may_follow, vocabulary.longest
        waiting = [(end, max(0, end - longest))]
        while waiting:
            end, start = waiting.pop()
            while start < end:
                token = ranks.get(data[start:end])
                if token is not None:
                    before = last.get(start)
                    if before is None:
                        waiting += (end, start), (start, max(0, start - longest))
                        break
                    if may_follow(before, token):
                        last[end] = token
                        break
                start += 1
            else:
                raise ValueError("the vocabulary lacks a token for a single byte")

    def encoding(self) -> list[int]:
        """The tokens of the whole piece."""
        out, end, lengths = [], len(self.data), self.vocabulary.lengths
        while end:
            if end not in self.last:
                self._fill(end)
            out.append(self.last[end])
            end -= lengths[out[-1]]
        return out[::-1]


@lru_cache(4)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank)
                           for token, rank in map(bytes.split, lines)})


def token_ids(text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids of each whole text as ``array<int>``; null text has none.

    The rank file must be readable under ``ranks_path`` on every executor.
    """
    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        vocabulary, split = load_vocabulary(ranks_path), regex.compile(pattern)
        return pd.Series([vocabulary.encode(text or "", split) for text in texts], dtype=object)
    # Marked so that the planner computes the ids once, however often they are used.
    return encoded.asNondeterministic()(text)


def token_bytes(ids: Column, ranks_path: str) -> Column:
    """The bytes that each ``array<int>`` of token ids stands for; null if it is null."""
    @F.pandas_udf("binary")
    def decoded(rows: pd.Series) -> pd.Series:
        vocabulary = load_vocabulary(ranks_path)
        return pd.Series([None if row is None else vocabulary.decode(row.tolist())
                          for row in rows], dtype=object)
    return decoded(ids)


def round_trip(text: Column, ranks_path: str, packed: bool = False,
               pattern: str = SPLIT_PATTERN) -> Column:
    """``ids`` of each whole text and the bytes ``decoded`` from them, found in one pass.

    The ids are ``array<int>``, or with ``packed`` their little-endian unsigned 32-bit
    integers as ``binary``.  A null text counts as empty.  Two separate columns would keep
    a second worker with its own vocabulary busy for every task.
    """
    @F.pandas_udf(f"ids {'binary' if packed else 'array<int>'}, decoded binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        vocabulary, split = load_vocabulary(ranks_path), regex.compile(pattern)
        found, decoded = [], []
        for text in texts:
            ids = vocabulary.encode(text or "", split)
            decoded.append(vocabulary.decode(ids.tolist()))
            found.append(ids.astype("<u4").tobytes() if packed else ids)
        return pd.DataFrame({"ids": pd.Series(found, dtype=object),
                             "decoded": pd.Series(decoded, dtype=object)})
    # Marked so that the planner computes the ids once, however often they are used.
    return both.asNondeterministic()(text)


def checked_parts(batches: Iterator[pa.RecordBatch], ranks_path: str, text_col: str = "text",
                  pattern: str = SPLIT_PATTERN) -> Iterator[pa.RecordBatch]:
    """``batches`` in small parts, with ``token_ids`` and ``exact`` in place of the texts."""
    vocabulary, split = load_vocabulary(ranks_path), regex.compile(pattern)
    for batch in batches:
        names = [name for name in batch.schema.names if name != text_col]
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            part, found, exact = batch.slice(start, TEXTS_AT_ONCE), [], []
            for text in part.column(text_col):
                text = text.as_py() or ""
                found.append(vocabulary.encode(text, split))
                exact.append(vocabulary.decode(found[-1].tolist()) == text.encode())
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*map(part.column, names), pa.ListArray.from_arrays(ends, np.concatenate(found)),
                 pa.array(exact)], names=[*names, "token_ids", "exact"])
    vocabulary.forget()  # the worker may stay for other tasks, which need the memory


def encode_checked(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``token_ids`` of each whole text in its place.

    ``exact`` tells whether the ids decode to the text; a null text counts as empty.  Neither
    texts nor decoded bytes are sent back, and ids go out a few texts at a time.
    """
    docs = docs.drop("token_ids", "exact")
    kind = (T.StructType([field for field in docs.schema if field.name != text_col])
            .add("token_ids", T.ArrayType(T.IntegerType())).add("exact", T.BooleanType()))
    return docs.mapInArrow(lambda batches: checked_parts(batches, ranks_path, text_col), kind)


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text",
           ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of its whole texts in ``ids_col`` (replaced if present)."""
    return docs.withColumn(ids_col, token_ids(F.col(text_col), ranks_path))
