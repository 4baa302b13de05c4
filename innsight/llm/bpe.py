"""Byte-pair encoding as a stream with bounded lookahead, and decoding as a byte-to-text state machine.

`Tokenizer` applies a byte-level merge list. Text is split into pieces
(words with their leading space, numbers, punctuation, white space), and the
merges are applied within each piece. A piece may be any length, so it is
encoded in windows: the merge list fixes how far a merge decision can look
ahead (`sufficient_lookahead`), and a token is emitted once that many bytes
behind it have been seen. What follows an emitted token is encoded as if it
began there, because no merge crosses a final token boundary. Frequent
pieces are remembered in a cache of bounded size.

Decoding turns tokens into bytes and feeds these to an incremental UTF-8
decoder, which keeps at most an unfinished character between steps.

Defined results for odd rows: a null text encodes like an empty one, to no
tokens; null tokens decode to an empty text; bytes that are no UTF-8 decode
to replacement characters.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from innsight.session import ship_by_value

ship_by_value(__name__)

PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
# The same split for texts in ASCII, for the faster engine.
ASCII_PIECE = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
NO_RANK = 1 << 30
CACHED_PIECES = 300_000
BLOCK = 8192


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, mapped to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in plain}
    return table | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a position that settle whether it is a token boundary.

    `reach` bounds, for each merge in order, how far past its right end the
    text can influence whether it happens: through earlier merges that
    overlap it to the right, end inside it, or overlap it from the left.
    """
    past: dict[bytes, int] = {}  # by proper prefix of an earlier merge: how far that merge then sees
    inner: dict[bytes, int] = {}  # by suffix of an earlier merge: its reach
    most = 0
    for left, right in merges:
        token = left + right
        n, reach = len(token), 0
        for i in range(1, n):
            reach = max(reach, past.get(token[i:], 0), inner.get(token[:i], 0) - (n - i))
        for end in range(2, n + 1):
            for start in range(end - 1):
                reach = max(reach, inner.get(b"\0" + token[start:end], 0) - (n - end))
        for i in range(1, n):
            past[token[:i]] = max(past.get(token[:i], 0), n - i + reach)
            inner[token[i:]] = max(inner.get(token[i:], 0), reach)
        whole = b"\0" + token
        inner[whole] = max(inner.get(whole, 0), reach)
        most = max(most, n - 1 + reach)
    return most


class Tokenizer:
    """Encoder and decoder of one byte-level merge list."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        to_byte = byte_characters()
        size = max([*vocabulary.values(), *special.values()], default=-1) + 1
        self.bytes_of = [b""] * size
        for token, number in vocabulary.items():
            self.bytes_of[number] = bytes(to_byte[c] for c in token)
        for token, number in special.items():
            self.bytes_of[number] = token.encode()
        self.special = special
        self.of_byte = [vocabulary.get(c, -1) for c, _ in sorted(to_byte.items(), key=lambda x: x[1])]
        self.rank = {(vocabulary[a], vocabulary[b]): r for r, (a, b) in enumerate(merges)}
        self.merged = [vocabulary[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead([(self.bytes_of[vocabulary[a]], self.bytes_of[vocabulary[b]]) for a, b in merges])

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("cache", "pieces", "split_special")}

    @cached_property
    def pieces(self):
        return regex.compile(PIECE)

    @cached_property
    def split_special(self):
        longest = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest)) + ")") if longest else None

    @cached_property
    def cache(self) -> dict[str, bytes]:
        return _PieceCache(self)

    def merge(self, parts: list[int]) -> list[int]:
        """Apply the merge list to tokens: always the earliest listed pair, from left to right."""
        if len(parts) > 64:
            return self.merge_long(parts)
        rank = self.rank
        ranks = [rank.get(pair, NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != NO_RANK:
            at = ranks.index(best)
            parts[at] = merged = self.merged[best]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank.get((parts[at - 1], merged), NO_RANK)
            if at < len(ranks):
                ranks[at] = rank.get((merged, parts[at + 1]), NO_RANK)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same for many tokens: a heap holds the pairs that may merge, so the time is near linear."""
        rank, n = self.rank, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in rank]
        heapq.heapify(heap)
        while heap:
            best, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j == n or rank.get((parts[i], parts[j])) != best:
                continue
            parts[i], parts[j] = self.merged[best], None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank.get((parts[i], parts[k]))) is not None:
                    heapq.heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := rank.get((parts[h], parts[i]))) is not None:
                heapq.heappush(heap, (r, h))
        return [p for p in parts if p is not None]

    def stream(self, data: bytes) -> Iterator[int]:
        """Tokens of one piece, each emitted once the bytes within the lookahead have settled it."""
        start, n = 0, len(data)
        while start < n:
            end = min(n, start + self.lookahead + BLOCK)
            settled = end - self.lookahead if end < n else n
            for token in self.merge([self.of_byte[b] for b in data[start:end]]):
                if start + len(self.bytes_of[token]) > settled:
                    break
                start += len(self.bytes_of[token])
                yield token

    def encode(self, text: str | None) -> np.ndarray:
        """Token numbers of a text; special tokens written in the text are recognised."""
        found = []
        parts = self.split_special.split(text or "") if self.split_special else [text or ""]
        for i, part in enumerate(parts):
            if i % 2:
                found.append(np.int32(self.special[part]).tobytes())
            else:
                pieces = ASCII_PIECE if part.isascii() else self.pieces
                found.extend(map(self.cache.__getitem__, pieces.findall(part)))
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def decode(self, tokens: Iterable[int]) -> str:
        """Text of token numbers, special tokens included."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        tokens = list(tokens)
        out = [
            decoder.decode(b"".join(map(self.bytes_of.__getitem__, tokens[i : i + BLOCK])))
            for i in range(0, len(tokens), BLOCK)
        ]
        return "".join([*out, decoder.decode(b"", final=True)])


class _PieceCache(dict):
    """Token numbers (as int32 bytes) by piece.

    When full it becomes the older generation and starts anew; pieces still in
    use move over, the others go with the next turn. So memory is bounded.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.older = tokenizer, {}

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > 64:
            return array("i", self.tokenizer.stream(piece.encode())).tobytes()
        tokens = self.older.get(piece)
        if tokens is None:
            parts = [*map(self.tokenizer.of_byte.__getitem__, piece.encode())]
            tokens = array("i", self.tokenizer.merge(parts)).tobytes()
        if len(self) >= CACHED_PIECES:
            self.older = dict(self)
            self.clear()
        self[piece] = tokens
        return tokens


def load_tokenizer(path: str) -> Tokenizer:
    """Read a byte-level BPE tokenizer from a tokenizer.json file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
    return Tokenizer(spec["model"]["vocab"], merges, {t["content"]: t["id"] for t in spec["added_tokens"]})


def _list_array(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))


def encoded(text: Column, tokenizer: Tokenizer) -> Column:
    """Column of token numbers (array of int) of a text column."""

    def encode(texts: pa.Array) -> pa.Array:
        return _list_array([tokenizer.encode(t.as_py()) for t in texts])

    return F.arrow_udf(encode, "array<int>")(text)


def decoded(tokens: Column, tokenizer: Tokenizer) -> Column:
    """Column of texts of a column of token numbers."""

    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([tokenizer.decode(r.values.to_pylist() if r.is_valid else ()) for r in rows], type=pa.string())

    return F.arrow_udf(decode, "string")(tokens)


def round_trip(text: Column, tokenizer: Tokenizer) -> Column:
    """Column of struct<ids, text>: token numbers of a text column, and what they decode to.

    One pass does both, so texts are encoded once even if both fields are used.
    """

    def there_and_back(texts: pa.Array) -> pa.Array:
        rows = [tokenizer.encode(t.as_py()) for t in texts]
        back = pa.array([tokenizer.decode(row.tolist()) for row in rows], type=pa.string())
        return pa.StructArray.from_arrays([_list_array(rows), back], names=["ids", "text"])

    return F.arrow_udf(there_and_back, "struct<ids:array<int>,text:string>")(text)
