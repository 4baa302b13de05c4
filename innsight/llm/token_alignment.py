"""Alignment of two tokenizers' tokens over the same bytes.

Both tokenizers cut a text into tokens that join to the same bytes. The byte
offset at which each token ends is kept in a dictionary from end to index, one
for either side. Ends that both dictionaries hold cut the two token lists into
groups, the smallest runs that cover the same bytes. Inside a group, every two
tokens whose bytes overlap are linked.

How often two token numbers are linked is counted over the whole corpus. That
table grows with the corpus, so documents are dealt to blocks, and a block
fetches only the counts of its own links.

Defined results for odd rows: a null or empty text, and one that a tokenizer
does not reproduce byte by byte (for example because it normalises
characters), has no tokens, groups or links; repeated rows count one by one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.bpe import PIECE, load_tokenizer
from innsight.session import ship_by_value

ship_by_value(__name__)

MOST_PAIRS = 2_000_000
BLOCK_CHARACTERS = 8_000_000
ROWS_AT_ONCE = 200


class ByteLevelEncoder:
    """Byte-level BPE of a tokenizer.json file; special tokens written in a text are plain text.

    The fast encoder behind it takes token numbers as merge order, which is checked here.
    """

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        if any(a > b for a, b in zip(tokenizer.merged, tokenizer.merged[1:])):
            raise ValueError(f"{path}: token numbers do not follow the order of merges")
        special = set(tokenizer.special.values())
        self.bytes_of = [b"" if i in special else token for i, token in enumerate(tokenizer.bytes_of)]

    def open(self):
        import tiktoken

        ranks = {token: i for i, token in enumerate(self.bytes_of) if token}
        encoding = tiktoken.Encoding("merges", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [encoding.encode_ordinary(" " + text) for text in texts]


class PieceEncoder:
    """Pieces of a sentencepiece model, which puts a space before the text itself."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = file.read()
        pieces = self._processor()
        self.bytes_of = [
            bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
        ]

    def _processor(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def open(self):
        pieces = self._processor()
        return lambda texts: pieces.encode(texts, num_threads=1)


def load_encoders(folder: str) -> tuple[ByteLevelEncoder, PieceEncoder]:
    """The two encoders whose files lie in `folder`."""
    return (
        ByteLevelEncoder(os.path.join(folder, "byte_bpe_50k.json")),
        PieceEncoder(os.path.join(folder, "piece_bpe_32k.model")),
    )


def groups_of(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int, int, int]]:
    """Slices (a from, a to, b from, b to) of two token lists, cut where tokens of both end at the same byte."""
    a_at, b_at = dict(zip(a_ends, range(1, len(a_ends) + 1))), dict(zip(b_ends, range(1, len(b_ends) + 1)))
    # Dictionaries keep the order of the ends, so the common ones come out sorted.
    common = [*filter(b_at.__contains__, a_at)]
    a_cuts, b_cuts = [*map(a_at.__getitem__, common)], [*map(b_at.__getitem__, common)]
    return [*zip([0, *a_cuts], a_cuts, [0, *b_cuts], b_cuts)]


def links_of(groups: list, a_ends: list[int], b_ends: list[int]) -> tuple[list[int], list[int]]:
    """Indexes of linked tokens, as two lists: in each group, every pair whose byte ranges overlap."""
    left, right = [], []
    for i, i_end, j, j_end in groups:
        if i_end - i == 1 and j_end - j == 1:
            left.append(i)
            right.append(j)
        elif i_end - i == 1:
            left += [i] * (j_end - j)
            right += range(j, j_end)
        elif j_end - j == 1:
            left += range(i, i_end)
            right += [j] * (i_end - i)
        else:
            while i < i_end:
                left.append(i)
                right.append(j)
                # Inside a group no two tokens end together, except the last ones.
                if a_ends[i] < b_ends[j]:
                    i += 1
                elif a_ends[i] > b_ends[j]:
                    j += 1
                else:
                    break
    return left, right


def align_documents(docs: DataFrame, a: ByteLevelEncoder, b: PieceEncoder) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups_sha256, and `pairs`, both token numbers of every link as one number.

    The digest is taken over the groups as text: `a1,a2|b1;a3|b2,b3`, token numbers in order; '' without tokens.
    """
    a_sizes, b_sizes = (np.array([len(t) for t in side.bytes_of]) for side in (a, b))
    width = len(b_sizes)
    kind = pa.int32() if len(a_sizes) * width < 1 << 31 else pa.int64()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, encode_b = a.open(), b.open()
        a_text, b_text = [*map(str, range(len(a_sizes)))], [*map(str, range(width))]
        for batch in (whole.slice(i, ROWS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, ROWS_AT_ONCE)):
            texts = [t or "" for t in batch["text"].to_pylist()]
            rows, pairs = [], []
            for text, a_ids, b_ids in zip(texts, encode_a(texts), encode_b(texts)):
                data = b" " + text.encode()
                spelled = (b"".join(map(side.bytes_of.__getitem__, ids)) for side, ids in ((a, a_ids), (b, b_ids)))
                if not text or any(s != data for s in spelled):
                    rows.append((0, 0, 0, 0, ""))
                    pairs.append(np.empty(0, np.int64))
                    continue
                a_row, b_row = np.array(a_ids), np.array(b_ids)
                a_ends, b_ends = np.cumsum(a_sizes[a_row]).tolist(), np.cumsum(b_sizes[b_row]).tolist()
                groups = groups_of(a_ends, b_ends)
                left, right = links_of(groups, a_ends, b_ends)
                a_words, b_words = [*map(a_text.__getitem__, a_ids)], [*map(b_text.__getitem__, b_ids)]
                written = ";".join(
                    [
                        f"{a_words[i]}|{b_words[j]}" if k - i == m - j == 1 else ",".join(a_words[i:k]) + "|" + ",".join(b_words[j:m])
                        for i, k, j, m in groups
                    ]
                )
                rows.append((len(a_ids), len(b_ids), len(groups), len(left), hashlib.sha256(written.encode()).hexdigest()))
                pairs.append(a_row[left] * width + b_row[right])
            offsets = pa.array(np.cumsum([0, *map(len, pairs)], dtype=np.int32))
            values = pa.array(np.concatenate([np.empty(0, np.int64), *pairs]).astype(kind.to_pandas_dtype()))
            n_a, n_b, n_groups, n_links, digests = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "n_a": pa.array(n_a, pa.int64()),
                    "n_b": pa.array(n_b, pa.int64()),
                    "n_groups": pa.array(n_groups, pa.int64()),
                    "n_links": pa.array(n_links, pa.int64()),
                    "groups_sha256": pa.array(digests, pa.string()),
                    "pairs": pa.ListArray.from_arrays(offsets, values),
                }
            )

    number = "int" if kind == pa.int32() else "long"
    schema = f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<{number}>"
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, pair, n): links per pair of token numbers in each block, summed while they fit in memory."""
    held: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def emit() -> Iterator[pa.RecordBatch]:
        for block, (pairs, n) in held.items():
            columns = [pa.array(np.full(len(pairs), block, np.int64)), pa.array(pairs), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "pair", "n"])
        held.clear()

    for batch in batches:
        blocks = batch["block"].to_numpy()
        for block in np.unique(blocks).tolist():
            new = batch.filter(pa.array(blocks == block))["pairs"].flatten().to_numpy().astype(np.int64)
            seen, n = np.unique(new, return_counts=True)
            if block in held:
                old, old_n = held[block]
                seen, at = np.unique(np.concatenate([old, seen]), return_inverse=True)
                n = np.bincount(at, np.concatenate([old_n, n]), len(seen)).astype(np.int64)
            held[block] = seen, n
        if sum(len(pairs) for pairs, _ in held.values()) >= MOST_PAIRS:
            yield from emit()
    yield from emit()


def link_counts(docs: DataFrame, a: ByteLevelEncoder, b: PieceEncoder) -> DataFrame:
    """The columns of `align_documents` but for `pairs`, and two sums over a document's links.

    A pair of token numbers counts as often as it is linked in the corpus.
    n_best is the number of links whose count is the highest of their b token
    (ties included), count_sum the sum of the counts.
    """
    size = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    block = F.pmod(F.xxhash64("doc_id"), F.lit(size // BLOCK_CHARACTERS + 1)).alias("block")
    # Counting and scoring both read whole rows of this one shuffle, so texts are encoded once.
    aligned = align_documents(docs, a, b).select("*", block).repartition("block")
    wanted = aligned.mapInArrow(_pair_counts, "block long, pair long, n long")
    counts = wanted.groupBy("pair").agg(F.sum("n").alias("n"))
    b_id = F.pmod("pair", F.lit(len(b.bytes_of)))
    # One row for each b token, so no more than its vocabulary holds.
    highest = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("highest"))
    marked = counts.join(F.broadcast(highest), b_id == F.col("b_id")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    known = wanted.select("block", "pair").distinct().join(marked, "pair").select("block", "pair", "n", "best")

    def total(rows: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["pair"].to_numpy())
        pairs, n = known["pair"].to_numpy()[order], known["n"].to_numpy()[order]
        best = known["best"].to_numpy()[order].astype(np.int64)
        lists = rows["pairs"].combine_chunks()
        at = np.searchsorted(pairs, lists.flatten().to_numpy())
        ends = np.cumsum(rows["n_links"].to_numpy())
        starts = ends - rows["n_links"].to_numpy()
        sums = [np.concatenate([[0], np.cumsum(values[at])]) for values in (best, n)] if len(at) else [np.zeros(1, np.int64)] * 2
        found = [pa.array((s[ends] - s[starts]).astype(np.int64)) for s in sums]
        return rows.drop_columns(["pairs", "block"]).append_column("n_best", found[0]).append_column("count_sum", found[1])

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(total, schema)
