import hashlib
import os
from collections import Counter

import pytest

from innsight.llm import token_alignment
from tests.llm.helpers import by_id, documents, with_clashing_columns


@pytest.fixture(scope="module")
def encoders():
    return token_alignment.load_encoders(os.environ["TOKENIZER_DIR"])


def expected(texts, encoders):
    """Groups and links of every text by comparing all tokens' byte ranges, with the libraries' own encoders."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rows, counts = [], Counter()
    for text in texts:
        text = text or ""
        ids = bpe.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
        spans = []
        for side, own in zip(encoders, ids):
            at, ranges = 0, []
            for i in own:
                ranges.append((at, at + len(side.bytes_of[i]), i))
                at = ranges[-1][1]
            spans.append(ranges)
        joined = [b"".join(side.bytes_of[i] for i in own) for side, own in zip(encoders, ids)]
        if not text or any(j != (" " + text).encode() for j in joined):
            rows.append(([], [], [], []))
            continue
        links = [(a, b) for s, e, a in spans[0] for t, f, b in spans[1] if s < f and t < e]
        common = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [
            "|".join(",".join(str(i) for _, e, i in side if low < e <= high) for side in spans)
            for low, high in zip([0, *common], common)
        ]
        rows.append((spans[0], spans[1], groups, links))
        counts.update(links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (
            len(a),
            len(b),
            len(groups),
            len(links),
            sum(counts[x] == highest[x[1]] for x in links),
            sum(counts[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for a, b, groups, links in rows
    ]


def test_equals_comparing_all_tokens(spark, encoders, monkeypatch):
    texts = [
        "The quick brown fox jumps over the lazy dog, again and again.",
        "Größenwahn naïveté señor 東京 🦊 and more",
        "x = foo(bar)[3];  two  spaces\n\nand lines\t",
        " leading space",
        "<|endoftext|> </s> <unk> in a text",
        "supercalifragilisticexpialidocious 1234567890",
        "",
        None,
        "ﬁ is one character that may be rewritten",
        "the the the the",
        "the the the the",
        "a" * 3000,
    ]
    monkeypatch.setattr(token_alignment, "BLOCK_CHARACTERS", 500)
    monkeypatch.setattr(token_alignment, "MOST_PAIRS", 10)
    docs = with_clashing_columns(documents(spark, texts).repartition(3), "block", "pair", "n", "pairs")
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = by_id(token_alignment.link_counts(docs, *encoders).select("doc_id", *columns))
    assert [tuple(found[i][c] for c in columns) for i in range(len(texts))] == expected(texts, encoders)


def test_empty_table(spark, encoders):
    assert token_alignment.link_counts(documents(spark, []), *encoders).collect() == []


def test_groups_and_links_of_a_worked_example():
    # Ends of "ab|c|def" and "a|bc|d|ef": both end at 3 and at 6.
    a, b = [2, 3, 6], [1, 3, 4, 6]
    groups = token_alignment.groups_of(a, b)
    assert groups == [(0, 2, 0, 2), (2, 3, 2, 4)]
    assert [*zip(*token_alignment.links_of(groups, a, b))] == [(0, 0), (0, 1), (1, 1), (2, 2), (2, 3)]
