import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from innsight.llm import bpe
from tests.llm.helpers import by_id, documents

RANDOM = random.Random(8)
TEXTS = [
    "",
    " a  b\n\n c <|endoftext|> d <|endoftext|>",
    "½²³ x١٢ \x1c\x1d y\x85z​",
    "'s don't I'LL we'll 12 345, --",
    "a" * 9000,
    "ab" * 9000,
    "".join(RANDOM.choice("abcdeinorst") for _ in range(40_000)),
    "日本語テキスト" * 900,
    "\U0001f389\U0001f389 é \t\t x\r\n\x0b\x0c",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return bpe.load_tokenizer(path)


def test_equals_the_tokenizers_library(path, tokenizer):
    library = Tokenizer.from_file(path)
    noise = ["".join(chr(RANDOM.choice([32, 39, 101, 116, 233, 0x4E2D, 10, 48])) for _ in range(60)) for _ in range(500)]
    for text in TEXTS + noise:
        ids = library.encode(text, add_special_tokens=False).ids
        assert tokenizer.encode(text).tolist() == ids
        assert tokenizer.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_windows_within_the_lookahead_change_nothing(tokenizer):
    data = TEXTS[6].encode()
    assert len(data) > 2 * (tokenizer.lookahead + bpe.BLOCK)
    assert list(tokenizer.stream(data)) == tokenizer.merge([tokenizer.of_byte[b] for b in data])


def test_lookahead_of_a_small_merge_list():
    # In "aab", whether "a" joins the "a" before it depends on the "b" one byte on.
    assert bpe.sufficient_lookahead([]) == 0
    assert bpe.sufficient_lookahead([(b"a", b"b")]) == 1
    assert bpe.sufficient_lookahead([(b"a", b"b"), (b"a", b"a")]) >= 2


def test_broken_bytes_decode_to_replacement_characters(tokenizer):
    ids = tokenizer.encode("é").tolist() or []
    assert tokenizer.decode([tokenizer.of_byte[0xC3], tokenizer.of_byte[0x41]]) == "�A"
    assert tokenizer.decode(ids + [tokenizer.of_byte[0xE2], tokenizer.of_byte[0x82]]) == "é�"


def test_columns(spark, tokenizer):
    docs = documents(spark, [*TEXTS, None])
    tokens = docs.select("doc_id", "text", bpe.encoded(F.col("text"), tokenizer).alias("ids")).cache()
    rows = by_id(tokens.select("doc_id", "text", "ids", bpe.decoded(F.col("ids"), tokenizer).alias("back")))
    both = by_id(docs.select("doc_id", bpe.round_trip(F.col("text"), tokenizer).alias("r")))
    for i, row in rows.items():
        assert row.back == (row.text or "") == both[i].r.text
        assert row.ids == both[i].r.ids
    assert rows[len(TEXTS)].ids == []
    assert docs.limit(0).select(bpe.round_trip(F.col("text"), tokenizer)).count() == 0
