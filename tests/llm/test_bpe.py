"""BPE encoding against the tokenizers library, and decoding back."""

import random
import struct

import pytest
import tokenizers

from patronage.llm.bpe import BpeTokenizer, bpe_decode, bpe_encode
from patronage.llm.queries import tokenizer_file

PIECES = ["the", "ing", "aaaa", " ", "  ", "\n", "\t", "'s", "don't", "é", "中文", "😀", "<|endoftext|>", "1234", "--", " ", "x", "Q", "."]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(tokenizer_file())


def expected(library, texts):
    return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def made_up_texts():
    rnd = random.Random(1)
    texts = ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 40))) for _ in range(3000)]
    letters = "".join(rnd.choice("abcdefgh") for _ in range(20_000))
    return [*texts, "a" * 3000, "ab" * 900, " " * 500 + "x", "\n" * 99, letters]


def test_encoding_equals_the_library(library):
    texts = made_up_texts()
    mine = BpeTokenizer(open(tokenizer_file(), encoding="utf-8").read())
    got = mine.encode_batch(texts)
    assert got == expected(library, texts)
    assert mine.decode_batch(got) == texts


def test_every_character_is_split_like_the_library(library):
    mine = BpeTokenizer(open(tokenizer_file(), encoding="utf-8").read())
    characters = [chr(c) for c in range(0, 0x30000, 7) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}b {c} 1{c}{c}" for c in characters]
    assert mine.encode_batch(texts) == expected(library, texts)


def test_columns(spark, library):
    rows = [(1, None, "kept"), (2, "", "kept"), (3, "some text", "kept"), (3, "some text", None)]
    df = spark.createDataFrame(rows, "id long, text string, n_tokens string")
    out = bpe_decode(bpe_encode(df, tokenizer_file()), tokenizer_file())
    assert out.columns == ["id", "text", "token_ids", "n_tokens", "decoded_text"]
    got = [(r.id, r.n_tokens, bytes(r.token_ids), r.decoded_text) for r in out.orderBy("id").collect()]
    ids = expected(library, ["some text"])[0]
    assert got == [(1, 0, b"", ""), (2, 0, b"", ""), (3, 2, ids, "some text"), (3, 2, ids, "some text")]
    assert bpe_encode(df.limit(0), tokenizer_file()).count() == 0
