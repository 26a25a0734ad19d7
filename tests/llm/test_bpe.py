import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridescope.llm.bpe import decode, encode, encode_and_decode, read_automaton
from ridescope.llm.queries import tokenizer_file

TEXTS = [
    "",
    " ",
    "I'm sure they'll DON'T  stop\n\n  here\t",
    "<|endoftext|>a<|endoftext|><|endoftext|> b",
    "aaaa" * 3000,
    "日本語 한국어 😀👍🏽 é \x00\x1c\x85",
]


@pytest.fixture(scope="module")
def automaton():
    return read_automaton(tokenizer_file())


def test_matches_the_tokenizer_library(automaton):
    library = Tokenizer.from_file(tokenizer_file())
    draw = random.Random(2)
    texts = TEXTS + ["".join(draw.choice("aabtthe  \n'sSll1²½٣é") for _ in range(80)) for _ in range(500)]
    texts += ["".join(chr(draw.randrange(32, 0xD7FF)) for _ in range(40)) for _ in range(300)]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = memoryview(automaton.encode(text)).cast("i").tolist()
        assert ids == want.ids
        assert automaton.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_round_trip_in_spark(spark, odd_docs, no_docs, automaton):
    docs = odd_docs.selectExpr("*", "'x' as token_ids")
    got = encode_and_decode(docs, automaton)
    assert got.count() == docs.count() and got.where("decoded <> coalesce(text, '')").count() == 0
    assert got.where("doc_id in (1, 2) and size(token_ids) = 0").count() == 2
    apart = odd_docs.select("text", encode(F.col("text"), automaton).alias("ids"))
    apart = apart.select("text", decode(F.col("ids"), automaton).alias("decoded"))
    assert apart.where("decoded <> coalesce(text, '')").count() == 0
    assert encode_and_decode(no_docs, automaton).count() == 0


def test_vocabulary_folder_is_named_by_the_environment():
    assert tokenizer_file().startswith(os.environ["TOKENIZER_DIR"])
