"""Token ids of whole texts, cut into chunks or not, and the way back."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from assay.llm.byte_bpe import boundaries, decode_ids, encode_texts, vocabulary
from tests.llm.corpora import DOCUMENTS, documents, prose

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
#: Made-up parts whose joints are hard to find from the middle of a text.
PARTS = ["a", "b", " ", "  ", "'", "'re", "'s", "ll", "'ll ", "\n", "\n\n", "\t", "1", "é", "中文", "。", ".", "-", " ", "abc" * 12, " " * 25, "." * 30, "7" * 22]


def _check(spark, texts: list[str | None], **sizes) -> None:
    docs = documents(spark, texts)
    encoded = encode_texts(docs, RANKS, **sizes)
    assert encoded.columns == [*docs.columns, "token_ids"]
    found = {r.doc_id: r for r in encoded.withColumn("bytes", decode_ids(F.col("token_ids"), RANKS)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        assert found[k].token_ids == vocabulary(RANKS).encode_ordinary(text or ""), repr(text)[:200]
        assert bytes(found[k].bytes) == (text or "").encode() and found[k].text == text


def test_stitched_chunks_give_the_ids_of_the_whole_text(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.choice([5, 20, 150]))) for _ in range(1500)]
    _check(spark, texts + texts[:20], chunk_chars=40, overlap_chars=12)


def test_odd_and_very_long_texts(spark):
    _check(spark, [None, "", " ", "<|endoftext|>", "a" * 200_000, " " * 90_000 + "x", "\n" * 90_000, prose(1, 40_000), prose(1, 40_000)])


def test_white_space_of_any_length_is_encoded(spark):
    row = encode_texts(documents(spark, [f"a{' ' * 1_500_000}b"]), RANKS, keep=["doc_id"])
    assert [bytes(r[0]) for r in row.select(decode_ids(F.col("token_ids"), RANKS)).collect()] == [f"a{' ' * 1_500_000}b".encode()]


def test_an_empty_table_and_ids_that_are_null(spark):
    assert encode_texts(spark.createDataFrame([], DOCUMENTS), RANKS).count() == 0
    assert spark.sql("select cast(null as array<int>) ids").select(decode_ids(F.col("ids"), RANKS)).first()[0] is None


def test_boundaries_leave_out_what_the_next_characters_may_change():
    assert boundaries("ab cd  ef'r", 5, 3) == [0, 2, 5, 9]
