"""Token files, token counts, and codes by exact round trips and brute force."""

from __future__ import annotations

import zlib
from string import punctuation

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtline.llm.encoder import WordEncoder, default_tokenizer
from courtline.llm.huffman import CodeBook, code_lengths
from courtline.llm.token_counts import count_section_tokens
from courtline.llm.token_files import read_token_files, token_file_report, write_token_files

TEXTS = [(5, "Héllo wörld, it's 12.5 !!\nnext <|endoftext|> LINE..", [0, 3, 26]), (1, None, [0]), (2, "", []),
         (9, "  lead\n\ntwo  words.\n", [2, 8]), (3, "word, " * 5000, [0, 7]), (9, "same id", [0]), (None, "no id", [0])]


@pytest.mark.parametrize("n_symbols", [1, 2, 3, 700, 40_000])
def test_codes_round_trip(n_symbols):
    rng = np.random.default_rng(n_symbols)
    ids = rng.zipf(1.2, 60_000) % n_symbols
    lengths = code_lengths(np.bincount(ids, minlength=n_symbols), 16)
    assert lengths.max() <= 16 and (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
    counts = rng.integers(1, 1500, 60)
    ids = np.resize(ids, counts.sum())
    book = CodeBook(lengths)
    assert np.array_equal(book.unpack(*book.pack(ids, counts), counts), ids)


def test_token_files_hold_every_document(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string, file array<int>").withColumn("start", F.lit("x"))
    found = token_file_report(docs, file_ids=10).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    encoded = [(doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]) for doc_id, text, _ in TEXTS]
    assert [row["doc_id"] for row in found] == [None, 1, 2, 3, 5, 9, 9]
    assert [row["start"] for row in found] == np.cumsum([0, *(row["n_tokens"] for row in found)])[:-1].tolist()
    checksum = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    assert (sorted((row["doc_id"] or 0, row["n_tokens"], row["ids_crc32"]) for row in found)
            == sorted((doc_id or 0, len(ids), checksum(ids)) for doc_id, ids in encoded))
    assert token_file_report(docs.limit(0)).count() == 0


def test_many_files_in_the_order_of_text_ids(spark, tmp_path):
    rows = [(f"{'é' if k % 3 else 'z'}{k * 7919 % 400}", "word " * (k % 9)) for k in range(400)]
    write_token_files(spark.createDataFrame(rows, "doc_id string, text string").repartition(6), str(tmp_path / "t"), file_ids=12)
    assert len(list((tmp_path / "t/documents").glob("file=*"))) > 100
    found = read_token_files(spark, str(tmp_path / "t"), "string").orderBy("start").collect()
    assert [row["id"] for row in found] == sorted(doc_id for doc_id, _ in rows)
    assert [row["start"] for row in found] == np.cumsum([0, *(row["n_tokens"] for row in found)])[:-1].tolist()


def test_words_with_marks_have_the_ids_of_the_whole_word():
    rng = np.random.default_rng(3)
    pieces = ["don't", "it's", "DOGS'", "naïve", "x1", "ß", "'s", "<|", "|>", "<|endoftext|>", "e\u0301", "日本", "\u00a0", "a\x1cb", *punctuation,
              "river", "Bridge", "&&&", "!!", "...", "'", " ", "  ", "\n", "\t"]
    texts = ["".join(rng.choice(pieces, rng.integers(0, 12))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids, counts = WordEncoder(default_tokenizer(), keep_words=500).encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert counts.tolist() == [len(one) for one in expected] and ids.tolist() == sum(expected, [])


@pytest.mark.parametrize("own_sections", [False, True])
def test_tokens_go_to_the_section_of_their_first_character(spark, own_sections):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string, s array<int>").where("doc_id is not null")
    found = count_section_tokens(docs, F.col("s") if own_sections else None).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = []
    for doc_id, text, starts in TEXTS[:-1]:
        text = text or ""
        if not own_sections:
            starts = [0, *(k + 1 for k, mark in enumerate(text) if mark == "\n")]
        begins = [span[0] for span in tokenizer.encode(text, add_special_tokens=False).offsets]
        expected += [(doc_id, number, low, high, sum(low <= begin < high for begin in begins))
                     for number, (low, high) in enumerate(zip(starts, [*starts[1:], len(text)]))]
    assert sorted(map(tuple, found)) == sorted(expected)
