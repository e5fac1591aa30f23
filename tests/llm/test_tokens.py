"""Token ids, counts and files against the tokenizer libraries themselves."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from harvestry.llm import byte_bpe, id_files, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizer files")
RANKS, MODEL, LIBRARY = (f"{FOLDER}/{f}" for f in ("byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model", "byte_bpe_50k.json"))


def odd_texts(n=400):
    r = random.Random(7)
    parts = [*" \n\t\r ab'sté漢1²½!?▁\x1c\x85　\x00-_", "  ", "the ", "'ll ", "<s>", "<|endoftext|>", "\r\n", "😀", "aaaa"]
    return [None, "", " ", "\n", "a" * 5000, " " * 3000, "word " * 3000, *("".join(r.choices(parts, k=r.randint(1, 30))) for _ in range(n))]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, -1, "x") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, decoded string").repartition(3)


def packed(ids):
    return np.asarray(ids, "<u4").tobytes()


def test_byte_bpe_matches_its_library_and_decodes_back(documents):
    ranks = byte_bpe.vocabulary(RANKS).ranks
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(documents, RANKS), RANKS).collect():
        assert bytes(row.token_ids) == packed(library.encode_ordinary(row.text or ""))
        assert bytes(row.decoded) == (row.text or "").encode()


def test_counts_match_sentencepiece(documents):
    model = SentencePieceProcessor(model_file=MODEL)
    for row in token_counts.count_tokens(documents, MODEL, limit=100).collect():
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert row.over_limit == (row.n_tokens > 100)


def test_id_files_hold_every_document_in_order(spark, documents, scratch):
    library = Tokenizer.from_file(LIBRARY)
    id_files.write_ids(documents, f"{scratch}/ids", LIBRARY)
    start = 0
    rows = id_files.checksums(id_files.read_ids(spark, f"{scratch}/ids")).orderBy("key").collect()
    assert len(rows) == documents.count()
    for row, text in zip(rows, odd_texts()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(packed(ids)))
        start += len(ids)


def test_empty_tables(spark, documents, scratch):
    none = documents.where("doc_id < 0")
    assert byte_bpe.encode(none, RANKS).count() == token_counts.count_tokens(none, MODEL).count() == 0
    id_files.write_ids(none, f"{scratch}/ids", LIBRARY)
    assert id_files.read_ids(spark, f"{scratch}/ids").count() == 0


def test_repeated_rows_and_null_keys_stay(spark, scratch):
    rows = spark.createDataFrame([(None, "a b"), (1, "c"), (1, "c"), (1, "d")], "doc_id long, text string")
    id_files.write_ids(rows, f"{scratch}/ids", LIBRARY)
    got = id_files.read_ids(spark, f"{scratch}/ids").orderBy("start").collect()
    assert [(r.key, r.start) for r in got] == [(None, 0), (1, 3), (1, 5), (1, 7)]
    assert byte_bpe.encode(rows, RANKS).agg(F.count("token_ids")).first()[0] == 4


def test_large_keys_stay_exact_beside_missing_ones(spark, scratch):
    large = 9007199254740993
    rows = spark.createDataFrame([(None, "a b"), (large, "c d"), (large + 1, "e"), (-5, "f")], "doc_id long, text string")
    id_files.write_ids(rows.coalesce(1), f"{scratch}/ids", LIBRARY)
    got = id_files.read_ids(spark, f"{scratch}/ids").orderBy("start").collect()
    assert [r.key for r in got] == [None, -5, large, large + 1]
    assert [bytes(r.token_ids) for r in id_files.read_document(spark, f"{scratch}/ids", large).collect()] == [bytes(got[2].token_ids)]


def test_single_documents_are_read_by_key(spark, documents, scratch):
    id_files.write_ids(documents, f"{scratch}/ids", LIBRARY)
    stored = {r.key: bytes(r.token_ids) for r in id_files.read_ids(spark, f"{scratch}/ids").collect()}
    for key in [*sorted(stored)[:3], max(stored)]:
        one = id_files.read_document(spark, f"{scratch}/ids", key).collect()
        assert [(r.key, r.n_tokens, bytes(r.token_ids)) for r in one] == [(key, len(stored[key]) // 4, stored[key])]
    assert id_files.read_document(spark, f"{scratch}/ids", max(stored) + 1).count() == 0


def test_every_character_is_encoded_as_the_library_does():
    library, encode = Tokenizer.from_file(LIBRARY), id_files.encoder(LIBRARY).encode
    alone = [chr(c) for c in range(0x3100) if c not in range(0xD800, 0xE000)]
    texts = ["".join(alone), " ".join(alone), "don't <|endoftext|> go", "\x00a\x7f\xadb  \U0001F642\U0001F3FD\n", "x" * 5_000]
    for text in texts:
        assert encode(text) == packed(library.encode(text, add_special_tokens=False).ids)
