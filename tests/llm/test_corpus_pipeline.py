"""The corpus pipeline's stages on small made-up rows."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of tokenizer files")


def documents(spark, rows):
    """Rows of id, text, language and source."""
    full = [(i, t, lang, source, len(t or "")) for i, t, lang, source in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")


@needs_tokenizers
def test_sources_without_spaces_count_by_tokens(spark):
    rows = [(i, "今天天气很好我们去公园散步" * 4, "zh", "chinese") for i in range(100)]
    rows += [(100 + i, "the cat sat on the mat " * 8, "en", "english") for i in range(100)]
    mixed = corpus_pipeline.mix_sources(spark, documents(spark, rows), "").groupBy("source").count().collect()
    assert all(100 <= r["count"] <= 115 for r in mixed), mixed


def test_documents_stay_where_no_language_is_named(spark):
    docs = documents(spark, [(1, "one text", None, "a"), (2, "今天", None, "a"), (3, None, None, "a"), (4, "12 !?", None, "a")])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((d.doc_id, d.lang) for d in kept) == [(1, None), (2, None)]
    named = docs.union(documents(spark, [(5, "one more text", "en", "a")]))
    kept = corpus_pipeline.keep_known_languages(spark, named, "").collect()
    assert sorted((d.doc_id, d.lang) for d in kept) == [(1, "en"), (2, "en"), (5, "en")]


def test_every_group_of_near_duplicates_keeps_one_document(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcde"}
    rows = [(None, texts["a"]), (None, texts["b"]), (7, texts["c"]), (7, texts["d"]), (7, texts["d"]),
            (None, texts["e"]), (9, texts["e"]), (8, texts["e"])]
    docs = documents(spark, [(i, t, "en", "a") for i, t in rows])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((d.text[0], d.doc_id) for d in kept if d.doc_id) == [("c", 7), ("d", 7), ("e", 8)]
    assert sorted(d.text[0] for d in kept if d.doc_id is None) == ["a", "b"]


@needs_tokenizers
def test_written_files_hold_the_mixture_in_order(spark, scratch):
    rows = [(i, f"text number {i} of the source", "en", "ab"[i // 200]) for i in range(400)]
    mixed = corpus_pipeline.mix_sources(spark, documents(spark, rows), "")
    mixed.write.parquet(f"{scratch}/mixed")
    shuffled = spark.read.parquet(f"{scratch}/mixed").repartition(5)
    corpus_pipeline.encode(spark, shuffled, "").write.parquet(f"{scratch}/encoded")
    for folder in ("mixed", "encoded"):
        files = sorted(Path(scratch, folder).glob("*.parquet"))
        stored = [r for f in files for r in pq.read_table(f, columns=["position", "source"]).to_pylist()]
        assert [r["position"] for r in stored] == sorted(r["position"] for r in stored)
        assert 70 <= sum(r["source"] == "a" for r in stored[:200]) <= 130


def test_personal_data_goes_and_lengths_follow(spark):
    # Made-up addresses.
    docs = documents(spark, [(1, "Write to ann@example.org today", "en", "a"), (2, None, "en", "a"), (3, "nothing", "en", "a")])
    got = {d.doc_id: (d.text, d.n_chars) for d in corpus_pipeline.redact_personal_data(spark, docs, "").collect()}
    assert got == {1: ("Write to <EMAIL> today", 22), 2: (None, None), 3: ("nothing", 7)}
    assert corpus_pipeline.redact_personal_data(spark, docs.drop("n_chars"), "").columns == docs.drop("n_chars").columns


CLASHING = "score double, digest string, n_tokens string, draw int, position string, pass_no int, lang_pred string, `a.b` int, row string"


def clashing(spark, rows):
    """Documents with columns named like those that stages add, whose values must come out as they went in."""
    made = [(i, t, "en", s, i / 2, f"d{i}", f"n{i}", i, f"p{i}", -i, "xx", i, f"r{i}") for i, t, s in rows]
    return spark.createDataFrame(made, f"doc_id long, text string, lang string, source string, {CLASHING}")


@needs_tokenizers
@pytest.mark.parametrize("count", [60, 0])
def test_the_whole_pipeline_keeps_other_columns(spark, scratch, count):
    texts = [" ".join(f"{chr(97 + i % 26)}{i}x{j}" for j in range(40)) for i in range(max(count, 1))]
    rows = [(i, texts[i], "ab"[i % 2]) for i in range(count)] + ([(500, texts[0], "a"), (501, None, "b"), (502, "12 !", "b")] if count else [])
    clashing(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    out = corpus_pipeline.run(spark, scratch)
    wanted = {d.doc_id: d for d in clashing(spark, rows).collect() if d.doc_id < 500}
    got = out.collect()
    assert {d.doc_id for d in got} == set(wanted)
    others = [c for c in clashing(spark, rows).columns if c != "lang"]
    assert all(d[c] == wanted[d.doc_id][c] for d in got for c in others)
    assert out.columns == [*clashing(spark, rows).columns, "_position", "token_ids"] and all(d.token_ids for d in got)
