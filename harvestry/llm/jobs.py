"""Runnable corpus jobs over a folder of stored tables.

Each function takes a Spark session and the folder holding the Parquet tables
documents, pages, benchmark and embeddings, and returns the job's result. Tokenizer files
are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm import (
    byte_bpe, id_files, language, licenses, manifest, mixing, page_text, pii, quality, simhash, target_sampling, token_counts,
    vector_search,
)
from harvestry.workspace import run_folder

MIXTURE = mixing.Target(repetition=2.0)  # as even as reading no source more than twice as often as another allows


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_text(pages).drop("html").withColumn("n_chars", F.char_length("text").cast("long"))


def mix_by_tokens(spark: SparkSession, documents: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the documents that the mixture of sources takes, with ``pass_no`` and ``position``.

    Tokens are counted once and stored with the columns. Places are drawn by id
    and text, so documents that share an id, or have none, lie apart.
    """
    folder = run_folder(spark, "token_counts")
    counted = token_counts.count_tokens(documents, tokenizer("piece_bpe_32k.model"))
    counted.select(*columns, "n_tokens", F.xxhash64("doc_id", "text").alias("draw")).write.parquet(folder)
    return mixing.mix_sources(spark.read.parquet(folder), MIXTURE, key="draw", tokens=F.col("n_tokens")).select(*columns, "pass_no", "position")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the mixture of sources takes, how often, and in what order."""
    return mix_by_tokens(spark, load(spark, data_dir, "documents"), ["doc_id", "source"])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = load(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(load(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    ids = F.col("token_ids")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(load(spark, data_dir, "documents"), words=4, distance=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds 4,096 tokens."""
    return token_counts.count_tokens(load(spark, data_dir, "documents").select("doc_id", "text"),
                                     tokenizer("piece_bpe_32k.model")).drop("text")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in the token id files, read back after writing."""
    folder = run_folder(spark, "token_ids")
    id_files.write_ids(load(spark, data_dir, "documents"), folder, tokenizer("byte_bpe_50k.json"))
    return id_files.checksums(id_files.read_ids(spark, folder)).withColumnRenamed("key", "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = load(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.fit(documents.where("not held_out"))
    return language.identify(documents.select("doc_id", "text", "held_out"), model).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures, and whether the rules' votes keep it."""
    return quality.score_quality(load(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    found = pii.find_personal_data(load(spark, data_dir, "documents").select("doc_id", "text"))
    base = pii.KINDS[:4]

    def of_kinds(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(listed(of_kinds(*base)), 256).alias("base_sha256"), listed("spans").alias("spans"))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of the documents that a draw by likeness to the benchmark texts takes, and every document's weight."""
    drawn = target_sampling.resample(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def verified_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof in the manifest, checked against copies of which half have lost their line breaks."""
    documents = load(spark, data_dir, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    siblings = F.translate("proof", manifest.HERE + manifest.NEXT, "")
    return manifest.manifest(documents, now={"text": text}).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), "folded_root", "verified")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or holds, and where it names them."""
    found = licenses.scan_licenses(load(spark, data_dir, "documents"))
    named = F.filter("licenses", lambda m: m["template"].isin(*licenses.PHRASES))

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda m: m["label"]))), ",")

    starts = F.transform(named, lambda m: m["start"])
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("licenses")).alias("labels"), "score")
