"""A corpus pipeline: from raw documents to an encoded training mixture.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns of ``documents``; the source mixture adds their position in
it, and the last stage token ids. ``run`` writes each
stage's result to the shared folder and reads it again, so that a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm import byte_bpe, jobs, language, pii, simhash
from harvestry.llm.rows import free_name, small_batches
from harvestry.workspace import run_folder


USED = ("doc_id", "text", "lang", "source", "n_chars")
ASIDE = "other_columns"


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that no stage uses packed into one, so that none can clash with what a stage adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    return docs.select(*(c for c in docs.columns if c in USED), *([F.struct(*others).alias(ASIDE)] if others else []))


def put_back(docs: DataFrame, columns: list[str], *added: Column) -> DataFrame:
    """The columns that ``set_aside`` was given, in their order, and ``added``."""
    return docs.select(*(F.col(c) if c in USED else F.col(ASIDE).getField(c).alias(c) for c in columns), *added)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter; ``lang`` becomes the language found.

    Languages are learned from the documents that name theirs. Where none
    does, there is nothing to tell languages by, and ``lang`` stays as it is.
    """
    small_batches(spark)
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    model = language.fit(docs)
    if not model.languages:
        return written
    found = F.when(F.col("lang_pred") != language.UNKNOWN, F.col("lang_pred")).otherwise(F.col("lang"))
    return put_back(language.identify(set_aside(written), model).withColumn("lang", found), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    A missing id comes after all others, and a digest of the whole row decides
    between equal ones, so every group keeps exactly one row.
    """
    small_batches(spark)
    digest = F.sha2(F.to_json(F.struct(*(F.col(f"`{c}`") for c in docs.columns))), 256)
    keyed = docs.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", digest.alias("digest")).alias("row"), "text")
    groups = simhash.near_duplicates(keyed, words=4, distance=4, key="row")
    first = groups.where(F.col("row").eqNullSafe(F.col("component_id"))).select("row.digest").distinct()
    name = free_name(docs, "digest")
    return docs.withColumn(name, digest).join(first.withColumnRenamed("digest", name), name, "left_semi") \
        .dropDuplicates([name]).drop(name)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars``, if there, follows the new text."""
    small_batches(spark)
    redacted = pii.redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


PLACE = "position"


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, so that the mixture is more even; none is lost.

    Rows come in the mixture's order, by ``position``. If the documents have a
    column of that name, it stays, and the new one gets an underscore in front.
    """
    small_batches(spark)
    packed = set_aside(docs)
    mixed = jobs.mix_by_tokens(spark, packed, packed.columns)
    place = free_name(docs, PLACE)
    return put_back(mixed, docs.columns, F.col(PLACE).alias(place)).orderBy(place)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add every document's token ids, packed as unsigned 32-bit little-endian integers.

    Stored rows are not read in the order of their files, so those of a mixture are put in order again.
    """
    small_batches(spark)
    places = [c for c in docs.columns if c.lstrip("_") == PLACE]
    if places:
        docs = docs.orderBy(max(places, key=len))
    return byte_bpe.encode(docs, jobs.tokenizer("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = jobs.load(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
