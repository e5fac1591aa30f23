"""Token ids of a corpus as compressed files with access to single documents.

Each document's ids are unsigned 32-bit little-endian integers, compressed on
their own with one zstandard dictionary that all documents share, so that
short documents compress well and any of them can be read alone. Frames are
packed in key order:

    packs/       part, seq, first (ids before the pack within its part),
                 total, dictionary (its SHA-256), keys, n_tokens and offsets
                 per document, frames
    starts/      part, start (ids before the part)
    dictionary/  hash, content
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, LongType, NumericType, StructField, StructType
from tokenizers import Tokenizer

from harvestry.llm.byte_bpe import PATTERN
from harvestry.llm.rows import field
from harvestry.llm.words import Kept, Words

DICTIONARY_BYTES = 64 * 1024
SAMPLE_ROWS = 1_000
SAMPLE_BYTES = 8 * 1024  # of one document's ids, for the dictionary alone
PACK_BYTES = 4 * 1024 * 1024


def byte_characters() -> dict[int, int]:
    """The character by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class Encoder:
    """A tokenizer file's ids of whole texts, packed; words are encoded as they turn up."""

    def __init__(self, path: str):
        library = Tokenizer.from_file(path)
        kind = repr(library.pre_tokenizer)
        if not re.match(r"ByteLevel\(add_prefix_space=False.*use_regex=True\)", kind) or library.normalizer:
            raise ValueError(f"{path}: words can be encoded alone only with plain byte-level splitting, not {kind}")
        ids = lambda string: array("I", library.encode(string, add_special_tokens=False).ids).tobytes()
        # A piece needs no more splitting, so it goes to the library's model as that splitting would hand it over.
        tokenize, characters = library.model.tokenize, byte_characters()
        spelt = lambda piece: piece.encode().decode("latin-1").translate(characters)
        pieces = Kept(lambda piece: array("I", [token.id for token in tokenize(spelt(piece))]).tobytes())
        split = regex.compile(PATTERN).findall
        special = re.compile("|".join(re.escape(t.content) for t in library.get_added_tokens_decoder().values()) or "(?!)").search
        self.encode = Words(lambda w: ids(w) if special(w) else b"".join(map(pieces.__getitem__, split(w))), b"".join)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def train_dictionary(documents: DataFrame, tokenizer_path: str, text: str, sample_rows: int = SAMPLE_ROWS) -> bytes:
    """A compression dictionary from a sample of about ``sample_rows`` documents' ids.

    The sample only shapes how well ids compress, never which ids are stored.
    """
    rows = documents.count()

    def ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(tokenizer_path)
        for batch in batches:
            yield pd.DataFrame({"ids": [words.encode(t)[:SAMPLE_BYTES] for t in batch.iloc[:, 0]]})

    sample = documents.select(field(text)).na.drop().sample(min(1.0, sample_rows / max(rows, 1)), seed=1)
    samples = [bytes(r.ids) for r in sample.mapInPandas(ids, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        return (b"".join(samples) + bytes(8))[:DICTIONARY_BYTES]


def without_nulls(value: Column, kind: DataType) -> Column:
    """``value`` with 0 for null if it is a number: next to a null, pandas would turn whole numbers into fractions."""
    return F.coalesce(value, F.lit(0).cast(kind)) if isinstance(kind, NumericType) else value


def write_ids(documents: DataFrame, folder: str, tokenizer_path: str, key: str = "doc_id", text: str = "text",
              end_id: int = 0) -> None:
    """Write the ids of every text to ``folder``, in ascending order of ``key``.

    Every document ends with ``end_id``; a null or empty text has that id alone.
    Rows with equal keys are all kept, ordered by their text's hash; null keys
    come first. ``folder`` must not exist and must be one that every executor
    reaches, ``tokenizer_path`` a file that every executor can open.
    """
    spark = documents.sparkSession
    content = train_dictionary(documents, tokenizer_path, text)
    digest = hashlib.sha256(content).hexdigest()
    end = np.asarray([end_id], "<u4").tobytes()
    schema = StructType([
        StructField("part", LongType()), StructField("seq", LongType()), StructField("first", LongType()),
        StructField("total", LongType()), *StructType.fromDDL("dictionary string").fields,
        StructField("first_key", documents.schema[key].dataType), StructField("last_key", documents.schema[key].dataType),
        StructField("keys", ArrayType(documents.schema[key].dataType)), StructField("n_tokens", ArrayType(LongType())),
        StructField("offsets", ArrayType(LongType())), StructField("frames", BinaryType()),
    ])

    def packs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(tokenizer_path)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content))
        part, seq, first = TaskContext.get().partitionId(), 0, 0
        keys, counts, offsets, frames = [], [], [0], []

        def pack() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "seq": [seq], "first": [first], "total": [sum(counts)],
                                 "dictionary": [digest], "first_key": [next((k for k in keys if k is not None), None)],
                                 "last_key": [keys[-1]], "keys": [keys], "n_tokens": [counts],
                                 "offsets": [offsets], "frames": [b"".join(frames)]})

        for batch in batches:
            for name, missing, t in zip(batch["key"].astype(object), batch["missing"], batch["text"]):
                ids = (words.encode(t) if t else b"") + end
                frames.append(compressor.compress(ids))
                keys.append(None if missing else name)
                counts.append(len(ids) // 4)
                offsets.append(offsets[-1] + len(frames[-1]))
                if offsets[-1] >= PACK_BYTES:
                    yield pack()
                    seq, first = seq + 1, first + sum(counts)
                    keys, counts, offsets, frames = [], [], [0], []
        if keys:
            yield pack()

    name = field(key)
    rows = documents.select(without_nulls(name, documents.schema[key].dataType).alias("key"), name.isNull().alias("missing"),
                            field(text).alias("text"))
    order = [F.desc("missing"), F.col("key"), F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(packs, schema).write.parquet(f"{folder}/packs")

    # One row for each task that wrote: small, whatever the corpus holds.
    parts = spark.read.parquet(f"{folder}/packs").groupBy("part").agg(F.sum("total").alias("n")).orderBy("part").collect()
    starts, start = [], 0
    for part in parts:
        starts.append((part.part, start))
        start += part.n
    spark.createDataFrame(starts, "part long, start long").coalesce(1).write.parquet(f"{folder}/starts")
    spark.createDataFrame([(digest, content)], "hash string, content binary").write.parquet(f"{folder}/dictionary")


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: key, start, n_tokens and token_ids.

    ``start`` counts the ids of all documents before it. Reading fails if a
    pack was compressed with another dictionary than the folder's.
    """
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    digest, content = stored.hash, bytes(stored.content)
    packs = spark.read.parquet(f"{folder}/packs")
    kind = packs.schema["keys"].dataType.elementType
    packs = packs.withColumn("missing", F.transform("keys", lambda k: k.isNull())) \
        .withColumn("keys", F.transform("keys", lambda k: without_nulls(k, kind)))
    starts = spark.read.parquet(f"{folder}/starts")
    schema = StructType([StructField("key", kind), StructField("start", LongType()),
                         StructField("n_tokens", LongType()), StructField("token_ids", BinaryType())])

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content)).decompress
        for batch in batches:
            for pack in batch.itertuples():
                if pack.dictionary != digest:
                    raise ValueError(f"{folder}: a pack needs dictionary {pack.dictionary}, not {digest}")
                at = pack.offsets
                ids = [decompress(pack.frames[a:b]) for a, b in zip(at[:-1], at[1:])]
                counts = np.asarray(pack.n_tokens)
                keys = np.where(pack.missing, None, pack.keys) if pack.missing.any() else pack.keys
                yield pd.DataFrame({"key": keys, "start": pack.start + pack.first + counts.cumsum() - counts,
                                    "n_tokens": counts, "token_ids": ids})

    return packs.join(F.broadcast(starts), "part").mapInPandas(documents, schema)


def read_document(spark: SparkSession, folder: str, key) -> DataFrame:
    """The documents stored under ``key``, usually one: key, n_tokens and token_ids.

    Packs say which keys they lie between, so the scan passes over all others,
    and the offsets in a pack lead to the one part that has to be decompressed.
    """
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    content = bytes(stored.content)
    packs = spark.read.parquet(f"{folder}/packs").where((F.col("first_key") <= F.lit(key)) & (F.col("last_key") >= F.lit(key)))
    checked = F.when(F.col("dictionary") == stored.hash, F.col("frames")).otherwise(
        F.raise_error(F.lit(f"{folder}: a pack needs another dictionary")).cast("binary"))
    places = F.filter(F.sequence(F.lit(0), F.size("keys") - 1), lambda i: F.get("keys", i) == F.lit(key))
    start, end = F.get("offsets", F.col("at")), F.get("offsets", F.col("at") + 1)

    @F.pandas_udf("binary")
    def decompressed(frames: pd.Series) -> pd.Series:
        decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content)).decompress
        return pd.Series([decompress(f) for f in frames], dtype=object)

    found = packs.select("keys", "n_tokens", "offsets", checked.alias("frames"), F.explode(places).alias("at"))
    return found.select(F.get("keys", F.col("at")).alias("key"), F.get("n_tokens", F.col("at")).alias("n_tokens"),
                        decompressed(F.substring("frames", (start + 1).cast("int"), (end - start).cast("int"))).alias("token_ids"))


def checksums(ids: DataFrame) -> DataFrame:
    """``ids`` with ``ids_crc32``, the unsigned CRC-32 of the packed ids, in place of the ids."""
    return ids.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


