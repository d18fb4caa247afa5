"""Training-data jobs over a folder of tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.encoding import encode, tokenizer_path
from candlewick.llm.licenses import scan_licenses
from candlewick.llm.near_duplicates import near_duplicates
from candlewick.llm.nearest_vectors import nearest_vectors, scaled
from candlewick.llm.packing import pack
from candlewick.llm.passages import remove_repeated_passages
from candlewick.llm.quality import text_quality
from candlewick.llm.repeated_lines import remove_repeated_lines
from candlewick.llm.sharding import shard
from candlewick.llm.toxicity import score_toxicity
from candlewick.llm.vector_duplicates import vector_duplicates
from candlewick.session import read_table

#: Scores from which a document counts as toxic.
TOXIC = 0.3


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 4,096 tokens, with a checksum of their ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their near-duplicate group, linked on 80% of their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    encoded = encode(read_table(spark, data_dir, "documents"), tokenizer_path())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned without the labels of the held-out quarter."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out()
    )
    predicted = (F.col("score") >= TOXIC).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted, "evidence")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that stand in earlier ones."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the runs of three or more lines that stand in earlier ones."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of all documents under a model of those labelled as good, and a verdict."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    return text_quality(read_table(spark, data_dir, "documents"), trusted)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth vector, against all vectors."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", scaled(F.col("embedding")).alias("vector")
    )
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def vector_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors with their links at a cosine of 0.95 or more and their group."""
    return vector_duplicates(read_table(spark, data_dir, "embeddings"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards with nearly the same number of bytes, equal texts together."""
    return shard(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
