"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage before it
kept, and returns them with the same columns; the last one returns sequences.
``run`` writes every stage's result to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.encoding import tokenizer_path
from candlewick.llm.near_duplicates import near_duplicates
from candlewick.llm.packing import pack
from candlewick.llm.passages import remove_repeated_passages
from candlewick.llm.quality import text_quality
from candlewick.llm.repeated_lines import remove_repeated_lines
from candlewick.llm.tables import save
from candlewick.session import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of those labelled as good predicts well, with or without an id."""
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1")
    # Extra columns travel under names that no verdict has.
    names = {x: f"__{n}" for n, x in enumerate(docs.columns) if x not in ("doc_id", "lang", "text")}
    judged = text_quality(docs.withColumnsRenamed(names), trusted, others=["text", *names.values()])
    return judged.where("kept").select(*[F.col(names.get(x, x)).alias(x) for x in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without runs of three or more lines that stand in earlier ones."""
    return _same_columns(remove_repeated_lines(docs), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles.

    Rows are told apart by a hash of id and text, so two texts under one id, or under none, are
    judged each on its own. Of several rows with the same id and text, one stays.
    """
    row = F.xxhash64("doc_id", "text").alias("__row")
    extra = near_duplicates(docs.select(row, "text"), key="__row").where("not kept").select("__row").distinct()
    left = docs.select("*", row).join(extra, "__row", "left_anti")
    return left.dropDuplicates(["__row"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that stand in earlier ones."""
    return _same_columns(remove_repeated_passages(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4,096 tokens, related documents together."""
    return pack(docs, tokenizer_path())


def _same_columns(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", length)
    return changed.select(*docs.columns)


STAGES = [
    ("quality", keep_good_text),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
