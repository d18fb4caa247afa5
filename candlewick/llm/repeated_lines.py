"""Removal of repeated runs of lines by overlapping three-line windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import save

#: Consecutive lines in a window.
WINDOW = 3


def remove_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Remove runs of ``window`` or more lines that stand earlier in the corpus.

    Every ``window`` consecutive lines are hashed together. Of windows that are equal
    anywhere in the corpus, the first by key and position stays and the others mark their
    lines; marked lines go, so overlapping windows merge into one removed run.

    Returns the rows with all their columns, the text without its repeated lines, and
    ``removed_lines`` (array<int>, positions from 0 in the original text, empty if none).

    Lines are split at line feeds and compared as they are. A window of blank lines, whatever
    white space they hold, is not repeated text. A later window that overlaps the first place in
    the same text stays, too, so the first occurrence is always whole. A null text stays null; texts with fewer lines than a window, and rows
    with a null key, stay whole. Rows that share a key count as one document. An input column
    named ``removed_lines`` is replaced; names that begin with two underscores are reserved.
    """
    lines = F.split(F.col(text), "\n", -1)

    def here(i: Column) -> Column:
        return F.slice("lines", i + 1, window)

    windows = F.transform(
        F.sequence(F.lit(0), F.size("lines") - window),
        lambda i: F.when(
            F.exists(here(i), lambda line: line.rlike(r"\S")),
            F.struct(F.xxhash64(here(i)).alias("one"), F.hash(here(i)).alias("two")),
        ),
    )
    placed = (
        docs.select(F.col(key).alias("id"), lines.alias("lines"))
        .where((F.size("lines") >= window) & F.col("id").isNotNull())
        .select("id", F.posexplode(windows).alias("at", "hashes"))
        .where("hashes is not null")
        .select("id", "at", "hashes.one", "hashes.two")
    )
    placed = save(placed, "line-windows")
    first = save(
        placed.groupBy("one", "two")
        .agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("size"))
        .where("size > 1")
        .select("one", "two", "first"),
        "repeated-windows",
    )
    later = placed.join(first, ["one", "two"]).where((F.col("id") != F.col("first.id")) | (F.col("at") >= F.col("first.at") + window))
    marked = later.groupBy(F.col("id").alias("__id")).agg(
        F.array_distinct(
            F.flatten(
                F.collect_list(F.transform(F.sequence(F.lit(0), F.lit(window - 1)), lambda i: F.col("at") + i))
            )
        ).alias("__marked")
    )
    positions = F.sequence(F.lit(0), F.size(lines) - 1)
    left = F.transform(F.array_except(positions, "__marked"), lambda i: F.get("__lines", i))
    return (
        docs.join(marked, docs[key] == marked["__id"], "left")
        .withColumn("__lines", F.when(F.col("__marked").isNotNull(), lines))
        .withColumn(
            text,
            F.when(F.col("__marked").isNull(), F.col(text)).otherwise(F.array_join(left, "\n")),
        )
        .withColumn("removed_lines", F.coalesce(F.array_sort("__marked"), F.array().cast("array<int>")))
        .drop("__id", "__marked", "__lines")
    )
