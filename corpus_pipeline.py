"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept and returns documents
with the same columns; the last returns where each piece lies in the packed
sequences. Between stages the documents are written to the shared folder.

    spark-submit corpus_pipeline.py <folder of tables> <folder for the result>
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm import decontamination, line_dedup, near_duplicates, packing, quality
from barsmith.llm.tables import read_table, stored
from barsmith.llm.tokens import default_tokenizer


def _wrapped(docs: DataFrame) -> DataFrame:
    """doc_id, text and the other columns in one, ``row``, so that none of them can clash with an operator's."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def _unwrapped(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns])


def _with_text(docs: DataFrame, columns: list[str], changed: Column) -> DataFrame:
    """The wrapped rows with their new text, without those that lost all of it."""
    def column(c: str) -> Column:
        if c == "text":
            return F.col("text")
        old = F.col("row").getField(c)
        return (F.when(changed, F.char_length("text")).otherwise(old) if c == "n_chars" else old).alias(c)

    return docs.filter(~changed | F.col("text").rlike(r"\S")).select(*[column(c) for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the word rules or compress unlike prose."""
    return docs.filter(quality.quality(F.col("text"))["kept"])


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of three or more lines that an earlier document holds."""
    return _with_text(line_dedup.dedup_lines(_wrapped(docs)), docs.columns, F.col("n_removed") > 0)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest doc_id."""
    groups = near_duplicates.near_duplicate_groups(docs, size=5)
    kept = (groups.filter("component_id is not null").groupBy("component_id")
            .agg(F.min(F.struct("doc_id", "tie")).alias("kept")).select("kept.*"))
    copy = F.row_number().over(Window.partitionBy("doc_id", "tie").orderBy(F.lit(0)))
    rows = _wrapped(docs).withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("tie", F.xxhash64("text"))
    first = rows.withColumn("copy", copy).filter("copy = 1")
    chosen = first.join(kept.withColumn("chosen", F.lit(True)), ["doc_id", "tie"], "left").filter("chosen or doc_id is null")
    return _unwrapped(chosen, docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts the words that stand in a benchmark item, ten or more in a row."""
    # Stored, since Spark would search the texts again for the filter and for each use of what is found.
    found = stored(decontamination.find_passages(_wrapped(docs), read_table(spark, tables_dir, "benchmark")), "benchmark_passages")
    cut = found.withColumn("text", decontamination.cut_passages(F.col("text"), F.col("found")))
    return _with_text(cut, docs.columns, F.size("found.starts") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the tokens of all documents into sequences of one length."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
