"""The operators over whole tables, as jobs of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import (chat, collocations, decontamination, html_text, language_model, line_dedup,
                          near_duplicates, packing, passages, quality, token_files, toxicity)
from barsmith.llm.tables import read_table
from barsmith.llm.tokens import default_tokenizer

HELD_OUT_FOLDS = 5


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document; a fifth of them, by a hash of doc_id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    models = toxicity.train_classifiers(docs.filter(~held_out), labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), models).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that earlier ones hold."""
    return line_dedup.dedup_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics, compression ratios and the verdict for every document."""
    return (read_table(spark, tables_dir, "documents").select("doc_id", quality.quality(F.col("text")).alias("q"))
            .select("doc_id", "q.*"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every document's token ids to files and returns where each lies, read back from them."""
    docs = read_table(spark, tables_dir, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, default_tokenizer()))


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return (html_text.extract_articles(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    total = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda a, x: a + x)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return (found.select("doc_id", "found.n_words", (total("found.ends") - total("found.starts")).alias("n_hit"),
                         F.size("found.items").cast("long").alias("n_items"),
                         decontamination.items_digest(F.col("found.items")).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that a document shares, nearly word for word, with an earlier place."""
    return passages.shared_passages(read_table(spark, tables_dir, "documents"))


def near_duplicates_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to; the one with the smallest doc_id is kept."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.drop("tie").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence and offset of every piece of every document."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once for each speaker."""
    return chat.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a language model of four fifths of the documents finds each; the others are held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 1, F.lit(True))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("trained"))
    scores = language_model.language_model_scores(docs)
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose words stand together far more often than chance."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
