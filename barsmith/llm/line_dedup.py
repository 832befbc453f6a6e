"""Removes passages that earlier documents already hold, by windows of three lines.

Every three consecutive lines of a document form a window, and windows overlap. A
window that occurs more than once anywhere keeps its first occurrence, by doc_id
and then place; the lines under all later ones go. Covered lines merge into spans
that are cut from the text. A single common line is never enough to lose text,
and every removed line still stands in an earlier place.

Lines without a visible character are skipped when windows are formed and go only
inside a span. Documents with fewer than three other lines, and null texts, stay
as they are. Windows that overlap their own first occurrence, as in one line
repeated many times, remove only lines behind it. Rows that repeat both doc_id
and text are one document and get the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINES = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body and its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def _windows(text: Column) -> Column:
    """Windows of a text in order: two independent hashes, and the range of lines each covers."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        i.alias("at"), F.trim(F.regexp_replace(line, r"\s+", " ")).alias("line")))
    hashed = F.transform(F.filter(lines, lambda x: x["line"] != ""), lambda x: F.struct(
        x["at"].alias("at"), F.xxhash64(x["line"]).alias("a"), F.xxhash64(F.lit("second"), x["line"]).alias("b")))
    return _let(hashed, lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - (LINES - 1), F.lit(0))),
        lambda x, i: F.struct(
            F.xxhash64(*[h[i + k]["a"] for k in range(LINES)]).alias("a"),
            F.xxhash64(*[h[i + k]["b"] for k in range(LINES)]).alias("b"),
            x["at"].alias("start"), (h[i + (LINES - 1)]["at"] + 1).alias("end"))))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Later occurrences of windows: doc_id, tie (a hash of the text), start and end in lines."""
    windows = (docs.select("doc_id", F.xxhash64("text").alias("tie"), F.explode(_windows(F.col("text"))).alias("w"))
               .select("doc_id", "tie", "w.*"))
    first = (windows.groupBy("a", "b")
             .agg(F.min(F.struct("doc_id", "tie", "start", "end")).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select("a", "b", "first"))
    same = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.tie") == F.col("tie"))
    return (windows.join(first, ["a", "b"])
            .withColumn("start", F.when(same, F.greatest("start", "first.end")).otherwise(F.col("start")))
            .filter("start < end").select("doc_id", "tie", "start", "end"))


def _spans(covered: Column) -> Column:
    """Runs of consecutive numbers in a sorted array, as ranges."""
    starts = F.filter(covered, lambda x, i: (i == 0) | (x > F.get(covered, i - 1) + 1))
    ends = F.filter(covered, lambda x, i: (i == F.size(covered) - 1) | (F.get(covered, i + 1) > x + 1))
    return F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("start"), (e + 1).alias("end")))


def _without(lines: Column, spans: Column) -> Column:
    """The lines in front of, between and behind the spans."""
    def gap(i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        return F.slice(lines, start + 1, F.coalesce(F.get(spans, i)["start"], F.size(lines)) - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(spans)), gap))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without repeated passages, plus n_lines and n_removed."""
    covered = (repeated_windows(docs).groupBy(F.col("doc_id").alias("_id"), F.col("tie").alias("_tie"))
               .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(
                   F.sequence("start", F.col("end") - 1))))).alias("_covered")))
    joined = docs.withColumn("_own", F.xxhash64("text")).join(
        covered, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_tie")), "left")
    kept = _let(F.split("text", "\n"), lambda lines: _let(_spans(F.col("_covered")), lambda s: _without(lines, s)))
    return (joined.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))))
            .withColumn("n_removed", F.when(F.col("_covered").isNull(), 0).otherwise(F.size("_covered")))
            .withColumn("text", F.when(F.col("_covered").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .drop("_own", "_id", "_tie", "_covered"))
