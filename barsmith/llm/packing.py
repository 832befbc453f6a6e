"""Best-fit packing of tokenized documents into sequences of one length.

Best-fit decreasing takes the pieces from long to short and puts each into the
open sequence with the least room that still holds it. Only lengths matter for
that, and there are no more lengths than tokens in a sequence. So the packing is
planned from the count of pieces of each length: sequences filled alike form one
group, a segment tree over the remaining room finds the tightest group in
logarithmic time, and pieces of one length fill it together. The plan has the
same small size for any number of documents; Spark then gives every piece its
number within its length, and the plan turns that into a sequence and an offset.

A null or empty text is the end id alone. Repeated rows are packed as often as
they occur. Pieces of equal length are interchangeable; which of them goes where
follows the order of the input's partitions.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.tables import stored
from barsmith.llm.tokens import word_tokenizer

SEQUENCE_TOKENS = 4096
PIECE_BITS = 44        # of the number of a piece within its length


class RoomTree:
    """Segment tree over room sizes; finds the least size from a minimum on that has open sequences."""

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._open = [False] * (2 * self._leaves)

    def set(self, room: int, is_open: bool) -> None:
        i = room + self._leaves
        self._open[i] = is_open
        while i > 1:
            i //= 2
            self._open[i] = self._open[2 * i] or self._open[2 * i + 1]

    def tightest(self, least: int) -> int | None:
        i = least + self._leaves
        while not self._open[i]:
            while i % 2:             # up until there is a right neighbour
                i //= 2
            if not i:
                return None
            i += 1
        while i < self._leaves:
            i = 2 * i if self._open[2 * i] else 2 * i + 1
        return i - self._leaves


class Placement(NamedTuple):
    """Pieces ``first_piece`` and on of a length go to the sequences from ``sequence`` on, ``each`` to one."""

    length: int
    first_piece: int
    sequence: int
    each: int
    offset: int


def plan_packing(counts: dict[int, int], room: int = SEQUENCE_TOKENS) -> tuple[list[Placement], int]:
    """Best-fit decreasing of ``counts`` pieces by length; returns the placements and the number of sequences."""
    tree, groups = RoomTree(room), {}       # room left -> [(first sequence, how many)]
    placements, sequences = [], 0

    def leave(left: int, first: int, n: int) -> None:
        if n and left:
            groups.setdefault(left, []).append((first, n))
            tree.set(left, True)

    for length in sorted(counts, reverse=True):
        done, pieces = 0, counts[length]
        while done < pieces:
            left = tree.tightest(length)
            if left is None:
                left, first = room, sequences
                n = -(-(pieces - done) // (room // length))
                sequences += n
            else:
                first, n = groups[left].pop()
                if not groups[left]:
                    tree.set(left, False)
            each = left // length
            full, rest = divmod(min(pieces - done, n * each), each)
            placements.append(Placement(length, done, first, each, room - left))
            leave(left - each * length, first, full)
            if rest:
                leave(left - rest * length, first + full, 1)
            leave(left, first + full + bool(rest), n - full - bool(rest))
            done += full * each + rest
    return placements, sequences


def cut_documents(docs: DataFrame, tokenizer: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``room`` tokens of every document of ``docs`` (doc_id, text).

    ``task`` and ``nth`` number the pieces of one length within their partition.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = word_tokenizer(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py())
                for piece, at in enumerate(range(0, len(ids), 4 * room)):
                    own = ids[at:at + 4 * room]
                    n = len(own) // 4
                    rows.append((doc_id, piece, at // 4, n, zlib.crc32(own), task, seen[n]))
                    seen[n] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task long, nth long"))


def pack_documents(docs: DataFrame, tokenizer: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of ``docs`` (doc_id, text) goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = stored(cut_documents(docs, tokenizer, room), "pieces")
    per_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece_counts")
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # <= room rows
    plan = np.array(plan_packing(counts, room)[0], dtype=np.int64).reshape(-1, 5)
    # The plan runs from long to short, so these keys rise.
    starts = (room - plan[:, 0] << PIECE_BITS) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy()
        rule = np.searchsorted(starts, (room - length << PIECE_BITS) + number, "right") - 1
        _, first, sequence, each, offset = plan[rule].T
        nth = number - first
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * length})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # There is a count for each length and task, so the counts grow with the corpus and are not broadcast.
    return (pieces.join(per_task.hint("merge"), ["length", "task"])
            .withColumn("at", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"))
