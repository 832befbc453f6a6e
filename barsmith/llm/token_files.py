"""Files of token ids with Elias-Fano encoded document boundaries.

A file holds the ids of its documents in one array, in ascending order of
doc_id. Where each document ends is a rising sequence, kept in Elias-Fano form:
the low bits of every value side by side, the high bits as a unary bit vector
with sampled positions for select. That takes about two bits a document more
than the spacing itself needs, instead of 64, and any boundary is found
without decoding the others. The doc_ids, which rise too, are kept the same way.

Layout, little-endian: the ids (two bytes each if all fit, else four), the two
sequences, a JSON description of the parts, its length (8 bytes), MAGIC.

A null text is an empty document. Documents without a doc_id come first.
Repeated rows are written as often as they occur.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.tables import stored
from barsmith.llm.tokens import word_tokenizer
from barsmith.sources.storage import new_run_dir

MAGIC = b"IDSEF001"
SAMPLE = 256
READ_DOCS = 2048


@dataclass
class EliasFano:
    """A non-decreasing sequence of integers from 0 on in near-minimal space."""

    n: int
    low_bits: int
    low: np.ndarray        # packed bits
    high: np.ndarray       # packed bits
    samples: np.ndarray    # bit position in ``high`` of every SAMPLE-th value

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(at[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[at] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"), at[::SAMPLE].astype("<u8"))

    def __getitem__(self, i: int) -> int:
        """The i-th value: select in the high bits from the nearest sample, then its low bits."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(self.samples[i // SAMPLE])
        left, byte = i % SAMPLE, at // 8
        word = int(self.high[byte]) >> (at % 8) << (at % 8)
        while (ones := word.bit_count()) <= left:
            left, byte = left - ones, byte + 1
            word = int(self.high[byte])
        for _ in range(left):
            word &= word - 1
        high = byte * 8 + (word & -word).bit_length() - 1 - i
        first = i * self.low_bits
        packed = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little")
        return high << self.low_bits | packed >> first % 8 & (1 << self.low_bits) - 1

    def decode(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n] - np.arange(self.n)
        low = np.unpackbits(self.low, bitorder="little")[:self.n * self.low_bits].reshape(self.n, self.low_bits)
        return (high << self.low_bits) + low.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))


class TokenFileWriter:
    """Appends documents to one file; ``close`` adds the boundaries."""

    def __init__(self, path: str, width: int):
        self._where, self._path = fs.FileSystem.from_uri(path)
        self._where.create_dir(self._path.rpartition("/")[0], recursive=True)
        self._out = self._where.open_output_stream(self._path)
        self._width, self._ends, self._doc_ids, self.n_ids = width, [], [], 0

    def append(self, doc_id: int | None, ids: bytes) -> None:
        ids = np.frombuffer(ids, dtype="<u4")
        self._out.write(ids.astype("<u2") if self._width == 2 else ids)
        self.n_ids += len(ids)
        self._ends.append(self.n_ids)
        self._doc_ids.append(doc_id)

    def close(self) -> None:
        known = [d for d in self._doc_ids if d is not None]
        parts = {"ends": EliasFano.encode(np.array(self._ends)),
                 "doc_ids": EliasFano.encode(np.array([d - known[0] for d in known]))}
        about = {"width": self._width, "nulls": len(self._doc_ids) - len(known), "first": known[0] if known else 0}
        at = self.n_ids * self._width
        for name, x in parts.items():
            about[name] = {"n": x.n, "low_bits": x.low_bits, "at": at,
                           "sizes": [x.low.nbytes, x.high.nbytes, x.samples.nbytes]}
            for a in (x.low, x.high, x.samples):
                self._out.write(a.tobytes())
                at += a.nbytes
        text = json.dumps(about).encode()
        self._out.write(text + len(text).to_bytes(8, "little") + MAGIC)
        self._out.close()


class TokenFile:
    """Reads documents of one file by their place in it."""

    def __init__(self, path: str):
        where, path = fs.FileSystem.from_uri(path)
        self._in = where.open_input_file(path)
        size = self._in.size()
        tail = self._in.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a file of token ids")
        length = int.from_bytes(tail[:8], "little")
        self._about = json.loads(self._in.read_at(length, size - 16 - length))
        self.ends, self._known = self._sequence("ends"), self._sequence("doc_ids")

    def _sequence(self, name: str) -> EliasFano:
        x = self._about[name]
        at, arrays = x["at"], []
        for size, kind in zip(x["sizes"], ("u1", "u1", "<u8")):
            arrays.append(np.frombuffer(self._in.read_at(size, at), dtype=kind))
            at += size
        return EliasFano(x["n"], x["low_bits"], *arrays)

    def __len__(self) -> int:
        return self.ends.n

    def doc_id(self, i: int) -> int | None:
        nulls = self._about["nulls"]
        return None if i < nulls else self._about["first"] + self._known[i - nulls]

    def doc_ids(self) -> list[int | None]:
        return [None] * self._about["nulls"] + (self._known.decode() + self._about["first"]).tolist()

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to ``end`` of the file's array."""
        width = self._about["width"]
        return np.frombuffer(self._in.read_at((end - start) * width, start * width), dtype=f"<u{width}").astype("<u4")

    def ids(self, i: int) -> np.ndarray:
        return self.read(self.ends[i - 1] if i else 0, self.ends[i])

    def close(self) -> None:
        self._in.close()


def write_token_files(docs: DataFrame, tokenizer: str, root: str | None = None) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) into files under ``root`` and returns one row per file.

    The files follow each other in ascending doc_id order: ``file`` (their order),
    ``path``, ``n_docs``, ``n_ids`` and ``first_id``, the ids in all files before.
    Every attempt of a task writes a file of its own name, and only those of
    finished tasks are listed, so a repeated task does no harm.
    """
    root = root or new_run_dir(docs.sparkSession, "token_files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, encoder, path = None, None, f"{root}/{uuid.uuid4().hex}.ids"
        n = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if out is None:
                    encoder = word_tokenizer(tokenizer)
                    out = TokenFileWriter(path, encoder.width)
                out.append(doc_id, encoder.encode(text.as_py()))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [TaskContext.get().partitionId()], "path": [path],
                                              "n_docs": [n], "n_ids": [out.n_ids]})

    tie = F.xxhash64("text").alias("tie")
    files = (docs.select(F.col("doc_id").cast("long"), "text", tie)
             .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
             .mapInArrow(write, "file long, path string, n_docs long, n_ids long"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)      # one row per file
    return stored(files, "token_file_list").withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of ``files``: doc_id, start (in all files together), n_tokens and the CRC-32 of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["first_id"].to_pylist()):
                file = TokenFile(path)
                ends, doc_ids = file.ends.decode(), file.doc_ids()
                starts = np.concatenate([[0], ends[:-1]])
                for i in range(0, len(file), READ_DOCS):
                    a, b = starts[i:i + READ_DOCS], ends[i:i + READ_DOCS]
                    ids = file.read(int(a[0]), int(b[-1]))
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(doc_ids[i:i + READ_DOCS], pa.int64()), "start": a + first, "n_tokens": b - a,
                        "ids_crc32": pa.array([zlib.crc32(ids[x:y]) for x, y in zip(a - a[0], b - a[0])], pa.int64())})
                file.close()

    return (files.select("path", "first_id").repartition(max(files.count(), 1))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
