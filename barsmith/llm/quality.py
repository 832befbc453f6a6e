"""Quality rules: word statistics and compression bands.

Text that compresses far better than prose repeats itself; text that hardly
compresses is encoded data or noise. How well prose compresses depends on its
length, so each length has its own band for the zstandard ratio (raw bytes over
compressed bytes). Scripts of two or three bytes a character compress further for
that alone, so a text is repetitive by its characters, not its bytes, over compressed
bytes. Long documents are also measured in fixed chunks, which finds
a repetitive or encoded part that the whole hides.

Words are runs of anything but ASCII white space. A null or empty text has no
words and fails; repeated rows get equal results; ties cannot occur.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LEVEL = 3
#: Bytes from which a band holds, its lowest ratio of bytes and its highest of characters.
BANDS = ((0, 1.10, 2.6), (1024, 1.35, 3.0), (4096, 1.50, 3.4), (16384, 1.60, 4.0), (131072, 1.70, 4.5))
CHUNK = 4096
CHUNK_BAND = (1.35, 3.4)
MAX_ODD_CHUNKS = 0.25
#: Bytes of UTF-8 that continue a character.
CONTINUING = bytes(range(0x80, 0xC0))

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ratio double, odd_chunks double, base_failed boolean, kept boolean")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, first occurrences included."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    w = np.array([ids.setdefault(x, len(ids)) for x in words], dtype=np.int64)
    keys = w[:-2] * len(ids) + w[1:-1]
    if len(ids) >= 1 << 21:      # three ids would not fit 63 bits
        keys = np.unique(keys, return_inverse=True)[1]
    keys = keys * len(ids) + w[2:]
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    hit = np.isin(keys, again)
    covered = np.zeros(len(w), dtype=bool)
    for i in range(3):
        covered[i:i + len(hit)] |= hit
    return int(covered.sum())


def in_band(raw: bytes, packed: int, low: float, high: float) -> bool:
    """Whether ``raw`` is neither incompressible nor repetitive, given its compressed size."""
    return low * packed <= len(raw) and len(raw.translate(None, CONTINUING)) <= high * packed


def compression_verdict(raw: bytes, pack: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """The ratio of the whole text, the share of chunks outside their band, and whether both pass."""
    if not raw:
        return 0.0, 0.0, False
    packed = len(pack.compress(raw))
    _, low, high = BANDS[bisect_right(BANDS, len(raw), key=lambda b: b[0]) - 1]
    # The last chunk ends with the text and may overlap the one before.
    starts = [*range(0, len(raw) - CHUNK, CHUNK), len(raw) - CHUNK] if len(raw) > CHUNK else []
    chunks = [raw[i:i + CHUNK] for i in starts]
    odd = sum(not in_band(c, len(pack.compress(c)), *CHUNK_BAND) for c in chunks) / max(len(chunks), 1)
    return len(raw) / packed, odd, in_band(raw, packed, low, high) and odd <= MAX_ODD_CHUNKS


def measure(text: str | None, pack: zstandard.ZstdCompressor) -> tuple:
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()          # of bytes: at ASCII white space only
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n, repeated = len(words), repeated_words(words)
    base_failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    ratio, odd, passes = compression_verdict(raw, pack)
    return (n, len(text or "") - (len(raw) - sum(map(len, words))), len(raw) - len(raw.translate(None, b"#*$%&|<>")),
            len(lines) - len(set(lines)), repeated, ratio, odd, base_failed, passes and not base_failed)


def quality(text: Column) -> Column:
    """A struct of the statistics and the verdict (FIELDS) of each text."""
    names = [f.split()[0] for f in FIELDS.split(", ")]
    arrow = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
    kinds = pa.struct([(name, arrow[kind]) for name, kind in map(str.split, FIELDS.split(", "))])

    @F.arrow_udf(FIELDS)
    def measured(texts: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=LEVEL)
        return pa.array([dict(zip(names, measure(t.as_py(), pack))) for t in texts], kinds)

    return measured(text)
