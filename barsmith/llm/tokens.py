"""Token ids of whole texts by a tokenizer that never joins words across blanks."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

END_ID = 1
CACHED_WORDS = 150_000
LONGEST_CACHED = 64

#: Words between blanks.
_WORDS = re.compile(r"[^\n ]+")
#: Runs of ASCII letters and of other ASCII characters, with the letters that an apostrophe may bind.
#: From a run next to a character outside ASCII on, the rest of the word is one part.
_PARTS = re.compile(r"(?:[a-z]++|[^a-z\s\x80-\U0010ffff]++(?:(?<=')[a-z]++)?+)(?![^\x00-\x7f])|[^\x09-\x0d ]+", re.ASCII)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of words met before.

    The tokenizer must drop blanks and keep words apart, so the ids of a text are
    those of its blank-separated pieces in order. If it also lower-cases and parts
    letters from marks, "The", "the" and "the," share one remembered word.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"    # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        #: Bytes that hold any id.
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._known: dict[str, bytes] = {}
        marks = [chr(c) for c in range(33, 127) if not chr(c).isalpha()]
        sample = " ".join(f"Word{m}wOrd {m}word{m} {m}{n}" for m, n in zip(marks, marks[1:] + marks[:1]))
        self._in_parts = b"".join(self._encode(_PARTS.findall(sample.lower()))) == self._encode([sample])[0]

    def _encode(self, pieces: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(ids)}I", *ids)
                for ids in (e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False))]

    def _pieces(self, text: str) -> list[str]:
        if not self._in_parts:
            return _WORDS.findall(text)
        # Only A-Z: outside ASCII, lower case may depend on the letters around.
        return _PARTS.findall(text.lower() if text.isascii() else text.encode().lower().decode())

    def encode(self, text: str | None) -> bytes:
        """The ids with the end id, as little-endian unsigned 32-bit integers."""
        end = END_ID.to_bytes(4, "little")
        if not text:
            return end
        pieces, known = self._pieces(text), self._known
        ids = list(map(known.get, pieces))
        new = [i for i, found in enumerate(ids) if found is None]
        if new:
            words = [pieces[i] for i in new]
            for i, word, own in zip(new, words, self._encode(words)):
                ids[i] = own
                # The words met first are the frequent ones, and stay.
                if len(known) < CACHED_WORDS and len(word) <= LONGEST_CACHED:
                    known[word] = own
        return b"".join(ids) + end


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, which the later tasks of a worker find loaded and warm."""
    return WordTokenizer(path)
