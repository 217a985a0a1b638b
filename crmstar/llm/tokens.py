"""Encoding texts with a tokenizer file, one distinct word at a time.

Words repeat, and a tokenizer never merges across the space between two of
them, so each task encodes a word when it first meets it and looks it up later.
That is several times faster than encoding whole texts and gives the same ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, filterfalse

import numpy as np

END_ID = 2
CACHED_WORDS = 1_000_000  # bounds a worker's memory; a full cache starts anew
_BEFORE_SPACED_WORD = re.compile(r"(?<=\S)(?= \S)")
# Words that can stand between marks: no white space within, no special token, no mark.
_SPACED_WORD = re.compile(r" (?:(?!<\|)\S)+")
_WORD_WITHOUT_MARK = re.compile(r"(?:(?!<\|)[^\s7])+")
_WORDS_TOGETHER = 500


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in the folder given, or else in the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts to packed ids: little-endian, as wide as the vocabulary needs."""

    def __init__(self, path: str, keeps_spaces: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel part
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.keeps_spaces = keeps_spaces
        self.known: dict[str | bytes, bytes] = {}

    def parts(self, text: str) -> list[str | bytes]:
        """The text cut where no token can reach across; the parts' ids in a row are the text's.

        Where spaces count, a part had one before it, unless it begins with a
        line break or is bytes, as the first part is.
        """
        if not self.keeps_spaces:
            return text.replace("\n", " ").split(" ")
        parts = text.replace("\n", " \n").split(" ")
        if "" in parts or "\n" in parts:  # white space beside a space or a line break, or at either end
            parts = [part[i > 0 :] for i, part in enumerate(_BEFORE_SPACED_WORD.split(text))]
        parts[0] = parts[0].encode("utf-8", "surrogatepass")
        return parts

    def spelled(self, part: str | bytes) -> str:
        """The stretch of text that a part stands for."""
        if isinstance(part, bytes):
            return part.decode("utf-8", "surrogatepass")
        return " " + part if self.keeps_spaces and part[:1] != "\n" else part

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The words with their packed ids, in any order.

        Plain words are encoded many at a time, between marks that always are
        one token of their own: a call for each word would cost more than its ids.
        """
        mark, plain = ("\n", _SPACED_WORD) if self.keeps_spaces else (" 7 ", _WORD_WITHOUT_MARK)
        mark_id = self.tokenizer.encode(mark, add_special_tokens=False).ids[0]
        together, apart = [], []
        for word in words:
            (together if plain.fullmatch(word) else apart).append(word)
        chunks = [together[at : at + _WORDS_TOGETHER] for at in range(0, len(together), _WORDS_TOGETHER)]
        for chunk, encoded in zip(chunks, self.tokenizer.encode_batch_fast([mark.join(x) for x in chunks], add_special_tokens=False), strict=True):
            ids = np.array([*encoded.ids, mark_id], self.dtype)
            packed, width, start = ids.tobytes(), self.dtype.itemsize, 0
            for word, end in zip(chunk, (np.flatnonzero(ids == mark_id) * width).tolist(), strict=True):
                yield word, packed[start:end]
                start = end + width
        for word, encoded in zip(apart, self.tokenizer.encode_batch_fast(apart, add_special_tokens=False), strict=True):
            yield word, np.array(encoded.ids, self.dtype).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        cut = [self.parts(text) for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = set(filterfalse(self.known.__contains__, chain.from_iterable(cut)))
        spelled = {part: self.spelled(part) for part in new}
        ids = dict(self.encode_words(list(set(spelled.values()))))
        self.known.update((part, ids[word]) for part, word in spelled.items())
        return [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), self.dtype) for parts in cut]


@cache
def word_encoder(path: str, keeps_spaces: bool) -> WordEncoder:
    """One encoder for a worker process, kept between tasks."""
    return WordEncoder(path, keeps_spaces)
