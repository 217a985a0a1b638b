"""Byte-pair encoding without replaying merges, and decoding by offsets.

Merging pairs in order of rank gives the only sequence of tokens in which every
neighbouring pair would have come out of the merges as it is. So the encoder
walks along a word taking the longest token at each place, steps back when a
pair is not compatible, and never visits a dead end twice.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crmstar.llm.columns import read_documents
from crmstar.llm.tokens import WordEncoder, tokenizer_path

WORD_END = "</w>"
_END = "\0"  # stands for the word end inside the automaton
_ENCODED_AT_ONCE = 64


class Vocabulary:
    """Tokens numbered by the merge that makes them; single characters come first."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = {a + b for a, b in merges}
        singles = [token for token in model["vocab"] if token not in made and len(token.removesuffix(WORD_END)) == 1]
        self.rank = {token: i for i, token in enumerate(singles)}
        self.parts = [(i, i) for i in range(len(singles))]
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = (self.rank[left], self.rank[right])
            self.rank[left + right] = self.merged[pair] = len(self.parts)
            self.parts.append(pair)
        self.ids = [0] * len(self.parts)
        self.length = [0] * len(self.parts)
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.rank.items():
            text = token.removesuffix(WORD_END) + _END if token.endswith(WORD_END) else token
            self.ids[rank], self.length[rank] = model["vocab"][token], len(text)
            self.automaton.add_word(text, rank)
        self.automaton.make_automaton()
        self.compatible = cache(self._compatible)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens side by side.

        The tokens are taken apart along their border, latest merge first. If a
        pair met there could merge earlier than what was taken apart, it would have.
        """
        bound = len(self.parts)
        while True:
            if self.merged.get((left, right), bound) < bound:
                return False
            later_left = left > right
            token = left if later_left else right
            inner = self.parts[token][1 if later_left else 0]
            if inner == token:  # both are single characters: the later one is the greater number
                other = right if later_left else left
                rest = self.parts[other][0 if later_left else 1]
                if rest == other:
                    return True
                token, later_left, inner = other, not later_left, rest
            # A merge of equal rank goes to the pair further left.
            bound = token if later_left else token + 1
            left, right = (inner, right) if later_left else (left, inner)

    def encode(self, word: str) -> list[int]:
        """The ids of one word given as byte-level characters."""
        text = word + _END
        at: list[list[int]] = [[] for _ in text]
        for end, rank in self.automaton.iter(text):
            at[end - self.length[rank] + 1].append(rank)  # shorter tokens end, and so come, earlier
        tokens: list[int] = []
        position, dead = 0, {len(word)}
        options = [list(at[0])]
        while position < len(text):
            while options[-1]:
                token = options[-1].pop()
                end = position + self.length[token]
                if end not in dead and (not tokens or self.compatible(tokens[-1], token)):
                    tokens.append(token)
                    position = end
                    options.append(list(at[end]) if end < len(text) else [])
                    break
            else:
                if not tokens:
                    raise ValueError(f"no tokens for {word!r}")
                dead.add(position)
                options.pop()
                position -= self.length[tokens.pop()]
        return [self.ids[token] for token in tokens]


class Decoder:
    """All tokens' bytes in one array, and where each begins."""

    def __init__(self, tokenizer):
        size = tokenizer.get_vocab_size()
        tokens = [(tokenizer.id_to_token(i) or "").encode() + b" " for i in range(size)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(x) for x in tokens])])

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens of ids with a space between them, as UTF-8."""
        starts, lengths = self.offsets[ids], np.diff(self.offsets)[ids]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
        return self.bytes[places].tobytes()[:-1]


class BacktrackingEncoder(WordEncoder):
    """A word encoder that takes normal form and word borders from the tokenizer file, and finds tokens itself."""

    def __init__(self, path: str):
        super().__init__(path, keeps_spaces=False)
        self.vocabulary = Vocabulary(path)
        self.decoder = Decoder(self.tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        if len(self.pieces) > 500_000:
            self.pieces.clear()
        for word in words:
            if any(token in word for token in self.special):
                yield word, np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()
                continue
            ids = b""
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word)):
                if piece not in self.pieces:
                    self.pieces[piece] = np.array(self.vocabulary.encode(piece), self.dtype).tobytes()
                ids += self.pieces[piece]
            yield word, ids


@cache
def backtracking_encoder(path: str) -> BacktrackingEncoder:
    return BacktrackingEncoder(path)


def _digests(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = backtracking_encoder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, _ENCODED_AT_ONCE):
                part = batch.slice(at, _ENCODED_AT_ONCE)
                ids = encoder.encode([x or "" for x in part.column("text").to_pylist()])
                listed = [hashlib.sha256(" ".join(map(str, x.tolist())).encode()).hexdigest() for x in ids]
                decoded = [hashlib.sha256(encoder.decoder.decode(x)).hexdigest() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: its token count and digests of its ids and of the text decoded from them.

    A null or empty text has no tokens. A null doc_id is kept, repeated rows give
    repeated results, other input columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_digests(tokenizer), f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return round_trip(read_documents(spark, tables), tokenizer_path("word_bpe_49k.json"))
