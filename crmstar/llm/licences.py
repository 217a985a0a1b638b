"""Finding licences in texts: notices, identifier tags, and the expressions behind the tags.

One Aho-Corasick automaton finds all phrases in a text's words. Where it finds
an identifier tag, the expression that follows is evaluated with operator
precedence by a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crmstar.llm.columns import read_documents
from crmstar.llm.passages import texts_of

# Phrase: label. These are counted as places.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Phrase: label. These add labels only.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
    "permission is hereby granted free of charge": "mit",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
EXPRESSION = re.compile(rb"spdx-license-identifier:[ \t]*([a-z0-9.+() \t-]+)")
# How freely a text under the licence may be reused, from 0 (not) to 1.
FREEDOM = {
    "public-domain": 1.0, "mit": 0.9, "bsd": 0.9, "apache": 0.9, "cc-by": 0.8, "mpl": 0.6, "lgpl": 0.6,
    "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "reserved": 0.1,
}
UNKNOWN_FREEDOM = 0.2
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Lower-cases A-Z; every byte that belongs to no word becomes a space.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 32 for b in range(256))


@cache
def automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in (*NOTICES, *MORE_NOTICES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def family(identifier: str) -> str:
    """The label of an identifier such as apache-2.0: the longest label it starts with, else itself."""
    return max((x for x in FREEDOM if identifier == x or identifier.startswith(x + "-")), key=len, default=identifier)


def expression_tokens(text: str) -> list[str]:
    """The tokens of the licence expression that a text begins with.

    It ends before the first token that can't continue it: a second identifier in a
    row, or a bracket that closes nothing. So prose after an identifier stays out.
    """
    tokens: list[str] = []
    depth, operand = 0, True
    for token in re.findall(r"[()]|[^\s()]+", text):
        token = token.rstrip(".") or "."
        if token == "(" and operand:
            depth += 1
        elif token == ")" and depth and not operand:
            depth -= 1
        elif token in PRECEDENCE and not operand:
            operand = True
        elif token not in ("(", ")", *PRECEDENCE) and operand:
            operand = False
        else:
            break
        tokens.append(token)
    return tokens


def evaluate(expression: str) -> tuple[float, set[str]]:
    """Freedom and labels of a licence expression.

    With `or` the user takes the freer licence, with `and` the stricter one
    binds; an exception added by `with` halves the distance to full freedom.
    A malformed expression counts as unknown, with the labels it names.
    """
    values: list[float] = []
    operators: list[str] = []
    labels: set[str] = set()

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        values.append({"or": max(left, right), "and": min(left, right), "with": (1 + left) / 2}[operator])

    exception = False
    try:
        for token in expression_tokens(expression):
            if token == "(":
                operators.append(token)
            elif token == ")":
                while operators[-1] != "(":
                    apply()
                operators.pop()
            elif token in PRECEDENCE:
                while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                    apply()
                operators.append(token)
            elif exception:
                values.append(1.0)
            else:
                labels.add(family(token))
                values.append(FREEDOM.get(family(token), UNKNOWN_FREEDOM))
            exception = token == "with"
        while operators:
            apply()
        (value,) = values
    except (IndexError, KeyError, ValueError):
        return UNKNOWN_FREEDOM, labels
    return value, labels


def scan(text: bytes) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = text.translate(_WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    places, base, labels, scores, tagged = [], set(), set(), [], False
    counted, at = 0, 0
    for end, phrase in automaton().iter(line.decode("latin-1")):  # one character a byte
        if phrase == TAG:
            tagged = True
            continue
        label = NOTICES.get(phrase) or MORE_NOTICES[phrase]
        labels.add(label)
        scores.append(FREEDOM[label])
        if phrase in NOTICES:
            counted, at = counted + line.count(b" ", at, end), end  # spaces before the phrase's last one
            places.append(counted - phrase.count(" ") - 1)
            base.add(label)
    if tagged:
        for expression in EXPRESSION.findall(text.lower()):
            value, own = evaluate(expression.decode("ascii").strip())
            scores.append(value)
            labels |= own
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), min(scores, default=0.0))


def _scanner(names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*map(scan, texts_of(batch)), strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)], ["doc_id", *names])

    return run


def find_licences(docs: DataFrame) -> DataFrame:
    """Per document: the places of licence notices, their labels, and how freely the text may be reused.

    score is the strictest of all licences found, 0 without any. first_word and
    last_word are null without a notice. A null text is empty, a null doc_id is
    kept, repeated rows give repeated results, other input columns are left out.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select("doc_id", "text").mapInArrow(_scanner(names), schema)


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licences found in each document."""
    return find_licences(read_documents(spark, tables))
