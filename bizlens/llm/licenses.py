"""Licence scan: which licences does a text carry or mention, and where?

One Aho-Corasick automaton holds every phrase; each text runs through it
once as a sequence of words.  Where it meets an SPDX identifier tag, the
expression behind the tag is parsed with the shunting-yard method and
evaluated to the obligations that a user of the text has to accept.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.texts import whole, words_of
from bizlens.sources.tables import read_table

# phrase -> label of a licence named by its usual name
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# phrase -> label of wording that licence notices use
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person": "mit",
    "licensed under the apache license version 2 0": "apache",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0 1 0 universal": "cc0",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

TAG = "spdx license identifier"

# obligation of a licence family: 0 none, 1 notice, 2 share changes, 3 share all, 4 no grant
OBLIGATIONS = {"cc0": 0, "unlicense": 0, "mit": 1, "bsd": 1, "apache": 1, "isc": 1, "cc-by": 1,
               "mpl": 2, "lgpl": 2, "epl": 2, "gpl": 3, "agpl": 3, "cc-by-sa": 3, "cc-by-nc": 4,
               "cc-by-nd": 4}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

SCAN_TYPE = ("struct<n_words:bigint,"
             "places:array<struct<start:bigint,label:string,kind:string>>,"
             "expressions:array<struct<text:string,labels:array<string>,obligation:int>>>")
_ARROW_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("places", pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string()), ("kind", pa.string())]))),
    ("expressions", pa.list_(pa.struct([("text", pa.string()), ("labels", pa.list_(pa.string())),
                                        ("obligation", pa.int32())]))),
])


def family(identifier: str) -> str:
    """Licence family of an SPDX identifier: ``GPL-2.0-only`` is ``gpl``."""
    name = identifier.lower().rstrip("+")
    known = [f for f in OBLIGATIONS if name == f or name.startswith(f + "-")]
    return max(known, key=len) if known else name


def read_expression(tokens: list[str]) -> tuple[int, list[str]]:
    """Shunting-yard over the start of ``tokens``: how many of them form the
    longest well-formed licence expression, and these in postfix order.

    Reading stops at the first token that doesn't fit.  An exception may only
    follow the name of a licence.
    """
    out: list[str] = []
    stack: list[str] = []
    end, postfix = 0, (0, [])  # the expression so far: tokens; operands and operators put out, operators to follow
    last, depth = "", 0        # kind of the last token: name, exception, operator, with, ( or ); brackets open
    for at, token in enumerate(tokens):
        op = token.lower()
        operand_next = last in ("", "(", "operator", "with")
        if token == "(" and operand_next and last != "with":
            stack.append(token)
            last, depth = token, depth + 1
        elif token == ")" and not operand_next and depth:
            while (top := stack.pop()) != "(":
                out.append(top)
            last, depth = token, depth - 1
        elif op in _PRECEDENCE and (last == "name" if op == "with" else not operand_next):
            while stack and _PRECEDENCE.get(stack[-1], 0) >= _PRECEDENCE[op]:
                out.append(stack.pop())
            stack.append(op)
            last = "with" if op == "with" else "operator"
        elif op not in _PRECEDENCE and token not in "()" and operand_next:
            out.append(token)
            last = "exception" if last == "with" else "name"
        else:
            break
        if last in ("name", "exception", ")") and not depth:
            end, postfix = at + 1, (len(out), stack[::-1])
    return end, out[:postfix[0]] + postfix[1]


def to_postfix(expression: str) -> list[str]:
    """Operands and operators of a licence expression in postfix order.
    Raises ValueError when it isn't well formed."""
    tokens = re.findall(r"[()]|[^\s()]+", expression)
    end, postfix = read_expression(tokens)
    if not tokens or end < len(tokens):
        raise ValueError("incomplete expression" if end == len(tokens) else f"unexpected {tokens[end]!r}")
    return postfix


def evaluate(postfix: list[str]) -> tuple[list[str], int]:
    """Licence families named by an expression and the least obligation that
    satisfies it: ``and`` takes the stricter side, ``or`` the lighter one, and
    a ``with`` exception lightens sharing of the whole to sharing of changes."""
    labels: set[str] = set()
    stack: list[int] = []
    for at, token in enumerate(postfix):
        if token == "with":
            stack.pop()  # the exception
            stack[-1] = min(stack[-1], 2) if stack[-1] == 3 else stack[-1]
        elif token in _PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append(max(left, right) if token == "and" else min(left, right))
        else:
            if postfix[at + 1:at + 2] != ["with"]:
                labels.add(family(token))
            stack.append(OBLIGATIONS.get(family(token), 4))
    return sorted(labels), stack.pop()


def _longest_expression(line: str) -> tuple[str, list[str], int] | None:
    """The longest well-formed expression at the start of ``line``."""
    words = re.findall(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*", re.match(r"[\sA-Za-z0-9.+:()-]*", line)[0])
    tokens = [w.rstrip(".:") for w in words]
    end, postfix = read_expression(tokens)
    return (" ".join(tokens[:end]), *evaluate(postfix)) if end else None


@lru_cache(maxsize=4)
def _automaton(phrases: tuple[tuple[str, str, str], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in sorted({p for p, _, _ in phrases}):
        found = [(label, kind) for p, label, kind in phrases if p == phrase]
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, found))
    automaton.make_automaton()
    return automaton


def scan_text(text: bytes, phrases: tuple[tuple[str, str, str], ...]) -> dict:
    """Word count, phrase places and evaluated expressions of one text."""
    words = words_of(text)
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    places, tagged, at, index = [], False, 0, 0
    for end, (length, found) in _automaton(phrases).iter(line):
        start = end - length + 1
        index += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
        at = start
        for label, kind in found:
            if kind == "tag":
                tagged = True
            else:
                places.append({"start": index, "label": label, "kind": kind})
    expressions = []
    if tagged:
        for m in re.finditer(r"(?i)spdx-license-identifier\s*:[ \t]*([^\r\n]*)", text.decode("utf-8", "replace")):
            if parsed := _longest_expression(m[1]):
                expressions.append(dict(zip(("text", "labels", "obligation"), parsed)))
    return {"n_words": len(words), "places": places, "expressions": expressions}


def license_scan_column(text: Column, names: dict[str, str] = NAMES,
                        notices: dict[str, str] = NOTICES) -> Column:
    """Scan a text column (see ``scan_licenses`` for the result)."""
    phrases = (*((p, label, "name") for p, label in names.items()),
               *((p, label, "notice") for p, label in notices.items()), (TAG, "", "tag"))

    @F.arrow_udf(SCAN_TYPE)
    def scan(column: pa.Array) -> pa.Array:
        return pa.array((scan_text(t.as_buffer().to_pybytes() if t.is_valid else b"", phrases)
                         for t in column.cast(pa.binary())), _ARROW_TYPE)

    return scan(text)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **phrases) -> DataFrame:
    """One row per row of ``docs``: its id and ``scan``, a struct of the word
    count, the places of licence phrases (start word, label, and whether it is
    a licence's name or a notice's wording) and the evaluated SPDX expressions.

    NULL and empty texts have no words and no places.  Repeated rows are
    scanned each on their own; other columns of ``docs`` are neither read nor
    returned, so their names can't clash.
    """
    return docs.select(F.col(id_col), license_scan_column(whole(text_col), **phrases).alias("scan"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence mentions of every document, with a score for how surely the
    document states a licence: a name weighs 0.6, a notice 0.8 and a valid
    SPDX expression 0.95; repeated evidence adds up towards 1."""
    scan = scan_licenses(read_table(spark, data_dir, "documents")).select("doc_id", "scan.*")
    named = F.filter("places", lambda p: p["kind"] == "name")
    label_list = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    expressed = F.flatten(F.transform("expressions", lambda e: e["labels"]))
    doubt = (F.pow(F.lit(0.4), F.size(named)) * F.pow(F.lit(0.2), F.size("places") - F.size(named))
             * F.pow(F.lit(0.05), F.size("expressions")))
    return scan.select(
        "doc_id", "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda p: p["start"])).alias("last_word"),
        label_list(F.transform(named, lambda p: p["label"])).alias("base_labels"),
        label_list(F.concat(F.transform("places", lambda p: p["label"]), expressed)).alias("labels"),
        (1 - doubt).alias("score"),
        F.array_max(F.transform("expressions", lambda e: e["obligation"])).alias("obligation"),
    )
