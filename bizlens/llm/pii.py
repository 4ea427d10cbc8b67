"""Personal data: e-mail and network addresses, card, phone and account numbers.

An Aho-Corasick automaton finds anchors (at-signs, plus signs, digits,
schemes and identifier cues) in one pass; a small deterministic parser for
each kind expands the anchor to its boundaries and validates what it found.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.texts import whole
from bizlens.sources.tables import read_table

# kinds in the order in which spans that start together are listed
BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("login", "iban", "national_id")
KINDS = BASE_KINDS + ADDED_KINDS

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([^\s/:@]+:[^\s/@]+)@")
_IBAN = re.compile(r"[:#\s]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Z0-9])")
_NATIONAL_ID = re.compile(r"[:#\s]*([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])")
_CUES = {"iban": ("iban", "IBAN", "Iban"), "national_id": ("ssn", "SSN", "social security number",
                                                           "Social Security Number")}

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _iban_fits(number: str) -> bool:
    compact = number.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in [("@", "@"), ("+", "+"), ("://", "://"), *((d, "digit") for d in "0123456789"),
                       *((cue, kind) for kind, cues in _CUES.items() for cue in cues)]:
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[dict]:
    """All spans of personal data in ``text``, in code points with exclusive
    end, sorted by start and kind.  Spans of one kind never overlap; a
    candidate that fails validation is skipped as a whole."""
    spans: list[tuple[int, int, int]] = []
    past = dict.fromkeys(KINDS, 0)  # where the last candidate of the kind ended

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        past[kind] = end
        if valid:
            spans.append((start, KINDS.index(kind), end))

    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            in_run = at and "0" <= text[at - 1] <= "9"
            if at >= past["card"] and not (in_run and at > past["card"]) and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 12 <= len(digits) <= 19 and luhn(digits))
            if at >= past["ip"] and not (in_run and at > past["ip"]) and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                                            for p in m[0].split(".")))
        elif anchor == "@":
            start = at
            while start > past["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif anchor == "+":
            if at >= past["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15)
        elif anchor == "://":
            if at >= past["login"] and (m := _LOGIN.match(text, at)):
                take("login", m.start(1), m.end(1), True)
        else:
            pattern = _IBAN if anchor == "iban" else _NATIONAL_ID
            if last + 1 >= past[anchor] and (m := pattern.match(text, last + 1)):
                take(anchor, m.start(1), m.end(1), anchor != "iban" or _iban_fits(m[1]))
    return [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(spans)]


def pii_spans(text: Column) -> Column:
    """Spans of personal data in a text column, as an array of structs."""

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(column: pa.Array) -> pa.Array:
        return pa.array((find_spans(t.as_py() or "") for t in column), _SPANS)

    return spans(text)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``found``, the spans of
    personal data in the whole text.

    NULL and empty texts have no spans.  Repeated rows are searched each on
    their own; other columns are neither read nor returned.
    """
    return docs.select(F.col(id_col), pii_spans(whole(text_col)).alias("found"))


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: a count for each kind, and the spans
    as ``kind:start:end`` text."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    listed = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))
