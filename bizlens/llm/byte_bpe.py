"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a piece of text exactly one token can be the last token
of its encoding.  Storing that token for each prefix gives the encoding of
the whole by walking back from the end, lets bytes be appended without
encoding anything again, and after an edit only the prefixes from the edit
on are computed anew.  Results equal those of merging by rank.

The words of many texts are encoded together, all prefixes of one length at
a time.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.texts import kept_for_stage, limit_batches, whole
from bizlens.sources.tables import read_table

# how the vocabulary's authors split text into pieces before encoding
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WORDS_REMEMBERED = 200_000  # of late, and as many from before
TEXT_AT_ONCE = 1 << 20  # characters of the texts that are encoded together
WORDS_AT_ONCE = 200_000
LONG_PIECE = 48  # bytes; few pieces are longer, and those are encoded one by one
NEIGHBOURS_REMEMBERED = 100_000
_CUTS = re.compile(r" (?=\w)").split
_NEVER = 1 << 60


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: a base64 token and its rank
    on each line."""
    pairs = (line.split() for line in lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Vocabulary:
    """Ranked byte tokens and the question whether two may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.neighbours: dict[int, bool] = {}  # by left rank * 2^32 + right rank
        self.answered, self.answers = np.full(1 << 21, -1, np.int64), np.zeros(1 << 21, bool)
        # rank of every token that merging can make; -1 for other ends of tokens
        self.endings = dict.fromkeys((token[i:] for token in ranks for i in range(len(token))), -1)
        self.endings |= {t: r for t, r in ranks.items() if len(t) == 1 or self.halves(t)}
        # the same ends of tokens as numbers: each with the byte before it leads to a longer one
        number = {end: i for i, end in enumerate(sorted(self.endings, key=len), 1)} | {b"": 0}
        steps = np.array([(number[end[1:]] << 8 | end[0], number[end], rank) for end, rank in self.endings.items()], np.int64)
        self.steps = steps[np.argsort(steps[:, 0])].T.copy()
        # by left rank * 2^32 + right rank, what two tokens merge to; by rank, the two that a token is made of, or -1
        merges = sorted((a << 32 | b, rank) for token, rank in ranks.items() for i in range(1, len(token))
                        if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None)
        self.merges = np.array([(-1, _NEVER), *merges], np.int64).T.copy()
        self.made_of = np.full((2, max(ranks.values()) + 1), -1, np.int64)
        for token, rank in ranks.items():
            if len(token) > 1 and self.halves(token):
                self.made_of[:, rank] = [ranks[half] for half in self.halves(token)]
        self.size = np.zeros(max(ranks.values()) + 1, np.int64)  # of each token, by rank
        self.size[list(self.tokens)] = list(map(len, self.tokens.values()))

    @classmethod
    def read(cls, lines: bytes) -> Vocabulary:
        """From a rank file."""
        return cls(read_ranks(lines))

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None for a single byte
        or a token that merging by rank never makes."""
        if token not in self._halves:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1))
                if rank == _NEVER:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self._halves[token] = tuple(parts) if len(parts) == 2 else None
        return self._halves[token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens may stand side by side.  Answers stay in
        ``neighbours``."""
        if len(self.neighbours) > NEIGHBOURS_REMEMBERED:
            self.neighbours.clear()
        answer = self.neighbours[left << 32 | right] = bool(self._keep_border(np.array([left]), np.array([right]))[0])
        return answer

    def may_follow_each(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``may_follow`` for each pair of ranks.  An answer is kept until
        another pair takes its place."""
        pairs = left << 32 | right
        place = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(43)).astype(np.int64)
        answers = self.answers[place]
        new = np.flatnonzero(self.answered[place] != pairs)
        if len(new):
            answers[new] = self._keep_border(left[new], right[new])
            # two pairs may want one place: the key decides whose answer it holds
            self.answered[place[new]] = pairs[new]
            own = new[self.answered[place[new]] == pairs[new]]
            self.answers[place[own]] = answers[own]
        return answers


    def _keep_border(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging by rank leaves the border between two tokens: no
        merge across it comes before both sides have moved on.  Of merges of
        one rank the leftmost comes first.

        At the border stand in turn the parts that each token is made of;
        a part is gone with the merge that absorbs it."""
        keys, ranks = self.merges
        stays = np.ones(len(left), bool)
        rows, a, a_gone = np.arange(len(left)), left, np.full(len(left), _NEVER)
        while len(rows):
            some, b, b_gone = np.arange(len(rows)), right[rows], np.full(len(rows), _NEVER)
            while len(some):
                pair = a[some] << 32 | b
                place = np.searchsorted(keys, pair, "right") - 1
                rank = np.where(keys[place] == pair, ranks[place], _NEVER)
                stays[rows[some[(rank < a_gone[some]) & (rank <= b_gone)]]] = False
                part = self.made_of[0, b]
                some, b, b_gone = some[part >= 0], part[part >= 0], b[part >= 0]
            part = self.made_of[1, a]
            more = (part >= 0) & stays[rows]
            rows, a, a_gone = rows[more], part[more], a[more]
        return stays


class PrefixEncoding:
    """The encoding of a growing or edited piece of bytes.

    ``last[i]`` is the rank of the only token that can end the encoding of
    the first ``i + 1`` bytes.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; earlier prefixes stay as they are."""
        start, self.data = len(self.data), self.data + more
        data, last, v = self.data, self.last, self.vocabulary
        ending, answered = v.endings.get, v.neighbours.get
        for end in range(start + 1, len(data) + 1):
            for begin in range(end - 1, -1, -1):
                rank = ending(data[begin:end])
                if rank is None:
                    raise ValueError(f"the vocabulary can't encode byte {data[end - 1]}")
                if rank < 0:
                    continue
                if begin:
                    before = last[begin - 1]
                    fits = answered(before << 32 | rank)
                    if fits is None:
                        fits = v.may_follow(before, rank)
                    if not fits:
                        continue
                last.append(rank)
                break

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Exchange the bytes from ``start`` to ``stop``; only prefixes that
        reach beyond ``start`` are encoded again."""
        rest = new + self.data[stop:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(rest)

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


def encode_pieces(vocabulary: Vocabulary, pieces: list[bytes]) -> list[bytes]:
    """Packed ids of each piece, none of which is empty.  Equal to
    ``PrefixEncoding``, with the same prefix of all pieces at a time."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    width = int(sizes[0]) if len(sizes) else 0
    data = np.zeros((len(pieces), width), np.uint8)
    data[np.arange(width) < sizes[:, None]] = np.frombuffer(b"".join([pieces[i] for i in order]), np.uint8)
    data = data.T.copy()
    last = np.zeros((width, len(pieces)), np.int32)
    keys, numbers, ranks = vocabulary.steps
    for end in range(width):
        open_ = np.arange(np.searchsorted(-sizes, -end))  # pieces that reach beyond ``end``
        ending = np.zeros(len(open_), np.int64)
        for begin in range(end, -1, -1):
            step = ending << 8 | data[begin, open_]
            place = np.minimum(np.searchsorted(keys, step), len(keys) - 1)
            if (keys[place] != step).any():
                break
            ending, rank = numbers[place], ranks[place]
            fits = rank >= 0
            if begin:
                fits[fits] = vocabulary.may_follow_each(last[begin - 1, open_[fits]].astype(np.int64), rank[fits])
            last[end, open_[fits]] = rank[fits]
            open_, ending = open_[~fits], ending[~fits]
            if not len(open_):
                break
        if len(open_):
            raise ValueError(f"the vocabulary can't encode byte {data[end, open_[0]]}")
    ids = np.zeros((len(pieces), width), np.int32)  # filled from the right
    rest, open_, column = sizes.copy(), np.arange(len(pieces)), width
    while len(open_):
        column -= 1
        rank = last[rest[open_] - 1, open_]
        ids[open_, column] = rank
        rest[open_] -= vocabulary.size[rank]
        sizes[open_] = width - column
        open_ = open_[rest[open_] > 0]
    packed, out = ids.tobytes(), [b""] * len(pieces)
    for row, (i, count) in enumerate(zip(order.tolist(), sizes.tolist()), 1):
        out[i] = packed[4 * (row * width - count):4 * row * width]
    return out


class Encoder:
    """Encodes whole texts; remembers words that return often.

    ``pattern`` must begin a new piece at every space before a word
    character, as the usual patterns do: texts are first cut there.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str) -> None:
        self.vocabulary, self.split = vocabulary, regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}  # packed ids of what follows a space, the space included
        self._known_before: dict[str, bytes] = {}

    def _stretches(self, stretches: list[str], cut: list[str]) -> list[bytes]:
        """Packed ids of stretches of text, whose pieces are ``cut``."""
        pieces = list(set(cut))
        data = [piece.encode() for piece in pieces]
        short = [i for i, d in enumerate(data) if len(d) <= LONG_PIECE]
        ids = dict(zip([pieces[i] for i in short], encode_pieces(self.vocabulary, [data[i] for i in short])))
        for piece, d in zip(pieces, data):
            if len(d) > LONG_PIECE:
                ids[piece] = np.array(PrefixEncoding(self.vocabulary, d).ids(), np.int32).tobytes()
        packed = [ids[piece] for piece in cut]
        ends = [np.cumsum([0, *map(len, x)]) for x in (stretches, cut, packed)]
        ends = ends[2][np.searchsorted(ends[1], ends[0])].tolist()
        joined = b"".join(packed)
        return [joined[begin:end] for begin, end in zip(ends, ends[1:])]

    def _words(self, words: list[str]) -> list[bytes]:
        """Packed ids of stretches that begin with a space, given without it.
        Short ones are kept, within a fixed number; those that return in time
        are never forgotten."""
        if len(self._known) >= WORDS_REMEMBERED:
            self._known, self._known_before = {}, self._known
        known, before = self._known, self._known_before
        packed = list(map(known.get, words))
        missing = [i for i, ids in enumerate(packed) if ids is None]
        returned = {word: before.get(word) for word in {words[i] for i in missing}}
        new = [word for word, ids in returned.items() if ids is None]
        spaced = [" " + word for word in new]
        returned |= zip(new, self._stretches(spaced, self.split("".join(spaced))))
        for i in missing:
            packed[i] = returned[words[i]]
        known |= {word: ids for word, ids in returned.items() if len(word) <= 64}
        return packed

    def packed(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as 32-bit integers."""
        cut = list(map(_CUTS, texts))
        words, packed = [], []
        for stretches in cut:
            words += stretches[1:]
        for begin in range(0, len(words), WORDS_AT_ONCE):
            packed += self._words(words[begin:begin + WORDS_AT_ONCE])
        first = [stretches[0] for stretches in cut]
        out, end = [], 0
        for ids, stretches in zip(self._stretches(first, list(chain.from_iterable(map(self.split, first)))), cut):
            begin, end = end, end + len(stretches) - 1
            out.append(ids + b"".join(packed[begin:end]))
        return out


class Decoder:
    """Turns token ids back into bytes.  Needs the tokens only, none of the
    tables of a ``Vocabulary``."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = sorted(ranks, key=ranks.get)
        self.size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size[sorted(ranks.values())] = list(map(len, tokens))
        self.start = np.cumsum(self.size) - self.size
        self.joined = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes that ``ids`` stand for."""
        sizes = self.size[ids]
        ends = np.cumsum(sizes)
        place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[ids] - ends + sizes, sizes)
        return self.joined[place].tobytes()


def _by_size(column: pa.Array) -> Iterator[list[str]]:
    """The texts of a column, as many at a time as have about TEXT_AT_ONCE characters."""
    some, size = [], 0
    for text in column:
        some.append(text.as_py() or "")
        size += len(some[-1])
        if size >= TEXT_AT_ONCE:
            yield some
            some, size = [], 0
    yield some


@kept_for_stage
def _encoder(lines: bytes, pattern: str) -> Encoder:
    return Encoder(Vocabulary.read(lines), pattern)


@kept_for_stage
def _decoder(lines: bytes) -> Decoder:
    return Decoder(read_ranks(lines))


class Tokenizer:
    """Column functions for one rank file.  The driver reads the file (about
    1 MB) and sends it to the executors."""

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN) -> None:
        self.pattern = pattern
        with open(rank_file, "rb") as f:
            self.lines = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text column, as an array."""
        lines, pattern = self.lines, self.pattern

        @F.arrow_udf("array<int>")
        def encode(column: pa.Array) -> pa.Array:
            encoder = _encoder(lines.value, pattern)
            ids, ends = bytearray(), [0]
            for some in _by_size(column):
                for packed in encoder.packed(some):
                    ids += packed
                    ends.append(len(ids) // 4)
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """Bytes that the token ids stand for."""
        lines = self.lines

        @F.arrow_udf("binary")
        def decode(column: pa.Array) -> pa.Array:
            decoder = _decoder(lines.value)
            ids = (t.values.to_numpy() if t.is_valid else np.empty(0, np.int32) for t in column)
            return pa.array(map(decoder.decode, ids), pa.binary())

        # Spark hands the input of a UDF that is itself one from function to function, so ids that were just
        # encoded would be encoded again for their bytes; an expression in between prevents that
        return decode(F.coalesce(ids, F.array().cast("array<int>")))


def default_tokenizer(spark: SparkSession) -> Tokenizer:
    """The 50k byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    return Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def encode_documents(docs: DataFrame, tokenizer: Tokenizer, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``ids``, the tokens of the
    whole text.  NULL and empty texts have an empty array.  Repeated rows are
    encoded each on their own; other columns are neither read nor returned."""
    return docs.select(F.col(id_col), tokenizer.encode(whole(text_col)).alias("ids"))


def token_report(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Token count of each document, digests of its ids and of the bytes
    decoded from them."""
    encoded = encode_documents(docs, tokenizer).withColumn("decoded", tokenizer.decode(F.col("ids")))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``token_report`` of all documents with the default tokenizer."""
    limit_batches(spark)
    return token_report(read_table(spark, data_dir, "documents"), default_tokenizer(spark))
