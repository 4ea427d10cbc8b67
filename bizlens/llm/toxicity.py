"""Toxicity score from a lexicon that tolerates misspelling.

The lexicon holds stems of abusive words: a short list to start from, and
stems that labelled texts show to be frequent in toxic texts and rare in
others.  A Levenshtein automaton, run over the lexicon's trie, finds words
that begin with a stem up to a few typing errors.  What stands around a hit
tells quotation from abuse, and a small logistic model turns the weighted
hits of a whole text into a score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.texts import settle, whole
from bizlens.sources.tables import read_table

# common insults, from which the lexicon starts
INSULTS = ("idiot", "moron", "loser", "stupid", "pathetic", "worthless", "disgusting", "scum", "trash", "clown",
           "imbecil", "bastard", "dummkopf", "arschloch", "estúpid", "basura", "connard", "abruti")

# words that report what somebody else said
REPORTING = frozenset("said says wrote writes called quote quoted sagte schrieb nannte dijo escribió dit écrit".split())
ADDRESSING = frozenset("you your youre du dich dein tú tu eres vous tes".split())
QUOTES = "\"“”„«»"
AROUND = 48  # characters on each side of a hit that decide its context

STEM_CHARS = range(4, 9)
TRAINING_ROWS = 20_000
LEXICON_SIZE = 1_000
WORDS_REMEMBERED = 500_000
STATES_REMEMBERED = 100_000

_WORD = re.compile(r"[^\W\d_](?:[^\W_]|[@$!|*](?=\w))*")


def errors_allowed(stem: str) -> int:
    """Typing errors that a stem tolerates: none up to 4 letters, then one."""
    return int(len(stem) > 4)


class _Node:
    """A node of the trie of stems."""

    __slots__ = ("below", "stem", "errors")

    def __init__(self) -> None:
        self.below: dict[str, _Node] = {}
        self.stem: str | None = None
        self.errors = 0  # most that a stem from here on tolerates


class _State:
    """A state of the automaton: where in the trie the letters read so far
    may have led, with how many errors."""

    __slots__ = ("places", "after", "found")

    def __init__(self, places: dict[_Node, int]) -> None:
        self.places, self.after = places, {}
        self.found = min(((errors, -len(node.stem), node.stem) for node, errors in places.items()
                          if node.stem and errors <= errors_allowed(node.stem)), default=None)


class Lexicon:
    """The Levenshtein automaton of a whole trie of stems.

    States are made when a word first needs them, so most words cost a few
    dictionary look-ups.
    """

    def __init__(self, stems: dict[str, float]) -> None:
        self.root = _Node()
        for stem in stems:
            node = self.root
            for letter in stem:
                node.errors = max(node.errors, errors_allowed(stem))
                node = node.below.setdefault(letter, _Node())
            node.errors = max(node.errors, errors_allowed(stem))
            node.stem = stem
        self._forget()

    def _forget(self) -> None:
        self.states: dict[frozenset, _State] = {}
        self.start = self._state({self.root: 0})

    def _state(self, places: dict[_Node, int]) -> _State:
        for node, errors in list(places.items()):  # a letter left out
            for below in node.below.values():
                if errors < below.errors and errors + 1 < places.get(below, 99):
                    places[below] = errors + 1
        return self.states.setdefault(frozenset(places.items()), _State(places))

    def _step(self, state: _State, letter: str) -> _State:
        places: dict[_Node, int] = {}
        for node, errors in state.places.items():
            moves = [(below, errors + (key != letter)) for key, below in node.below.items()]
            for place, n in [*moves, (node, errors + 1)]:  # right or wrong letter; one too many
                if n <= place.errors and n < places.get(place, 99):
                    places[place] = n
        state.after[letter] = after = self._state(places)
        return after

    def match(self, word: str) -> tuple[str, int] | None:
        """The stem that begins ``word`` with the fewest errors, and how many."""
        if len(self.states) > STATES_REMEMBERED:
            self._forget()
        state, best = self.start, None
        for letter in word:
            state = state.after.get(letter) or self._step(state, letter)
            if state.found:
                best = min(best or state.found, state.found)
            if not state.places:
                break
        return (best[2], best[0]) if best else None


@dataclass
class Model:
    """Lexicon, words that only look like its stems, and logistic weights."""

    stems: dict[str, float]
    harmless: frozenset[str] = frozenset()
    weights: tuple[float, ...] = (-3.0, 2.0, 1.0, 0.0)
    _lexicon: Lexicon | None = None
    _hits: dict[str, tuple[float, bool]] = field(default_factory=dict)
    _clean: set[str] = field(default_factory=set)

    def __getstate__(self) -> tuple:
        return self.stems, self.harmless, self.weights

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def _look_up(self, words: set[str]) -> set[str]:
        """Those of ``words`` that hit the lexicon."""
        self._lexicon = self._lexicon or Lexicon(self.stems)
        if len(self._clean) > WORDS_REMEMBERED:
            self._clean.clear()
        for word in words - self._clean - self._hits.keys():
            found = None if word in self.harmless else self._lexicon.match(word)
            if found:
                self._hits[word] = self.stems[found[0]], found[1] > 0
            else:
                self._clean.add(word)
        return words & self._hits.keys()

    def features(self, text: str) -> tuple[float, float, float]:
        """Weight of the hits spelled right, of the misspelled ones, and of
        all hits that are quoted rather than used."""
        text = text.lower()
        hits = self._look_up(set(_WORD.findall(text)))
        if not hits:
            return 0.0, 0.0, 0.0
        plain = fuzzy = quoted = 0.0
        for m in re.finditer(r"(?<!\w)(?:" + "|".join(map(re.escape, hits)) + r")(?!\w)", text):
            weight, misspelled = self._hits[m[0]]
            before, after = text[max(0, m.start() - AROUND):m.start()], text[m.end():m.end() + AROUND]
            near = set(re.findall(r"\w+", before)[-4:] + re.findall(r"\w+", after)[:4])
            if any(q in before for q in QUOTES) and any(q in after for q in QUOTES) or near & REPORTING:
                quoted += weight
            else:
                weight *= 1.5 if near & ADDRESSING else 1.0
                plain, fuzzy = plain + weight * (not misspelled), fuzzy + weight * misspelled
        return float(np.log1p(plain)), float(np.log1p(fuzzy)), float(np.log1p(quoted))

    def score(self, text: str) -> float:
        """Probability that the text is toxic; all texts without hits, the
        empty one too, have the same."""
        bias, *weights = self.weights
        return float(1 / (1 + np.exp(-bias - np.dot(weights, self.features(text)))))


def learn_stems(labelled: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Stems that are much more frequent in toxic texts than in others, each
    with a weight from 0 to 1 for how purely they are.

    ``labelled`` has text and toxic.  Words are counted by Spark, and the
    driver receives at most 20 times ``size`` stems.
    """
    words = (labelled.select("toxic", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{4,})"), F.lit(1)))).alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")))
    stems = (words.select("toxic", "texts", "word", F.explode(F.array(*map(F.lit, STEM_CHARS))).alias("n"))
             .where(F.length("word") >= F.col("n"))
             .groupBy(F.expr("left(word, n)").alias("stem"))
             .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))).cache()
    counts = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, texts = counts[0] or 0, counts[1]
    if not toxic:
        return dict.fromkeys(INSULTS, 1.0)
    share = toxic / texts
    # so many toxic texts that not even one stem in a hundred corpora gets there by chance
    tried = 1 + stems.count()
    least = max(3, toxic // 200, int(np.ceil((np.log(tried) + np.log(100)) / -np.log(min(share, 0.9)))))
    purity = F.col("toxic") / F.col("texts")
    found = (stems.where((F.col("toxic") >= least) & (purity >= (1 + 3 * share) / 4))
             .orderBy(F.desc("toxic"), "stem").limit(20 * size).collect())
    stems.unpersist()
    chosen: dict[str, float] = dict.fromkeys(INSULTS, 1.0)
    for row in sorted(found, key=lambda r: (len(r.stem), -r.toxic, r.stem)):
        pure = row.toxic / row.texts
        if len(chosen) < size and pure > 0.9 and not any(row.stem[:n] in chosen for n in range(3, len(row.stem) + 1)):
            chosen[row.stem] = pure
    return chosen


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> tuple[float, ...]:
    """Newton steps for a ridge-penalised logistic regression with intercept."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[ridge] * (len(w) - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (y - p) - penalty @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def fit_model(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> Model:
    """Learn a model from ``labelled`` (doc_id, text, toxic).

    At most about ``max_rows`` rows are used, chosen by the hash of their id.
    With no toxic or no other rows, the model keeps the starting lexicon and
    weights.

    A word that resembles a stem, but isn't spelled like it, is harmless when
    the labels show it in ordinary texts.  The driver receives all such words
    of the rows used, however many.  Words that begin with a stem always
    count, in clean texts too, so that the weights can tell quotation from
    abuse.  The weights are fitted on each half of the rows with the harmless
    words of the other half, as unseen texts have lookalikes of their own.
    """
    n = labelled.select("doc_id").count()
    share = min(1.0, max_rows / max(n, 1))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 20)) < int(share * (1 << 20))
    rows = settle(labelled.where(chosen & F.col("toxic").isNotNull()).select(
        whole("text").alias("text"), "toxic", F.pmod(F.xxhash64(whole("text")), F.lit(2)).alias("half")))
    model = Model(learn_stems(rows))
    if rows.select("toxic").distinct().count() < 2:
        return model
    words = (rows.select("toxic", "half", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"(\p{L}{4,})"), F.lit(1)))).alias("word"))
        .groupBy("word").agg(*(F.sum(F.when(F.col("half") == half, value).otherwise(0)).alias(f"{name}_{half}")
                               for half in (0, 1) for name, value in (("toxic", F.col("toxic")), ("texts", F.lit(1)))))
        .where("toxic_0 + toxic_1 < texts_0 + texts_1"))
    shared = model.stems

    @F.arrow_udf("boolean")
    def misspelled(column: pa.Array) -> pa.Array:
        lexicon = Lexicon(shared)
        found = map(lexicon.match, column.to_pylist())
        return pa.array([hit is not None and hit[1] > 0 for hit in found], pa.bool_())

    lookalikes = words.where(misspelled("word")).collect()
    ordinary = (1 + rows.agg(F.avg("toxic")).first()[0]) / 2  # share of toxic texts halfway from all words to pure insults

    def harmless(*halves: int) -> frozenset[str]:
        return frozenset(r.word for r in lookalikes if sum(r[f"toxic_{h}"] for h in halves)
                         < ordinary * sum(r[f"texts_{h}"] for h in halves))

    known = [row for half in (0, 1) for row in rows.where(F.col("half") == half).select(
        feature_column(F.col("text"), Model(shared, harmless(1 - half))).alias("x"), "toxic").collect()]
    weights = _fit_logistic(np.array([r.x for r in known]), np.array([r.toxic for r in known], float))
    return Model(shared, harmless(0, 1), weights)


def feature_column(text: Column, model: Model) -> Column:
    """The model's features of a text column, as an array."""

    @F.arrow_udf("array<double>")
    def features(column: pa.Array) -> pa.Array:
        return pa.array([model.features(t.as_py() or "") for t in column], pa.list_(pa.float64()))

    return features(text)


def toxicity(text: Column, model: Model) -> Column:
    """Toxicity score, 0 to 1, of the whole text; NULL counts as empty."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py() or "") for t in column], pa.float64())

    return score(whole(text))


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are kept for testing."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0


def train(spark: SparkSession, data_dir: str) -> Model:
    """The model learned from the labelled documents that aren't held out."""
    labels = (read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_model(docs.join(F.broadcast(labels), "doc_id"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       toxicity(F.col("text"), train(spark, data_dir)).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))
