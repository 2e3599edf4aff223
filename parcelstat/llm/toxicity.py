"""Toxicity of texts, judged by clauses: who is insulted or threatened, and whether it is denied or only reported.

The grammar is made of small transducers that read the words of a clause as symbols (insult, threat, target, negation, report, end of
clause). Each keeps one fact: insults add up their weights, the others remember what came up. They are composed into one machine, whose state at
the end of a clause says in which way the clause is meant; it then emits what the clause weighs in this way. Insults are
learned from labelled texts, as words and as stems; so is what each way counts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.llm.wordhash import small_batches
from parcelstat.session import table_path

#: Function words and verbs of the grammar in English, German, French and Spanish.
TARGETS = "you your yours yourself yourselves du dich dir dein deine euch euer tu te toi ton vous votre vos tú ti usted ustedes vosotros"
NEGATIONS = "not no never without isn aren wasn don doesn nicht kein keine nie niemals ne pas jamais nunca ni sin"
REPORTS = "said says wrote writes called claims claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó"
THREATS = "kill hurt beat shoot stab burn destroy töten umbringen schlagen verbrennen tuer frapper brûler matar golpear quemar"

_WORD = re.compile(r"[^\W\d_]+")
_OTHER, _END, _TARGET, _NEGATION, _REPORT, _THREAT, _INSULT = range(7)
#: What a clause may say, and how much each counts before anything is learned.
_READINGS = {"plain": 1.0, "aimed": 1.2, "denied": 0.3, "reported": 0.3, "threat": 1.5}


@dataclass(frozen=True)
class Transducer:
    """States from 0, where clauses begin; ``moves`` (state, symbol) lead to other states, all else stays."""

    states: int
    moves: dict[tuple[int, int], int]

    @classmethod
    def noting(cls, symbol: int) -> Transducer:
        """Is in state 1 from this symbol on."""
        return cls(2, {(0, symbol): 1})


#: The facts that a clause's reading depends on.
_FACTS = {"reported": Transducer.noting(_REPORT), "denied": Transducer.noting(_NEGATION), "aimed": Transducer.noting(_TARGET), "threat": Transducer.noting(_THREAT)}


class Grammar:
    """The composition of transducers: one state for each combination of theirs, with the next state for every symbol."""

    def __init__(self, parts: dict[str, Transducer]) -> None:
        states = list(product(*(range(x.states) for x in parts.values())))
        number = {x: i for i, x in enumerate(states)}
        self.moves = [[number[tuple(p.moves.get((own, symbol), own) for p, own in zip(parts.values(), state, strict=True))] for symbol in range(_INSULT + 1)] for state in states]
        self.emits = [self._emitted({name for name, own in zip(parts, state, strict=True) if own}) for state in states]

    @staticmethod
    def _emitted(facts: set[str]) -> tuple[int, bool]:
        """(reading, whether threats count) of a clause with these facts: reports and denials go before targets."""
        way = next((x for x in ("reported", "denied", "aimed") if x in facts), "plain")
        return list(_READINGS).index(way), way == "aimed" and "threat" in facts

    def read(self, symbols: Iterable[tuple[int, float]]) -> Iterator[tuple[int, float]]:
        """(reading, weight) of the clauses in ``symbols`` (symbol, weight), each closed by an end."""
        state, insult, threats = 0, 0.0, 0
        for symbol, weight in symbols:
            if symbol != _END:
                state = self.moves[state][symbol]
                insult += weight
                threats += symbol == _THREAT
                continue
            reading, threatens = self.emits[state]
            yield reading, insult
            if threatens:
                yield len(_READINGS) - 1, threats
            state, insult, threats = 0, 0.0, 0


GRAMMAR = Grammar(_FACTS)


def held_out(doc_id: Column) -> Column:
    """Whether a document is one of the fifth from which nothing is learned; a null id is."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def _terms(word: str) -> Iterator[str]:
    """The word, and its stems marked with a star."""
    yield word
    for k in range(3, min(8, len(word))):
        yield word[:k] + "*"


class Lexicon(dict):
    """From a token, punctuation included, to its symbols with their weights: a report for an opening quotation mark, what its words
    mean, and an end for a closing mark. Grows as tokens are met and starts anew when it is large."""

    def __init__(self, insults: dict[str, float]) -> None:
        self.insults = insults
        self.heads = {t.rstrip("*")[:3] for t in insults}
        self.fixed = {w: s for s, words in ((_REPORT, REPORTS), (_NEGATION, NEGATIONS), (_THREAT, THREATS), (_TARGET, TARGETS)) for w in words.split()}

    def __missing__(self, token: str) -> tuple[tuple[int, float], ...]:
        if len(self) > 200_000:
            self.clear()
        symbol, most = _OTHER, 0.0
        for word in (token,) if token.isalpha() else _WORD.findall(token):
            weight = max(self.insults.get(t, 0.0) for t in _terms(word)) if word[:3] in self.heads else 0.0
            symbol, most = max((symbol, most), (_INSULT, weight) if weight else (self.fixed.get(word, _OTHER), 0.0))
        out = [(_REPORT, 0.0)] * (token[0] in "\"“„«") + [(symbol, most)] * (symbol != _OTHER) + [(_END, 0.0)] * (token[-1] in ".,;:!?")
        self[token] = symbols = tuple(out)
        return symbols


def readings(text: str | None, lexicon: Lexicon) -> list[float]:
    """How much a text says in each of the ways of :data:`_READINGS`, summed over its clauses."""
    symbols = [x for token in (text or "").lower().split() for x in lexicon[token]]
    total = [0.0] * len(_READINGS)
    if any(x[0] >= _THREAT for x in symbols):
        for reading, weight in GRAMMAR.read([*symbols, (_END, 0.0)]):
            total[reading] += weight
    return [math.log1p(x) for x in total]


@dataclass(frozen=True)
class Model:
    """Weights of learned insults, and of the readings with the constant last."""

    insults: dict[str, float]
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights[:-1] + self.weights[-1], -30, 30)))


def learned_insults(sample: DataFrame, purity: float = 0.7) -> dict[str, float]:
    """Words and stems that mark toxic texts in ``sample`` (text, toxic), with their log odds.

    A term counts if toxic texts hold it more often than chance allows among all terms, and if ``purity`` of the texts with
    it are toxic. There are no more of them than the sample has words.
    """

    def counted(among: frozenset[str] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter[str] = Counter()
            for batch in batches:
                for text in batch["text"].to_pylist():
                    terms = {t for w in set(_WORD.findall((text or "").lower())) for t in _terms(w)}
                    counts.update(terms if among is None else terms & among)
            yield pa.RecordBatch.from_pydict({"term": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

        return rows

    def counts(toxic: int, among: frozenset[str] | None = None) -> DataFrame:
        rows = sample.where(F.col("toxic") == toxic).select("text").mapInArrow(counted(among), "term string, n long")
        return rows.groupBy("term").agg(F.sum("n").alias("n"))

    totals = dict(sample.groupBy("toxic").count().collect())
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return {}
    # Only terms of several toxic texts can pass, so only these are counted in the others.
    toxic = counts(1).where("n > 3").checkpoint()
    clean = counts(0, frozenset(x.term for x in toxic.toLocalIterator()))
    terms = toxic.withColumnRenamed("n", "k").join(clean.withColumnRenamed("n", "c"), "term", "left").fillna(0, ["c"]).where(F.col("k") > purity * (F.col("k") + F.col("c")))
    share = bad / (bad + good)
    n, k = F.col("k") + F.col("c"), F.col("k")
    # Twice the log likelihood ratio of this share of toxic texts against the share of all.
    ratio = 2 * (k * F.log(k / n / share) + F.when(k < n, (n - k) * F.log((n - k) / n / (1 - share))).otherwise(0.0))
    odds = F.log((k + 0.5) / (bad + 1)) - F.log((F.col("c") + 0.5) / (good + 1))
    found = terms.select("term", odds.alias("odds"), ratio.alias("ratio")).where("ratio > 22 and odds > 0")
    return {x.term: x.odds for x in found.collect()}


def trained(documents: DataFrame, labels: DataFrame, most: int = 20_000) -> Model:
    """Learns from the texts of ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1 and that are not
    held out; from ``most`` of them, chosen by a hash of their ids, if there are more."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # At most `most` rows of two numbers.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").checkpoint()
    insults = learned_insults(sample)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(insults)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"], "features": pa.array([readings(x, lexicon) for x in batch["text"].to_pylist()], pa.list_(pa.float64()))})

    rows = sample.mapInArrow(read, "toxic int, features array<double>").groupBy("toxic", "features").count().orderBy("toxic", "features").collect()
    prior = np.array([*_READINGS.values(), -3.0])
    if not rows:
        return Model(insults, prior)
    x = np.array([[*r.features, 1.0] for r in rows])
    y, n = np.array([r.toxic for r in rows]), np.array([r["count"] for r in rows])
    w = prior.copy()
    for _ in range(50):  # Newton's method with a weak pull towards the prior
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)), x.T @ (n * (y - p)) - 0.05 * (w - prior))
        w += step * min(1.0, 2 / max(1e-9, np.abs(step).max()))
    w[:-1] = np.maximum(w[:-1], 0.0)
    return Model(insults, w)


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from 0.5) for each row of ``documents`` (doc_id, text). Null and
    empty texts get the score of a text that says nothing toxic. Repeated rows stay; further columns are ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(shared.value.insults)
        for batch in small_batches(batches, "text"):
            features = np.array([readings(x.as_py(), lexicon) for x in batch["text"]]).reshape(-1, len(_READINGS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(shared.value.score(features))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    out = documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, score double")
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The rows of ``documents`` (text and any others) whose score is under 0.5, unchanged."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(shared.value.insults)
        for batch in small_batches(batches, "text"):
            features = np.array([readings(x.as_py(), lexicon) for x in batch["text"]]).reshape(-1, len(_READINGS))
            yield batch.filter(pa.array(shared.value.score(features) < 0.5))

    return documents.mapInArrow(rows, documents.schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    documents, labels = (spark.read.parquet(table_path(sf_dir, x)) for x in ("documents", "labels"))
    return scored(documents, trained(documents, labels))
