"""Toxicity scores from a learned lexicon, misspellings and context.

Labelled texts teach a lexicon: word beginnings, which cover inflected forms,
and whole words that mark toxic texts. The lexicon is kept as a trie, and a
Levenshtein automaton for one edit is intersected with it, so a single walk over
a word finds exact and misspelled terms alike. States are computed when first
needed, and most words leave the automaton after a few letters.

A term can be quoted rather than used. The words around each hit decide which it
is, and a logistic regression weighs the four kinds of hits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Words that report what someone else said, and words that address the reader.
REPORTING = frozenset("said says say called calls wrote quote quoted word term insult dit écrit mot "
                      "sagte schrieb wort dijo escribió palabra".split())
ADDRESSING = frozenset("you your you're u tu toi vous du dich dir ihr sie usted ustedes".split())
QUOTES = "\"'“”„«»‘’"
EDGES = QUOTES + ".,;:!?()[]{}<>*_~-–—…"
WINDOW = 8
KNOWN_WORDS = 300_000
LEAST_ODDS = 20
NONE, EXACT, MISSPELLED = 0, 1, 2
# What one hit of each kind is worth before labels say otherwise: exact,
# misspelled, quoted exact, quoted misspelled; the last is the constant.
PRIOR = np.array([5.0, 4.0, 0.5, 0.3, -3.0])


class FuzzyLexicon:
    """Word beginnings matched exactly and whole words matched within one edit."""

    def __init__(self, beginnings: list[str], words: list[str], fuzzy_from: int = 5):
        self._children: list[dict[str, int]] = [{}]
        self._beginning: set[int] = set()
        self._edits: dict[int, int] = {}
        for term in beginnings:
            self._beginning.add(self._insert(term))
        for term in words:
            self._edits[self._insert(term)] = int(len(term) >= fuzzy_from)
        self._ids: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._next: list[dict[str, int]] = []
        self._begun: list[bool] = []    # whether an exact beginning is complete
        self._ending: list[int] = []    # what a word that ends here is
        self._start = self._state({0: 0})

    def _insert(self, term: str) -> int:
        node = 0
        for letter in term:
            if letter not in self._children[node]:
                self._children[node][letter] = len(self._children)
                self._children.append({})
            node = self._children[node][letter]
        return node

    def _state(self, reached: dict[int, int]) -> int:
        """Number of the state with these trie nodes and their edits; -1 if there are none."""
        for node, edits in list(reached.items()):
            if edits == 0:  # a letter of the term may be missing from the word
                for child in self._children[node].values():
                    reached.setdefault(child, 1)
        key = frozenset(reached.items())
        if not key:
            return -1
        if key not in self._ids:
            self._ids[key] = len(self._sets)
            self._sets.append(key)
            self._next.append({})
            self._begun.append(any(e == 0 and n in self._beginning for n, e in key))
            kinds = [EXACT if e == 0 else MISSPELLED for n, e in key if e <= self._edits.get(n, -1)]
            self._ending.append(min(kinds, default=NONE))
        return self._ids[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self._sets[state]:
            follow = self._children[node].get(letter)
            if follow is not None:
                reached[follow] = min(edits, reached.get(follow, 1))
            if edits == 0:  # another letter in place of the term's, or one too many
                for child in [node, *self._children[node].values()]:
                    reached.setdefault(child, 1)
        self._next[state][letter] = found = self._state(reached)
        return found

    def match(self, word: str) -> int:
        state = self._start
        for letter in word:
            follow = self._next[state].get(letter)
            state = self._step(state, letter) if follow is None else follow
            if state < 0:
                return NONE
            if self._begun[state]:
                return EXACT
        return self._ending[state]


def _is_quoted(tokens: list[str], at: int) -> bool:
    """Whether the words around a term report it rather than use it."""
    before, after = tokens[max(0, at - WINDOW):at + 1], tokens[at:at + 1 + WINDOW]
    marked = any(t[0] in QUOTES for t in before) and any(t.rstrip(".,;:!?")[-1:] in QUOTES and len(t) > 1
                                                        for t in after)
    near = {t.strip(EDGES) for t in tokens[max(0, at - WINDOW // 2):at + 1 + WINDOW // 2]}
    score = 2 * marked + bool(near & REPORTING) - bool(near & ADDRESSING)
    return score >= 1


@dataclass
class ToxicityModel:
    beginnings: list[str]
    words: list[str]
    weights: np.ndarray

    def features(self, texts: pd.Series) -> np.ndarray:
        """Per text: log counts of the four kinds of hits, and 1."""
        lexicon = FuzzyLexicon(self.beginnings, self.words)
        known: dict[str, int] = {}
        out = np.zeros((len(texts), len(PRIOR)))
        out[:, -1] = 1
        for row, text in enumerate(texts):
            tokens = (text or "").lower().split()
            hits = {}
            for token in set(tokens):
                kind = known.get(token)
                if kind is None:
                    if len(known) > KNOWN_WORDS:
                        known.clear()
                    known[token] = kind = lexicon.match(token.strip(EDGES))
                if kind:
                    hits[token] = kind
            if hits:
                for at, token in enumerate(tokens):
                    if token in hits:
                        out[row, hits[token] - 1 + 2 * _is_quoted(tokens, at)] += 1
        out[:, :-1] = np.log2(1 + out[:, :-1])
        return out

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def _marking_terms(texts: DataFrame, share: float, evidence: float,
                   most: int) -> tuple[list[str], list[str]]:
    """Word beginnings and words that toxic texts hold far more often than others.

    Each task counts its own texts, so only sums are shuffled. A term needs the
    given log-likelihood gain over the overall ``share`` of toxic texts, and
    ``LEAST_ODDS`` times the odds of that share.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = {t.strip(EDGES) for t in set((text or "").lower().split())}
                terms = {w[:n] for w in words for n in range(4, min(len(w), 7) + 1)}
                seen[int(toxic)].update(terms | {w + " " for w in words if w})
        terms = np.array(sorted(seen[0].keys() | seen[1].keys()), dtype=object)
        for start in range(0, len(terms), 50_000):
            part = terms[start:start + 50_000]
            yield pd.DataFrame({"term": pd.Series(part, dtype=object),
                                "clean": [seen[0][t] for t in part],
                                "toxic": [seen[1][t] for t in part]})

    counts = texts.mapInPandas(count, "term string, clean long, toxic long") \
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    own = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    gain = F.col("toxic") * F.log(own / share) \
        + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - own) / (1 - share))).otherwise(0)
    marks = own * (1 - share) >= LEAST_ODDS * share * (1 - own)
    found = counts.withColumn("gain", gain).where((F.col("gain") >= evidence) & marks) \
        .orderBy(F.desc("gain"), F.desc(F.length("term")), "term").limit(20 * most).collect()
    words = [r["term"][:-1] for r in found if r["term"].endswith(" ")][:most]
    beginnings: list[str] = []
    for term in (r["term"] for r in found if not r["term"].endswith(" ")):
        if len(beginnings) < most and not any(term.startswith(b) or b.startswith(term) for b in beginnings):
            beginnings.append(term)
    return beginnings, words


def fit(docs: DataFrame, labels: DataFrame, texts_per_label: int = 10_000, evidence: float = 8.0,
        most_terms: int = 300) -> ToxicityModel:
    """Learn lexicon and weights from documents with labels (doc_id, toxic), toxic 0 or 1.

    About ``texts_per_label`` texts of each label are used, picked by a hash of
    their id, and weighted by the number of texts they stand for. Other labels
    are ignored; without texts of both kinds the prior weights hold.
    """
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel([], [], PRIOR)
    share = F.when(F.col("toxic") == 1, texts_per_label / totals[1]).otherwise(texts_per_label / totals[0])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = labels.where(place < share)
    # At most about twice texts_per_label rows, so they may go to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    used = {label: min(total, texts_per_label) for label, total in totals.items()}
    beginnings, words = _marking_terms(sample, used[1] / (used[0] + used[1]), evidence, most_terms)
    model = ToxicityModel(beginnings, words, PRIOR)
    names = [f"x{i}" for i in range(len(PRIOR))]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(model.features(batch["text"]), columns=names).assign(toxic=batch["toxic"].to_numpy())

    # Equal rows are summed before they reach the driver; few kinds of rows exist.
    rows = sample.mapInPandas(extract, ", ".join(f"{n} double" for n in names) + ", toxic int") \
        .groupBy(*names, "toxic").count().toPandas()
    if rows["toxic"].nunique() < 2:
        return model
    seen = rows.groupby("toxic")["count"].transform("sum")
    weight = (rows["count"] * rows["toxic"].map(totals) / seen).to_numpy(float)
    model.weights = _regression(rows[names].to_numpy(), rows["toxic"].to_numpy(float), weight)
    return model


def _regression(x: np.ndarray, y: np.ndarray, weight: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Logistic regression drawn towards the prior weights, by Newton steps."""
    w = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - pull * (w - PRIOR)
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return w


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add the score, from 0 to 1, of each whole text; NULL and empty texts get the base score."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(model.features(texts)))

    return docs.withColumn(name, F.pandas_udf(score, DoubleType())(F.col("text")))
