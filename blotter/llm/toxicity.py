"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms are words, and beginnings of words for insults with many endings.  They are learned from
labelled texts and kept in a trie.  A word is looked up by running a Levenshtein automaton for it
over the trie, so one wrong, missing or extra letter does not hide a term.  Each hit is weighed in
the window of words around it: hits close together add up to abuse, while those in quotation marks
are counted apart, as they may only be reported.  A logistic model on these sums gives the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.common import let, stored

MAX_LABELLED = 20_000
MIN_TEXTS = 3
MIN_WEIGHT = 1.0
SURE = 3.0  # standard errors by which a term must be likelier in toxic texts
STEMS = range(4, 9)
MIN_LETTERS = 4  # shorter terms have too many neighbours to look for misspellings
HASH_PARTS = 1 << 20
CONTEXT = 12
REMEMBERED_WORDS = 500_000

WORD = re.compile(r"[^\W\d_]+")
OPENING, CLOSING = "\"'«„“‘‹", "\"'»”“’›"


def beginnings(words: Column, letters: int) -> Column:
    return F.transform(F.filter(words, lambda x: F.length(x) >= letters), lambda x: F.substring(x, 1, letters))


def terms_of(text: Column) -> Column:
    """Distinct lower-case words of the text, marked by a final ``$``, and their beginnings."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), 1))
    return let(
        words,
        lambda w: F.array_distinct(
            F.concat(F.transform(w, lambda x: F.concat(x, F.lit("$"))), *[beginnings(w, n) for n in STEMS])
        ),
    )


def learn_terms(labelled: DataFrame) -> dict[str, float]:
    """Terms of toxic texts and their weights, from ``text`` and ``label`` (0 or 1).

    The weight is the logarithm of how many times likelier the term is in toxic texts, less one
    standard error.  Terms that toxic texts may hold by chance are left out.  Words that clean texts
    use as they are have weight 0 where they would pass for a misspelled term.
    """
    totals = labelled.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = (totals[0] or 0), totals[1] - (totals[0] or 0)
    counts = labelled.select("label", F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").agg(
        F.sum("label").alias("p"), (F.count("*") - F.sum("label")).alias("n")
    )
    counts = stored(counts.where(F.greatest("p", "n") >= MIN_TEXTS), "toxicity")
    p, n = F.col("p") + 0.5, F.col("n") + 0.5
    odds, error = F.log(p / (toxic + 1)) - F.log(n / (clean + 1)), F.sqrt(1 / p + 1 / n)
    found = counts.where((F.col("p") >= MIN_TEXTS) & (odds >= SURE * error) & (odds - error > MIN_WEIGHT))
    terms = {r["term"]: r["weight"] for r in found.select("term", (odds - error).alias("weight")).collect()}

    def alike(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in source:
            near = [t for t in batch.column("term").to_pylist() if t not in terms and lexicon.may_be_misspelled(t[:-1]) and lexicon.misspelled(t[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.string())], ["term"])

    words = counts.where((F.col("n") >= MIN_TEXTS) & F.endswith("term", F.lit("$"))).select("term")
    return terms | {r["term"]: 0.0 for r in words.mapInArrow(alike, "term string").collect()}


class Lexicon(dict):
    """The weight of a word, 0 for one that is no term, remembered for many words."""

    def __init__(self, terms: dict[str, float]):
        super().__init__()
        self.terms = terms
        self.trie: dict = {}
        self.rests: set[str] = set()
        for term, weight in terms.items():
            word = term[:-1]
            if term[-1] == "$" and len(word) >= MIN_LETTERS and weight:
                node = self.trie
                for letter in word:
                    node = node.setdefault(letter, {})
                node["$"] = weight
                self.rests |= {word, *[word[:i] + word[i + 1 :] for i in range(len(word))]}

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        known = self.terms.get
        weight = max(known(word + "$", 0), *[known(word[:n], 0) for n in STEMS if n <= len(word)], 0)
        if not weight and word + "$" not in self.terms and self.may_be_misspelled(word):
            weight = self.misspelled(word)
        self[word] = weight
        return weight

    def may_be_misspelled(self, word: str) -> bool:
        """With one error, a word and its term are equal once each has lost a letter at most."""
        rests = self.rests
        return word in rests or any([word[:i] + word[i + 1 :] in rests for i in range(len(word))])

    def misspelled(self, word: str) -> float:
        """The highest weight of a term with one letter wrong, missing or too many.

        A state ``(i, errors)`` of the automaton has read ``i`` letters of the word.  Only branches
        of the trie with a live state are followed.
        """
        best, size = 0.0, len(word)
        branches = [(self.trie, {(0, 0)})]
        while branches:
            node, states = branches.pop()
            for letter, child in node.items():
                if letter == "$":
                    if any(size - i + errors <= 1 for i, errors in states):
                        best = max(best, child)
                    continue
                after = set()
                for i, errors in states:
                    if word[i : i + 1] == letter:
                        after.add((i + 1, errors))
                    if not errors:
                        after.add((i, 1))
                        if i < size:
                            after.add((i + 1, 1))
                        if word[i + 1 : i + 2] == letter:
                            after.add((i + 2, 1))
                if after:
                    branches.append((child, after))
        return best


def window_sums(text: str, lexicon: Lexicon) -> tuple[float, float, float, int]:
    """Weight of all hits outside and inside quotation marks, of the worst window, and the word count."""
    weights = list(map(lexicon.__getitem__, WORD.findall(text.lower())))
    hits = np.flatnonzero(weights)
    if not len(hits):
        return 0.0, 0.0, 0.0, len(weights)
    places = [m.span() for m in WORD.finditer(text.lower())]
    around = f" {text.lower()}  "  # a character further on than ``places``
    opens = np.cumsum([0] + [around[a] in OPENING for a, _ in places])
    closes = np.cumsum([0] + [not set(around[b + 1 : b + 3]).isdisjoint(CLOSING) for _, b in places])
    first, last = np.maximum(hits - CONTEXT, 0), np.minimum(hits + CONTEXT + 1, len(weights))
    quoted = (opens[hits + 1] > opens[first]) & (closes[last] > closes[hits])
    totals = np.cumsum([0.0, *weights])
    found = np.array(weights)[hits]
    return float(found[~quoted].sum()), float(found[quoted].sum()), float((totals[last] - totals[first]).max()), len(weights)


def features(outside: float, quoted: float, worst: float, words: int) -> list[float]:
    size = (words + 20) ** 0.75
    return [outside / size, math.log1p(outside), quoted / size, math.log1p(worst), math.log(words + 20)]


def measure(rows: DataFrame, terms: dict[str, float]) -> DataFrame:
    """``rows`` with ``features`` in place of ``text``, the last column."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in source:
            measured = [features(*window_sums(x.as_py(), lexicon)) for x in batch.columns[-1]]
            values = pa.array(measured, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values], [*batch.schema.names[:-1], "features"])

    return rows.mapInArrow(batches, rows.drop("text").withColumn("features", F.array().cast("array<double>")).schema)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``text`` and ``label`` of up to about ``max_labelled`` labelled documents, to :func:`fit` on.

    ``labels`` has ``label``, 0 or 1, for some ids.  Documents are chosen by the hashes of their texts,
    smallest first, and each text once with each label it has.  Only ids and hashes are shuffled; texts
    are fetched for the few that are chosen.  A null text is an empty one, and a null id has no label.
    """
    text, parts = F.coalesce(text_col, F.lit("")), F.lit(HASH_PARTS)
    hashed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"))
    named = labels.select(F.col(id_col).alias("id"), F.col("label").cast("int").alias("label")).where("label IS NOT NULL")
    each = hashed.join(named, "id").groupBy("hash", "label").agg(F.min("id").alias("id"))
    each = stored(each.withColumn("part", F.pmod("hash", parts)), "toxicity")
    # One row for each part, so one task can add them up.
    upto = each.groupBy("part").agg(F.count("*").alias("n")).withColumn("upto", F.sum("n").over(Window.orderBy("part")))
    last = upto.where((F.col("upto") <= max_labelled) | (F.col("upto") == F.col("n"))).agg(F.max("part")).first()[0]
    chosen = each.where(F.col("part") <= (-1 if last is None else last)).select(F.col("id").alias("_id"), "label")
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    return texts.join(F.broadcast(chosen), F.col("id") == F.col("_id")).select("text", "label")


def fit(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[dict[str, float], list[float]]:
    """Terms and model, the intercept first, from ``text`` and ``label``, both null in no row.

    Each text counts once with each label it has, however many copies there are.  At most
    ``max_labelled`` of these are used, those with the smallest hashes of their texts.  Without
    toxic or without clean texts there are no terms and every text scores by the share of toxic ones.
    """
    distinct = labelled.select("text", "label", F.xxhash64("text").alias("order")).dropDuplicates(["order", "label"])
    chosen = distinct.orderBy("order", "label").limit(max_labelled)
    sample = stored(chosen.select("label", "text").repartition(64), "toxicity")
    terms = learn_terms(sample)
    measured = stored(measure(sample, terms), "toxicity").select(
        F.col("label").cast("double").alias("label"), array_to_vector("features").alias("features")
    )
    if measured.select("label").distinct().count() < 2:
        toxic = measured.where("label = 1").count() > 0
        return {}, [5.0 if toxic else -5.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(measured)
    return terms, [float(model.intercept), *map(float, model.coefficients)]


def score_toxicity(
    docs: DataFrame, terms: dict[str, float], model: list[float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, score)`` of every row: how likely its text is toxic, from 0 to 1.

    Null texts count as empty and score like texts without a term.
    """
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
    total = F.lit(model[0])
    for i, weight in enumerate(model[1:]):
        total = total + F.col("features")[i] * weight
    return measure(rows, terms).select(id_col, (1 / (1 + F.exp(-total))).alias("score"))
