"""Score texts for toxicity by the abusive terms in them and by how these are used.

The terms are learned from labelled documents: words and beginnings of words that stand far more often
in toxic documents than chance allows.  An automaton finds them in all texts, misspelled ones too.  The
words around each find tell abuse from quotation: a term in quotation marks or after words of reporting
counts less.  A logistic curve fitted to the labelled documents turns the strongest find and the sum of
all into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.lexicon import OPEN, Automaton
from logweave.llm.tables import stored
from logweave.llm.units import cut_units, text_slices
from logweave.sources.tables import read_table

#: About so many labelled documents are learned from, chosen by a hash of their ids; all if there are fewer.
LEARNED_FROM = 10_000

#: Letters of the beginnings of words that may become terms.
SHORTEST, LONGEST = 3, 10

#: A term must stand in so many toxic documents, and its log-likelihood ratio must be so high that chance
#: brings up less than one of a million words.
LEAST_DOCUMENTS = 4
LEAST_RATIO = 28.0

#: Share of its weight that a misspelled term has, and one in quotation marks, and one after words of reporting.
MISSPELLED, QUOTED, REPORTED = 0.7, 0.2, 0.5

#: Words before and after a find that are looked at.
AROUND = 8

REPORTING = re.compile(r"\b(said|says|wrote|called|calls|quote[ds]?|reported|insults?|nannte|sagte|Zitat|Wort|"
                       r"dit|appelé|écrit|citation|dijo|llamó|escribió|cita)\b", re.IGNORECASE)
OPENS = re.compile(r"""(?:^|(?<=[\s(]))["'“„«‘](?=\S)|«\s""")
CLOSES = re.compile(r"""(?<=\S)["'”“»’](?=[\s.,;:!?)]|$)|\s»""")
LETTERS = re.compile(r"[^\W\d_]+")

#: Units whose result is kept.
KEPT_UNITS = 200_000

EVIDENCE = "id {}, strongest double, total double, words long"


class Lexicon(NamedTuple):
    """Terms with their weights, and words that look like misspelled terms but stand in clean documents."""

    weights: dict[str, float]
    harmless: frozenset[str]


class Model(NamedTuple):
    lexicon: Lexicon
    #: Factors of 1, the strongest find, and the logarithms of the sum of all finds and of the number of words.
    curve: tuple[float, ...]


def words_of(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0)))


def terms_of(text: Column) -> Column:
    """Every word of a text and every beginning of one, once."""
    lengths = F.sequence(F.lit(SHORTEST), F.lit(LONGEST))
    begun = F.transform(words_of(text), lambda word: F.transform(
        F.filter(lengths, lambda n: n <= F.length(word)), lambda n: F.concat(F.substring(word, F.lit(1), n), F.lit(OPEN))))
    return F.array_distinct(F.concat(F.flatten(begun), words_of(text)))


def likelihood_ratio(toxic: Column, clean: Column, share: float) -> Column:
    """How much better a term's own share of toxic documents explains its uses than the share of all."""
    def part(count: Column, expected: float) -> Column:
        return F.when(count > 0, count * F.log(count / ((toxic + clean) * expected))).otherwise(0.0)

    return 2 * (part(toxic, share) + part(clean, 1 - share))


def learn_terms(labelled: DataFrame) -> dict[str, float]:
    """Terms that mark toxic documents, with their weights, from ``text, toxic``.

    Of a beginning and the words and longer beginnings below it, the one that marks them best counts.
    """
    clean_docs, toxic_docs = labelled.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    if not clean_docs or not toxic_docs:
        return {}
    share = toxic_docs / (clean_docs + toxic_docs)
    counts = labelled.select("toxic", F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
    telling = counts.withColumn("ratio", likelihood_ratio(F.col("toxic"), F.col("clean"), share)).where(
        (F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("ratio") >= LEAST_RATIO)
        & (F.col("toxic") > share * (F.col("toxic") + F.col("clean"))))
    chosen, taken = {}, set()
    for term, toxic, clean, _ in sorted(telling.collect(), key=lambda r: (-r.ratio, -len(r.term.removesuffix(OPEN)), r.term)):
        word = term.removesuffix(OPEN)
        begun = {word[:n] for n in range(1, len(word) + 1)}
        if word not in taken and not any(b + OPEN in chosen for b in begun):
            chosen[term] = float(np.log((toxic + 0.5) / (toxic_docs + 1)) - np.log((clean + 0.5) / (clean_docs + 1)))
            taken |= begun
    return chosen


def learn_harmless(labelled: DataFrame, weights: dict[str, float]) -> frozenset[str]:
    """Words of clean documents that are one edit away from a term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(list(weights))
        for batch in batches:
            found = {word for word in batch.column(0).to_pylist() if (hit := automaton.find(word)) and hit.edits}
            yield pa.RecordBatch.from_pydict({"word": pa.array(sorted(found), pa.string())})

    words = labelled.where("toxic = 0").select(F.explode(words_of(F.col("text"))).alias("word"))
    return frozenset(row.word for row in words.mapInArrow(run, "word string").distinct().collect())


class Finder:
    """Finds terms in the texts of Arrow batches."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.automaton = lexicon, Automaton(list(lexicon.weights))
        self.known: dict[str, tuple[str, float] | None] = {}

    def weigh(self, unit: str) -> tuple[str, float] | None:
        """The heaviest term in a piece of text without white space inside, and its weight."""
        best = None
        for word in LETTERS.findall(unit.lower()):
            hit = self.automaton.find(word)
            if hit and not (hit.edits and word in self.lexicon.harmless):
                weight = self.lexicon.weights[hit.term] * (MISSPELLED if hit.edits else 1)
                if best is None or weight > best[1]:
                    best = (word, weight)
        return best

    def evidence(self, texts: pa.Array) -> tuple[list[float], list[float], list[int]]:
        """Per text the strongest find, the sum over its distinct terms, and the number of words.

        Each term counts by its most abusive use.
        """
        units = cut_units(texts)
        if len(self.known) > KEPT_UNITS:
            self.known.clear()
        found = {}
        for i, unit in enumerate(units.distinct):
            if unit not in self.known:
                self.known[unit] = self.weigh(unit)
            if self.known[unit]:
                found[i] = self.known[unit]
        at = np.flatnonzero(np.isin(units.index, list(found)))
        uses: list[dict[str, float]] = [{} for _ in range(len(texts))]
        for place, text in zip(at.tolist(), (np.searchsorted(units.bounds, at, side="right") - 1).tolist(), strict=True):
            word, weight = found[units.index[place]]
            if uses[text].get(word, 0) < weight:
                low, high = max(units.bounds[text], place - AROUND), min(units.bounds[text + 1], place + AROUND + 1)
                before, here, after = ("".join(units.distinct[i] for i in units.index[a:b])
                                       for a, b in ((low, place), (place, place + 1), (place + 1, high)))
                uses[text][word] = max(uses[text].get(word, 0), weight * usage(before, here, after))
        return [max(u.values(), default=0.0) for u in uses], [float(sum(u.values())) for u in uses], np.diff(units.bounds).tolist()


def usage(before: str, here: str, after: str) -> float:
    """The share of its weight that a term has between the words around it."""
    around, letters = before + here + after, LETTERS.search(here)
    at = len(before) + (letters.start() if letters else 0)
    opened = max((m.end() for m in OPENS.finditer(around) if m.end() <= at), default=-1)
    closed = max((m.end() for m in CLOSES.finditer(around) if m.end() <= at), default=-1)
    quoted = opened > closed and CLOSES.search(around, at) is not None
    return (QUOTED if quoted else 1) * (REPORTED if REPORTING.search(before) else 1)


def find_evidence(docs: DataFrame, id_column: str, text_column: str, lexicon: Lexicon) -> DataFrame:
    """``id, strongest, total, words`` for every row; null texts have no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(lexicon)
        for batch in batches:
            for part in text_slices(batch, 1):
                strongest, total, words = finder.evidence(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(strongest, pa.float64()), pa.array(total, pa.float64()), pa.array(words, pa.int64())],
                    ["id", "strongest", "total", "words"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, EVIDENCE.format(kind))


def fit_curve(inputs: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method; a small penalty keeps the factors finite."""
    inputs = np.column_stack([np.ones(len(toxic)), inputs])
    curve, penalty = np.zeros(inputs.shape[1]), 0.1 * np.eye(inputs.shape[1])
    for _ in range(50):
        score = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        change = np.linalg.solve(inputs.T @ (inputs * (score * (1 - score))[:, None]) + penalty,
                                 inputs.T @ (toxic - score) - penalty @ curve)
        curve = curve + change
        if np.abs(change).max() < 1e-8:
            break
    return tuple(curve.tolist())


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``doc_id, text`` and ``doc_id, toxic``.

    Without labelled documents of both kinds no term is known, and scores depend on length alone.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, LEARNED_FROM / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    labelled = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id"))
    weights = learn_terms(labelled)
    lexicon = Lexicon(weights, learn_harmless(labelled, weights) if weights else frozenset())
    rows = find_evidence(labelled, "toxic", "text", lexicon).toPandas()
    inputs = np.column_stack([rows["strongest"], np.log1p(rows["total"]), np.log1p(rows["words"])])
    return Model(lexicon, fit_curve(inputs, rows["id"].to_numpy()))


def score(docs: DataFrame, id_column: str, text_column: str, model: Model) -> DataFrame:
    """``id, score``: the chance, from 0 to 1, that each text is toxic; null and empty texts have one too."""
    level, strongest, total, words = model.curve
    height = F.lit(level) + strongest * F.col("strongest") + total * F.log1p("total") + words * F.log1p("words")
    return find_evidence(docs, id_column, text_column, model.lexicon).select("id", (1 / (1 + F.exp(-height))).alias("score"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one in five is held out from learning, by its id."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")

    def held_out(column: str) -> Column:
        return F.crc32(F.col(column).cast("string")) % 5 == 0

    found = score(docs, "doc_id", "text", learn(docs, labels.where(~held_out("doc_id"))))
    return found.select(F.col("id").alias("doc_id"), F.coalesce(held_out("id"), F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))
