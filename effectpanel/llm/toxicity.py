"""Toxicity scores from a weighted lexicon learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts and
digits or signs that stand for letters become the letters they imitate, and all
else becomes a space. The lexicon holds beginnings of words that labelled toxic
documents have far more often than others, weighted by their log odds, and
exceptions: longer phrases in which such a beginning is harmless. One
Aho-Corasick pass finds both. The weights found, alone and in proportion to the
text's length, give the score through a logistic curve.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectpanel.llm.words import text_groups

THRESHOLD = 0.7
#: At most so many labelled documents of each class are learned from.
SAMPLE_PER_CLASS = 4_000
#: Lengths in characters of the word beginnings considered.
TERM_LENGTHS = range(3, 11)
#: Characters by which an exception is longer than its term.
EXCEPTION_LENGTHS = (1, 2, 3, 5, 8)
#: A term needs this much evidence above what chance gives among all candidates.
MARGIN = 4.0

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(
    zip("абвгдеѕіјкмнорстухһԁԛԝαβεικνορτυχ", "abbrdesijkmhopctyxhdqwabeiknoptux", strict=True)
)
#: Digits and signs written in place of letters.
SUBSTITUTES = dict(zip("0134578@$", "oieastbas", strict=True))


class _Folding(dict):
    """A table for str.translate that works each character out when first met."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        char = unicodedata.normalize("NFKC", char)[:1].lower()
        char = SUBSTITUTES.get(char) or LOOK_ALIKES.get(char, char)
        self[code] = char if char.isalpha() else " "
        return self[code]


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The folded text between two spaces, one character for each of the text's."""
    return f" {(text or '').translate(_FOLDING)} "


@dataclass(frozen=True)
class ToxicityModel:
    """Folded terms with their weights, exceptions, and the curve's coefficients."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)
    _built: list = field(default_factory=list, repr=False, compare=False)

    def __getstate__(self):
        return {"weights": self.weights, "exceptions": self.exceptions, "curve": self.curve, "_built": []}

    def found(self, folded: str) -> Iterator[tuple[int, str]]:
        """Start and term of every match that no exception covers."""
        if not self._built:
            automaton = ahocorasick.Automaton()
            for term in {*self.weights, *self.exceptions}:
                automaton.add_word(term, term)
            if self.weights:
                automaton.make_automaton()
            self._built.append(automaton)
        if not self.weights:
            return
        matches = [(end + 1 - len(term), term) for end, term in self._built[0].iter(folded)]
        harmless = {start for start, term in matches if term in self.exceptions}
        yield from (m for m in matches if m[0] not in harmless and m[1] in self.weights)

    def features(self, text: str | None) -> tuple[float, float]:
        folded = fold(text)
        total = sum(self.weights[term] for _, term in self.found(folded))
        return math.log1p(total), math.log1p(1000 * total / (len(folded) + 100))

    def score(self, text: str | None) -> float:
        a, b = self.features(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, np.dot(self.curve, (1.0, a, b))))))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_per_class: int = SAMPLE_PER_CLASS,
) -> ToxicityModel:
    """Learn a model from the documents whose ids ``labels`` marks 0 or 1.

    At most ``sample_per_class`` documents of each class are used, those with
    the lowest hashes of their ids; the curve weights each class by all its
    labels, so scores mean the same for any size of sample. Labels that are null
    or without a document are ignored. Without documents of both classes the lexicon is empty.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    marked = marked.filter("id IS NOT NULL")
    chosen = [
        marked.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(sample_per_class)
        for label in (0, 1)
    ]
    by_class = marked.filter("label IN (0, 1)").groupBy("label").count()
    labelled = {row["label"]: row["count"] for row in by_class.collect()}
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Bounded by the sample size, so it is broadcast.
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").select("label", "text")
    sample = sample.persist()
    totals = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(totals) < 2:
        sample.unpersist()
        return ToxicityModel({})

    # Each pass takes the strongest terms and then sets aside the toxic documents
    # they explain, so that what those have in common by chance isn't learned.
    model, weights, left = ToxicityModel({}), {}, totals[1]
    while left:
        counts = _document_counts(sample, _unexplained(model))
        candidates = counts.filter(
            (F.col("toxic") > 2) & (F.col("toxic") * totals[0] > F.col("clean") * left)
        )
        found = choose_terms(candidates.toPandas().itertuples(index=False, name=None), left, totals[0])
        if not found:
            break
        weights = {**found, **weights}
        model = ToxicityModel(weights)
        left = _unexplained_count(sample, model)
    longer = _document_counts(sample, lambda _, folded: _extensions(model, folded)).filter(
        (F.col("clean") > 2) & (F.col("clean") * totals[1] > F.col("toxic") * totals[0])
    )
    model = ToxicityModel(weights, frozenset(row["term"] for row in longer.collect()))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in text_groups(batches, "text"):
            rows = np.array([model.features(text) for text in own]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.array(rows[:, 0]), pa.array(rows[:, 1])], ["label", "a", "b"]
            )

    rows = sample.mapInArrow(features, "label int, a double, b double").toPandas()
    sample.unpersist()
    rows = rows.sort_values(["label", "a", "b"])
    stands_for = {label: max(1.0, count / sample_per_class) for label, count in labelled.items()}
    curve = fit_curve(
        rows[["a", "b"]].to_numpy(), rows["label"].to_numpy(), rows["label"].map(stands_for).to_numpy()
    )
    return ToxicityModel(weights, model.exceptions, curve)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """Add each whole text's score from 0 to 1; null and empty texts get the lowest.

    All other columns and all rows stay; a column already called ``score_col``
    is replaced.
    """
    out = docs.drop(score_col).withColumn(score_col, F.lit(0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_groups(batches, text_col):
            scores = pa.array([model.score(text) for text in texts], pa.float64())
            yield part.set_column(part.num_columns - 1, score_col, scores)

    return out.mapInArrow(run, out.schema)


def word_beginnings(folded: str) -> set[str]:
    """A space and the first letters of each word, in every length considered."""
    words = set(folded.split())
    return {" " + word[:n] for word in words for n in TERM_LENGTHS if n <= len(word)}


def _unexplained(model: ToxicityModel):
    """Word beginnings of clean documents and of toxic ones without a known term."""

    def terms(label: int, folded: str) -> set[str]:
        explained = label == 1 and next(model.found(folded), None)
        return set() if explained else word_beginnings(folded)

    return terms


def _unexplained_count(sample: DataFrame, model: ToxicityModel) -> int:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_groups(batches, "text"):
            left = sum(next(model.found(fold(text)), None) is None for text in texts)
            yield pa.RecordBatch.from_arrays([pa.array([left], pa.int64())], ["left"])

    return sample.filter("label = 1").mapInArrow(run, "left long").agg(F.sum("left")).first()[0] or 0


def _extensions(model: ToxicityModel, folded: str) -> set[str]:
    return {
        folded[start : start + len(term) + more]
        for start, term in model.found(folded)
        for more in EXCEPTION_LENGTHS
    }


def _document_counts(sample: DataFrame, terms) -> DataFrame:
    """Toxic and clean documents that have each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_groups(batches, "text"):
            seen = (Counter(), Counter())
            for label, text in zip(part.column("label").to_pylist(), texts, strict=True):
                seen[label].update(terms(label, fold(text)))
            names = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names, pa.string()),
                    pa.array([seen[1][n] for n in names], pa.int64()),
                    pa.array([seen[0][n] for n in names], pa.int64()),
                ],
                ["term", "toxic", "clean"],
            )

    rows = sample.mapInArrow(run, "term string, toxic long, clean long")
    return rows.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log likelihood ratio of a term's share among toxic documents against chance."""
    share = all_toxic / (all_toxic + all_clean)
    seen = toxic + clean
    out = toxic * math.log(toxic / (seen * share))
    return out + (clean * math.log(clean / (seen * (1 - share))) if clean else 0.0)


def choose_terms(
    counts: Iterable[tuple[str, int, int]], all_toxic: int, all_clean: int
) -> dict[str, float]:
    """The terms with at least half of the strongest one's evidence, and their log odds.

    None is the beginning of another.
    """
    ranked = [(evidence(t, c, all_toxic, all_clean), len(term), term, t, c) for term, t, c in counts]
    least = math.log(len(ranked) + 1) + MARGIN
    ranked.sort(reverse=True)
    chosen: dict[str, float] = {}
    beginnings: set[str] = set()
    for strength, _, term, toxic, clean in ranked:
        if strength < max(least, ranked[0][0] / 2):
            break
        if term in beginnings or any(term[:n] in chosen for n in range(2, len(term))):
            continue
        odds = ((toxic + 0.5) / (all_toxic + 1)) / ((clean + 0.5) / (all_clean + 1))
        chosen[term] = round(math.log(odds), 6)
        beginnings.update(term[:n] for n in range(2, len(term) + 1))
    return chosen


def fit_curve(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 0.1
) -> tuple[float, float, float]:
    """Logistic coefficients by Newton's method; each row counts ``weights`` times."""
    x = np.column_stack([np.ones(len(features)), features])
    beta = np.zeros(3)
    penalty = np.diag([1e-6, ridge, ridge])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - penalty @ beta
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + penalty, slope)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(b) for b in beta)
