"""Document quality as a sparse ensemble of readable rules over text statistics.

Shallow trees propose conjunctions of thresholds; a lasso logistic regression
keeps the few that matter and weighs them. The result is one column expression.
"""

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.words import whole_text, words_of
from reelrank.sources.workspace import materialise

# Labelled documents that one model is fitted on, at most.
MAX_TRAINING_ROWS = 20_000


def text_statistics(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` and the statistics of each whole text (null: empty); shares are 0 for an empty text."""
    keep = [c for c in columns if c not in ("_text", "_words")]
    split = documents.select(*keep, whole_text().alias("_text"), words_of(whole_text()).alias("_words"))
    words, chars = F.greatest(F.size("_words"), F.lit(1)), F.greatest(F.length("_text"), F.lit(1))

    def share(pattern):
        return (F.length("_text") - F.length(F.regexp_replace("_text", pattern, ""))) / chars

    echoes = F.filter("_words", lambda word, k: word == F.get("_words", k - 1))
    statistics = {
        "n_words": F.size("_words").cast("double"),
        "word_chars": F.length(F.array_join("_words", "")) / words,
        "distinct_words": F.size(F.array_distinct("_words")) / words,
        "echoed_words": F.size(echoes) / words,
        "symbols": share(r"[#*$%&|<>{}\[\]\\^~=_@+]"),
        "marks": share(r"[!?]"),
        "digits": share(r"[0-9]"),
        "capitals": share(r"\p{Lu}"),
        "line_ends": share(r"\n"),
    }
    # A one-row generator: each statistic is computed once, and no later filter is pushed below it and repeats it.
    return split.select(*keep, F.inline(F.array(F.struct(*[value.alias(name) for name, value in statistics.items()]))))


STATISTICS = (
    "n_words",
    "word_chars",
    "distinct_words",
    "echoed_words",
    "symbols",
    "marks",
    "digits",
    "capitals",
    "line_ends",
)

Condition = tuple[str, str, float]  # statistic, "<=" or ">", threshold


def _holds(rule: tuple[Condition, ...]) -> Column:
    every = F.lit(True)
    for name, sign, threshold in rule:
        every = every & (F.col(name) <= threshold if sign == "<=" else F.col(name) > threshold)
    return every.cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the weights of those that hold."""

    rules: tuple[tuple[tuple[Condition, ...], float], ...]
    intercept: float

    def score(self) -> Column:
        """Probability of good quality, from the statistics columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + _holds(rule) * weight
        return 1 / (1 + F.exp(-total))


def tree_paths(description: str, names: tuple[str, ...]) -> list[tuple[Condition, ...]]:
    """All distinct paths from a root to a node in the printed form of a tree ensemble."""
    paths, open_path = {}, []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line):
            depth, feature, sign, threshold = found.groups()
            open_path = [(d, c) for d, c in open_path if d < len(depth)]
            open_path.append((len(depth), (names[int(feature)], sign, float(threshold))))
            paths[tuple(condition for _, condition in open_path)] = None
        elif line.lstrip().startswith("Tree"):
            open_path = []
    return list(paths)


def fit_rule_ensemble(labelled: DataFrame, trees: int = 16, depth: int = 3, lasso: float = 0.001) -> RuleEnsemble:
    """Fit on a bounded table of statistics and ``label`` (1 good, 0 bad).

    With fewer than two kinds of label the score is the smoothed share of good ones everywhere.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        from math import log

        return RuleEnsemble((), log((counts.get(1.0, 0) + 1) / (counts.get(0.0, 0) + 1)))
    features = labelled.select(array_to_vector(F.array(*STATISTICS)).alias("features"), "label", *STATISTICS)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, subsamplingRate=0.5, seed=7).fit(features)
    rules = tree_paths(forest.toDebugString, STATISTICS)
    indicators = labelled.select(array_to_vector(F.array(*[_holds(rule) for rule in rules])).alias("features"), "label")
    model = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=60, standardization=False).fit(indicators)
    weights = [(rule, float(weight)) for rule, weight in zip(rules, model.coefficients) if weight]
    return RuleEnsemble(tuple(weights), float(model.intercept))


def held_out() -> Column:
    """A fifth of all documents, by their id, from which no model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> RuleEnsemble:
    """Learn from labelled documents that are not held out, at most ``max_training_rows`` chosen by hash of the id."""
    known = labels.where(~held_out()).where(F.col("quality").isin(0, 1))
    chosen = known.groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    # The sample's size is bounded by the parameter.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit_rule_ensemble(materialise(text_statistics(texts, ["label"]), "quality-sample"))


def score_documents(documents: DataFrame, model: RuleEnsemble, columns: list[str]) -> DataFrame:
    """``columns`` of every document and its ``score`` from 0 to 1; equal texts score alike."""
    keep = [c for c in columns if c not in STATISTICS and c != "score"]
    return text_statistics(documents, keep).select(*keep, model.score().alias("score"))
