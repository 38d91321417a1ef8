"""A text-quality classifier trained without hand-made labels.

Several crude labellers each look at one trait of a text and vote good, bad or not
at all. Expectation-maximisation over the counts of their vote patterns estimates how
accurate each one is and, from that, how likely a text with a given pattern is good.
Those likelihoods are the labels of a linear model over hashed word shapes, which then
scores every document by its whole text.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns of the hashed shape counts.
FEATURES = 1 << 12
#: Marks that prose uses rarely, and never in runs.
MARKS = r"#*$%&|<>~^=_{}\\"


def chars(text: Column, outside: str) -> Column:
    """How many characters of ``text`` are not in the class ``outside``."""
    return F.length(F.regexp_replace(text, f"[{outside}]+", ""))


def votes(text: Column) -> dict[str, Column]:
    """The labellers: 1 for good, 0 for bad, -1 for no vote, by name."""
    size = F.greatest(F.length(text), F.lit(1))
    spaces = chars(text, r"^\s") + 1
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    words = F.split(text, r"\s+")
    ended = F.size(F.filter(lines, lambda x: x.rlike(r"""[.?:;…。！？।؟]["'”’»)\]]?\s*$""")))

    def vote(value: Column, good: float, bad: float) -> Column:
        """Good up to ``good``, bad from ``bad`` on, undecided between."""
        return F.when(value <= good, 1).when(value >= bad, 0).otherwise(-1)

    return {
        "few_marks": vote(chars(text, "^" + MARKS) / spaces, 0.02, 0.2),
        "clean_words": vote(F.size(F.filter(words, lambda w: w.rlike(f"[{MARKS}!]{{2}}|^[|]$")))
                            / F.size(words), 0.02, 0.15),
        "lower_case": vote(chars(text, r"^\p{Lu}") / size, 0.15, 0.4),
        "whole_sentences": vote(1 - ended / F.greatest(F.size(lines), F.lit(1)), 0.2, 0.7),
        "calm": vote(chars(text, "^!") / spaces, 0.05, 0.3),
        "fresh_words": F.when(F.size(words) < 40, -1).otherwise(
            vote(1 - F.size(F.array_distinct(words)) / F.size(words), 0.75, 0.9)),
    }


def shape_features(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the shares of hashed word shapes in the vector column ``_features``.

    A shape keeps a word's marks and has its letters and digits by kind, with runs as
    one: ``Hello,`` is ``Aa,`` and ``WORLD!!`` is ``A!``.
    """
    kinds = F.regexp_replace(F.mask(F.coalesce(F.col(text), F.lit("")), F.lit("A"), F.lit("a"),
                                    F.lit("0")), r"(\S)\1+", "$1")
    rows = docs.drop("_shapes", "_counts", "_features").withColumn("_shapes", F.split(kinds, r"\s+"))
    rows = HashingTF(numFeatures=FEATURES, inputCol="_shapes", outputCol="_counts").transform(rows)
    return (Normalizer(p=1.0, inputCol="_counts", outputCol="_features").transform(rows)
            .drop("_shapes", "_counts"))


def posteriors(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> np.ndarray:
    """How likely each vote pattern belongs to a good text.

    ``patterns`` are the labellers' votes and how many texts have them. Each labeller has
    an accuracy on good and one on bad texts. They start as better than chance, and
    pseudo-counts hold them there where texts are few.
    """
    seen = np.array([p for p, _ in patterns])
    many = np.array([n for _, n in patterns], float)
    good, bad = seen == 1, seen == 0
    right_good, right_bad, share = np.full(seen.shape[1], 0.95), np.full(seen.shape[1], 0.5), 0.8
    for _ in range(rounds):
        log = lambda a, b: (good * np.log(a) + bad * np.log(b)).sum(1)
        odds = (np.log(share / (1 - share)) + log(right_good, 1 - right_good)
                - log(1 - right_bad, right_bad))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        yes, no = many * chance, many * (1 - chance)
        right_good = (yes @ good + 19) / (yes @ (good | bad) + 20)
        right_bad = (no @ bad + 5) / (no @ (good | bad) + 10)
        share = (yes.sum() + 8) / (many.sum() + 10)
    return chance


def fit(docs: DataFrame, text: str = "text", max_rows: int = 20_000,
        seed: int = 17) -> LogisticRegressionModel:
    """Train the scorer on a random sample of about ``max_rows`` documents.

    The bound is for training alone, so it costs the same for any size of corpus. Raises
    ValueError if there is no document.
    """
    total = docs.count()
    if not total:
        raise ValueError("there is no document to learn from")
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    if total > max_rows:
        rows = rows.sample(max_rows / total, seed)
    rows = shape_features(rows.withColumn("votes", F.array(*votes(F.col("text")).values())),
                          "text").drop("text").persist()
    try:
        patterns = [(tuple(r[0]), r[1]) for r in rows.groupBy("votes").count().collect()]
        labels = docs.sparkSession.createDataFrame(
            [(list(pattern), float(label), float(weight))
             for (pattern, _), good in zip(patterns, posteriors(patterns))
             for label, weight in ((1, good), (0, 1 - good))],
            "votes array<int>, label double, weight double")
        # One row per pattern of six votes, so at most 2 * 3 ** 6.
        model = LogisticRegression(featuresCol="_features", labelCol="label", weightCol="weight",
                                   regParam=1e-4, maxIter=12)
        return model.fit(rows.join(F.broadcast(labels), "votes"))
    finally:
        rows.unpersist()


def classify(docs: DataFrame, text: str = "text", threshold: float = 0.5,
             max_rows: int = 20_000) -> DataFrame:
    """``docs`` with a quality ``score`` from 0 to 1 and ``kept``, true from ``threshold`` on.

    The model is trained on these documents first (see :func:`fit`). Every document is
    scored by its whole text; a NULL text counts as an empty one. Repeated rows get equal
    scores. An empty table stays empty. Other columns stay; earlier columns called
    ``score`` or ``kept`` are replaced.
    """
    docs = docs.drop("score", "kept")
    try:
        model = fit(docs, text, max_rows)
    except ValueError:
        return docs.withColumns({"score": F.lit(0.0), "kept": F.lit(False)})
    rows = model.setProbabilityCol("_chance").setRawPredictionCol("").setPredictionCol("").transform(
        shape_features(docs, text))
    return (rows.withColumn("score", vector_to_array("_chance")[1])
            .withColumn("kept", F.col("score") >= threshold).drop("_features", "_chance"))
