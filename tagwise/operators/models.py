"""Spark ML featurizers and learners of the tagger, assembled from recipes.

A recipe names its row form, its features in assembly order and its learner.
It becomes one ``Pipeline`` whose fitted ``PipelineModel`` holds every
featurizer, the classifier and, as a final ``IndexToString`` stage, the
category list, so a saved model is self-contained and scoring reloads nothing
else. Featurizers are always fitted on training rows of both classes together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from threading import Lock
from typing import TypeVar

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LogisticRegression, NaiveBayes, OneVsRest,
    RandomForestClassifier)
from pyspark.ml.feature import (
    CountVectorizer, HashingTF, IDF, IndexToString, Interaction, SQLTransformer, VectorAssembler, Word2Vec)
from pyspark.ml.functions import vector_to_array
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators.corpus import CATEGORIES
from tagwise.session import stored

SEED = 42

_T, _R = TypeVar("_T"), TypeVar("_R")

# Models fitted at the same time. A learner runs hundreds of short jobs one after another,
# and most of them leave cores idle.
FITS_AT_ONCE = 6


def side_by_side(spark: SparkSession, work: Callable[[_T], _R], items: Iterable[_T]) -> list[_R]:
    """``work`` on every item, ``FITS_AT_ONCE`` at a time; results in the order of the items."""
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        jobs = [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]
        try:
            return [job.result() for job in jobs]
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise


@dataclass(frozen=True)
class Recipe:
    """Settings of one training program.

    ``features`` is a tuple of ``(kind, size)`` with kind ``w2v`` (mean word
    vector), ``tfidf`` (hashed counts weighted by inverse document frequency),
    ``tf`` (hashed counts), ``bag`` (as ``tfidf``, for rows that hold each term once
    and how often it occurs in ``occurrences``) or ``counts`` (exact vocabulary
    counts, size unused).
    ``rows`` is ``grams`` (a unigram row and a bigram row per name), ``phrases``
    (a row per name and length up to ``max_words``) or ``tokens`` (one row per name).
    """
    name: str
    rows: str
    features: tuple[tuple[str, int], ...]
    learner: str
    params: dict = field(default_factory=dict)
    w2v_window: int = 1
    max_words: int = 2


# A vocabulary bound that no corpus reaches: every term is kept.
ALL_TERMS = (1 << 31) - 1

# Training rows from which word vectors and trees are learned at most. Spark learns
# word vectors in one task, because more tasks would make them differ from run to run.
MAX_FITTING_ROWS = 2_000_000


def featurizer_stages(recipe: Recipe, terms: str = "terms", seed: int = SEED) -> tuple[list, list[str]]:
    stages, outputs = [], []
    for i, (kind, size) in enumerate(recipe.features):
        out = f"f{i}_{kind}"
        if kind == "w2v":
            stages.append(Word2Vec(inputCol=terms, outputCol=out, vectorSize=size,
                                   windowSize=recipe.w2v_window, minCount=0, seed=seed))
        elif kind == "tf":
            stages.append(HashingTF(inputCol=terms, outputCol=out, numFeatures=size))
        elif kind == "tfidf":
            stages += [HashingTF(inputCol=terms, outputCol=out + "_tf", numFeatures=size),
                       IDF(inputCol=out + "_tf", outputCol=out)]
        elif kind == "bag":
            stages += [HashingTF(inputCol=terms, outputCol=out + "_one", numFeatures=size),
                       VectorAssembler(inputCols=[out + "_one"], outputCol=out + "_named"),
                       Interaction(inputCols=["occurrences", out + "_named"], outputCol=out + "_tf"),
                       IDF(inputCol=out + "_tf", outputCol=out)]
        elif kind == "counts":
            stages.append(CountVectorizer(inputCol=terms, outputCol=out, vocabSize=ALL_TERMS))
        else:
            raise ValueError(f"unknown feature kind {kind}")
        outputs.append(out)
    return stages, outputs


def learner(recipe: Recipe, seed: int = SEED, features: str = "features", label: str = "label"):
    p = dict(recipe.params)
    common = dict(featuresCol=features, labelCol=label)
    if recipe.learner == "rf":
        return RandomForestClassifier(numTrees=p.get("trees", 20), maxDepth=p.get("depth", 5), seed=seed,
                                      **common)
    if recipe.learner == "gbt":
        return GBTClassifier(maxIter=p.get("rounds", 20), lossType="logistic", seed=seed, **common)
    if recipe.learner == "dt":
        return DecisionTreeClassifier(maxDepth=p.get("depth", 5), maxBins=p.get("bins", 32),
                                      impurity="gini", seed=p.get("seed", 1), **common)
    if recipe.learner == "lr":
        return LogisticRegression(maxIter=p.get("iterations", 100), regParam=p.get("penalty", 0.0),
                                  elasticNetParam=p.get("mix", 0.0), **common)
    if recipe.learner == "nb":
        return NaiveBayes(smoothing=1.0, modelType="multinomial", **common)
    if recipe.learner == "ovr":
        base = DecisionTreeClassifier(maxDepth=p.get("depth", 5), seed=p.get("seed", 1))
        return OneVsRest(classifier=base, **common)
    raise ValueError(f"unknown learner {recipe.learner}")


def category_decoder() -> IndexToString:
    return IndexToString(inputCol="prediction", outputCol="predicted_category", labels=list(CATEGORIES))


def build_pipeline(recipe: Recipe, seed: int = SEED, terms: str = "terms") -> Pipeline:
    """Featurizers, assembler, learner and the category decoder as one pipeline."""
    stages, outputs = featurizer_stages(recipe, terms, seed)
    stages.append(VectorAssembler(inputCols=outputs, outputCol="features"))
    stages.append(learner(recipe, seed))
    return Pipeline(stages=[*stages, category_decoder()])


class SharedFitting:
    """Fits recipes on one training table, and each featurizer that several of them use only once.

    Several threads may fit recipes at the same time.
    """

    def __init__(self, train: DataFrame, seed: int = SEED) -> None:
        self.train, self.seed = train, seed
        self.fitted: dict[tuple, Future] = {}
        self.lock = Lock()

    def _featurizer(self, key: tuple, stages: list) -> list:
        """The fitted stages of one feature. The first thread that asks fits them, the others wait for it."""
        with self.lock:
            first = key not in self.fitted
            fitted = self.fitted.setdefault(key, Future())
        if first:
            try:
                fitted.set_result(Pipeline(stages=stages).fit(self.train).stages)
            except BaseException as failure:
                fitted.set_exception(failure)
        return fitted.result()

    def fit(self, recipe: Recipe) -> PipelineModel:
        """The same model as that of :func:`build_pipeline`."""
        stages, outputs = featurizer_stages(recipe, seed=self.seed)
        of_output = {out: [s for s in stages if s.getOutputCol().startswith(out)] for out in outputs}
        ready: list = []
        for out, feature in zip(outputs, recipe.features):
            ready += self._featurizer((out, feature, recipe.w2v_window), of_output[out])
        ready.append(VectorAssembler(inputCols=outputs, outputCol="features"))
        ready.append(learner(recipe, self.seed).fit(PipelineModel(stages=ready).transform(self.train)))
        return PipelineModel(stages=[*ready, category_decoder()])


def require_both_classes(rows: DataFrame, label: str = "label") -> None:
    """Refuse to train on one class: a two-class learner would fit a degenerate model."""
    seen = rows.agg(F.count_distinct(label).alias("k")).first()["k"]
    if seen < 2:
        raise ValueError("training rows hold only one class; a tagger needs both")


def has_probability(model: PipelineModel) -> bool:
    """One-vs-rest models give no class probability, so no threshold policy can use them."""
    return not any(type(stage).__name__ == "OneVsRestModel" for stage in model.stages)


def predicted_probability(prob_col: str = "probability", pred_col: str = "prediction") -> Column:
    """Probability of the predicted class, rounded to 6 places."""
    return F.round(F.get(vector_to_array(F.col(prob_col)), F.col(pred_col).cast("int")), 6)


def merchant_probability(prob_col: str = "probability") -> Column:
    return F.get(vector_to_array(F.col(prob_col)), 1)


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Apply a fitted tagger: ``keep`` columns plus ``prediction`` (category) and ``probability``."""
    out = model.transform(df)
    cols = [*keep, F.col("predicted_category").alias("prediction")]
    if "probability" in out.columns:
        cols += [predicted_probability().alias("probability"),
                 merchant_probability().alias("merchant_probability")]
    return out.select(*cols)


def gram_scorer(model: PipelineModel):
    """A candidate scorer for :func:`tagwise.operators.extraction.extract`: each gram scored alone."""
    if not has_probability(model):
        raise ValueError("this model gives no class probability, so entities cannot be selected with it")

    def scorer(cands: DataFrame) -> DataFrame:
        scored = score(model, cands.withColumn("terms", F.array(F.col("gram"))), cands.columns)
        return scored.withColumnRenamed("prediction", "category").drop("merchant_probability")
    return scorer


# Grams whose scores are sent whole to every executor at most, about 50 MB.
MAX_KNOWN_GRAMS = 500_000


def _least_uses(uses: DataFrame, max_grams: int) -> int:
    """The smallest number of uses that at most ``max_grams`` grams reach."""
    grams = 0
    # one row for each number that occurs: far fewer than grams
    for r in sorted(uses.groupBy("uses").agg(F.count("*").alias("grams")).collect(), reverse=True):
        grams += r["grams"]
        if grams > max_grams:
            return r["uses"] + 1
    return 1


def repeated_gram_scorer(model: PipelineModel, max_known: int = MAX_KNOWN_GRAMS):
    """As :func:`gram_scorer`, for a large table in which the same grams stand again and again.

    The most frequent grams, up to ``max_known``, are scored once and looked up. The
    others are scored where they stand, so no candidate moves. The frequencies are
    stored when the scorer is called.
    """
    plain = gram_scorer(model)

    def scorer(cands: DataFrame) -> DataFrame:
        uses = stored(cands.groupBy("gram").agg(F.count("*").alias("uses")), "gram-uses")
        least = _least_uses(uses, max_known)
        known = plain(uses.where(F.col("uses") >= least).select("gram"))
        if least == 1:
            return cands.join(F.broadcast(known), "gram").select(*cands.columns, "category", "probability")
        known = stored(known, "gram-scores")
        found = cands.join(F.broadcast(known), "gram").select(*cands.columns, "category", "probability")
        return found.unionByName(plain(cands.join(F.broadcast(known.select("gram")), "gram", "left_anti").select(*cands.columns)))
    return scorer


def sql_stage(df: DataFrame, statement: str) -> DataFrame:
    """Derive columns with a SQL statement over ``__THIS__`` (the input), as a pipeline stage would.

    ``SQLTransformer`` registers the input under a private view name per call,
    so concurrent jobs never share a temporary view.
    """
    return SQLTransformer(statement=statement).transform(df)
