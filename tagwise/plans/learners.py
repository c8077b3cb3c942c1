"""Training programs other than the served one, each a recipe over a name split.

Every program splits names before fitting anything, fits featurizers and the
learner on training rows only, persists its training rows while the fitting
stages pass over them, and saves one ``PipelineModel`` per fitted recipe.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, NaiveBayes
from pyspark.ml.feature import MinMaxScaler, Word2Vec
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwise.operators import corpus as C
from tagwise.operators.evaluation import accuracy_by, area_under_roc_by, class_counts
from tagwise.operators.models import (
    MAX_FITTING_ROWS, SEED, Recipe, SharedFitting, build_pipeline, require_both_classes, score, side_by_side)
from tagwise.operators.sampling import (
    HOLDOUT, STRATIFIED, THREE_WAY, assign_split, bounded_for_fitting, downsample, sorted_for_fitting)
from tagwise.plans.features import background_idf_model, clip_unit, location_and_merchant_lines
from tagwise.plans.inputs import (
    LOCAL_LISTS, directory_merchants, listed_locations, load, served_corpus, wide_locations, wide_merchants)
from tagwise.plans.names import wide_corpus
from tagwise.plans.served import (
    SERVED, evaluate, model_tag, row_form, split_corpus, training_rows)
from tagwise.session import stored, work_path

REPEATED_SEEDS = (35561, 67683, 24251, 99383)

# The recipes compared side by side on the served split.
RECIPES = (
    SERVED,
    Recipe("forest_15", "grams", SERVED.features, "rf", {"trees": 15, "depth": 15}),
    Recipe("boosted", "grams", SERVED.features, "gbt", {"rounds": 20}),
    Recipe("w2v_boosted", "grams", (("w2v", 10),), "gbt", {"rounds": 20}),
    Recipe("tfidf_boosted", "tokens", (("tfidf", 10),), "gbt", {"rounds": 10}),
    Recipe("counts_boosted", "tokens", (("counts", 0),), "gbt", {"rounds": 10}),
    Recipe("tfidf_tree", "tokens", (("tfidf", 10),), "dt", {"depth": 5, "seed": 1}),
    Recipe("tfidf_logistic", "tokens", (("tfidf", 10),), "lr", {"iterations": 20, "penalty": 0.25}),
    Recipe("tfidf_bayes", "tokens", (("tfidf", 10),), "nb"),
)


def model_path_for(spark: SparkSession, base_dir: str, name: str) -> str:
    return work_path(spark, "models", f"{name}-{model_tag(base_dir)}")


def token_rows(labelled: DataFrame) -> DataFrame:
    """One row per name: its content tokens as the term array."""
    return labelled.select("name", "category", "label", F.col("tokens").alias("terms"),
                           *[c for c in ("split",) if c in labelled.columns])


def fitting_table(train: DataFrame) -> DataFrame:
    """Training rows sorted for reproducible fits, and persisted."""
    return sorted_for_fitting(train, MAX_FITTING_ROWS, "category", "name").persist(StorageLevel.MEMORY_AND_DISK)


def fit_split(recipe: Recipe, rows: DataFrame, path: str | None, seed: int = SEED) -> PipelineModel:
    train = fitting_table(rows.where(F.col("split") == "train"))
    try:
        require_both_classes(train)
        model = build_pipeline(recipe, seed).fit(train)
        if path:
            model.write().overwrite().save(path)
    finally:
        train.unpersist()
    return model


def compare_recipes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy of every recipe, all fitted on one shared 90/10 name split."""
    places, listings = load(spark, base_dir, "place_lists"), load(spark, base_dir, "deal_listings")
    split = split_corpus(places, listings).persist(StorageLevel.MEMORY_AND_DISK)
    rows = {form: row_form(split, form) for form in ("grams", "tokens")}
    trains = {form: training_rows(r) for form, r in rows.items()}
    fitting = {form: SharedFitting(train) for form, train in trains.items()}
    tests = {form: r.where(F.col("split") == "test") for form, r in rows.items()}

    def judged(recipe: Recipe) -> tuple:
        model = fitting[recipe.rows].fit(recipe)
        model.write().overwrite().save(model_path_for(spark, base_dir, "recipe-" + recipe.name))
        acc = evaluate(model, tests[recipe.rows]).first()
        return recipe.name, acc["rows"], acc["correct"], acc["accuracy"]

    try:
        results = side_by_side(spark, judged, RECIPES)
    finally:
        for t in trains.values():
            t.unpersist()
        split.unpersist()
    schema = "recipe string, rows bigint, correct bigint, accuracy double"
    return spark.createDataFrame(results, schema)


def repeated_holdout(spark: SparkSession, base_dir: str, seeds: tuple[int, ...] = REPEATED_SEEDS) -> DataFrame:
    """Stratified 80/20 split, fit and test accuracy for each of four seeds, every seed reported."""
    locations = C.labelled(wide_locations(spark, base_dir), C.LOCATION)
    merchants = C.labelled(wide_merchants(spark, base_dir, distinct=False), C.MERCHANT)
    names = downsample(locations.unionByName(merchants), {C.LOCATION: 0.12}, SEED)
    rows = token_rows(C.with_tokens(names)).persist(StorageLevel.MEMORY_AND_DISK)
    recipe = Recipe("repeated_tree", "tokens", (("tf", 10), ("w2v", 4)), "dt", {"seed": 1}, w2v_window=5)
    results = []
    try:
        for seed in seeds:
            split = assign_split(rows, STRATIFIED, seed)
            model = fit_split(recipe, split, None)
            scored = score(model, split.where(F.col("split") == "test"), ["category"])
            acc = accuracy_by(scored.withColumn("split", F.lit("test")), "split", weight=None).first()
            results.append((seed, acc["rows"], acc["accuracy"]))
    finally:
        rows.unpersist()
    return spark.createDataFrame(results, "seed bigint, rows bigint, accuracy double")


def _tfidf_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed locations, localities and malls against 12.5% of the directory merchants, split 80/20."""
    locations = C.labelled(listed_locations(spark, base_dir, LOCAL_LISTS), C.LOCATION)
    merchants = downsample(C.labelled(directory_merchants(spark, base_dir), C.MERCHANT), {C.MERCHANT: 0.125})
    return assign_split(token_rows(C.with_tokens(locations.unionByName(merchants))), STRATIFIED, SEED)


LOGISTIC = Recipe("logistic", "tokens", (("tfidf", 10),), "lr", {"iterations": 20, "penalty": 0.25})
TREE = Recipe("tree", "tokens", (("tfidf", 10),), "dt", {"depth": 5, "bins": 32, "seed": 1})


def _fitted(spark: SparkSession, base_dir: str, recipe: Recipe) -> tuple[PipelineModel, DataFrame]:
    rows = _tfidf_corpus(spark, base_dir)
    return fit_split(recipe, rows, model_path_for(spark, base_dir, recipe.name)), rows


def train_logistic_tagger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and area under ROC per split of the logistic tagger on 10-bucket TF-IDF."""
    model, rows = _fitted(spark, base_dir, LOGISTIC)
    scored = stored(score(model, rows, ["split", "category"]), "logistic-scores")
    return accuracy_by(scored, "split", weight=None).join(area_under_roc_by(scored, "split", weight=None), "split").select(
        "split", "rows", "accuracy", "area_under_roc")


TOKEN_BAGS = Recipe("token_bags_boosted", "bags", (("bag", 10),), "gbt", {"rounds": 10})


def train_token_bag_tagger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees on token bags: one row per label and token, with its count; accuracy per split.

    A token found in both classes has both rows in the same split.
    """
    bags = C.token_bags(served_corpus(spark, base_dir)).select(
        "label", C.category_of(F.col("label")).alias("category"), F.col("token").alias("name"),
        F.array("token").alias("terms"), F.col("occurrences").cast("double").alias("occurrences"))
    rows = assign_split(bags, HOLDOUT, SEED, key=F.col("name"))
    model = fit_split(TOKEN_BAGS, rows, model_path_for(spark, base_dir, TOKEN_BAGS.name))
    return accuracy_by(score(model, rows, ["split", "category"]), "split", weight=None)


def logistic_regression_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights of the ten TF-IDF buckets and the intercept of the logistic tagger."""
    model, _ = _fitted(spark, base_dir, LOGISTIC)
    lr = [s for s in model.stages if type(s).__name__ == "LogisticRegressionModel"][0]
    rows = [(f"bucket_{i}", float(w)) for i, w in enumerate(lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "feature string, weight double")


def train_decision_tree_tagger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class margins on the test names of the decision-tree tagger."""
    model, rows = _fitted(spark, base_dir, TREE)
    scored = score(model, rows.where(F.col("split") == "test"), ["category"])
    return class_counts(scored, weight=None)


def decision_tree_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The learned tree as a node table, read from the saved model's node data.

    Depths are found level by level with joins on child ids; the number of
    levels is bounded by the tree's maximum depth.
    """
    model, _ = _fitted(spark, base_dir, TREE)
    tree = [s for s in model.stages if type(s).__name__ == "DecisionTreeClassificationModel"][0]
    path = model_path_for(spark, base_dir, "tree-nodes")
    tree.write().overwrite().save(path)
    nodes = spark.read.parquet(path + "/data").select(
        F.col("id").alias("node_id"), "prediction", F.col("leftChild").alias("left"),
        F.col("rightChild").alias("right"), F.col("split.featureIndex").alias("fi"),
        F.get(F.col("split.leftCategoriesOrThreshold"), 0).alias("thr"))
    level = nodes.where(F.col("node_id") == 0).select("node_id", F.lit(0).alias("depth"))
    depths = level
    for d in range(1, tree.getMaxDepth() + 1):
        kids = (level.join(nodes, "node_id")
                .select(F.explode(F.array("left", "right")).alias("node_id"))
                .where(F.col("node_id") >= 0).select("node_id", F.lit(d).alias("depth")))
        level = kids
        depths = depths.unionByName(kids)
    inner = F.col("left") >= 0
    return nodes.join(depths, "node_id").select(
        F.col("node_id").cast("int"), F.col("depth").cast("int"),
        F.when(inner, F.col("fi")).cast("int").alias("feature"),
        F.when(inner, F.col("thr")).alias("threshold"),
        F.when(inner, F.col("left")).cast("int").alias("left_child"),
        F.when(inner, F.col("right")).cast("int").alias("right_child"),
        C.category_of(F.col("prediction")).alias("prediction"))


def loss_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objective per iteration of the elastic-net logistic tagger on 4-dimension word vectors."""
    names = C.labelled(listed_locations(spark, base_dir), C.LOCATION).unionByName(
        C.labelled(directory_merchants(spark, base_dir), C.MERCHANT))
    rows = assign_split(token_rows(C.with_tokens(names)), THREE_WAY, 5065)
    train = bounded_for_fitting(rows.where(F.col("split") == "train"), MAX_FITTING_ROWS).orderBy(
        "category", "name").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        require_both_classes(train)
        w2v = Word2Vec(inputCol="terms", outputCol="features", vectorSize=4, minCount=0, seed=SEED).fit(train)
        lr = LogisticRegression(maxIter=10, regParam=0.02, elasticNetParam=0.8).fit(w2v.transform(train))
        history = [(i, float(v)) for i, v in enumerate(lr.summary.objectiveHistory)]
    finally:
        train.unpersist()
    return spark.createDataFrame(history, "iteration int, loss double")


ONE_VS_REST = Recipe("one_vs_rest", "tokens", (("tfidf", 10),), "ovr", {"depth": 5, "seed": 1})


def _one_vs_rest(spark: SparkSession, base_dir: str) -> DataFrame:
    names = downsample(wide_corpus(spark, base_dir), {C.LOCATION: 0.12}, SEED)
    rows = assign_split(token_rows(C.with_tokens(names.withColumn("label", C.label_of(F.col("category"))))),
                        STRATIFIED, SEED)
    model = fit_split(ONE_VS_REST, rows, model_path_for(spark, base_dir, ONE_VS_REST.name))
    return score(model, rows, ["name", "category", "split"])


def one_vs_rest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out names predicted by one decision tree per class; no probability is given."""
    return _one_vs_rest(spark, base_dir).where(F.col("split") == "test").select("name", "category", "prediction")


def train_one_vs_rest_tagger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy per split of the one-vs-rest tagger."""
    return accuracy_by(_one_vs_rest(spark, base_dir), "split", weight=None)


BOOSTED_10 = Recipe("boosted_wide", "tokens", (("tfidf", 10),), "gbt", {"rounds": 10})


def train_boosted_tagger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy per split of boosted trees on 10-bucket TF-IDF of all name sources, stratified 80/20."""
    names = wide_corpus(spark, base_dir).withColumn("label", C.label_of(F.col("category")))
    rows = assign_split(token_rows(C.with_tokens(names)), STRATIFIED, SEED)
    model = fit_split(BOOSTED_10, rows, model_path_for(spark, base_dir, BOOSTED_10.name))
    return accuracy_by(score(model, rows, ["split", "category"]), "split", weight=None)


def fit_line_tree(lines: DataFrame, terms: str = "tokens") -> list:
    """Fitted stages of a tree on 100-bucket TF-IDF of labelled lines, frequencies from location lines only."""
    htf, idf = background_idf_model(lines, terms=terms)
    tree = DecisionTreeClassifier(featuresCol="tfidf", labelCol="label", seed=1).fit(idf.transform(htf.transform(lines)))
    return [htf, idf, tree]


def train_location_idf_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training accuracy per category of a tree on 100-bucket TF-IDF fitted on location lines."""
    lines = location_and_merchant_lines(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = PipelineModel(stages=fit_line_tree(lines))
        model.write().overwrite().save(model_path_for(spark, base_dir, "location-idf-tree"))
        scored = model.transform(lines).select("category", C.category_of(F.col("prediction")).alias("prediction"))
        acc = accuracy_by(scored, "category", weight=None).collect()
    finally:
        lines.unpersist()
    return spark.createDataFrame([(r["category"], r["rows"], r["correct"], r["accuracy"]) for r in acc],
                                 "category string, lines bigint, correct bigint, accuracy double")


def train_naive_bayes_tagger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes on clipped min-max scaled 5-dimension word vectors of distinct gram rows."""
    names = C.labelled_names(listed_locations(spark, base_dir), directory_merchants(spark, base_dir))
    grams = C.distinct_name_grams(C.name_grams(names))
    rows = assign_split(grams.withColumn("category", C.category_of(F.col("label"))), THREE_WAY, 5065,
                        key=F.array_join("terms", " "))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = bounded_for_fitting(rows.where(F.col("split") == "train"), MAX_FITTING_ROWS,
                                    key=F.array_join("terms", " ")).orderBy("label", "terms")
        require_both_classes(train)
        w2v = Word2Vec(inputCol="terms", outputCol="w2v", vectorSize=5, minCount=0, seed=SEED).fit(train)
        scaler = MinMaxScaler(inputCol="w2v", outputCol="scaled").fit(w2v.transform(train))

        def featurize(df: DataFrame) -> DataFrame:
            return scaler.transform(w2v.transform(df)).withColumn("features", clip_unit("scaled"))

        nb = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(featurize(train))
        scored = nb.transform(featurize(rows)).select(
            "split", "category", C.category_of(F.col("prediction")).alias("prediction"))
        acc = accuracy_by(scored, "split", weight=None).collect()
    finally:
        rows.unpersist()
    return spark.createDataFrame([(r["split"], r["rows"], r["accuracy"]) for r in acc],
                                 "split string, rows bigint, accuracy double")


def train_single_class_tagger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit a logistic tagger on each class alone and report why the result is unusable.

    With one class the fitted intercept runs to infinity and every prediction
    is that class, so the tagger pipelines refuse such input; this job shows
    it per class: rows, the distinct labels seen, the intercept and whether a
    usable model resulted.
    """
    names = C.labelled(listed_locations(spark, base_dir), C.LOCATION).unionByName(
        C.labelled(directory_merchants(spark, base_dir), C.MERCHANT))
    rows = token_rows(C.with_tokens(names))
    out = []
    for category in C.CATEGORIES:
        part = rows.where(F.col("category") == category)
        w2v = Word2Vec(inputCol="terms", outputCol="features", vectorSize=3, minCount=0, seed=SEED).fit(
            bounded_for_fitting(part, MAX_FITTING_ROWS))
        feats = w2v.transform(part)
        stats = feats.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("k")).first()
        lr = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(feats)
        intercept = float(lr.intercept)
        out.append((category, int(stats["n"]), int(stats["k"]), intercept,
                    bool(stats["k"] >= 2 and math.isfinite(intercept))))
    schema = T.StructType([T.StructField("category", T.StringType()), T.StructField("rows", T.LongType()),
                           T.StructField("classes", T.LongType()), T.StructField("intercept", T.DoubleType()),
                           T.StructField("usable", T.BooleanType())])
    return spark.createDataFrame(out, schema)
