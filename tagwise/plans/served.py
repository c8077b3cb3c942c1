"""The served tagger: training, saving, and extraction over the search log.

Training follows the served program: locations from all place lists and the
listing addresses, merchants from the listing names, four copies of every
location, a unigram row and a bigram row per name copy, mean word vectors
(size 10, window 1) then 20-bucket TF-IDF, and a random forest of 10 trees of
depth 10. Names are split 90/10 *before* any copying or fitting, so no test
name has a copy or a fitted statistic in training.

Extraction loads the saved ``PipelineModel`` once per job, works on distinct
query texts (see :mod:`tagwise.operators.extraction`) and scores frequent grams once.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.util import JavaMLReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators import corpus as C
from tagwise.operators import render as R
from tagwise.operators.candidates import distinct_query_grams
from tagwise.operators.evaluation import accuracy_by
from tagwise.operators.extraction import extract, extract_arrays
from tagwise.operators.models import (
    MAX_FITTING_ROWS, SEED, Recipe, build_pipeline, repeated_gram_scorer, require_both_classes, score)
from tagwise.operators.sampling import HOLDOUT, assign_split, sorted_for_fitting
from tagwise.plans.inputs import load
from tagwise.session import checkpoint_dir, content_tag, work_path
from tagwise.sources.files import read_name_csv, read_text_lines
from tagwise.sources.tables import read_table, table_path

SERVED = Recipe("served", "grams", (("w2v", 10), ("tfidf", 20)), "rf", {"trees": 10, "depth": 10})


def split_corpus(place_lists: DataFrame, deal_listings: DataFrame, seed: int = SEED) -> DataFrame:
    """The served corpus with each name's split (90/10 by normalized name)."""
    corpus = C.labelled_names(C.location_gazetteer(place_lists, deal_listings),
                              C.stack_columns(deal_listings, ["name"]).distinct())
    return assign_split(corpus, HOLDOUT, seed)


def row_form(split: DataFrame, form: str, max_words: int = 2) -> DataFrame:
    """Training rows of a recipe: gram rows (two per name), phrase rows (one per length) or token rows (one per name)."""
    if form == "phrases":
        return C.name_phrases(split, max_words, keep=("split",))
    if form == "grams":
        return C.name_grams(split, keep=("split",))
    return split.select("name", "category", "split", F.lit(0).alias("n"),
                        F.col("tokens").alias("terms"), "label")


def training_rows(rows: DataFrame, max_rows: int = MAX_FITTING_ROWS) -> DataFrame:
    """Train rows with the four location copies made, sorted so fitting is reproducible, and persisted.

    A larger corpus gives about ``max_rows`` rows, chosen by a seeded hash of the name.
    """
    train = sorted_for_fitting(C.oversample(rows.where(F.col("split") == "train")), max_rows,
                               "category", "name", "n", "copy").persist(StorageLevel.MEMORY_AND_DISK)
    require_both_classes(train)
    return train


def fit_recipe(recipe: Recipe, train: DataFrame, model_path: str | None = None,
               seed: int = SEED) -> PipelineModel:
    """Fit a recipe's pipeline on training rows and save it, overwriting the path."""
    model = build_pipeline(recipe, seed).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def evaluate(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Accuracy per split, each location row counted four times."""
    scored = score(model, rows.withColumn("w", C.copy_weight()), ["split", "category", "w"])
    return accuracy_by(scored, "split").orderBy("split")


def train_served_tagger(spark: SparkSession, place_lists_path: str, deal_listings_path: str,
                        model_path: str, accuracy_path: str | None = None, seed: int = SEED) -> DataFrame:
    """Train and save the served tagger; return (and optionally write) accuracy per split."""
    return train_on_names(read_table(spark, place_lists_path, "place_lists"),
                          read_table(spark, deal_listings_path, "deal_listings"), model_path, accuracy_path, seed)


def train_tagger_from_csv(spark: SparkSession, place_files: dict[str, str], listings_file: str, model_path: str,
                          accuracy_path: str | None = None, multi_line: bool = False, seed: int = SEED) -> DataFrame:
    """Train and save the served tagger from CSV name lists; return accuracy per split.

    ``place_files`` maps each file of places to the header of the column that
    holds them; the listings file has a merchant name and the two address
    columns. ``multi_line`` is for values that hold line breaks.
    """
    places = [read_name_csv(spark, path, [column], multi_line).select(F.col(f"`{column}`").alias("place"))
              for path, column in place_files.items()]
    listings = read_name_csv(spark, listings_file, ["name", C.LISTING_CITY, C.LISTING_LOCALITY], multi_line)
    return train_on_names(reduce(DataFrame.unionByName, places), listings, model_path, accuracy_path, seed)


def train_on_names(places: DataFrame, listings: DataFrame, model_path: str, accuracy_path: str | None = None,
                   seed: int = SEED) -> DataFrame:
    """Train and save the served tagger on tables of places and listings; return accuracy per split."""
    spark = places.sparkSession
    checkpoint_dir(spark)
    rows = row_form(split_corpus(places, listings, seed), SERVED.rows)
    train = training_rows(rows)
    try:
        model = fit_recipe(SERVED, train, model_path, seed)
        result = evaluate(model, rows)
        if accuracy_path:
            result.write.mode("overwrite").parquet(accuracy_path)
            result = spark.read.parquet(accuracy_path)
        else:
            result = spark.createDataFrame(result.collect(), result.schema)
    finally:
        train.unpersist()
    return result


def extract_entities_to(spark: SparkSession, search_lines_path: str, model_path: str,
                        output_path: str, policy: str = "gram_order", min_tokens: int = 1,
                        bridge: bool = True) -> DataFrame:
    """Load the saved tagger once, extract entities of every line, write them and return the table."""
    model = PipelineModel.load(model_path)
    lines = read_table(spark, search_lines_path, "search_lines")
    entities = extract(lines, repeated_gram_scorer(model), policy=policy, min_tokens=min_tokens, bridge=bridge)
    entities.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def extract_entities_from_text(spark: SparkSession, text_path: str, model_path: str, output_path: str,
                               policy: str = "gram_order", min_tokens: int = 1) -> DataFrame:
    """Entities of a text file of queries, one per line, written as a table and returned.

    ``line, occurrences, category, name, probability``: equal lines are tagged
    once, with the number of times they stand in the file.
    """
    lines = read_text_lines(spark, text_path).groupBy("value").agg(F.count("*").alias("occurrences"))
    keyed = lines.select(F.struct("value", "occurrences").alias("line"), F.col("value").alias("query"))
    found = extract(keyed, repeated_gram_scorer(PipelineModel.load(model_path)), policy=policy, id_col="line", min_tokens=min_tokens)
    found.select(F.col("line.value").alias("line"), "line.occurrences", "category", "name", "probability").write.mode(
        "overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables. A model is saved under the shared working folder,
# named after the tables it was trained on as they are now, and reused by later
# jobs of the same process until one of these tables changes.

_MODELS: set[str] = set()


def model_tag(base_dir: str) -> str:
    """A short stable tag of an input folder, naming what jobs write for it."""
    return hashlib.sha1(base_dir.encode()).hexdigest()[:10]


def input_tag(spark: SparkSession, base_dir: str, *tables: str) -> str:
    """A short tag of some tables of a folder that changes with their content."""
    return content_tag(spark, *[table_path(base_dir, t) for t in tables])


def _model_path(spark: SparkSession, base_dir: str, name: str) -> str:
    return work_path(spark, "models", f"{name}-{input_tag(spark, base_dir, 'place_lists', 'deal_listings')}")


def served_model_path(spark: SparkSession, base_dir: str) -> str:
    """Path of the served model for a folder, training it on first use and when its tables have changed."""
    path = _model_path(spark, base_dir, SERVED.name)
    if path not in _MODELS:
        train_served_tagger(spark, table_path(base_dir, "place_lists"), table_path(base_dir, "deal_listings"), path)
        _MODELS.add(path)
    return path


def served_model(spark: SparkSession, base_dir: str) -> PipelineModel:
    return PipelineModel.load(served_model_path(spark, base_dir))


def train_served_tagger_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the served tagger on a folder's tables, save it, and report accuracy per split."""
    path = _model_path(spark, base_dir, SERVED.name)
    result = train_served_tagger(spark, table_path(base_dir, "place_lists"),
                                 table_path(base_dir, "deal_listings"), path,
                                 work_path(spark, "tables", f"served-accuracy-{model_tag(base_dir)}"))
    _MODELS.add(path)
    return result


def extract_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """At most one location and one merchant for every search line, with the saved tagger."""
    return extract_entities_to(spark, table_path(base_dir, "search_lines"), served_model_path(spark, base_dir),
                               work_path(spark, "tables", f"entities-{model_tag(base_dir)}"))


def _entity_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    model = served_model(spark, base_dir)
    return extract_arrays(load(spark, base_dir, "search_lines"), repeated_gram_scorer(model))


def extract_entity_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """One JSON slot per category for every search line, from the saved tagger."""
    return _entity_arrays(spark, base_dir).select("line_id", *R.entity_slot_columns(F.col("entities")))


def describe_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entity found in the search log as a readable sentence."""
    return R.entity_sentences(extract_entities(spark, base_dir), "line_id")


def extract_adjacent_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities of every search line from words that stand next to each other in the text.

    A removed stop word does not join its neighbours, so ``pizza in saket`` has
    the candidates ``pizza`` and ``saket`` only.
    """
    return extract_entities_to(spark, table_path(base_dir, "search_lines"), served_model_path(spark, base_dir),
                               work_path(spark, "tables", f"adjacent-entities-{model_tag(base_dir)}"), bridge=False)


def extract_by_char_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities preferring the longest candidate text, from multi-word lines only."""
    model = served_model(spark, base_dir)
    return extract(load(spark, base_dir, "search_lines"), repeated_gram_scorer(model), policy="char_length",
                   min_tokens=2)


def score_line_grams(spark: SparkSession, base_dir: str, model: PipelineModel) -> DataFrame:
    """Every distinct gram of every multi-word line with the model's class and probability.

    Frequent grams are scored once and looked up, so neither lines nor grams are moved.
    """
    return repeated_gram_scorer(model)(distinct_query_grams(load(spark, base_dir, "search_lines")))


def score_query_grams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every distinct gram of multi-word search lines with the saved tagger."""
    return score_line_grams(spark, base_dir, served_model(spark, base_dir))


def reload_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the served model again (overwriting), load it in a new session and score the search grams."""
    original = served_model(spark, base_dir)
    path = work_path(spark, "models", f"served-reloaded-{model_tag(base_dir)}")
    original.write().overwrite().save(path)
    fresh = spark.newSession()
    return score_line_grams(fresh, base_dir, JavaMLReader(PipelineModel).session(fresh).load(path))


def _held_out_scores(spark: SparkSession, base_dir: str, model: PipelineModel) -> DataFrame:
    places, listings = load(spark, base_dir, "place_lists"), load(spark, base_dir, "deal_listings")
    rows = row_form(split_corpus(places, listings), "grams").where(F.col("split") == "test")
    scored = score(model, rows, ["name", "category", "n"])
    copies = F.explode(F.sequence(F.lit(1), C.copy_weight().cast("int")))
    return scored.select("name", "category", "n", copies.alias("copy"), "prediction", "probability")


def random_forest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The held-out gram rows scored by the served forest, one row per copy."""
    return _held_out_scores(spark, base_dir, served_model(spark, base_dir))


def fit_on_served_split(spark: SparkSession, base_dir: str, recipe: Recipe) -> str:
    """Path of a recipe's model for a folder, fitted on the names the served tagger trains on."""
    path = _model_path(spark, base_dir, recipe.name)
    if path not in _MODELS:
        places, listings = load(spark, base_dir, "place_lists"), load(spark, base_dir, "deal_listings")
        train = training_rows(row_form(split_corpus(places, listings), recipe.rows, recipe.max_words))
        try:
            fit_recipe(recipe, train, path)
        finally:
            train.unpersist()
        _MODELS.add(path)
    return path


BOOSTED_20 = Recipe("boosted_20", "grams", SERVED.features, "gbt", {"rounds": 20})
TFIDF_BOOSTED_20 = Recipe("tfidf20_boosted", "tokens", (("tfidf", 20),), "gbt", {"rounds": 10})
W2V_BOOSTED = Recipe("w2v_boosted", "grams", (("w2v", 10),), "gbt", {"rounds": 20})


def boosted_tree_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out gram rows scored by boosted trees (20 rounds) on the served features."""
    return _held_out_scores(spark, base_dir, PipelineModel.load(fit_on_served_split(spark, base_dir, BOOSTED_20)))


def score_query_grams_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search grams scored by a saved boosted-tree tagger on 20-bucket TF-IDF of token rows."""
    return score_line_grams(spark, base_dir,
                            PipelineModel.load(fit_on_served_split(spark, base_dir, TFIDF_BOOSTED_20)))


def score_query_grams_w2v(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search grams scored by a saved boosted-tree tagger on mean word vectors alone."""
    return score_line_grams(spark, base_dir,
                            PipelineModel.load(fit_on_served_split(spark, base_dir, W2V_BOOSTED)))


TERM_COUNTS = Recipe("term_counts_boosted", "grams", (("w2v", 10), ("tf", 20)), "gbt", {"rounds": 10}, w2v_window=5)


def train_term_count_tagger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save boosted trees on word vectors and unweighted term counts; accuracy per split."""
    model = PipelineModel.load(fit_on_served_split(spark, base_dir, TERM_COUNTS))
    places, listings = load(spark, base_dir, "place_lists"), load(spark, base_dir, "deal_listings")
    return evaluate(model, row_form(split_corpus(places, listings), TERM_COUNTS.rows))
