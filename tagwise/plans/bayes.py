"""Jobs of the closed-form naive Bayes tagger: fit, inspect, evaluate and extract.

The training corpus is the gram rows of the served corpus (each name's
unigram row and bigram row) with every location row weighted four times, the
copies oversampling would make.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators import corpus as C
from tagwise.operators import naive_bayes as NB
from tagwise.operators.candidates import query_candidates as candidates_of
from tagwise.operators.evaluation import accuracy as accuracy_of
from tagwise.operators.evaluation import area_under_roc as auc_of
from tagwise.operators.evaluation import class_counts as counts_of
from tagwise.operators.evaluation import roc_curve as roc_of
from tagwise.operators.extraction import extract
from tagwise.operators.candidates import LINE_GRAMS_SQL
from tagwise.plans.inputs import load, served_corpus
from tagwise.session import stored

_ROW = ["name", "category", "n"]


def gram_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gram rows of the served corpus with their copy weight ``w``."""
    return C.name_grams(served_corpus(spark, base_dir)).withColumn("w", C.copy_weight())


def fit_tagger(spark: SparkSession, base_dir: str) -> NB.NaiveBayesModel:
    return NB.fit(gram_corpus(spark, base_dir))


def naive_bayes_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prior and smoothed log weight of every vocabulary term in each class."""
    return NB.weights_table(fit_tagger(spark, base_dir))


def scored_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gram row of the corpus with its naive Bayes prediction."""
    rows = gram_corpus(spark, base_dir)
    return NB.score_documents(rows, NB.fit(rows), _ROW)


def training_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the tagger on its own training corpus, copies counted."""
    return accuracy_of(scored_corpus(spark, base_dir))


def class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion-matrix margins of the tagger on its training corpus."""
    return counts_of(scored_corpus(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of the merchant probability over the training corpus."""
    return roc_of(scored_corpus(spark, base_dir))


def area_under_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact trapezoid area under the ROC curve over the training corpus."""
    return auc_of(scored_corpus(spark, base_dir))


def misclassified_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location gram rows the tagger predicts as merchants."""
    scored = scored_corpus(spark, base_dir)
    return scored.where((F.col("category") == C.LOCATION) & (F.col("prediction") == C.MERCHANT)).select(
        "name", "n", "terms")


def naive_bayes_candidate_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate gram of every search line, classified as a one-gram document."""
    model = fit_tagger(spark, base_dir)
    cands = candidates_of(load(spark, base_dir, "search_lines"))
    return NB.score_grams(cands, model).select("line_id", "gram", "n", "pos", "category", "probability")


def thresholded_predictions(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Each candidate re-decided by comparing its merchant probability with a threshold."""
    model = fit_tagger(spark, base_dir)
    cands = candidates_of(load(spark, base_dir, "search_lines"))
    scored = NB.score_grams(cands, model)
    return scored.select("line_id", "gram", "n", "merchant_probability",
                         F.when(F.col("merchant_probability") > F.lit(threshold), F.lit(C.MERCHANT))
                         .otherwise(F.lit(C.LOCATION)).alias("prediction"))


def bayes_scorer(model: NB.NaiveBayesModel):
    return lambda cands: NB.score_grams(cands, model)


def extract_entities_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """At most one location and one merchant per search line, with the naive Bayes tagger, written as a table."""
    model = fit_tagger(spark, base_dir)
    return stored(extract(load(spark, base_dir, "search_lines"), bayes_scorer(model)), "naive-bayes-entities")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

NB_MODEL_SQL = f"""
    rows AS (SELECT *, CASE WHEN category = 'location' THEN 4.0 ELSE 1.0 END AS w FROM ({C.NAME_GRAMS_BODY_SQL})),
    tc AS (SELECT term, sum(CASE WHEN category = 'location' THEN w ELSE 0 END) AS c_loc,
                  sum(CASE WHEN category = 'merchant' THEN w ELSE 0 END) AS c_mer
           FROM (SELECT category, w, unnest(terms) AS term FROM rows) GROUP BY term),
    tot AS (SELECT count(*) AS v, sum(c_loc) AS t_loc, sum(c_mer) AS t_mer FROM tc),
    pri AS (SELECT ln((sum(CASE WHEN category = 'location' THEN w ELSE 0 END) + 1) / (sum(w) + 2)) AS p_loc,
                   ln((sum(CASE WHEN category = 'merchant' THEN w ELSE 0 END) + 1) / (sum(w) + 2)) AS p_mer
            FROM rows),
    wt AS (SELECT term, ln((c_loc + 1) / (t_loc + v)) AS w_loc, ln((c_mer + 1) / (t_mer + v)) AS w_mer
           FROM tc, tot)"""

NAIVE_BAYES_WEIGHTS_SQL = f"""
WITH {NB_MODEL_SQL}
SELECT 'location' AS category, term, p_loc AS prior, w_loc AS weight FROM wt, pri
UNION ALL
SELECT 'merchant', term, p_mer, w_mer FROM wt, pri
"""

NB_SCORED_CORPUS_SQL = f"""
    {NB_MODEL_SQL},
    ex AS (SELECT name, category, n, unnest(terms) AS term FROM rows),
    sums AS (SELECT name, category, n, sum(w_loc) AS a, sum(w_mer) AS b
             FROM ex LEFT JOIN wt USING (term) GROUP BY name, category, n),
    sc AS (SELECT r.name, r.category, r.n, r.terms, r.w,
                  pri.p_loc + coalesce(s.a, 0) AS s_loc, pri.p_mer + coalesce(s.b, 0) AS s_mer
           FROM rows r LEFT JOIN sums s USING (name, category, n), pri),
    pr AS (SELECT *, CASE WHEN s_mer > s_loc THEN 'merchant' ELSE 'location' END AS prediction,
                  round(1.0 / (1.0 + exp(s_loc - s_mer)), 6) AS p FROM sc)"""

TRAINING_ACCURACY_SQL = f"""
WITH {NB_SCORED_CORPUS_SQL}
SELECT CAST(sum(w) AS BIGINT) AS rows, CAST(sum(CASE WHEN prediction = category THEN w ELSE 0 END) AS BIGINT) AS correct,
       sum(CASE WHEN prediction = category THEN w ELSE 0 END) / sum(w) AS accuracy
FROM pr
"""

CLASS_COUNTS_SQL = f"""
WITH {NB_SCORED_CORPUS_SQL}
SELECT c.category,
       CAST((SELECT coalesce(sum(w), 0) FROM pr WHERE pr.category = c.category) AS BIGINT) AS actual,
       CAST((SELECT coalesce(sum(w), 0) FROM pr WHERE pr.prediction = c.category) AS BIGINT) AS predicted,
       CAST((SELECT coalesce(sum(w), 0) FROM pr WHERE pr.category = c.category AND pr.prediction = c.category)
            AS BIGINT) AS correct
FROM (VALUES ('location'), ('merchant')) c(category)
"""

ROC_POINTS_SQL = f"""
    {NB_SCORED_CORPUS_SQL},
    g AS (SELECT p AS threshold, sum(CASE WHEN category = 'merchant' THEN w ELSE 0 END) AS pos,
                 sum(CASE WHEN category = 'location' THEN w ELSE 0 END) AS neg FROM pr GROUP BY p),
    cum AS (SELECT threshold, pos, neg,
                   sum(pos) OVER (ORDER BY threshold DESC) AS pos_ge,
                   sum(neg) OVER (ORDER BY threshold DESC) AS neg_ge FROM g),
    rtot AS (SELECT sum(pos) AS tp, sum(neg) AS tn FROM g)"""

ROC_CURVE_SQL = f"""
WITH {ROC_POINTS_SQL}
SELECT threshold, neg_ge / tn AS fpr, pos_ge / tp AS tpr FROM cum, rtot
"""

AREA_UNDER_ROC_SQL = f"""
WITH {ROC_POINTS_SQL},
    pts AS (SELECT neg_ge / tn AS fpr, pos_ge / tp AS tpr, threshold FROM cum, rtot
            UNION ALL SELECT 0.0, 0.0, 2.0 UNION ALL SELECT 1.0, 1.0, -1.0),
    seg AS (SELECT fpr - lag(fpr) OVER (ORDER BY threshold DESC) AS dx,
                   (tpr + lag(tpr) OVER (ORDER BY threshold DESC)) / 2 AS h FROM pts)
SELECT sum(dx * h) AS area_under_roc FROM seg WHERE dx IS NOT NULL
"""

MISCLASSIFIED_LOCATIONS_SQL = f"""
WITH {NB_SCORED_CORPUS_SQL}
SELECT name, n, terms FROM pr WHERE category = 'location' AND prediction = 'merchant'
"""

NB_CANDIDATE_SCORES_SQL = f"""
    {NB_MODEL_SQL},
    cands AS ({LINE_GRAMS_SQL}),
    sc AS (SELECT c.*, pri.p_loc + coalesce(wt.w_loc, 0) AS s_loc, pri.p_mer + coalesce(wt.w_mer, 0) AS s_mer
           FROM cands c LEFT JOIN wt ON c.gram = wt.term, pri),
    pr AS (SELECT *, CASE WHEN s_mer > s_loc THEN 'merchant' ELSE 'location' END AS category,
                  round(CASE WHEN s_mer > s_loc THEN 1.0 / (1.0 + exp(s_loc - s_mer))
                             ELSE 1.0 - 1.0 / (1.0 + exp(s_loc - s_mer)) END, 6) AS probability,
                  round(1.0 / (1.0 + exp(s_loc - s_mer)), 6) AS merchant_probability
           FROM sc)"""

NAIVE_BAYES_CANDIDATE_SCORES_SQL = f"""
WITH {NB_CANDIDATE_SCORES_SQL}
SELECT line_id, gram, n, pos, category, probability FROM pr
"""

THRESHOLDED_PREDICTIONS_SQL = f"""
WITH {NB_CANDIDATE_SCORES_SQL}
SELECT line_id, gram, n, merchant_probability,
       CASE WHEN merchant_probability > 0.5 THEN 'merchant' ELSE 'location' END AS prediction FROM pr
"""

EXTRACT_ENTITIES_NAIVE_BAYES_SQL = f"""
WITH {NB_CANDIDATE_SCORES_SQL}
SELECT line_id, category, gram AS name, probability FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id, category ORDER BY n DESC, probability DESC, pos, gram) AS r
    FROM pr WHERE probability >= 0.7)
WHERE r = 1
"""
