"""Feature tables of the name corpus, as rows a person or a SQL engine can read.

Vectors become ``(row, bucket, value)`` rows and arrays of doubles. Hashing is
Spark ML's ``HashingTF`` (MurmurHash3 x86 32-bit of the UTF-8 bytes, seed 42,
non-negative modulo), so these tables agree with what the fitted pipelines see.
The bucket sizes used here are small (10 to 100), so vectors are expanded
densely; inverse document frequencies come from ``IDF`` models whose vectors
have one entry per bucket.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF, MinMaxScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators import corpus as C
from tagwise.plans.inputs import load, served_corpus

_GRAM_ROW = ["name", "category", "n"]


def hashed(df: DataFrame, size: int, terms: str = "terms", out: str = "tf") -> DataFrame:
    return HashingTF(inputCol=terms, outputCol=out, numFeatures=size).transform(df)


def vector_rows(df: DataFrame, vec: str, keep: list[str], value: str, nonzero: bool = True) -> DataFrame:
    """One row per kept column set and vector position: ``bucket`` and ``value``."""
    exploded = df.select(*keep, F.posexplode(vector_to_array(F.col(vec))).alias("bucket", value))
    return exploded.where(F.col(value) != 0.0) if nonzero else exploded


def gram_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.name_grams(served_corpus(spark, base_dir))


def oversampled_gram_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.oversample(gram_rows(spark, base_dir))


def hashed_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms of every gram row counted in 20 hash buckets."""
    tf = hashed(gram_rows(spark, base_dir), 20)
    return vector_rows(tf, "tf", _GRAM_ROW, "count")


def _idf_values(fit_rows: DataFrame, size: int) -> list[float]:
    """The fitted inverse document frequencies, one per bucket (a vector of ``size`` numbers)."""
    model = IDF(inputCol="tf", outputCol="tfidf").fit(hashed(fit_rows, size))
    return [float(x) for x in model.idf.toArray()]


def tf_idf_rows(spark: SparkSession, base_dir: str, size: int = 20) -> DataFrame:
    """``name, category, n, bucket, idf, weight`` for every non-empty bucket of every gram row."""
    idf = _idf_values(oversampled_gram_rows(spark, base_dir), size)
    counts = vector_rows(hashed(gram_rows(spark, base_dir), size), "tf", _GRAM_ROW, "count")
    idf_of = F.get(F.array(*[F.lit(v) for v in idf]), F.col("bucket"))
    return counts.select(*_GRAM_ROW, "bucket", idf_of.alias("idf"), (F.col("count") * idf_of).alias("weight"))


def tf_idf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """20-bucket term counts weighted by IDF fitted on the oversampled gram corpus."""
    return tf_idf_rows(spark, base_dir)


def count_vectors(spark: SparkSession, base_dir: str, max_terms: int | None = None) -> DataFrame:
    """Exact term counts of each name over the learned vocabulary.

    The vocabulary is every distinct token. With ``max_terms`` it is cut to the
    most frequent ones, by total count over the oversampled corpus.
    """
    corpus = served_corpus(spark, base_dir)
    per_name = (corpus.select("name", "category", C.copy_weight().alias("w"), F.explode("tokens").alias("term"))
                .groupBy("name", "category", "term")
                .agg(F.count(F.lit(1)).alias("count"), F.first("w").alias("w")))
    if max_terms is not None:
        totals = per_name.groupBy("term").agg(F.sum(F.col("count") * F.col("w")).alias("total"))
        vocab = totals.orderBy(F.col("total").desc(), "term").limit(max_terms).select("term")
        per_name = per_name.join(F.broadcast(vocab), "term")
    return per_name.select("name", "category", "term", F.col("count").cast("bigint").alias("count"))


def frequent_count_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts of each name over the 262,144 most frequent tokens, as a fixed-width model needs them."""
    return count_vectors(spark, base_dir, 1 << 18)


def per_class_idf(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Each label's own inverse document frequency per hash bucket, over the oversampled token rows."""
    corpus = served_corpus(spark, base_dir).withColumn("w", C.copy_weight())
    tf = hashed(corpus, size, terms="tokens")
    present = vector_rows(tf, "tf", ["label", "w"], "count").groupBy("label", "bucket").agg(
        F.sum("w").alias("df"))
    rows = corpus.groupBy("label").agg(F.sum("w").alias("rows"))
    grid = rows.select("label", "rows", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("bucket"))
    joined = grid.join(present, ["label", "bucket"], "left").fillna(0.0, ["df"])
    return joined.select("label", "bucket", F.col("rows").cast("bigint").alias("rows"),
                         F.col("df").cast("bigint").alias("df"),
                         F.log((F.col("rows") + 1) / (F.col("df") + 1)).alias("idf"))


def location_and_merchant_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-null place line (repeats kept, label 0) and directory line (label 1), with tokens."""
    places = C.place_names(load(spark, base_dir, "place_lists"))
    merchants = C.stack_columns(load(spark, base_dir, "merchant_directory"), ["name"])
    lines = C.labelled(places, C.LOCATION).unionByName(C.labelled(merchants, C.MERCHANT))
    return C.with_tokens(lines)


def background_idf_model(lines: DataFrame, size: int = 100, terms: str = "tokens"):
    """HashingTF and an IDF fitted on location lines only."""
    htf = HashingTF(inputCol=terms, outputCol="tf", numFeatures=size)
    idf = IDF(inputCol="tf", outputCol="tfidf").fit(htf.transform(lines.where(F.col("category") == C.LOCATION)))
    return htf, idf


def location_background_idf(spark: SparkSession, base_dir: str, size: int = 100) -> DataFrame:
    """Per category and bucket: token totals weighted by IDF fitted on location lines only."""
    lines = location_and_merchant_lines(spark, base_dir)
    htf, idf = background_idf_model(lines, size)
    idf_of = F.get(F.array(*[F.lit(float(v)) for v in idf.idf.toArray()]), F.col("bucket"))
    counts = vector_rows(htf.transform(lines), "tf", ["category"], "count")
    agg = counts.groupBy("category", "bucket").agg(F.sum("count").alias("tokens"))
    return agg.select("category", "bucket", F.col("tokens").cast("bigint").alias("tokens"), idf_of.alias("idf"),
                      (F.col("tokens") * idf_of).alias("weight"))


def _tf_idf_vectors(spark: SparkSession, base_dir: str, size: int = 20) -> DataFrame:
    htf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=size)
    idf = IDF(inputCol="tf", outputCol="tfidf").fit(htf.transform(oversampled_gram_rows(spark, base_dir)))
    return idf.transform(htf.transform(gram_rows(spark, base_dir)))


def min_max_scaled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dimension of the 20-bucket TF-IDF vectors rescaled to [0, 1] over all gram rows."""
    vecs = _tf_idf_vectors(spark, base_dir)
    scaled = MinMaxScaler(inputCol="tfidf", outputCol="scaled").fit(vecs).transform(vecs)
    return vector_rows(scaled, "scaled", _GRAM_ROW, "value", nonzero=False)


def selected_dimensions(spark: SparkSession, base_dir: str, indices: tuple[int, ...] = tuple(range(10))) -> DataFrame:
    """TF-IDF rows of the chosen buckets, renumbered by their position in ``indices``."""
    rows = tf_idf_rows(spark, base_dir)
    position = F.array_position(F.array(*[F.lit(i) for i in indices]), F.col("bucket")) - 1
    return rows.where(F.col("bucket").isin(*indices)).select(
        *_GRAM_ROW, position.cast("int").alias("dimension"), "weight")


def clip_unit(vec: str) -> F.Column:
    """Clip every value of a vector column to [0, 1]."""
    return array_to_vector(F.transform(vector_to_array(F.col(vec)),
                                       lambda x: F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))))
