"""Names of the gazetteers found word for word in search lines, and the deals behind them.

The learned tagger guesses; these jobs look up. Names and queries are compared
as lower-cased words, so case and white space do not matter. Every distinct
query is looked up once, however often it was typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.functions.text import drop_stop_words, normalized_key, sql_content_tokens, sql_normalized_key, sql_tokens, tokens
from tagwise.operators import corpus as C
from tagwise.operators.joins import own_exchange
from tagwise.plans.inputs import load
from tagwise.session import stored


def known_names(locations: DataFrame, merchants: DataFrame) -> DataFrame:
    """``category, name, words``: distinct names of two lists with a ``name`` column, as words joined by one space.

    Names without a letter or digit, or of stop words only, are left out: they would be found in most queries.
    """
    rows = C.labelled(locations, C.LOCATION).unionByName(C.labelled(merchants, C.MERCHANT))
    words = tokens(F.col("name"))
    telling = F.col("name").rlike(r"[\p{L}\p{Nd}]") & (F.size(drop_stop_words(words)) > 0)
    return rows.where(telling).select("category", F.array_join(words, " ").alias("name"), F.size(words).alias("words")).distinct()


def _query_key(text: Column) -> Column:
    """A short key of the query's words: pasted lines are long, and every run of their words carries the key."""
    return F.md5(normalized_key(text))


def _runs(said: Column, n: int) -> Column:
    """Every run of ``n`` words, joined by one space, with the place of its first word."""
    whole = F.slice(said, 1, F.greatest(F.size(said) - (n - 1), F.lit(0)))
    return F.transform(whole, lambda _, at: F.struct(F.array_join(F.slice(said, at + 1, n), " ").alias("name"), at.alias("start")))


def names_in_queries(queries: DataFrame, names: DataFrame) -> DataFrame:
    """``key`` and a struct ``name, words, start`` for each category: the longest name in each distinct query, then the first.

    ``queries`` has a ``query`` column, ``names`` comes from :func:`known_names`.
    Runs of words are built only in lengths that some name has, and meet the
    names in an equality join. Queries without a name give no row.
    """
    lengths = [r["words"] for r in names.select("words").distinct().collect()]
    asked = queries.select(_query_key(F.col("query")).alias("key"), tokens(F.col("query")).alias("said")).where(
        F.size("said") > 0).dropDuplicates(["key"])
    none = F.array().cast("array<struct<name: string, start: int>>")
    found = asked.select("key", F.inline(F.concat(none, *[_runs(F.col("said"), n) for n in lengths]))).join(names, "name")
    best = F.struct("words", (-F.col("start")).alias("back"), "name")
    winners = found.groupBy("key").agg(*[F.max(F.when(F.col("category") == c, best)).alias(c) for c in C.CATEGORIES])
    return winners.select("key", *[
        F.when(F.col(c).isNotNull(), F.struct(F.col(c)["name"].alias("name"), F.col(c)["words"].alias("words"),
                                              (-F.col(c)["back"]).alias("start"))).alias(c) for c in C.CATEGORIES])


def _gazetteer(spark: SparkSession, base_dir: str) -> DataFrame:
    listings = load(spark, base_dir, "deal_listings")
    return stored(known_names(C.location_gazetteer(load(spark, base_dir, "place_lists"), listings),
                              C.merchant_gazetteer(listings, load(spark, base_dir, "merchant_directory")).select("name")),
                  "known-names")


def _by_line(lines: DataFrame, answers: DataFrame) -> DataFrame:
    """Give every line the answer of its query; the partition of a query typed very often can be split."""
    return lines.select("line_id", _query_key(F.col("query")).alias("key")).join(own_exchange(answers), "key").drop("key")


def find_known_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The longest known merchant and the longest known place in every search line."""
    lines = load(spark, base_dir, "search_lines")
    found = _by_line(lines, names_in_queries(lines, _gazetteer(spark, base_dir)))
    each = F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("hit")) for c in C.CATEGORIES])
    return found.select("line_id", F.inline(each)).where(F.col("hit").isNotNull()).select("line_id", "category", "hit.*")


def listings_by_merchant_and_place(listings: DataFrame) -> DataFrame:
    """``merchant, location, listings, lowest_price`` for each merchant, each place and each merchant in a place.

    An empty merchant or location stands for any. A listing counts once for a
    place that is both its city and its locality. Prices that are null or NaN are left out.
    """
    def written(column: str) -> Column:
        return F.coalesce(normalized_key(F.col(column)), F.lit(""))

    any_or = F.array_distinct(F.array(F.lit(""), written(C.LISTING_CITY), written(C.LISTING_LOCALITY)))
    sides = listings.select(F.array_distinct(F.array(F.lit(""), written("name"))).alias("merchants"), any_or.alias("places"),
                            F.when(~F.isnan("price"), F.col("price")).alias("price"))
    pairs = sides.select(F.explode("merchants").alias("merchant"), "places", "price").select(
        "merchant", F.explode("places").alias("location"), "price")
    return pairs.where("merchant != '' OR location != ''").groupBy("merchant", "location").agg(
        F.count("*").alias("listings"), F.min("price").alias("lowest_price"))


def deals_for_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many listings the merchant of each search has in its place, and the lowest price among them.

    A name that lies inside a longer one of the other category is taken for a part of it: in ``jejom park cafe``
    the place is not meant when that is a merchant.
    """
    lines = load(spark, base_dir, "search_lines")
    found = names_in_queries(lines, _gazetteer(spark, base_dir))

    def apart(own: str, other: str) -> Column:
        a, b = F.col(own), F.col(other)
        inside = (a["words"] < b["words"]) & (a["start"] >= b["start"]) & (
            a["start"] + a["words"] <= b["start"] + b["words"])
        return F.when(F.coalesce(inside, F.lit(False)), "").otherwise(F.coalesce(a["name"], F.lit("")))

    meant = found.select("key", apart(C.MERCHANT, C.LOCATION).alias("merchant"), apart(C.LOCATION, C.MERCHANT).alias("location"))
    offers = listings_by_merchant_and_place(load(spark, base_dir, "deal_listings"))
    answers = meant.join(own_exchange(offers), ["merchant", "location"], "left")
    return _by_line(lines, answers).select(
        "line_id", F.nullif("merchant", F.lit("")).alias("merchant"), F.nullif("location", F.lit("")).alias("location"),
        F.coalesce("listings", F.lit(0)).alias("listings"), "lowest_price")


_FOUND_SQL = f"""
names AS (
  SELECT DISTINCT category, {sql_normalized_key('name')} AS name, len({sql_tokens('name')}) AS words
  FROM (SELECT 'location' AS category, unnest([place]) AS name FROM place_lists
        UNION ALL SELECT 'location', redemptionAddress_city_name FROM deal_listings
        UNION ALL SELECT 'location', redemptionAddress_locality_name FROM deal_listings
        UNION ALL SELECT 'merchant', name FROM deal_listings
        UNION ALL SELECT 'merchant', name FROM merchant_directory)
  WHERE regexp_matches(name, '[\\p{{L}}\\p{{Nd}}]') AND len({sql_content_tokens('name')}) > 0),
queries AS (SELECT DISTINCT query, {sql_tokens('query')} AS said FROM search_lines WHERE query IS NOT NULL),
starts AS (SELECT query, said, unnest(range(0, len(said))) AS start FROM queries),
runs AS (SELECT query, start, array_to_string(said[start + 1:start + n], ' ') AS name
         FROM starts, (SELECT DISTINCT words AS n FROM names) WHERE start + n <= len(said)),
found AS (SELECT query, category, name, words, start FROM runs JOIN names USING (name)
          QUALIFY row_number() OVER (PARTITION BY query, category ORDER BY words DESC, start) = 1)"""

FIND_KNOWN_NAMES_SQL = f"""WITH {_FOUND_SQL}
SELECT line_id, category, name, words, start FROM search_lines JOIN found USING (query)"""

DEALS_FOR_SEARCHES_SQL = f"""WITH {_FOUND_SQL},
sides AS (
  SELECT query, m.name AS m, l.name AS l, m.start AS ms, l.start AS ls, m.start + m.words AS me, l.start + l.words AS le
  FROM (SELECT * FROM found WHERE category = 'merchant') m
  FULL JOIN (SELECT * FROM found WHERE category = 'location') l USING (query)),
meant AS (
  SELECT query, CASE WHEN ms >= ls AND me <= le AND me - ms < le - ls THEN NULL ELSE m END AS merchant,
         CASE WHEN ls >= ms AND le <= me AND le - ls < me - ms THEN NULL ELSE l END AS location
  FROM sides),
offers AS (
  SELECT {sql_normalized_key('name')} AS name, {sql_normalized_key('redemptionAddress_city_name')} AS city,
         {sql_normalized_key('redemptionAddress_locality_name')} AS locality, price FROM deal_listings),
asked AS (SELECT DISTINCT merchant, location FROM meant),
answers AS (
  SELECT a.merchant, a.location, count(o.hit) AS listings, min(o.price) FILTER (NOT isnan(o.price)) AS lowest_price
  FROM asked a LEFT JOIN (SELECT *, 1 AS hit FROM offers) o
    ON (a.merchant IS NULL OR o.name = a.merchant)
   AND (a.location IS NULL OR coalesce(o.city = a.location, false) OR coalesce(o.locality = a.location, false))
  GROUP BY a.merchant, a.location)
SELECT line_id, m.merchant, m.location, listings, lowest_price
FROM search_lines JOIN meant m USING (query)
JOIN answers a ON a.merchant IS NOT DISTINCT FROM m.merchant AND a.location IS NOT DISTINCT FROM m.location"""
