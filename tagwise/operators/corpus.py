"""Name lists, the labelled corpus and its gram rows.

Name sources are merged by value: two names are the same only when their
strings are equal, so case and white-space variants stay separate rows here and
are reconciled later by tokenization. Every merge is a union followed by one
``distinct`` or ``groupBy``, which Spark runs with map-side partial
aggregation, so a chain that fills a large share of the listings is collapsed
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.functions.text import (
    bigrams, content_tokens, phrases, sql_bigrams, sql_content_tokens, tokens)

# Categories in label order: the label of a category is its index.
CATEGORIES = ("location", "merchant")
LOCATION, MERCHANT = CATEGORIES

LISTING_CITY = "redemptionAddress_city_name"
LISTING_LOCALITY = "redemptionAddress_locality_name"
ADDRESS_COLUMNS = ("locality_detail1", "locality_detail2", "locality_detail3")


def label_of(category: Column) -> Column:
    """The numeric label of a category column (0.0 location, 1.0 merchant)."""
    return F.when(category == LOCATION, F.lit(0.0)).when(category == MERCHANT, F.lit(1.0))


def category_of(label: Column) -> Column:
    return F.when(label == 0.0, F.lit(LOCATION)).when(label == 1.0, F.lit(MERCHANT))


def stack_columns(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Several string columns of one table as one non-null ``name`` column, in one scan."""
    stacked = df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("name"))
    return stacked.where(F.col("name").isNotNull())


def place_names(place_lists: DataFrame, lists: tuple[str, ...] | None = None) -> DataFrame:
    """Non-null places of the chosen lists (all four when ``lists`` is None)."""
    rows = place_lists if lists is None else place_lists.where(F.col("list_name").isin(*lists))
    return rows.select(F.col("place").alias("name")).where(F.col("name").isNotNull())


def distinct_names(*frames: DataFrame) -> DataFrame:
    """Distinct union of name lists, compared exactly."""
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame)
    return merged.distinct()


def location_gazetteer(place_lists: DataFrame, deal_listings: DataFrame,
                       lists: tuple[str, ...] | None = None,
                       address_details: DataFrame | None = None) -> DataFrame:
    """Every distinct non-null location name from the place lists and listing addresses."""
    frames = [place_names(place_lists, lists),
              stack_columns(deal_listings, [LISTING_CITY, LISTING_LOCALITY])]
    if address_details is not None:
        frames.append(stack_columns(address_details, ADDRESS_COLUMNS))
    return distinct_names(*frames)


def merchant_gazetteer(deal_listings: DataFrame, merchant_directory: DataFrame) -> DataFrame:
    """Distinct merchant names with the sources each occurs in."""
    listed = deal_listings.select(F.col("name"), F.lit(True).alias("in_listings"),
                                  F.lit(False).alias("in_directory"))
    kept = merchant_directory.select(F.col("name"), F.lit(False).alias("in_listings"),
                                     F.lit(True).alias("in_directory"))
    return (listed.unionByName(kept).where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.bool_or("in_listings").alias("in_listings"),
                 F.bool_or("in_directory").alias("in_directory")))


def address_place_names(address_details: DataFrame) -> DataFrame:
    """The three locality columns of the address export as one distinct name list."""
    return stack_columns(address_details, ADDRESS_COLUMNS).distinct()


def corpus_counts(place_lists: DataFrame, deal_listings: DataFrame,
                  merchant_directory: DataFrame, address_details: DataFrame) -> DataFrame:
    """Rows, non-null values and distinct values of every name source.

    All sources are stacked into one ``(source, value)`` table and counted in a
    single aggregation; the distinct count is planned as a partial aggregation
    on ``(source, value)`` first, so no source is gathered in one task.
    """
    def tagged(df: DataFrame, columns: list[str], prefix: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f"{prefix}.{c}").alias("source"), F.col(c).alias("value"))
                          for c in columns])
        return df.select(F.inline(pairs))

    places = place_lists.select(
        F.concat(F.lit("place_lists.place:"), F.col("list_name")).alias("source"),
        F.col("place").alias("value"))
    stacked = (places
               .unionByName(tagged(deal_listings, ["name", LISTING_CITY, LISTING_LOCALITY],
                                   "deal_listings"))
               .unionByName(tagged(merchant_directory, ["name"], "merchant_directory"))
               .unionByName(tagged(address_details, list(ADDRESS_COLUMNS), "address_details")))
    return stacked.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("non_null"),
        F.count_distinct("value").alias("names"))


def labelled(names: DataFrame, category: str) -> DataFrame:
    """Attach a constant category and its label to a name list."""
    return names.select("name", F.lit(category).alias("category"),
                        label_of(F.lit(category)).alias("label"))


def with_tokens(df: DataFrame, text: str = "name", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, content_tokens(F.col(text)))


def labelled_names(locations: DataFrame, merchants: DataFrame) -> DataFrame:
    """The labelled corpus: each name with its category, label and content tokens."""
    rows = labelled(locations, LOCATION).unionByName(labelled(merchants, MERCHANT))
    return with_tokens(rows)


def oversample(df: DataFrame, factors: dict[str, int] | None = None) -> DataFrame:
    """Repeat rows of a category a fixed number of times, numbering copies from 1."""
    factors = {LOCATION: 4} if factors is None else factors
    times = F.lit(1)
    for category, factor in factors.items():
        times = F.when(F.col("category") == category, F.lit(factor)).otherwise(times)
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), times)))


def copy_weight(factors: dict[str, int] | None = None) -> Column:
    """The number of copies oversampling would make of a row, as a weight column."""
    factors = {LOCATION: 4} if factors is None else factors
    weight = F.lit(1.0)
    for category, factor in factors.items():
        weight = F.when(F.col("category") == category, F.lit(float(factor))).otherwise(weight)
    return weight


def name_grams(labelled_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two training rows per name: all its unigrams (n = 1) and all its bigrams (n = 2).

    Bigrams are formed after stop words are removed, so they span them. Names
    with fewer than two tokens keep an empty bigram row.
    """
    toks = F.col("tokens")
    grams = F.array(F.struct(F.lit(1).alias("n"), toks.alias("terms")),
                    F.struct(F.lit(2).alias("n"), bigrams(toks).alias("terms")))
    return labelled_rows.select("name", "category", *keep, F.inline(grams), "label")


def name_phrases(labelled_rows: DataFrame, max_words: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """A training row per name and length from 1 to ``max_words``, with the name's phrases of that length."""
    words = labelled_rows.withColumn("_words", tokens(F.col("name")))
    rows = F.array(*[F.struct(F.lit(n).alias("n"), phrases(F.col("_words"), n).alias("terms")) for n in range(1, max_words + 1)])
    return words.select("name", "category", *keep, F.inline(rows), "label")


def distinct_name_grams(grams: DataFrame) -> DataFrame:
    """Gram rows deduplicated on the whole term array within each label."""
    return grams.select("terms", "label").distinct()


def token_bags(labelled_rows: DataFrame, factors: dict[str, int] | None = None) -> DataFrame:
    """Occurrences of each content token per label in the oversampled corpus.

    Copies are counted by weight rather than materialized, and the count is a
    partially aggregated ``groupBy``, so a very common token never becomes one
    large group of rows.
    """
    weighted = labelled_rows.select("label", copy_weight(factors).alias("w"),
                                    F.explode("tokens").alias("token"))
    return (weighted.groupBy("label", "token")
            .agg(F.sum("w").cast("bigint").alias("occurrences")))


def name_gram_pairs(names: DataFrame) -> DataFrame:
    """Unigram and bigram arrays of each name on one row, as an inner join of the
    unigram and bigram tables on the exact name gives them.

    A name listed k times matches itself k x k times. Rather than joining a
    hot name with itself, the names are counted first (partial aggregation) and
    each distinct name is expanded to its k x k equal rows, so the work is one
    small shuffle of distinct names.
    """
    counted = names.groupBy("name").agg(F.count(F.lit(1)).alias("k"))
    toks = content_tokens(F.col("name"))
    return counted.select(
        "name", toks.alias("unigrams"), bigrams(toks).alias("bigrams"),
        F.explode(F.sequence(F.lit(1), F.col("k") * F.col("k"))).alias("_pair")
    ).drop("_pair")


def leading_tokens(names: DataFrame) -> DataFrame:
    """The first two content tokens of each name, null when missing."""
    toks = content_tokens(F.col("name"))
    return names.select("name", F.get(toks, 0).alias("first_token"),
                        F.get(toks, 1).alias("second_token"))


def combined_grams(names: DataFrame) -> DataFrame:
    """One flat array per name: its unigrams followed by its bigrams."""
    toks = content_tokens(F.col("name"))
    return names.select("name", F.concat(toks, bigrams(toks)).alias("grams"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the corpus queries, over tables registered as views.

LOCATION_NAMES_SQL = """
    SELECT place AS name FROM place_lists
    UNION ALL SELECT redemptionAddress_city_name FROM deal_listings
    UNION ALL SELECT redemptionAddress_locality_name FROM deal_listings"""

LOCATION_GAZETTEER_SQL = f"""
SELECT DISTINCT name FROM ({LOCATION_NAMES_SQL}) WHERE name IS NOT NULL
"""

MERCHANT_GAZETTEER_SQL = """
SELECT name, bool_or(l) AS in_listings, bool_or(d) AS in_directory FROM (
    SELECT name, true AS l, false AS d FROM deal_listings
    UNION ALL SELECT name, false, true FROM merchant_directory)
WHERE name IS NOT NULL GROUP BY name
"""

ADDRESS_PLACE_NAMES_SQL = """
SELECT DISTINCT name FROM (
    SELECT locality_detail1 AS name FROM address_details
    UNION ALL SELECT locality_detail2 FROM address_details
    UNION ALL SELECT locality_detail3 FROM address_details) WHERE name IS NOT NULL
"""

CORPUS_COUNTS_SQL = """
SELECT source, count(*) AS rows, count(value) AS non_null, count(DISTINCT value) AS names FROM (
    SELECT 'place_lists.place:' || list_name AS source, place AS value FROM place_lists
    UNION ALL SELECT 'deal_listings.name', name FROM deal_listings
    UNION ALL SELECT 'deal_listings.redemptionAddress_city_name', redemptionAddress_city_name FROM deal_listings
    UNION ALL SELECT 'deal_listings.redemptionAddress_locality_name', redemptionAddress_locality_name FROM deal_listings
    UNION ALL SELECT 'merchant_directory.name', name FROM merchant_directory
    UNION ALL SELECT 'address_details.locality_detail1', locality_detail1 FROM address_details
    UNION ALL SELECT 'address_details.locality_detail2', locality_detail2 FROM address_details
    UNION ALL SELECT 'address_details.locality_detail3', locality_detail3 FROM address_details)
GROUP BY source
"""

LABELLED_NAMES_BODY_SQL = f"""
    SELECT name, category, label, {sql_content_tokens('name')} AS tokens FROM (
        SELECT DISTINCT name, 'location' AS category, 0.0::DOUBLE AS label
        FROM ({LOCATION_NAMES_SQL}) WHERE name IS NOT NULL
        UNION ALL
        SELECT DISTINCT name, 'merchant', 1.0::DOUBLE FROM deal_listings WHERE name IS NOT NULL)"""

LABELLED_NAMES_SQL = LABELLED_NAMES_BODY_SQL

OVERSAMPLED_LOCATIONS_SQL = f"""
SELECT name, category, CAST(c.copy AS INTEGER) AS copy, label, tokens
FROM ({LABELLED_NAMES_BODY_SQL}) l,
     LATERAL (SELECT unnest(range(1, CASE WHEN l.category = 'location' THEN 5 ELSE 2 END)) AS copy) c
"""

NAME_GRAMS_BODY_SQL = f"""
    SELECT name, category, 1 AS n, tokens AS terms, label FROM ({LABELLED_NAMES_BODY_SQL})
    UNION ALL
    SELECT name, category, 2, {sql_bigrams('tokens')}, label FROM ({LABELLED_NAMES_BODY_SQL})"""

NAME_GRAMS_SQL = NAME_GRAMS_BODY_SQL

DISTINCT_NAME_GRAMS_SQL = f"""
WITH names AS (
    SELECT DISTINCT place AS name, 0.0::DOUBLE AS label FROM place_lists
    WHERE list_name = 'location' AND place IS NOT NULL
    UNION ALL
    SELECT DISTINCT name, 1.0::DOUBLE FROM merchant_directory WHERE name IS NOT NULL),
toks AS (SELECT label, {sql_content_tokens('name')} AS tokens FROM names)
SELECT DISTINCT terms, label FROM (
    SELECT tokens AS terms, label FROM toks
    UNION ALL SELECT {sql_bigrams('tokens')}, label FROM toks)
"""

TOKEN_BAGS_SQL = f"""
SELECT label, token, CAST(sum(w) AS BIGINT) AS occurrences FROM (
    SELECT label, CASE WHEN category = 'location' THEN 4 ELSE 1 END AS w, unnest(tokens) AS token
    FROM ({LABELLED_NAMES_BODY_SQL}))
GROUP BY label, token
"""

LISTED_LOCATIONS_SQL = """
    SELECT DISTINCT place AS name FROM place_lists WHERE list_name = 'location' AND place IS NOT NULL"""

NAME_GRAM_PAIRS_SQL = f"""
WITH rows AS (SELECT place AS name, {sql_content_tokens('place')} AS tokens FROM place_lists
              WHERE list_name = 'location' AND place IS NOT NULL)
SELECT u.name, u.tokens AS unigrams, {sql_bigrams('b.tokens')} AS bigrams
FROM rows u JOIN rows b ON u.name = b.name
"""

LEADING_TOKENS_SQL = f"""
SELECT name, {sql_content_tokens('name')}[1] AS first_token, {sql_content_tokens('name')}[2] AS second_token
FROM ({LISTED_LOCATIONS_SQL})
"""

COMBINED_GRAMS_SQL = f"""
SELECT name, list_concat(t, {sql_bigrams('t')}) AS grams
FROM (SELECT name, {sql_content_tokens('name')} AS t FROM ({LISTED_LOCATIONS_SQL}))
"""
