"""Jobs of the listing chain: merging, each cleaning step, each feature, binning, encoding,
scaling, the stratified split and the summary of rating classes by room type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions import text
from staylens.operators import clean, features, merge
from staylens.plans import stages
from staylens.sources.tables import SCHEMAS, read_csv, read_table, write_csv, write_parquet


# ---- merging -------------------------------------------------------------------------------

def merge_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk export ∪ crawl export in one 17-column schema (written as the merged table)."""
    return stages.merged(spark, source_dir)


def merge_csv_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the two sources from CSV exports and write the merged listings as CSV.

    Both tables are first exported; the exports are all that the merge reads.  An empty text comes
    back as null, everything else unchanged.
    """
    def exported(name: str) -> DataFrame:
        path = stages.stage_path(spark, source_dir, f"csv/{name}")
        write_csv(read_table(spark, source_dir, name), path)
        return read_csv(spark, path, SCHEMAS[name])

    merged = merge.merge_sources(exported("bulk_listings"), exported("scraped_listings"))
    path = stages.stage_path(spark, source_dir, "csv/merged_listings")
    write_csv(merged, path)
    return read_csv(spark, path, merged.schema)


def id_from_url(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing id of each distinct crawl URL."""
    urls = stages.crawl(spark, source_dir).select("listing_url").distinct()
    return urls.select("listing_url", text.id_from_url("listing_url").alias("id"))


def compare_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct text values per source for city, property type, room type and neighbourhood."""
    tagged = merge.merge_sources_tagged(stages.bulk(spark, source_dir), stages.crawl(spark, source_dir))
    return merge.compare_domains(tagged, ["city", "property_type", "room_type", "neighbourhood"])


# ---- single cleaning steps over merged listings ---------------------------------------------

def normalize_city(spark: SparkSession, source_dir: str) -> DataFrame:
    m = stages.merged(spark, source_dir)
    return clean.normalize_aliases(m, "city").select("id", "city")


def standardize_room_type(spark: SparkSession, source_dir: str) -> DataFrame:
    m = stages.merged(spark, source_dir)
    return clean.standardize_room_type(m, "room_type").select("id", "room_type")


def parse_boolean(spark: SparkSession, source_dir: str) -> DataFrame:
    m = stages.merged(spark, source_dir)
    return clean.parse_boolean(m, "host_identity_verified").select("id", "host_identity_verified")


def parse_percent(spark: SparkSession, source_dir: str) -> DataFrame:
    m = stages.merged(spark, source_dir)
    return clean.parse_percent(m, "host_response_rate").select("id", "host_response_rate")


def drop_required_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    m = stages.merged(spark, source_dir)
    kept = clean.drop_required_nulls(m, ["price", "city", "property_type"])
    return kept.select("id", "price", "city", "property_type", "room_type")


def impute_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    m = stages.merged(spark, source_dir)
    return clean.impute_mode(m, "room_type").select("id", "room_type")


def impute_group_median(spark: SparkSession, source_dir: str) -> DataFrame:
    m = stages.merged(spark, source_dir)
    out = clean.impute_group_median(m, presets.IMPUTE_MEDIAN_COLUMNS, "room_type")
    return out.select("id", "room_type", *presets.IMPUTE_MEDIAN_COLUMNS)


def impute_with_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    m = clean.parse_percent(stages.merged(spark, source_dir), "host_response_rate")
    out = clean.impute_with_indicator(m, "host_response_rate", "has_response_rate")
    return out.select("id", "host_response_rate", "has_response_rate")


def clip_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    m = stages.merged(spark, source_dir)
    return clean.clip_bounds(m, "price", *presets.PRICE_BOUNDS).select("id", "price")


def cap_iqr(spark: SparkSession, source_dir: str) -> DataFrame:
    m = stages.merged(spark, source_dir)
    return clean.cap_iqr(m, presets.CAP_COLUMNS).select("id", *presets.CAP_COLUMNS)


def clean_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full cleaning chain; the cleaned table is written as a stage table."""
    return stages.cleaned(spark, source_dir)


# ---- features over cleaned listings ---------------------------------------------------------

def amenity_count(spark: SparkSession, source_dir: str) -> DataFrame:
    c = stages.cleaned(spark, source_dir)
    return features.add_amenity_count(c).select("id", "amenity_count")


def price_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    c = stages.cleaned(spark, source_dir)
    return features.add_price_ratios(c).select("id", "price_per_bed", "price_per_guest")


def listing_density(spark: SparkSession, source_dir: str) -> DataFrame:
    c = stages.cleaned(spark, source_dir)
    return features.add_listing_density(c).select("id", "neighbourhood", "listing_density")


def group_relative_price(spark: SparkSession, source_dir: str) -> DataFrame:
    c = stages.cleaned(spark, source_dir)
    out = features.add_group_relative_price(c, "room_type", "price_relative_to_room_type")
    out = features.add_group_relative_price(out, "city", "price_relative_to_city")
    return out.select("id", "price_relative_to_room_type", "price_relative_to_city")


def engineer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    c = stages.cleaned(spark, source_dir)
    return features.engineer_features(c).select("id", *features.ENGINEERED)


def bin_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    c = stages.cleaned(spark, source_dir)
    return features.bin_rating(c, drop_low=True).select("id", "review_scores_rating", "rating_category")


def bin_tertiles(spark: SparkSession, source_dir: str) -> DataFrame:
    c = stages.cleaned(spark, source_dir)
    return features.bin_tertiles(c).select("id", "review_scores_rating", "category")


def one_hot_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    f = stages.featured(spark, source_dir)
    cols = presets.MODEL_CATEGORICALS
    return features.one_hot_columns(f, cols, drop_first=False, as_map="indicators").select(
        "id", *cols, "indicators"
    )


def _scaled(spark, source_dir, scaler) -> DataFrame:
    f = stages.featured(spark, source_dir)
    cols = presets.MODEL_NUMERICS
    typed = f.select("id", *[F.col(c).cast("double").alias(c) for c in cols])
    return scaler(typed, cols)


def scale_standard(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scaled(spark, source_dir, features.scale_standard)


def scale_minmax(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scaled(spark, source_dir, features.scale_minmax)


# ---- featured, ready and split tables ------------------------------------------------------

def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return stages.split_rows(spark, source_dir).select("stratum", "split", "rating_category", "room_type")


def split_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.split_distribution(stages.ready_split(spark, source_dir))


def build_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Featured, ready, train and test tables from cleaned listings, plus the split shares.

    Returns every ready row once with its split.
    """
    stages.featured(spark, source_dir)
    stages.ready(spark, source_dir)
    stages.train_rows(spark, source_dir)
    stages.test_rows(spark, source_dir)
    shares = features.split_distribution(stages.ready_split(spark, source_dir))
    write_parquet(shares, stages.stage_path(spark, source_dir, "split_distribution"))
    return stages.ready_split(spark, source_dir)


def raw_to_training_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole chain from the two raw sources to labelled train and test rows."""
    stages.merged(spark, source_dir)
    stages.cleaned(spark, source_dir)
    return build_features(spark, source_dir)


def rating_class_by_room_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, row share and mean room-type-relative price per room type and rating class."""
    f = stages.featured(spark, source_dir)
    cells = f.groupBy("room_type", "rating_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("price_relative_to_room_type").alias("mean_relative_price"),
    )
    per_type = Window.partitionBy("room_type")
    return cells.select(
        "room_type", "rating_category", "n",
        (F.lit(100.0) * F.col("n") / F.sum("n").over(per_type)).alias("pct"),
        "mean_relative_price",
    )


# ---- DuckDB SQL stating the same results over the raw tables (used to check the jobs) --------

# Merged listings: the bulk export and the crawl export in one schema.
MERGED_LISTINGS_SQL = """
merged AS (
  SELECT id, property_type, room_type, amenities, accommodates, bathrooms, city,
         host_identity_verified, host_response_rate, latitude, longitude, neighbourhood,
         CAST(number_of_reviews AS DOUBLE) AS number_of_reviews,
         review_scores_rating / 20.0 AS review_scores_rating, bedrooms, beds, exp(log_price) AS price
  FROM bulk_listings
  UNION ALL
  SELECT CASE WHEN strpos(listing_url, '/rooms/') > 0
              THEN TRY_CAST(NULLIF(regexp_extract(substr(listing_url, strpos(listing_url, '/rooms/') + 7),
                                                  '^([0-9]+)', 1), '') AS BIGINT) END AS id,
         property_type, room_type, amenities, CAST(guests AS DOUBLE), bathrooms, city,
         CASE WHEN host_identity_verified THEN 'True' WHEN NOT host_identity_verified THEN 'False' END,
         CAST(host_response_rate AS VARCHAR), latitude, longitude, neighbourhood,
         CAST(review_count AS DOUBLE), rating, CAST(bedrooms AS DOUBLE), CAST(beds AS DOUBLE),
         CAST(price_per_night AS DOUBLE)
  FROM scraped_listings
)"""

ID_FROM_URL_SQL = """
SELECT listing_url,
       CASE WHEN strpos(listing_url, '/rooms/') > 0
            THEN TRY_CAST(NULLIF(regexp_extract(substr(listing_url, strpos(listing_url, '/rooms/') + 7),
                                                '^([0-9]+)', 1), '') AS BIGINT) END AS id
FROM (SELECT DISTINCT listing_url FROM scraped_listings)
"""

CLIP_BOUNDS_SQL = "WITH " + MERGED_LISTINGS_SQL + """
SELECT id, CASE WHEN price < 10 THEN 10.0 WHEN price > 10000 THEN 10000.0 ELSE price END AS price FROM merged
"""

DROP_REQUIRED_NULLS_SQL = "WITH " + MERGED_LISTINGS_SQL + """
SELECT id, price, city, property_type, room_type FROM merged
WHERE price IS NOT NULL AND city IS NOT NULL AND property_type IS NOT NULL
"""

NORMALIZE_CITY_SQL = "WITH " + MERGED_LISTINGS_SQL + """
SELECT id, CASE
  WHEN city IN ('NYC', 'New York City', 'New York, NY', 'New York, NY, USA') THEN 'New York'
  WHEN city IN ('LA', 'Los Angeles, CA', 'Los Angeles, CA, USA') THEN 'Los Angeles'
  WHEN city IN ('SF', 'San Francisco, CA', 'San Francisco, CA, USA') THEN 'San Francisco'
  WHEN city IN ('DC', 'Washington', 'Washington, DC', 'Washington, DC, USA', 'Washington DC, USA')
    THEN 'Washington DC'
  WHEN city IN ('Chicago, IL', 'Chicago, IL, USA') THEN 'Chicago'
  WHEN city IN ('Boston, MA', 'Boston, MA, USA') THEN 'Boston'
  ELSE city END AS city
FROM merged
"""

COMPARE_DOMAINS_SQL = """
WITH tagged AS (
  SELECT 'bulk' AS source, city, property_type, room_type, neighbourhood FROM bulk_listings
  UNION ALL SELECT 'crawl', city, property_type, room_type, neighbourhood FROM scraped_listings),
long AS (UNPIVOT tagged ON city, property_type, room_type, neighbourhood INTO NAME "column" VALUE value)
SELECT "column", value, COUNT(*) FILTER (WHERE source = 'bulk') > 0 AS in_bulk,
       COUNT(*) FILTER (WHERE source = 'crawl') > 0 AS in_crawl,
       COUNT(*) FILTER (WHERE source = 'bulk') AS n_bulk, COUNT(*) FILTER (WHERE source = 'crawl') AS n_crawl
FROM long WHERE value IS NOT NULL GROUP BY ALL
"""
