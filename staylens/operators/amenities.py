"""Single amenities of listings: how common they are and which go with better ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def amenity_items(c: str = "amenities") -> Column:
    """Distinct items of an amenity text: outer braces, and white space and quotes around items, go."""
    pieces = F.split(F.regexp_replace(c, r"^[{}]+|[{}]+$", ""), ",")
    items = F.transform(pieces, lambda piece: F.regexp_replace(piece, r'(?U)^[\s"]+|[\s"]+$', ""))
    return F.array_distinct(F.filter(items, lambda item: item != ""))


def _per_item(listings: DataFrame, *aggregates: Column) -> tuple[DataFrame, DataFrame]:
    """The aggregates by amenity, and over all listings."""
    offered = listings.select(F.explode(amenity_items()).alias("amenity"), "review_scores_rating")
    return offered.groupBy("amenity").agg(*aggregates), listings.agg(*aggregates)


def amenity_frequency(listings: DataFrame) -> DataFrame:
    """How many listings offer each amenity, and their share of all listings."""
    items, everything = _per_item(listings, F.count("*").alias("listings"))
    return items.crossJoin(everything.toDF("total")).select(
        "amenity", "listings", (F.col("listings") / F.col("total")).alias("share"))


def amenity_rating_lift(listings: DataFrame) -> DataFrame:
    """Mean rating of the listings with and without each amenity.

    Listings without it are all listings less those with it, so no row is made for an absent item.
    """
    items, everything = _per_item(
        listings, F.count("*").alias("n_with"), F.count("review_scores_rating").alias("rated"),
        F.sum("review_scores_rating").alias("sum"))
    both = items.crossJoin(everything.toDF("all_n", "all_rated", "all_sum"))
    without = F.col("all_rated") - F.col("rated")
    return both.select(
        "amenity", "n_with", (F.col("all_n") - F.col("n_with")).alias("n_without"),
        (F.col("sum") / F.nullif("rated", F.lit(0))).alias("rating_with"),
        ((F.col("all_sum") - F.coalesce("sum", F.lit(0.0))) / F.nullif(without, F.lit(0))).alias("rating_without"),
    ).withColumn("lift", F.col("rating_with") - F.col("rating_without"))
