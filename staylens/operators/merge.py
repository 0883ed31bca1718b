"""Conform the bulk export and the crawl export to one listing schema and union them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions.text import id_from_url

_DOUBLE_COLS = {
    "accommodates", "bathrooms", "latitude", "longitude", "number_of_reviews",
    "review_scores_rating", "bedrooms", "beds", "price",
}


def _project(df: DataFrame, exprs: dict, *kept: str) -> DataFrame:
    cols = []
    for name in presets.MERGED_COLUMNS:
        c = exprs[name]
        if name == "id":
            c = c.cast("bigint")
        elif name in _DOUBLE_COLS:
            c = c.cast("double")
        else:
            c = c.cast("string")
        cols.append(c.alias(name))
    return df.select(*cols, *kept)


def conform_bulk(bulk: DataFrame) -> DataFrame:
    """Bulk export rows: price from its logarithm, rating from the 0-100 to the 0-5 scale."""
    exprs = {c: F.col(c) for c in presets.MERGED_COLUMNS if c in bulk.columns}
    exprs["price"] = F.exp("log_price")
    exprs["review_scores_rating"] = F.col("review_scores_rating") / 20.0
    return _project(bulk, exprs)


def conform_crawl(crawl: DataFrame, *kept: str) -> DataFrame:
    """Crawl export rows: id from the listing URL, crawl names mapped to bulk names; ``kept`` columns stay."""
    verified = F.col("host_identity_verified")
    exprs = {c: F.col(c) for c in presets.MERGED_COLUMNS if c in crawl.columns}
    exprs.update(
        id=id_from_url("listing_url"),
        accommodates=F.col("guests"),
        review_scores_rating=F.col("rating"),
        number_of_reviews=F.col("review_count"),
        price=F.col("price_per_night"),
        host_identity_verified=F.when(verified, F.lit("True")).when(~verified, F.lit("False")),
        host_response_rate=F.col("host_response_rate").cast("bigint").cast("string"),
    )
    return _project(crawl, exprs, *kept)


def merge_sources(bulk: DataFrame, crawl: DataFrame) -> DataFrame:
    """Bag union of both conformed sources in the bulk column order; nothing de-duplicated."""
    return conform_bulk(bulk).unionByName(conform_crawl(crawl))


def newest_rows(sources: list[DataFrame]) -> DataFrame:
    """One whole row per id, from the smallest ``source`` that has it; rows without an id all stay.

    Of several rows of one source, the smallest ``listing_url`` and then ``city`` wins, null last, and
    then the smallest row, so the result doesn't depend on the order of input.
    """
    rows = reduce(DataFrame.unionByName, sources)
    values = F.struct(*presets.MERGED_COLUMNS)
    order = F.struct("source", F.isnull("listing_url").alias("no_url"), "listing_url", F.isnull("city").alias("no_city"),
                     "city", values.alias("row"))
    best = rows.where("id is not null").groupBy("id").agg(F.min(order).alias("best")).select("best.row.*")
    return best.unionByName(rows.where("id is null").select(*presets.MERGED_COLUMNS))


def merge_sources_tagged(bulk: DataFrame, crawl: DataFrame) -> DataFrame:
    """The merged rows with a ``source`` column ('bulk' or 'crawl')."""
    return conform_bulk(bulk).withColumn("source", F.lit("bulk")).unionByName(
        conform_crawl(crawl).withColumn("source", F.lit("crawl"))
    )


def compare_domains(tagged: DataFrame, columns) -> DataFrame:
    """Distinct values of text columns per source, side by side, with row counts."""
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                  for c in columns])
    )
    long = tagged.select("source", stack.alias("kv")).select("source", "kv.column", "kv.value")
    long = long.where(F.col("value").isNotNull())
    out = long.groupBy("column", "value").agg(
        F.count_if(F.col("source") == "bulk").alias("n_bulk"),
        F.count_if(F.col("source") == "crawl").alias("n_crawl"),
    )
    return out.select(
        "column", "value",
        (F.col("n_bulk") > 0).alias("in_bulk"), (F.col("n_crawl") > 0).alias("in_crawl"),
        "n_bulk", "n_crawl",
    )
