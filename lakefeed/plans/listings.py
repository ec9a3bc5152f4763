"""Jobs over raw used-car listing CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefeed.operators import listings, quality
from lakefeed.operators.medians import exact_medians
from lakefeed.schemas import CAR_LISTING_WIDTHS
from lakefeed.session import read_source, spread


def csv_bulk_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing lines loaded by position into the declared column types."""
    parsed = listings.parse_listing_lines(spread(read_source(spark, source_dir, "car_listing_lines")))
    return listings.loaded(parsed)


def rejected_lines_per_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines not loaded, counted by file."""
    parsed = listings.parse_listing_lines(spread(read_source(spark, source_dir, "car_listing_lines")))
    return listings.rejected_per_file(parsed)


def car_resale_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median sale price of each model by its age in years, and the share of its youngest price it keeps.

    ``value_kept`` is null for a model whose youngest price is 0.
    """
    needed = ["maker_key", "model_key", "registration_date", "sold_at", "price"]
    sold = csv_bulk_load(spark, source_dir).select(*needed).dropna()
    model = ["maker_key", "model_key"]
    aged = sold.select(*model, (F.year("sold_at") - F.year("registration_date")).alias("age"), "price")
    prices = exact_medians(aged, [*model, "age"], "price", "median_price").withColumnRenamed("n", "listings")
    youngest = F.first("median_price").over(Window.partitionBy(*model).orderBy("age"))
    kept = F.when(youngest != 0, F.col("median_price") / F.when(youngest != 0, youngest))
    return prices.select(*model, "age", "listings", "median_price", kept.alias("value_kept"))


def listing_width_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded listing rows whose text exceeds the target table's column widths."""
    rows = csv_bulk_load(spark, source_dir)
    return quality.width_violations(rows, CAR_LISTING_WIDTHS)
