"""Product and depot dimension tables used to enrich sales and requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions import labels
from demandcast.functions.measures import unit_price
from demandcast.operators.cleaning import fill_with_mean, expand_as_of_weeks
from demandcast.operators.skew import lookup_join


def parse_products(catalog: DataFrame) -> DataFrame:
    """Parse weight, piece count, weight per piece and brand from each product name.

    A missing weight is imputed with the catalogue mean, and a missing piece count defaults to 1.
    """
    normalized = catalog.select(
        "product_id", labels.replace_ml_with_grams("product_name").alias("product_name")
    )
    parsed = normalized.withColumns(
        {
            "weight": labels.extract_weight_grams("product_name"),
            "pieces": F.coalesce(labels.extract_piece_count("product_name"), F.lit(1)),
        }
    )
    return fill_with_mean(parsed, "weight").select(
        "product_id",
        "product_name",
        F.rint("weight").alias("weight"),
        "pieces",
        F.rint(F.try_divide("weight", "pieces")).alias("weight_per_piece"),
        labels.extract_brand_code("product_name").alias("brand"),
    )


def mean_prices(sales: DataFrame, *, per_week: bool = False) -> DataFrame:
    """Compute each sold product's mean unit price. The mean is unweighted, so a bulk order counts as one sale."""
    return sales.groupBy("product_id", *_week_keys(per_week)).agg(
        F.count("*").alias("row_count"),
        F.count(unit_price()).alias("priced_rows"),
        F.avg(unit_price()).alias("price"),
    )


def mean_prices_before(sales: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """Compute mean product prices over all sales before each of ``weeks``, rolled up from weekly aggregates."""
    history = expand_as_of_weeks(mean_prices(sales, per_week=True), weeks)
    price = F.try_divide(
        F.sum(F.col("price") * F.col("priced_rows")), F.sum("priced_rows")
    )
    return history.groupBy("product_id", "week").agg(price.alias("price"))


def price_products(attributes: DataFrame, prices: DataFrame) -> DataFrame:
    """Join product attributes to ``prices``, keeping only sold products. The result is weekly if ``prices`` is.

    A missing price is imputed with the mean of the other products. Rounding to 9 decimals first removes
    floating-point noise from summation order, which could otherwise round a tie at the fourth decimal either way.
    """
    per_week = "week" in prices.columns
    sold_products = attributes.drop("product_name").join(
        prices.select("product_id", *_week_keys(per_week), "price"), "product_id"
    )
    imputed = fill_with_mean(sold_products, "price", "week" if per_week else None)
    return imputed.withColumn("price", F.bround(F.bround("price", 9), 4))


def parse_depots(depots: DataFrame) -> DataFrame:
    """Add ``town_id``, parsed from the town label, or null if the label has no number."""
    return depots.withColumn("town_id", labels.extract_town_number("town"))


def select_depots_with_town(depots: DataFrame) -> DataFrame:
    """Return ``depot_id`` and ``town_id`` for the parsed depots that have a town."""
    return depots.filter(F.col("town_id").isNotNull()).select("depot_id", "town_id")


def count_depot_sales(sales: DataFrame, *, per_week: bool = False) -> DataFrame:
    """Count sales rows per depot."""
    return sales.groupBy("depot_id", *_week_keys(per_week)).agg(
        F.count("*").alias("row_count")
    )


def count_depot_sales_before(sales: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """Count sales rows per depot before each of ``weeks``, rolled up from weekly aggregates."""
    history = expand_as_of_weeks(count_depot_sales(sales, per_week=True), weeks)
    return history.groupBy("depot_id", "week").agg(
        F.sum("row_count").alias("row_count")
    )


def compute_town_activity(depot_counts: DataFrame, depots: DataFrame) -> DataFrame:
    """Sum :func:`count_depot_sales` by town and assign the total to all its depots, including those without sales.

    The feature is named ``client_count``, although it counts sales rows.
    """
    week_keys = _week_keys("week" in depot_counts.columns)
    depot_towns = select_depots_with_town(depots)
    by_town = depot_counts.join(depot_towns, "depot_id").groupBy("town_id", *week_keys)
    totals = by_town.agg(F.sum("row_count").alias("client_count"))
    return depot_towns.join(totals, "town_id").select(
        "depot_id", *week_keys, "town_id", "client_count"
    )


def attach_activity(
    df: DataFrame, activity: DataFrame, row_key: str, *, keep_all: bool
) -> DataFrame:
    """Add ``client_count``. Rows whose depot has no activity are dropped, or filled with 0 if ``keep_all`` is set."""
    join_keys = ["depot_id", *_week_keys("week" in activity.columns)]
    counts = activity.select(*join_keys, "client_count")
    return lookup_join(
        df, counts, join_keys, row_key, "left" if keep_all else "inner"
    ).fillna({"client_count": 0})


def attach_products(df: DataFrame, products: DataFrame, row_key: str) -> DataFrame:
    """Add the product's price and attributes, which are null for unmatched products."""
    return lookup_join(
        df, products, ["product_id", *_week_keys("week" in products.columns)], row_key
    )


def _week_keys(per_week: bool) -> list[str]:
    return ["week"] if per_week else []
