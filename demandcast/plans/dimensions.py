"""Jobs that build the product and depot dimension tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators.dimensions import parse_depots, parse_products
from demandcast.plans import stored
from demandcast.plans.project import Project
from demandcast.session import run_concurrently
from demandcast.sources.csv_files import write_table


def product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse weight, piece count, weight per piece and brand from each product name, and export them."""
    project = Project(spark, data_dir)
    attributes = parse_products(project.table("product_catalog"))
    write_table(attributes, project.output("product_attributes"), decimals=0)
    return attributes


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension used to build features: the attributes and mean unit price of sold products."""
    project = Project(spark, data_dir)
    products = stored.products(project)
    folder = project.output("products")
    writes = [
        partial((folder / "table").write, products),
        partial(write_table, products, folder / "csv", decimals=4),
    ]
    run_concurrently(spark, writes)
    return products


def depot_town_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each depot's town ID from the numeric prefix of its town label, and export the table."""
    project = Project(spark, data_dir)
    depots = parse_depots(project.table("depot_towns"))
    write_table(depots, project.output("depot_towns"))
    return depots


def depot_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each depot's town activity: the number of sales across all depots in its town."""
    return stored.activity(Project(spark, data_dir))
