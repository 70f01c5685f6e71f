"""Reading the shop's Parquet tables from a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplake import schemas
from shoplake.session import prepare


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; a declared shop table is read with its schema."""
    declared = {
        "shop_customers": schemas.CUSTOMERS,
        "shop_products": schemas.PRODUCTS,
        "shop_orders": schemas.ORDERS,
        "customer_behaviour": schemas.BEHAVIOUR,
        "product_reviews": schemas.REVIEWS,
        "landed_csv_lines": schemas.LANDED_LINES,
    }.get(name)
    reader = spark.read if declared is None else spark.read.schema(declared)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ShopTables:
    """The five staged shop tables."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    events: DataFrame
    reviews: DataFrame

    def by_table_name(self) -> dict[str, DataFrame]:
        return {
            "shop_customers": self.customers,
            "shop_products": self.products,
            "shop_orders": self.orders,
            "customer_behaviour": self.events,
            "product_reviews": self.reviews,
        }


def shop_tables(spark: SparkSession, root: str) -> ShopTables:
    """Open the five staged tables under ``root`` (one Parquet dataset each)."""
    prepare(spark)
    return ShopTables(
        customers=read_table(spark, root, "shop_customers"),
        products=read_table(spark, root, "shop_products"),
        orders=read_table(spark, root, "shop_orders"),
        events=read_table(spark, root, "customer_behaviour"),
        reviews=read_table(spark, root, "product_reviews"),
    )


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Open the landed CSV lines under ``root``."""
    prepare(spark)
    return read_table(spark, root, "landed_csv_lines")
