"""Declared schemas of the shop tables and of the landed CSV entities.

Every table has one explicit ``StructType``; nothing is ever inferred. Column
order matters: landed CSV fields bind to columns by position, and key repair
acts on the first column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("stock_quantity", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("supplier", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("order_date", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
])

BEHAVIOUR = T.StructType([
    T.StructField("behavior_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("rating", T.LongType()),
    T.StructField("review_timestamp", T.TimestampType()),
    T.StructField("verified_purchase", T.BooleanType()),
])

FACT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("interaction_type", T.StringType()),
    T.StructField("was_ordered", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("customer_country", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

LANDED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

FACT_COLUMNS = [f.name for f in FACT.fields]


@dataclass(frozen=True)
class Entity:
    """A landed CSV entity and the staged table it loads into."""

    name: str
    table: str
    schema: T.StructType
    key_required: bool

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def key(self) -> str:
        return self.schema.fields[0].name

    @property
    def width(self) -> int:
        return len(self.schema.fields)

    @property
    def header(self) -> str:
        return ",".join(self.columns)


# The five landed entities, by landing name. Customers and products declare
# their key NOT NULL; the other three tables do not.
ENTITIES: dict[str, Entity] = {
    "customers": Entity("customers", "shop_customers", CUSTOMERS, True),
    "products": Entity("products", "shop_products", PRODUCTS, True),
    "orders": Entity("orders", "shop_orders", ORDERS, False),
    "product_reviews": Entity("product_reviews", "product_reviews", REVIEWS, False),
    "customer_behaviour": Entity("customer_behaviour", "customer_behaviour", BEHAVIOUR, False),
}

# Staged tables by table name, in the order reports list them.
STAGED_TABLES: dict[str, T.StructType] = {e.table: e.schema for e in ENTITIES.values()}


def entity(name: str) -> Entity:
    """The landed entity of that name."""
    try:
        return ENTITIES[name]
    except KeyError:
        raise ValueError(f"unknown entity {name!r}; expected one of {sorted(ENTITIES)}") from None
