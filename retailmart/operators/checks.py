"""Data-quality checks over the star: keys, widths, money identity, duplicates.

The warehouse declares keys but does not enforce them, and text columns have
declared widths that Parquet does not. These checks report violations as
small tables instead of failing a load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import materialize
from ..schema import Star

PRIMARY_KEYS = (
    ("dim_date", "date_id"),
    ("dim_loyalty_program", "loyalty_program_id"),
    ("dim_customer", "customer_id"),
    ("dim_product", "product_id"),
    ("dim_store", "store_id"),
    ("fact_orders", "order_id"),
)

# (child table, column, parent table, parent key)
FOREIGN_KEYS = (
    ("fact_orders", "date_id", "dim_date", "date_id"),
    ("fact_orders", "product_id", "dim_product", "product_id"),
    ("fact_orders", "store_id", "dim_store", "store_id"),
    ("fact_orders", "customer_id", "dim_customer", "customer_id"),
    ("dim_customer", "loyalty_program_id", "dim_loyalty_program", "loyalty_program_id"),
)

# Declared column widths in characters.
DECLARED_WIDTHS = {
    "dim_customer": {
        "first_name": 100, "last_name": 300, "gender": 50, "email": 100,
        "phone_number": 300, "address": 900, "city": 100, "state": 100,
        "postal_code": 100, "country": 100,
    },
    "dim_product": {"product_name": 100, "category": 50, "brand": 50},
    "dim_store": {
        "store_name": 100, "store_type": 50, "address": 255, "city": 50,
        "state": 50, "region": 50, "manager_name": 100,
    },
    "dim_loyalty_program": {"program_name": 100, "program_tier": 50},
}

def check_keys(star: Star) -> DataFrame:
    """Null and duplicate primary keys and orphan foreign keys, one row each.

    One aggregation answers all seventeen constraints. Each key column is
    read once and turned into ``(constraint, role, value)`` items: a primary
    key (role ``key``), a foreign key (role ``child``), and, for each foreign
    key pointing at a table, that table's key again under the foreign key's
    name (role ``parent``). Counting items per ``(constraint, value)``
    combines map-side, so a hot value costs one row per task; a child value
    whose group has no parent item is an orphan. No join is needed.
    """
    spark = star.dim_date.sparkSession
    tables = star.tables()
    items_of: dict[str, list] = {t: [] for t in tables}
    for table, key in PRIMARY_KEYS:
        items_of[table].append((f"{table}.{key}", "key", key))
    for child, col, parent, pkey in FOREIGN_KEYS:
        name = f"{child}.{col}"
        items_of[child].append((name, "child", col))
        items_of[parent].append((name, "parent", pkey))
    # One narrow projection per item; each reads only its own column.
    parts = [
        tables[table].select(
            F.lit(n).alias("constraint_name"), F.lit(r).alias("role"), F.col(c).cast("bigint").alias("v")
        )
        for table, items in items_of.items()
        for n, r, c in items
    ]
    role = F.col("role")
    per_value = reduce(DataFrame.unionByName, parts).groupBy("constraint_name", "v").agg(
        F.sum((role == "key").cast("bigint")).alias("n_key"),
        F.sum((role == "child").cast("bigint")).alias("n_child"),
        F.sum((role == "parent").cast("bigint")).alias("n_parent"),
    )
    v = F.col("v")
    totals = per_value.groupBy("constraint_name").agg(
        F.sum(F.when(v.isNull(), F.col("n_key")).otherwise(0)).alias("null_key"),
        F.sum(F.when(v.isNotNull() & (F.col("n_key") > 1), F.col("n_key")).otherwise(0)).alias(
            "duplicate_key"
        ),
        F.sum(F.when(v.isNotNull() & (F.col("n_parent") == 0), F.col("n_child")).otherwise(0)).alias(
            "orphan"
        ),
    )
    found = totals.select(
        "constraint_name",
        F.inline(F.array(*[
            F.struct(F.lit(k).alias("kind"), F.col(k).cast("bigint").alias("bad_rows"))
            for k in ("null_key", "duplicate_key", "orphan")
        ])),
    )
    names = spark.createDataFrame(
        [(f"{t}.{k}", kind) for t, k in PRIMARY_KEYS for kind in ("null_key", "duplicate_key")]
        + [(f"{c}.{col}", "orphan") for c, col, _, _ in FOREIGN_KEYS],
        "constraint_name string, kind string",
    )
    return F.broadcast(names).join(found, ["constraint_name", "kind"], "left").select(
        "constraint_name", "kind", F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows")
    )


def check_widths(star: Star, overrides: dict[tuple[str, str], int] | None = None) -> DataFrame:
    """Per declared text column, the width in force and how many values exceed it.

    ``overrides`` maps ``(table, column)`` to a wider (or narrower) limit.
    Nulls never count; length is in characters.
    """
    overrides = overrides or {}
    tables = star.tables()
    parts = []
    for table, widths in DECLARED_WIDTHS.items():
        limits = {c: overrides.get((table, c), w) for c, w in widths.items()}
        df = tables[table]
        counts = df.agg(*[
            F.sum((F.length(c) > F.lit(w)).cast("bigint")).alias(c) for c, w in limits.items()
        ])
        parts.append(
            counts.select(
                F.inline(
                    F.array(*[
                        F.struct(
                            F.lit(table).alias("table_name"),
                            F.lit(c).alias("column_name"),
                            F.lit(w).cast("int").alias("max_length"),
                            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("over_length"),
                        )
                        for c, w in limits.items()
                    ])
                )
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_total_identity(fact: DataFrame) -> DataFrame:
    """Fact rows whose total differs from amount minus discount and shipping."""
    expected = F.col("order_amount") - F.col("discount_amount") - F.col("shipping_cost")
    diff = (F.col("total_amount") - expected).cast("decimal(13,2)")
    complete = reduce(
        lambda a, b: a & b,
        [F.col(c).isNotNull() for c in
         ("order_amount", "discount_amount", "shipping_cost", "total_amount")],
    )
    return fact.filter(complete).select("order_id", diff.alias("difference")).filter(
        F.col("difference") != 0
    )


ORDER_CONTENT = (
    "date_id", "product_id", "store_id", "customer_id", "quantity_ordered",
    "order_amount", "discount_amount", "shipping_cost", "total_amount",
)


def find_repeated_orders(fact: DataFrame) -> DataFrame:
    """Rows repeating an earlier row in every column but the order id.

    Groups of alike rows (null equal to null) are found by aggregation, which
    combines map-side, so even one group holding a third of the fact never
    lands in one task; only groups of two or more rows join back, by
    broadcast when their counted number is small and by a skew-aware shuffle
    join otherwise.
    """
    groups = (
        fact.groupBy(*ORDER_CONTENT)
        .agg(F.min("order_id").alias("kept_order_id"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .drop("_n")
    )
    # Groups with repeats are usually few: counted once, they are broadcast
    # so the fact is not shuffled a second time; many groups join by shuffle.
    g = materialize(groups, "repeated-groups").alias("g")
    f = fact.alias("f")
    cond = [F.col(f"f.{c}").eqNullSafe(F.col(f"g.{c}")) for c in ORDER_CONTENT]
    return (
        f.join(g, cond)
        .filter(F.col("f.order_id") != F.col("g.kept_order_id"))
        .select(F.col("f.order_id").alias("order_id"), F.col("g.kept_order_id"))
    )


def email_key(email):
    """E-mail compared without surrounding white space and ignoring case."""
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers registered again under a new id, matched on their e-mail.

    E-mails shared by two or more customers are found by aggregation and
    counted; when few, they are broadcast back to the customers.
    """
    keyed = customers.select("customer_id", email_key(F.col("email")).alias("k")).filter(
        F.col("k").isNotNull() & (F.length("k") > 0)
    )
    firsts = (
        keyed.groupBy("k")
        .agg(F.min("customer_id").alias("same_as_customer_id"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .drop("_n")
    )
    firsts = materialize(firsts, "repeated-emails")
    return (
        keyed.join(firsts, "k")
        .filter(F.col("customer_id") != F.col("same_as_customer_id"))
        .select("customer_id", "same_as_customer_id")
    )
