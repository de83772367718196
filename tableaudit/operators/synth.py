"""Test tables with known faults, generated and damaged as Spark jobs.

Every random choice is a hashed uniform draw ``u(seed, salt, key)`` (see
:func:`tableaudit.functions.columns.unit_draw`): it depends only on the row's
key, so results do not depend on partitioning, reruns give the same table,
and exact copies of a row receive the same fault. Fractions are therefore
expected shares, not exact counts.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import unit_draw

DAY_MICROS = 86_400_000_000

# Generated value sets of the star schema.
COUNTRIES = ["IN", "US", "UK", "DE", "FR", "SG"]
SEGMENTS = ["RETAIL", "WHOLESALE", "ONLINE_ONLY", "VIP"]
CATEGORIES = ["GROCERY", "ELECTRONICS", "CLOTHING", "HOME", "TOYS"]
REGIONS = ["NORTH", "SOUTH", "EAST", "WEST", "CENTRAL"]
CITIES = ["Mumbai", "Delhi", "Bengaluru", "Chennai", "Kolkata", "Pune"]
PAYMENT_METHODS = ["CARD", "UPI", "CASH", "WALLET"]
CHANNELS = ["ONLINE", "OFFLINE"]
CURRENCIES = ["INR", "USD", "EUR"]
# Sale quantities and their weights; sale statuses and their weights.
QUANTITIES = [(1, 0.4), (2, 0.3), (3, 0.15), (4, 0.1), (5, 0.04), (10, 0.01)]
STATUSES = [("SUCCESS", 0.9), ("PENDING", 0.05), ("FAILED", 0.05)]


def _epoch_micros(day: str) -> int:
    d = date.fromisoformat(day)
    return int(datetime(d.year, d.month, d.day, tzinfo=timezone.utc).timestamp()) * 1_000_000


def _on_day(ts: Column, day: str) -> Column:
    """The same UTC time of day on another date."""
    return F.timestamp_micros(F.lit(_epoch_micros(day)) + F.pmod(F.unix_micros(ts),
                                                                 F.lit(DAY_MICROS)))


def _plus_days(ts: Column, days: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + days.cast("long") * F.lit(DAY_MICROS))


def _pick(values: list, u: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def _weighted(pairs: list[tuple], u: Column) -> Column:
    """A value drawn with the given weights, by cumulative thresholds."""
    expr = None
    total = 0.0
    for value, weight in pairs[:-1]:
        total += weight
        expr = (F.when(u < total, F.lit(value)) if expr is None
                else expr.when(u < total, F.lit(value)))
    return expr.otherwise(F.lit(pairs[-1][0]))


def inject_time_anomalies(df: DataFrame, key: str = "sale_id", seed: int = 42,
                          ts: str = "sale_timestamp",
                          spikes: list[tuple[str, float]] = (("2025-10-28", 0.02),
                                                             ("2025-07-20", 0.01)),
                          future_share: float = 0.025, future_days: int = 365) -> DataFrame:
    """Move shares of rows onto spike days (keeping their UTC time of day)
    and push a further share 1..``future_days`` days into the future."""
    v = unit_draw(seed, "time", F.col(key))
    step = F.lit(1) + F.floor(F.lit(future_days) * unit_draw(seed, "future", F.col(key)))
    expr = None
    lower = 0.0
    for day, share in spikes:
        cond = (v >= lower) & (v < lower + share)
        expr = F.when(cond, _on_day(F.col(ts), day)) if expr is None else \
            expr.when(cond, _on_day(F.col(ts), day))
        lower += share
    expr = expr.when((v >= lower) & (v < lower + future_share), _plus_days(F.col(ts), step))
    return df.withColumn(ts, expr.otherwise(F.col(ts)))


def inject_outliers(df: DataFrame, key: str = "sale_id", seed: int = 42,
                    column: str = "total_amount", share: float = 0.003) -> DataFrame:
    """A share of very large amounts in [1e5, 1e6] and as many very small
    ones in [1, 5], rounded to cents."""
    v = unit_draw(seed, "outlier", F.col(key))
    w = unit_draw(seed, "outlier_amount", F.col(key))
    return df.withColumn(column, F.when(v < share, F.round(100000 + 900000 * w, 2))
                         .when(v < 2 * share, F.round(1 + 4 * w, 2))
                         .otherwise(F.col(column)))


def inject_nulls(df: DataFrame, columns: list[str] = ("customer_id", "payment_method",
                                                      "channel"),
                 rate: float = 0.025, key: str = "sale_id", seed: int = 42) -> DataFrame:
    """Null out each listed column in a share of rows, one draw per column."""
    out = df
    for c in columns:
        u = unit_draw(seed, f"null_{c}", F.col(key))
        out = out.withColumn(c, F.when(u >= rate, F.col(c)))
    return out


def inject_bad_values(df: DataFrame, key: str = "sale_id", seed: int = 42) -> DataFrame:
    """Out-of-domain payment methods (1% CRYPTO, 0.5% UNKNOWN) and, with an
    independent draw, the wrong-type currency text '9999' in 0.5% of rows."""
    v = unit_draw(seed, "bad_payment", F.col(key))
    w = unit_draw(seed, "wrong_type", F.col(key))
    return (df.withColumn("payment_method", F.when(v < 0.01, F.lit("CRYPTO"))
                          .when(v < 0.015, F.lit("UNKNOWN")).otherwise(F.col("payment_method")))
            .withColumn("currency", F.when(w < 0.005, F.lit("9999"))
                        .otherwise(F.col("currency"))))


def inject_numeric_faults(df: DataFrame, key: str = "sale_id", seed: int = 42) -> DataFrame:
    """Negative quantities in 1% of rows; totals scaled by U(0.5, 1.5) and
    rounded half-up to cents in an independent 3%."""
    neg = unit_draw(seed, "neg_quantity", F.col(key))
    scale = unit_draw(seed, "scale", F.col(key))
    factor = F.lit(0.5) + unit_draw(seed, "scale_factor", F.col(key))
    return (df.withColumn("quantity", F.when(neg < 0.01, -F.abs(F.col("quantity")))
                          .otherwise(F.col("quantity")))
            .withColumn("total_amount", F.when(scale < 0.03,
                                               F.round(F.col("total_amount") * factor, 2))
                        .otherwise(F.col("total_amount"))))


def duplicate_draw(key: str = "sale_id", seed: int = 42, share: float = 0.02) -> Column:
    return unit_draw(seed, "duplicate", F.col(key)) < share


def inject_duplicates(df: DataFrame, key: str = "sale_id", seed: int = 42,
                      share: float = 0.02) -> DataFrame:
    """Every row, plus one exact copy of each row selected by the draw."""
    return df.unionByName(df.where(duplicate_draw(key, seed, share)))


def orphan_draw(key: str = "sale_id", seed: int = 42, share: float = 0.02) -> Column:
    return unit_draw(seed, "orphan", F.col(key)) < share


def inject_orphans(df: DataFrame, parents: dict[str, DataFrame], key: str = "sale_id",
                   seed: int = 42, share: float = 0.02) -> DataFrame:
    """In a share of rows, set every foreign key past its parent's greatest
    key (by 1 + floor(1000 u)), so none of them resolves.

    ``parents`` maps each foreign-key column to its dimension, whose key
    column has the same name. The maxima are one-row aggregates.
    """
    picked = orphan_draw(key, seed, share)
    offset = F.lit(1) + F.floor(F.lit(1000) * unit_draw(seed, "orphan_key", F.col(key)))
    out = df
    for column, parent in parents.items():
        top = parent.agg(F.max(column)).first()[0] or 0
        out = out.withColumn(column, F.when(picked, (F.lit(top) + offset).cast("long"))
                             .otherwise(F.col(column)))
    return out


# ---------------------------------------------------------------- generation

def generate_dimensions(spark: SparkSession, n_sales: int, seed: int = 42,
                        first_keys: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Customers, products and stores for a sales table of ``n_sales`` rows:
    max(100, n/50), max(50, n/100) and max(10, n/500) rows."""
    starts = first_keys or {}
    n_c, n_p, n_s = max(100, n_sales // 50), max(50, n_sales // 100), max(10, n_sales // 500)
    return {
        "dim_customers": customers(spark, n_c, seed, starts.get("customer_id", 1)),
        "dim_products": products(spark, n_p, seed, starts.get("product_id", 1)),
        "dim_stores": stores(spark, n_s, seed, starts.get("store_id", 1)),
    }


def customers(spark: SparkSession, n: int, seed: int, first_key: int = 1,
              signup_day: str = "2024-01-01") -> DataFrame:
    k = F.col("customer_id")
    return spark.range(first_key, first_key + n).select(
        F.col("id").alias("customer_id"),
        F.concat(F.lit("First"), k.cast("string")).alias("first_name"),
        F.concat(F.lit("Last"), k.cast("string")).alias("last_name"),
        F.concat(F.lit("customer"), k.cast("string"), F.lit("@example.com")).alias("email"),
        F.date_add(F.lit(signup_day).cast("date"),
                   F.floor(unit_draw(seed, "signup", k) * 365).cast("int")).alias("signup_date"),
        _pick(COUNTRIES, unit_draw(seed, "country", k)).alias("country"),
        _pick(SEGMENTS, unit_draw(seed, "segment", k)).alias("segment"),
        F.timestamp_micros(F.lit(_epoch_micros(signup_day))).alias("updated_at"))


def products(spark: SparkSession, n: int, seed: int, first_key: int = 1) -> DataFrame:
    k = F.col("product_id")
    return spark.range(first_key, first_key + n).select(
        F.col("id").alias("product_id"),
        F.concat(F.lit("Product "), k.cast("string")).alias("product_name"),
        _pick(CATEGORIES, unit_draw(seed, "category", k)).alias("category"),
        F.concat(F.lit("SUB"), (F.floor(unit_draw(seed, "sub", k) * 5) + 1).cast("string"))
        .alias("subcategory"),
        F.round(F.lit(10.0) + unit_draw(seed, "price", k) * 990, 2).alias("base_price"))


def stores(spark: SparkSession, n: int, seed: int, first_key: int = 1) -> DataFrame:
    k = F.col("store_id")
    return spark.range(first_key, first_key + n).select(
        F.col("id").alias("store_id"),
        F.concat(F.lit("Store "), k.cast("string")).alias("store_name"),
        _pick(REGIONS, unit_draw(seed, "region", k)).alias("region"),
        _pick(CITIES, unit_draw(seed, "city", k)).alias("city"),
        F.lit("IN").alias("country"),
        (unit_draw(seed, "online", k) < 0.2).cast("int").alias("is_online"))


def _normal(seed: int, salt: str, key: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two hashed draws."""
    u1 = F.greatest(unit_draw(seed, salt + "_1", key), F.lit(1e-12))
    u2 = unit_draw(seed, salt + "_2", key)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def sales(spark: SparkSession, n: int, seed: int, n_customers: int, n_products: int,
          n_stores: int, first_key: int = 1, start_day: str = "2025-01-01",
          days: int = 365) -> DataFrame:
    """Sales lines over ``days`` days with weighted quantity and status, price
    max(10, N(500, 200)) and total = quantity x price rounded to cents.
    Foreign keys are drawn from 1..n of each dimension."""
    k = F.col("sale_id")
    offset = F.floor(unit_draw(seed, "when", k) * days * DAY_MICROS).cast("long")
    price = F.round(F.greatest(F.lit(10.0), F.lit(500.0) + 200.0 * _normal(seed, "price", k)), 2)
    out = spark.range(first_key, first_key + n).select(
        F.col("id").alias("sale_id"),
        (F.floor(unit_draw(seed, "customer", k) * n_customers) + 1).cast("long")
        .alias("customer_id"),
        (F.floor(unit_draw(seed, "store", k) * n_stores) + 1).cast("long").alias("store_id"),
        (F.floor(unit_draw(seed, "product", k) * n_products) + 1).cast("long").alias("product_id"),
        F.timestamp_micros(F.lit(_epoch_micros(start_day)) + offset).alias("sale_timestamp"),
        _weighted(QUANTITIES, unit_draw(seed, "quantity", k)).cast("int").alias("quantity"),
        price.alias("unit_price"),
        _pick(PAYMENT_METHODS, unit_draw(seed, "payment", k)).alias("payment_method"),
        _pick(CHANNELS, unit_draw(seed, "channel", k)).alias("channel"),
        _weighted(STATUSES, unit_draw(seed, "status", k)).alias("status"),
        _pick(CURRENCIES, unit_draw(seed, "currency", k)).alias("currency"))
    out = out.withColumn("total_amount", F.round(F.col("quantity") * F.col("unit_price"), 2))
    out = out.withColumn("ingested_at_ms", (F.unix_micros("sale_timestamp") / 1000).cast("long")
                         + F.floor(unit_draw(seed, "load", k) * 3_600_000).cast("long"))
    out = out.withColumn("remarks", F.lit(None).cast("string"))
    return out.select("sale_id", "customer_id", "store_id", "product_id", "sale_timestamp",
                      "quantity", "unit_price", "total_amount", "payment_method", "channel",
                      "status", "currency", "ingested_at_ms", "remarks")


def generate_star(spark: SparkSession, n_sales: int, seed: int = 42,
                  with_faults: bool = True) -> dict[str, DataFrame]:
    """A star schema of ``n_sales`` sales; with faults injected into the
    sales: time spikes and future dates, outliers, nulls, bad domain values,
    numeric faults, orphans and duplicates (in that order)."""
    dims = generate_dimensions(spark, n_sales, seed)
    n_c = max(100, n_sales // 50)
    n_p = max(50, n_sales // 100)
    n_s = max(10, n_sales // 500)
    fact = sales(spark, n_sales, seed, n_c, n_p, n_s)
    if with_faults:
        fact = inject_time_anomalies(fact, seed=seed)
        fact = inject_outliers(fact, seed=seed)
        fact = inject_nulls(fact, seed=seed)
        fact = inject_bad_values(fact, seed=seed)
        fact = inject_numeric_faults(fact, seed=seed)
        fact = inject_orphans(fact, {"customer_id": dims["dim_customers"],
                                     "product_id": dims["dim_products"],
                                     "store_id": dims["dim_stores"]}, seed=seed)
        fact = inject_duplicates(fact, seed=seed)
    return {**dims, "fact_sales": fact}


def indexed_keys(df: DataFrame, key: str, bucket_keys: int = 100_000) -> DataFrame:
    """Distinct non-null keys numbered 0..n-1 (``_i``), for drawing a key
    uniformly by joining on a drawn index. Keys are numbered within hashed
    buckets of about ``bucket_keys``; only the buckets' sizes are summed in
    one place and sent to all tasks."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    buckets = keys.count() // bucket_keys + 1
    placed = keys.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    sizes = placed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_bucket", (F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size"))
                          .alias("_start"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    return (placed.withColumn("_n", within).join(F.broadcast(starts), "_bucket")
            .select(key, (F.col("_start") + F.col("_n") - 1).alias("_i")))


def daily_increment(spark: SparkSession, tables: dict[str, DataFrame], batch_date: str,
                    seed: int = 42, n_customers: int = 500, n_products: int = 200,
                    n_stores: int = 50, n_sales: int = 50_000) -> dict[str, DataFrame]:
    """New rows for one day: dimension rows with the consecutive keys after
    each table's greatest key, and sales on ``batch_date`` (UTC) whose
    customer, product and store are drawn from old and new dimension rows."""
    keys = {"dim_customers": "customer_id", "dim_products": "product_id",
            "dim_stores": "store_id", "fact_sales": "sale_id"}
    tops = {}
    for name, key in keys.items():
        tops[name] = tables[name].agg(F.max(key)).first()[0] or 0
    day_seed = seed * 100_003 + date.fromisoformat(batch_date).toordinal()
    new = {
        "dim_customers": customers(spark, n_customers, day_seed, tops["dim_customers"] + 1,
                                   batch_date),
        "dim_products": products(spark, n_products, day_seed, tops["dim_products"] + 1),
        "dim_stores": stores(spark, n_stores, day_seed, tops["dim_stores"] + 1),
    }
    base = sales(spark, n_sales, day_seed, 1, 1, 1, tops["fact_sales"] + 1, batch_date, 1)
    fact = base.drop("customer_id", "product_id", "store_id")
    for dim, key in (("dim_customers", "customer_id"), ("dim_products", "product_id"),
                     ("dim_stores", "store_id")):
        pool = tables[dim].select(key).unionByName(new[dim].select(key))
        index = indexed_keys(pool, key)
        size = index.count()
        draw = F.floor(unit_draw(day_seed, f"pick_{key}", F.col("sale_id")) * size).cast("long")
        fact = fact.withColumn("_i", draw).join(index, "_i").drop("_i")
    new["fact_sales"] = fact.select(*base.columns)
    return new
