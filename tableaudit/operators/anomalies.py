"""Unusual sales days, judged by the days before them and by exact quartiles of all amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import qcol
from ..session import checkpoint_dir
from .transforms import utc_date

DAYS_BEFORE = 28


def exact_quantiles(df: DataFrame, column: str, shares: list[float]) -> list[float | None]:
    """The value at each share of a column's sorted values, interpolated between neighbouring ranks.

    NULL and NaN are left out; without values every quantile is None. Equal values are
    counted first, and the distinct ones are dealt to ranges. The rows in each range tell
    which one holds a rank, so only that range is searched and no task sorts the column.
    """
    value = qcol(column).cast("double")
    counts = df.select(value.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    checkpoint_dir(df.sparkSession)
    # stored, as ranges could fall differently when computed again
    dealt = counts.repartitionByRange("v").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = sorted(dealt.groupBy("part").agg(F.min("v").alias("least"), F.sum("n").alias("n")).collect(), key=lambda r: r["least"])
    total = sum(r["n"] for r in parts)
    if not total:
        return [None] * len(shares)
    places = [share * (total - 1) for share in shares]
    ranks = sorted({rank for p in places for rank in (int(p), min(int(p) + 1, total - 1))})
    wanted, before = [], 0
    for r in parts:
        wanted += [(r["part"], rank, rank - before) for rank in ranks if before <= rank < before + r["n"]]
        before += r["n"]
    looked_up = df.sparkSession.createDataFrame(wanted, "part int, rank long, inside long")
    up_to = F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    searched = dealt.where(F.col("part").isin([w[0] for w in wanted])).withColumn("up_to", up_to)
    found = searched.join(F.broadcast(looked_up), "part").where("inside < up_to and inside >= up_to - n")
    at = {r["rank"]: r["v"] for r in found.select("rank", "v").collect()}
    return [at[int(p)] + (p - int(p)) * (at[min(int(p) + 1, total - 1)] - at[int(p)]) for p in places]


def detect_sales_anomalies(sales: DataFrame) -> DataFrame:
    """One row per UTC date from the first to the last sale: its sales, the usual number, a verdict and its extreme amounts.

    typical_rows is the median of the DAYS_BEFORE dates before, dates without sales
    included, and NULL where there are fewer. A day with more than twice as many sales is
    a SPIKE, one with less than half a DROP. An amount is extreme if it lies three
    interquartile ranges or more outside the quartiles of all amounts, or is NaN.
    """
    sales = sales.where(qcol("sale_timestamp").isNotNull())
    low, high = exact_quantiles(sales, "total_amount", [0.25, 0.75])
    amount = qcol("total_amount").cast("double")
    extreme = F.isnan(amount)
    if low is not None:
        extreme = extreme | (amount < low - 3 * (high - low)) | (amount > high + 3 * (high - low))
    days = sales.groupBy(utc_date(qcol("sale_timestamp")).alias("sale_date")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(extreme).alias("extreme_amounts"))
    calendar = days.agg(F.min("sale_date").alias("a"), F.max("sale_date").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("sale_date"))
    filled = calendar.join(days, "sale_date", "left").fillna(0, ["row_count", "extreme_amounts"])
    # one row per date: the window is as long as the calendar, however many sales there are
    earlier = F.array_sort(F.collect_list("row_count").over(Window.partitionBy(F.lit(0)).orderBy("sale_date").rowsBetween(-DAYS_BEFORE, -1)))
    middle = DAYS_BEFORE // 2
    filled = filled.withColumn("earlier", earlier).withColumn("typical_rows", F.when(
        F.size("earlier") == DAYS_BEFORE, (F.get("earlier", F.lit(middle - 1)) + F.get("earlier", F.lit(middle))) / 2))
    volume = (F.when(F.col("typical_rows").isNull(), None).when(F.col("row_count") > 2 * F.col("typical_rows"), "SPIKE")
              .when(F.col("row_count") < F.col("typical_rows") / 2, "DROP").otherwise("NORMAL"))
    return filled.select("sale_date", "row_count", "typical_rows", volume.alias("volume"), "extreme_amounts")
