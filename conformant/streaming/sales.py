"""Order-line fact maintained incrementally: monthly sales and the current-order fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from conformant.functions.calendar import CALENDAR_END, CALENDAR_START
from conformant.functions.keys import surrogate_key
from conformant.functions.money import cents
from conformant.operators.dimensions import latest_rows
from conformant.operators.sequencing import number_within_group
from conformant.plans.gold import FACT_COLUMNS, fact_lines, order_keys
from conformant.plans.silver import ORDER_COLUMNS, ORDER_ITEM_COLUMNS
from conformant.sources.sinks import stored
from conformant.streaming.buckets import (
    BATCH,
    BUCKET,
    DEFAULT_BUCKETS,
    append_log,
    bucket_of,
    log_schema,
    overwrite_partitions,
    read_buckets,
    read_table,
    remove_path,
    stage_once,
    touched_buckets,
)

KIND = "feed_kind"
ORDER_KIND, LINE_KIND = "order", "line"
ORDER_MONTH = "order_month"


def envelope(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Silver orders and Silver lines (before numbering) as one stream, tagged by kind."""
    line_cols = [c for c in ORDER_ITEM_COLUMNS if c != "line_number"]
    o = orders.select(ORDER_COLUMNS).withColumn(KIND, F.lit(ORDER_KIND))
    l = lines.select(line_cols).withColumn(KIND, F.lit(LINE_KIND))
    return o.unionByName(l, allowMissingColumns=True)


def order_key_of(kind_col: Column | None = None) -> Column:
    return F.when(F.col(KIND) == ORDER_KIND, F.col("global_order_id")).otherwise(F.col("order_id"))


class _LoggedOrdersAndLines:
    """Shared handling: log orders and lines by order bucket and report touched buckets."""

    def __init__(self, root: str, n_buckets: int):
        self.root = root.rstrip("/")
        self.orders_log = f"{self.root}/orders_log"
        self.lines_log = f"{self.root}/lines_log"
        self.n_buckets = n_buckets

    def log_batch(self, batch: DataFrame, batch_id: int) -> list[int]:
        self.landed = batch.schema
        rows = batch.withColumn(BUCKET, bucket_of(order_key_of(), self.n_buckets)).persist()
        try:
            buckets = touched_buckets(rows)
            if not buckets:
                return []
            line_cols = [c for c in ORDER_ITEM_COLUMNS if c != "line_number"]
            orders = rows.where(F.col(KIND) == ORDER_KIND).select(*ORDER_COLUMNS, BUCKET)
            lines = rows.where(F.col(KIND) == LINE_KIND).select(*line_cols, BUCKET)
            self.order_schema, self.line_schema = log_schema(orders), log_schema(lines)
            append_log(orders, self.orders_log, batch_id)
            append_log(lines, self.lines_log, batch_id)
            return buckets
        finally:
            rows.unpersist()

    def logged(self, spark, buckets):
        orders = read_buckets(spark, self.orders_log, buckets, self.order_schema)
        lines = read_buckets(spark, self.lines_log, buckets, self.line_schema)
        return orders.drop(BATCH), lines.drop(BATCH)


class MonthlySalesMaintainer(_LoggedOrdersAndLines):
    """``foreachBatch`` handler keeping euro sales per shop and order month.

    Per touched order bucket it recomputes that bucket's fact rows (every
    Silver line joined to every Silver row of its order) and their sums per
    shop and month, then replaces those bucket partitions. The final figures
    add the buckets up, so late orders and lines update past months, and a
    line landing before its order counts once the order lands.
    """

    def __init__(self, root: str, n_buckets: int = DEFAULT_BUCKETS,
                 calendar_start: dt.date = CALENDAR_START, calendar_end: dt.date = CALENDAR_END):
        super().__init__(root, n_buckets)
        self.table = f"{self.root}/bucket_months"
        self.calendar_start, self.calendar_end = calendar_start, calendar_end

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        buckets = self.log_batch(batch, batch_id)
        if not buckets:
            return
        orders, lines = self.logged(spark, buckets)
        o = orders.select(
            "global_order_id",
            F.when(
                F.to_date("order_date").between(F.lit(self.calendar_start), F.lit(self.calendar_end)),
                F.col("order_date"),
            ).alias("_calendar_date"),
        )
        fact = lines.where(F.col("order_id").isNotNull()).join(o, lines["order_id"] == o["global_order_id"], "inner")
        per_bucket = fact.groupBy(
            BUCKET, "source_system",
            F.year("_calendar_date").cast("int").alias("order_year"),
            F.month("_calendar_date").cast("int").alias("order_month"),
        ).agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(cents(F.round(F.col("quantity") * F.col("unit_price_eur"), 2))).alias("gross_cents"),
        )
        overwrite_partitions(per_bucket, self.table)

    def read(self, spark) -> DataFrame:
        schema = "source_system string, order_year int, order_month int, n_lines long, gross_cents decimal(38,2)"
        return read_table(spark, self.table, StructType.fromDDL(schema)).groupBy("source_system", "order_year", "order_month").agg(
            F.sum("n_lines").cast("long").alias("n_lines"),
            F.sum("gross_cents").cast("double").alias("gross_amount_eur"),
        )


class CurrentFactMaintainer(_LoggedOrdersAndLines):
    """``foreachBatch`` handler keeping the order-line fact joined to each order's latest version.

    The fact is stored partitioned by order month. For the order buckets a
    batch touches, the fact rows are recomputed from the logs (latest order
    version per id, every logged line); the months those orders occupy now
    or occupied before are rewritten with their other rows kept. A month
    left without rows keeps one placeholder row (null order id) that
    ``read`` drops. The rewrite is staged first, so a replay repeats it
    exactly.
    """

    def __init__(self, root: str, customers: DataFrame, products: DataFrame, n_buckets: int = DEFAULT_BUCKETS,
                 calendar_start: dt.date = CALENDAR_START, calendar_end: dt.date = CALENDAR_END):
        super().__init__(root, n_buckets)
        self.table = f"{self.root}/fact"
        self.staging = f"{self.root}/staging"
        self.customers, self.products = customers, products
        self.calendar_start, self.calendar_end = calendar_start, calendar_end

    def _fresh_rows(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        latest = latest_rows(orders.drop(BUCKET), "global_order_id", "loaded_at")
        # Keys are given to every customer and product here; ``read`` drops those still unknown by then.
        keyed = order_keys(latest, latest, self.calendar_start, self.calendar_end)
        numbered, _ = number_within_group(lines.drop(BUCKET), "order_id", ["record_no"])
        fact = fact_lines(numbered, keyed, numbered, extra=("order_date",))
        return fact.withColumn(ORDER_MONTH, F.date_format("order_date", "yyyy-MM")).drop("order_date").withColumn(
            BUCKET, bucket_of("global_order_id", self.n_buckets)
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        buckets = self.log_batch(batch, batch_id)
        if not buckets:
            return
        staged_path = f"{self.staging}/batch={batch_id}"
        index_path = f"{self.root}/order_months"

        def rewrite() -> DataFrame:
            orders, lines = self.logged(spark, buckets)
            fresh = stored(self._fresh_rows(orders, lines), "fresh-fact-rows")  # joined once, then read for months and rows
            # Months the touched orders occupy now, and occupied before (from the order-month index,
            # read for the touched buckets only).
            before = read_buckets(spark, index_path, buckets, fresh.select("global_order_id", ORDER_MONTH, BUCKET).schema)
            months = {r[0] for rows in (fresh, before) for r in rows.select(ORDER_MONTH).distinct().collect()}
            if not months:
                return spark.createDataFrame([], "x int")
            in_months = F.col(ORDER_MONTH).isin([m for m in months if m is not None])
            if None in months:
                in_months = in_months | F.col(ORDER_MONTH).isNull()
            existing = read_table(spark, self.table, fresh.schema).where(in_months)
            rows = existing.where(~F.col(BUCKET).isin(buckets) & F.col("global_order_id").isNotNull()).unionByName(fresh)
            present = {r[0] for r in rows.select(ORDER_MONTH).distinct().collect()}
            empty = [(m,) for m in months if m not in present]
            if empty:
                marks = spark.createDataFrame(empty, f"{ORDER_MONTH} string")
                rows = rows.unionByName(marks, allowMissingColumns=True)
            return rows

        staged, created = stage_once(spark, staged_path, rewrite)
        if ORDER_MONTH in staged.columns:
            overwrite_partitions(staged, self.table, (ORDER_MONTH,))
            index = staged.where(F.col(BUCKET).isin(buckets)).select("global_order_id", ORDER_MONTH, BUCKET).distinct()
            overwrite_partitions(index, index_path)
        if created:
            remove_path(spark, staged_path)

    def read(self, spark) -> DataFrame:
        """The fact, with the keys of those customers and products that are in the feeds by now."""
        nothing = spark.createDataFrame([], self.landed)
        columns = nothing.select(*[c for c in self.landed.names if c != KIND]).withColumn(BUCKET, F.lit(0))
        schema = self._fresh_rows(columns.select(*ORDER_COLUMNS, BUCKET), columns.select(*[c for c in ORDER_ITEM_COLUMNS if c != "line_number"], BUCKET)).schema
        fact = read_table(spark, self.table, schema).where(F.col("global_order_id").isNotNull())
        for known, key, sk in ((self.customers, "global_customer_id", "customer_sk"), (self.products, "product_code", "product_sk")):
            keys = known.where(F.col(key).isNotNull()).select(surrogate_key(key).alias("_sk")).distinct()
            fact = fact.join(keys, F.col(sk) == F.col("_sk"), "left").withColumn(sk, F.col("_sk")).drop("_sk")
        return fact.select(FACT_COLUMNS)
