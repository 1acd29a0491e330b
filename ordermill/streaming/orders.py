"""Order files landing continuously: raw landing and a continuously maintained master.

Order files are JSON Lines (one record per line) dropped into a landing folder. The
stream reads them as text so every record's own field names can be checked: a record
whose fields are not exactly the 11 expected names (in any order) fails the query with
an error naming its file. Records are then parsed with the declared schema.

Each query keeps its progress in a checkpoint folder, so a stopped query restarted on
the same checkpoint neither loses nor repeats files, and no watermark is used: a line
landing a year late still reaches its group.

Both the raw landing and the master can run in two hops. The first hop handles every
micro-batch as a batch job (``start_batch_distinct``, ``start_batch_master_maxima``), where
map-side reduction and adaptive skew handling apply, and stages its result per batch id;
the second hop keeps the exact running state over the staged results. Hot records and hot
customers are thus reduced inside each batch before they reach a state partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermill.layout import MASTER_COLUMNS, ORDER, ORDER_MASTER
from ordermill.plans import layers
from ordermill.plans.reports import profit_by_year
from ordermill.sources.tables import LayerStore
from ordermill.streaming import settings

# Declared types of the order JSON fields, in source order.
ORDER_FIELD_TYPES = {
    "Customer ID": T.StringType(), "Discount": T.DoubleType(), "Order Date": T.StringType(),
    "Order ID": T.StringType(), "Price": T.DoubleType(), "Product ID": T.StringType(),
    "Profit": T.DoubleType(), "Quantity": T.LongType(), "Row ID": T.LongType(),
    "Ship Date": T.StringType(), "Ship Mode": T.StringType(),
}
ORDER_JSON_SCHEMA = T.StructType([T.StructField(f, ORDER_FIELD_TYPES[f]) for f in ORDER.fields])


def order_records_stream(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Order records from JSON Lines files in ``landing``, raw-layer names, oldest files first.

    Adds ``source_file``, the file each record came from.
    """
    reader = spark.readStream.format("text").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(landing).select("value", F.col("_metadata.file_path").alias("source_file"))
    lines = lines.where(F.trim("value") != "")
    keys = F.array_sort(F.map_keys(F.from_json("value", "map<string,string>")))
    expected = F.array(*[F.lit(f) for f in sorted(ORDER.fields)])
    failure = F.raise_error(
        F.concat(
            F.lit("order file "), F.col("source_file"), F.lit(" has a record with fields ["),
            F.coalesce(F.array_join(keys, ", "), F.lit("none")), F.lit("]"),
        )
    )
    checked = lines.where(F.when(F.coalesce(keys == expected, F.lit(False)), F.lit(True)).otherwise(failure))
    parsed = checked.select(F.from_json("value", ORDER_JSON_SCHEMA).alias("r"), "source_file")
    return parsed.select(
        *[F.col("r").getField(f).alias(n) for f, n in zip(ORDER.fields, ORDER.raw_names)], "source_file"
    )


def distinct_new_records(records: DataFrame) -> DataFrame:
    """Records not seen before in this query, over the 11 fields (NULL and NaN equal).

    The set of seen records lives in the query's state store; use the RocksDB state
    store provider for large histories. -0.0 becomes 0.0, as in batch DISTINCT, so a record
    is its own key and each field is shuffled once.
    """
    types = {f.name: f.dataType for f in records.schema.fields}
    keys = []
    for c in ORDER.raw_names:
        key = F.when(F.col(c) == 0.0, F.lit(0.0)).otherwise(F.col(c)) if isinstance(types[c], T.DoubleType) else F.col(c)
        keys.append(key.alias(f"_k_{c}"))
    return records.select(*keys).dropDuplicates().toDF(*ORDER.raw_names)


def start_raw_order_landing(
    records: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each new distinct order record to the raw order table at ``target``.

    The file sink commits each micro-batch once (its log lives beside the data), so
    readers of ``target`` see whole batches only. ``state_partitions`` sizes the
    deduplication state when the stream first starts (default: the session's shuffle
    partitions).
    """
    writer = (
        distinct_new_records(records)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with settings.state_partitions(records.sparkSession, state_partitions):
        return writer.start(target)


def start_batch_distinct(
    records: DataFrame,
    staging: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """First hop of a skew-safe landing: each micro-batch made distinct on its own.

    Every micro-batch of records is deduplicated as a batch DataFrame (map-side first,
    with adaptive execution), so copies of one record inside a batch collapse before any
    shuffle, and is appended to ``staging/batch=<id>``. A replayed batch appends its rows
    again rather than deleting files a running second hop may be reading; the second
    hop's deduplication state drops the repeats. Feed ``staged_records_stream(staging)`` to
    ``start_raw_order_landing``: there a record arrives at most once per staged batch
    attempt, so no single deduplication task gets a hot record's copies.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*ORDER.raw_names).distinct().write.mode("append").parquet(f"{staging}/batch={batch_id}")

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


RAW_ORDER_SCHEMA = T.StructType(
    [T.StructField(n, ORDER_FIELD_TYPES[f]) for f, n in zip(ORDER.fields, ORDER.raw_names)]
)


def staged_records_stream(spark: SparkSession, staging: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records written by ``start_batch_distinct``, as a stream, oldest files first."""
    reader = spark.readStream.schema(RAW_ORDER_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(staging).select(*ORDER.raw_names)


MASTER_SCHEMA = T.StructType(
    [
        T.StructField("Year", T.IntegerType()),
        T.StructField("Product_Category", T.StringType()),
        T.StructField("Product_Sub_Category", T.StringType()),
        T.StructField("CustomerName", T.StringType()),
        T.StructField("Profit", T.DoubleType()),
    ]
)


def start_batch_master_maxima(
    records: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    staging: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """First hop of a skew-safe master: each micro-batch's own master maxima, staged.

    Every micro-batch runs as a batch job: lines are reduced per customer, product and
    year on the map side, joined to the dimensions with adaptive execution (broadcast
    when small, skewed keys split otherwise) and grouped to master rows, which are
    appended to ``staging/batch=<id>``. A replayed batch appends its maxima again rather
    than deleting files a running second hop may be reading; maxima are idempotent, so
    reading a batch twice changes nothing downstream.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        maxima = layers.master_from_lines(batch.select(*ORDER.raw_names), customers, products)
        maxima.write.mode("append").parquet(f"{staging}/batch={batch_id}")

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def staged_master_stream(spark: SparkSession, staging: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Master rows written by ``start_batch_master_maxima``, as a stream."""
    reader = spark.readStream.schema(MASTER_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(staging).select(*MASTER_COLUMNS)


def running_master(maxima: DataFrame) -> DataFrame:
    """Highest Profit per master key over all staged maxima seen so far."""
    return maxima.groupBy("Year", "Product_Category", "Product_Sub_Category", "CustomerName").agg(
        F.max("Profit").alias("Profit")
    ).select(*MASTER_COLUMNS)


def master_stream(
    records: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Running master: highest rounded line profit per group, over all lines seen so far.

    Lines are prepared and joined to the static enriched dimensions exactly as the batch
    layer does; repeats cannot change a maximum, so no deduplication state is needed.
    Spark broadcasts a static dimension whose files are below its broadcast threshold. Beyond it,
    prefer ``start_batch_master_maxima``, which joins each batch under adaptive execution.
    """
    prepared = layers.prepared_order_lines(records.select(*ORDER.raw_names))
    joined = layers.usable_lines(prepared).join(
        customers.select("CustomerID", "CustomerName"), "CustomerID"
    ).join(products.select("ProductID", "Category", "Sub-Category"), "ProductID")
    return layers.master_from_enriched(joined).select(*MASTER_COLUMNS)


def start_master_maintenance(
    records: DataFrame,
    customers: DataFrame | None,
    products: DataFrame | None,
    store: LayerStore,
    checkpoint: str,
    available_now: bool = True,
    report_table: str | None = "profit_by_year",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep ``order_master`` (and the profit-by-year report) current as order files land.

    Each micro-batch folds its lines into the group maxima held in the query state; a
    late line raises its own year's group. After every batch the whole master is written
    from that state to a new folder and published, then the report is rebuilt from it.
    The output depends only on the state, so replaying a batch after a restart writes the
    same tables again. ``state_partitions`` sizes the group state when the stream first
    starts (default: the session's shuffle partitions).

    ``records`` are order records joined here to ``customers`` and ``products``; or, with
    both dimensions None, master rows from ``staged_master_stream``, whose per-batch maxima
    are folded into the running maxima without any join in the stream.
    """
    store.create_namespaces()

    def publish(batch: DataFrame, batch_id: int) -> None:
        run = store.new_run()
        run.run_id = f"{run.run_id}-b{batch_id}"
        staged = run.stage(ORDER_MASTER, batch)
        run.publish(staged)
        if report_table:
            report = run.stage(report_table, profit_by_year(run.read(staged)))
            run.publish(report)

    writer = (
        (
            running_master(records)
            if customers is None and products is None
            else master_stream(records, customers, products)
        )
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with settings.state_partitions(records.sparkSession, state_partitions):
        return writer.start()
