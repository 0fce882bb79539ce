"""The streaming jobs.  Each ``*_stream(spark, tables_dir)`` runs the stream over
everything available (``availableNow``), then returns the published result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ventana.functions.cleaning import month_key_lenient
from ventana.functions.columns import div_half_up, is_non_empty, not_blank, pos, round_double
from ventana.operators.ranking import attach_scalars
from ventana.operators.scoring import rule_scorer
from ventana.plans.loading import apply_uploads, ledger_store
from ventana.session import state_dir
from ventana.sources.tables import conform_ledger
from ventana.streaming.versioned import ChangeLogTable, VersionedTable


def ledger_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """The ledger table read as a stream of appended Parquet files."""
    raw = table_stream(spark, tables_dir, "invoice_ledger", table_schema(spark, tables_dir, "invoice_ledger"), max_files)
    return conform_ledger(raw)


def table_schema(spark: SparkSession, tables_dir: str, name: str):
    """The stored schema of a table's files (read from the Parquet footers)."""
    return spark.read.parquet(_table_files(tables_dir, name)).schema


def _table_files(tables_dir: str, name: str) -> str:
    """A path that matches a table stored as a file or a folder, and files added beside it."""
    return f"{tables_dir.rstrip('/')}/{{{name},{name}-*}}.parquet"


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table: ``<name>.parquet`` (a file or a folder of part
    files) and ``<name>-*.parquet`` beside it.  A batch takes all waiting files, or at most
    ``max_files``.
    """
    stream = spark.readStream.schema(schema)
    if max_files:
        stream = stream.option("maxFilesPerTrigger", max_files)
    return stream.parquet(_table_files(tables_dir, name))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _dirs(spark: SparkSession, job: str, tables_dir: str) -> tuple[str, str]:
    base = state_dir(spark, f"stream_{job}", tables_dir)
    return f"{base}/checkpoint", f"{base}/output"


# ---------------------------------------------------------------------------
# Stateless: score each line as it arrives
# ---------------------------------------------------------------------------

def score_ledger_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-score every arriving ledger line; the file sink appends each id exactly once."""
    checkpoint, output = _dirs(spark, "score_ledger", tables_dir)
    rows = ledger_stream(spark, tables_dir).select(
        "id",
        F.coalesce("venta", F.lit(0).cast("decimal(15,4)")).alias("venta"),
        F.coalesce("mb", F.lit(0).cast("decimal(15,4)")).alias("mb"),
        "cliente",
        "tipo_de_cliente",
        "categoria",
    )
    scored = rule_scorer(rows).select(
        "id",
        F.round("_p", 4).alias("probability"),
        F.when(F.col("_p") >= 0.5, 1).otherwise(0).alias("prediction"),
    )
    _run(scored.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.parquet(output)


# ---------------------------------------------------------------------------
# Stateful aggregations with an upserted result table
# ---------------------------------------------------------------------------

CUSTOMER_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("cliente", T.StringType()),
        T.StructField("lineas", T.LongType()),
        T.StructField("ventas", T.DecimalType(25, 4)),
        T.StructField("margen", T.DecimalType(25, 4)),
        T.StructField("primera_compra", T.StringType()),
        T.StructField("ultima_compra", T.StringType()),
    ]
)


def customer_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer running totals kept in the streaming state store; every batch's
    updated customers are upserted into the result table."""
    checkpoint, output = _dirs(spark, "customer_totals", tables_dir)
    table = ChangeLogTable(spark, output, CUSTOMER_TOTALS_SCHEMA, ["cliente"])
    dated = F.when(is_non_empty("fecha"), F.col("fecha"))
    totals = (
        ledger_stream(spark, tables_dir)
        .filter(not_blank("cliente"))
        .groupBy("cliente")
        .agg(
            F.count(F.lit(1)).alias("lineas"),
            F.sum(pos("venta")).cast("decimal(25,4)").alias("ventas"),
            F.sum(pos("mb")).cast("decimal(25,4)").alias("margen"),
            F.min(dated).alias("primera_compra"),
            F.max(dated).alias("ultima_compra"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write_changes(batch, batch_id)

    _run(totals.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    out = table.read()
    return out.select(
        "cliente", "lineas", F.col("ventas").cast("double").alias("ventas"),
        F.col("margen").cast("double").alias("margen"), "primera_compra", "ultima_compra",
    )


FIRST_DATE_SCHEMA = T.StructType([T.StructField("cliente", T.StringType()), T.StructField("primera", T.StringType())])


def acquisition_trend_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New customers per month, kept current.  The state holds each customer's earliest date
    text; when a batch moves it earlier, the customer's row in the result table changes, and
    with it the month that counts the customer.  Rows are reduced within each task first, so a
    customer with very many lines sends one date per task."""
    checkpoint, output = _dirs(spark, "acquisition_trend", tables_dir)
    table = ChangeLogTable(spark, output, FIRST_DATE_SCHEMA, ["cliente"])
    firsts = (
        ledger_stream(spark, tables_dir)
        .filter(not_blank("cliente") & (F.length(F.trim(F.col("fecha"))) >= 7))
        .groupBy("cliente")
        .agg(F.min("fecha").alias("primera"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write_changes(batch, batch_id)

    _run(firsts.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    months = table.read().select(month_key_lenient("primera", None).alias("mes")).where("mes IS NOT NULL")
    return months.groupBy("mes").agg(F.count("*").alias("nuevos_clientes")).orderBy("mes")


INVOICE_MONTH_SCHEMA = T.StructType(
    [
        T.StructField("mes", T.StringType()),
        T.StructField("factura", T.StringType()),
        T.StructField("lineas", T.LongType()),
        T.StructField("ventas_netas", T.DecimalType(25, 4)),
        T.StructField("ventas", T.DecimalType(25, 4)),
    ]
)


def monthly_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales by sale date.  State is kept per (month, invoice) with no watermark,
    so lines that arrive long after their sale still land in their own month; distinct
    invoices per month are counted from that table."""
    checkpoint, output = _dirs(spark, "monthly_sales", tables_dir)
    table = ChangeLogTable(spark, output, INVOICE_MONTH_SCHEMA, ["mes", "factura"])
    state = (
        ledger_stream(spark, tables_dir)
        .filter(F.col("date").isNotNull())
        .groupBy(F.date_format("date", "yyyy-MM").alias("mes"), "factura")
        .agg(
            F.count(F.lit(1)).alias("lineas"),
            F.coalesce(F.sum("venta"), F.lit(0)).cast("decimal(25,4)").alias("ventas_netas"),
            F.sum(pos("venta")).cast("decimal(25,4)").alias("ventas"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write_changes(batch, batch_id)

    _run(state.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    per_invoice = table.read()
    return (
        per_invoice.groupBy("mes")
        .agg(
            F.sum("lineas").cast("long").alias("lineas"),
            F.sum("ventas_netas").cast("double").alias("ventas_netas"),
            F.sum("ventas").cast("double").alias("ventas"),
            F.count("factura").alias("facturas"),
        )
        .orderBy("mes")
    )


TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("total_records", T.LongType()),
        T.StructField("_s", T.DecimalType(25, 4)),
        T.StructField("_g", T.DecimalType(25, 4)),
    ]
)


def dashboard_summary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures kept current by two streaming queries over the same rows:
    a running aggregate of rows and credit-free sums (one row, published per batch),
    and a de-duplication of customer, invoice and product keys whose first sightings
    go to an exactly-once file sink.  Distinct counts are counts of that sink."""
    checkpoint, output = _dirs(spark, "dashboard_summary", tables_dir)
    totals_table = VersionedTable(spark, f"{output}/totals", TOTALS_SCHEMA)
    rows = ledger_stream(spark, tables_dir).select("cliente", "factura", "articulo", "venta", "mb")

    totals = rows.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.coalesce(F.sum(pos("venta")), F.lit(0)).cast("decimal(25,4)").alias("_s"),
        F.coalesce(F.sum(pos("mb")), F.lit(0)).cast("decimal(25,4)").alias("_g"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals_table.write(batch, batch_id)

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish), f"{checkpoint}/totals")

    pairs = F.array(
        *[F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")) for k, c in
          (("c", "cliente"), ("f", "factura"), ("a", "articulo"))]
    )
    first_seen = rows.select(F.inline(pairs)).filter(not_blank("value")).dropDuplicates(["kind", "value"])
    keys_path = f"{output}/keys"
    _run(first_seen.writeStream.format("parquet").option("path", keys_path).outputMode("append"),
         f"{checkpoint}/keys")

    distinct = spark.read.schema("kind string, value string").parquet(keys_path).agg(
        F.count_if(F.col("kind") == "c").alias("unique_clients"),
        F.count_if(F.col("kind") == "f").alias("unique_invoices"),
        F.count_if(F.col("kind") == "a").alias("unique_products"),
    )
    both = attach_scalars(totals_table.read(), distinct)
    s, g = F.col("_s"), F.col("_g")
    return both.select(
        "total_records",
        "unique_clients",
        "unique_invoices",
        "unique_products",
        round_double(s, 2).alias("total_sales"),
        round_double(g, 2).alias("total_margin"),
        div_half_up(g * 100, s, 2).alias("average_margin_percentage"),
        div_half_up(s, "unique_invoices", 2).alias("average_transaction_value"),
        div_half_up(s, "unique_clients", 2).alias("average_sales_per_client"),
    )


# ---------------------------------------------------------------------------
# The upload job as a stream of arriving files
# ---------------------------------------------------------------------------

def load_uploaded_files_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load uploaded files as they arrive, in any order and in batches of any size.

    The ledger is that of the batch job over the same files: a file that arrives late takes its
    place by upload time.  The store knows the files it has loaded, so a replayed batch adds
    nothing.  Each batch writes only its own rows.
    """
    store = ledger_store(spark, tables_dir, "stream_load_uploads")
    uploads = table_stream(spark, tables_dir, "csv_uploads", table_schema(spark, tables_dir, "csv_uploads"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        apply_uploads(store, None, batch)

    _run(uploads.writeStream.foreachBatch(publish), f"{store.root}/checkpoint")
    return store.read()
