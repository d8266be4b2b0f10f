"""Streaming jobs over the payments sheet.

Each ``start_*`` function takes a streaming DataFrame of payment rows (see
:func:`payment_stream`) and returns the started :class:`StreamingQuery`; each
``read_*`` function reads the sink's current content as a batch table.  The default
trigger processes everything available, in micro-batches, and stops.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.functions.dates import payment_date, utc_date
from saldo.functions.labels import payment_level
from saldo.functions.money import MONEY, zero
from saldo.operators.ledger import contract_ledger
from saldo.operators.payments import PAYMENT_COLUMNS, contract_level_payments
from saldo.sources.schemas import PAGOS_RECIBIDOS
from saldo.streaming.changelog import DEFAULT_FULL_EVERY, Changelog

DEFAULT_TRIGGER = {"availableNow": True}
LATE_AFTER_DAYS = 30

#: Keeps a stream's state on the executors' disks and bounds the memory of all its stores there.
_STATE = "spark.sql.streaming.stateStore"
DISK_STATE = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


def payment_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Payment rows from Parquet files landing in ``source_dir``, oldest first."""
    return (
        spark.readStream.schema(PAGOS_RECIBIDOS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def _writer(df: DataFrame, checkpoint_dir: str, trigger: dict | None, mode: str):
    return df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir).trigger(
        **(trigger or DEFAULT_TRIGGER)
    )


def _start_with_disk_state(writer, spark: SparkSession) -> StreamingQuery:
    """Start a stream under ``DISK_STATE``, but for what the session sets itself.  A stream
    copies the session's settings when it starts, so other streams keep theirs."""
    unset = [k for k in DISK_STATE if spark.conf.get(k, None) is None]
    try:
        for key in unset:
            spark.conf.set(key, DISK_STATE[key])
        return writer.start()
    finally:
        for key in unset:
            spark.conf.unset(key)


# -- paid by contract -------------------------------------------------------------------


def paid_by_contract_updates(stream: DataFrame) -> DataFrame:
    """Running contract-level totals per contract code, kept in the state store."""
    return (
        contract_level_payments(stream)
        .where(F.col("codigo_proforma").isNotNull())
        .groupBy("codigo_proforma")
        .agg(
            F.sum("monto_pagado").alias("_total"),
            F.count("monto_pagado").alias("n_pagos"),
            F.max(payment_date("fecha_pago")).alias("fecha_ultimo_pago"),
        )
    )


def _paid_rows(updates: DataFrame) -> DataFrame:
    return updates.select(
        "codigo_proforma",
        F.coalesce(F.col("_total"), zero()).cast(MONEY).alias("total_pagado"),
        F.col("n_pagos").cast("bigint"),
        "fecha_ultimo_pago",
    )


def start_paid_by_contract(
    stream: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    full_every: int = DEFAULT_FULL_EVERY,
) -> StreamingQuery:
    """Keep contract-level paid totals current: after every micro-batch the totals
    of the contracts it paid are written to the sink's changelog."""
    sink = Changelog(sink_dir, ["codigo_proforma"], full_every)

    def on_batch(updates: DataFrame, batch_id: int) -> None:
        sink.write_batch(_paid_rows(updates), batch_id)

    return _writer(paid_by_contract_updates(stream), checkpoint_dir, trigger, "update").foreachBatch(on_batch).start()


def read_paid_by_contract(spark: SparkSession, sink_dir: str) -> DataFrame:
    return Changelog(sink_dir, ["codigo_proforma"]).current(spark)


# -- contract ledger --------------------------------------------------------------------


def start_contract_ledger(
    stream: DataFrame,
    sales: DataFrame,
    ledger_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    full_every: int = DEFAULT_FULL_EVERY,
) -> StreamingQuery:
    """Keep the contract ledger current: after every micro-batch, the ledger rows of
    the contracts it paid are recomputed from their running totals and upserted.

    ``sales`` is the sales base as a static table (best a written one).  Before the
    first batch the ledger holds every sale with nothing paid.  The sales are dealt out by
    contract once and stay so on the executors' disks while the session lasts; a batch
    shuffles only its own totals.
    """
    sink = Changelog(ledger_dir, ["codigo_proforma"], full_every)
    spark = sales.sparkSession
    try:
        spark.read.parquet(sink.batch_path(-1)).schema
    except Exception:
        empty = spark.createDataFrame(
            [], "codigo_proforma string, total_pagado decimal(18,2), n_pagos bigint, fecha_ultimo_pago date"
        )
        sink.write_batch(contract_ledger(sales, F.broadcast(empty)), -1)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = sales.where(F.col("codigo_proforma").isNotNull()).repartition(partitions, "codigo_proforma")
    dealt = dealt.persist(StorageLevel.DISK_ONLY)

    def on_batch(updates: DataFrame, batch_id: int) -> None:
        paid = _paid_rows(updates).persist()  # used twice; the totals are computed once
        try:
            touched = dealt.join(paid.select("codigo_proforma"), "codigo_proforma", "left_semi")
            sink.write_batch(contract_ledger(touched, paid), batch_id)
        finally:
            paid.unpersist()

    return _writer(paid_by_contract_updates(stream), checkpoint_dir, trigger, "update").foreachBatch(on_batch).start()


def read_contract_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return Changelog(ledger_dir, ["codigo_proforma"]).current(spark)


# -- de-duplication ---------------------------------------------------------------------


def start_payment_dedup(
    stream: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Pass each distinct payment row on once, when it first arrives, appending to a
    Parquet sink (exactly-once through the sink's own commit log).

    Seen rows stay in the state store for good, since a branch may send a file of any age,
    so the store keeps them on disk.  A checkpoint made with another store goes on with it."""
    distinct = stream.dropDuplicates(list(PAYMENT_COLUMNS))
    writer = _writer(distinct, checkpoint_dir, trigger, "append").format("parquet").option("path", sink_dir)
    return _start_with_disk_state(writer, stream.sparkSession)


def read_parquet_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.schema(PAGOS_RECIBIDOS).parquet(sink_dir)


# -- late payments ----------------------------------------------------------------------


def late_payments(stream: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows keyed more than ``after_days`` days after the payment day."""
    paid_on = payment_date("fecha_pago")
    delay = F.datediff(utc_date("registrado_en"), paid_on)
    return stream.select(
        "codigo_proforma",
        "referencia",
        "monto_pagado",
        paid_on.alias("fecha_pago_dia"),
        "registrado_en",
        delay.cast("int").alias("dias_retraso"),
    ).where(F.col("dias_retraso") > after_days)


def start_late_payments(
    stream: DataFrame, alerts_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append late rows to an alert table as they arrive."""
    return _writer(late_payments(stream), checkpoint_dir, trigger, "append").format("parquet").option(
        "path", alerts_dir
    ).start()


# -- daily collections ------------------------------------------------------------------


def daily_collections_updates(stream: DataFrame) -> DataFrame:
    """Running rows and amount per payment day and level; late rows update past days."""
    dated = stream.withColumn("dia", payment_date("fecha_pago")).where(F.col("dia").isNotNull())
    return dated.groupBy("dia", payment_level("tipo_item", "codigo_item").alias("nivel")).agg(
        F.count(F.lit(1)).alias("pagos"), F.sum("monto_pagado").alias("_monto")
    )


def start_daily_collections(
    stream: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    full_every: int = DEFAULT_FULL_EVERY,
) -> StreamingQuery:
    sink = Changelog(sink_dir, ["dia", "nivel"], full_every)

    def on_batch(updates: DataFrame, batch_id: int) -> None:
        rows = updates.select(
            "dia", "nivel", F.col("pagos").cast("bigint"), F.coalesce("_monto", zero()).cast(MONEY).alias("monto")
        )
        sink.write_batch(rows, batch_id)

    return _writer(daily_collections_updates(stream), checkpoint_dir, trigger, "update").foreachBatch(on_batch).start()


def read_daily_collections(spark: SparkSession, sink_dir: str) -> DataFrame:
    return Changelog(sink_dir, ["dia", "nivel"]).current(spark)
