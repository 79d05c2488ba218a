"""Streaming jobs over delivery files landing in a folder.

Delivery line tables (arquivo, linha, conteudo) land as Parquet files; the
stream reads each new file once.  Binding fields by each file's header needs
the whole file, which a micro-batch holds, so the stateful jobs process each
micro-batch with ``foreachBatch`` and write their per-batch results to a
folder of their own per attempt, committed by one appended row; a batch
replayed after a failure is written again as a new attempt and readers use
the last committed one.  The checkpoint records which files and batches
are done, so a restart neither loses nor repeats a file.  Running totals are
the sum of the per-batch results.

The watermark job is a native event-time aggregation: late records beyond
the watermark are dropped by the engine, and every micro-batch writes the
days whose counts changed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar import model
from vigistar.functions.dates import date_key, in_calendar, parse_date
from vigistar.functions.numbers import percentage
from vigistar.functions.text import cleanse_value
from vigistar.plans.cleanse import (cleanse_feed, delivery_path, feed_path, region_rules,
                                    rules_path, with_region)
from vigistar.plans.delivery import ensure_main_load
from vigistar.plans.dimensions import LOCATION_MEMBER
from vigistar.plans.load import STAGE_TABLE, load_delivery
from vigistar.plans.warehouse import star_snapshot
from vigistar.session import workspace
from vigistar.sources.delivery import line_census, parse_delivery

LANDING_GLOB = "entregas*.parquet"
WATERMARK_DELAY = "30 days"
# Delivery files per micro-batch of the indicator and load streams: bounds a
# batch's size when a large backlog has landed.
FILES_PER_TRIGGER = 1000


def line_stream(spark: SparkSession, landing_dir: str, glob: str = LANDING_GLOB,
                files_per_trigger: int | None = None) -> DataFrame:
    """Delivery line tables landing in ``landing_dir`` as a stream, single files or folders of part files."""
    reader = spark.readStream.schema(model.DELIVERY_LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{landing_dir}/{glob}")


def landed_headers(spark: SparkSession, landing_dir: str, glob: str = LANDING_GLOB) -> DataFrame:
    """Header lines of everything landed so far: a delivery's parts can be spread over micro-batches."""
    return (spark.read.schema(model.DELIVERY_LINE_SCHEMA).parquet(f"{landing_dir}/{glob}")
            .filter(F.col("linha") == 1))


class BatchOutputs:
    """Per-batch results of one micro-batch attempt, committed in one step.

    Each attempt writes under ``<name>/batch=<id>/attempt=<uuid>`` and then
    appends one row to ``_commits``.  Readers take, for every batch, the
    last committed attempt, so a replayed batch never needs an earlier
    attempt's files removed and a failed attempt is never read.
    """

    def __init__(self, folder: str, batch_id: int):
        self.folder = folder
        self.batch_id = batch_id
        self.attempt = uuid.uuid4().hex

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}/batch={self.batch_id}/attempt={self.attempt}"

    def write(self, df: DataFrame, name: str) -> None:
        df.write.mode("errorifexists").parquet(self.path(name))

    def commit(self, spark: SparkSession) -> None:
        row = [(self.batch_id, self.attempt, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))]
        spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append") \
            .parquet(f"{self.folder}/_commits")


COMMIT_SCHEMA = "batch long, attempt string, committed_at timestamp"


def run_batches(stream: DataFrame, process, checkpoint: str, output_mode: str = "append") -> None:
    query = (stream.writeStream.foreachBatch(process).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def committed_results(spark: SparkSession, folder: str, name: str, schema: str,
                      before: int | None = None) -> DataFrame:
    """Committed per-batch results of ``name`` (the last attempt of each batch), or those of batches ``before`` one."""
    try:
        commits = spark.read.parquet(f"{folder}/_commits")
        parts = spark.read.parquet(f"{folder}/{name}")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if before is not None:
        commits = commits.filter(F.col("batch") < before)
    chosen = commits.groupBy("batch").agg(
        F.max_by("attempt", "committed_at").alias("attempt"))
    return parts.join(chosen, ["batch", "attempt"], "inner") \
        .drop("batch", "attempt")


def state_before(spark: SparkSession, folder: str, name: str, schema: str, batch_id: int) -> DataFrame:
    """What the last committed batch before ``batch_id`` wrote as ``name``; empty before the first one."""
    try:
        commits = spark.read.parquet(f"{folder}/_commits")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    last = commits.filter(F.col("batch") < batch_id).orderBy(F.desc("batch"), F.desc("committed_at")).first()
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{name}/batch={last['batch']}/attempt={last['attempt']}")


DONE = "arquivo string, block long, bits binary"


def new_lines(lines: DataFrame, out: BatchOutputs, out_dir: str) -> DataFrame:
    """The lines that no earlier batch has worked off, however they are distributed over files now.

    The source knows which files it has read, so it delivers lines again when the files of a table are rewritten.
    Each batch therefore stores which lines it worked off: a bit for each, in blocks of 32,768 lines.
    """
    spark = lines.sparkSession
    block, bit = F.bitmap_bucket_number("linha"), F.bitmap_bit_position("linha")
    done = committed_results(spark, out_dir, "done", DONE, before=out.batch_id)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    seen = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    # Two batches can hold lines of one block.
    fresh = (lines.select("*", block.alias("block")).join(
        done.groupBy("arquivo", "block").agg(F.bitmap_or_agg("bits").alias("bits")), ["arquivo", "block"], "left")
        .filter(~seen).select(*lines.columns))
    out.write(fresh, "lines")
    stored = spark.read.schema(lines.schema).parquet(out.path("lines"))
    out.write(stored.groupBy("arquivo", block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("bits")), "done")
    return stored


# ----------------------------------------------------------------------------
# Indicators over the stream: one pass per micro-batch feeds every result


def run_indicator_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                         rules: DataFrame,
                         files_per_trigger: int | None = FILES_PER_TRIGGER) -> None:
    """Process newly landed delivery files into per-batch indicator results.

    Writes, per micro-batch: monthly notification counts, headline counts and
    location members with their number of records.
    """
    n_rules = rules.count()

    def process(lines: DataFrame, batch_id: int) -> None:
        out = BatchOutputs(out_dir, batch_id)
        records, _ = parse_delivery(new_lines(lines, out, out_dir), headers=landed_headers(lines.sparkSession, landing_dir))
        tagged = with_region(cleanse_feed(records), rules, n_rules)
        out.write(tagged, "records")
        rows = lines.sparkSession.read.parquet(out.path("records"))

        day = parse_date(F.col("DataNotificacao"))
        key = date_key(day)
        monthly = rows.filter(in_calendar(key)).groupBy(
            F.date_format(day, "yyyy-MM").alias("month")).agg(F.count(F.lit(1)).alias("n"))
        out.write(monthly, "monthly")

        kpis = rows.agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("Classificacao") == F.lit(model.CONFIRMED)).cast("long").alias("confirmed"),
            F.count_if(F.col("Evolucao") == F.lit(model.COVID_DEATH)).cast("long").alias("deaths"),
            F.count_if(F.col("Evolucao") == F.lit(model.RECOVERED)).cast("long").alias("recovered"))
        out.write(kpis, "kpis")

        members = rows.groupBy(F.col("Municipio").alias("municipio"), F.col("Bairro").alias("bairro"),
                               "regional_saude").agg(F.count(F.lit(1)).alias("n_records"))
        out.write(members, "members")
        out.commit(lines.sparkSession)

    run_batches(line_stream(spark, landing_dir, files_per_trigger=files_per_trigger), process,
         f"{out_dir}/_checkpoint")


def _indicator_dir(spark: SparkSession, tables_dir: str) -> str:
    out = workspace(spark, "stream-indicators",
                    [feed_path(tables_dir), rules_path(tables_dir), delivery_path(tables_dir)])
    run_indicator_stream(spark, tables_dir, out, region_rules(spark, tables_dir))
    return out


def monthly_counts_of(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = committed_results(spark, out_dir, "monthly", "month string, n bigint")
    return parts.groupBy("month").agg(F.sum("n").cast("long").alias("n"))


def running_kpis_of(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = committed_results(spark, out_dir, "kpis",
                        "total bigint, confirmed bigint, deaths bigint, recovered bigint")
    totals = parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                         for c in ("total", "confirmed", "deaths", "recovered")])
    return totals.withColumn("fatality_pct", percentage(F.col("deaths"), F.col("confirmed")))


def new_location_members_of(spark: SparkSession, out_dir: str, main_location: DataFrame) -> DataFrame:
    """Streamed location members that ``main_location`` lacks."""
    parts = committed_results(spark, out_dir, "members",
                        "municipio string, bairro string, regional_saude string, n_records bigint")
    members = parts.groupBy(*LOCATION_MEMBER).agg(F.sum("n_records").cast("long").alias("n_records"))
    return members.join(main_location.select(*LOCATION_MEMBER), list(LOCATION_MEMBER), "left_anti")


def stream_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly notification counts over streamed delivery files, late months updated."""
    return monthly_counts_of(spark, _indicator_dir(spark, tables_dir))


def stream_running_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline indicators over streamed delivery files."""
    return running_kpis_of(spark, _indicator_dir(spark, tables_dir))


def stream_new_location_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location members of the streamed delivery that the main warehouse lacks."""
    main = star_snapshot(spark, tables_dir)
    return new_location_members_of(spark, _indicator_dir(spark, tables_dir), main.read(spark, model.LOCATION.table))


# ----------------------------------------------------------------------------
# Loading the warehouse from the stream


def run_load_stream(spark: SparkSession, landing_dir: str, root: str, out_dir: str,
                    rules: DataFrame, files_per_trigger: int | None = FILES_PER_TRIGGER) -> None:
    """Append every landed delivery file to the warehouse at ``root``, exactly once.

    Each micro-batch is one delivery load tagged with the batch id: a replay
    of a published batch is skipped by the load itself.  Per-file line counts
    and the number of fact rows that reached the warehouse are written per
    batch.
    """
    def process(lines: DataFrame, batch_id: int) -> None:
        session = lines.sparkSession
        out = BatchOutputs(out_dir, batch_id)
        batch = new_lines(lines, out, out_dir)
        headers = landed_headers(session, landing_dir)
        records, _ = parse_delivery(batch, headers=headers)
        result = load_delivery(session, root, cleanse_feed(records), rules, f"stream-{batch_id}")
        if not result.published:
            raise RuntimeError(f"batch {batch_id} failed reconciliation: {result.reconciliation}")
        snap = result.snapshot
        staged = snap.read(session, STAGE_TABLE).select("arquivo", F.col("_id").alias("id_notificacao"))
        segment = session.read.parquet(snap.tables[model.FACT_TABLE][-1]).select("id_notificacao")
        loaded = staged.join(segment, "id_notificacao", "inner").groupBy("arquivo").agg(
            F.count(F.lit(1)).alias("n_loaded"))
        census = line_census(batch, headers)
        out.write(census.join(loaded, "arquivo", "left").select(
            "arquivo", "n_lines", "n_records", "n_quarantined",
            F.coalesce(F.col("n_loaded"), F.lit(0)).cast("long").alias("n_loaded"),
        ), "files")
        out.commit(session)

    run_batches(line_stream(spark, landing_dir, files_per_trigger=files_per_trigger), process,
         f"{out_dir}/_checkpoint")


def stream_delivery_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery files loaded into the warehouse as they arrive; one row per file."""
    out = workspace(spark, "stream-load",
                    [feed_path(tables_dir), rules_path(tables_dir), delivery_path(tables_dir)])
    root = f"{out}/warehouse"
    ensure_main_load(spark, root, tables_dir)
    run_load_stream(spark, tables_dir, root, out, region_rules(spark, tables_dir))
    counts = ["n_lines", "n_records", "n_quarantined", "n_loaded"]
    parts = committed_results(spark, out, "files", ", ".join(["arquivo string", *(f"{c} bigint" for c in counts)]))
    return parts.groupBy("arquivo").agg(*[F.sum(c).alias(c) for c in counts])


# ----------------------------------------------------------------------------
# Event-time counts with a watermark


def daily_counts_with_watermark(spark: SparkSession, landing_dir: str, out_dir: str,
                                delay: str = WATERMARK_DELAY,
                                files_per_trigger: int | None = None) -> DataFrame:
    """Daily notification counts; records later than the watermark are dropped.

    Dates outside the calendar are left out before they can move the
    watermark, so a mistyped year closes no day.  Every day is returned with
    its latest count, days that are still open included.  The engine drops a
    record whose event time is behind the watermark of the previous
    micro-batch.
    """
    lines = line_stream(spark, landing_dir, files_per_trigger=files_per_trigger)
    records, _ = parse_delivery(lines, headers=landed_headers(spark, landing_dir))
    # Cleanse in its own projection so each pattern of the date parser reads
    # a column, not a copy of the cleansing expression.
    text = records.select(cleanse_value(F.col("DataNotificacao")).alias("v"))
    days = text.select(parse_date(F.col("v")).alias("day")).filter(in_calendar(date_key(F.col("day"))))
    counts = (days.select(F.to_timestamp("day").alias("event_time")).withWatermark("event_time", delay)
              .groupBy(F.window("event_time", "1 day")).agg(F.count(F.lit(1)).alias("n"))
              .select(F.to_date(F.col("window.start")).alias("day"), "n"))

    def process(changed: DataFrame, batch_id: int) -> None:
        out = BatchOutputs(out_dir, batch_id)
        out.write(changed, "daily")
        out.commit(changed.sparkSession)

    run_batches(counts, process, f"{out_dir}/_checkpoint", output_mode="update")
    # A day's count only grows, so its largest one is the latest.
    return committed_results(spark, out_dir, "daily", "day date, n bigint").groupBy("day").agg(F.max("n").alias("n"))


def stream_daily_counts_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily notification counts over streamed delivery files with a 30-day watermark."""
    out = workspace(spark, "stream-daily", [delivery_path(tables_dir)])
    return daily_counts_with_watermark(spark, tables_dir, out)
