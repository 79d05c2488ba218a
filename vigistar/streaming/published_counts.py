"""Weekly notification counts that are published once they are due, then corrected.

Records arrive for months after their notification.  A week's counts are published at the first
arrival that is long enough after its end; every later arrival that changes a published count gives
one correction.  Each micro-batch continues from the counts that the one before
left, and commits its publications together with the new counts.  A batch that is repeated after a failure starts
from the same counts again.  Arrivals come in date order, so records of an arrival day that was worked
off earlier are known already, for example after the input files were rewritten.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigistar.functions.dates import parse_date
from vigistar.functions.text import cleanse_value
from vigistar.session import workspace
from vigistar.streaming.deliveries import BatchOutputs, committed_results, run_batches, state_before

ARRIVAL_GLOB = "remessas*.parquet"
ARRIVAL_SCHEMA = "protocolo long, recebido_em date, DataNotificacao string, Municipio string"
#: Days from a week's Sunday until its counts are due.
DUE_DAYS = 14
PUBLISHED = "municipio string, week_start date, recebido_em date, n_before long, n_after long, is_correction boolean"
COUNTS = "municipio string, week_start date, n long, last_arrival date"


def weekly_records(records: DataFrame) -> DataFrame:
    """Number of records for each municipality, week and arrival day.

    Records without a valid notification day, or with one after their arrival, count for nothing.
    """
    text = records.select("recebido_em", cleanse_value(F.col("Municipio")).alias("municipio"),
                          cleanse_value(F.col("DataNotificacao")).alias("day"))
    days = text.select("recebido_em", "municipio", parse_date(F.col("day")).alias("day")).filter("day <= recebido_em")
    return (days.groupBy("municipio", F.trunc("day", "week").alias("week_start"), "recebido_em")
            .agg(F.count(F.lit(1)).alias("n")))


def publish(arrived: DataFrame, arrivals: list[_dt.date], counts: DataFrame,
            last_arrival: _dt.date | None) -> DataFrame:
    """Publications and corrections that some arrivals lead to.

    ``arrived`` has the new records of each municipality, week and arrival, ``counts`` all earlier ones of each
    municipality and week.
    """
    due = F.date_add("week_start", 6 + DUE_DAYS)
    was_due = F.coalesce(due <= F.lit(last_arrival), F.lit(False))
    first_due = F.array_min(F.filter(F.array(*map(F.lit, sorted(arrivals))), lambda day: day >= due))
    places = ["municipio", "week_start"]
    # A count can be due at an arrival that brings nothing for it.
    falls_due = (counts.select(places).union(arrived.select(places)).distinct().filter(~was_due)
                 .select(*places, first_due.alias("recebido_em"), F.lit(0).cast("long").alias("n"))
                 .filter("recebido_em is not null"))
    steps = arrived.select(*places, "recebido_em", "n").union(falls_due).groupBy(*places, "recebido_em").agg(F.sum("n").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(*places).orderBy("recebido_em"))
    steps = steps.withColumn("so_far", so_far).join(counts.withColumnRenamed("n", "earlier"), places, "left").select(
        *places, "recebido_em", "n", (F.col("so_far") + F.coalesce("earlier", F.lit(0))).alias("n_after"),
        was_due.alias("was_due"), first_due.alias("first_due"))
    published_now = ~F.col("was_due") & (F.col("recebido_em") == F.col("first_due"))
    return (steps.filter("n_after > 0 and (was_due or recebido_em >= first_due)")
            .select(*places, "recebido_em", F.when(published_now, 0).otherwise(F.col("n_after") - F.col("n")).alias("n_before"),
                    "n_after", (~published_now).alias("is_correction")))


def run_published_counts(spark: SparkSession, landing_dir: str, out_dir: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Work off newly landed records, and return everything published so far.

    All files of an arrival day must have landed when its first one is read.
    """
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def process(records: DataFrame, batch_id: int) -> None:
        session = records.sparkSession
        out = BatchOutputs(out_dir, batch_id)
        before = state_before(session, out_dir, "counts", COUNTS, batch_id)
        last = before.agg(F.max("last_arrival")).first()[0]
        new = records if last is None else records.filter(F.col("recebido_em") > F.lit(last))
        arrivals = [r[0] for r in new.select("recebido_em").distinct().collect()]
        out.write(weekly_records(new), "arrived")
        arrived = session.read.parquet(out.path("arrived"))
        counts = before.filter("municipio is not null").select("municipio", "week_start", "n")
        out.write(publish(arrived, arrivals, counts, last), "published")
        # The row without a municipality keeps the last arrival, even if no record of it was valid.
        newest = session.createDataFrame([(None, None, 0, max([*arrivals, *([last] if last else [])], default=None))], COUNTS)
        after = counts.union(arrived.select("municipio", "week_start", "n")).groupBy("municipio", "week_start").agg(
            F.sum("n").alias("n")).select("*", F.lit(None).cast("date").alias("last_arrival"))
        out.write(after.union(newest), "counts")
        out.commit(session)

    run_batches(reader.parquet(f"{landing_dir}/{ARRIVAL_GLOB}"), process, f"{out_dir}/_checkpoint")
    return committed_results(spark, out_dir, "published", PUBLISHED)


def stream_published_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly counts of every municipality as they were published and corrected, from records read as a stream."""
    return run_published_counts(spark, tables_dir, workspace(spark, "stream-published", [f"{tables_dir}/remessas.parquet"]))
