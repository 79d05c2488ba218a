"""Mix sources to target weights by entropy balancing.

Among all document rates that give each source its target number of words, the
mix takes those closest, in relative entropy over words, to taking every
document once.  The convex dual has one multiplier per source, and the rates are
its exponential, exp(multiplier).  Newton steps solve the dual on the table of
source totals; the rates are then rounded to whole copies so that each source
still meets its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigistar.llm.common import read_table, stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
NEWTON_STEPS = 60
#: Documents of one source and size are numbered in this many independent parts.
SUBGROUPS = 64


def word_count(text: Column) -> Column:
    r"""Number of ``[^\x20\x09-\x0D]+`` words; null has none."""
    blank = r"[\x20\x09-\x0D]+"
    bare = F.regexp_replace(text, f"^{blank}", "")
    parts = F.split(bare, blank)
    ends_blank = F.element_at(parts, -1) == ""
    return F.coalesce(F.size(parts) - F.when(ends_blank, 1).otherwise(0), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """source, source_size and target words of each source.

    Sources in code point order, null last, get the weights in turn and share
    all words in proportion.  A target stops at max_copies times its source;
    what it can't take is shared again by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    s = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
         .withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
         .withColumn("cap", F.col("source_size") * F.lit(float(max_copies))))
    # Sources reach their caps in order of cap per weight.  Before each, the level is what the
    # sources not yet capped would get per weight; the first whose cap lies above it ends the capping.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    whole = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    s = s.withColumn("level", level).withColumn("open", F.col("cap") > F.col("level") * F.col("weight"))
    final = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(whole)
    return s.select("source", "source_size",
                    F.least(F.col("cap"), F.coalesce(final * F.col("weight"), F.col("cap"))).alias("target"))


def solve_rates(targets: DataFrame, steps: int = NEWTON_STEPS) -> DataFrame:
    """Add the rate exp(multiplier) that minimises each source's dual.

    The dual of a source is ``size * exp(m) - target * m``; its gradient is
    ``size * exp(m) - target`` and its curvature ``size * exp(m)``.
    """
    size, target = F.col("source_size").cast("double"), F.col("target")
    ratio = target / size
    # A step is at most 1 long, so that a start far below the solution can't overshoot.
    newton = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(0.0),
                         lambda m, _: m - F.greatest(F.lit(-1.0), F.least(F.lit(1.0), 1 - ratio * F.exp(-m))))
    return targets.withColumn("rate", F.when((size > 0) & (target > 0), F.exp(newton)).otherwise(0.0))


def _running(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its source, in order of size.

    Rows are summed inside small parts (source, size, part), and the parts'
    totals along each source, so a source with a third of all rows is split.
    """
    part = ["source_key", "size", "part"]
    inside = Window.partitionBy(*part).orderBy("order", "doc_id")
    along = Window.partitionBy("source_key").orderBy("size", "part")
    totals = (df.groupBy(*part).agg(F.sum(value).alias("_total"))
              .withColumn("_before", F.sum("_total").over(along) - F.col("_total")).drop("_total"))
    ranked = df.withColumn("_inside", F.sum(value).over(
        inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(value))
    return (ranked.join(totals, part)
            .withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns doc_id, source, size, source_size, target, rate, copies and taken
    (size times copies).  A document without words takes part with no words.
    The choice depends only on the rows, so reruns agree; repeated rows are
    documents of their own.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    rates = solve_rates(source_targets(sizes, weights, max_copies), NEWTON_STEPS)
    # A null source joins like any other through its key.
    key = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    rated = (sizes.withColumn("source_key", key)
             .join(rates.withColumn("source_key", key).drop("source"), "source_key")
             .withColumn("order", F.xxhash64("doc_id"))
             .withColumn("part", F.pmod("order", F.lit(SUBGROUPS)).cast("int"))
             .withColumn("one", F.lit(1)))
    # Whole copies for everyone, and one more for every 1/fraction-th document in order of size.
    ranked = _running(rated, "one", "rank")
    whole = F.floor(F.col("rate") + 1e-9)
    fraction = F.greatest(F.col("rate") - whole, F.lit(0.0))
    extra = F.floor((F.col("rank") + 1) * fraction + 0.5) - F.floor(F.col("rank") * fraction + 0.5)
    first = stored(ranked.withColumn("copies", (whole + extra).cast("long")), "copies")
    # What a source is then short of, or has too much of, is settled with its smallest documents.
    gaps = (first.groupBy("source_key")
            .agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap")))
    step = F.when((F.col("gap") > 0) & (F.col("copies") < max_copies), 1) \
            .when((F.col("gap") < 0) & (F.col("copies") > 0), -1).otherwise(0)
    moved = (first.join(gaps, "source_key").withColumn("step", step)
             .withColumn("movable", F.abs("step") * F.col("size")))
    settled = _running(moved, "movable", "moved")
    fits = F.col("moved") + F.col("movable") <= F.abs("gap")
    copies = F.col("copies") + F.when(fits, F.col("step")).otherwise(0)
    return settled.select("doc_id", "source", "size", "source_size", "target", "rate",
                          copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents under the standard weights."""
    return (mix(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"))
