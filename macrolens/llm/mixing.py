"""Mix the sources of a corpus to target weights without sorting its documents.

Every document has a fixed hash.  A source whose target is q times its own size takes all
its documents floor(q) times and, once more, those whose hash lies below a threshold.  The
thresholds come from histograms: words are summed by source and range of hashes, the range
in which the running sum passes the budget is the boundary, and only that one is divided
further.  A larger budget has a higher threshold, so a mix contains every smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolens.session import materialize, read_table

HASH_BITS = 60
CELL_BITS = 12  # each histogram divides a range of hashes into 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def document_hash(seed: int) -> Column:
    """A number of ``HASH_BITS`` bits for each document, the same on every run."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 64 - HASH_BITS)


def source_targets(sources: DataFrame, weights: Sequence[int], most_repeats: int) -> DataFrame:
    """``sources`` (source, source_size) with ``target``: the words that each should give to the mix.

    Sources by name, null last, get ``weights`` in turn and share the size of the corpus by
    them.  No target exceeds ``most_repeats`` times its source; the others share the rest.
    The table has a row for each source, so its windows need no partitions.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    limit = F.col("source_size") * most_repeats
    # With the sources that reach their limit first in front, the share of a unit of weight
    # rises as long as sources are limited and falls afterwards, so the true one is the largest.
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sources.withColumn("weight", weight)
            .withColumn("share", (F.sum("source_size").over(everything) - before) / others)
            .withColumn("target", F.least(limit.cast("double"), F.max("share").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source the ``threshold`` below which hashes hold about ``budget`` words.

    ``sized`` has source, hash and size, ``budgets`` has source and budget (less than the
    source's size).  The last document is taken if that brings the sum nearer.  Sources
    without words are left out.
    """
    spark, shift, rows = sized.sparkSession, HASH_BITS, sized
    state = budgets.select("source", F.lit(0).cast("bigint").alias("cell"), "budget")
    while True:
        found = state.select(F.col("source").alias("of"), F.col("cell").alias("within"), "budget")
        inside = rows.join(found, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("hash", shift) == F.col("within")))
        if shift < HASH_BITS:  # from here on only documents of the boundary are read
            rows = materialize(inside.select("source", "hash", "size"), spark, "mix-boundary")
            inside = rows.join(found, F.col("source").eqNullSafe(F.col("of")))
        shift -= CELL_BITS
        cells = inside.groupBy("source", "budget", F.shiftright("hash", shift).alias("cell")).agg(
            F.sum("size").alias("words"), (F.min("hash") == F.max("hash")).alias("single"))
        up_to = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))
        boundary = (cells.withColumn("up_to", up_to).where("up_to > budget").groupBy("source")
                    .agg(F.min(F.struct("cell", (F.col("budget") - F.col("up_to") + F.col("words")).alias("budget"), "words", "single")).alias("first")))
        state = materialize(boundary.select("source", "first.*"), spark, "mix-thresholds")
        if not shift or state.where("not single").isEmpty():
            take = F.when(F.col("words") - F.col("budget") < F.col("budget"), 1).otherwise(0)
            return state.select("source", F.shiftleft(F.col("cell") + take, shift).alias("threshold"))


def mixing_rules(sized: DataFrame, weights: Sequence[int] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """What each source gives to the mix: source, source_size, target, whole_copies and threshold.

    ``sized`` has a row for each document with source, hash and size.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rules = materialize(source_targets(sources, weights, most_repeats).withColumn("whole_copies", copies), sized.sparkSession, "mix-targets")
    thresholds = hash_thresholds(sized, rules.select("source", (F.col("target") - F.col("whole_copies") * F.col("source_size")).alias("budget")))
    return (rules.join(thresholds.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "whole_copies", F.coalesce("threshold", F.lit(0).cast("bigint")).alias("threshold")))


def with_copies(rows: DataFrame, rules: DataFrame, number: Column) -> DataFrame:
    """``rows`` with the ``rules`` of their source as struct ``rule`` and ``copies``, the times that the mix takes them."""
    by_source = rules.select(F.struct(*rules.columns).alias("rule"))
    return rows.join(by_source, rows["source"].eqNullSafe(F.col("rule.source"))).withColumn(
        "copies", F.col("rule.whole_copies") + (number < F.col("rule.threshold")).cast("bigint"))


def sized_documents(documents: DataFrame, seed: int) -> DataFrame:
    """doc_id, source, hash and size (in words) of each document, written once for all passes."""
    return materialize(documents.select("doc_id", "source", document_hash(seed).alias("hash"), word_count(F.col("text")).alias("size")),
                       documents.sparkSession, "mix-sizes")


def mix_documents(documents: DataFrame, weights: Sequence[int] = (5, 2, 1), most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``documents`` (doc_id, text, source and any others), each as often as it is taken.

    Null sources are one source, null texts have no words.  Rows that repeat an id and text
    share a hash, so they are taken equally often.  An empty table gives an empty mix.
    """
    rules = mixing_rules(sized_documents(documents, seed), weights, most_repeats)
    rows = documents.select(F.struct(*documents.columns).alias("row"), "source", document_hash(seed).alias("hash"))
    taken = with_copies(rows, rules, F.col("hash")).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each document gives to a mix in which sources weigh 5, 2 and 1 in turn."""
    sized = sized_documents(read_table(spark, sf_dir, "documents"), seed=0)
    return with_copies(sized, mixing_rules(sized), F.col("hash")).select(
        "doc_id", "size", "rule.source_size", "rule.target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
