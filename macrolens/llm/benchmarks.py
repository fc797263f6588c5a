"""Find test items of benchmarks inside training documents.

A document that holds a share ``t`` of an item's shingles misses at most (1 - t) * n of
its n shingles.  So more than that many shingles of the item, those with the smallest
hashes (a MinHash sketch), cannot all be missing from it.  Items are partitioned by size
and each partition has its own sketch length, so short items are found in documents of
any length.  Candidates are then verified with the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm.identity import keyed, select_rows
from macrolens.session import materialize, read_table


def words_of(text: Column) -> Column:
    """Lower-case words between white space; an empty array for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def shingles(words: Column, size: int, join) -> Column:
    """``join`` of each run of ``size`` words; none for fewer words."""
    def of(w: Column) -> Column:
        places = F.when(F.size(w) >= size, F.sequence(F.lit(0), F.size(w) - size)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: join(*(F.get(w, i + k) for k in range(size))))
    # Bound to a variable, the words are split once and not again for each shingle.
    return F.flatten(F.transform(F.array(words), of))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, shingle: int = 5, share: float = 0.8) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``share`` of the distinct shingles.

    ``documents`` has doc_id and text, ``benchmark`` has item_id and text.  Returns doc_id,
    item_id, n_shingles (of the item), n_shared and containment.  Null texts, null ids and
    items of fewer than ``shingle`` words match nothing.  Repeated items count once, an item
    id with several texts is searched for and listed by each of them, and documents that
    share an id are searched as one.
    """
    spark = documents.sparkSession
    hashed = lambda words: shingles(words, shingle, F.xxhash64)
    spelled = lambda words: shingles(words, shingle, lambda *w: F.concat_ws(" ", *w))
    n, largest = F.size("hashes"), F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    items = (benchmark.select("item_id", "text").where("item_id is not null").distinct()
             .select("item_id", F.xxhash64("item_id", "text").alias("item"), words_of(F.col("text")).alias("words"))
             .select("item_id", "item", "words", F.array_sort(F.array_distinct(hashed(F.col("words")))).alias("hashes")).where(n > 0)
             .withColumn("sketch", F.slice("hashes", 1, F.least(n, F.floor((1 - share) * largest + 1e-9) + 1).cast("int"))))
    sketch = materialize(items.select("item", F.explode("sketch").alias("hash")), spark, "benchmark-sketch")
    of_documents = documents.select("doc_id", words_of(F.col("text")).alias("words")).select("doc_id", F.explode(hashed(F.col("words"))).alias("hash"))
    candidates = materialize(of_documents.join(sketch, "hash").select("doc_id", "item").distinct(), spark, "benchmark-candidates")

    suspects = documents.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    held = suspects.select("doc_id", F.explode(F.array_distinct(spelled(words_of(F.col("text"))))).alias("shingle"))
    asked = items.select("item_id", "item", F.explode(F.array_distinct(spelled(F.col("words")))).alias("shingle"))
    sizes = asked.groupBy("item", "item_id").agg(F.count("*").alias("n_shingles"))
    shared = (held.join(asked.drop("item_id"), "shingle").join(candidates, ["doc_id", "item"], "left_semi").distinct()
              .groupBy("doc_id", "item").agg(F.count("*").alias("n_shared")))
    return (shared.join(sizes, "item").withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
            .where(F.col("containment") >= share).select("doc_id", "item_id", "n_shingles", "n_shared", "containment"))


def drop_benchmark_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a test item; null and repeated ids on either side do no harm."""
    items = benchmark.select(F.xxhash64("text").alias("item_id"), "text")
    return select_rows(documents, benchmark_hits(keyed(documents), items), "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return benchmark_hits(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
