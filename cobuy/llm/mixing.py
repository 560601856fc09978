"""Mix sources of documents to target weights, with whole sources repeated where they are too small.

Every source gets a budget of words (or of any other size). Its documents are put in
the order of a hash-random key and taken from the front until the budget is used up;
what a budget holds beyond the whole source goes into further rounds over it. The
document at the cut is taken in part, so a source misses its budget by less than one word.

The order is made in ranges of the key: a source of n documents has about sqrt(n)
ranges of sqrt(n) documents. The words before a document are those of the earlier ranges plus
those of earlier documents in its range. So no task sorts a whole source, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobuy.session import stored

SPACE = r"\x20\x09-\x0D"
#: A run of white space and the word after it.
SPACED_WORD = rf"[{SPACE}]*[^{SPACE}]+"
RESULTS = ["source_size", "target", "taken"]


def count_words(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(rf"[^{SPACE}]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, highest: int = 3) -> DataFrame:
    """``sources`` with the weights 1, 2, ... ``highest``, 1, 2, ... in order of their names, null last."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (place - 1) % highest + 1)


def source_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """Adds ``target``: each source's share, by ``weight``, of all that the sources hold together.

    ``sources`` has one row per source with ``source_size`` and a positive ``weight``. No
    target exceeds ``most`` times its source's size. What such a source can't use goes to the others by
    weight, so every target is the lesser of that limit and weight x level. With the k sources that fill
    up first at their limits, the rest gives a level; the true level is the greatest of these over all k.
    """
    limit = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy(F.lit(0))
    fuller = everything.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda value: F.coalesce(F.sum(value).over(fuller), F.lit(0))
    level = (F.sum("source_size").over(everything) - before(limit)) / (F.sum("weight").over(everything) - before(F.col("weight")))
    return (sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(limit, F.col("weight") * F.col("_level"))).drop("_level"))


def mix_sources(docs: DataFrame, weigh=cycling_weights, most: int = 3, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with its source's size and target, and ``taken``: how much of it the mix takes.

    ``docs`` has doc_id, source and ``size``, a whole number; a null or negative size counts as 0. Other columns stay,
    but those named like a result are replaced. ``weigh`` adds a positive ``weight`` to the table of sources (source,
    source_size), which has one row per source and is small enough for one task. A null source is a source of its own.
    ``taken`` counts repeats and never exceeds ``most`` times the size. The same rows and seed always give the same mix, and
    equal rows can stand for each other. Ids should differ: documents that share id and size lie in one range.
    """
    size = F.greatest(F.coalesce(F.col("size"), F.lit(0)), F.lit(0)).cast("long")
    # 31 bits of a hash, which places a document in its source whatever the order of the rows
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 33)
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in RESULTS]).alias("doc"), "source", size.alias("size"), key.alias("key"))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    sources = source_targets(weigh(sources), most)
    # stored, so that Spark knows how small it is when it plans the join
    sources = stored(sources.withColumn("number", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("source"))), "mixed-sources")

    rows = rows.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    rows = rows.withColumn("range", F.floor(F.col("key") * F.ceil(F.sqrt("documents")) / F.lit(1 << 31)))
    ranges = rows.groupBy("number", "range").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("number").orderBy("range")
    ranges = ranges.select("number", "range", (F.sum("held").over(earlier) - F.col("held")).alias("earlier"))

    placed = Window.partitionBy("number", "range").orderBy("key", "doc.doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    budget = F.round("target").cast("long")
    whole = F.greatest("source_size", F.lit(1))
    rest = budget % whole
    before = F.col("earlier") + F.sum("size").over(placed) - F.col("size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return rows.join(ranges, ["number", "range"]).select("doc.*", "source_size", "target", (F.col("size") * ((budget - rest) / whole).cast("long") + last).cast("long").alias("taken"))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for every time that it takes a document, with the columns of ``mixed`` and ``round`` from 0.

    ``mixed`` comes from ``mix_sources`` with ``size`` in words and has a column ``text``. Where the last round
    takes only part of a document, ``text`` holds its first words with the white space before them.
    """
    left = F.col("taken") - F.col("round") * F.col("size")
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0)), F.lit(1), left.cast("int")), "")
    rounds = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    return (mixed.where("taken > 0").withColumn("round", F.explode(rounds))
            .withColumn("text", F.when(left < F.col("size"), first_words).otherwise(F.col("text"))))
