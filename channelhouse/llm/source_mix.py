"""Mixing the sources of a corpus to target weights.

Every source gets a number of words to supply.  Its documents first get the whole
copies that all of them are due; the rest is a sample of fixed size in words, drawn
by Pareto order sampling: a document's random odds, divided by the odds with which it
should be included, give its place, and the first documents are taken until the words
are supplied.  Long documents, of more than a ``LONG``th of these words, are decided
first, by whether their place is below 1; the others then make up the exact number.  A
document that no longer fits is passed over, and the gap is filled from the ``FILLERS``
documents after it.

Only the sizes and places of documents are sorted, over ranges of (source, place), so
a source of any size is spread over many tasks.  Each source ends in one small row that
says up to which place documents are taken; it decides for every document on its own,
and texts are never shuffled.

Places follow from ``doc_id`` and a seed, so a rerun makes the same mix.  A NULL text,
and one without words, has size 0 and never changes a sum.  NULL is a source of its own,
after all others.  Equal rows are taken together.  An empty table gives an empty mix.
Other columns are kept, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelhouse.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
SEED = 20240229
FILLERS = 1000
LONG = 50
PLACE = ["turn", "odds", "doc_id", "size"]


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
            max_copies: int = MAX_COPIES) -> DataFrame:
    """Words that each source supplies: adds ``target`` to rows of ``source, source_size``.

    Sources in binary order weigh ``weights``, over and over, and divide ``share`` times
    all words.  None supplies more than ``max_copies`` times its own; what it can't
    supply is divided among the others by weight.  ``level`` is the number of words for
    each unit of weight: sources are filled in the order in which they run dry, and the
    level that is left to the others rises as long as a source runs dry below it.
    """
    everything = Window.partitionBy()
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), nth % len(weights)))
    weighed = weighed.withColumn("limit", F.col("source_size") * F.lit(float(max_copies)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(share)
    left = budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / F.sum("weight").over(after))
    target = F.least(F.col("limit"), F.col("weight") * F.max("level").over(everything))
    return level.select("source", "source_size", target.alias("target"))


def _sized(docs: DataFrame, preference: Column | None) -> DataFrame:
    """Each document's row, size in words, random odds and preference."""
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return docs.select(
        F.struct("*").alias("own"), "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (chance / (1 - chance)).alias("random_odds"),
        F.coalesce(F.lit(1.0) if preference is None else preference, F.lit(1.0)).alias("preference"),
    )


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """A table of a row for each source, written and read again: Spark then knows its size."""
    folder = work_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _placed(sized: DataFrame, shares: DataFrame) -> DataFrame:
    """Adds the source's row of ``shares`` and the place: random odds over inclusion odds."""
    inclusion = F.col("inclusion_odds") * F.col("preference")
    odds = F.when(inclusion > 0, F.col("random_odds") / inclusion).otherwise(float("inf"))
    shares = shares.withColumnRenamed("source", "of")
    turn = F.when(F.col("size") * LONG <= F.col("sampled"), 1).when(F.col("odds") <= 1, 0).otherwise(2)
    joined = sized.join(shares, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    return joined.withColumn("odds", odds).withColumn("turn", turn)


def _shares(sized: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Per source: target, whole copies of every document, words of the sample, inclusion odds."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    part = F.col("copies") - F.floor("copies")
    return targets(sizes, weights, share, max_copies).withColumn("copies", copies).select(
        "source", "source_size", "target", F.floor("copies").alias("whole"),
        (F.col("target") - F.floor("copies") * F.col("source_size")).alias("sampled"),
        # A source of whole copies only has nothing to sample; its odds are never used.
        F.when(part > 0, part / (1 - part)).otherwise(1.0).alias("inclusion_odds"),
    )


def _cuts(placed: DataFrame) -> DataFrame:
    """Per source: the last place taken in order, and the places taken to fill the gap."""
    ranges = (
        placed.select("source", "sampled", *PLACE)
        .repartitionByRange("source", *PLACE).withColumn("range", F.spark_partition_id()).checkpoint()
    )
    pieces = ranges.groupBy("source", "range").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
    ).withColumnsRenamed({"source": "of", "range": "at"})
    # The frame ends with the last of equal places, so equal rows are taken or left together.
    upto = Window.partitionBy("source", "range").orderBy(*PLACE).rangeBetween(Window.unboundedPreceding, 0)
    summed = ranges.withColumns({"words": F.sum("size").over(upto), "rows": F.count("*").over(upto)}).join(
        pieces, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at"))
    )
    summed = summed.select(
        "source", "sampled", "size", F.struct(*PLACE).alias("place"),
        (F.col("words") + F.col("words_before")).alias("words"), (F.col("rows") + F.col("rows_before")).alias("rows"),
    )
    fits = (F.col("sampled") > 0) & (F.col("words") <= F.col("sampled"))
    ends = summed.groupBy("source").agg(
        F.max(F.when(fits, F.col("place"))).alias("last"),
        F.coalesce(F.max(F.when(fits, F.col("rows"))), F.lit(0)).alias("taken_rows"),
        (F.max("sampled") - F.coalesce(F.max(F.when(fits, F.col("words"))), F.lit(0))).alias("gap"),
    ).withColumnRenamed("source", "of")
    following = summed.join(ends, F.col("source").eqNullSafe(F.col("of"))).filter(
        (F.col("rows") > F.col("taken_rows")) & (F.col("rows") <= F.col("taken_rows") + FILLERS)
        & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
    )
    fillers = following.groupBy("source", "place").agg(F.sum("size").alias("words")).groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("place", F.col("words").cast("double").alias("words")))).alias("fillers")
    )
    none = F.array().cast(f"array<{summed.schema['place'].dataType.simpleString()}>")
    filled = F.aggregate(
        "fillers", F.struct(F.col("gap").alias("gap"), none.alias("taken")),
        lambda done, next_: F.when(
            next_["words"] <= done["gap"],
            F.struct((done["gap"] - next_["words"]).alias("gap"),
                     F.concat(done["taken"], F.array(next_["place"])).alias("taken")),
        ).otherwise(done),
    )["taken"]
    return ends.join(fillers, F.col("of").eqNullSafe(F.col("source")), "left").select(
        "of", "last", F.coalesce(filled, none).alias("filling")
    )


def _with_copies(placed: DataFrame, cuts: DataFrame) -> DataFrame:
    place = F.struct(*PLACE)
    drawn = F.coalesce(place <= F.col("last"), F.lit(False)) | F.array_contains("filling", place)
    return placed.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "copies", F.col("whole") + F.coalesce(drawn, F.lit(False)).cast("long")
    )


def _with_plan(docs: DataFrame, sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """``docs`` as ``_sized`` gives them, with ``copies``; ``sizes`` are the same rows in a stored form."""
    shares = _stored(_shares(sizes, weights, share, max_copies), "mix-shares")
    cuts = _stored(_cuts(_placed(sizes, shares)), "mix-cuts")
    return _with_copies(_placed(docs, shares), cuts)


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_copies: int = MAX_COPIES,
        preference: Column | None = None) -> DataFrame:
    """The mixed corpus: each document's own row, once for each copy that is taken.

    ``docs`` needs ``doc_id, text, source``.  ``preference`` says how many times likelier
    than others of its source a document is to be sampled (NULL: 1, 0: after all others).
    """
    sized = _sized(docs, preference)
    mixed = _with_plan(sized, sized.drop("own").checkpoint(), weights, share, max_copies)
    return mixed.filter("copies > 0").select("own", F.explode(F.sequence(F.lit(1), "copies"))).select("own.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document gives to the mix of all sources.

    Columns: doc_id, size (words), source_size, target (words its source is to supply),
    taken (words that the mix takes from the document, repeats counted).
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    sizes = _sized(docs, None).drop("own").checkpoint()
    return _with_plan(sizes, sizes, WEIGHTS, SHARE, MAX_COPIES).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
