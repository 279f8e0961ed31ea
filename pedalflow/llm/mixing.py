"""Mixing sources to target token amounts by entropy balancing.

Every document gets a rate, the number of copies it should contribute. Among all rates that meet each source's token
target, entropy balancing takes those closest to one copy each in relative entropy. The solution tilts the rates
exponentially in document size, ``exp(tilt * size)``, up to the allowed number of copies, with one tilt per source. The
tilts solve a convex dual problem: each Newton iteration is one Spark aggregation over the numbers of documents per source
and size, which is all that the sums depend on.

Rates are then rounded into copies along each source's documents in order of size, so that the rounding errors of
neighbours cancel. The mixed documents are these whole copies; in the amounts, one document per source takes or leaves a part
of a copy to close the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.tables import stored

_WORDS = r"[^\x20\x09-\x0D]+"
_STEEPEST = 60.0
_STRETCH = 500


def word_count(text: Column) -> Column:
    """Number of words; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sizes``, which has one row per source with ``source`` and ``source_size``. The sources in order, null
    last, take the weights in turn.

    They share ``share`` times all tokens by weight. No target exceeds ``most`` times its source's size; what a source
    cannot take goes to the others by weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.get(cycle, F.pmod(turn, F.lit(len(weights)))))
    # Sources reach their limit in the order of limit per weight; the level is where the rest takes up what is left.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    upto = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(most)
    total = F.sum("source_size").over(everything) * F.lit(share)
    level = ((total - F.coalesce(F.sum(limit).over(upto), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))))
    found = weighted.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything))
    return (found.withColumn("target", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)))
            .drop("weight", "level"))


def _rate(most: float) -> Column:
    """Copies per document: tilted by size in units of the source's mean size."""
    tilted = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(_STEEPEST)))
    return F.when(F.col("full"), F.lit(float(most))).otherwise(F.least(tilted, F.lit(float(most))))


def _tilts(histogram: DataFrame, targets: DataFrame, most: float, tolerance: float = 1e-6) -> DataFrame:
    """Safeguarded Newton iterations for all sources at once; one row per source."""
    state = stored(targets.join(histogram.groupBy("key").agg(F.sum("n").alias("documents")), "key").select(
        "key", "target", "documents", (F.col("source_size") / F.col("documents")).alias("mean"),
        (F.col("target") >= F.col("source_size") * most * (1 - 1e-9)).alias("full"), F.lit(0.0).alias("tilt"),
        F.lit(-_STEEPEST * 1e6).alias("low"), F.lit(_STEEPEST * 1e6).alias("high"), F.lit(False).alias("done")), "tilts")
    while True:
        rate, tokens = _rate(most), F.col("n") * F.col("size")
        slope = F.when(rate < most, tokens * rate * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = (histogram.join(state.filter("NOT done AND NOT full"), "key").groupBy("key")
                .agg(F.sum(tokens * rate).alias("taken"), F.sum(slope).alias("slope")))
        over = F.col("taken") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - (F.col("taken") - F.col("target")) / F.greatest("slope", F.lit(1e-9))
        middle = F.when((low > -1e6) & (high < 1e6), (low + high) / 2).otherwise(
            F.when(over, F.col("tilt") * 2 - 1).otherwise(F.col("tilt") * 2 + 1))
        met = F.abs(F.col("taken") - F.col("target")) <= F.col("target") * tolerance
        stuck = F.abs(high - low) <= 1e-12 * (1 + F.abs("tilt"))
        settled = F.col("taken").isNull() | met | stuck
        state = stored(state.join(sums, "key", "left").select(
            "key", "target", "documents", "mean", "full",
            F.when(settled, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise(middle).alias("tilt"),
            F.when(settled, F.col("low")).otherwise(low).alias("low"),
            F.when(settled, F.col("high")).otherwise(high).alias("high"), settled.alias("done")), "tilts")
        if not state.filter("NOT done").limit(1).count():
            return state


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``doc_id``, ``version`` (a hash of the text), ``size`` (words), ``source_size``, ``target``, ``rate``, ``copies``
    (whole copies) and ``taken`` (words with repeats; differs from ``copies * size`` for at most one document per source).

    Null and word-free texts have size 0 and take nothing. A null source is a source of its own. Repeated rows count each
    and are rounded in turn. Reruns agree, however the rows are dealt to files and tasks. An empty table gives no rows; other
    columns are ignored.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    return _amounts(numbered, weights, share, most, doc_id, text, source).drop("row")


def _amounts(numbered: DataFrame, weights: Sequence[float], share: float, most: float, doc_id: str, text: str,
             source: str) -> DataFrame:
    """What :func:`mix` returns, with ``row``: the column ``_row`` of ``numbered``, which tells its rows apart."""
    sizes = stored(numbered.select(F.col("_row").alias("row"), F.col(doc_id).cast("long").alias("doc_id"),
                               F.xxhash64(F.col(text)).alias("version"), F.col(source).cast("string").alias("source"),
                               word_count(F.col(text)).alias("size"))
                   .withColumn("key", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull())), "sizes")
    histogram = stored(sizes.filter("size > 0").groupBy("key", "size").agg(F.count("*").alias("n")), "size_histogram")
    totals = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, share, most), "targets")
    tilts = _tilts(histogram, targets, most)

    # Rounding: running sums of the rates over stretches of some hundred documents of one source, in order of size.
    stretch = F.pmod(F.xxhash64("doc_id", "version"), F.ceil(F.col("documents") / _STRETCH).cast("long"))
    rated = (sizes.filter("size > 0").join(tilts.select("key", "documents", "mean", "full", "tilt"), "key")
             .select("row", "doc_id", "version", "key", "size", _rate(most).alias("rate"), stretch.alias("stretch")))
    order = Window.partitionBy("key", "stretch").orderBy(F.desc("size"), "doc_id", "version")
    upto = F.round(F.sum("rate").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + 0.5, 9)
    rounded = stored(rated.withColumn("upto", F.floor(upto))
                     .withColumn("copies", F.col("upto") - F.coalesce(F.lag("upto").over(order), F.lit(0)))
                     .withColumn("copies", F.least("copies", F.lit(int(most))))
                     .select("row", "doc_id", "version", "key", "size", "rate", "copies"), "copies")

    # The document with the most room takes what is missing, or leaves what is too much.
    got = F.col("copies") * F.col("size")
    room = F.floor(F.col("size") * most) - got
    rest = (rounded.groupBy("key")
            .agg(F.sum(got).alias("got"), F.max(F.struct(room.alias("most"), "doc_id", "version", "row")).alias("fills"),
                 F.max(F.struct(got.alias("most"), "doc_id", "version", "row")).alias("leaves"))
            .join(targets.select("key", "target"), "key")
            .withColumn("gap", F.round(F.col("target") - F.col("got")).cast("long"))
            .select(F.when(F.col("gap") > 0, F.col("fills.row")).otherwise(F.col("leaves.row")).alias("row"), "gap"))
    moved = F.when(F.col("gap").isNotNull(), F.greatest(-got, F.least("gap", room))).otherwise(0)
    taken = (rounded.join(rest, "row", "left")
             .select("row", "rate", "copies", (got + moved).cast("long").alias("taken")))
    return (sizes.join(taken, "row", "left").join(targets.select("key", "source_size", "target"), "key")
            .select("row", "doc_id", "version", "size", "source_size", "target", F.coalesce("rate", F.lit(0.0)).alias("rate"),
                    F.coalesce("copies", F.lit(0)).alias("copies"), F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                    doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: every document of ``docs`` in as many whole copies as :func:`mix` finds, with all columns.

    Texts are never cut, so a source can miss its target by a part of a document. Documents without words are left out. The
    second copies of a partition's documents follow all first ones, so that copies don't meet in one training sequence.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    copies = (_amounts(numbered, weights, share, most, doc_id, text, source).filter("copies > 0")
              .select(F.col("row").alias("_row"), F.col("copies").cast("int").alias("_copies")))
    return (numbered.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .sortWithinPartitions("_copy", "_row").select(*docs.columns))
