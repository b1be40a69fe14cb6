"""Mixing sources to target weights by highest quotients (Sainte-Laguë).

The words of the mix are dealt out one by one, so that the smallest source gets its
share. They go first to sources, then to the shards of each source, always to the
highest quotient ``claim / (2 * words so far + 1)``; a shard then takes its words in a
seeded order of its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickspark.llm.tables import broadcast_if_small, packed, same_row, stored, text_hash

WORD = r"[^\x20\x09-\x0D]+"
#: A shard holds a 256th of all words, within these bounds.
SHARDS, LEAST_SHARD_WORDS, MOST_SHARD_WORDS = 256, 16_384, 4_194_304


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to (source, source_size).

    Sources sorted by code point, null last, take the weights in turn and split
    ``share`` times all words by them. No target exceeds ``most`` times its
    source's size; what is above goes to the others by weight until none is. Going
    through the sources by the level at which each is full finds that state at once.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                          ((turn - 1) % len(weights) + 1).cast("int")))
                .withColumn("full", most * F.col("source_size"))
                .withColumn("total", share * F.sum("source_size").over(everything)))
    by_level = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    levels = (weighted.withColumn("level", left / F.sum("weight").over(onward))
              .withColumn("open", F.col("level") * F.col("weight") < F.col("full")))
    final = F.min(F.when(F.col("open"), F.struct(F.col("full") / F.col("weight"), F.col("level")))).over(everything)
    return (levels.withColumn("final", final["level"])
            .select("source", "source_size", F.when(F.col("open"), F.col("final") * F.col("weight"))
                    .otherwise(F.col("full")).alias("target")))


def apportion(claims: DataFrame, group: list[str], name: str) -> DataFrame:
    """Deal each group's ``seats`` to its rows by highest quotients of ``claim``; adds ``won``.

    ``name`` is the column that tells a group's rows apart and settles ties. All
    but the last few seats of a row are certain from its exact share, so only about
    four quotients per row are ranked, however many seats there are.
    """
    within = Window.partitionBy(*group)
    rows = F.count("*").over(within)
    fair = F.col("seats") * F.col("claim") / F.sum("claim").over(within)
    slack = F.col("claim") * rows / (2 * F.sum("claim").over(within)) + 0.5
    ranges = (claims.where("claim > 0 and seats > 0")
              .withColumn("sure", F.greatest(F.lit(0), F.floor(fair - slack)).cast("long"))
              .withColumn("most", F.ceil(fair + slack).cast("long")))
    ranges = ranges.withColumn("open", F.col("seats") - F.sum("sure").over(within))
    ranked = (ranges.withColumn("seat", F.explode(F.sequence("sure", "most")))
              .withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy(
                  (F.col("claim") / (2 * F.col("seat") + 1)).desc(), F.col(name).asc_nulls_last()))))
    return (ranked.groupBy(*{*group, name}, "sure").agg(F.count_if(F.col("place") <= F.col("open")).alias("extra"))
            .select(*{*group, name}, (F.col("sure") + F.col("extra")).alias("won")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words the mix takes from every document.

    Returns one row per input row: ``row_doc``, ``row_text`` (hash of the text),
    ``source``, ``size`` (words; null text has none), ``source_size``, ``target``
    (words wanted from the source) and ``taken`` (repeats counted, at most ``most``
    times the size). A null source is a source of its own. The same rows and seed
    give the same mix. Sources are counted by name, so their table must fit one
    task; documents are spread over shards, however large their source is.
    """
    sized = stored(docs.select(F.col(id_col).alias("row_doc"), text_hash(F.col(text_col)).alias("row_text"),
                               F.col(source_col).alias("source"),
                               F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                   "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, share, most), "targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    shard_words = min(MOST_SHARD_WORDS, max(LEAST_SHARD_WORDS, total // SHARDS))
    claims = targets.select(F.lit(0).alias("all"), "source", F.col("target").alias("claim"),
                            F.round(F.sum("target").over(Window.partitionBy())).cast("long").alias("seats"))
    quotas = apportion(claims, ["all"], "source").select(F.col("source").alias("quota_source"), F.col("won").alias("seats"))
    sources = targets.join(quotas, F.col("source").eqNullSafe(F.col("quota_source")), "left").drop("quota_source")
    sources = stored(sources.withColumnRenamed("source", "name"), "source-quotas")

    order = F.xxhash64(F.lit(seed), "row_doc", "row_text")
    placed = (sized.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")
              .withColumn("order", order)
              .withColumn("shard", F.pmod(F.xxhash64("order"), F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)))))
    shards = placed.groupBy("source", "shard").agg(F.sum("size").cast("double").alias("claim"), F.max("seats").alias("seats"))
    won = apportion(shards, ["source"], "shard").select(F.col("source").alias("won_source"), F.col("shard").alias("won_shard"), "won")

    shard = Window.partitionBy("source", "shard")
    running = shard.orderBy("order", "row_doc", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    streams = placed.select("*", F.sum("size").over(running).alias("end"), F.sum("size").over(shard).alias("shard_size"))
    wanted = F.least(F.coalesce("won", F.lit(0)), (most * F.col("shard_size")).cast("long"))
    rounds = F.floor(F.col("wanted") / F.greatest("shard_size", F.lit(1)))
    rest = F.col("wanted") - F.col("rounds") * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("end") + F.col("size")))
    return (streams.join(won, F.col("source").eqNullSafe(F.col("won_source")) & (F.col("shard") == F.col("won_shard")), "left")
            .withColumn("wanted", wanted).withColumn("rounds", rounds).withColumn("rest", rest)
            .select("row_doc", "row_text", "source", "size", "source_size", "target",
                    (F.col("rounds") * F.col("size") + part).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents of the mix, whole, with ``words_taken`` (underscores are added to a name that is in use).

    Documents from which the mix takes nothing are left out.
    """
    taken = mix(docs, id_col=id_col, text_col=text_col, **options).where("taken > 0")
    # Repeated rows can take different amounts: their sum goes to each copy in equal parts.
    taken = taken.groupBy("row_doc", "row_text").agg(F.avg("taken").alias("taken"))
    name = "words_taken"
    while name in docs.columns:
        name += "_"
    rows = packed(docs, id_col, text_col)
    return rows.join(taken, same_row(rows, taken)).select("row.*", F.round("taken").cast("long").alias(name))
