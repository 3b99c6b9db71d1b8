"""Mixing sources to target weights, with native expressions only.

A token budget flows down a tree of domain, language and source.  At each
node the children share it by their weights.  A child that cannot use its
share, because its texts may be repeated only so often, leaves the rest to its
siblings; only what all of them cannot use goes back up, to the siblings of
their parent.

Each leaf then takes its texts in seeded epochs: whole passes over all of
them, and of one more pass, in an order of its own, the documents at the
front that fit what is left.  No leaf is sorted as a whole: documents are
dealt into ranges of a seeded hash, the ranges' token sums tell where the
budget ends, and only that range is looked at document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm.common import WORD, read, stage, text_or_empty

LEVELS = ("domain", "lang", "source")
#: How often a text may be used.
EPOCHS = 3
#: Documents in one range of the seeded hash, about.
RANGE_ROWS = 10_000

#: Weights among siblings, by level and name; others have weight 1.
DOMAIN_WEIGHTS = {"crawl": 2.0, "curated": 3.0}
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}
WEIGHTS = {"domain": DOMAIN_WEIGHTS, "lang": LANGUAGE_WEIGHTS, "source": {}}

#: By default, the sources that a crawler gathered; all others are curated.
CRAWLED = ("src0",)


def share_budget(children: DataFrame, parents: list[str], weight: Column) -> DataFrame:
    """Add ``given``: each child's part of its parent's ``budget``.

    ``children`` has the parents' columns, ``budget`` (the parent's) and
    ``room`` (the most the child can use).  Everyone gets the same multiple of
    their weight, or their room if that is less, and the multiple is such that
    the budget is used up.  Weight 0 gets nothing.
    """
    ratio = F.when(F.col("__w") > 0, F.col("room") / F.col("__w")).otherwise(float("inf"))
    siblings = Window.partitionBy(*parents).orderBy("__r", "room", "__w")
    # If the first i children get their room, the others can have this multiple.
    filled = F.coalesce(F.sum("room").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("__w").over(siblings.rowsBetween(0, Window.unboundedFollowing))
    multiple = F.when(others > 0, F.greatest(F.col("budget") - filled, F.lit(0)) / others).otherwise(0.0)
    return (children.withColumn("__w", weight).withColumn("__r", ratio).withColumn("__m", multiple)
            .withColumn("__m", F.max("__m").over(Window.partitionBy(*parents)))
            .withColumn("given", F.least(F.col("room").cast("double"), F.col("__m") * F.col("__w")))
            .drop("__w", "__r", "__m"))


def leaf_budgets(leaves: DataFrame, levels: tuple[str, ...], weights: dict[str, dict[str, float]],
                 budget: int, epochs: int) -> DataFrame:
    """Add ``given`` to leaves (levels, tokens): what each has of the budget."""
    weight_of = {level: F.coalesce(*[F.when(F.col(level) == name, F.lit(float(w)))
                                     for name, w in weights.get(level, {}).items()], F.lit(1.0)) for level in levels}
    # What is not wanted has no room, so that its parent's share isn't kept for it.
    leaves = leaves.withColumn("room", F.when(F.least(F.lit(1.0), *weight_of.values()) > 0, F.col("tokens") * epochs)
                               .otherwise(0))
    above = leaves.groupBy().agg(F.lit(float(budget)).alias("given"))
    for depth, level in enumerate(levels):
        parents = list(levels[:depth])
        nodes = leaves.groupBy(*parents, level).agg(F.sum("room").alias("room"))
        above = above.withColumnRenamed("given", "budget")
        joined = nodes.join(above, parents) if parents else nodes.withColumn("budget", F.lit(float(budget)))
        above = share_budget(joined, parents or [F.lit(0)], weight_of[level]).select(
            *levels[:depth + 1], "given")
    return leaves.join(above, list(levels)).drop("room")


def _place(seed: int, epoch: Column, doc_id: Column) -> Column:
    """Where a document comes in the order of an epoch: a number of 62 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("long"), doc_id.cast("long")), 2)


def epoch_plan(docs: DataFrame, levels: tuple[str, ...], weights: dict[str, dict[str, float]],
               budget: int | None, epochs: int, seed: int) -> DataFrame:
    """Per leaf: ``whole`` passes, and the last ``place`` of the started one (-1: none)."""
    slim = stage(docs.select("doc_id", *levels, F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("tokens")),
                 "document-tokens")
    leaves = stage(slim.groupBy(*levels).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")), "leaves")
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    given = leaf_budgets(leaves.drop("rows"), levels, weights, total[0] if budget is None else budget, epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("given") / F.col("tokens") + 1e-9)).otherwise(1)
    given = stage(given.withColumn("whole", whole.cast("int"))
                  .withColumn("left", F.round(F.col("given") - F.col("whole") * F.col("tokens")).cast("long"))
                  .select(*levels, "whole", "left"), "leaf-budgets")
    bits = max(0, (int(total[1]) // RANGE_ROWS).bit_length())
    placed = (slim.join(given.where("left > 0"), list(levels))
              .withColumn("place", _place(seed, F.col("whole"), F.col("doc_id")))
              .withColumn("range", F.shiftright("place", 62 - bits)))
    sums = placed.groupBy(*levels, "range", "left").agg(F.sum("tokens").alias("tokens"))
    so_far = Window.partitionBy(*levels).orderBy("range")
    sums = (sums.withColumn("end", F.sum("tokens").over(so_far)).withColumn("start", F.col("end") - F.col("tokens"))
            .where("start <= left AND end > left"))  # the range in which the budget ends
    # Rows with the same place go in or out together.
    inside = Window.partitionBy(*levels, "range").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    last = (placed.join(sums.select(*levels, "range", "start"), [*levels, "range"])
            .withColumn("end", F.col("start") + F.sum("tokens").over(inside))
            .groupBy(*levels, "range")
            .agg(F.max(F.when(F.col("end") <= F.col("left"), F.col("place"))).alias("place"))
            .select(*levels, F.coalesce("place", F.shiftleft("range", 62 - bits) - 1).alias("place")))
    # A started pass that no range cuts short is a whole one but for rounding.
    return given.join(last, list(levels), "left").select(
        *levels, "whole", F.coalesce("place", F.when(F.col("left") > 0, F.lit((1 << 62) - 1)).otherwise(-1)).alias("place"))


def mix(docs: DataFrame, levels: tuple[str, ...] | dict[str, Column] = LEVELS,
        weights: dict[str, dict[str, float]] | None = None, budget: int | None = None, epochs: int = EPOCHS,
        seed: int = 0, epoch: str | None = "epoch") -> DataFrame:
    """``docs`` mixed to target weights: all its columns and ``epoch`` (from 0).

    ``docs`` has doc_id, text and a column for each level, unless ``levels``
    says how to work the level out.  ``epoch`` names the added column, which
    takes the place of one of that name; with None no column is added or
    replaced.  A document comes
    once for each epoch it is used in.  The budget, in words, is by default
    what the texts have.  Documents are taken whole, so a leaf stays below its
    budget by less than one document.  Null names are a leaf of their own.
    Texts without words cost nothing; a leaf that has no others is used once.
    Rows that repeat an id are used alike.  An empty table gives an empty one.
    """
    columns = levels if isinstance(levels, dict) else {level: F.col(level) for level in levels}
    names = [f"__{level}" for level in columns]
    docs = docs.withColumns({f"__{level}": F.coalesce(c.cast("string"), F.lit("")) for level, c in columns.items()})
    weights = {f"__{level}": w for level, w in (WEIGHTS if weights is None else weights).items()}
    plan = stage(epoch_plan(docs, tuple(names), weights, budget, epochs, seed), "epoch-plan")
    plan = plan.withColumnsRenamed({"whole": "__whole", "place": "__place"})
    used = F.col("__whole") + (_place(seed, F.col("__whole"), F.col("doc_id")) <= F.col("__place")).cast("int")
    return (docs.join(plan, names).withColumn("__used", used).where("__used > 0")
            .withColumn(epoch or "__epoch", F.explode(F.sequence(F.lit(0), F.col("__used") - 1)))
            .drop(*names, "__whole", "__place", "__used", "__epoch"))


def domain_of(source: Column, crawled: tuple[str, ...] = CRAWLED) -> Column:
    """The domain that a source belongs to."""
    return F.when(source.isin(*crawled), "crawl").otherwise("curated")


def with_domain(docs: DataFrame, crawled: tuple[str, ...] = CRAWLED) -> DataFrame:
    """Add the domain that a document's source belongs to."""
    return docs.withColumn("domain", domain_of(F.col("source"), crawled))


def mixed_documents(spark: SparkSession, root: str, crawled: tuple[str, ...] = CRAWLED) -> DataFrame:
    """Which documents a corpus of target weights takes, and in which epochs."""
    return mix(with_domain(read(spark, root, "documents"), crawled)).select("doc_id", "domain", "lang", "source", "epoch")
