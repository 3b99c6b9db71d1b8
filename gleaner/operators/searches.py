"""Reports over keywords, search runs and their hits.

Per-search figures are aggregated on ``search_id`` first (a run has at most a
page of hits), so joins to the keyword level move one row per run, not one
per hit.  Keyword-level groupings are skewed by hot keywords; every
aggregation here is algebraic, so Spark's map-side partial aggregation keeps
a hot key to one row per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions.numbers import integer_value, is_integer_text
from gleaner.functions.text import lower_trim, trim_space, upper_trim, utc_day
from gleaner.operators.products import bad_item, drop_failed_searches, failed_search_ids, runs_of_keywords
from gleaner.operators.ranking import with_neighbour


def status_norm(status: Column | None = None) -> Column:
    """Run status trimmed and upper-cased; null becomes UNKNOWN."""
    status = F.col("status") if status is None else status
    return F.coalesce(upper_trim(status), F.lit("UNKNOWN"))


def is_ok(status: Column | None = None) -> Column:
    status = F.col("status") if status is None else status
    return F.coalesce(upper_trim(status) == F.lit("OK"), F.lit(False))


def category_norm(category: Column | None = None) -> Column:
    category = F.col("category") if category is None else category
    return lower_trim(category)


def hits_per_run(hits: DataFrame) -> DataFrame:
    """Per search_id: hit rows, null items, null images, and whether it failed."""
    item = F.col("item")
    return hits.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("hit_rows"),
        F.count_if(item.isNull()).alias("null_items"),
        F.count_if(item.isNotNull() & item.getField("l_image").isNull()).alias("null_images"),
        F.bool_or(bad_item()).alias("failed"))


def failed_searches(runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Runs whose results are discarded, with counts of what was wrong."""
    per_run = hits_per_run(hits).where("failed")
    return (runs.select("search_id", "keyword_id").join(per_run, "search_id")
            .select("search_id", "keyword_id", "hit_rows", "null_items", "null_images"))


def keyword_hit_stats(keywords: DataFrame, runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Per keyword row: runs, OK runs, failed runs, hit rows, distinct asins, last times."""
    per_run = hits_per_run(hits)
    run_rows = (runs.select("search_id", "keyword_id", "searched_at", is_ok().alias("ok"))
                .join(per_run, "search_id", "left"))
    run_stats = run_rows.groupBy("keyword_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("ok").alias("ok_runs"),
        F.count_if(F.coalesce(F.col("failed"), F.lit(False))).alias("failed_runs"),
        F.coalesce(F.sum("hit_rows"), F.lit(0)).cast("bigint").alias("hit_rows"),
        F.max("searched_at").alias("last_searched_at"),
        F.max(F.when(F.col("ok"), F.col("searched_at"))).alias("last_ok_at"))
    asins = (hits.select("search_id", F.col("item.asin").alias("asin"))
             .where(F.col("asin").isNotNull())
             .join(runs.select("search_id", "keyword_id"), "search_id")
             .groupBy("keyword_id").agg(F.count_distinct("asin").alias("distinct_asins")))
    zero = F.lit(0).cast("bigint")
    return (keywords.select("keyword_id")
            .join(run_stats, "keyword_id", "left")
            .join(asins, "keyword_id", "left")
            .select("keyword_id",
                    F.coalesce("runs", zero).alias("runs"),
                    F.coalesce("ok_runs", zero).alias("ok_runs"),
                    F.coalesce("failed_runs", zero).alias("failed_runs"),
                    F.coalesce("hit_rows", zero).alias("hit_rows"),
                    F.coalesce("distinct_asins", zero).alias("distinct_asins"),
                    "last_searched_at", "last_ok_at"))


def unsearched_keywords(keywords: DataFrame, runs: DataFrame) -> DataFrame:
    """Keyword rows that no search run names."""
    return (keywords.join(runs.select("keyword_id"), "keyword_id", "left_anti")
            .select("keyword_id", "index", "keyword", "category"))


def orphan_runs(keywords: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs whose keyword_id matches no keyword row."""
    return (runs.join(keywords.select("keyword_id"), "keyword_id", "left_anti")
            .select("search_id", "keyword_id", "searched_at", "status"))


def shard_balance(keywords: DataFrame, runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Keywords, runs and hit rows per keyword shard (null index its own shard)."""
    run_hits = hits.groupBy("search_id").agg(F.count(F.lit(1)).alias("h"))
    zero = F.lit(0).cast("bigint")
    kw = keywords.select("index", F.lit(1).cast("bigint").alias("k"),
                         zero.alias("r"), zero.alias("h"))
    rn = (runs.select("search_id", "keyword_id")
          .join(keywords.select("keyword_id", "index"), "keyword_id")
          .join(run_hits, "search_id", "left")
          .select("index", zero.alias("k"), F.lit(1).cast("bigint").alias("r"),
                  F.coalesce("h", zero).alias("h")))
    return (kw.unionByName(rn).groupBy("index")
            .agg(F.sum("k").alias("keywords"), F.sum("r").alias("runs"),
                 F.sum("h").alias("hit_rows")))


def daily_search_volume(runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Runs and hit rows per UTC day of searched_at and normalised status."""
    run_hits = hits.groupBy("search_id").agg(F.count(F.lit(1)).alias("h"))
    return (runs.select("search_id", utc_day("searched_at").alias("day"),
                        status_norm().alias("status"))
            .join(run_hits, "search_id", "left")
            .groupBy("day", "status")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.coalesce(F.sum("h"), F.lit(0)).cast("bigint").alias("hit_rows")))


def search_error_summary(runs: DataFrame) -> DataFrame:
    """Failed runs per status and first error line, with first and last time."""
    head = trim_space(F.substring_index(F.col("error"), "\n", 1))
    return (runs.where(status_norm() != F.lit("OK"))
            .groupBy(status_norm().alias("status"), head.alias("error_head"))
            .agg(F.count(F.lit(1)).alias("runs"), F.min("searched_at").alias("first_at"),
                 F.max("searched_at").alias("last_at")))


def lag_seconds(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6


def capture_lag_report(runs: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per UTC day of searched_at: runs, late runs, max and mean capture lag."""
    lag = lag_seconds(F.col("captured_at"), F.col("searched_at"))
    return (runs.select(utc_day("searched_at").alias("day"), lag.alias("lag"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("lag") > late_after_s).alias("late_runs"),
                 F.max("lag").alias("max_lag_s"), F.avg("lag").alias("mean_lag_s")))


def hit_facts(runs: DataFrame, hits: DataFrame, keywords: DataFrame | None = None
              ) -> DataFrame:
    """Hit rows with their run's keyword_id and searched_at (and category, if keywords given).

    Joining hits to runs is on search_id, a key without skew.  With keywords,
    only hits of known keywords remain, and category is normalised.
    """
    facts = hits.join(runs.select("search_id", "keyword_id", "searched_at"), "search_id")
    if keywords is not None:
        facts = facts.join(keywords.select("keyword_id",
                                           category_norm().alias("category")), "keyword_id")
    return facts


def asin_keyword_reach(runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Per asin: distinct searches and keywords, best rank, first and last sighting.

    Hits are reduced to one row per asin and search first, so that searches are
    simply counted and only keywords must be told apart.
    """
    found = (hits.where(F.col("item.asin").isNotNull()).groupBy("search_id", F.col("item.asin").alias("asin"))
             .agg(F.min("position").alias("position")))
    return hit_facts(runs, found).groupBy("asin").agg(
        F.count("search_id").alias("searches"),
        F.count_distinct("keyword_id").alias("keywords"),
        F.min("position").alias("best_position"),
        F.min("searched_at").alias("first_seen"), F.max("searched_at").alias("last_seen"))


def items_of_keywords(keywords: DataFrame, runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Distinct (keyword_id, asin): what each keyword row finds in searches that were not discarded."""
    usable = drop_failed_searches(hits, failed_search_ids(hits)).where(F.col("item.asin").isNotNull())
    return (usable.select("search_id", F.col("item.asin").alias("asin"))
            .join(runs_of_keywords(runs.select("search_id", "keyword_id"), keywords), "search_id")
            .select("keyword_id", "asin").distinct())


def price_rows(keywords: DataFrame, runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Hit rows of known keywords with an integer-text item.price amount."""
    price = F.col("item.price")
    slim = (hits.where(is_integer_text(price.getField("amount")))
            .select("search_id", F.col("item.asin").alias("asin"),
                    integer_value(price.getField("amount")).alias("amount"),
                    upper_trim(price.getField("currency_code")).alias("currency")))
    return hit_facts(runs, slim, keywords).where(F.col("amount").isNotNull())


def category_price_stats(keywords: DataFrame, runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Price level and spread per (category, currency).

    An item is mostly listed at one price, so rows are first counted per item
    and amount.  All figures follow from these counts; the median is the first
    amount that half of the rows don't exceed.
    """
    group = ["category", "currency"]
    counts = price_rows(keywords, runs, hits).groupBy(*group, "asin", "amount").agg(F.count(F.lit(1)).alias("n"))
    amounts = counts.groupBy(*group, "amount").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*group)
    half = 2 * F.sum("n").over(whole.orderBy("amount")) >= F.sum("n").over(whole)
    stats = amounts.withColumn("half", half).groupBy(*group).agg(
        F.sum("n").alias("rows"), F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
        (F.sum(F.col("amount").cast("double") * F.col("n")) / F.sum("n")).alias("avg_amount"),
        F.min(F.when(F.col("half"), F.col("amount"))).alias("median_amount"))
    items = counts.groupBy(*group).agg(F.count_distinct("asin").alias("distinct_asins"))
    same = [stats[c].eqNullSafe(items[c]) for c in group]
    return stats.join(items, same).select(stats["category"], stats["currency"], "rows", "distinct_asins", "min_amount",
                                          "max_amount", "avg_amount", "median_amount")


def price_parse_errors(hits: DataFrame) -> DataFrame:
    """One row per present price struct whose amount is not an integer text."""
    item = F.col("item")
    entries = F.array(*[
        F.struct(F.lit(name).alias("field"), item.getField(name).alias("p"))
        for name in ("price", "lowest_price", "highest_price")])
    return (hits.where(item.isNotNull())
            .select("search_id", "position", item.getField("asin").alias("asin"),
                    F.inline(entries))
            .where(F.col("p").isNotNull() & integer_value(F.col("p.amount")).isNull())
            .select("search_id", "position", "asin", "field",
                    F.col("p.amount").alias("amount")))


def top_asins_per_category(keywords: DataFrame, runs: DataFrame, hits: DataFrame,
                           k: int = 10) -> DataFrame:
    """Per category, the ``k`` asins returned by the most distinct searches."""
    from gleaner.operators.ranking import top_k_per_group
    slim = (hits.where(F.col("item.asin").isNotNull())
            .select("search_id", F.col("item.asin").alias("asin")))
    counts = (hit_facts(runs, slim, keywords).where(F.col("category").isNotNull())
              .groupBy("category", "asin").agg(F.count_distinct("search_id").alias("searches")))
    top = top_k_per_group(counts, ["category"], [F.col("searches").desc(), F.col("asin").asc()],
                          k, salt_key=F.xxhash64("asin"))
    return top.select("category", "rank", "asin", "searches")


def category_title_terms(keywords: DataFrame, runs: DataFrame, hits: DataFrame,
                         k: int = 20) -> DataFrame:
    """Per category, the ``k`` title words carried by the most distinct asins."""
    from gleaner.operators.ranking import top_k_per_group
    slim = (hits.where(F.col("item.asin").isNotNull() & F.col("item.title").isNotNull())
            .select("search_id", F.col("item.asin").alias("asin"),
                    F.col("item.title").alias("title")))
    pairs = (hit_facts(runs, slim, keywords).where(F.col("category").isNotNull())
             .select("category", "asin", "title").distinct())
    terms = (pairs.select("category", "asin",
                          F.explode(F.regexp_extract_all("title", F.lit("[A-Za-z']+"), 0))
                          .alias("word"))
             .select("category", "asin", F.lower("word").alias("word")).distinct()
             .groupBy("category", "word").agg(F.count(F.lit(1)).alias("asins")))
    top = top_k_per_group(terms, ["category"], [F.col("asins").desc(), F.col("word").asc()],
                          k, salt_key=F.xxhash64("word"))
    return top.select("category", "rank", "word", "asins")


def rank_changes(runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Items whose rank differs between two successive listings of a keyword and page.

    A listing is a successful search whose items are all usable; one without
    hits is an empty listing, which all items have left.  An item's rank is
    its first position.  Columns: the later listing's search_id, asin,
    keyword_id, page, searched_at, and old_rank and new_rank, null where the
    item is absent.

    Every rank counts once as new, in its own listing, and once as old, in the
    next one, so a single grouping compares both.
    """
    listings = (runs.where(is_ok()).select("search_id", "keyword_id", "page", "searched_at")
                .join(hits.where(bad_item()).select("search_id").distinct(), "search_id", "left_anti"))
    # A series is a keyword's results on one page; that of a hot keyword can be long.
    chain = with_neighbour(listings, ["keyword_id", "page"], ["searched_at", "search_id"], F.col("search_id"), "next_id", following=True)
    later = chain.select(F.col("next_id").alias("search_id")).where("search_id IS NOT NULL")
    ranks = (hits.select("search_id", F.col("item.asin").alias("asin"), "position").where("asin IS NOT NULL")
             .groupBy("search_id", "asin").agg(F.min("position").alias("rank"))
             .join(chain.select("search_id", "next_id"), "search_id"))
    roles = F.array(F.struct(F.col("search_id").alias("at"), F.lit(None).cast("int").alias("old"), F.col("rank").alias("new")),
                    F.struct(F.col("next_id").alias("at"), F.col("rank").alias("old"), F.lit(None).cast("int").alias("new")))
    return (ranks.select("asin", F.explode(roles).alias("r")).groupBy(F.col("r.at").alias("search_id"), "asin")
            .agg(F.max("r.old").alias("old_rank"), F.max("r.new").alias("new_rank"))
            .where(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
            .join(later, "search_id", "left_semi").join(listings, "search_id")
            .select("search_id", "asin", "keyword_id", "page", "searched_at", "old_rank", "new_rank"))
