"""Dashboard indicators over staged reviews.

Every per-bank indicator first aggregates staged reviews to one row per place (and
reporting period or label), joins those rows to the place's banks, then adds the
partial results up per bank.  Counts and sums are exact; averages divide exact
sums at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions.time import period_start
from branchlens.operators.banks import attribute_to_banks

ALL_BANKS = "(all)"


def _ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def _is_label(label: str) -> F.Column:
    return F.lower(F.col("sentiment")) == label


def avg_rating_by_bank(staged: DataFrame, banks: DataFrame) -> DataFrame:
    per_place = staged.groupBy("banque_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("note").alias("rated"), F.sum("note").alias("note_sum"))
    per_bank = attribute_to_banks(per_place, banks).groupBy("bank_name").agg(
        F.sum("reviews").alias("reviews"), F.sum("rated").alias("rated"), F.sum("note_sum").alias("note_sum"))
    return per_bank.select("bank_name", "reviews", "rated", "note_sum",
                           _ratio("note_sum", "rated").alias("avg_note"))


def satisfaction_trend(staged: DataFrame, period: str = "month") -> DataFrame:
    """Average rating and positive share per period, with the change from the
    previous period that has reviews.  The lag runs over one row per period."""
    rows = staged.where(F.col("date_review").isNotNull()).withColumn(period, period_start("date_review", period))
    per = rows.groupBy(period).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("note").alias("_rated"), F.sum("note").alias("_sum"),
        F.count(F.when(_is_label("positive"), 1)).alias("_pos"), F.count("sentiment").alias("_labeled"))
    avg = _ratio("_sum", "_rated")
    out = per.select(period, "reviews", avg.alias("avg_note"), _ratio("_pos", "_labeled").alias("positive_share"))
    prev = F.lag("avg_note").over(Window.orderBy(period))
    return out.withColumn("avg_note_change", F.col("avg_note") - prev)


def bank_rating_trend(staged: DataFrame, banks: DataFrame, period: str = "month") -> DataFrame:
    rows = staged.where(F.col("date_review").isNotNull()).withColumn(period, period_start("date_review", period))
    per_place = rows.groupBy("banque_id", period).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("note").alias("_rated"), F.sum("note").alias("_sum"))
    per_bank = attribute_to_banks(per_place, banks).groupBy("bank_name", period).agg(
        F.sum("reviews").alias("reviews"), F.sum("_rated").alias("_rated"), F.sum("_sum").alias("_sum"))
    out = per_bank.select("bank_name", period, "reviews", _ratio("_sum", "_rated").alias("avg_note"))
    prev = F.lag("avg_note").over(Window.partitionBy("bank_name").orderBy(period))
    return out.withColumn("avg_note_change", F.col("avg_note") - prev)


def sentiment_distribution(staged: DataFrame, banks: DataFrame) -> DataFrame:
    """Count and share of each label per bank, plus one ``(all)`` row per label over
    all staged reviews counted once."""
    per_place = staged.groupBy("banque_id", F.lower("sentiment").alias("sentiment")).agg(F.count(F.lit(1)).alias("reviews"))
    per_bank = attribute_to_banks(per_place, banks).groupBy("bank_name", "sentiment").agg(
        F.sum("reviews").alias("reviews"))
    overall = (per_place.groupBy("sentiment").agg(F.sum("reviews").alias("reviews"))
               .select(F.lit(ALL_BANKS).alias("bank_name"), "sentiment", "reviews"))
    both = per_bank.unionByName(overall)
    total = F.sum("reviews").over(Window.partitionBy("bank_name"))
    return both.select("bank_name", "sentiment", "reviews", (F.col("reviews") / total).alias("share"))


def review_volume_by_bank(staged: DataFrame, banks: DataFrame, period: str = "week") -> DataFrame:
    name = "week_start" if period == "week" else "period_start"
    rows = staged.where(F.col("date_review").isNotNull()).withColumn(name, period_start("date_review", period))
    per_place = rows.groupBy("banque_id", name).agg(F.count(F.lit(1)).alias("reviews"))
    return attribute_to_banks(per_place, banks).groupBy("bank_name", name).agg(
        F.sum("reviews").alias("reviews"))


def review_volume(staged: DataFrame, period: str = "month") -> DataFrame:
    """Reviews per period over all banks, with each period's share of all dated reviews."""
    rows = staged.where(F.col("date_review").isNotNull())
    per = rows.groupBy(period_start("date_review", period).alias("period_start")).agg(
        F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy())
    return per.select("period_start", "reviews", (F.col("reviews") / total).alias("share"))


def bank_scorecard(staged: DataFrame, banks: DataFrame) -> DataFrame:
    per_place = staged.groupBy("banque_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("note").alias("_rated"), F.sum("note").alias("_sum"),
        F.count(F.when(_is_label("positive"), 1)).alias("_pos"),
        F.count(F.when(_is_label("negative"), 1)).alias("_neg"),
        F.count("sentiment").alias("_labeled"),
        F.min("date_review").alias("first_review"), F.max("date_review").alias("last_review"))
    per_bank = attribute_to_banks(per_place, banks).groupBy("bank_name").agg(
        F.count(F.lit(1)).alias("places"), F.sum("reviews").alias("reviews"),
        F.sum("_rated").alias("_rated"), F.sum("_sum").alias("_sum"), F.sum("_pos").alias("_pos"),
        F.sum("_neg").alias("_neg"), F.sum("_labeled").alias("_labeled"),
        F.min("first_review").alias("first_review"), F.max("last_review").alias("last_review"))
    return per_bank.select(
        "bank_name", "places", "reviews", _ratio("_sum", "_rated").alias("avg_note"),
        _ratio("_pos", "_labeled").alias("positive_share"), _ratio("_neg", "_labeled").alias("negative_share"),
        "first_review", "last_review")


def rating_histogram(staged: DataFrame, banks: DataFrame) -> DataFrame:
    per_place = staged.groupBy("banque_id", "note").agg(F.count(F.lit(1)).alias("reviews"))
    return attribute_to_banks(per_place, banks).groupBy("bank_name", "note").agg(
        F.sum("reviews").alias("reviews"))


def top_places_by_rating(staged: DataFrame, banks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-rated places of every bank: average note descending, then
    rated count descending, then place id.  ``row_number() <= n`` lets Spark keep
    only the top rows per bank on the map side."""
    per_place = (staged.where(F.col("note").isNotNull()).groupBy("banque_id")
                 .agg(F.count(F.lit(1)).alias("rated"), F.sum("note").alias("_sum")))
    ranked = (per_place.join(banks.withColumnRenamed("place_id", "banque_id"), "banque_id")
              .withColumn("avg_note", F.col("_sum") / F.col("rated")))
    w = Window.partitionBy("bank_name").orderBy(F.col("avg_note").desc(), F.col("rated").desc(),
                                                F.col("banque_id").asc())
    return (ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("bank_name", "rank", F.col("banque_id").alias("place_id"), "rated", "avg_note"))


def distinct_authors_by_bank(staged: DataFrame, banks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact review counts and an HLL estimate of distinct authors per bank.

    Each place contributes a mergeable HLL sketch, so the per-bank union never
    collects author names into one task."""
    per_place = staged.groupBy("banque_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.hll_sketch_agg("auteur", lg_config_k).alias("_sketch"))
    per_bank = attribute_to_banks(per_place, banks).groupBy("bank_name").agg(
        F.sum("reviews").alias("reviews"), F.hll_union_agg("_sketch").alias("_sketch"))
    return per_bank.select("bank_name", "reviews", F.hll_sketch_estimate("_sketch").alias("authors_approx"))


def comment_length_quantiles(staged: DataFrame, banks: DataFrame,
                             quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per bank, the lengths at rank ceil(q x reviews) of its sorted comment lengths.

    Computed exactly from a length histogram: reviews are counted per (place,
    length), the counts summed per (bank, length) and accumulated in length order.
    The histogram is bounded by the number of distinct lengths, whatever the volume."""
    per_place = staged.groupBy("banque_id", F.length("commentaire").alias("len")).agg(
        F.count(F.lit(1)).alias("n"))
    hist = attribute_to_banks(per_place, banks).groupBy("bank_name", "len").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("bank_name").orderBy("len").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("n").over(w)).withColumn(
        "_total", F.sum("n").over(Window.partitionBy("bank_name")))
    cols = [F.min(F.when(F.col("_cum") >= F.ceil(F.lit(q) * F.col("_total")), F.col("len"))).cast("int")
            .alias(f"p{int(round(q * 100))}") for q in quantiles]
    return hist.groupBy("bank_name").agg(F.first("_total").alias("reviews"), *cols)


def reviewer_activity(staged: DataFrame) -> DataFrame:
    """Per author: staged reviews, distinct places and average rating.  Pre-aggregated
    per (author, place), so a shared placeholder author is summed, not collected."""
    per_pair = (staged.where(F.col("auteur").isNotNull()).groupBy("auteur", "banque_id")
                .agg(F.count(F.lit(1)).alias("reviews"), F.count("note").alias("_rated"),
                     F.sum("note").alias("_sum")))
    per_author = per_pair.groupBy("auteur").agg(
        F.sum("reviews").alias("reviews"), F.count(F.lit(1)).alias("places"),
        F.sum("_rated").alias("_rated"), F.sum("_sum").alias("_sum"))
    return per_author.select("auteur", "reviews", "places", _ratio("_sum", "_rated").alias("avg_note"))


def label_share(rows: DataFrame, group_col: str, label_col: str) -> DataFrame:
    """Count and share of each label within each group."""
    per = rows.groupBy(group_col, label_col).agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy(group_col))
    return per.select(group_col, label_col, "reviews", (F.col("reviews") / total).alias("share"))


def label_share_by_bank(labelled: DataFrame, banks: DataFrame, label_col: str) -> DataFrame:
    """Reviews and share of each label per bank, counted per place first."""
    per_place = labelled.groupBy("banque_id", label_col).agg(F.count(F.lit(1)).alias("reviews"))
    return label_share_from_counts(per_place, banks, label_col)


def label_share_from_counts(per_place: DataFrame, banks: DataFrame, label_col: str) -> DataFrame:
    """``label_share_by_bank`` from review counts already taken per place and label
    (columns ``banque_id``, the label and ``reviews``)."""
    per_bank = attribute_to_banks(per_place, banks).groupBy("bank_name", label_col).agg(
        F.sum("reviews").alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy("bank_name"))
    return per_bank.select("bank_name", label_col, "reviews", (F.col("reviews") / total).alias("share"))


def language_share(staged_with_lang: DataFrame, banks: DataFrame) -> DataFrame:
    return label_share_by_bank(staged_with_lang, banks, "langue")



def weekly_sentiment_trend(scored: DataFrame, banks: DataFrame) -> DataFrame:
    """Per bank and ISO week: scored reviews, positive and negative counts and shares,
    and the change in positive share from the bank's previous week with reviews.
    Counted per place first; the lag runs over one row per (bank, week)."""
    rows = scored.where(F.col("date_review").isNotNull()).withColumn("week_start", period_start("date_review", "week"))
    per_place = rows.groupBy("banque_id", "week_start").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(_is_label("positive"), 1)).alias("positive"),
        F.count(F.when(_is_label("negative"), 1)).alias("negative"),
        F.count("sentiment").alias("_labeled"))
    per_bank = attribute_to_banks(per_place, banks).groupBy("bank_name", "week_start").agg(
        *[F.sum(c).alias(c) for c in ("reviews", "positive", "negative", "_labeled")])
    out = per_bank.select("bank_name", "week_start", "reviews", "positive", "negative",
                          _ratio("positive", "_labeled").alias("positive_share"),
                          _ratio("negative", "_labeled").alias("negative_share"))
    prev = F.lag("positive_share").over(Window.partitionBy("bank_name").orderBy("week_start"))
    return out.withColumn("positive_share_change", F.col("positive_share") - prev)


def review_burst_weeks(staged: DataFrame, min_history: int = 4, min_reviews: int = 3,
                       z: float = 3.0) -> DataFrame:
    """Weeks in which a place received far more reviews than in its own earlier weeks.

    Each place's ISO weeks run from the week of its first dated review to the week of
    its last, weeks without reviews counting zero.  A week is a burst when at least
    ``min_history`` weeks precede it, it has at least ``min_reviews`` reviews, and its
    count exceeds the mean of the preceding weeks by more than ``z`` of their
    population standard deviation.  The window runs over one row per (place, week),
    so a place with many reviews adds weeks, not rows."""
    rows = staged.where(F.col("date_review").isNotNull() & F.col("banque_id").isNotNull())
    per_week = rows.groupBy("banque_id", period_start("date_review", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("reviews"))
    # One row per place holding its weekly counts: at most one entry per week of the
    # data's time span, however many reviews the place gets.  Grouping by place also
    # partitions the rows as the window below needs them.
    per_place = per_week.groupBy("banque_id").agg(
        F.map_from_entries(F.collect_list(F.struct("week_start", "reviews"))).alias("_counts"))
    keys = F.map_keys("_counts")
    weeks = per_place.select("banque_id", "_counts", F.explode(
        F.sequence(F.array_min(keys), F.array_max(keys), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    grid = weeks.select("banque_id", "week_start",
                        F.coalesce(F.try_element_at("_counts", F.col("week_start")), F.lit(0)).alias("reviews"))
    before = Window.partitionBy("banque_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    hist = grid.select("banque_id", "week_start", "reviews",
                       F.count(F.lit(1)).over(before).alias("prior_weeks"),
                       F.avg("reviews").over(before).alias("prior_mean"),
                       F.stddev_pop("reviews").over(before).alias("prior_std"))
    excess = F.col("reviews") - F.col("prior_mean")
    burst = ((F.col("prior_weeks") >= min_history) & (F.col("reviews") >= min_reviews)
             & (excess > z * F.col("prior_std")))
    return hist.where(burst).withColumn(
        "z_score", F.when(F.col("prior_std") > 0, excess / F.col("prior_std")))
