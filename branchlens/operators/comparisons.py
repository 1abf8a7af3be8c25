"""Indicators that set a bank or branch against others: its neighbourhood, its city, the
year before, and the complaints about all banks."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions.geo import EARTH_RADIUS_M, distance_m
from branchlens.functions.text import clean_text, tokenize
from branchlens.functions.time import period_start
from branchlens.operators.banks import attribute_to_banks
from branchlens.operators.staging import require_columns

# A query that names no city but the whole country.
COUNTRY = "maroc"
# Distances that a task compares at once.
BLOCK = 1 << 22


def rated_places(staged: DataFrame) -> DataFrame:
    """``place_id``, ``rated`` (reviews with a note) and ``note_sum`` of every rated place."""
    return (staged.where(F.col("note").isNotNull()).groupBy(F.col("banque_id").alias("place_id"))
            .agg(F.count("*").alias("rated"), F.sum("note").alias("note_sum")))


def _cells_around(points: DataFrame, meters: float) -> tuple[DataFrame, DataFrame]:
    """``points`` in their own cell of a grid (``row``, ``cell``), and in every cell that may hold
    something at most ``meters`` from them.

    Rows of the grid are ``meters`` high and each is cut into cells at least as wide, so
    everything in reach lies in the cell of a point or one of the eight around it.
    Cells widen in degrees towards the poles, where a row is a single cell, and the first and
    last cell of a row are neighbours."""
    height = math.degrees(meters / EARTH_RADIUS_M) * 1.001
    row = F.floor((F.col("latitude") + 90) / height).cast("int")

    def cells(r: Column) -> Column:
        """Cells of row ``r``, as wide as needed where it and its neighbours are narrowest."""
        edge = F.radians(F.greatest(F.abs((r - 1) * height - 90), F.abs((r + 2) * height - 90)))
        return F.greatest(F.lit(1), F.floor(F.when(edge < math.pi / 2, 360 / height * F.cos(edge)).otherwise(1))).cast("int")

    def cell(r: Column) -> Column:
        return F.pmod(F.floor((F.col("longitude") + 180) / 360 * cells(r)).cast("int"), cells(r))

    around = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda step: F.pmod(cell(F.col("row")) + step, cells(F.col("row")))))
    return (points.select("*", row.alias("row"), cell(row).alias("cell")),
            points.select("*", F.explode(F.array(row - 1, row, row + 1)).alias("row")).select("*", F.explode(around).alias("cell")))


def neighbour_pairs(points: DataFrame, meters: float) -> DataFrame:
    """Different places (``place_id``, ``other_id``) of which some points (``place_id``,
    ``latitude``, ``longitude``) lie at most ``meters`` apart; each pair comes both ways."""
    located = require_columns(points, ["place_id", "latitude", "longitude"]).select("place_id", "latitude", "longitude").distinct()
    homes, asking = _cells_around(located, meters)
    homes = homes.select(F.col("place_id").alias("other_id"), F.col("latitude").alias("other_latitude"),
                         F.col("longitude").alias("other_longitude"), "row", "cell")
    near = asking.join(homes, ["row", "cell"]).where("place_id != other_id")
    return (near.where(distance_m("latitude", "longitude", "other_latitude", "other_longitude") <= meters)
            .select("place_id", "other_id").distinct())


def _unit_vectors(points: pd.DataFrame) -> np.ndarray:
    lat, lon = np.radians(points["latitude"].to_numpy()), np.radians(points["longitude"].to_numpy())
    return np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def neighbour_totals(points: DataFrame, meters: float) -> DataFrame:
    """``neighbours`` (different places at most ``meters`` away) and ``total`` (the sum of their
    ``value``) of every place that has any, from the points of all places (``place_id``,
    ``latitude``, ``longitude``, ``value``).

    Neighbours are added up within each cell of the grid, so that a dense city makes no row for
    each pair.  A place with several points may reach another more than once: it meets places with
    one point in the single cell of that point, and others of its kind as pairs."""
    located = require_columns(points, ["place_id", "latitude", "longitude"]).select("place_id", "latitude", "longitude", "value").distinct()
    several = located.groupBy("place_id").agg((F.count("*") > 1).alias("several"))
    homes, asking = _cells_around(located.join(several, "place_id"), meters)
    settled = homes.where("NOT several")
    home = settled.select("place_id", "row", "cell", F.lit(True).alias("home"))
    # Only points at home and places with several points need their name in a cell.
    grouped = (asking.join(settled.select("row", "cell").distinct(), ["row", "cell"], "left_semi")
               .join(home, ["place_id", "row", "cell"], "left").withColumn("home", F.coalesce("home", F.lit(False)))
               .withColumn("place_id", F.when(F.col("home") | F.col("several"), F.col("place_id"))))
    reach = math.cos(meters / EARTH_RADIUS_M)

    def add_up(cell: pd.DataFrame) -> pd.DataFrame:
        # Points at home come first, then others of places with one point, then the rest by place.
        cell = cell.sort_values(["several", "home", "place_id"], ascending=[True, False, True], kind="stable")
        at_home, single = int(cell["home"].sum()), int((~cell["several"]).sum())
        values, vectors = np.column_stack([np.ones(len(cell)), cell["value"]]), _unit_vectors(cell)
        names = cell["place_id"].to_numpy()
        starts = single + np.flatnonzero(np.r_[True, names[single + 1:] != names[single:-1]]) if single < len(cell) else np.array([], int)
        own, others = np.zeros((at_home, 2)), np.zeros((len(starts), 2))
        step = max(1, BLOCK // len(cell))
        for at in range(0, at_home, step):
            end = min(at + step, at_home)
            near = vectors[at:end] @ vectors.T >= reach
            near[np.arange(end - at), np.arange(at, end)] = False
            own[at:end] = near[:, :single].astype(float) @ values[:single]
            if len(starts):
                met = np.logical_or.reduceat(near[:, single:], starts - single, axis=1).astype(float)
                own[at:end] += met @ values[starts]
                others += met.T @ values[at:end]
        sums = np.vstack([own, others])
        return pd.DataFrame({"place_id": np.r_[names[:at_home], names[starts]], "neighbours": sums[:, 0].astype(int), "total": sums[:, 1]})

    in_cells = grouped.groupBy("row", "cell").applyInPandas(add_up, "place_id string, neighbours long, total double")
    spread_out = located.join(several.where("several"), "place_id", "left_semi")
    value = spread_out.select(F.col("place_id").alias("other_id"), "value").distinct()
    in_pairs = (neighbour_pairs(spread_out, meters).join(value, "other_id").groupBy("place_id")
                .agg(F.count("*").alias("neighbours"), F.sum("value").alias("total")))
    return (in_cells.unionByName(in_pairs).groupBy("place_id")
            .agg(F.sum("neighbours").alias("neighbours"), F.sum("total").alias("total")).where("neighbours > 0"))


def rating_vs_neighbours(staged: DataFrame, branches: DataFrame, meters: float = 5000.0) -> DataFrame:
    """Every rated place with coordinates: its average note, the number of other rated places
    within ``meters``, and the mean of their averages (NULL without any)."""
    # One row a place, which is read several times.
    rated = rated_places(staged).withColumn("avg_note", F.col("note_sum") / F.col("rated")).drop("note_sum").checkpoint()
    points = branches.join(rated.select("place_id", F.col("avg_note").alias("value")), "place_id")
    located = require_columns(branches, ["latitude", "longitude"]).select("place_id").distinct()
    return (rated.join(located, "place_id", "left_semi").join(neighbour_totals(points, meters), "place_id", "left")
            .select("place_id", "rated", "avg_note", F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
                    (F.col("total") / F.col("neighbours")).alias("neighbour_avg")))


def complaint_terms_by_place(staged: DataFrame, highest_note: int = 2) -> DataFrame:
    """``banque_id``, ``term`` and the number of its complaints that hold the term, each counted
    once however often it repeats the word; the NULL term counts all complaints."""
    terms = F.concat(F.array_distinct(tokenize("commentaire")), F.array(F.lit(None).cast("string")))
    return (staged.where(F.col("note") <= highest_note).select("banque_id", F.explode(terms).alias("term"))
            .groupBy("banque_id", "term").agg(F.count("*").alias("reviews")))


def complaint_terms_by_bank(per_place: DataFrame, banks: DataFrame) -> DataFrame:
    """Per bank and term: complaints with the term, and the number expected if the bank's
    complaints were like everyone's.  ``per_place`` comes from ``complaint_terms_by_place``;
    it is read several times, so store it first."""
    everyone = per_place.groupBy("term").agg(F.sum("reviews").alias("with_term"))
    total = everyone.where("term IS NULL").select(F.col("with_term").alias("total"))
    per_bank = attribute_to_banks(per_place, banks).groupBy("bank_name", "term").agg(F.sum("reviews").alias("reviews"))
    own = per_bank.where("term IS NULL").select(F.col("bank_name").alias("of_bank"), F.col("reviews").alias("complaints"))
    terms = per_bank.where("term IS NOT NULL").join(everyone, "term")
    # ``total`` is a single number.
    return (terms.join(own, F.col("bank_name").eqNullSafe(F.col("of_bank"))).crossJoin(F.broadcast(total))
            .select("bank_name", "term", "reviews", (F.col("complaints") * (F.col("with_term") / F.col("total"))).alias("expected")))


def like_for_like_rating(staged: DataFrame, banks: DataFrame) -> DataFrame:
    """Each bank's average note in a year and the year before over the places reviewed in both,
    weighted alike: by their reviews in the year before.

    Only one row per place and year meets the banks."""
    years = (require_columns(staged, ["note", "date_review"]).groupBy("banque_id", F.year(period_start("date_review", "year")).alias("year"))
             .agg(F.count("*").alias("n"), F.sum("note").alias("notes")))
    by_year = Window.partitionBy("banque_id").orderBy("year")
    matched = (years.select("*", F.lag(F.struct("year", "n", "notes")).over(by_year).alias("before"))
               .where(F.col("before.year") == F.col("year") - 1)
               .select("banque_id", "year", F.col("before.n").alias("weight"), F.col("before.notes").alias("before"),
                       (F.col("before.n") * F.col("notes") / F.col("n")).alias("now")))
    return (attribute_to_banks(matched, banks).groupBy("bank_name", "year")
            .agg(F.count("*").alias("places"), (F.sum("before") / F.sum("weight")).alias("note_before"), (F.sum("now") / F.sum("weight")).alias("note_now")))


def searched_cities(queries: DataFrame) -> DataFrame:
    """The different cities named in ``queries`` after the bank, as arrays of cleaned words."""
    words, bank = tokenize("query"), tokenize("bank_name")
    rest = F.slice(words, F.size(bank) + 1, F.greatest(F.size(words) - F.size(bank), F.lit(0)))
    named = queries.where(F.slice(words, 1, F.size(bank)) == bank).select(rest.alias("city"))
    return named.where((F.size("city") > 0) & (F.array_join("city", " ") != COUNTRY)).distinct()


def bank_ranking_by_city(staged: DataFrame, branches: DataFrame, queries: DataFrame) -> DataFrame:
    """Banks ranked by average note within each searched city; places whose address names none
    of them form the NULL city.

    An address meets a city over the city's first word and is then compared with all of them."""
    listed = (require_columns(branches, ["place_id", "bank_name"])
              .select("place_id", clean_text("bank_name").alias("bank_name"), tokenize("address").alias("address")).distinct())
    cities = searched_cities(queries).select("city", F.element_at("city", 1).alias("word"))
    found = (listed.select("place_id", "bank_name", "address", F.posexplode("address").alias("at", "word")).join(cities, "word")
             .where(F.slice("address", F.col("at") + 1, F.size("city")) == F.col("city"))
             .select("place_id", "bank_name", "address", F.array_join("city", " ").alias("city")).distinct())
    located = listed.join(found, ["place_id", "bank_name", "address"], "left").select("place_id", "bank_name", "city").distinct()
    per_bank = (located.join(rated_places(staged), "place_id").groupBy("city", "bank_name")
                .agg(F.count("*").alias("places"), F.sum("rated").alias("rated"), F.sum("note_sum").alias("note_sum")))
    ranked = per_bank.withColumn("avg_note", F.col("note_sum") / F.col("rated"))
    return ranked.select("city", "bank_name", "places", "rated", "avg_note",
                         F.rank().over(Window.partitionBy("city").orderBy(F.desc("avg_note"))).alias("rank"))
