"""Results and forecasts on other boundaries: past results of the new seats, and seats
summed up by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions.scalar import blank_to_null
from seatcast.plans.forecast import seat_vote_forecast
from seatcast.plans.output import write_table
from seatcast.plans.panel import PAST_PERIODS, geography_recode, load_panel, past_targets
from seatcast.sources.tables import read_table


def old_seat_of_areas(panel: DataFrame) -> DataFrame:
    """The old seat that most respondents gave together with a small area; ties go to the
    greater code."""
    pairs = panel.select("id", blank_to_null("msoa11").alias("msoa11"), blank_to_null("pcon_code").alias("pcon_code"))
    votes = pairs.dropna(subset=["msoa11", "pcon_code"]).distinct().groupBy("msoa11", "pcon_code").agg(
        F.count("id").alias("n"))
    return votes.groupBy("msoa11").agg(F.max_by("pcon_code", F.struct("n", "pcon_code")).alias("old_seat"))


def notional_results(spark: SparkSession, root: str) -> DataFrame:
    """Past shares on the new boundaries: each new seat's mean over the old seats of its
    small areas. An area split since 2011 gives each of its parts an equal share of its weight."""
    parts = (read_table(spark, root, "msoa_changes").select(F.col("MSOA11CD").alias("msoa11"), F.col("MSOA21CD").alias("msoa21"))
             .dropna().distinct())
    weights = parts.groupBy("msoa11").agg((1 / F.count(F.lit(1))).alias("weight"))
    seats = read_table(spark, root, "msoa_seats").select(
        F.col("MSOA21CD").alias("msoa21"), F.col("PCON25CD").alias("pcon25cd")).filter(F.col("pcon25cd").isNotNull()).distinct()
    shares = (old_seat_of_areas(load_panel(spark, root)).join(parts, "msoa11").join(weights, "msoa11").join(seats, "msoa21")
              .groupBy("pcon25cd", "old_seat").agg(F.sum("weight").alias("weight")))
    rows = (seats.select("pcon25cd").distinct().join(shares, "pcon25cd", "left")
            .withColumn("period", F.explode(F.array(*[F.lit(p) for p in PAST_PERIODS]))))
    targets = past_targets(spark, root).withColumnRenamed("ons_const_id", "old_seat")

    def mean(share: str):
        known = F.when(F.col(share).isNotNull(), F.col("weight"))
        return F.sum(F.col(share) * F.col("weight")) / F.nullif(F.sum(known), F.lit(0.0))

    return rows.join(targets, ["old_seat", "period"], "left").groupBy("pcon25cd", "period").agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("n_areas"),
        mean("con_target").alias("con_notional"), mean("lab_target").alias("lab_notional"))


def summed_by_region(forecasts: DataFrame, regions: DataFrame, results: DataFrame) -> DataFrame:
    """Forecasts per old seat summed up by region, beside the last results of the same seats.

    ``regions`` holds (pcon_code, region), ``results`` (pcon_code, con_target, lab_target).
    Seats without a region share one row.
    """
    seats = forecasts.join(regions, "pcon_code", "left").join(results, "pcon_code", "left")
    return seats.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_seats"), F.avg("con_pred").alias("con_mean"), F.avg("lab_pred").alias("lab_mean"),
        F.count_if(F.col("con_pred") > F.col("lab_pred")).alias("con_ahead"),
        F.count_if(F.col("lab_pred") > F.col("con_pred")).alias("lab_ahead"),
        F.count_if(F.col("con_target") > F.col("lab_target")).alias("con_ahead_2019"),
        F.count_if(F.col("lab_target") > F.col("con_target")).alias("lab_ahead_2019"))


def region_seat_projection(spark: SparkSession, root: str) -> DataFrame:
    """Seats in which each of the two parties is ahead by region, forecast and in 2019. The seat
    forecasts are written first and summed up from that table."""
    path = write_table(seat_vote_forecast(spark, root), "region_seat_projection", root, "seat_forecasts")
    names = read_table(spark, root, "district_region").groupBy(F.col("LAD22CD").alias("lad22cd")).agg(
        F.max("RGN22NM").alias("region"))
    regions = geography_recode(spark, root).join(names, "lad22cd").groupBy("pcon_code").agg(F.max("region").alias("region"))
    results = past_targets(spark, root).filter(F.col("period") == 2019).select(
        F.col("ons_const_id").alias("pcon_code"), "con_target", "lab_target")
    return summed_by_region(spark.read.parquet(path), regions, results)
