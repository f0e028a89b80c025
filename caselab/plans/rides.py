"""Ride-request supply and demand: parsing, outcome mix, cancellations and gaps by time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselab.functions.time import RIDE_SLOTS, seconds_between, time_slot, to_timestamp_dayfirst
from caselab.operators.aggregate import pivot_counts, supply_demand_gap
from caselab.operators.rows import top_k
from caselab.sources.tables import read_table

COMPLETED = "Trip Completed"
CANCELLED = "Cancelled"
NO_CARS = "No Cars Available"


def ride_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ride_requests")


def parse_requests(df: DataFrame) -> DataFrame:
    """Typed request and drop times, hour, weekday, time slot and trip minutes."""
    req = to_timestamp_dayfirst("request_timestamp")
    drop = to_timestamp_dayfirst("drop_timestamp")
    return (
        df.select("request_id", "pickup_point", "driver_id", "status", req.alias("request_ts"), drop.alias("drop_ts"))
        .withColumn("request_hour", F.hour("request_ts").cast("int"))
        .withColumn("request_weekday", F.date_format("request_ts", "EEEE"))
        .withColumn("time_slot", time_slot("request_hour"))
        .withColumn("trip_minutes", seconds_between("request_ts", "drop_ts") / F.lit(60.0))
    )


def ride_request_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """One parsed row per request."""
    return parse_requests(ride_requests(spark, base_dir))


def request_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each outcome per pickup point, plus an 'All' point."""
    counts = ride_requests(spark, base_dir).groupBy("pickup_point", "status").agg(F.count(F.lit(1)).alias("n_requests"))
    overall = counts.groupBy("status").agg(F.sum("n_requests").alias("n_requests")).select(
        F.lit("All").alias("pickup_point"), "status", F.col("n_requests").cast("bigint")
    )
    both = counts.unionByName(overall)
    return both.withColumn(
        "share", F.col("n_requests") / F.sum("n_requests").over(Window.partitionBy("pickup_point"))
    )


def top_cancelling_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five drivers with most cancellations, ties by smaller driver id."""
    c = ride_requests(spark, base_dir).where((F.col("status") == CANCELLED) & F.col("driver_id").isNotNull())
    return top_k(c, "driver_id", 5, name="n_cancelled").select("driver_id", "n_cancelled", "rank")


def ride_driver_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed trips and cancellations of every driver in every time slot, idle slots included."""
    p = ride_request_parse(spark, base_dir).where(F.col("driver_id").isNotNull())
    slots = [F.struct(F.lit(name).alias("time_slot"), F.lit(0).alias("done"), F.lit(0).alias("refused")) for name, _ in RIDE_SLOTS]
    own = F.struct("time_slot", (F.col("status") == COMPLETED).cast("int").alias("done"), (F.col("status") == CANCELLED).cast("int").alias("refused"))
    idle = p.select("driver_id").distinct().select("driver_id", F.inline(F.array(*slots)))
    both = idle.union(p.where(F.col("time_slot").isNotNull()).select("driver_id", own.alias("r")).select("driver_id", "r.*"))
    done, refused = F.coalesce(F.sum("done"), F.lit(0)), F.coalesce(F.sum("refused"), F.lit(0))
    by = both.groupBy("driver_id", "time_slot").agg(done.alias("n_completed"), refused.alias("n_cancelled"))
    answered = F.col("n_completed") + F.col("n_cancelled")
    return by.withColumn("completed_share", F.when(answered > 0, F.col("n_completed") / answered))


def demand_gap_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests (demand), completed trips (supply) and the gap per pickup point and hour."""
    p = ride_request_parse(spark, base_dir).where(F.col("request_hour").isNotNull())
    return supply_demand_gap(p, ["pickup_point", "request_hour"], "status", COMPLETED)


def demand_gap_by_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand, supply, gap, cancellations and no-car outcomes per slot and point, in long form."""
    p = ride_request_parse(spark, base_dir).where(F.col("time_slot").isNotNull())
    wide = p.groupBy("time_slot", "pickup_point").agg(
        F.count(F.lit(1)).alias("demand"),
        F.count_if(F.col("status") == COMPLETED).alias("supply"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
        F.count_if(F.col("status") == NO_CARS).alias("no_cars"),
    )
    wide = wide.withColumn("gap", F.col("demand") - F.col("supply"))
    return wide.unpivot(
        ["time_slot", "pickup_point"], ["demand", "supply", "gap", "cancelled", "no_cars"], "measure", "value"
    ).withColumn("value", F.col("value").cast("bigint"))


def ride_outcomes_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per day and pickup point with one column per outcome, to compare the shortage between days."""
    p = ride_request_parse(spark, base_dir).where(F.col("request_ts").isNotNull())
    days = p.withColumn("request_date", F.to_date("request_ts"))
    levels = {COMPLETED: "trip_completed", CANCELLED: "cancelled", NO_CARS: "no_cars_available"}
    return pivot_counts(days, ["request_date", "request_weekday", "pickup_point"], F.col("status"), levels, "other_outcomes")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view named ``ride_requests``.

_REQ_TS_SQL = """COALESCE(
  CASE WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}') THEN try_strptime({c}, '%d/%m/%Y %H:%M') END,
  CASE WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({c}, '%d-%m-%Y %H:%M:%S') END)"""

RIDE_REQUEST_PARSE_SQL = f"""
WITH p AS (
  SELECT request_id, pickup_point, driver_id, status,
         {_REQ_TS_SQL.format(c='request_timestamp')} AS request_ts,
         {_REQ_TS_SQL.format(c='drop_timestamp')} AS drop_ts
  FROM ride_requests)
SELECT *, CAST(hour(request_ts) AS INT) AS request_hour, dayname(request_ts) AS request_weekday,
       CASE WHEN hour(request_ts) BETWEEN 1 AND 4 THEN 'Midnight'
            WHEN hour(request_ts) BETWEEN 5 AND 10 THEN 'Morning Peak Hour'
            WHEN hour(request_ts) BETWEEN 11 AND 14 THEN 'Noon'
            WHEN hour(request_ts) BETWEEN 15 AND 17 THEN 'Afternoon'
            WHEN hour(request_ts) BETWEEN 18 AND 21 THEN 'Evening Rush'
            WHEN hour(request_ts) IN (22, 23, 0) THEN 'Night' END AS time_slot,
       date_diff('second', request_ts, drop_ts) / 60.0 AS trip_minutes
FROM p"""

REQUEST_STATUS_MIX_SQL = """
WITH c AS (SELECT pickup_point, status, count(*) AS n_requests FROM ride_requests GROUP BY 1, 2
           UNION ALL SELECT 'All', status, count(*) FROM ride_requests GROUP BY 2)
SELECT pickup_point, status, n_requests, n_requests / sum(n_requests) OVER (PARTITION BY pickup_point) AS share FROM c"""

TOP_CANCELLING_DRIVERS_SQL = """
SELECT driver_id, count(*) AS n_cancelled, CAST(row_number() OVER (ORDER BY count(*) DESC, driver_id) AS INT) AS rank
FROM ride_requests WHERE status = 'Cancelled' AND driver_id IS NOT NULL
GROUP BY driver_id ORDER BY n_cancelled DESC, driver_id LIMIT 5"""

DEMAND_GAP_BY_HOUR_SQL = f"""
WITH p AS ({RIDE_REQUEST_PARSE_SQL})
SELECT pickup_point, request_hour, count(*) AS demand, count(*) FILTER (WHERE status = 'Trip Completed') AS supply,
       count(*) - count(*) FILTER (WHERE status = 'Trip Completed') AS gap
FROM p WHERE request_hour IS NOT NULL GROUP BY 1, 2"""

DEMAND_GAP_BY_SLOT_SQL = f"""
WITH p AS ({RIDE_REQUEST_PARSE_SQL}),
w AS (SELECT time_slot, pickup_point, count(*) AS demand,
             count(*) FILTER (WHERE status = 'Trip Completed') AS supply,
             count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
             count(*) FILTER (WHERE status = 'No Cars Available') AS no_cars
      FROM p WHERE time_slot IS NOT NULL GROUP BY 1, 2)
SELECT time_slot, pickup_point, 'demand' AS measure, demand AS value FROM w
UNION ALL SELECT time_slot, pickup_point, 'supply', supply FROM w
UNION ALL SELECT time_slot, pickup_point, 'gap', demand - supply FROM w
UNION ALL SELECT time_slot, pickup_point, 'cancelled', cancelled FROM w
UNION ALL SELECT time_slot, pickup_point, 'no_cars', no_cars FROM w"""

RIDE_OUTCOMES_BY_DAY_SQL = f"""
WITH p AS ({RIDE_REQUEST_PARSE_SQL})
SELECT CAST(request_ts AS DATE) AS request_date, request_weekday, pickup_point,
       count(*) FILTER (WHERE status = 'Trip Completed') AS trip_completed,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'No Cars Available') AS no_cars_available,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Trip Completed', 'Cancelled', 'No Cars Available')) AS other_outcomes
FROM p WHERE request_ts IS NOT NULL GROUP BY 1, 2, 3"""
