"""Parking-ticket analysis: repair, frequencies, top codes by time, place and season, fines.

Every query takes ``(spark, base_dir)`` where ``base_dir`` holds
``tickets.parquet``.  Counts are grouped aggregates with map-side
combining, so the fleet plate or a dominant code (a hot key) is reduced in
each task before the shuffle; rankings run on the small aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from caselab.functions.time import clock_hour, hour_bin, season
from caselab.operators.rows import top_k
from caselab.operators.windows import top_n_per_group
from caselab.session import output_path, scalars
from caselab.sources.files import read_records
from caselab.sources.tables import read_table

# Declared layout of raw ticket files (headers with spaces become underscores).
TICKET_SCHEMA = (
    "Summons_Number BIGINT, Plate_ID STRING, Registration_State STRING, Issue_Date DATE, "
    "Violation_Code INT, Vehicle_Body_Type STRING, Vehicle_Make STRING, Violation_Precinct INT, "
    "Issuer_Precinct INT, Violation_Time STRING"
)

# Fines of the tariffed violation codes in the two fare areas: (code, area 1, area 2).
TARIFFS = [(21, 65, 45), (36, 50, 50), (38, 65, 35)]

INVALID_STATE = "99"


def tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tickets")


def import_tickets(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load raw ticket text files into a typed table, and keep the text of every record that doesn't fit it.

    One pass writes both: the folder ``fits=true`` is the typed table, and
    ``fits=false`` holds the rejected records.  Returns all of them.
    """
    schema = StructType.fromDDL(TICKET_SCHEMA)
    spaced = {c: c.replace("_", " ") for c in schema.names}
    records = read_records(spark, path, StructType([StructField(spaced[f.name], f.dataType) for f in schema]))
    named = records.withColumnsRenamed({text: c for c, text in spaced.items()})
    table = output_path(spark, "ticket_import", out_dir)
    named.withColumn("fits", F.col("rejected_record").isNull()).write.mode("overwrite").partitionBy("fits").parquet(table)
    return spark.read.schema(named.schema).parquet(table).select(named.columns)


def most_frequent_state(df: DataFrame, invalid: str = INVALID_STATE):
    """Most frequent registration state other than ``invalid`` (ties: smallest)."""
    top = (
        df.where(F.col("Registration_State") != invalid)
        .groupBy("Registration_State")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("Registration_State").asc())
        .limit(1)
        .take(1)
    )
    return top[0]["Registration_State"] if top else None


def repair_tickets(df: DataFrame, invalid: str = INVALID_STATE) -> DataFrame:
    """Replace the invalid state code with the modal state; add issue year and 24-hour violation hour."""
    mode = most_frequent_state(df, invalid)
    state = F.when(F.col("Registration_State") == invalid, F.lit(mode)).otherwise(F.col("Registration_State"))
    return df.withColumns(
        {
            "Registration_State": state,
            "issue_year": F.year("Issue_Date").cast("int"),
            "violation_hour": clock_hour("Violation_Time"),
        }
    )


def ticket_clean(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repaired tickets, written as Parquet for the later ticket analyses and read back."""
    repaired = repair_tickets(tickets(spark, base_dir))
    path = output_path(spark, "ticket_clean", out_dir)
    repaired.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _hour_binned(df: DataFrame) -> DataFrame:
    # The hour is projected once and the bin is derived from that column, so
    # the clock parsing is evaluated once per row.
    hours = df.select(F.col("Violation_Code").alias("violation_code"), clock_hour("Violation_Time").alias("_hour"))
    return hours.select("violation_code", hour_bin(F.col("_hour")).alias("hour_bin"))


def time_bin_top_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequent violation codes (dense rank <= 3) in each four-hour bin of the day."""
    binned = _hour_binned(tickets(spark, base_dir)).where(F.col("hour_bin").isNotNull())
    counts = binned.groupBy("hour_bin", "violation_code").agg(F.count(F.lit(1)).alias("n_tickets"))
    return top_n_per_group(counts, "hour_bin", [F.col("n_tickets").desc()], 3, "code_rank").select(
        "hour_bin", "violation_code", "n_tickets", "code_rank"
    )


def top_violation_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent violation codes, ties by smaller code."""
    t = tickets(spark, base_dir).select(F.col("Violation_Code").alias("violation_code"))
    return top_k(t, "violation_code", 5, name="n_tickets").select("violation_code", "n_tickets", "rank")


def top_vehicle_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most ticketed body types and five most ticketed makes, values as stored."""
    t = tickets(spark, base_dir)
    long = t.select(
        F.inline(
            F.array(
                F.struct(F.lit("body_type").alias("attribute"), F.col("Vehicle_Body_Type").alias("value")),
                F.struct(F.lit("make").alias("attribute"), F.col("Vehicle_Make").alias("value")),
            )
        )
    ).where(F.col("value").isNotNull())
    counts = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n_tickets"))
    return top_n_per_group(
        counts, "attribute", [F.col("n_tickets").desc(), F.col("value").asc()], 5, "rank", "row_number"
    ).select("attribute", "value", "n_tickets", "rank")


def top_precincts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five violation precincts and top five issuer precincts, precinct 0 excluded."""
    t = tickets(spark, base_dir)
    long = t.select(
        F.inline(
            F.array(
                F.struct(F.lit("violation").alias("role"), F.col("Violation_Precinct").alias("precinct")),
                F.struct(F.lit("issuer").alias("role"), F.col("Issuer_Precinct").alias("precinct")),
            )
        )
    ).where(F.col("precinct") != 0)
    counts = long.groupBy("role", "precinct").agg(F.count(F.lit(1)).alias("n_tickets"))
    return top_n_per_group(
        counts, "role", [F.col("n_tickets").desc(), F.col("precinct").asc()], 5, "rank", "row_number"
    ).select("role", "precinct", "n_tickets", "rank")


def busiest_precinct_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code frequencies (dense rank <= 5) inside the three precincts issuing most tickets."""
    t = tickets(spark, base_dir).select(
        F.col("Issuer_Precinct").alias("issuer_precinct"), F.col("Violation_Code").alias("violation_code")
    )
    top3 = top_k(t, "issuer_precinct", 3, exclude={"issuer_precinct": [0]}).select("issuer_precinct")
    counts = (
        t.join(F.broadcast(top3), "issuer_precinct", "left_semi")
        .groupBy("issuer_precinct", "violation_code")
        .agg(F.count(F.lit(1)).alias("n_tickets"))
    )
    return top_n_per_group(counts, "issuer_precinct", [F.col("n_tickets").desc()], 5, "code_rank").select(
        "issuer_precinct", "violation_code", "n_tickets", "code_rank"
    )


def top_code_busiest_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """For the three most frequent codes, the four-hour bin(s) where each occurs most."""
    binned = _hour_binned(tickets(spark, base_dir))
    top3 = top_k(binned, "violation_code", 3).select("violation_code")
    counts = (
        binned.where(F.col("hour_bin").isNotNull())
        .join(F.broadcast(top3), "violation_code", "left_semi")
        .groupBy("violation_code", "hour_bin")
        .agg(F.count(F.lit(1)).alias("n_tickets"))
    )
    return top_n_per_group(counts, "violation_code", [F.col("n_tickets").desc()], 1, "_r", "rank").select(
        "violation_code", "hour_bin", "n_tickets"
    )


def season_top_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets per season and its most frequent codes (dense rank <= 3)."""
    t = tickets(spark, base_dir).select(
        season("Issue_Date").alias("season"), F.col("Violation_Code").alias("violation_code")
    )
    counts = t.groupBy("season", "violation_code").agg(F.count(F.lit(1)).alias("n_tickets"))
    counts = counts.withColumn("season_tickets", F.sum("n_tickets").over(Window.partitionBy("season")))
    return top_n_per_group(counts, "season", [F.col("n_tickets").desc()], 3, "code_rank").select(
        "season", "violation_code", "n_tickets", "code_rank", "season_tickets"
    )


def ticket_fine_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket count times fine (integer mean of two tariffs) for the tariffed codes."""
    codes = [c for c, _, _ in TARIFFS]
    tariffs = spark.createDataFrame(
        [(c, int((a + b) / 2)) for c, a, b in TARIFFS], "violation_code int, fine int"
    )
    counts = (
        tickets(spark, base_dir)
        .where(F.col("Violation_Code").isin(*codes))
        .groupBy(F.col("Violation_Code").alias("violation_code"))
        .agg(F.count(F.lit(1)).alias("n_tickets"))
    )
    out = F.broadcast(tariffs).join(counts, "violation_code", "left")
    return out.select(
        "violation_code",
        F.coalesce(F.col("n_tickets"), F.lit(0)).cast("bigint").alias("n_tickets"),
        "fine",
        (F.coalesce(F.col("n_tickets"), F.lit(0)) * F.col("fine")).cast("bigint").alias("revenue"),
    )


def top_ticketed_plates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten plates with most tickets, their number of states and span of issue dates."""
    t = tickets(spark, base_dir).where(F.col("Plate_ID").isNotNull()).withColumnRenamed("Plate_ID", "plate_id")
    return top_k(
        t,
        "plate_id",
        10,
        name="n_tickets",
        extra_aggs={
            "n_states": F.count_distinct("Registration_State"),
            "first_issue": F.min("Issue_Date"),
            "last_issue": F.max("Issue_Date"),
        },
    ).select("plate_id", "n_tickets", "n_states", "first_issue", "last_issue", "rank")


def ticket_counts_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets and distinct plates per issue year, no year filtered out."""
    return (
        tickets(spark, base_dir)
        .groupBy(F.year("Issue_Date").cast("int").alias("issue_year"))
        .agg(F.count(F.lit(1)).alias("n_tickets"), F.count_distinct("Plate_ID").alias("n_plates"))
    )


def approx_plates_per_state(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Tickets and HyperLogLog++ estimate of distinct plates per registration state."""
    return (
        tickets(spark, base_dir)
        .groupBy(F.col("Registration_State").alias("registration_state"))
        .agg(
            F.count(F.lit(1)).alias("n_tickets"),
            F.approx_count_distinct("Plate_ID", rsd).cast("bigint").alias("approx_plates"),
        )
    )


def ticket_distinct_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct non-NULL values and NULL count of each ticket column."""
    from caselab.operators.profile import distinct_profile

    return distinct_profile(tickets(spark, base_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view named ``tickets``; each states what the query
# of the same name returns.

VIOLATION_HOUR_SQL = """
CASE WHEN regexp_full_match(Violation_Time, '[0-9]{4}[AP]')
          AND TRY_CAST(substr(Violation_Time, 1, 2) AS INT) <= 12 THEN
  CASE WHEN TRY_CAST(substr(Violation_Time, 1, 2) AS INT) IN (0, 12)
       THEN CASE WHEN substr(Violation_Time, 5, 1) = 'A' THEN 0 ELSE 12 END
       WHEN substr(Violation_Time, 5, 1) = 'A' THEN TRY_CAST(substr(Violation_Time, 1, 2) AS INT)
       ELSE TRY_CAST(substr(Violation_Time, 1, 2) AS INT) + 12 END
END"""

HOUR_BIN_SQL = f"""
CAST(floor(({VIOLATION_HOUR_SQL}) / 4) * 4 AS INT) || '_' ||
CAST(floor(({VIOLATION_HOUR_SQL}) / 4) * 4 + 3 AS INT)"""

TIME_BIN_TOP_CODES_SQL = f"""
WITH c AS (
  SELECT {HOUR_BIN_SQL} AS hour_bin, Violation_Code AS violation_code, count(*) AS n_tickets
  FROM tickets WHERE ({VIOLATION_HOUR_SQL}) IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY hour_bin ORDER BY n_tickets DESC) AS INT) AS code_rank FROM c)
SELECT hour_bin, violation_code, n_tickets, code_rank FROM r WHERE code_rank <= 3"""

TOP_VIOLATION_CODES_SQL = """
SELECT violation_code, n_tickets,
       CAST(row_number() OVER (ORDER BY n_tickets DESC, violation_code) AS INT) AS rank
FROM (SELECT Violation_Code AS violation_code, count(*) AS n_tickets FROM tickets GROUP BY 1)
ORDER BY n_tickets DESC, violation_code LIMIT 5"""

TOP_VEHICLE_ATTRIBUTES_SQL = """
WITH l AS (
  SELECT 'body_type' AS attribute, Vehicle_Body_Type AS value FROM tickets
  UNION ALL SELECT 'make', Vehicle_Make FROM tickets),
c AS (SELECT attribute, value, count(*) AS n_tickets FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY attribute ORDER BY n_tickets DESC, value) AS INT) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5"""

TOP_PRECINCTS_SQL = """
WITH l AS (
  SELECT 'violation' AS role, Violation_Precinct AS precinct FROM tickets
  UNION ALL SELECT 'issuer', Issuer_Precinct FROM tickets),
c AS (SELECT role, precinct, count(*) AS n_tickets FROM l WHERE precinct <> 0 GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY role ORDER BY n_tickets DESC, precinct) AS INT) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5"""

BUSIEST_PRECINCT_CODES_SQL = """
WITH top3 AS (
  SELECT Issuer_Precinct FROM tickets WHERE Issuer_Precinct <> 0
  GROUP BY 1 ORDER BY count(*) DESC, Issuer_Precinct LIMIT 3),
c AS (SELECT Issuer_Precinct AS issuer_precinct, Violation_Code AS violation_code, count(*) AS n_tickets
      FROM tickets WHERE Issuer_Precinct IN (SELECT Issuer_Precinct FROM top3) GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY issuer_precinct ORDER BY n_tickets DESC) AS INT) AS code_rank FROM c)
SELECT * FROM r WHERE code_rank <= 5"""

TOP_CODE_BUSIEST_BINS_SQL = f"""
WITH top3 AS (SELECT Violation_Code FROM tickets GROUP BY 1 ORDER BY count(*) DESC, Violation_Code LIMIT 3),
c AS (SELECT Violation_Code AS violation_code, {HOUR_BIN_SQL} AS hour_bin, count(*) AS n_tickets
      FROM tickets WHERE Violation_Code IN (SELECT Violation_Code FROM top3) AND ({VIOLATION_HOUR_SQL}) IS NOT NULL
      GROUP BY 1, 2)
SELECT violation_code, hour_bin, n_tickets FROM c
WHERE n_tickets = (SELECT max(n_tickets) FROM c c2 WHERE c2.violation_code = c.violation_code)"""

SEASON_TOP_CODES_SQL = """
WITH s AS (
  SELECT CASE WHEN month(Issue_Date) IN (12, 1, 2) THEN 'WINTER' WHEN month(Issue_Date) IN (3, 4, 5) THEN 'SPRING'
              WHEN month(Issue_Date) IN (6, 7, 8) THEN 'SUMMER' ELSE 'FALL' END AS season,
         Violation_Code AS violation_code FROM tickets),
c AS (SELECT season, violation_code, count(*) AS n_tickets FROM s GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY season ORDER BY n_tickets DESC) AS INT) AS code_rank,
             CAST(sum(n_tickets) OVER (PARTITION BY season) AS BIGINT) AS season_tickets FROM c)
SELECT season, violation_code, n_tickets, code_rank, season_tickets FROM r WHERE code_rank <= 3"""

TICKET_FINE_REVENUE_SQL = """
WITH tariffs(violation_code, fine) AS (VALUES (21, 55), (36, 50), (38, 50)),
c AS (SELECT Violation_Code AS violation_code, count(*) AS n FROM tickets GROUP BY 1)
SELECT t.violation_code, CAST(coalesce(c.n, 0) AS BIGINT) AS n_tickets, t.fine,
       CAST(coalesce(c.n, 0) * t.fine AS BIGINT) AS revenue
FROM tariffs t LEFT JOIN c USING (violation_code)"""

TOP_TICKETED_PLATES_SQL = """
SELECT Plate_ID AS plate_id, count(*) AS n_tickets, count(DISTINCT Registration_State) AS n_states,
       min(Issue_Date) AS first_issue, max(Issue_Date) AS last_issue,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Plate_ID) AS INT) AS rank
FROM tickets WHERE Plate_ID IS NOT NULL GROUP BY Plate_ID
ORDER BY n_tickets DESC, plate_id LIMIT 10"""

TICKET_COUNTS_BY_YEAR_SQL = """
SELECT CAST(year(Issue_Date) AS INT) AS issue_year, count(*) AS n_tickets, count(DISTINCT Plate_ID) AS n_plates
FROM tickets GROUP BY 1"""

TICKET_DISTINCT_PROFILE_SQL = """
SELECT * FROM (
  SELECT 'Summons_Number' AS column_name, count(DISTINCT Summons_Number) AS n_distinct, count(*) - count(Summons_Number) AS n_null FROM tickets
  UNION ALL SELECT 'Plate_ID', count(DISTINCT Plate_ID), count(*) - count(Plate_ID) FROM tickets
  UNION ALL SELECT 'Registration_State', count(DISTINCT Registration_State), count(*) - count(Registration_State) FROM tickets
  UNION ALL SELECT 'Issue_Date', count(DISTINCT Issue_Date), count(*) - count(Issue_Date) FROM tickets
  UNION ALL SELECT 'Violation_Code', count(DISTINCT Violation_Code), count(*) - count(Violation_Code) FROM tickets
  UNION ALL SELECT 'Vehicle_Body_Type', count(DISTINCT Vehicle_Body_Type), count(*) - count(Vehicle_Body_Type) FROM tickets
  UNION ALL SELECT 'Vehicle_Make', count(DISTINCT Vehicle_Make), count(*) - count(Vehicle_Make) FROM tickets
  UNION ALL SELECT 'Violation_Precinct', count(DISTINCT Violation_Precinct), count(*) - count(Violation_Precinct) FROM tickets
  UNION ALL SELECT 'Issuer_Precinct', count(DISTINCT Issuer_Precinct), count(*) - count(Issuer_Precinct) FROM tickets
  UNION ALL SELECT 'Violation_Time', count(DISTINCT Violation_Time), count(*) - count(Violation_Time) FROM tickets)"""

TICKET_CLEAN_SQL = f"""
WITH mode AS (
  SELECT Registration_State AS s FROM tickets WHERE Registration_State <> '99'
  GROUP BY 1 ORDER BY count(*) DESC, Registration_State LIMIT 1)
SELECT Summons_Number, Plate_ID,
       CASE WHEN Registration_State = '99' THEN (SELECT s FROM mode) ELSE Registration_State END AS Registration_State,
       Issue_Date, Violation_Code, Vehicle_Body_Type, Vehicle_Make, Violation_Precinct, Issuer_Precinct,
       Violation_Time, CAST(year(Issue_Date) AS INT) AS issue_year, CAST({VIOLATION_HOUR_SQL} AS INT) AS violation_hour
FROM tickets"""
