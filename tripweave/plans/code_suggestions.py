"""Suggested matches for station codes that the key join leaves unmatched, for station list maintainers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, regexp_extract, struct, when

from tripweave import sql_parts as sql
from tripweave.operators.graphs import symmetrize_edges
from tripweave.operators.rows import first_per_key
from tripweave.operators.stations import station_lookup
from tripweave.operators.trips import route_edges
from tripweave.schemas import STATION_CODE_COL
from tripweave.sources.dataset import read_tables
from tripweave.workspace import checkpointed

# A code with padding, a plus sign, leading zeros or a letter suffix, such as ' 6123', '06123' or '6123-B'.
_MISSPELT_CODE = r"\A *\+?([0-9]+)(?:-?[A-Za-z]+)? *\z"


def code_suggestions(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per unmatched `station_code`, with its `n_uses` as a start or end and two suggestions.

    `row_id` and `short_name` identify the first station row with a malformed version of the code.
    `likely_system` is the most frequent system at the other end of the code's trips, and `clues_agree` is
    true if the suggested station belongs to that system.
    """
    system_lookup = station_lookup(stations, "system_id")
    edges = checkpointed(symmetrize_edges(route_edges(trips)).where(isnotnull("src")))
    unmatched_edges = system_lookup.join(
        system_lookup.join(edges, "anti", ["src"]), "left", ["dst"]
    )
    uses_by_system = unmatched_edges.groupBy(
        col("src").alias(STATION_CODE_COL), "system_id"
    ).agg(F.sum("weight").alias("n_uses"))
    system_sort_key = when(isnotnull("system_id"), struct(-col("n_uses"), "system_id"))
    unmatched_codes = uses_by_system.groupBy(STATION_CODE_COL).agg(
        F.sum("n_uses").alias("n_uses"),
        F.min(system_sort_key)["system_id"].alias("likely_system"),
    )

    normalized = stations.withColumn(
        STATION_CODE_COL,
        regexp_extract("short_name", _MISSPELT_CODE, 1).try_cast("int"),
    )
    fuzzy_matches = first_per_key(
        normalized.where(col(STATION_CODE_COL).cast("string") != col("short_name")),
        [STATION_CODE_COL],
        ["row_id"],
    )
    systems_match = (col("system_id") == col("likely_system")).alias("clues_agree")
    return unmatched_codes.join(fuzzy_matches, STATION_CODE_COL, "left").select(
        STATION_CODE_COL,
        "n_uses",
        "row_id",
        "short_name",
        "likely_system",
        systems_match,
    )


def suggest_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a station row and a system for each unmatched station code in a dataset's trips."""
    return code_suggestions(*read_tables(spark, data_dir, "trips", "stations"))


CODE_SUGGESTIONS_SQL = f"""
WITH {sql.STATION_BY_CODE},
uses AS (
    SELECT station_code, other.system_id, count(*) AS n
    FROM (SELECT unnest([start_station_code, end_station_code]) AS station_code,
                 unnest([end_station_code, start_station_code]) AS other_code FROM trips)
    LEFT JOIN station_of_code other ON other.short_name = other_code::VARCHAR
    ANTI JOIN stations own ON own.short_name = station_code::VARCHAR
    WHERE station_code IS NOT NULL GROUP BY ALL),
codes AS (
    SELECT station_code, sum(n)::BIGINT AS n_uses,
           first(system_id ORDER BY n DESC, system_id) FILTER (system_id IS NOT NULL) AS likely_system
    FROM uses GROUP BY ALL)
SELECT station_code, n_uses, row_id, short_name, likely_system, system_id = likely_system AS clues_agree
FROM codes LEFT JOIN stations ON TRY_CAST(regexp_extract(short_name, '{_MISSPELT_CODE}', 1) AS INT) = station_code
QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY row_id) = 1
"""
