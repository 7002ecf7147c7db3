"""Join trips to stations by key or by row position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tripweave.operators.lookup import Lookup
from tripweave.operators.ordering import blocks_for, first_rows, with_position
from tripweave.operators.rows import collect_aggregates
from tripweave.operators.stations import with_station_code
from tripweave.schemas import STATION_CODE_COL, START_CODE_COL
from tripweave.workspace import checkpointed, spilled


class KeyJoin:
    """Joins each trip to all station rows with a matching code; `how="left"` keeps unmatched trips."""

    def __init__(
        self,
        stations: DataFrame,
        how: str = "inner",
        trip_key: str = START_CODE_COL,
        station_key: str = "short_name",
    ) -> None:
        self._stations = Lookup(
            with_station_code(stations, station_key), [STATION_CODE_COL]
        )
        self._how = how
        self._on = [trip_key]
        self.is_cheap_to_repeat = self._stations.is_broadcast

    def pair(self, trips: DataFrame) -> DataFrame:
        """Return one row per trip-station pair, with the columns of both sides."""
        return self._stations.join(trips, self._how, self._on)

    def pair_for_reuse(self, trips: DataFrame) -> DataFrame:
        """Join for multiple outputs. Shuffle joins are materialized; broadcast joins are cheaper to recompute."""
        return (
            self.pair(trips) if self.is_cheap_to_repeat else spilled(self.pair(trips))
        )


class PositionJoin:
    """Joins the i-th trip in `order_by` order to the i-th station in `row_id` order, ignoring station codes.

    Trip numbering restarts in each `within` group, and trips beyond the last station are dropped.
    """

    is_cheap_to_repeat = False

    def __init__(
        self, stations: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
    ) -> None:
        self._stations = Lookup(_with_station_position(stations), ["pos"])
        self._order = order_by
        self._within = within

    def pair(self, trips: DataFrame) -> DataFrame:
        """Return one row per trip-station pair, with the columns of both sides and the join key `pos`."""
        (max_trips,) = collect_aggregates(
            trips.groupBy(*self._within).count(), zeroifnull(F.max("count"))
        )
        stations = self._stations
        max_pairs = min(max_trips, self._stations.size.rows)
        if not stations.is_broadcast and max_pairs < stations.size.rows:
            stations = Lookup(stations.table.where(col("pos") < max_pairs), ["pos"])
        if not self._within:
            return stations.join(first_rows(trips, self._order, max_pairs))
        return stations.join(
            with_position(
                trips, self._order, within=self._within, blocks=blocks_for(max_trips)
            )
        )


def _with_station_position(stations: DataFrame) -> DataFrame:
    """Add `pos`. For stations read from files, `row_id` is already the position, so no shuffle is needed."""
    min_id, max_id, row_count = collect_aggregates(
        stations, F.min("row_id"), F.max("row_id"), count("*")
    )
    if (min_id, max_id) == (0, row_count - 1):
        return stations.withColumn("pos", col("row_id"))
    return checkpointed(with_position(stations, ["row_id"]))
