"""Last-touch attribution of club visits to the search requests that recommended the club."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nearwise.config import DIM, NPROBE, K, require_positive
from nearwise.functions.vectors import is_valid_vector
from nearwise.operators.index import IvfIndex
from nearwise.operators.joins import lookup_join
from nearwise.operators.knn import search_unbounded_k
from nearwise.operators.ranking import add_preceding_counts
from nearwise.operators.vectors import StagedTable, stage_table
from nearwise.storage.files import Location
from nearwise.storage.keyed_table import KeyedTable
from nearwise.storage.scratch import checkpoint
from nearwise.streaming.batches import for_each_batch

ATTRIBUTION_SCHEMA = "visit_id BIGINT, roleid BIGINT, clubid BIGINT, joined BOOLEAN, request_id BIGINT, ranking INT"
# Length of the attribution window, and of each partition of the impression and visit logs.
MICROS_PER_DAY = 24 * 3600 * 10**6

_JOIN_KEYS = ["roleid", "clubid"]
_VISIT_LOG_SCHEMA = (
    "roleid BIGINT, clubid BIGINT, at BIGINT, visit_id BIGINT, joined BOOLEAN"
)
_IMPRESSION_LOG_SCHEMA = (
    "roleid BIGINT, clubid BIGINT, at BIGINT, request_id BIGINT, ranking INT"
)


def attribute_visits(
    requests: DataFrame,
    visits: DataFrame,
    index: IvfIndex,
    table: KeyedTable,
    progress: str,
    *,
    nprobe: int = NPROBE,
    default_k: int = K,
    dim: int = DIM,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Attribute each visit to the latest request that returned its club in the preceding 24 hours.

    Either stream can be arbitrarily late, so both are stored in day-partitioned logs alongside
    ``table`` rather than in streaming state. Each batch reads only the affected days and players,
    then recomputes and upserts those visits. Duplicates and arrival order do not affect the result.
    """
    require_positive(nprobe=nprobe, default_k=default_k)
    table.create_if_absent(ATTRIBUTION_SCHEMA)
    impression_log = _DayPartitionedLog(table.root / "offers", _IMPRESSION_LOG_SCHEMA)
    visit_log = _DayPartitionedLog(table.root / "visits", _VISIT_LOG_SCHEMA)
    request_events_df = requests.filter(is_valid_vector("vector", dim)).fillna(
        default_k, ["wanted"]
    )
    request_events_df = request_events_df.filter("wanted > 0").selectExpr(
        "request_id",
        "roleid",
        "wanted",
        "vector",
        "unix_micros(timestamp(received_at)) AS at",
    )
    visit_events_df = visits.filter("clubid IS NOT NULL").selectExpr(
        "visit_id", *_JOIN_KEYS, "joined", "unix_micros(timestamp(visited_at)) AS at"
    )

    def attribute_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests_df = (
            batch_df.filter("vector IS NOT NULL")
            .select(request_events_df.columns)
            .distinct()
        )
        impression_log.add(
            search_unbounded_k(index, requests_df, F.col("wanted"), nprobe), batch_id
        )
        visit_log.add(batch_df.filter("vector IS NULL"), batch_id)
        days = {
            day
            for (day,) in batch_df.selectExpr(f"at DIV {MICROS_PER_DAY}")
            .distinct()
            .collect()
        }
        players = stage_table(batch_df.select("roleid").distinct())
        affected_visits_df = visit_log.read(
            {day + offset for day in days for offset in (0, 1)}, players
        )
        impressions_df = impression_log.read(
            {day + offset for day in days for offset in (-1, 0, 1)}, players
        )
        table.upsert(
            join_latest_impressions(affected_visits_df.distinct(), impressions_df)
        )

    events_df = request_events_df.unionByName(
        visit_events_df, allowMissingColumns=True
    ).dropna(subset=["roleid", "at"])
    return [for_each_batch(events_df, attribute_batch, progress, every)]


def join_latest_impressions(visits: DataFrame, impressions: DataFrame) -> DataFrame:
    """As-of join each visit to the latest impression for its player and club within 24 hours.

    Events for each (player, club) pair are ordered by time and impressions get sequence numbers,
    so a visit joins only to the preceding impression, however many events the pair has.
    """
    relevant_df = impressions.join(
        visits.select(_JOIN_KEYS).distinct(), _JOIN_KEYS, "semi"
    )
    events_df = checkpoint(relevant_df.unionByName(visits, allowMissingColumns=True))
    is_impression = F.col("visit_id").isNull()
    events_df = add_preceding_counts(
        events_df, _JOIN_KEYS, ["at", "visit_id", "request_id"], n=is_impression
    )
    keyed_impressions_df = events_df.filter(is_impression).selectExpr(
        "(roleid, clubid, n + 1 AS n) AS turn",
        "at AS offered_at",
        "request_id",
        "ranking",
    )
    keyed_visits_df = events_df.filter(~is_impression).selectExpr(
        "(roleid, clubid, n) AS turn", *visits.columns
    )
    joined_df = lookup_join(
        keyed_visits_df,
        keyed_impressions_df,
        "inner",
        salt_by=["visit_id"],
        keys=keyed_visits_df,
    )
    in_window_df = joined_df.filter(F.col("at") - F.col("offered_at") <= MICROS_PER_DAY)
    return in_window_df.select(
        "visit_id", *_JOIN_KEYS, "joined", "request_id", "ranking"
    )


class _DayPartitionedLog:
    """An event log partitioned by the day of ``at`` and by batch id, so replays are idempotent."""

    def __init__(self, folder: Location, columns: str):
        self.folder = folder
        self.schema = StructType.fromDDL(columns)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        output_df = rows.selectExpr(
            *self.schema.names,
            f"at DIV {MICROS_PER_DAY} AS day",
            f"{batch_id} AS batch",
        )
        writer = output_df.hint("rebalance", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder.path, mode="overwrite", partitionBy=["day", "batch"])

    def read(self, days: set[int], players: StagedTable) -> DataFrame:
        partition_names = {f"day={day}" for day in days}.intersection(
            self.folder.names()
        )
        reader = self.folder.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        rows = reader.parquet(*((self.folder / name).path for name in partition_names))
        return lookup_join(rows, players, "inner", salt_by=["at", "clubid"], keys=rows)
