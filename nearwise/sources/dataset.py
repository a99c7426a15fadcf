"""Access to the game's tables, stored in one directory as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nearwise.config import DIM
from nearwise.kernels.centres import Centres
from nearwise.operators.cells import centres_from_frame
from nearwise.operators.index import IvfIndex
from nearwise.operators.vectors import check_vectors, deduplicate_vectors, pack_vectors
from nearwise.sources.feeds import with_vector


@dataclass(frozen=True)
class Dataset:
    """Loads the game's tables and prepares them as inputs for the plans."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def packed(self, name: str) -> DataFrame:
        """Return ``players`` or ``clubs`` as a vector table, including invalid rows."""
        return pack_vectors(self.table(name), dim=DIM)

    def player_rows(self) -> DataFrame:
        """Return ``(roleid, vector)`` rows with an id and a valid vector, including duplicates."""
        return check_vectors(
            self.packed("players").toDF("roleid", "vector"), DIM, "drop"
        )

    def club_rows(self) -> DataFrame:
        """Return ``(clubid, vector)`` rows with an id and a valid vector, including duplicates."""
        return check_vectors(self.packed("clubs").toDF("clubid", "vector"), DIM, "drop")

    def players(self) -> DataFrame:
        """Return ``(roleid, vector)``, deduplicated to one row per player."""
        return deduplicate_vectors(self.player_rows())

    def clubs(self) -> DataFrame:
        """Return ``(clubid, vector)``, deduplicated to one row per club."""
        return deduplicate_vectors(self.club_rows())

    def start_centres(self) -> Centres:
        """Load the preconfigured initial cell centres."""
        reader = self.spark.read.schema("cell BIGINT, centre ARRAY<FLOAT>")
        return centres_from_frame(reader.parquet(self.path("start_centres")))

    def club_index(self, id_name: str = "clubid") -> IvfIndex:
        """Build an IVF index over ``clubs`` using the initial centres."""
        return IvfIndex.from_centres(
            self.clubs().toDF(id_name, "vector"), self.start_centres()
        )

    def club_row_index(self) -> IvfIndex:
        """Build an IVF index over ``club_rows`` using the initial centres."""
        return IvfIndex.from_centres(self.club_rows(), self.start_centres())

    def requests(self, *columns: str) -> DataFrame:
        """Return ``(request_id, vector, *columns)`` for each unique request with a valid vector."""
        valid_df = check_vectors(
            with_vector(self.table("search_requests")), DIM, "drop"
        )
        return valid_df.select("request_id", "vector", *columns).dropDuplicates(
            ["request_id"]
        )

    def updates(self) -> DataFrame:
        """Return all club updates, including invalid ones."""
        return with_vector(self.table("club_updates"))
