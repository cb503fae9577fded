"""Co-partition data by block id so that joins and aggregations never shuffle exploded or widened rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class BlockPartitioner:
    """Assign one partition per ``block`` value. Operations whose keys include that column need no further shuffle."""

    count: int

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition the DataFrame by block id."""
        return df.repartitionById(self.count, "block")

    def hold(self, df: DataFrame) -> DataFrame:
        """Repartition by block id and hint that this is the in-memory build side of a shuffle hash join."""
        return self.place(df).hint("shuffle_hash")
