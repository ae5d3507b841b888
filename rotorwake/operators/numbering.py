"""Global row numbering that avoids the single task of an unpartitioned `row_number` window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwake.sources.tables import literal_table
from rotorwake.storage import materialise


def add_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers to a sorted DataFrame as `output_col`, without shuffling its rows.

    Ids are consecutive within a partition, so each partition only needs an offset. The rows are
    materialised first, since recomputing the sort could change the partition boundaries.
    """
    position_columns = {
        "_part": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    indexed_df = materialise(sorted_df.withColumns(position_columns))
    offsets, next_row_no = [], 1
    # Only one row per partition is collected and broadcast.
    for partition_id, first_id, row_count in sorted(
        indexed_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    ):
        offsets.append((partition_id, next_row_no - first_id))
        next_row_no += row_count
    offsets_df = F.broadcast(
        literal_table(sorted_df.sparkSession, offsets, "_part INT, _shift BIGINT")
    )
    return indexed_df.join(offsets_df, "_part").select(
        *sorted_df.columns, F.expr("_id + _shift").alias(output_col)
    )
