"""Read and write the CSV export used by the cluster size chart."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlace.schemas import HISTOGRAM
from ledgerlace.sources.filesystem import SharedPath

EXPORT_NAME = "cluster_sizes.csv"


def write_histogram(histogram_df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with one CSV file, sorted by ascending size, with a header and CRLF line endings.

    One file is enough at any scale: n addresses form clusters of at most sqrt(2n) distinct sizes.
    """
    sorted_df = (
        histogram_df.select(*HISTOGRAM.names)
        .repartition(1)
        .sortWithinPartitions("clst_size")
    )
    with SharedPath(histogram_df.sparkSession, folder).replacement() as staging_path:
        sorted_df.write.csv(staging_path, header=True, lineSep="\r\n")


def read_histogram(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported histogram with both columns as integers, failing on any schema mismatch."""
    return spark.read.csv(
        path, schema=HISTOGRAM, header=True, enforceSchema=False, mode="FAILFAST"
    )
