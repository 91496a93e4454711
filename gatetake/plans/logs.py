"""Log archiving, partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake.functions.dates import parse_date_prefix
from gatetake.storage.paths import Location
from gatetake.storage.scratch import materialize


def parse_dated_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's leading date into `day`, dropping stack traces and other lines without a valid date."""
    return lines.select(parse_date_prefix("line").alias("day"), "line").dropna(
        subset="day"
    )


def archive(dated_lines: DataFrame, root: Location) -> None:
    """Write lines as plain text under `day=<date>`, overwriting only the partitions present in the input.

    Reading a day's files in name order yields sorted, and therefore chronological, lines. The number of files
    scales with the day's data volume.
    """
    # Materialize first because range partitioning reads its input twice. The id lets duplicate lines span partitions.
    numbered_df = materialize(
        dated_lines.withColumn("number", F.monotonically_increasing_id()), "log-lines"
    )
    sorted_df = (
        numbered_df.repartitionByRange("day", "line", "number")
        .drop("number")
        .sortWithinPartitions("day", "line")
    )
    sorted_df.write.partitionBy("day").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).text(str(root))


def read_archive(spark: SparkSession, root: Location) -> DataFrame:
    """Read every archived `line`, with `day` parsed from its partition path."""
    text_df = spark.read.text(str(root), lineSep="\n", recursiveFileLookup=True)
    day = parse_date_prefix(F.substring_index("_metadata.file_path", "/day=", -1))
    return text_df.select(day.alias("day"), F.col("value").alias("line"))
