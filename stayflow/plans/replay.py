"""Recovery of a fact table from the archive alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from stayflow.feeds import Feed
from stayflow.operators.gate import accepted
from stayflow.sinks.archive import SUFFIX, find_archives
from stayflow.sinks.warehouse import FactTable
from stayflow.sources.feed_files import read_feed_files
from stayflow.targets import Targets


def replay_archive(spark: SparkSession, feed: Feed, targets: Targets) -> DataFrame:
    """Overwrite the fact table with the accepted rows from all of the feed's archives, and return it.

    Each row records its source file in ``archiveName`` for lineage. The archives are not modified.
    """
    accepted_df = accepted(
        read_feed_files(spark, feed, find_archives(spark, feed, targets.archive)),
        feed.fact_rules,
    )
    archive_name = concat(
        lit(f"{feed.name}-"), col("feed_date").cast("string"), lit(f".csv{SUFFIX}")
    )
    return FactTable(spark, targets, feed).replace(
        accepted_df.withColumn("archiveName", archive_name), "archiveName"
    )
