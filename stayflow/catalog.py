"""Register warehouse tables in the Spark catalog so they can be queried with SQL."""

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stayflow.storage import Storage


def create_database(spark: SparkSession, folder: str, name: str | None = None) -> str:
    """Create a database at ``folder`` if it does not exist, and return its name.

    ``name`` defaults to one derived from a hash of the location, so two warehouses in one catalog never share a table.
    """
    location = Storage(spark).qualify(folder)
    name = name or f"stayflow_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        args={"name": name, "location": location},
    )
    return name


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    folder: str,
    source: str,
    **options: str,
) -> None:
    """Create an external table over ``folder`` if it does not exist. Dropping the table does not delete its files."""
    if not spark.catalog.tableExists(name):
        storage = Storage(spark)
        storage.make_folder(folder)
        spark.catalog.createTable(
            name, storage.qualify(folder), source, schema, **options
        )
