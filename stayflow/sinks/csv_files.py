"""Read and write CSV files that round-trip losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayflow.functions.cells import CSV_QUOTE_OPTIONS
from stayflow.schemas import Dimension
from stayflow.scratch import create_scratch_dir
from stayflow.storage import Storage, join

LOSSLESS_CSV_OPTIONS = {
    **CSV_QUOTE_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Multiline CSV is not splittable, so cap each file at a size that a single task can read.
    "maxRecordsPerFile": "500000",
}


def read_lossless_csv(
    spark: SparkSession, schema: StructType, input_dir: str
) -> DataFrame:
    """Recursively read the files written with ``LOSSLESS_CSV_OPTIONS`` under ``input_dir``, preserving all values."""
    Storage(spark).make_folder(input_dir)
    reader = spark.read.schema(schema).options(**LOSSLESS_CSV_OPTIONS)
    # With a nullValue that matches no data, an unquoted empty field reads as null and "" as the empty string.
    return reader.csv(
        input_dir, multiLine=True, nullValue=uuid4().hex, recursiveFileLookup=True
    )


def append_dimension_rows(df: DataFrame, dimension: Dimension, output_dir: str) -> None:
    """Append ``df`` to a dimension's directory as new CSV files."""
    df.select(*dimension.schema.names).write.mode("append").options(
        **LOSSLESS_CSV_OPTIONS
    ).csv(output_dir)


def overwrite_dimension(df: DataFrame, dimension: Dimension, root: str) -> None:
    """Overwrite ``root/NAME`` with ``df``. Existing files stay in place until all new files are written."""
    spark = df.sparkSession
    staging_dir = join(create_scratch_dir(spark, "_staging", root), dimension.name)
    append_dimension_rows(df, dimension, staging_dir)
    Storage(spark).publish(root, {dimension.name: staging_dir})
