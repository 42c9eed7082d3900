"""Output locations for jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from stayflow.scratch import create_scratch_dir
from stayflow.storage import join

FOLDERS = ("warehouse", "quarantine", "archive", "retired", "state")


@dataclass(frozen=True)
class Connector:
    """An external warehouse accessed through a Spark data source, such as ``jdbc`` or ``bigquery``.

    In option values, ``{table}`` is replaced with the fact table name and ``{feed}`` with the feed name.
    """

    source: str
    options: Mapping[str, str] = field(repr=False)

    def __post_init__(self):
        if not any(
            placeholder in str(value)
            for value in self.options.values()
            for placeholder in ("{table}", "{feed}")
        ):
            raise ValueError(
                "one of the connector's options must name the table with {table} or {feed}"
            )

    def options_for(self, feed_name: str, table_name: str) -> dict[str, str]:
        return {
            key: str(value).replace("{feed}", feed_name).replace("{table}", table_name)
            for key, value in self.options.items()
        }


@dataclass(frozen=True)
class Targets:
    """Output folders on storage shared by all executors.

    ``retired`` receives landing files after they are archived and must be on the same file system as the landing
    folder. ``state`` holds job state that persists between runs. ``database`` is the catalog database for the fact
    tables. If set, ``connector`` also receives every row written to a fact table.
    """

    warehouse: str
    quarantine: str
    archive: str
    retired: str
    state: str
    database: str | None = None
    connector: Connector | None = None

    @classmethod
    def under(cls, root: str, **overrides) -> "Targets":
        """Build the default layout: one subfolder of ``root`` for each location not given in ``overrides``."""
        return cls(**{name: join(root, name) for name in FOLDERS} | overrides)

    @classmethod
    def trial(cls, spark: SparkSession) -> "Targets":
        """Create temporary targets in the shared scratch folder, for output that need not outlive the session.

        The run does not own the landing files, so they are retired to a sibling folder that is not cleaned up.
        """
        scratch_dir = create_scratch_dir(spark, "stayflow-trial")
        return cls.under(scratch_dir, retired=f"{scratch_dir}-retired")

    @property
    def dimensions(self) -> str:
        return join(self.warehouse, "dimensions")
