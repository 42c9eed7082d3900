import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from stayflow.session import build_session
from stayflow.targets import Targets
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone to expose any dependence on the session time zone."""
    settings = {
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, which finish faster with only the JVM's C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Provide a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    yield apply_settings
    apply_settings(dict(original_settings))


@pytest.fixture
def executed_plans(spark, configure):
    """Capture the physical plans executed in a ``with`` block, including materialized steps and micro-batches."""
    configure({"spark.sql.maxMetadataStringLength": "20000"})
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    @contextmanager
    def capture_plans():
        plans, first_id = [], get_last_execution_id() + 1
        yield plans
        executions = (
            status_store.execution(execution_id)
            for execution_id in range(first_id, get_last_execution_id() + 1)
        )
        plans += [
            execution.get().physicalPlanDescription()
            for execution in executions
            if execution.isDefined()
        ]

    return capture_plans


@pytest.fixture
def rows_read(spark):
    """Provide a function that runs a job and returns the number of rows its tasks read from files."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm

    def list_stages():
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages = sc.statusStore().stageList(None, False, False, no_quantiles, None)
        return jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)

    def count_input_records(job):
        last_stage_id = max((stage.stageId() for stage in list_stages()), default=-1)
        job()
        return sum(
            stage.inputRecords()
            for stage in list_stages()
            if stage.stageId() > last_stage_id
        )

    return count_input_records


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def any_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def data_dir(tmp_path_factory):
    """Provide a factory that builds a data folder from rows. Omitted tables are written empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def targets(tmp_path):
    return Targets.under(str(tmp_path / "out put"))


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing zone"
    folder.mkdir()
    return folder
