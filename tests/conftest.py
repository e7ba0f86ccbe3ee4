import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shelfscore.session import build_session
from tests import built_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tables(small, tmp_path_factory):
    return built_tables.build_tables(tmp_path_factory.mktemp("built"), like=small)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "results")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable adaptive partition coalescing and automatic broadcast joins."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def stages_of(spark):
    """Run a callable and return the metrics of each Spark stage it executed."""
    sc = spark.sparkContext

    def collect_stage_metrics(action):
        job_group = uuid.uuid4().hex
        tracker = sc.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
        stages = map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)
        return [stage for stage in stages if stage.numCompleteTasks()]

    return collect_stage_metrics


@pytest.fixture
def lose_executors_after_each_action(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle output and cached blocks after each action."""
    jsc = spark.sparkContext._jsc
    block_manager = jsc.sc().env().blockManager()

    def with_executor_loss(action):
        def wrapper(df):
            result = action(df)
            host = block_manager.blockManagerId().host()
            jsc.sc().env().mapOutputTracker().removeOutputsOnHost(host)
            for rdd_id in jsc.getPersistentRDDs():
                block_manager.removeRdd(rdd_id)
            return result

        return wrapper

    def patch_actions():
        for name in ("checkpoint", "collect", "toArrow"):
            monkeypatch.setattr(
                DataFrame, name, with_executor_loss(getattr(DataFrame, name))
            )

    return patch_actions
