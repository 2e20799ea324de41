import os
from functools import partial
from pathlib import Path

import pytest
from tests.support.metrics import recorded_tasks
from tillwise import Warehouse, get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return session


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_overrides(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def task_metrics(spark):
    """Record the tasks run inside ``with task_metrics() as tasks``, populating the list on exit."""
    return partial(recorded_tasks, spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample():
    """Return a function that maps a scale factor such as ``"sf0.01"`` to its data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale_factor: str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_folder(sample):
    return sample("sf0.001")
