import pytest

from crewmap import build_session
from crewmap.plans import Run
from crewmap.rules import DEFAULT_RULES
from tests.odd_world import NOW, EdgeCaseGenerator
from tests.support import InputDataset, sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use neither UTC nor the fleet's time zone, to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "Europe/Helsinki",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def new_run(spark, tmp_path):
    """Return a factory for runs that share this test's state and output directories."""

    def make_run(folder, time=NOW, rules=DEFAULT_RULES):
        return Run(spark, folder, tmp_path / "state", tmp_path / "output", time, rules)

    return make_run


@pytest.fixture(scope="session")
def odd_world(spark, tmp_path_factory):
    return InputDataset.write(
        tmp_path_factory.mktemp("odd"), **EdgeCaseGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_world(spark, tmp_path_factory):
    return InputDataset.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_world():
    return InputDataset.read(sample_folder("sf0.01"))
