import pytest

from quayside.plans.workspace import Workspace
from quayside.session import build_session
from tests import awkward
from tests.support import get_dataset_path

pytest.register_assert_rewrite("tests.model.bounds")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "quayside-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The suite runs thousands of jobs that are too short to benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Workers must run without importing this package, as they do on a cluster.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dir():
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session", params=["awkward", "empty", "sample"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
