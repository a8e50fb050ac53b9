import os
from pathlib import Path

import pytest

from pitscore import build_session
from tests import made_up
from tests.support import CLUSTER_LIKE_CONF, session_settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Without Hadoop's native library, every file creation or rename spawns a subprocess.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
            # Use a time zone with DST; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster_like(spark):
    """Force large-scale code paths on small inputs: no broadcast joins, skewed keys, many slices."""
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def tiny_exports() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_exports() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_exports(tmp_path_factory) -> str:
    return made_up.write_exports(
        tmp_path_factory.mktemp("hostile"), **made_up.generate_adversarial_rows()
    )


@pytest.fixture(scope="session")
def planted_exports(tmp_path_factory) -> str:
    """Exports that combine users with a learnable signal and all the adversarial rows."""
    export_dir = tmp_path_factory.mktemp("planted")
    made_up.write_exports(export_dir, **made_up.generate_adversarial_rows())
    return made_up.write_exports(
        export_dir, part=1, **made_up.generate_learnable_rows()
    )


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory) -> str:
    return made_up.write_exports(tmp_path_factory.mktemp("empty"))
