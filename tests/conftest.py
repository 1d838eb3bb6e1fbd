import os
import tempfile

import pytest

from adlens.session import build_session

TABLES = (
    "adlog", "adlog_lines", "app_dict_lines", "app_store", "stop_words",
    "geo_replies", "geo_cache", "graph_nodes", "graph_edges",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="adlens-tests-")
    session = build_session(
        "local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.adlens.outputDir": os.path.join(scratch, "outputs"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tmp_folder():
    return tempfile.mkdtemp(prefix="adlens-test-")


def duckdb_over(base: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con
