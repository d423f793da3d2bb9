import os
import time

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["raw_order_lines", "nested_orders", "order_messages", "fraud_ips", "products", "locations", "status_log", "message_offsets"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from retailflow.session import build_session

    shared = str(tmp_path_factory.mktemp("shared"))
    session = build_session("retailflow-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": shared,
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
