from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tabrisk.runtime.outputs import Outputs
from tabrisk.runtime.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, tmp_path)


@pytest.fixture
def many_slices(spark):
    """Disable AQE coalescing so that small shuffles keep eight partitions, as large ones would."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def planted_table() -> pa.Table:
    """Generate 600 rows where attrition depends on pay and hours; the first four are invalid."""
    rng = np.random.default_rng(7)
    pay, hours, noise = rng.normal(size=(3, 600))
    labels = (2 * hours - 1.5 * pay + rng.normal(size=600) > 2.2).astype(int).tolist()
    pay = (3000 + 500 * pay).tolist()
    hours = hours.tolist()
    noise = noise.tolist()
    pay[0], hours[1], noise[2], labels[3] = None, float("nan"), float("inf"), None
    features = {"pay": pay, "hours": hours, "noise": noise, "flat": [0.1] * 600}
    return pa.table({"row_id": range(1, 601), **features, "attrition": labels})


@pytest.fixture(scope="session")
def planted(spark, planted_table):
    return spark.createDataFrame(planted_table)
