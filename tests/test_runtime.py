import time
from functools import partial
from types import SimpleNamespace

import pytest

from tabrisk.runtime import storage
from tabrisk.runtime.concurrency import WeightedSemaphore, once, run_together


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving the shared folder."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    assert storage.get_shared_folder(session) == "hdfs:///scratch"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        storage.get_shared_folder(make_stub_session(master, {}))


def test_concurrent_steps_preserve_result_order_and_share_memoized_calls(spark):
    calls = []
    memoized_count = once(
        lambda num_rows: calls.append(num_rows) or spark.range(num_rows).count()
    )
    assert run_together(
        spark, [partial(memoized_count, num_rows) for num_rows in (3, 2, 3, 2)]
    ) == [3, 2, 3, 2]
    assert sorted(calls) == [2, 3]


def test_failed_step_cancels_sibling_and_nested_steps(spark):
    def run_forever():
        while True:
            spark.range(1000).count()

    with pytest.raises(ZeroDivisionError):
        run_together(
            spark, [partial(run_together, spark, [run_forever] * 30), lambda: 1 / 0]
        )


@pytest.mark.parametrize(("share", "side_by_side"), [(0.01, 4), (0.5, 2), (3, 1)])
def test_semaphore_limits_concurrency_by_step_weight(spark, share, side_by_side):
    semaphore, running = WeightedSemaphore(4), []

    def step():
        with semaphore.taking(share):
            running.append(share)
            time.sleep(0.3)
            num_running = len(running)
            running.pop()
        return num_running

    assert max(run_together(spark, [step] * 5)) <= side_by_side
