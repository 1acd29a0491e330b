"""Writes survive failed task attempts: each row is written and counted exactly once.

Runs in its own Python process, because retrying failed tasks needs a local master with
a failure allowance, which the shared test session does not have.
"""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {repo!r})
    from pyspark import TaskContext
    from pyspark.sql import SparkSession
    from ordermill.sources.tables import LayerStore

    spark = (
        SparkSession.builder.master("local[2,3]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", {root!r} + "/warehouse")
        .getOrCreate()
    )

    def first_attempt_fails(batches):
        context = TaskContext.get()
        for batch in batches:
            # A made-up failure standing in for a lost executor: the first attempt of
            # partition 0 dies after reading its input.
            if context.partitionId() == 0 and context.attemptNumber() == 0:
                raise RuntimeError("simulated lost task")
            yield batch

    rows = spark.range(1000).repartition(4).mapInPandas(first_attempt_fails, "id long")
    store = LayerStore(spark, {root!r} + "/store")
    store.create_namespaces()
    staged = store.stage("order_master", rows)
    store.publish(staged)
    written = store.read(staged)
    print("RESULT", staged.metrics["rows"], written.count(), written.distinct().count())
    """
)


def test_staged_write_survives_a_failed_task(scratch):
    root = f"{scratch}/retries"
    os.makedirs(root, exist_ok=True)
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=REPO, root=root)],
        capture_output=True, text=True, timeout=300, cwd=REPO,
    )
    result = [line for line in done.stdout.splitlines() if line.startswith("RESULT")]
    assert result == ["RESULT 1000 1000 1000"], done.stderr[-2000:]
    assert "simulated lost task" in done.stderr, "the first attempt did not fail"
