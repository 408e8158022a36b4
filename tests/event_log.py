"""Collect Spark input and shuffle metrics for a block of code from a dedicated event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of ``jobs``, ``tasks``, ``rows_read`` and ``rows_shuffled``, populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = uuid4().hex
    counts = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open() as log_file:
        for event in map(json.loads, log_file):
            counts["jobs"] += event["Event"] == "SparkListenerJobStart"
            if metrics := event.get("Task Metrics"):
                counts["tasks"] += 1
                counts["rows_read"] += metrics["Input Metrics"]["Records Read"]
                counts["rows_shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
