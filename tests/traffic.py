"""Measure the shuffle volume of test jobs using the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from journeylens.session import temporary_settings
from journeylens.sources.files import temporary_folder

# Disable automatic broadcast joins to simulate large tables; explicit broadcast hints still apply.
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with temporary_folder(spark, "events") as log_dir, temporary_settings(
        spark, NO_BROADCAST_SETTINGS
    ):
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, log_conf
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "log").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )
