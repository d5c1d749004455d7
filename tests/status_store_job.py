"""Run a small job in its own local Spark session with event logging on, and
print the session's own task summary (from its status store) as JSON.

Used by ``test_real_log.py``; run as ``python status_store_job.py <log dir>``.
"""

from __future__ import annotations

import json
import sys

from pyspark.sql import SparkSession

QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def main(log_dir: str) -> None:
    spark = (SparkSession.builder.master("local[4]").appName("status-store-check")
             .config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
             .config("spark.eventLog.dir", log_dir).getOrCreate())
    sc = spark.sparkContext
    # Uneven partitions so that stage quantiles differ from each other.
    sc.parallelize(range(20000), 13).map(lambda x: (x % 97, x)).reduceByKey(lambda a, b: a + b).count()
    store = sc._jsc.sc().statusStore()
    qs = sc._gateway.new_array(sc._gateway.jvm.double, len(QUANTILES))
    for i, q in enumerate(QUANTILES):
        qs[i] = q
    stages = {}
    for stage_id in range(2):
        summary = store.taskSummary(stage_id, 0, qs)
        if summary.isDefined():
            d = summary.get()
            stages[stage_id] = {
                "duration": [d.duration().apply(i) for i in range(len(QUANTILES))],
                "run_ms": [d.executorRunTime().apply(i) for i in range(len(QUANTILES))]}
    print("RESULT " + json.dumps({"app_id": sc.applicationId, "stages": stages}))
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1])
