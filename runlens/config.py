"""Thresholds of the diagnostic rules, in one place so a team can tune them.

Sizes are binary (1 MiB = 1024 * 1024 bytes).  Comparisons are strict.
"""

MIB = 1024 ** 2
GIB = 1024 ** 3
TIB = 1024 ** 4

# Task duration skew: p95 over p50.
SKEW_MODERATE = 3.0
SKEW_SEVERE = 10.0
# GC time over task (or run) time.
GC_CONCERN = 0.10
GC_SEVERE = 0.20
# Shuffle read + write over input.
SHUFFLE_OVER_INPUT = 2.0
# Shuffle fetch wait over executor run time.
FETCH_WAIT_SHARE = 0.10
# Stragglers: duration over the stage median; causes.
STRAGGLER_FACTOR = 5.0
STRAGGLER_SKEW_FACTOR = 2.0
STRAGGLER_GC_SHARE = 0.20
STRAGGLER_SLOW_HOST = 2
# Shuffle partition sizing.
PARTITION_TARGET = 128 * MIB
PARTITION_TOO_BIG = 256 * MIB
PARTITION_TOO_SMALL = 16 * MIB
DEFAULT_SHUFFLE_PARTITIONS = "200"
# Executor memory per core, GiB.
MEMORY_PER_CORE_LOW = 4.0
MEMORY_PER_CORE_HIGH = 16.0
JAVA_SERIALIZER = "org.apache.spark.serializer.JavaSerializer"
# Largest single task input, output or shuffle volume.
LARGE_PARTITION = 5 * GIB
# Idle share of executor core time.
IDLE_CORES = 0.5
# Executor heap use: under is over-provisioned, over is under-provisioned.
HEAP_LOW = 0.70
HEAP_HIGH = 0.95
HEAP_HEADROOM = 1.2
DRIVER_HEAP_HIGH = 0.95
# Table commits.
REPLACE_FILES_SHARE = 0.30
REPLACE_RECORDS_SHARE = 0.30
BULK_REPLACE_SHARE = 0.60
# Plans.
SMALL_FILE_MEAN = 3 * MIB
SMALL_FILE_COUNT = 100
WRITE_FILE_TARGET = 128 * MIB
BROADCAST_TOO_LARGE = GIB
CROSS_JOIN_ROWS = 10 ** 10
LONG_FILTER = 1000
# Sort-merge joins worth broadcasting: (smaller side below, larger side above).
BROADCAST_RULES = ((10 * MIB, None), (100 * MIB, 10 * GIB), (GIB, 300 * GIB), (5 * GIB, TIB))
# Run comparison.
IMPROVED = 1.05
REGRESSED = 0.95
# Offloaded plans with a smaller share of native operators than this are reported.
NATIVE_SHARE = 0.5
