"""Entity tables derived from event logs.

Each builder reads the typed events table, keeps one event type (the stored
table is ordered by event name, so the scan skips other types' row groups),
parses it with a fixed schema on the JVM, and keeps the last occurrence per
entity in file order with ``max_by`` over ``(file_index, line_no)``.  That
aggregation is partial on the map side, and its key (a task, a stage, a job)
spreads evenly, so a hot application does not concentrate in one task.

Every builder writes its table to the shared folder once per history and
returns the stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.keys import ATTEMPT, STAGE
from runlens.history import RunHistory
from runlens.sources.eventlogs import events

SQL_PREFIX = "org.apache.spark.sql.execution.ui."


def event_order() -> Column:
    """Position of an event in its attempt's logs: rolling file, then line."""
    return F.struct("file_index", "line_no", "log_path")

# Fixed schemas of the listener events used here, as Spark DDL.
APP_START_JSON = "`App Name` STRING, `App ID` STRING, `App Attempt ID` STRING, Timestamp BIGINT, User STRING"
TIMESTAMP_JSON = "Timestamp BIGINT"
LOG_START_JSON = "`Spark Version` STRING"
JOB_START_JSON = ("`Job ID` INT, `Submission Time` BIGINT, `Stage IDs` ARRAY<INT>, "
                  "`Stage Infos` ARRAY<STRUCT<`Stage ID`: INT, `Stage Attempt ID`: INT, "
                  "`Stage Name`: STRING, `Number of Tasks`: INT>>, Properties MAP<STRING, STRING>")
JOB_END_JSON = "`Job ID` INT, `Completion Time` BIGINT, `Job Result` STRUCT<Result: STRING>"
STAGE_JSON = ("`Stage Info` STRUCT<`Stage ID`: INT, `Stage Attempt ID`: INT, `Stage Name`: STRING, "
              "`Number of Tasks`: INT, `Submission Time`: BIGINT, `Completion Time`: BIGINT, "
              "`Failure Reason`: STRING>")
TASK_JSON = (
    "`Stage ID` INT, `Stage Attempt ID` INT, "
    "`Task Info` STRUCT<`Task ID`: BIGINT, Index: INT, Attempt: INT, `Launch Time`: BIGINT, "
    "`Executor ID`: STRING, Host: STRING, Locality: STRING, Speculative: BOOLEAN, "
    "`Getting Result Time`: BIGINT, `Finish Time`: BIGINT>, "
    "`Task End Reason` STRUCT<Reason: STRING>, "
    "`Task Executor Metrics` STRUCT<JVMHeapMemory: BIGINT>, "
    "`Task Metrics` STRUCT<`Executor Deserialize Time`: BIGINT, `Executor Run Time`: BIGINT, "
    "`Executor CPU Time`: BIGINT, `Peak Execution Memory`: BIGINT, `Result Size`: BIGINT, "
    "`JVM GC Time`: BIGINT, `Result Serialization Time`: BIGINT, `Memory Bytes Spilled`: BIGINT, "
    "`Disk Bytes Spilled`: BIGINT, `Shuffle Read Metrics`: STRUCT<`Local Bytes Read`: BIGINT, "
    "`Remote Bytes Read`: BIGINT, `Fetch Wait Time`: BIGINT, `Total Records Read`: BIGINT>, "
    "`Shuffle Write Metrics`: STRUCT<`Shuffle Bytes Written`: BIGINT, `Shuffle Write Time`: BIGINT, "
    "`Shuffle Records Written`: BIGINT>, `Input Metrics`: STRUCT<`Bytes Read`: BIGINT, "
    "`Records Read`: BIGINT>, `Output Metrics`: STRUCT<`Bytes Written`: BIGINT, "
    "`Records Written`: BIGINT>>")
EXECUTOR_ADDED_JSON = ("Timestamp BIGINT, `Executor ID` STRING, `Executor Info` STRUCT<Host: STRING, "
                       "`Total Cores`: INT, `Log Urls`: MAP<STRING, STRING>>")
EXECUTOR_REMOVED_JSON = "Timestamp BIGINT, `Executor ID` STRING, `Removed Reason` STRING"
ENVIRONMENT_JSON = ", ".join(f"`{k}` MAP<STRING, STRING>" for k in (
    "JVM Information", "Spark Properties", "Hadoop Properties", "System Properties",
    "Metrics Properties", "Classpath Entries"))
# Property scope of each section of the environment event.
ENVIRONMENT_SCOPES = (("runtime", "JVM Information"), ("spark", "Spark Properties"),
                      ("hadoop", "Hadoop Properties"), ("system", "System Properties"),
                      ("metrics", "Metrics Properties"), ("classpath", "Classpath Entries"))
SQL_START_JSON = ("executionId BIGINT, rootExecutionId BIGINT, description STRING, "
                  "physicalPlanDescription STRING, time BIGINT")
SQL_UPDATE_JSON = "executionId BIGINT, physicalPlanDescription STRING"
SQL_END_JSON = "executionId BIGINT, time BIGINT, errorMessage STRING"
BLOCK_JSON = ("`Block Updated Info` STRUCT<`Block Manager ID`: STRUCT<`Executor ID`: STRING>, "
              "`Block ID`: STRING, `Storage Level`: STRUCT<`Use Disk`: BOOLEAN, `Use Memory`: BOOLEAN, "
              "Deserialized: BOOLEAN, Replication: INT>, `Memory Size`: BIGINT, `Disk Size`: BIGINT>")
PROCESS_JSON = ("`Process Id` STRING, Info STRUCT<Host: STRING, Port: INT, `Total Cores`: INT, "
                "`Log Urls`: MAP<STRING, STRING>>")


_REQUESTS = "MAP<STRING, STRUCT<Amount: DOUBLE, `Discovery Script`: STRING, Vendor: STRING>>"
RESOURCE_PROFILE_JSON = (f"`Resource Profile Id` INT, `Executor Resource Requests` {_REQUESTS}, "
                         f"`Task Resource Requests` {_REQUESTS}")


def of_type(h: RunHistory, *names: str) -> DataFrame:
    """Events of the given types (listener names without or with the SQL prefix)."""
    return events(h).where(F.col("event").isin(*names))


def parsed(h: RunHistory, names: tuple[str, ...], schema: str) -> DataFrame:
    """Events of the given types with their JSON parsed by a fixed schema into ``p``."""
    return of_type(h, *names).select(*ATTEMPT, "event", "file_index", "line_no", "log_path",
                                     F.from_json("json", schema).alias("p"))


def last(value: Column) -> Column:
    """The value of the last event in file order."""
    return F.max_by(value, event_order())


def _attempt_ends(h: RunHistory) -> DataFrame:
    return (parsed(h, ("SparkListenerApplicationEnd",), TIMESTAMP_JSON)
            .groupBy(*ATTEMPT).agg(last(F.col("p.Timestamp")).alias("end_ms")))


def build_attempts(spark: SparkSession, source) -> DataFrame:
    """One row per attempt with an ApplicationStart: name, user, version, times."""
    h = RunHistory.of(spark, source)
    return h.stored("attempts_from_logs", lambda: _attempts(h))


def _attempts(h: RunHistory) -> DataFrame:
    starts = parsed(h, ("SparkListenerApplicationStart",), APP_START_JSON).groupBy(*ATTEMPT).agg(
        last(F.struct(F.col("p.`App Name`").alias("app_name"), F.col("p.User").alias("spark_user"),
                      F.col("p.Timestamp").alias("start_ms"))).alias("s"))
    version = (parsed(h, ("SparkListenerLogStart",), LOG_START_JSON).groupBy(*ATTEMPT)
               .agg(last(F.col("p.`Spark Version`")).alias("spark_version")))
    j = starts.join(version, ATTEMPT, "left").join(_attempt_ends(h), ATTEMPT, "left")
    return j.select(*ATTEMPT, "s.app_name", "s.spark_user", "spark_version", "s.start_ms", "end_ms",
                    (F.col("end_ms") - F.col("s.start_ms")).alias("duration_ms"),
                    F.col("end_ms").isNotNull().alias("completed"))


JOB_COLUMNS = ["app_id", "attempt_id", "job_id", "status", "submit_ms", "complete_ms",
               "stage_ids", "num_stages", "execution_id"]


def jobs_table(spark: SparkSession, h: RunHistory) -> DataFrame:
    """Jobs from the logs, stored once, with description and job group."""
    return h.stored("jobs_from_logs", lambda: _jobs(h))


def build_jobs(spark: SparkSession, source) -> DataFrame:
    """One row per job with a JobStart: status, times, stage ids and SQL link."""
    return jobs_table(spark, RunHistory.of(spark, source)).select(*JOB_COLUMNS)


def _jobs(h: RunHistory) -> DataFrame:
    starts = parsed(h, ("SparkListenerJobStart",), JOB_START_JSON).groupBy(
        *ATTEMPT, F.col("p.`Job ID`").alias("job_id")).agg(last(F.struct(
            F.col("p.`Submission Time`").alias("submit_ms"),
            F.array_sort(F.col("p.`Stage IDs`")).alias("stage_ids"),
            F.col("p.Properties")["spark.sql.execution.id"].try_cast("bigint").alias("execution_id"),
            F.col("p.Properties")["spark.job.description"].alias("description"),
            F.col("p.Properties")["spark.jobGroup.id"].alias("job_group"))).alias("s"))
    ends = parsed(h, ("SparkListenerJobEnd",), JOB_END_JSON).groupBy(
        *ATTEMPT, F.col("p.`Job ID`").alias("job_id")).agg(last(F.struct(
            F.col("p.`Completion Time`").alias("complete_ms"),
            F.col("p.`Job Result`.Result").alias("result"))).alias("e"))
    app_end = _attempt_ends(h).select(*ATTEMPT, F.lit(True).alias("_app_ended"))
    j = starts.join(ends, ATTEMPT + ["job_id"], "left").join(app_end, ATTEMPT, "left")
    status = (F.when(F.col("e").isNull(),
                     F.when(F.col("_app_ended"), F.lit("UNKNOWN")).otherwise(F.lit("RUNNING")))
              .when(F.col("e.result") == "JobSucceeded", F.lit("SUCCEEDED")).otherwise(F.lit("FAILED")))
    return j.select(*ATTEMPT, "job_id", status.alias("status"), "s.submit_ms", "e.complete_ms",
                    "s.stage_ids", F.size("s.stage_ids").cast("int").alias("num_stages"),
                    "s.execution_id", "s.description", "s.job_group")


def tasks_table(spark: SparkSession, h: RunHistory) -> DataFrame:
    """Task attempts from the logs, stored once, with flat and nested metrics."""
    return h.stored("tasks_from_logs", lambda: _tasks(h))


def build_tasks(spark: SparkSession, source) -> DataFrame:
    """One row per task attempt: flat metrics, duration and scheduler delay."""
    return tasks_table(spark, RunHistory.of(spark, source)).select(*TASK_COLUMNS)


def _tasks(h: RunHistory) -> DataFrame:
    p = parsed(h, ("SparkListenerTaskStart", "SparkListenerTaskEnd"), TASK_JSON)
    is_end = F.col("event") == "SparkListenerTaskEnd"
    info, m = "p.`Task Info`.", "p.`Task Metrics`."
    fields = F.struct(
        F.col("p.`Stage ID`").alias("stage_id"), F.col("p.`Stage Attempt ID`").alias("stage_attempt"),
        F.col(info + "Index").alias("task_index"), F.col(info + "Attempt").alias("task_attempt"),
        is_end.alias("ended"), F.col("p.`Task End Reason`.Reason").alias("reason"),
        F.col(info + "`Executor ID`").alias("executor_id"), F.col(info + "Host").alias("host"),
        F.col(info + "Speculative").alias("speculative"), F.col(info + "Locality").alias("locality"),
        F.col(info + "`Launch Time`").alias("launch_ms"), F.col(info + "`Finish Time`").alias("finish_ms"),
        F.col(info + "`Getting Result Time`").alias("getting_result_ms"),
        F.col("p.`Task Executor Metrics`.JVMHeapMemory").alias("jvm_heap"),
        F.col("p.`Task Metrics`").alias("tm"))
    last_end = p.groupBy(*ATTEMPT, F.col(info + "`Task ID`").alias("task_id")).agg(
        F.max_by(fields, F.struct(is_end.alias("_end"), "file_index", "line_no", "log_path")).alias("t"))
    t = last_end.select(*ATTEMPT, "task_id", "t.*")
    status = (F.when(~F.col("ended"), F.lit("RUNNING")).when(F.col("reason") == "Success", F.lit("SUCCESS"))
              .when(F.col("reason") == "TaskKilled", F.lit("KILLED")).otherwise(F.lit("FAILED")))
    ended = F.col("ended")
    tm = "tm."

    def metric(path: str) -> Column:
        return F.when(ended, F.col(tm + path))
    # A running task has no finish time yet (0), so no duration either.
    duration = F.when(ended, F.col("finish_ms") - F.col("launch_ms"))
    delay = F.greatest(F.lit(0), duration - F.col(tm + "`Executor Run Time`")
                       - F.col(tm + "`Executor Deserialize Time`")
                       - F.col(tm + "`Result Serialization Time`") - F.col("getting_result_ms"))
    read = F.col(tm + "`Shuffle Read Metrics`.`Local Bytes Read`") + F.col(
        tm + "`Shuffle Read Metrics`.`Remote Bytes Read`")
    return t.select(
        *ATTEMPT, "task_id", "stage_id", "stage_attempt", "task_index", "task_attempt",
        status.alias("status"), "executor_id", "host", "speculative", "launch_ms",
        duration.alias("duration_ms"), metric("`Executor Run Time`").alias("run_ms"),
        metric("`JVM GC Time`").alias("gc_ms"), F.when(ended, delay).alias("scheduler_delay_ms"),
        metric("`Shuffle Read Metrics`.`Fetch Wait Time`").alias("fetch_wait_ms"),
        metric("`Input Metrics`.`Bytes Read`").alias("input_bytes"),
        F.when(ended, read).alias("shuffle_read_bytes"),
        metric("`Shuffle Write Metrics`.`Shuffle Bytes Written`").alias("shuffle_write_bytes"),
        metric("`Memory Bytes Spilled`").alias("memory_spill_bytes"),
        metric("`Disk Bytes Spilled`").alias("disk_spill_bytes"),
        F.when(ended & (F.col("jvm_heap") != 0), F.col("jvm_heap")).alias("heap_bytes"),
        # Columns below keep the full snapshot shape for the diagnostic rules.
        "locality", F.when(ended, F.col("finish_ms")).alias("finish_ms"), "getting_result_ms",
        F.when(~F.col("ended") | (F.col("reason") == "Success"), F.lit(None))
        .otherwise(F.col("reason")).alias("error_message"),
        F.when(ended, F.struct(
            F.col(tm + "`Executor Deserialize Time`").alias("deserialize_ms"),
            F.col(tm + "`Executor Run Time`").alias("run_ms"),
            F.col(tm + "`Executor CPU Time`").alias("cpu_ns"),
            F.col(tm + "`Result Size`").alias("result_bytes"),
            F.col(tm + "`JVM GC Time`").alias("gc_ms"),
            F.col(tm + "`Result Serialization Time`").alias("result_serialize_ms"),
            F.col(tm + "`Peak Execution Memory`").alias("peak_memory_bytes"),
            F.col(tm + "`Memory Bytes Spilled`").alias("memory_spill_bytes"),
            F.col(tm + "`Disk Bytes Spilled`").alias("disk_spill_bytes"),
            F.col(tm + "`Input Metrics`.`Bytes Read`").alias("input_bytes"),
            F.col(tm + "`Input Metrics`.`Records Read`").alias("input_records"),
            F.col(tm + "`Output Metrics`.`Bytes Written`").alias("output_bytes"),
            F.col(tm + "`Output Metrics`.`Records Written`").alias("output_records"),
            F.col(tm + "`Shuffle Read Metrics`.`Local Bytes Read`").alias("shuffle_local_bytes"),
            F.col(tm + "`Shuffle Read Metrics`.`Remote Bytes Read`").alias("shuffle_remote_bytes"),
            F.col(tm + "`Shuffle Read Metrics`.`Fetch Wait Time`").alias("shuffle_fetch_wait_ms"),
            F.col(tm + "`Shuffle Read Metrics`.`Total Records Read`").alias("shuffle_records_read"),
            F.col(tm + "`Shuffle Write Metrics`.`Shuffle Bytes Written`").alias("shuffle_write_bytes"),
            F.col(tm + "`Shuffle Write Metrics`.`Shuffle Write Time`").alias("shuffle_write_ns"),
            F.col(tm + "`Shuffle Write Metrics`.`Shuffle Records Written`").alias("shuffle_records_written"),
        )).alias("metrics"),
        F.coalesce(F.col("jvm_heap"), F.lit(0)).alias("peak_heap_bytes"))


TASK_COLUMNS = ["app_id", "attempt_id", "task_id", "stage_id", "stage_attempt", "task_index",
                "task_attempt", "status", "executor_id", "host", "speculative", "launch_ms",
                "duration_ms", "run_ms", "gc_ms", "scheduler_delay_ms", "fetch_wait_ms",
                "input_bytes", "shuffle_read_bytes", "shuffle_write_bytes", "memory_spill_bytes",
                "disk_spill_bytes", "heap_bytes"]


def stages_table(spark: SparkSession, h: RunHistory) -> DataFrame:
    """Stage attempts from the logs, stored once, in the captured-table shape."""
    return h.stored("stages_from_logs", lambda: _stages(spark, h))


def build_stages(spark: SparkSession, source) -> DataFrame:
    """One row per stage attempt submitted, completed or declared by a job."""
    return stages_table(spark, RunHistory.of(spark, source)).select(*STAGE_COLUMNS)


def _stages(spark: SparkSession, h: RunHistory) -> DataFrame:
    info = "p.`Stage Info`."
    ss = parsed(h, ("SparkListenerStageSubmitted", "SparkListenerStageCompleted"), STAGE_JSON).select(
        *ATTEMPT, F.col(info + "`Stage ID`").alias("stage_id"),
        F.col(info + "`Stage Attempt ID`").alias("stage_attempt"),
        F.when(F.col("event") == "SparkListenerStageCompleted", F.lit("completed"))
        .otherwise(F.lit("submitted")).alias("kind"),
        F.col(info + "`Stage Name`").alias("name"), F.col(info + "`Number of Tasks`").alias("num_tasks"),
        F.col(info + "`Submission Time`").alias("submit_ms"),
        F.col(info + "`Completion Time`").alias("complete_ms"),
        F.col(info + "`Failure Reason`").alias("failure_reason"),
        F.lit(False).alias("declaring_job_ended"), "file_index", "line_no", "log_path")
    jobs = parsed(h, ("SparkListenerJobStart",), JOB_START_JSON).select(
        *ATTEMPT, "file_index", "line_no", "log_path", F.col("p.`Job ID`").alias("job_id"),
        F.explode("p.`Stage Infos`").alias("si"))
    ended = parsed(h, ("SparkListenerJobEnd",), JOB_END_JSON).select(
        *ATTEMPT, F.col("p.`Job ID`").alias("job_id")).distinct().withColumn("_ended", F.lit(True))
    declared = jobs.join(ended, ATTEMPT + ["job_id"], "left").select(
        *ATTEMPT, F.col("si.`Stage ID`").alias("stage_id"),
        F.col("si.`Stage Attempt ID`").alias("stage_attempt"), F.lit("declared").alias("kind"),
        F.col("si.`Stage Name`").alias("name"), F.col("si.`Number of Tasks`").alias("num_tasks"),
        F.lit(None).cast("bigint").alias("submit_ms"), F.lit(None).cast("bigint").alias("complete_ms"),
        F.lit(None).cast("string").alias("failure_reason"),
        F.coalesce("_ended", F.lit(False)).alias("declaring_job_ended"),
        "file_index", "line_no", "log_path")
    rows = ss.unionByName(declared)
    kind = F.col("kind")
    g = rows.groupBy(*STAGE).agg(
        F.count_if(kind == "completed").alias("_completed"),
        F.count_if(kind == "submitted").alias("_submitted"),
        F.count_if(F.col("declaring_job_ended")).alias("_declared_ended"),
        F.max_by(F.when(kind == "completed", F.struct("failure_reason")),
                 F.when(kind == "completed", event_order())).alias("_fail"),
        F.max_by("submit_ms", F.when(F.col("submit_ms").isNotNull(), event_order())).alias("submit_ms"),
        F.max_by("complete_ms", F.when((kind == "completed") & F.col("complete_ms").isNotNull(),
                                       event_order())).alias("complete_ms"),
        last(F.col("name")).alias("name"), last(F.col("num_tasks")).alias("num_tasks"))
    status = (F.when(F.col("_completed") > 0, F.when(F.col("_fail.failure_reason").isNotNull(),
                                                       F.lit("FAILED")).otherwise(F.lit("COMPLETE")))
              .when(F.col("_submitted") > 0, F.lit("ACTIVE"))
              .when(F.col("_declared_ended") > 0, F.lit("SKIPPED")).otherwise(F.lit("PENDING")))
    t = tasks_table(spark, h)

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")
    sums = t.groupBy(*STAGE).agg(
        F.count_if(F.col("status") == "SUCCESS").cast("int").alias("num_complete_tasks"),
        F.count_if(F.col("status") == "FAILED").cast("int").alias("num_failed_tasks"),
        F.count_if(F.col("status") == "KILLED").cast("int").alias("num_killed_tasks"),
        F.count_if(F.col("status") == "RUNNING").cast("int").alias("num_active_tasks"),
        total("run_ms").alias("executor_run_ms"), total("gc_ms").alias("jvm_gc_ms"),
        total("input_bytes").alias("input_bytes"), total("metrics.output_bytes").alias("output_bytes"),
        total("shuffle_read_bytes").alias("shuffle_read_bytes"),
        total("shuffle_write_bytes").alias("shuffle_write_bytes"),
        total("memory_spill_bytes").alias("memory_spill_bytes"),
        total("disk_spill_bytes").alias("disk_spill_bytes"))
    j = g.join(sums, STAGE, "left")
    zero_int = ["num_complete_tasks", "num_failed_tasks", "num_killed_tasks", "num_active_tasks"]
    zero_long = ["executor_run_ms", "jvm_gc_ms", "input_bytes", "output_bytes", "shuffle_read_bytes",
                 "shuffle_write_bytes", "memory_spill_bytes", "disk_spill_bytes"]
    return j.select(
        *STAGE, status.alias("status"), "submit_ms", "complete_ms",
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in zero_int[:3]],
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in zero_long if c != "output_bytes"],
        "name", "num_tasks", F.coalesce("num_active_tasks", F.lit(0)).cast("int").alias("num_active_tasks"),
        F.coalesce("output_bytes", F.lit(0)).cast("long").alias("output_bytes"),
        F.col("_fail.failure_reason").alias("failure_reason"))


STAGE_COLUMNS = ["app_id", "attempt_id", "stage_id", "stage_attempt", "status", "submit_ms",
                 "complete_ms", "num_complete_tasks", "num_failed_tasks", "num_killed_tasks",
                 "executor_run_ms", "jvm_gc_ms", "input_bytes", "shuffle_read_bytes",
                 "shuffle_write_bytes", "memory_spill_bytes", "disk_spill_bytes"]


def executors_table(spark: SparkSession, h: RunHistory) -> DataFrame:
    """Executors from the logs, stored once, with removal reason and log links."""
    return h.stored("executors_from_logs", lambda: _executors(spark, h))


def build_executors(spark: SparkSession, source) -> DataFrame:
    """One row per executor with an ExecutorAdded: lifetime, cores, task totals, GC, heap."""
    return executors_table(spark, RunHistory.of(spark, source)).select(*EXECUTOR_COLUMNS)


def _executors(spark: SparkSession, h: RunHistory) -> DataFrame:
    added = parsed(h, ("SparkListenerExecutorAdded",), EXECUTOR_ADDED_JSON).groupBy(
        *ATTEMPT, F.col("p.`Executor ID`").alias("executor_id")).agg(last(F.struct(
            F.col("p.`Executor Info`.Host").alias("host"),
            F.col("p.`Executor Info`.`Total Cores`").alias("total_cores"),
            F.col("p.Timestamp").alias("add_ms"),
            F.col("p.`Executor Info`.`Log Urls`").alias("log_urls"))).alias("a"))
    removed = parsed(h, ("SparkListenerExecutorRemoved",), EXECUTOR_REMOVED_JSON).groupBy(
        *ATTEMPT, F.col("p.`Executor ID`").alias("executor_id")).agg(last(F.struct(
            F.col("p.Timestamp").alias("remove_ms"),
            F.col("p.`Removed Reason`").alias("remove_reason"))).alias("r"))
    t = tasks_table(spark, h).where(F.col("status") != "RUNNING")
    tasks = t.groupBy(*ATTEMPT, "executor_id").agg(
        F.count_if(F.col("status") == "SUCCESS").cast("int").alias("completed_tasks"),
        F.count_if(F.col("status") == "FAILED").cast("int").alias("failed_tasks"),
        F.count(F.lit(1)).cast("int").alias("total_tasks"),
        F.sum("duration_ms").alias("total_duration_ms"), F.sum("gc_ms").alias("total_gc_ms"),
        F.max("heap_bytes").alias("peak_heap_bytes"))
    j = added.join(removed, ATTEMPT + ["executor_id"], "left").join(
        tasks, ATTEMPT + ["executor_id"], "left")
    return j.select(
        *ATTEMPT, "executor_id", "a.host", "a.total_cores", "a.add_ms", "r.remove_ms",
        F.col("r").isNull().alias("is_active"),
        F.coalesce("completed_tasks", F.lit(0)).alias("completed_tasks"),
        F.coalesce("failed_tasks", F.lit(0)).alias("failed_tasks"),
        F.coalesce("total_tasks", F.lit(0)).alias("total_tasks"),
        F.coalesce("total_duration_ms", F.lit(0)).cast("long").alias("total_duration_ms"),
        F.coalesce("total_gc_ms", F.lit(0)).cast("long").alias("total_gc_ms"),
        "peak_heap_bytes", "r.remove_reason", "a.log_urls")


EXECUTOR_COLUMNS = ["app_id", "attempt_id", "executor_id", "host", "total_cores", "add_ms",
                    "remove_ms", "is_active", "completed_tasks", "failed_tasks", "total_tasks",
                    "total_duration_ms", "total_gc_ms", "peak_heap_bytes"]


def sql_table(spark: SparkSession, h: RunHistory) -> DataFrame:
    """SQL executions from the logs, stored once, with the root execution id."""
    return h.stored("sql_from_logs", lambda: _sql(spark, h))


def build_sql_executions(spark: SparkSession, source) -> DataFrame:
    """One row per SQL execution: status, duration, error, final plan text, job ids."""
    return sql_table(spark, RunHistory.of(spark, source)).select(*SQL_COLUMNS)


def _sql_events(h: RunHistory, name: str, schema: str) -> DataFrame:
    return parsed(h, (SQL_PREFIX + name, name), schema)


def _sql(spark: SparkSession, h: RunHistory) -> DataFrame:
    start = _sql_events(h, "SparkListenerSQLExecutionStart", SQL_START_JSON).groupBy(
        *ATTEMPT, F.col("p.executionId").alias("execution_id")).agg(last(F.struct(
            F.col("p.time").alias("submit_ms"), F.col("p.description").alias("description"),
            F.col("p.rootExecutionId").alias("root_execution_id"),
            F.col("p.physicalPlanDescription").alias("plan"))).alias("s"))
    update = _sql_events(h, "SparkListenerSQLAdaptiveExecutionUpdate", SQL_UPDATE_JSON).groupBy(
        *ATTEMPT, F.col("p.executionId").alias("execution_id")).agg(
        last(F.col("p.physicalPlanDescription")).alias("final_plan"))
    end = _sql_events(h, "SparkListenerSQLExecutionEnd", SQL_END_JSON).groupBy(
        *ATTEMPT, F.col("p.executionId").alias("execution_id")).agg(last(F.struct(
            F.col("p.time").alias("end_ms"), F.col("p.errorMessage").alias("error"))).alias("e"))
    jobs = jobs_table(spark, h).where(F.col("execution_id").isNotNull())

    def ids(status: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("status") == status, F.col("job_id"))))
    linked = jobs.groupBy(*ATTEMPT, "execution_id").agg(
        ids("SUCCEEDED").alias("success_job_ids"), ids("FAILED").alias("failed_job_ids"),
        ids("RUNNING").alias("running_job_ids"))
    j = (start.join(update, ATTEMPT + ["execution_id"], "left")
         .join(end, ATTEMPT + ["execution_id"], "left")
         .join(linked, ATTEMPT + ["execution_id"], "left"))
    empty = F.array().cast("array<int>")
    failed_jobs = F.coalesce(F.size("failed_job_ids"), F.lit(0)) > 0
    status = (F.when(F.col("e").isNull(), F.lit("RUNNING"))
              .when(F.coalesce(F.col("e.error"), F.lit("")) != "", F.lit("FAILED"))
              .when(failed_jobs, F.lit("FAILED")).otherwise(F.lit("COMPLETED")))
    return j.select(
        *ATTEMPT, "execution_id", status.alias("status"), "s.description", "s.submit_ms",
        (F.col("e.end_ms") - F.col("s.submit_ms")).alias("duration_ms"),
        F.col("e.error").alias("error_message"),
        F.coalesce("final_plan", "s.plan").alias("plan_description"),
        *[F.coalesce(c, empty).alias(c) for c in ("success_job_ids", "failed_job_ids",
                                                  "running_job_ids")],
        "s.root_execution_id")


SQL_COLUMNS = ["app_id", "attempt_id", "execution_id", "status", "description", "submit_ms",
               "duration_ms", "error_message", "plan_description", "success_job_ids",
               "failed_job_ids", "running_job_ids"]


def build_properties(spark: SparkSession, source) -> DataFrame:
    """Every setting of the last EnvironmentUpdate of each attempt, as rows."""
    h = RunHistory.of(spark, source)
    return h.stored("properties_from_logs", lambda: _properties(h))


def _properties(h: RunHistory) -> DataFrame:
    env = parsed(h, ("SparkListenerEnvironmentUpdate",), ENVIRONMENT_JSON).groupBy(*ATTEMPT).agg(
        last(F.col("p")).alias("p"))
    scoped = env.select(*ATTEMPT, F.explode(F.array(*[
        F.struct(F.lit(scope).alias("scope"), F.col(f"p.`{field}`").alias("m"))
        for scope, field in ENVIRONMENT_SCOPES])).alias("s"))
    return scoped.select(*ATTEMPT, "s.scope", F.explode("s.m").alias("key", "value"))


def resource_profiles(spark: SparkSession, source) -> DataFrame:
    """What each resource profile of an attempt requests per executor and per task."""
    h = RunHistory.of(spark, source)
    profiles = parsed(h, ("SparkListenerResourceProfileAdded",), RESOURCE_PROFILE_JSON).groupBy(
        *ATTEMPT, F.col("p.`Resource Profile Id`").alias("profile_id")).agg(last(F.col("p")).alias("p"))
    scoped = profiles.select(*ATTEMPT, "profile_id", F.explode(F.array(*[
        F.struct(F.lit(scope).alias("scope"), F.col(f"p.`{field}`").alias("m"))
        for scope, field in (("executor", "Executor Resource Requests"), ("task", "Task Resource Requests"))])).alias("s"))
    return scoped.select(*ATTEMPT, "profile_id", "s.scope", F.explode("s.m").alias("resource", "r")).select(
        *ATTEMPT, "profile_id", "scope", "resource", F.col("r.Amount").alias("amount"),
        F.col("r.`Discovery Script`").alias("discovery_script"), F.col("r.Vendor").alias("vendor"))


def build_rdds(spark: SparkSession, source) -> DataFrame:
    """Cached RDDs per attempt from block updates: partitions, memory and disk."""
    h = RunHistory.of(spark, source)
    return h.stored("rdds_from_logs", lambda: _rdds(h))


def _rdds(h: RunHistory) -> DataFrame:
    b = "p.`Block Updated Info`."
    blocks = parsed(h, ("SparkListenerBlockUpdated",), BLOCK_JSON).select(
        *ATTEMPT, "file_index", "line_no", "log_path", F.col(b + "`Block ID`").alias("block"),
        F.col(b + "`Block Manager ID`.`Executor ID`").alias("executor_id"),
        F.col(b + "`Memory Size`").alias("mem"), F.col(b + "`Disk Size`").alias("disk"))
    blocks = blocks.where(F.col("block").rlike(r"^rdd_\d+_\d+$"))
    latest = blocks.groupBy(*ATTEMPT, "block", "executor_id").agg(
        last(F.struct("mem", "disk")).alias("u"))
    cached = latest.where((F.coalesce("u.mem", F.lit(0)) > 0) | (F.coalesce("u.disk", F.lit(0)) > 0))
    parts = F.split("block", "_")
    return cached.groupBy(*ATTEMPT, parts[1].cast("int").alias("rdd_id")).agg(
        F.count_distinct(parts[2]).cast("int").alias("num_cached_partitions"),
        F.sum("u.mem").cast("long").alias("memory_used"),
        F.sum("u.disk").cast("long").alias("disk_used"))


def build_processes(spark: SparkSession, source) -> DataFrame:
    """Auxiliary processes of each attempt with host, cores and log names."""
    h = RunHistory.of(spark, source)
    procs = parsed(h, ("SparkListenerMiscellaneousProcessAdded",), PROCESS_JSON).groupBy(
        *ATTEMPT, F.col("p.`Process Id`").alias("process_id")).agg(last(F.col("p.Info")).alias("i"))
    return procs.select(
        *ATTEMPT, "process_id",
        F.concat_ws(":", F.col("i.Host"), F.col("i.Port").cast("string")).alias("host_port"),
        F.col("i.`Total Cores`").alias("total_cores"),
        F.array_sort(F.map_keys("i.`Log Urls`")).alias("log_names"), F.lit(True).alias("is_active"))


# Expected-result SQL (DuckDB) for the builders, over the events of the ingest SQL.
# ``o`` is an event's position in its attempt's logs; the last event wins.
def _events_sql(body: str) -> str:
    from runlens.sources.eventlogs import EVENTS_CTE
    return EVENTS_CTE + ", e AS (SELECT *, (file_index, line_no, log_path) AS o FROM ev)\n" + body


BUILD_ATTEMPTS_SQL = _events_sql("""
, s AS (SELECT app_id, attempt_id, arg_max({'n': json_extract_string(json, '$."App Name"'),
                                            'u': json_extract_string(json, '$.User'),
                                            't': CAST(json_extract(json, '$.Timestamp') AS BIGINT)}, o) AS v
        FROM e WHERE event = 'SparkListenerApplicationStart' GROUP BY 1, 2),
ver AS (SELECT app_id, attempt_id, arg_max_null(json_extract_string(json, '$."Spark Version"'), o) AS spark_version
        FROM e WHERE event = 'SparkListenerLogStart' GROUP BY 1, 2),
en AS (SELECT app_id, attempt_id, arg_max_null(CAST(json_extract(json, '$.Timestamp') AS BIGINT), o) AS end_ms
       FROM e WHERE event = 'SparkListenerApplicationEnd' GROUP BY 1, 2)
SELECT s.app_id, s.attempt_id, s.v.n AS app_name, s.v.u AS spark_user, ver.spark_version, s.v.t AS start_ms,
       en.end_ms, en.end_ms - s.v.t AS duration_ms, en.end_ms IS NOT NULL AS completed
FROM s LEFT JOIN ver ON ver.app_id = s.app_id AND ver.attempt_id = s.attempt_id
LEFT JOIN en ON en.app_id = s.app_id AND en.attempt_id = s.attempt_id
""")

_JOBS_BODY = """
, js AS (SELECT app_id, attempt_id, CAST(json_extract(json, '$."Job ID"') AS INTEGER) AS job_id,
                arg_max({'submit': CAST(json_extract(json, '$."Submission Time"') AS BIGINT),
                         'ids': list_sort(CAST(json_extract(json, '$."Stage IDs"') AS INTEGER[])),
                         'ex': TRY_CAST(json_extract_string(json, '$.Properties."spark.sql.execution.id"') AS BIGINT)},
                        o) AS s
         FROM e WHERE event = 'SparkListenerJobStart' GROUP BY ALL),
je AS (SELECT app_id, attempt_id, CAST(json_extract(json, '$."Job ID"') AS INTEGER) AS job_id,
              arg_max({'c': CAST(json_extract(json, '$."Completion Time"') AS BIGINT),
                       'r': json_extract_string(json, '$."Job Result".Result')}, o) AS x
       FROM e WHERE event = 'SparkListenerJobEnd' GROUP BY ALL),
ae AS (SELECT DISTINCT app_id, attempt_id, true AS ended FROM e WHERE event = 'SparkListenerApplicationEnd'),
jobs AS (
  SELECT js.app_id, js.attempt_id, js.job_id,
         CASE WHEN je.x IS NULL THEN CASE WHEN ae.ended THEN 'UNKNOWN' ELSE 'RUNNING' END
              WHEN je.x.r = 'JobSucceeded' THEN 'SUCCEEDED' ELSE 'FAILED' END AS status,
         js.s.submit AS submit_ms, je.x.c AS complete_ms, js.s.ids AS stage_ids,
         CAST(len(js.s.ids) AS INTEGER) AS num_stages, js.s.ex AS execution_id
  FROM js LEFT JOIN je ON je.app_id = js.app_id AND je.attempt_id = js.attempt_id AND je.job_id = js.job_id
  LEFT JOIN ae ON ae.app_id = js.app_id AND ae.attempt_id = js.attempt_id)
"""

BUILD_JOBS_SQL = _events_sql(_JOBS_BODY + "SELECT * FROM jobs")

_TASKS_BODY = """
, t0 AS (
  SELECT app_id, attempt_id, CAST(json_extract(json, '$."Task Info"."Task ID"') AS BIGINT) AS task_id,
         arg_max({'stage_id': CAST(json_extract(json, '$."Stage ID"') AS INTEGER),
                  'stage_attempt': CAST(json_extract(json, '$."Stage Attempt ID"') AS INTEGER),
                  'idx': CAST(json_extract(json, '$."Task Info".Index') AS INTEGER),
                  'att': CAST(json_extract(json, '$."Task Info".Attempt') AS INTEGER),
                  'ended': event = 'SparkListenerTaskEnd',
                  'reason': json_extract_string(json, '$."Task End Reason".Reason'),
                  'executor_id': json_extract_string(json, '$."Task Info"."Executor ID"'),
                  'host': json_extract_string(json, '$."Task Info".Host'),
                  'speculative': CAST(json_extract(json, '$."Task Info".Speculative') AS BOOLEAN),
                  'launch': CAST(json_extract(json, '$."Task Info"."Launch Time"') AS BIGINT),
                  'finish': CAST(json_extract(json, '$."Task Info"."Finish Time"') AS BIGINT),
                  'getting': CAST(json_extract(json, '$."Task Info"."Getting Result Time"') AS BIGINT),
                  'heap': CAST(json_extract(json, '$."Task Executor Metrics".JVMHeapMemory') AS BIGINT),
                  'run': CAST(json_extract(json, '$."Task Metrics"."Executor Run Time"') AS BIGINT),
                  'deser': CAST(json_extract(json, '$."Task Metrics"."Executor Deserialize Time"') AS BIGINT),
                  'ser': CAST(json_extract(json, '$."Task Metrics"."Result Serialization Time"') AS BIGINT),
                  'gc': CAST(json_extract(json, '$."Task Metrics"."JVM GC Time"') AS BIGINT),
                  'wait': CAST(json_extract(json, '$."Task Metrics"."Shuffle Read Metrics"."Fetch Wait Time"') AS BIGINT),
                  'input': CAST(json_extract(json, '$."Task Metrics"."Input Metrics"."Bytes Read"') AS BIGINT),
                  'output': CAST(json_extract(json, '$."Task Metrics"."Output Metrics"."Bytes Written"') AS BIGINT),
                  'local': CAST(json_extract(json, '$."Task Metrics"."Shuffle Read Metrics"."Local Bytes Read"') AS BIGINT),
                  'remote': CAST(json_extract(json, '$."Task Metrics"."Shuffle Read Metrics"."Remote Bytes Read"') AS BIGINT),
                  'sw': CAST(json_extract(json, '$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"') AS BIGINT),
                  'ms': CAST(json_extract(json, '$."Task Metrics"."Memory Bytes Spilled"') AS BIGINT),
                  'ds': CAST(json_extract(json, '$."Task Metrics"."Disk Bytes Spilled"') AS BIGINT)},
                 (event = 'SparkListenerTaskEnd', file_index, line_no, log_path)) AS r
  FROM e WHERE event IN ('SparkListenerTaskStart', 'SparkListenerTaskEnd') GROUP BY ALL),
t1 AS (SELECT app_id, attempt_id, task_id, UNNEST(r) FROM t0),
tasks AS (
  SELECT app_id, attempt_id, task_id, stage_id, stage_attempt, idx AS task_index, att AS task_attempt,
         CASE WHEN NOT ended THEN 'RUNNING' WHEN reason = 'Success' THEN 'SUCCESS'
              WHEN reason = 'TaskKilled' THEN 'KILLED' ELSE 'FAILED' END AS status,
         executor_id, host, speculative, launch AS launch_ms,
         CASE WHEN ended THEN finish - launch END AS duration_ms,
         CASE WHEN ended THEN run END AS run_ms, CASE WHEN ended THEN gc END AS gc_ms,
         CASE WHEN ended THEN greatest(0, finish - launch - run - deser - ser - getting) END AS scheduler_delay_ms,
         CASE WHEN ended THEN wait END AS fetch_wait_ms, CASE WHEN ended THEN input END AS input_bytes,
         CASE WHEN ended THEN local + remote END AS shuffle_read_bytes,
         CASE WHEN ended THEN sw END AS shuffle_write_bytes, CASE WHEN ended THEN ms END AS memory_spill_bytes,
         CASE WHEN ended THEN ds END AS disk_spill_bytes,
         CASE WHEN ended AND heap <> 0 THEN heap END AS heap_bytes, output
  FROM t1)
"""

BUILD_TASKS_SQL = _events_sql(_TASKS_BODY + """
SELECT * EXCLUDE (output) FROM tasks
""")

BUILD_STAGES_SQL = _events_sql(_TASKS_BODY + """
, ss AS (
  SELECT app_id, attempt_id, CAST(json_extract(json, '$."Stage Info"."Stage ID"') AS INTEGER) AS stage_id,
         CAST(json_extract(json, '$."Stage Info"."Stage Attempt ID"') AS INTEGER) AS stage_attempt,
         CASE WHEN event = 'SparkListenerStageCompleted' THEN 'completed' ELSE 'submitted' END AS kind,
         CAST(json_extract(json, '$."Stage Info"."Submission Time"') AS BIGINT) AS submit_ms,
         CAST(json_extract(json, '$."Stage Info"."Completion Time"') AS BIGINT) AS complete_ms,
         json_extract_string(json, '$."Stage Info"."Failure Reason"') AS failure_reason, false AS declared_ended, o
  FROM e WHERE event IN ('SparkListenerStageSubmitted', 'SparkListenerStageCompleted')),
ended AS (SELECT DISTINCT app_id, attempt_id, CAST(json_extract(json, '$."Job ID"') AS INTEGER) AS job_id
          FROM e WHERE event = 'SparkListenerJobEnd'),
dj AS (SELECT app_id, attempt_id, CAST(json_extract(json, '$."Job ID"') AS INTEGER) AS job_id, o,
              UNNEST(json_transform(json_extract(json, '$."Stage Infos"'),
                                    '[{"Stage ID": "INTEGER", "Stage Attempt ID": "INTEGER"}]')) AS si
       FROM e WHERE event = 'SparkListenerJobStart'),
decl AS (
  SELECT dj.app_id, dj.attempt_id, dj.si."Stage ID" AS stage_id, dj.si."Stage Attempt ID" AS stage_attempt,
         'declared' AS kind, NULL::BIGINT AS submit_ms, NULL::BIGINT AS complete_ms, NULL::VARCHAR AS failure_reason,
         ended.job_id IS NOT NULL AS declared_ended, dj.o
  FROM dj LEFT JOIN ended ON ended.app_id = dj.app_id AND ended.attempt_id = dj.attempt_id
    AND ended.job_id = dj.job_id),
rows AS (SELECT * FROM ss UNION ALL SELECT * FROM decl),
g AS (
  SELECT app_id, attempt_id, stage_id, stage_attempt,
         count(*) FILTER (WHERE kind = 'completed') AS nc, count(*) FILTER (WHERE kind = 'submitted') AS ns,
         count(*) FILTER (WHERE declared_ended) AS nd,
         arg_max_null(failure_reason, o) FILTER (WHERE kind = 'completed') AS fail,
         arg_max(submit_ms, o) FILTER (WHERE submit_ms IS NOT NULL) AS submit_ms,
         arg_max(complete_ms, o) FILTER (WHERE kind = 'completed' AND complete_ms IS NOT NULL) AS complete_ms
  FROM rows GROUP BY ALL),
ts AS (
  SELECT app_id, attempt_id, stage_id, stage_attempt,
         count(*) FILTER (WHERE status = 'SUCCESS') AS c, count(*) FILTER (WHERE status = 'FAILED') AS fl,
         count(*) FILTER (WHERE status = 'KILLED') AS k, sum(run_ms) AS run, sum(gc_ms) AS gc,
         sum(input_bytes) AS inp, sum(shuffle_read_bytes) AS sr, sum(shuffle_write_bytes) AS sw,
         sum(memory_spill_bytes) AS ms, sum(disk_spill_bytes) AS ds
  FROM tasks GROUP BY ALL)
SELECT g.app_id, g.attempt_id, g.stage_id, g.stage_attempt,
       CASE WHEN nc > 0 THEN CASE WHEN fail IS NOT NULL THEN 'FAILED' ELSE 'COMPLETE' END
            WHEN ns > 0 THEN 'ACTIVE' WHEN nd > 0 THEN 'SKIPPED' ELSE 'PENDING' END AS status,
       g.submit_ms, g.complete_ms, CAST(coalesce(c, 0) AS INTEGER) AS num_complete_tasks,
       CAST(coalesce(fl, 0) AS INTEGER) AS num_failed_tasks, CAST(coalesce(k, 0) AS INTEGER) AS num_killed_tasks,
       CAST(coalesce(run, 0) AS BIGINT) AS executor_run_ms, CAST(coalesce(gc, 0) AS BIGINT) AS jvm_gc_ms,
       CAST(coalesce(inp, 0) AS BIGINT) AS input_bytes, CAST(coalesce(sr, 0) AS BIGINT) AS shuffle_read_bytes,
       CAST(coalesce(sw, 0) AS BIGINT) AS shuffle_write_bytes, CAST(coalesce(ms, 0) AS BIGINT) AS memory_spill_bytes,
       CAST(coalesce(ds, 0) AS BIGINT) AS disk_spill_bytes
FROM g LEFT JOIN ts ON ts.app_id = g.app_id AND ts.attempt_id = g.attempt_id AND ts.stage_id = g.stage_id
  AND ts.stage_attempt = g.stage_attempt
""")

BUILD_EXECUTORS_SQL = _events_sql(_TASKS_BODY + """
, ad AS (SELECT app_id, attempt_id, json_extract_string(json, '$."Executor ID"') AS executor_id,
                arg_max({'host': json_extract_string(json, '$."Executor Info".Host'),
                         'cores': CAST(json_extract(json, '$."Executor Info"."Total Cores"') AS INTEGER),
                         'add': CAST(json_extract(json, '$.Timestamp') AS BIGINT)}, o) AS a
         FROM e WHERE event = 'SparkListenerExecutorAdded' GROUP BY ALL),
rm AS (SELECT app_id, attempt_id, json_extract_string(json, '$."Executor ID"') AS executor_id,
              arg_max({'t': CAST(json_extract(json, '$.Timestamp') AS BIGINT)}, o) AS r
       FROM e WHERE event = 'SparkListenerExecutorRemoved' GROUP BY ALL),
tk AS (SELECT app_id, attempt_id, executor_id, count(*) FILTER (WHERE status = 'SUCCESS') AS c,
              count(*) FILTER (WHERE status = 'FAILED') AS fl, count(*) AS n, sum(duration_ms) AS d,
              sum(gc_ms) AS gc, max(heap_bytes) AS heap
       FROM tasks WHERE status <> 'RUNNING' GROUP BY ALL)
SELECT ad.app_id, ad.attempt_id, ad.executor_id, ad.a.host AS host, ad.a.cores AS total_cores, ad.a.add AS add_ms,
       rm.r.t AS remove_ms, rm.r IS NULL AS is_active, CAST(coalesce(tk.c, 0) AS INTEGER) AS completed_tasks,
       CAST(coalesce(tk.fl, 0) AS INTEGER) AS failed_tasks, CAST(coalesce(tk.n, 0) AS INTEGER) AS total_tasks,
       CAST(coalesce(tk.d, 0) AS BIGINT) AS total_duration_ms, CAST(coalesce(tk.gc, 0) AS BIGINT) AS total_gc_ms,
       tk.heap AS peak_heap_bytes
FROM ad LEFT JOIN rm ON rm.app_id = ad.app_id AND rm.attempt_id = ad.attempt_id AND rm.executor_id = ad.executor_id
LEFT JOIN tk ON tk.app_id = ad.app_id AND tk.attempt_id = ad.attempt_id AND tk.executor_id = ad.executor_id
""")

BUILD_SQL_EXECUTIONS_SQL = _events_sql(_JOBS_BODY + """
, sx AS (SELECT app_id, attempt_id, CAST(json_extract(json, '$.executionId') AS BIGINT) AS execution_id,
                arg_max({'t': CAST(json_extract(json, '$.time') AS BIGINT),
                         'd': json_extract_string(json, '$.description'),
                         'p': json_extract_string(json, '$.physicalPlanDescription')}, o) AS s
         FROM e WHERE event IN ('org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart',
                                'SparkListenerSQLExecutionStart') GROUP BY ALL),
ux AS (SELECT app_id, attempt_id, CAST(json_extract(json, '$.executionId') AS BIGINT) AS execution_id,
              arg_max_null(json_extract_string(json, '$.physicalPlanDescription'), o) AS fp
       FROM e WHERE event IN ('org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate',
                              'SparkListenerSQLAdaptiveExecutionUpdate') GROUP BY ALL),
nx AS (SELECT app_id, attempt_id, CAST(json_extract(json, '$.executionId') AS BIGINT) AS execution_id,
              arg_max({'t': CAST(json_extract(json, '$.time') AS BIGINT),
                       'err': json_extract_string(json, '$.errorMessage')}, o) AS x
       FROM e WHERE event IN ('org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd',
                              'SparkListenerSQLExecutionEnd') GROUP BY ALL),
lk AS (SELECT app_id, attempt_id, execution_id,
              list_sort(list_distinct(list(job_id) FILTER (WHERE status = 'SUCCEEDED'))) AS s_ids,
              list_sort(list_distinct(list(job_id) FILTER (WHERE status = 'FAILED'))) AS f_ids,
              list_sort(list_distinct(list(job_id) FILTER (WHERE status = 'RUNNING'))) AS r_ids
       FROM jobs WHERE execution_id IS NOT NULL GROUP BY ALL)
SELECT sx.app_id, sx.attempt_id, sx.execution_id,
       CASE WHEN nx.x IS NULL THEN 'RUNNING' WHEN coalesce(nx.x.err, '') <> '' THEN 'FAILED'
            WHEN coalesce(len(lk.f_ids), 0) > 0 THEN 'FAILED' ELSE 'COMPLETED' END AS status,
       sx.s.d AS description, sx.s.t AS submit_ms, nx.x.t - sx.s.t AS duration_ms, nx.x.err AS error_message,
       coalesce(ux.fp, sx.s.p) AS plan_description, coalesce(lk.s_ids, []) AS success_job_ids,
       coalesce(lk.f_ids, []) AS failed_job_ids, coalesce(lk.r_ids, []) AS running_job_ids
FROM sx
LEFT JOIN ux ON ux.app_id = sx.app_id AND ux.attempt_id = sx.attempt_id AND ux.execution_id = sx.execution_id
LEFT JOIN nx ON nx.app_id = sx.app_id AND nx.attempt_id = sx.attempt_id AND nx.execution_id = sx.execution_id
LEFT JOIN lk ON lk.app_id = sx.app_id AND lk.attempt_id = sx.attempt_id AND lk.execution_id = sx.execution_id
""")

BUILD_PROPERTIES_SQL = _events_sql("""
, env AS (SELECT app_id, attempt_id, arg_max(json, o) AS j FROM e
          WHERE event = 'SparkListenerEnvironmentUpdate' GROUP BY ALL),
sc AS (SELECT * FROM (VALUES ('runtime', 'JVM Information'), ('spark', 'Spark Properties'),
                             ('hadoop', 'Hadoop Properties'), ('system', 'System Properties'),
                             ('metrics', 'Metrics Properties'), ('classpath', 'Classpath Entries')) v(scope, field)),
m AS (SELECT env.app_id, env.attempt_id, sc.scope,
             CAST(json_extract(env.j, '$."' || sc.field || '"') AS MAP(VARCHAR, VARCHAR)) AS kv
      FROM env CROSS JOIN sc)
SELECT app_id, attempt_id, scope, unnest(map_keys(kv)) AS key, unnest(map_values(kv)) AS value FROM m
""")

BUILD_RDDS_SQL = _events_sql("""
, b AS (SELECT app_id, attempt_id, json_extract_string(json, '$."Block Updated Info"."Block ID"') AS block,
               json_extract_string(json, '$."Block Updated Info"."Block Manager ID"."Executor ID"') AS executor_id,
               CAST(json_extract(json, '$."Block Updated Info"."Memory Size"') AS BIGINT) AS mem,
               CAST(json_extract(json, '$."Block Updated Info"."Disk Size"') AS BIGINT) AS disk, o
        FROM e WHERE event = 'SparkListenerBlockUpdated'),
l AS (SELECT app_id, attempt_id, block, executor_id, arg_max({'mem': mem, 'disk': disk}, o) AS u
      FROM b WHERE regexp_matches(block, '^rdd_[0-9]+_[0-9]+$') GROUP BY ALL),
c AS (SELECT * FROM l WHERE coalesce(u.mem, 0) > 0 OR coalesce(u.disk, 0) > 0)
SELECT app_id, attempt_id, CAST(string_split(block, '_')[2] AS INTEGER) AS rdd_id,
       CAST(count(DISTINCT string_split(block, '_')[3]) AS INTEGER) AS num_cached_partitions,
       CAST(sum(u.mem) AS BIGINT) AS memory_used, CAST(sum(u.disk) AS BIGINT) AS disk_used
FROM c GROUP BY ALL
""")

BUILD_PROCESSES_SQL = _events_sql("""
, p AS (SELECT app_id, attempt_id, json_extract_string(json, '$."Process Id"') AS process_id,
               arg_max(json_extract(json, '$.Info'), o) AS i
        FROM e WHERE event = 'SparkListenerMiscellaneousProcessAdded' GROUP BY ALL)
SELECT app_id, attempt_id, process_id,
       concat_ws(':', json_extract_string(i, '$.Host'), json_extract_string(i, '$.Port')) AS host_port,
       CAST(json_extract(i, '$."Total Cores"') AS INTEGER) AS total_cores,
       list_sort(json_keys(i, '$."Log Urls"')) AS log_names, true AS is_active
FROM p
""")
