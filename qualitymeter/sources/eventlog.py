"""Spark listener event logs as tables.

An event log is JSON lines, one listener event per line. The raw table has one
row per line: ``log_path, app_id, line_no, line, ingested_at``. Files may be
delivered twice, lines may be damaged, and ids (job, stage, task) are unique
only within one application, so every key here starts with ``appId``.

Each event kind is parsed with its own declared schema. Before parsing, lines
are narrowed with a plain substring test on the event name, which is far cheaper
than JSON parsing and keeps the parse to the lines that can match. A line counts
as an event only when it parses as a JSON object whose ``Event`` field is a
JSON string.

Copies of a line (a file delivered twice) are identical. Extractors keep one event per
key, the first by log file and line, so two different lines with one key leave one row too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Listener event names as Spark writes them.
LOG_START = "SparkListenerLogStart"
APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_START = "SparkListenerTaskStart"
TASK_END = "SparkListenerTaskEnd"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
EXECUTOR_REMOVED = "SparkListenerExecutorRemoved"

# Task locality names in the order of their numeric codes 0..4.
LOCALITY_CODES = ["PROCESS_LOCAL", "NODE_LOCAL", "NO_PREF", "RACK_LOCAL", "ANY"]

RAW_SCHEMA = T.StructType([
    T.StructField("log_path", T.StringType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


_PROPERTIES = T.MapType(_S, _S)

TASK_INFO = _struct(
    ("Task ID", _L), ("Index", _L), ("Attempt", _I), ("Launch Time", _L),
    ("Executor ID", _S), ("Host", _S), ("Locality", _S), ("Speculative", _B),
    ("Getting Result Time", _L), ("Finish Time", _L), ("Failed", _B), ("Killed", _B))

TASK_METRICS = _struct(
    ("Executor Deserialize Time", _L), ("Executor Deserialize CPU Time", _L),
    ("Executor Run Time", _L), ("Executor CPU Time", _L), ("Peak Execution Memory", _L),
    ("Result Size", _L), ("JVM GC Time", _L), ("Result Serialization Time", _L),
    ("Memory Bytes Spilled", _L), ("Disk Bytes Spilled", _L),
    ("Shuffle Read Metrics", _struct(
        ("Remote Blocks Fetched", _L), ("Local Blocks Fetched", _L), ("Fetch Wait Time", _L),
        ("Remote Bytes Read", _L), ("Remote Bytes Read To Disk", _L),
        ("Local Bytes Read", _L), ("Total Records Read", _L))),
    ("Shuffle Write Metrics", _struct(
        ("Shuffle Bytes Written", _L), ("Shuffle Write Time", _L),
        ("Shuffle Records Written", _L))),
    ("Input Metrics", _struct(("Bytes Read", _L), ("Records Read", _L))),
    ("Output Metrics", _struct(("Bytes Written", _L), ("Records Written", _L))))

STAGE_INFO = _struct(
    ("Stage ID", _I), ("Stage Attempt ID", _I), ("Stage Name", _S), ("Number of Tasks", _I),
    ("Parent IDs", T.ArrayType(_I)), ("Submission Time", _L), ("Completion Time", _L),
    ("Failure Reason", _S))

# One declared schema per event kind.
EVENT_SCHEMAS: dict[str, T.StructType] = {
    LOG_START: _struct(("Event", _S), ("Spark Version", _S)),
    APP_START: _struct(("Event", _S), ("App Name", _S), ("App ID", _S),
                       ("Timestamp", _L), ("User", _S)),
    APP_END: _struct(("Event", _S), ("Timestamp", _L)),
    JOB_START: _struct(("Event", _S), ("Job ID", _I), ("Submission Time", _L),
                       ("Stage Infos", T.ArrayType(STAGE_INFO)),
                       ("Stage IDs", T.ArrayType(_I)), ("Properties", _PROPERTIES)),
    JOB_END: _struct(("Event", _S), ("Job ID", _I), ("Completion Time", _L),
                     ("Job Result", _struct(("Result", _S),
                                            ("Exception", _struct(("Message", _S)))))),
    STAGE_SUBMITTED: _struct(("Event", _S), ("Stage Info", STAGE_INFO),
                             ("Properties", _PROPERTIES)),
    STAGE_COMPLETED: _struct(("Event", _S), ("Stage Info", STAGE_INFO)),
    TASK_END: _struct(("Event", _S), ("Stage ID", _I), ("Stage Attempt ID", _I),
                      ("Task Type", _S),
                      ("Task End Reason", _struct(("Reason", _S), ("Class Name", _S))),
                      ("Task Info", TASK_INFO), ("Task Metrics", TASK_METRICS)),
}

# Fields any event may carry; used for event names and event times.
ENVELOPE_SCHEMA = _struct(
    ("Event", _S), ("Timestamp", _L), ("Submission Time", _L), ("Completion Time", _L),
    ("Task Info", _struct(("Finish Time", _L), ("Launch Time", _L))))

TASK_KEY = ("`Stage ID`", "`Stage Attempt ID`", "`Task Info`.`Task ID`")
STAGE_KEY = ("`Stage Info`.`Stage ID`", "`Stage Info`.`Stage Attempt ID`")


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """A raw event-line table stored as Parquet, parsed where its files are read."""
    return spark.read.parquet(path)


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """The raw event-line table from event-log folders as Spark writes them.

    Reads ``<root>/eventlog_v2_<app>/events_<n>_<app>`` files (uncompressed or
    with a codec the file system knows). ``app_id`` comes from the folder name,
    ``ingested_at`` is the file's modification time, and ``line_no`` counts
    lines within each file; a file is bounded by the log's rolling size, so
    numbering per file stays small.
    """
    text = (spark.read.text(f"{root.rstrip('/')}/eventlog_v2_*/events_*")
            .select(F.col("value").alias("line"),
                    F.col("_metadata.file_path").alias("log_path"),
                    F.col("_metadata.file_modification_time").alias("ingested_at"),
                    F.monotonically_increasing_id().alias("_order")))
    in_file = Window.partitionBy("log_path").orderBy("_order")
    return text.select(
        "log_path",
        F.regexp_extract("log_path", r"eventlog_v2_([^/]+)/", 1).alias("app_id"),
        F.row_number().over(in_file).cast("long").alias("line_no"),
        "line", "ingested_at")


# Put after a line, with the line's length, to see whether its JSON ends where the line does.
_END_MARK = "_end"


def _elements(schema: T.StructType) -> Column:
    """The line's JSON in ``_events``, as the first of two array elements; the second is a mark.

    Only a line that is one whole JSON value leaves exactly these two. Text after it, a
    second event or a stray bracket leaves more elements or hides the mark.
    """
    marked = T.StructType([*schema.fields, T.StructField(_END_MARK, T.IntegerType())])
    mark = F.concat(F.lit(f',{{"{_END_MARK}":'), F.octet_length("line"), F.lit("}]"))
    return F.struct(F.from_json(F.concat(F.lit("["), "line", mark), T.ArrayType(marked)).alias("_events"),
                    F.octet_length("line").alias("_length"))


def _is_whole() -> Column:
    mark = F.get("_events", F.lit(1))[_END_MARK]
    return (F.size("_events") == 2) & F.coalesce(mark == F.col("_length"), F.lit(False))


def _parsed(lines: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """Parse each line once into column ``ev``; only lines that are one JSON object count.

    The parse goes through ``inline`` so that filters on its fields stay above it;
    otherwise the optimizer pushes them below the projection and every line is parsed
    once per filter.
    """
    fields = [f.name for f in schema.fields]
    flat = lines.select(*keep, F.inline(F.array(_elements(schema))))
    event = F.col("_events")[0]
    return (flat.where(_is_whole())
            .select(*keep, F.struct(*[event[f].alias(f) for f in fields]).alias("ev")))


def events_of(lines: DataFrame, *kinds: str) -> DataFrame:
    """Lines of the given event kinds, parsed once with their declared schemas into ``ev``.

    Several kinds are read in one pass, with the fields of all of them. A line counts
    when its parsed ``Event`` equals a name, which only a JSON string can. Accepts raw
    event lines or an ingested events table, whose parsed columns are used. Keeps ``app_id``, ``log_path``, ``line_no`` and
    ``ingested_at`` where present; copies are removed by the callers on the
    parsed values.
    """
    keep = [c for c in ("app_id", "log_path", "line_no", "ingested_at") if c in lines.columns]
    fields = _fields_of(*kinds)
    if set(kinds) <= set(lines.columns):
        # Parsed when they were ingested: Parquet reads only the fields that are used.
        stored = [F.coalesce(*[F.col(kind)[name] for kind in kinds if name in EVENT_SCHEMAS[kind].names])
                  .alias(name) for name in fields.names]
        return lines.where(F.col("event").isin(*kinds)).select(*keep, F.struct(*stored).alias("ev"))
    if "event" in lines.columns:
        # An ingested events table names each line's event: an equality filter
        # the Parquet reader can use, instead of a substring search per line.
        narrowed = lines.where(F.col("event").isin(*kinds))
    else:
        narrowed = lines.where(reduce(Column.__or__, [F.col("line").contains(kind) for kind in kinds]))
    return _parsed(narrowed, fields, keep).where(F.col("ev.Event").isin(*kinds))


def _fields_of(*kinds: str) -> T.StructType:
    """The declared fields of all the given event kinds; a name means the same in each."""
    return T.StructType(list({field.name: field for kind in kinds for field in EVENT_SCHEMAS[kind].fields}.values()))


def _with_envelope(lines: DataFrame) -> DataFrame:
    return events_of_any_kind(lines, ENVELOPE_SCHEMA,
                              ["app_id", "log_path", "line_no", "line", "ingested_at"])


def events_of_any_kind(lines: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """Every line with its parsed fields in ``ev`` and whether it is an event in ``_valid``.

    An event is one JSON object whose ``Event`` is a string. The first field of
    ``schema`` must be ``Event``.
    """
    as_written = _struct(("Event", T.VariantType()), *((f.name, f.dataType) for f in schema.fields[1:]))
    parsed = lines.select(*keep, F.inline(F.array(_elements(as_written))))
    event = F.get("_events", F.lit(0))
    valid = _is_whole() & (F.schema_of_variant(event["Event"]) == "STRING")
    name = F.try_variant_get(event["Event"], "$", "string").alias("Event")
    fields = [event[f.name].alias(f.name) for f in schema.fields[1:]]
    return parsed.select(*keep, F.coalesce(valid, F.lit(False)).alias("_valid"),
                         F.struct(name, *fields).alias("ev"))


def first_per_key(events: DataFrame, *keys: str) -> DataFrame:
    """One event per application and key fields of ``ev``: the first by log file and line.

    Copies of a line are equal in both, and two different lines with one key also leave
    a single row.
    """
    order = Window.partitionBy("app_id", *(F.col(f"ev.{k}") for k in keys)).orderBy("log_path", "line_no")
    return events.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")


def event_time(ev: str = "ev") -> Column:
    """When an event happened, in epoch milliseconds: the first of its times that is set.

    A task that has only started is logged with a finish time of 0, so 0 counts as not set.
    """
    times = ("Timestamp", "`Submission Time`", "`Completion Time`",
             "`Task Info`.`Finish Time`", "`Task Info`.`Launch Time`")
    return F.coalesce(*[F.nullif(F.col(f"{ev}.{t}"), F.lit(0)) for t in times])


def lines_with_event_time(lines: DataFrame) -> DataFrame:
    """Every line, valid or not, with ``valid`` and (for valid lines) ``event_time``."""
    return (_with_envelope(lines)
            .select("app_id", "log_path", "line_no", "ingested_at",
                    F.col("_valid").alias("valid"),
                    F.when(F.col("_valid"), event_time()).alias("event_time")))


def envelopes(lines: DataFrame) -> DataFrame:
    """Every valid line with its event name and time; copies are not removed.

    ``event_time`` is the event's own ``Timestamp``, ``Submission Time``,
    ``Completion Time``, ``Task Info.Finish Time`` or ``Task Info.Launch Time``,
    the first that is present and not 0, in epoch milliseconds.
    """
    return (_with_envelope(lines).where(F.col("_valid"))
            .select("app_id", "log_path", "line_no",
                    F.col("ev.Event").alias("event"), event_time().alias("event_time"),
                    "line", "ingested_at"))


def parsed_events(lines: DataFrame) -> DataFrame:
    """``envelopes`` plus one column per event kind, named like it, with its declared fields.

    The column of an event's own kind is filled and the others are NULL; events of kinds
    without a declared schema have only their name, time and text. A field whose value has
    another type than declared is NULL.
    """
    keep = ["app_id", "log_path", "line_no", "line", "ingested_at"]
    parsed = events_of_any_kind(lines, _fields_of(*EVENT_SCHEMAS), keep).where(F.col("_valid"))
    kinds = [F.when(F.col("ev.Event") == kind, F.struct(*[F.col("ev")[name].alias(name) for name in schema.names]))
             .alias(kind) for kind, schema in EVENT_SCHEMAS.items()]
    return parsed.select(*keep, F.col("ev.Event").alias("event"), event_time().alias("event_time"), *kinds)


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not valid events, with their location and text."""
    return (_with_envelope(lines).where(~F.col("_valid"))
            .select("app_id", "log_path", "line_no", "line", "ingested_at"))


def _ns_to_ms(column: Column) -> Column:
    """Nanoseconds to whole milliseconds, truncated; missing is 0.

    Divides as decimal so large values lose no precision.
    """
    exact = F.coalesce(column, F.lit(0)).cast("decimal(20,0)") / F.lit(1_000_000)
    return exact.cast("long")


def _z(column: Column) -> Column:
    return F.coalesce(column, F.lit(0)).cast("long")


COUNTERS = [
    "executorRunTime", "executorCpuTime", "executorDeserializeTime",
    "executorDeserializeCpuTime", "resultSerializationTime", "jvmGCTime", "resultSize",
    "diskBytesSpilled", "memoryBytesSpilled", "peakExecutionMemory", "recordsRead",
    "bytesRead", "recordsWritten", "bytesWritten", "shuffleFetchWaitTime",
    "shuffleTotalBytesRead", "shuffleTotalBlocksFetched", "shuffleLocalBlocksFetched",
    "shuffleRemoteBlocksFetched", "shuffleLocalBytesRead", "shuffleRemoteBytesRead",
    "shuffleRemoteBytesReadToDisk", "shuffleRecordsRead", "shuffleWriteTime",
    "shuffleBytesWritten", "shuffleRecordsWritten",
]


def counter_columns(m: Column) -> list[Column]:
    """The 26 task counters from a parsed ``Task Metrics`` struct."""
    sr = m["Shuffle Read Metrics"]
    sw = m["Shuffle Write Metrics"]
    inp = m["Input Metrics"]
    out = m["Output Metrics"]
    values = {
        "executorRunTime": _z(m["Executor Run Time"]),
        "executorCpuTime": _ns_to_ms(m["Executor CPU Time"]),
        "executorDeserializeTime": _z(m["Executor Deserialize Time"]),
        "executorDeserializeCpuTime": _ns_to_ms(m["Executor Deserialize CPU Time"]),
        "resultSerializationTime": _z(m["Result Serialization Time"]),
        "jvmGCTime": _z(m["JVM GC Time"]),
        "resultSize": _z(m["Result Size"]),
        "diskBytesSpilled": _z(m["Disk Bytes Spilled"]),
        "memoryBytesSpilled": _z(m["Memory Bytes Spilled"]),
        "peakExecutionMemory": _z(m["Peak Execution Memory"]),
        "recordsRead": _z(inp["Records Read"]),
        "bytesRead": _z(inp["Bytes Read"]),
        "recordsWritten": _z(out["Records Written"]),
        "bytesWritten": _z(out["Bytes Written"]),
        "shuffleFetchWaitTime": _z(sr["Fetch Wait Time"]),
        "shuffleTotalBytesRead": _z(sr["Local Bytes Read"]) + _z(sr["Remote Bytes Read"]),
        "shuffleTotalBlocksFetched": (_z(sr["Local Blocks Fetched"])
                                      + _z(sr["Remote Blocks Fetched"])),
        "shuffleLocalBlocksFetched": _z(sr["Local Blocks Fetched"]),
        "shuffleRemoteBlocksFetched": _z(sr["Remote Blocks Fetched"]),
        "shuffleLocalBytesRead": _z(sr["Local Bytes Read"]),
        "shuffleRemoteBytesRead": _z(sr["Remote Bytes Read"]),
        "shuffleRemoteBytesReadToDisk": _z(sr["Remote Bytes Read To Disk"]),
        "shuffleRecordsRead": _z(sr["Total Records Read"]),
        "shuffleWriteTime": _ns_to_ms(sw["Shuffle Write Time"]),
        "shuffleBytesWritten": _z(sw["Shuffle Bytes Written"]),
        "shuffleRecordsWritten": _z(sw["Shuffle Records Written"]),
    }
    return [values[name].alias(name) for name in COUNTERS]


def task_end_columns(ev: DataFrame, *more: str) -> DataFrame:
    """Flatten parsed TaskEnd events (from ``events_of``) into task columns, and keep ``more``.

    Columns: appId, taskId, stageId, stageAttemptId, index, launchTime,
    finishTime, executorId, host, locality, speculative, gettingResultAt, reason
    and the 26 counters.
    """
    info = F.col("ev.`Task Info`")
    return ev.select(
        *more, F.col("app_id").alias("appId"),
        info["Task ID"].alias("taskId"),
        F.col("ev.`Stage ID`").alias("stageId"),
        F.col("ev.`Stage Attempt ID`").alias("stageAttemptId"),
        info["Index"].alias("index"),
        info["Launch Time"].alias("launchTime"),
        info["Finish Time"].alias("finishTime"),
        info["Executor ID"].alias("executorId"),
        info["Host"].alias("host"),
        info["Locality"].alias("locality"),
        info["Speculative"].alias("speculative"),
        info["Getting Result Time"].alias("gettingResultAt"),
        F.col("ev.`Task End Reason`.Reason").alias("reason"),
        *counter_columns(F.col("ev.`Task Metrics`")))


def task_ends(lines: DataFrame) -> DataFrame:
    """One row per TaskEnd key (app, stage, stage attempt, task), flattened."""
    return task_end_columns(first_per_key(events_of(lines, TASK_END), *TASK_KEY))


def job_start_columns(ev: DataFrame, *more: str) -> DataFrame:
    """Flatten parsed JobStart events: appId, jobId, jobGroup, submissionTime,
    stageIds, stageInfos, and keep ``more``."""
    return ev.select(
        *more,
        F.col("app_id").alias("appId"),
        F.col("ev.`Job ID`").alias("jobId"),
        F.col("ev.Properties")["spark.jobGroup.id"].alias("jobGroup"),
        F.col("ev.`Submission Time`").alias("submissionTime"),
        F.col("ev.`Stage IDs`").alias("stageIds"),
        F.col("ev.`Stage Infos`").alias("stageInfos"))


def job_starts(lines: DataFrame) -> DataFrame:
    """One row per started job (app, job)."""
    return (job_start_columns(first_per_key(events_of(lines, JOB_START), "`Job ID`"))
            .where(F.col("jobId").isNotNull()))


def job_end_columns(ev: DataFrame, *more: str) -> DataFrame:
    """Flatten parsed JobEnd events: appId, jobId, completionTime, result, message, and keep ``more``."""
    return ev.select(
        *more,
        F.col("app_id").alias("appId"),
        F.col("ev.`Job ID`").alias("jobId"),
        F.col("ev.`Completion Time`").alias("completionTime"),
        F.col("ev.`Job Result`.Result").alias("result"),
        F.col("ev.`Job Result`.Exception.Message").alias("message"))


def job_ends(lines: DataFrame) -> DataFrame:
    """One row per ended job (app, job)."""
    return (job_end_columns(first_per_key(events_of(lines, JOB_END), "`Job ID`"))
            .where(F.col("jobId").isNotNull()))


def stage_completions(lines: DataFrame) -> DataFrame:
    """One row per completed stage attempt (app, stage, attempt)."""
    ev = first_per_key(events_of(lines, STAGE_COMPLETED), *STAGE_KEY)
    info = F.col("ev.`Stage Info`")
    return (ev.select(
        F.col("app_id").alias("appId"),
        info["Stage ID"].alias("stageId"),
        info["Stage Attempt ID"].alias("stageAttemptId"),
        info["Stage Name"].alias("name"),
        info["Submission Time"].alias("submissionTime"),
        info["Completion Time"].alias("completionTime"),
        info["Number of Tasks"].alias("numTasks"),
        info["Failure Reason"].alias("failureReason"))
        .where(F.col("stageId").isNotNull()))


def stage_submissions(lines: DataFrame) -> DataFrame:
    """One row per distinct StageSubmitted (app, stage, attempt)."""
    ev = events_of(lines, STAGE_SUBMITTED)
    info = F.col("ev.`Stage Info`")
    return (ev.select(
        F.col("app_id").alias("appId"),
        info["Stage ID"].alias("stageId"),
        info["Stage Attempt ID"].alias("stageAttemptId"))
        .where(F.col("stageId").isNotNull())
        .distinct())


def app_starts(lines: DataFrame) -> DataFrame:
    """ApplicationStart per log application: appId, appName, user, startTime."""
    ev = events_of(lines, APP_START)
    return (ev.groupBy(F.col("app_id").alias("appId"))
            .agg(F.min_by(F.struct(F.col("ev.`App Name`").alias("appName"),
                                   F.col("ev.User").alias("user"),
                                   F.col("ev.Timestamp").alias("startTime")),
                          F.struct("log_path", "line_no")).alias("s"))
            .select("appId", "s.*"))


def app_ends(lines: DataFrame) -> DataFrame:
    """ApplicationEnd per log application: appId, endTime."""
    ev = events_of(lines, APP_END)
    return (ev.groupBy(F.col("app_id").alias("appId"))
            .agg(F.max(F.col("ev.Timestamp")).alias("endTime")))


def log_starts(lines: DataFrame) -> DataFrame:
    """LogStart per log application: appId, sparkVersion."""
    ev = events_of(lines, LOG_START)
    return (ev.groupBy(F.col("app_id").alias("appId"))
            .agg(F.min_by(F.col("ev.`Spark Version`"),
                          F.struct("log_path", "line_no")).alias("sparkVersion")))


def stage_job_map(jobs: DataFrame) -> DataFrame:
    """For each (app, stage) listed by a job: the lowest such job and its group.

    A stage may be listed by several jobs (shared shuffle stages); taking the
    lowest job keeps one row per stage, so joins do not multiply rows.
    """
    listed = jobs.select("appId", "jobId", "jobGroup",
                         F.explode("stageIds").alias("stageId"))
    return (listed.groupBy("appId", "stageId")
            .agg(F.min(F.struct("jobId", "jobGroup")).alias("j"))
            .select("appId", "stageId", F.col("j.jobId").alias("jobId"),
                    F.col("j.jobGroup").alias("jobGroup")))
