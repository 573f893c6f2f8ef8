"""Batch scoring of requests with a language-model scorer the user supplies.

The scorer is a factory: called once per partition on an executor, it
returns a callable that takes one request (a dict with the wire body and the
request columns) and returns the reply text, raising on failure.  Requests
are spread over ``partitions`` tasks, which also caps the number of
concurrent calls.  Calls are costly and not repeatable, so each task takes few
requests and saves their replies as soon as it ends.  A run that fails loses only
the replies of tasks that had not ended, and a restart sends only the requests
that still lack an answer.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from labelscore.storage import scratch_path, ship_package

ScorerFactory = Callable[[], Callable[[dict], str]]

REPLY_OUTPUT_SCHEMA_COLUMNS = (
    "reply_id", "run_id", "case_id", "clinic_id", "model", "attempt",
    "requested_at", "received_at", "reply", "error", "latency_ms",
)


def wire_messages(requests: DataFrame) -> DataFrame:
    """Request body of the ``messages`` backend: role/content messages,
    temperature and a JSON-object response format."""
    msgs = F.zip_with("roles", "texts", lambda r, t: F.struct(r.alias("role"), t.alias("content")))
    body = F.struct(
        F.col("model").alias("model"), F.col("temperature").alias("temperature"), msgs.alias("messages"),
        F.when(F.col("json_mode"), F.struct(F.lit("json_object").alias("type"))).alias("response_format"),
    )
    return requests.withColumn("wire", F.to_json(body))


def wire_parts(requests: DataFrame) -> DataFrame:
    """Request body of the ``parts`` backend: role/parts contents and a
    generation config asking for JSON."""
    contents = F.zip_with("roles", "texts", lambda r, t: F.struct(r.alias("role"), F.array(t).alias("parts")))
    config = F.struct(
        F.col("temperature").alias("temperature"),
        F.when(F.col("json_mode"), F.lit("application/json")).alias("response_mime_type"),
    )
    return requests.withColumn("wire", F.to_json(F.struct(F.col("model").alias("model"), contents.alias("contents"), config.alias("generation_config"))))


def with_wire(requests: DataFrame) -> DataFrame:
    """Wire body by each request's backend."""
    a = wire_messages(requests).withColumnRenamed("wire", "_m")
    b = wire_parts(a).withColumnRenamed("wire", "_p")
    return b.withColumn("wire", F.when(F.col("backend") == "parts", F.col("_p")).otherwise(F.col("_m"))).drop("_m", "_p")


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _score_partitions(factory: ScorerFactory, context: list[str]):
    def run(batches):
        scorer = None
        for pdf in batches:
            if scorer is None:
                scorer = factory()
            out = []
            for rec in pdf.to_dict("records"):
                requested = _now()
                t0 = time.monotonic()
                try:
                    reply, error = scorer(rec), None
                    received = _now()
                    latency = int((time.monotonic() - t0) * 1000)
                except Exception as exc:
                    reply, error, received, latency = None, f"{type(exc).__name__}: {exc}", None, None
                out.append({
                    "run_id": rec["run_id"], "case_id": rec["case_id"], "clinic_id": rec["clinic_id"], "model": rec["model"],
                    "attempt": int(rec["attempt"]), "requested_at": requested, "received_at": received,
                    "reply": reply, "error": error, "latency_ms": latency,
                })
            yield pd.DataFrame(out, columns=["run_id", "case_id", "clinic_id", "model", "attempt", "requested_at", "received_at", "reply", "error", "latency_ms"])

    return run


def score_requests(requests: DataFrame, factory: ScorerFactory, partitions: int | None = None, attempt: int = 1) -> DataFrame:
    """Call the scorer once per request: one row per request with the reply
    or the error, timings, and a ``reply_id`` derived from run, case and
    attempt.

    ``requests`` needs ``run_id, case_id, backend, model, temperature,
    json_mode, roles, texts``; other columns reach the scorer as context.
    Only the columns the scorer sees cross into Python.  ``partitions`` is the
    number of tasks.  By default there is one for each core: more would not call
    the scorer more often at once, but leave many small files behind."""
    ship_package(requests.sparkSession)
    # dealt out before the bodies are built, as a saved wave is read by a single task
    tasks = partitions or requests.sparkSession.sparkContext.defaultParallelism
    req = with_wire(requests.repartition(tasks, "run_id", "case_id"))
    if "attempt" not in req.columns:
        req = req.withColumn("attempt", F.lit(attempt).cast("int"))
    if "clinic_id" not in req.columns:
        req = req.withColumn("clinic_id", F.lit(None).cast("string"))
    context = [c for c in req.columns if c not in ("roles", "texts")]
    sent = req.select(*context, "roles", "texts")
    out_schema = f"run_id string, case_id string, clinic_id {dict(req.dtypes)['clinic_id']}, model string, attempt int, requested_at timestamp_ntz, received_at timestamp_ntz, reply string, error string, latency_ms int"
    scored = sent.mapInPandas(_score_partitions(factory, context), out_schema)
    return scored.select(
        F.xxhash64("run_id", "case_id", "attempt").alias("reply_id"),
        "run_id", "case_id", "clinic_id", "model", "attempt", "requested_at", "received_at", "reply", "error", "latency_ms",
    )


def pending_requests(requests: DataFrame, saved_replies: DataFrame | None) -> DataFrame:
    """Requests whose (run, case) has no answered reply saved yet, each with
    the attempt that follows its last one."""
    if saved_replies is None:
        return requests.withColumn("attempt", F.lit(1))
    answered = F.count_if(F.col("error").isNull() & F.col("reply").isNotNull())
    tried = saved_replies.groupBy("run_id", "case_id").agg(F.max("attempt").alias("_last"), answered.alias("_answered"))
    rest = requests.join(tried, ["run_id", "case_id"], "left").filter(F.coalesce("_answered", F.lit(0)) == 0)
    return rest.withColumn("attempt", (F.coalesce("_last", F.lit(0)) + 1).cast("int")).drop("_last", "_answered")


def send_in_waves(requests: DataFrame, factory: ScorerFactory, output: str, partitions: int | None = None, wave: int = 10_000) -> None:
    """Score ``requests`` and append the replies to ``output``, so that about ``wave`` requests are unsaved at a time.

    One job sends them all, and each of its tasks saves its replies as soon as it
    ends.  When ``partitions`` caps the calls at once, each wave is a job of its own
    with that many tasks: a single job would keep all cores calling."""
    spark = requests.sparkSession
    waves = -(-requests.count() // wave)
    if not waves:
        return
    if not partitions:
        save_by_task(score_requests(requests, factory, waves * spark.sparkContext.defaultParallelism), output)
        return
    held = scratch_path(spark, "requests")
    number = F.pmod(F.xxhash64("run_id", "case_id"), F.lit(waves)).cast("int")
    requests.withColumn("wave", number).repartition(waves, "wave").write.partitionBy("wave").parquet(held)
    ready = spark.read.schema(StructType([*requests.schema, StructField("wave", IntegerType())])).parquet(held)
    for i in range(waves):
        save_by_task(score_requests(ready.filter(F.col("wave") == i).drop("wave"), factory, partitions), output)


def save_by_task(scored: DataFrame, output: str) -> None:
    """Append to ``output``, where each task's file appears when the task ends and
    stays if the job fails later.  By default files appear when all tasks are done."""
    scored.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(output)


def score_and_save(requests: DataFrame, factory: ScorerFactory, output: str, partitions: int | None = None, wave: int = 10_000) -> DataFrame:
    """Score the pending requests, append their replies to ``output`` and
    return everything saved there.  Re-running it calls the scorer only for
    requests still unanswered."""
    spark = requests.sparkSession
    send_in_waves(pending_requests(requests, saved_replies(spark, output)), factory, output, partitions, wave)
    found = saved_replies(spark, output)
    return score_requests(requests.limit(0), factory, 1) if found is None else found


def saved_replies(spark, path: str) -> DataFrame | None:
    """The replies saved in ``path``; None before the first.  A run that failed in
    its first wave leaves a folder without replies."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    return spark.read.parquet(path) if any(f.endswith(".parquet") for f in files) else None


def failed_cases(parsed_replies: DataFrame) -> DataFrame:
    """(run, case) whose requests all failed or were rejected as a whole,
    with the next attempt number."""
    return parsed_replies.groupBy("run_id", "case_id").agg(
        F.count_if("used").alias("_used"), (F.max("attempt") + 1).cast("int").alias("attempt")
    ).filter(F.col("_used") == 0).drop("_used")
