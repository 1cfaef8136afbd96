"""The pipeline's jobs: parse bronze into the six silver tables, gate, and the daily run.

Silver tables are Parquet folders ``<silver_dir>/<table_name>``, or tables of the catalog when
``silver_dir`` is a :class:`scenelake.session.Schema`.

* :func:`parse_refresh` parses the whole bronze table once, stages the parsed rows
  in a written table (cutting the lineage, so six writes do not parse six times and a
  lost executor re-reads the stage instead of re-parsing), checks the circuit
  breaker, and replaces all six tables, empty ones included.
* :func:`merge_next_batch` parses only the bronze rows of the next ingestion run and
  replaces that run's partition in every table, so a batch processed again replaces
  its rows instead of adding them twice. :func:`merge_pending` catches up on many ingestion
  runs with one parse.
* :func:`run_gate` measures bronze and silver, reports every check, and fails when one
  failed.
* :func:`daily_run` chains ingest, parse and gate; a failed stage ends the run.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import takewhile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.operators import atoms, likeness, quality
from scenelake.operators.parse import parse_documents
from scenelake.operators.documents import documents, judged_view
from scenelake.operators.tables import goal_states_from, silver_tables_from_view
from scenelake.schemas import ENTITY_TABLES, GOAL_STATES, RUN_HISTORY, SILVER_TABLES
from scenelake.session import Schema, path_exists, remove_own_folder, spread, work_folder
from scenelake.streaming import bronze as bronze_stream

LOG = logging.getLogger(__name__)

TABLE_ORDER = ("scenarios", "lanelets", "obstacles", "obstacle_states", "planning_problems", "parse_failures")
BATCH_COLUMN = "batch"
STATE_TABLE = "_merge_state"
RUNS_AT_ONCE = 64  # ingestion runs that a catch-up merges with one parse


class DailyRunError(RuntimeError):
    """A stage of the scheduled job failed; ``log`` holds the outcome of every stage."""

    def __init__(self, stage: str, log: dict):
        super().__init__(f"{stage} failed: {log[stage]}")
        self.log = log


class ParseBreakerError(RuntimeError):
    """More than the allowed share of bronze documents was rejected."""

    def __init__(self, message: str, counts: dict):
        super().__init__(message)
        self.counts = counts


def table_path(silver_dir: str, name: str) -> str:
    return f"{silver_dir.rstrip('/')}/{name}"


def read_table(spark: SparkSession, silver_dir: str | Schema, name: str) -> DataFrame:
    """A silver table; an absent table reads as empty with its declared schema."""
    if isinstance(silver_dir, Schema):
        table = silver_dir.table(name)
        return spark.table(table) if spark.catalog.tableExists(table) else spark.createDataFrame([], SILVER_TABLES[name])
    path = table_path(silver_dir, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], SILVER_TABLES[name])
    return spark.read.schema(SILVER_TABLES[name]).parquet(path)


def table_counts(spark: SparkSession, silver_dir: str, names=TABLE_ORDER) -> dict[str, int]:
    """Row counts of the tables (Parquet counts come from file footers)."""
    return {name: read_table(spark, silver_dir, name).count() for name in names}


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The ``(table_name, rows)`` report of a job run."""
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def at_once(*writes: Callable[[], None]) -> None:
    """Run several writes side by side, so that small ones don't wait for each other's start.
    All have ended when this returns; the first error is raised then."""
    with ThreadPoolExecutor(len(writes)) as pool:
        for done in [pool.submit(write) for write in writes]:
            done.result()


def write_tables(tables: dict[str, DataFrame], silver_dir: str | Schema, names=TABLE_ORDER) -> None:
    """Replace the named silver tables, one full overwrite each (empty tables too)."""

    def write(name: str) -> None:
        writer = tables[name].write.mode("overwrite")
        if isinstance(silver_dir, Schema):
            writer.saveAsTable(silver_dir.table(name), format="parquet")
        else:
            writer.parquet(table_path(silver_dir, name))

    at_once(*(partial(write, name) for name in names))


def stage_parse(spark: SparkSession, bronze: DataFrame) -> tuple[DataFrame, str]:
    """Parse bronze once and write the judged, typed rows to a fresh staging folder."""
    stage = work_folder(spark, "parse-stage")
    # no silver table holds outlines
    judged_view(parse_documents(spread(bronze))).drop("outlines").write.parquet(stage)
    return spark.read.parquet(stage), stage


def parse_refresh(
    spark: SparkSession, bronze: DataFrame, silver_dir: str | Schema, breaker: float = quality.PARSE_BREAKER_RATE
) -> dict[str, int]:
    """Parse job: replace all six silver tables from the whole bronze frame.

    parse_failures is always written. When more than ``breaker`` of the documents are
    rejected (exactly that share, and empty input, pass), the entity tables are left as
    they were and :class:`ParseBreakerError` is raised. Returns the row count of each
    table after the run.
    """
    parsed, stage = stage_parse(spark, bronze)
    try:
        tables = silver_tables_from_view(parsed)
        total = parsed.agg(
            F.count("*").alias("documents"), F.count_if(F.col("error_code").isNotNull()).alias("failed")
        ).first()
        documents, failed = int(total["documents"]), int(total["failed"])
        write_tables(tables, silver_dir, ("parse_failures",))
        rate = failed / max(documents, 1)
        if rate > breaker:
            raise ParseBreakerError(
                f"{failed} of {documents} documents rejected ({rate:.1%}); entity tables not written",
                {"documents": documents, "parsed": documents - failed, "failed": failed},
            )
        write_tables(tables, silver_dir, ENTITY_TABLES)
    finally:
        remove_own_folder(spark, stage)
    return table_counts(spark, silver_dir)


def refresh_goal_states(spark: SparkSession, bronze: DataFrame, silver_dir: str) -> DataFrame:
    """Replace the table of all goals from the whole bronze frame; returns it as stored."""
    path = table_path(silver_dir, "goal_states")
    goal_states_from(documents(parse_documents(spread(bronze)))).write.mode("overwrite").parquet(path)
    return spark.read.schema(GOAL_STATES).parquet(path)


def refresh_atom_scenarios(spark: SparkSession, bronze: DataFrame, silver_dir: str) -> DataFrame:
    """Replace the table of atom scenarios from the latest copy of each bronze file; returns it as stored."""
    path = table_path(silver_dir, "atom_scenarios")
    docs = documents(parse_documents(spread(quality.bronze_latest_per_path(bronze))))
    atoms.atom_scenarios(docs).write.mode("overwrite").parquet(path)
    return spark.read.schema(atoms.ATOM_COLUMNS).parquet(path)


def atom_sequences(spark: SparkSession, found: DataFrame, gold_dir: str) -> DataFrame:
    """Store one row per atom scenario with all its frames, as the comparisons take them."""
    path = table_path(gold_dir, "atom_sequences")
    likeness.sequences(found).write.mode("overwrite").parquet(path)
    return spark.read.schema(likeness.ATOM).parquet(path)


def refresh_scenario_embeddings(spark: SparkSession, found: DataFrame, gold_dir: str) -> DataFrame:
    """Learn from a part of the atom scenarios, store the model as ``embedding_landmarks`` for later
    ones, log its quality on the other files, and replace the table of vectors."""
    sequences = atom_sequences(spark, found, gold_dir)
    model, path = table_path(gold_dir, "embedding_landmarks"), table_path(gold_dir, "scenario_embeddings")
    likeness.choose_landmarks(sequences).write.mode("overwrite").parquet(model)
    landmarks = spark.read.schema(likeness.ATOM).parquet(model)
    LOG.info("rank correlation of vectors on held-out files: %s", likeness.quality(sequences, landmarks))
    vectors = likeness.scenario_embeddings(sequences, landmarks)
    vectors.write.mode("overwrite").parquet(path)
    return spark.read.schema(vectors.schema).parquet(path)


# ---------------------------------------------------------------------------
# Incremental merge


def write_batch_tables(tables: dict[str, DataFrame], silver_dir: str, key: str) -> None:
    """Replace one batch's folder in every table. An empty frame leaves a readable file too, and
    clears what an earlier run of the batch wrote."""
    at_once(*(
        partial(df.write.mode("overwrite").parquet, f"{table_path(silver_dir, name)}/{BATCH_COLUMN}={key}") for name, df in tables.items()
    ))


def _last_merged(spark: SparkSession, silver_dir: str) -> dt.datetime | None:
    path = table_path(silver_dir, STATE_TABLE)
    if not path_exists(spark, path):
        return None
    row = spark.read.parquet(path).first()
    return row["last_ingestion_time"] if row else None


def _note_merged(spark: SparkSession, silver_dir: str, ingestion_time: dt.datetime) -> None:
    last = max(ingestion_time, _last_merged(spark, silver_dir) or ingestion_time)
    spark.createDataFrame([(last,)], "last_ingestion_time timestamp").write.mode("overwrite").parquet(
        table_path(silver_dir, STATE_TABLE)
    )


def _batch_key(ingestion_time: dt.datetime) -> str:
    return ingestion_time.strftime("%Y%m%dT%H%M%S%f")


def merge_batch(spark: SparkSession, bronze: DataFrame, silver_dir: str, ingestion_time: dt.datetime) -> None:
    """Parse the bronze rows of one ingestion run and replace that run's partition of
    every silver table; then record the run as the last one processed."""
    batch = bronze.where(F.col("ingestion_time") == F.lit(ingestion_time).cast("timestamp"))
    # One ingestion run is a bounded slice of bronze: it is kept in executor memory and
    # disk while its six tables are written, and recomputed from bronze if an executor
    # is lost.
    parsed = judged_view(parse_documents(spread(batch))).drop("outlines").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch_tables(silver_tables_from_view(parsed), silver_dir, _batch_key(ingestion_time))
    finally:
        parsed.unpersist()
    _note_merged(spark, silver_dir, ingestion_time)


def _pending(spark: SparkSession, bronze: DataFrame, silver_dir: str) -> DataFrame:
    """The times of bronze rows newer than the last ingestion run merged."""
    last = _last_merged(spark, silver_dir)
    pending = bronze.select("ingestion_time").where(F.col("ingestion_time").isNotNull())
    return pending if last is None else pending.where(F.col("ingestion_time") > F.lit(last).cast("timestamp"))


def merge_next_batch(spark: SparkSession, bronze: DataFrame, silver_dir: str) -> dt.datetime | None:
    """Process the oldest ingestion run newer than the last one merged; returns its time,
    or None when there is nothing new."""
    nxt = _pending(spark, bronze, silver_dir).agg(F.min("ingestion_time").alias("t")).first()["t"]
    if nxt is None:
        return None
    merge_batch(spark, bronze, silver_dir, nxt)
    return nxt


def merge_pending(spark: SparkSession, bronze: DataFrame, silver_dir: str, runs: int = RUNS_AT_ONCE) -> list[dt.datetime]:
    """Process the oldest ingestion runs newer than the last one merged, at most ``runs``, with one
    parse of their rows. Each replaces its own partition of every table, as in :func:`merge_batch`.
    Returns their times, oldest first."""
    oldest = _pending(spark, bronze, silver_dir).distinct().orderBy("ingestion_time").limit(runs)
    times = [r["ingestion_time"] for r in oldest.collect()]  # at most ``runs`` rows

    def begun(time: dt.datetime) -> bool:
        folders = (f"{table_path(silver_dir, name)}/{BATCH_COLUMN}={_batch_key(time)}" for name in TABLE_ORDER)
        return any(path_exists(spark, folder) for folder in folders)

    new = list(takewhile(lambda time: not begun(time), times))
    if not new:
        # A stopped merge has left rows of the oldest one. Alone, it also clears tables that it has no rows for.
        for time in times[:1]:
            merge_batch(spark, bronze, silver_dir, time)
        return times[:1]
    first, last = (F.lit(time).cast("timestamp") for time in (new[0], new[-1]))
    parsed, stage = stage_parse(spark, bronze.where(F.col("ingestion_time").between(first, last)))
    try:
        keys = spark.createDataFrame([(time, _batch_key(time)) for time in new], f"ingestion_time timestamp, {BATCH_COLUMN} string")
        # Rows of an ingestion run are brought together, so that it gets few files, but a large one is split.
        batches = parsed.join(F.broadcast(keys), "ingestion_time").hint("rebalance", BATCH_COLUMN)
        at_once(*(
            partial(
                df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet,
                table_path(silver_dir, name),
            )
            for name, df in silver_tables_from_view(batches, BATCH_COLUMN).items()
        ))
    finally:
        remove_own_folder(spark, stage)
    _note_merged(spark, silver_dir, new[-1])
    return new


# ---------------------------------------------------------------------------
# Gate and the scheduled run


def gate_checks(spark: SparkSession, bronze: DataFrame, silver_dir: str | Schema) -> tuple[dict, DataFrame]:
    """The gate's four metrics over a bronze frame and the stored silver tables, and its three
    check rows."""
    metrics = quality.quality_metrics(
        bronze, read_table(spark, silver_dir, "scenarios"), read_table(spark, silver_dir, "parse_failures")
    ).first()
    LOG.info("gate: %s", metrics)
    return metrics.asDict(), quality.gate_checks(spark.createDataFrame([metrics]))


def run_gate(spark: SparkSession, bronze: DataFrame, silver_dir: str | Schema) -> list[dict]:
    """Gate job: log the metrics, report all three checks, then raise
    :class:`quality.QualityGateError` if any failed."""
    return quality.enforce(gate_checks(spark, bronze, silver_dir)[1])


def daily_run(
    spark: SparkSession, landing_dir: str, bronze_dir: str | Schema, silver_dir: str | Schema, checkpoint_dir: str
) -> dict:
    """The scheduled job: ingest new landing files, parse all bronze, gate.

    Each stage starts only when the one before succeeded; a failed stage is recorded
    and ends the run with :class:`DailyRunError`. Every stage's counts are logged. Returns the
    outcome of every stage, the gate's metrics and its check rows.
    """
    log: dict = {"ingest": None, "parse": None, "gate": None, "metrics": None, "checks": None}
    try:
        log["ingest"] = bronze_stream.ingest(spark, landing_dir, bronze_dir, checkpoint_dir)
    except Exception as exc:
        log["ingest"] = exc
        raise DailyRunError("ingest", log) from exc
    LOG.info("ingest: %s", log["ingest"])
    bronze = bronze_stream.read_bronze(spark, bronze_dir)
    try:
        log["parse"] = parse_refresh(spark, bronze, silver_dir)
    except Exception as exc:
        log["parse"] = exc
        raise DailyRunError("parse", log) from exc
    LOG.info("parse: %s", log["parse"])
    try:
        log["metrics"], checks = gate_checks(spark, bronze, silver_dir)
        log["checks"] = quality.enforce(checks)
        log["gate"] = "passed"
    except quality.QualityGateError as exc:
        log["checks"] = exc.checks
        log["gate"] = exc
        LOG.error("gate: %s", log["checks"])
        raise DailyRunError("gate", log) from exc
    LOG.info("gate: %s", log["checks"])
    return log


# ---------------------------------------------------------------------------
# Run history


def history_rows(log: dict) -> list[tuple]:
    """What each stage of a run reported, from the run's log, as rows of RUN_HISTORY without the
    run's time."""
    ingest, parse, metrics = log["ingest"], log["parse"], log["metrics"]
    skipped = ("skipped", *[None] * 5)
    rows = [("ingest", "failed", *[None] * 5) if isinstance(ingest, Exception) else ("ingest", "succeeded", ingest["bronze_rows"], *[None] * 4)]
    if isinstance(parse, ParseBreakerError):
        rows.append(("parse", "failed", *(parse.counts[k] for k in ("documents", "parsed", "failed")), None, None))
    elif isinstance(parse, Exception):
        rows.append(("parse", "failed", *[None] * 5))
    elif parse is None:
        rows.append(("parse", *skipped))
    else:
        rows.append(("parse", "succeeded", parse["scenarios"] + parse["parse_failures"], parse["scenarios"], parse["parse_failures"], None, None))
    if metrics is None:
        rows.append(("gate", *skipped))
    else:
        failed = sorted(c["check"] for c in log["checks"] if not c["passed"])
        counts = (metrics[k] for k in ("bronze_rows", "silver_scenarios", "parse_failures", "distinct_files"))
        rows.append(("gate", "failed" if failed else "succeeded", *counts, failed))
    return rows


def recorded_run(spark: SparkSession, history_dir: str, run_time: dt.datetime, *folders: str | Schema) -> dict:
    """A :func:`daily_run` over ``folders`` that appends one row per stage to the run history,
    also when a stage fails; the failure is raised afterwards."""
    error = None
    try:
        log = daily_run(spark, *folders)
    except DailyRunError as failure:
        log, error = failure.log, failure
    rows = [(run_time, *row) for row in history_rows(log)]
    spark.createDataFrame(rows, RUN_HISTORY).coalesce(1).write.mode("append").parquet(history_dir)
    if error:
        raise error
    return log


def run_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """One row per run and stage: its status and what it counted."""
    return spark.read.schema(RUN_HISTORY).parquet(history_dir)
