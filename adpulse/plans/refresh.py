"""The gated daily refresh and its resumable form.

Steps, in order:

1. ``clean``            - delivered rows -> ``staging``
2. ``staging_gate``     - gate 1 over ``staging``
3. ``staged_logs``      - ``staging`` -> ``staged_logs``
4. ``campaign_metrics`` - ``staged_logs`` -> ``campaign_metrics``
5. ``contract_gate``    - gate 2 over ``staged_logs``
6. ``enriched_logs``    - ``staging`` -> ``enriched_logs``
7. ``segment_metrics``  - ``enriched_logs`` -> ``segment_metrics``

A gate runs after the tables before it are written; when it fails every
later step is skipped and the earlier tables stay written.  Each step reads
its input from the table the previous step wrote, so nothing is computed
twice and lineage stays short.  Tables are replaced through the versioned
store, so a table's previous version stays readable until the replacement
is complete.

The resumable form records every finished step durably in a step log.  A
restarted run reuses the recorded steps (status ``reused``, same rows and
table version) and carries on from the first step without a record.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.rates import exact_sum
from adpulse.operators import quality as q
from adpulse.operators import rollups
from adpulse.operators.cleaning import clean_ad_logs as clean
from adpulse.plans.common import store, tables, write_staging
from adpulse.plans.quality import quarantine_reason
from adpulse.plans.sql_fragments import CLEANED
from adpulse.schema import DELIVERED_COLUMNS, MEASURES
from adpulse.sources.store import TableStore, Version

log = logging.getLogger("adpulse")

STEPS = (
    "clean",
    "staging_gate",
    "staged_logs",
    "campaign_metrics",
    "contract_gate",
    "enriched_logs",
    "segment_metrics",
)
TABLE_OF_STEP = {
    "clean": "staging",
    "staged_logs": "staged_logs",
    "campaign_metrics": "campaign_metrics",
    "enriched_logs": "enriched_logs",
    "segment_metrics": "segment_metrics",
}
GATES = {"staging_gate": q.STAGING_CHECKS, "contract_gate": q.CONTRACT_CHECKS}

STEP_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("rows", T.LongType(), True),
    ]
)


class RefreshStopped(RuntimeError):
    """Raised when a run is stopped on purpose after a step (used to rehearse restarts)."""


@dataclass
class RefreshResult:
    steps: list = field(default_factory=list)  # (step, status, rows)
    reports: dict = field(default_factory=dict)  # gate -> GateResult
    tables: dict = field(default_factory=dict)  # table -> Version

    def step_report(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.steps, STEP_SCHEMA)

    def check_reports(self, spark: SparkSession) -> dict:
        return {gate: result.report(spark) for gate, result in self.reports.items()}


def _step_log_table(run_id: str) -> str:
    return f"_refresh_steps/{run_id}"


def _recorded_steps(st: TableStore, run_id: str | None) -> dict:
    if not run_id:
        return {}
    done = {}
    for batch in st.batches(_step_log_table(run_id)):
        note = json.loads(batch.note)
        done[note["step"]] = note
    return done


def _record(st: TableStore, run_id: str | None, note: dict, spark: SparkSession) -> None:
    if not run_id:
        return
    marker = spark.createDataFrame([(note["step"],)], "step string")
    st.append(_step_log_table(run_id), marker, note)


def refresh(
    spark: SparkSession,
    ad_logs: DataFrame,
    st: TableStore,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> RefreshResult:
    """Run the seven steps over ``ad_logs`` into store ``st``.

    With ``run_id`` every finished step is recorded, and a second call with
    the same ``run_id`` resumes: recorded steps are reused, not redone.
    ``stop_after`` names a step after which the run stops with
    :class:`RefreshStopped`, as a crash there would.
    """
    result = RefreshResult()
    recorded = _recorded_steps(st, run_id)
    stopped = False

    def table_df(name: str) -> DataFrame:
        return st.read_version(result.tables[name])

    for step in STEPS:
        if stopped:
            result.steps.append((step, "skipped", None))
            continue
        if step in recorded:
            note = recorded[step]
            if step in GATES:
                rows = tuple(tuple(r) for r in note["report"])
                result.reports[step] = q.GateResult(rows, note["status"] == "done")
                status = "reused" if note["status"] == "done" else "failed"
                stopped = note["status"] != "done"
            else:
                result.tables[TABLE_OF_STEP[step]] = Version(
                    TABLE_OF_STEP[step], note["version"], note["path"], note["rows"], schema_json=note["schema_json"]
                )
                status = "reused"
            result.steps.append((step, status, note["rows"]))
            continue

        if step == "clean":
            version, _ = write_staging(st, ad_logs, "staging")
        elif step == "staged_logs":
            version = st.replace("staged_logs", rollups.staged_logs(table_df("staging")))
        elif step == "campaign_metrics":
            version = st.replace("campaign_metrics", rollups.campaign_metrics(table_df("staged_logs")))
        elif step == "enriched_logs":
            version = st.replace("enriched_logs", rollups.enriched_logs(table_df("staging")))
        elif step == "segment_metrics":
            version = st.replace("segment_metrics", rollups.segment_metrics(table_df("enriched_logs")))
        else:
            source = "staging" if step == "staging_gate" else "staged_logs"
            gate = q.run_checks(table_df(source), GATES[step])
            result.reports[step] = gate
            status = "done" if gate.passed else "failed"
            result.steps.append((step, status, gate.failed_checks))
            _record(st, run_id, {"step": step, "status": status, "rows": gate.failed_checks, "report": [list(r) for r in gate.rows]}, spark)
            log.info("%s: %s (%d failing checks)", step, status, gate.failed_checks)
            stopped = not gate.passed
            if step == stop_after:
                raise RefreshStopped(step)
            continue

        result.tables[TABLE_OF_STEP[step]] = version
        result.steps.append((step, "done", version.rows))
        done = {"step": step, "status": "done", "rows": version.rows}
        _record(st, run_id, {**done, "version": version.version, "path": version.path, "schema_json": version.schema_json}, spark)
        log.info("%s: wrote %d rows to %s", step, version.rows, version.table)
        if step == stop_after:
            raise RefreshStopped(step)
    return result


def gated_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily entry point: rebuild the five tables, stopping at the first failed gate.

    Returns one row per step with its status and the rows it wrote (or the
    number of failing checks of a gate).
    """
    result = refresh(spark, tables(spark, source_dir).ad_logs, store(spark))
    return result.step_report(spark)


def resume_refresh(spark: SparkSession, source_dir: str, stop_after: str = "clean", run_id: str | None = None) -> DataFrame:
    """Restart a refresh that stopped after ``stop_after``, reusing what it completed.

    The first call rehearses the stop; the second resumes the same ``run_id``
    and finishes with the same tables as an uninterrupted run.
    """
    import uuid

    run_id = run_id or uuid.uuid4().hex
    st = store(spark)
    ad_logs = tables(spark, source_dir).ad_logs
    try:
        refresh(spark, ad_logs, st, run_id=run_id, stop_after=stop_after)
    except RefreshStopped:
        log.info("refresh %s stopped after %s; resuming", run_id, stop_after)
    return refresh(spark, ad_logs, st, run_id=run_id).step_report(spark)


def one_row_per_ad(ad_logs: DataFrame) -> DataFrame:
    """``ad_logs`` with ``reason``: why a row is set aside, or null for the row that its ad keeps.

    Rows that cleaning drops or that break a row-level contract have that reason.  Of the others each ad keeps the one
    that arrived last, ties by the higher export and then by the cleaned values; the rest are ``superseded``.
    """
    rest = [c for c in DELIVERED_COLUMNS if c not in ("received_at", "export_id")]
    reasoned = ad_logs.withColumns({"reason": quarantine_reason(ad_logs), "delivered": F.struct(*DELIVERED_COLUMNS)})
    rejected = reasoned.where("reason is not null").select("delivered.*", "reason")
    cleaned = clean(reasoned.where("reason is null"))
    best = Window.partitionBy("ad_id").orderBy(*[F.desc(c) for c in ("received_at", "export_id", *rest)], F.desc("delivered"))
    placed = cleaned.withColumn("place", F.row_number().over(best))
    return rejected.unionByName(placed.select("delivered.*", F.when(F.col("place") > 1, "superseded").alias("reason")))


def repair_and_refresh(spark: SparkSession, ad_logs: DataFrame, st: TableStore) -> RefreshResult:
    """Set bad and repeated rows aside in the table ``set_aside``, then refresh from what is left."""
    judged = st.read_version(st.replace("judged_ad_logs", one_row_per_ad(ad_logs)))
    st.replace("set_aside", judged.where("reason is not null"))
    return refresh(spark, judged.where("reason is null").drop("reason"), st)


def published_totals(st: TableStore, result: RefreshResult) -> DataFrame:
    """``table_name``, ``rows`` and the sum of each measure for every table that a refresh published."""
    totals = []
    for name, version in result.tables.items():
        table = st.read_version(version)
        # Rollups name some totals after the measure they sum.
        source = {m: next(c for c in (f"total_{m}", m) if c in table.columns) for m in MEASURES}
        sums = [exact_sum(c).alias(m) if m == "spent" else F.sum(c).alias(m) for m, c in source.items()]
        totals.append(table.agg(F.count(F.lit(1)).alias("rows"), *sums).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, totals)


def repaired_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily refresh over one good row per ad: both gates pass and all five tables are published.

    Returns each table's row count and measure totals.  The rows set aside are kept with their reason, and the gates'
    check reports are logged; a failed gate raises :class:`RefreshStopped`.
    """
    st = store(spark)
    result = repair_and_refresh(spark, tables(spark, source_dir).ad_logs, st)
    for gate, report in result.reports.items():
        log.info("%s: %s", gate, report.rows)
        if not report.passed:
            raise RefreshStopped(f"{gate}: {[r for r in report.rows if not r[3]]}")
    return published_totals(st, result)


# Reference SQL (DuckDB) of the step report, derived from the two gate queries: a gate's rows
# are its failing checks, a table step's rows its row count, and every step after a failed gate
# is skipped.
def _refresh_sql() -> str:
    from adpulse.plans.quality import CONTRACT_GATE_SQL, STAGING_GATE_SQL
    from adpulse.plans.sql_fragments import CLEANED, ENRICHED, STAGED

    g1 = f"(SELECT count(*) FILTER (WHERE NOT passed) FROM ({STAGING_GATE_SQL}))"
    g2 = f"(SELECT count(*) FILTER (WHERE NOT passed) FROM ({CONTRACT_GATE_SQL}))"
    counts = {
        "clean": f"(SELECT count(*) FROM ({CLEANED}))",
        "staging_gate": g1,
        "staged_logs": f"(SELECT count(*) FROM ({STAGED}))",
        "campaign_metrics": f"(SELECT count(DISTINCT xyz_campaign_id) + max(CASE WHEN xyz_campaign_id IS NULL THEN 1 ELSE 0 END) FROM ({STAGED}))",
        "contract_gate": g2,
        "enriched_logs": f"(SELECT count(*) FROM ({ENRICHED}))",
        "segment_metrics": f"(SELECT count(*) FROM (SELECT DISTINCT campaign_id, fb_campaign_id, age, gender, interest FROM ({ENRICHED})))",
    }
    rows = []
    for i, step in enumerate(STEPS):
        blocked = [g for g, j in (("g1", 1), ("g2", 4)) if i > j]
        cond = " OR ".join({"g1": f"{g1} > 0", "g2": f"({g1} > 0 OR {g2} > 0)"}[b] for b in blocked) or "FALSE"
        failed = {"staging_gate": f"{g1} > 0", "contract_gate": f"{g2} > 0"}.get(step, "FALSE")
        rows.append(
            f"SELECT '{step}' AS step, CASE WHEN {cond} THEN 'skipped' WHEN {failed} THEN 'failed' ELSE 'done' END AS status, "
            f"CASE WHEN {cond} THEN NULL ELSE CAST({counts[step]} AS BIGINT) END AS rows"
        )
    return " UNION ALL ".join(rows)


GATED_REFRESH_SQL = _refresh_sql()

# One cleaned row per ad from the rows that nothing is wrong with, and its totals in each table.
_RANKING = "received_at DESC, export_id DESC, " + ", ".join(f"{c} DESC NULLS LAST" for c in DELIVERED_COLUMNS if c not in ("received_at", "export_id"))
_GOOD = f"({CLEANED}) WHERE ad_id IS NOT NULL AND xyz_campaign_id IS NOT NULL AND fb_campaign_id IS NOT NULL AND age IS NOT NULL AND gender IN ('m', 'f')"
_KEPT = f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY {_RANKING}) AS place FROM {_GOOD}) WHERE place = 1"
_SUMS = ", ".join(f"CAST(sum(CAST({m} AS DECIMAL(28,6))) AS DOUBLE) AS {m}" if m == "spent" else f"CAST(sum({m}) AS BIGINT) AS {m}" for m in MEASURES)
_SEGMENT = "(xyz_campaign_id, fb_campaign_id, age, gender, interest)"
REPAIRED_REFRESH_SQL = f"WITH kept AS ({_KEPT}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count({rows}) AS rows, {_SUMS} FROM kept"
    for name, rows in (("staging", "*"), ("staged_logs", "*"), ("campaign_metrics", "DISTINCT xyz_campaign_id"), ("enriched_logs", "*"), ("segment_metrics", f"DISTINCT {_SEGMENT}"))
)
