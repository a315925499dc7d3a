"""Plan properties on the real tables: filters reach the scan, only needed
columns are read, no Python evaluation and no cartesian products."""

from __future__ import annotations

import os

import pytest

from txlens.plans import analyses, exports, maintenance, outcomes, outlook, reports

JOB_MODULES = (analyses, reports, maintenance, outcomes, outlook)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def all_jobs():
    out = []
    for m in JOB_MODULES:
        for name in dir(m):
            f = getattr(m, name)
            if callable(f) and getattr(f, "__module__", "") == m.__name__ and not name.startswith("_"):
                out.append((name, f))
    return out


LAZY = [(n, f) for n, f in all_jobs() if n not in {
    "ingest_transactions", "load_users", "hourly_metrics", "snapshot_tables", "apply_transaction_updates",
    "update_user_stats", "ingest_transaction_batch", "apply_retention", "cascade_delete_users",
    "bottleneck_report", "automation_impact", "predict_failures"}]


@pytest.mark.parametrize("name,job", LAZY, ids=[n for n, _ in LAZY])
def test_no_python_eval_or_cartesian(spark, data_dir, name, job):
    p = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, f"{name}: {bad}"


def test_date_bound_is_pushed_to_scan(spark, data_dir):
    p = plan_text(analyses.trailing_kpis(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(timestamp_inicio), GreaterThanOrEqual(timestamp_inicio" in p


def test_only_needed_columns_are_read(spark, data_dir):
    p = plan_text(analyses.latency_by_hour(spark, os.path.join(data_dir, "sf0.001")))
    schema = p[p.index("ReadSchema"):].split("\n")[0]
    assert "user_agent" not in schema and "tiempo_procesamiento" in schema


def test_exports_module_imports():
    assert callable(exports.analysis_exports)


def test_clean_table_skips_deduplication(spark, data_dir):
    from txlens.operators.analyses import latency_by_hour
    from txlens.sources.tables import mark_unique, read_table
    tx = read_table(spark, os.path.join(data_dir, "sf0.001"), "transacciones")
    assert "HashAggregate(keys=[transaction_id" in plan_text(latency_by_hour(tx))
    assert "HashAggregate(keys=[transaction_id" not in plan_text(latency_by_hour(mark_unique(tx)))


def test_loader_output_reports_without_copies(spark, data_dir):
    import tempfile
    from txlens.operators.analyses import overview
    from txlens.sources import loaders as L
    from txlens.sources.tables import read_table
    folder = os.path.join(data_dir, "sf0.01")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    clean = L.ingest_transactions(read_table(spark, folder, "transacciones"),
                                  read_table(spark, folder, "usuarios"), f"{out}/t", f"{out}/q")
    assert "HashAggregate(keys=[transaction_id" not in plan_text(overview(clean))
    assert overview(clean).first().total_transacciones == clean.count()
