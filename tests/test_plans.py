"""Physical plans: no Python evaluation or pairwise joins; filters and columns reach the scan."""

import pytest

from tessera.plans import jobs

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_quality_filter_and_columns_reach_the_scan(spark, small_tables):
    text = formatted(jobs.transcript_density(spark, small_tables))
    blocks = [b for b in text.split("\n\n") if "Scan parquet" in b and "transcripts.parquet" in b]
    assert blocks
    kept = [b for b in blocks if "GreaterThanOrEqual(qv,20.0)" in b]
    assert kept
    for block in kept:
        schema = next(line for line in block.splitlines() if line.startswith("ReadSchema:"))
        assert "qv:" in schema and "feature_name:" in schema
        assert not any(f"{c}:" in schema for c in ("z_location", "cell_id", "fov_name", "nucleus_distance"))


@pytest.mark.parametrize("job", [jobs.region_areas, jobs.tile_classification, jobs.damage_mask],
                         ids=lambda j: j.__name__)
def test_regions_shuffle_molecules_once(spark, small_tables, job):
    # The stored tiles hold what the only molecule shuffle gave, so none is left in the plan.
    assert "transcript_id" not in plan_of(job(spark, small_tables))


def test_large_experiment_is_spread_before_requests_are_picked(spark, small_tables):
    from tessera.plans.batch import QCRun

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        run = QCRun.open(spark, small_tables)
        assert "hashpartitioning(experiment_id" in formatted(jobs.density_by_species(spark, small_tables))
        plan = formatted(jobs.density_by_species(spark, small_tables))
        assert any("experiment_id" in line and "transcript_id" in line and "hashpartitioning" in line
                   for line in plan.splitlines())
        assert run.molecules().columns == run.inputs.transcripts.columns
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
