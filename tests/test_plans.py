"""Physical-plan checks: pruning and pushdown reach the scan, and heavy columns stay out of shuffles."""

import os
import re

import pytest

from pixelfold.operators import catalog, sampling
from pixelfold.plans import maintenance, reports


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _read_schemas(spark, df) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", _formatted(spark, df))


def test_label_counts_reads_two_columns_and_pushes_the_size_filter(spark, tables):
    df = reports.label_counts(spark, tables)
    assert _read_schemas(spark, df) == ["struct<path:string,length:bigint>"]
    assert "GreaterThan(length,0)" in _formatted(spark, df)
    plan = _plan(df)
    assert plan.count("HashAggregate") == 2 and plan.count("Exchange hashpartitioning") == 1


def test_score_audits_never_read_identifiers(spark, tables):
    for job in (reports.audit_scores, reports.nan_counts, reports.zero_vector_count):
        for schema in _read_schemas(spark, job(spark, tables)):
            assert "path" not in schema and "label" not in schema


def test_samples_limit_per_group_before_the_shuffle(spark, tables):
    feats = spark.read.parquet(f"{tables}/image_features.parquet").select("path", "label")
    plan = _plan(sampling.first_n_per_group(feats, copies=True))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_payload_sample_ranks_keys_only(spark, tables):
    files = spark.read.parquet(f"{tables}/image_files.parquet")
    df = sampling.first_n_with_payload(catalog.listed_files(files))
    plan = _plan(df)
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line or "WindowGroupLimit" in line:
            assert "content" not in line


def test_store_diff_shuffles_digests_not_bytes(spark, tables):
    df = maintenance.store_changes_job(spark, tables)
    text = _formatted(spark, df)
    assert "sha2" in text
    exchanges = re.findall(r"\(\d+\) Exchange\n(?:.*\n){0,3}", text)
    assert exchanges
    for node in exchanges:
        assert "content" not in node


def test_unfeaturized_reads_only_paths_of_features(spark, tables):
    schemas = _read_schemas(spark, reports.unfeaturized_files(spark, tables))
    assert "struct<path:string>" in schemas
    assert all("content" not in s for s in schemas)
