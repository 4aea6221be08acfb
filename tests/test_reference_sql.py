"""Every read-only job equals its reference SQL, on clean and on odd data."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.reference_sql import BY_JOB
from tests.compare import as_multiset, reference_rows, spark_rows

from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = reference_rows(folder, BY_JOB[name])
    assert df.columns == cols
    assert as_multiset(spark_rows(df)) == as_multiset(expected)


SEQUENCE_JOBS = {
    "stream_dq_results": ("ledgerline.streaming.ingest", "stream_dq_results"),
    "run_reconciliation": ("ledgerline.plans.sequences", "run_reconciliation"),
    "late_rows_missed": ("ledgerline.plans.sequences", "late_rows_missed"),
    "transaction_trace": ("ledgerline.plans.sequences", "transaction_trace"),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(SEQUENCE_JOBS))
def test_multi_load_job_matches_reference(spark, name, scale):
    import importlib

    from ledgerline.reference_sql import BY_SEQUENCE_JOB

    module, func = SEQUENCE_JOBS[name]
    folder = data_dir(scale)
    df = getattr(importlib.import_module(module), func)(spark, folder)
    cols, expected = reference_rows(folder, BY_SEQUENCE_JOB[name])
    assert df.columns == cols
    assert as_multiset(spark_rows(df)) == as_multiset(expected)
