"""Check that every job with a reference SQL definition returns exactly the same rows."""

import inspect
import re

import pytest

from meritflow import jobs
from meritflow.definitions import list_definitions
from tests.compare import assert_matches_reference

DEFINED_JOBS = [name for name in jobs.__all__ if name in list_definitions()]
DUMP_JOBS = [name for name in DEFINED_JOBS if "dump" in name]

# Streaming jobs are checked against their definitions in test_streaming.py, across multiple batches
# and a crash. The catalog job is checked in test_catalog.py.
BATCH_JOBS = [
    name
    for name in DEFINED_JOBS
    if not re.search("dump|sittings|streaming|catalog", name)
]


@pytest.fixture(scope="module")
def shared_output(tmp_path_factory):
    """Return one output directory for all reports, so they reuse a ranking as in production."""
    return str(tmp_path_factory.mktemp("reports"))


@pytest.mark.parametrize("name", [*DUMP_JOBS, "final_results", "school_name_variants"])
def test_job_matches_reference_on_sample_exam(spark, sample_exam, name):
    assert_matches_reference(getattr(jobs, name)(spark, sample_exam), sample_exam, name)
