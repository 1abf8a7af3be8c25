"""The jobs with reference SQL on the small copy of the tables with NULLs, repeated
rows and repeated keys."""

import os

import pytest

from tests import test_enrich, test_ingest, test_model_and_reports, test_streaming
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = (test_model_and_reports.CASES + test_ingest.CASES + test_enrich.CASES + test_streaming.CASES)


@pytest.fixture(scope="module")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_reference_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
