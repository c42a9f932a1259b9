"""Check the corpus jobs that can be expressed in SQL against their reference queries."""

from __future__ import annotations

import pytest

from shiftgauge.llm.queries import (
    near_duplicate_groups,
    repeated_passages,
    stored_pages,
)
from shiftgauge.plain_sql import load_statement
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    "job", [near_duplicate_groups, repeated_passages, stored_pages]
)
def test_job_matches_reference_sql(spark, tiny, job):
    assert_matches_sql(job(spark, tiny), tiny, load_statement(job.__name__))
