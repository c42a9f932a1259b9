"""Check that each query with a reference SQL definition returns the same result as that SQL."""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

import pytest

from shiftgauge.analytics.exploration import Selection
from shiftgauge.catalog import find_queries
from shiftgauge.plain_sql import find_sql_files, load_statement
from shiftgauge.scoring.rules import Weights
from tests.comparing import assert_matches_sql

QUERIES = find_queries()

# Query arguments that the reference SQL assumes. The secret is a dummy test value.
SEARCH = "lé|mi|7$"
PRESETS = {
    "all": Selection(),
    "review": Selection(
        None,
        ("Moderate", "High"),
        "",
        datetime.date(2026, 3, 18),
        datetime.date(2026, 3, 30),
    ),
    "desks": Selection(("Accounts Desk", "Returns", "Atención Plus"), search=SEARCH),
    "nobody": Selection(teams=()),
}
ARGUMENTS = {
    "dashboard_job": {"presets": PRESETS},
    "review_pages_job": {
        "presets": PRESETS,
        "window": 3,
        "weights": Weights(0.3, 0.3, 0.3, 0.1),
    },
    "score_search": {"search": SEARCH},
    "agent_ratio_history": {"selection": PRESETS["review"]},
    "pseudonymised_scores": {"secret": "demo-secret"},
}


def compare(spark, name: str, folder: str) -> None:
    result = QUERIES[name](spark, folder, **ARGUMENTS.get(name, {}))
    assert_matches_sql(result, folder, load_statement(name))


@pytest.fixture(scope="module")
def comparisons(request, spark, small):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, spark, name, small) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in find_sql_files()])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name",
    [
        "preprocess_job",
        "clean_transcripts",
        "rejected_rows",
        "source_validation_job",
        "repeated_keys",
        "unmatched_pairs",
        "agent_day_features",
        "carried_pressure",
        "keyword_trends",
        "score_search",
        "score_lineage_job",
        "feature_drift",
    ],
)
def test_messy_feeds_without_broadcast_joins(spark, messy, name):
    compare(spark, name, messy)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name",
    [
        "precision_recall_curve",
        "score_distribution",
        "upload_schema_changes",
        "agent_erasure",
        "agent_access_export",
    ],
)
def test_logs_without_broadcast_joins(spark, tiny, name):
    compare(spark, name, tiny)
