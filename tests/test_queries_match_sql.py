"""Every query with a DuckDB reference statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.conftest import TINY_SEGMENT_OPTIONS

AREAS = (
    "live",
    "features",
    "monitoring",
    "ingest",
    "alerting",
    "evaluation",
    "labels",
    "quality",
    "training",
)

CASES = {
    name: (query, getattr(sql_module, name.upper()))
    for area in AREAS
    for sql_module in [import_module(f"forewarn.queries.{area}_sql")]
    for name, query in vars(import_module(f"forewarn.queries.{area}")).items()
    if isinstance(getattr(sql_module, name.upper(), None), str)
    and not name.startswith("_")
    if getattr(query, "__module__", None) == f"forewarn.queries.{area}"
}

# The edge-case tables also use tiny segments and a session time zone with a fractional-hour UTC offset.
SESSION_OPTIONS = {
    "small_dir": {},
    "awkward_dir": {
        **TINY_SEGMENT_OPTIONS,
        "spark.sql.session.timeZone": "America/St_Johns",
    },
}


@pytest.fixture(scope="module", params=SESSION_OPTIONS)
def results(request, spark):
    """Yield the data directory and a future per selected query, as one small query cannot saturate the cores."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for key, value in SESSION_OPTIONS[request.param].items():
        session.conf.set(key, value)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["results"] == request.param
    ]
    with ThreadPoolExecutor(5) as pool:
        yield data_dir, {
            name: pool.submit(lambda n: CASES[n][0](session, data_dir).toArrow(), name)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    assert_same_rows(futures[name].result(), run_sql(CASES[name][1], data_dir))
