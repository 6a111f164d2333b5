"""Every query that is also stated in SQL gives what DuckDB gives."""

import pytest

from pulseloom.plans import (
    features,
    features_sql,
    ingest,
    ingest_sql,
    log,
    log_sql,
    recordings,
    recordings_sql,
    segments,
    segments_sql,
    streams,
    streams_sql,
)
from tests.support import assert_tables_equal

SQL_MODULES = {
    log: log_sql,
    ingest: ingest_sql,
    segments: segments_sql,
    recordings: recordings_sql,
    features: features_sql,
    streams: streams_sql,
}
QUERY_SQL_PAIRS = [
    pytest.param(query, getattr(statements, name.upper()), id=name)
    for module, statements in SQL_MODULES.items()
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(statements, name.upper())
]


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_PAIRS)
def test_query_matches_its_sql(data, query, statement):
    assert_tables_equal(data.run(query), data.sql(statement))
