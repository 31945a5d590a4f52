"""Every query that has reference SQL returns the same rows as that SQL."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import TABLES, assert_matches_sql
from tripledger import catalog
from tripledger.sources.datasets import get_table_path

QUERIES_WITH_SQL = {
    name: query
    for name, query in catalog.queries().items()
    if catalog.expected_sql(query)
}


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, data):
    query = QUERIES_WITH_SQL[name]
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(query(spark, data_dir), catalog.expected_sql(query), data_dir)


@pytest.fixture(scope="module")
def empty_data(awkward_data, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in TABLES:
        pq.write_table(
            pq.read_schema(get_table_path(awkward_data, table)).empty_table(),
            get_table_path(data_dir, table),
        )
    return data_dir


@pytest.mark.parametrize("name", ["candidate_key_audit", "load_gaps", "summary_rollup"])
def test_query_matches_reference_sql_on_empty_tables(spark, empty_data, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, empty_data),
        catalog.expected_sql(QUERIES_WITH_SQL[name]),
        empty_data,
    )
