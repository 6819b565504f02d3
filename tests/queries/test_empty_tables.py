"""Check that every query succeeds and returns no rows on empty tables, as in a fresh installation."""

import pytest

from offerlake.cli.analysis import REPORTS
from offerlake.queries import jobs, streams
from offerlake.queries.discovery import get_module_queries
from tests.support.compare import parametrize_queries

QUERIES = REPORTS | get_module_queries(jobs, streams)


@parametrize_queries(*QUERIES.values())
@pytest.mark.parametrize("data_dir", ["empty_dir"], indirect=True)
def test_empty_input_returns_no_rows(result):
    assert result.num_rows == 0
