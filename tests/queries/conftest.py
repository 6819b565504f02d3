from concurrent.futures import ThreadPoolExecutor

import pytest


@pytest.fixture(scope="session")
def started_queries(request, spark, sample_dir, odd_dir, empty_dir):
    """Start the selected tests' queries in a thread pool, since one query on small tables leaves most cores idle."""
    data_dirs = {"sample_dir": sample_dir, "odd_dir": odd_dir, "empty_dir": empty_dir}

    def run_query(params):
        return params["query"](
            spark.newSession(), data_dirs[params["data_dir"]]
        ).toArrow()

    pool = ThreadPoolExecutor(4)
    tests = (test for test in request.session.items if "result" in test.fixturenames)
    yield {test: pool.submit(run_query, test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_queries, query, data_dir):
    """Return the result of running the test's ``query`` on its ``data_dir`` as an Arrow table."""
    return started_queries[request.node].result()
