"""The library's queries, their reference SQL, and a helper to run test cases concurrently."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

from footfall import catalog

QUERIES = catalog.queries()


def _get_sql_statement(query):
    """Return the constant named after the query in its sibling ``_sql`` module, or None if absent."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), query.__name__.upper(), None
        )
    return None


SQL_STATEMENTS = {
    name: sql for name, query in QUERIES.items() if (sql := _get_sql_statement(query))
}


def run_concurrently(run_case, cases):
    """Yield a dict mapping each case name to a future of ``run_case(case)``, for use in a fixture.

    Cases run concurrently because a single small query leaves cores idle.
    """
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_case, case) for name, case in cases.items()}
    pool.shutdown(cancel_futures=True)
