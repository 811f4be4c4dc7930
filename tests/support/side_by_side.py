"""Run slow test cases concurrently, since a single job on small tables leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_WORKERS = 6


def run_cases_concurrently(
    request: pytest.FixtureRequest, make_check: Callable[..., Callable[[], None]]
) -> Iterator[dict[str, Future]]:
    """Submit ``make_check(**parameters)`` to a thread pool for each selected test using the calling fixture.

    Use as the body of a module-scoped fixture. Yields futures keyed by test node ID; each test must
    call ``result()`` on its own future to propagate failures.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_WORKERS)
    yield {
        test.nodeid: pool.submit(make_check(**test.callspec.params)) for test in tests
    }
    pool.shutdown(cancel_futures=True)
