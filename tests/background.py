"""Run the Spark jobs of parametrized tests in a thread pool; running them serially would leave most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pytest


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest,
    test: Callable,
    prepare: Callable[..., Callable[[], Any]],
) -> Iterator[Callable[[pytest.FixtureRequest], Any]]:
    """Submit a background task for each selected case of ``test``, built by calling ``prepare`` with its parameters.

    Yields a function that takes the current test's request and blocks until its result is available.
    """
    cases = [item for item in request.session.items if item.function is test]
    pool = ThreadPoolExecutor(4)
    try:
        futures = {
            case.nodeid: pool.submit(prepare(**case.callspec.params)) for case in cases
        }
        yield lambda case_request: futures[case_request.node.nodeid].result()
    finally:
        pool.shutdown(cancel_futures=True)
