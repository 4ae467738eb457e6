"""Running the cases of a test a few at a time, since a job on small tables mostly waits."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from farelake.sources.scratch import scratch_scope


def run_cases_concurrently(
    request: pytest.FixtureRequest, test: Callable, check: Callable
) -> Iterator[dict[tuple, Future]]:
    """Start `check` for each selected case of `test`; yields the outcomes by parameters."""

    def run(case: dict) -> None:
        with scratch_scope():
            check(**case)

    cases = [
        item.callspec.params for item in request.session.items if item.function is test
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {tuple(case.values()): pool.submit(run, case) for case in cases}
    pool.shutdown(cancel_futures=True)
