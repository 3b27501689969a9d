"""Run slow test cases concurrently, since each leaves most cores idle on small inputs."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor


def run_cases_concurrently(
    run_case: Callable, cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Return a completed future per case. An exception is raised only in the test that reads that case's result."""
    with ThreadPoolExecutor(7) as pool:
        return {case: pool.submit(run_case, case) for case in cases}
