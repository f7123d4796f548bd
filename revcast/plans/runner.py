"""Running independent Spark jobs side by side."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor


def run_concurrently(tasks, workers: int = 4) -> list:
    """Runs independent actions (each a callable) from several threads and returns their results in order.

    Spark schedules jobs submitted from different threads at the same time, so
    outputs that do not depend on each other (report files, scenario
    summaries) fill the cluster together instead of one after another.
    Each task must build its own stages; shared stages are built before.
    """
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
