"""Run pipeline stages sequentially, with support for resuming an interrupted run."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from overpaint.plans.reports import log
from overpaint.sources import storage


@dataclass(frozen=True)
class Stage:
    """A job that overwrites its entire output. It is rerun when its ``settings`` change."""

    name: str
    run: Callable[[], object]
    settings: object = None


def run_stages(
    spark: SparkSession,
    markers_dir: str,
    stages: Sequence[Stage],
    *,
    only: str | None = None,
    resume: bool = True,
) -> list[str]:
    """Run the stages in order, or just the one named by ``only``, and return the names of those that ran.

    Each completed stage gets a marker in ``markers_dir`` recording its settings and the upstream stage's run ID. With
    ``resume``, stages with an up-to-date marker are skipped. A failed stage is retried once; if it fails again, the
    error is raised and no downstream stage runs.
    """
    if only is not None and only not in [stage.name for stage in stages]:
        raise ValueError(
            f"No stage named {only!r}; choose from {', '.join(stage.name for stage in stages)}"
        )
    executed_stages, upstream_run_id = [], None
    for stage in stages:
        marker_location = f"{markers_dir}/{stage.name}.json"
        marker = storage.read_json(spark, marker_location) or {}
        fingerprint = {"upstream": upstream_run_id, "settings": repr(stage.settings)}
        should_run = (
            stage.name == only
            if only
            else not (resume and marker.get("basis") == fingerprint)
        )
        if should_run:
            if marker:
                storage.write_json(spark, marker_location, {})
            _run_with_retry(stage)
            marker = {"basis": fingerprint, "run": uuid.uuid4().hex}
            storage.write_json(spark, marker_location, marker)
            executed_stages.append(stage.name)
        upstream_run_id = marker.get("run")
    return executed_stages


def _run_with_retry(stage: Stage) -> None:
    log.info("Running stage %s", stage.name)
    try:
        stage.run()
    except Exception:
        log.exception("Stage %s failed and is tried once more", stage.name)
        stage.run()
