"""Daily pipeline that processes raw data through the bronze, silver and gold layers."""

import logging
from datetime import date, datetime, timezone

from hemline.catalog.layers import register_layers
from hemline.ingest.raw import RawSource
from hemline.jobs.layers import (
    build_gold,
    build_silver,
    read_validated_bronze,
    load_bronze,
)
from hemline.lake import Lake
from hemline.quality.checks import BRONZE_CHECKS, CheckSuite
from hemline.quality.gate import enforce_checks

log = logging.getLogger(__name__)

STAGES = ("bronze", "quality", "silver", "gold", "catalog")


def run_workflow(
    lake: Lake,
    raw: RawSource,
    run_date: date,
    *,
    run_ts: datetime | None = None,
    results_dir: str | None = None,
    suite: CheckSuite = BRONZE_CHECKS,
    database: str | None = None,
    start_at: str = STAGES[0],
    incremental: bool = False,
) -> None:
    """Run the ``STAGES`` in order, each reading the persisted output of the upstream stage.

    Bronze must pass the ``suite`` checks if ``results_dir`` is set, and the layers are registered
    in the catalog if ``database`` is set. A failed stage aborts the run and leaves downstream
    layers unchanged. Every stage overwrites its own output, so the workflow can be rerun from the
    beginning, or resumed from the failed stage with ``start_at``.

    An ``incremental`` run validates, enriches and aggregates only the ``run_date`` partition. Its
    result matches a full run provided that every earlier load has been processed.
    """
    run_ts = run_ts or datetime.now(timezone.utc)
    load_dates = [run_date] if incremental else None

    def run_quality_checks() -> None:
        enforce_checks(
            read_validated_bronze(lake, load_dates), results_dir, suite, run_ts
        )

    steps = {
        "bronze": lambda: load_bronze(lake, raw, run_date),
        "silver": lambda: build_silver(lake, run_ts, load_dates),
        "gold": lambda: build_gold(lake, run_ts, load_dates),
    }
    if results_dir:
        steps["quality"] = run_quality_checks
    if database:
        steps["catalog"] = lambda: register_layers(lake, database)
    for stage in STAGES[STAGES.index(start_at) :]:
        if stage in steps:
            log.info("run of %s: starting stage %s", run_date, stage)
            steps[stage]()
