"""Orchestrate the seven phases from raw files to score export as a full run, a single phase or a resumed run."""

import logging
import math
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tenura.errors import MissingInputError
from tenura.functions.outcomes import DEFAULT_THRESHOLD, validate_threshold
from tenura.ml.forest import MAX_DEPTH, TREES, ForestModel
from tenura.ml.models import LOGISTIC_REGRESSION, RANDOM_FOREST, TRAINERS, Trainer
from tenura.ml.splitting import SEED, TEST_SHARE, SplitSettings
from tenura.plans import loading, modelling, reporting
from tenura.plans.loading import Source, stored_tables
from tenura.sources.filesystem import require_path
from tenura.sources.store import Output, Store

logger = logging.getLogger(__name__)

# The source and settings of the current run. Republishing this entry invalidates the outputs of all phases.
RUN = Output("run", "run")


@dataclass(frozen=True)
class Settings:
    """Training and scoring configuration for a pipeline run."""

    threshold: float = DEFAULT_THRESHOLD
    scoring_model: str = LOGISTIC_REGRESSION
    trees: int = TREES
    max_depth: int = MAX_DEPTH
    test_share: float = TEST_SHARE
    seed: int = SEED

    def __post_init__(self) -> None:
        validate_threshold(self.threshold)
        SplitSettings(self.test_share)

    @property
    def split(self) -> SplitSettings:
        return SplitSettings(self.test_share, self.seed)

    @property
    def trainers(self) -> dict[str, Trainer]:
        return {
            **TRAINERS,
            RANDOM_FOREST: partial(
                ForestModel.fit, trees=self.trees, max_depth=self.max_depth
            ),
        }


class Phase(NamedTuple):
    """A pipeline job that resolves all its inputs through the store."""

    reads: tuple[Output, ...]
    writes: tuple[Output, ...]
    run: Callable[[Store, Settings], object]


PHASES = {
    "load": Phase(
        reads=(RUN,),
        writes=loading.TABLES,
        run=lambda store, _: loading.load(store, Source(**store.entry(RUN)["source"])),
    ),
    "reports": Phase(
        reads=loading.TABLES,
        writes=tuple(report.output for report in reporting.REPORT_PACK),
        run=lambda store, _: reporting.run_report_pack(store, stored_tables(store)),
    ),
    "significance": Phase(
        reads=loading.TABLES,
        writes=(reporting.SIGNIFICANCE, reporting.SIGNIFICANCE_EXPORT),
        run=lambda store, _: reporting.export_significance(store, stored_tables(store)),
    ),
    "features": Phase(
        reads=loading.TABLES,
        writes=(modelling.FEATURE_TABLE, modelling.FEATURE_EXPORT),
        run=lambda store, _: modelling.build_features(store, stored_tables(store)),
    ),
    "train": Phase(
        reads=(modelling.FEATURE_TABLE,),
        writes=tuple(modelling.MODELS.values()),
        run=lambda store, settings: modelling.train_models(
            store, settings.trainers, settings.split
        ),
    ),
    "evaluate": Phase(
        reads=(modelling.FEATURE_TABLE, *modelling.MODELS.values()),
        writes=(modelling.TEST_METRICS,),
        run=lambda store, _: modelling.evaluate_models(store),
    ),
    "export": Phase(
        reads=(modelling.FEATURE_TABLE, *modelling.MODELS.values()),
        writes=(modelling.DASHBOARD_SCORES, modelling.DASHBOARD_EXPORT),
        run=lambda store, settings: modelling.export_scores(
            store, settings.threshold, settings.scoring_model
        ),
    ),
}


def run_all(
    store: Store, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Run every phase on `source`, replacing the outputs of any earlier run, and return the scored table."""
    begin_run(store, source, settings)
    resume(store)
    return store.read(modelling.DASHBOARD_SCORES)


def begin_run(store: Store, source: Source, settings: Settings | None = None) -> None:
    """Persist a new run's source and settings so it can be resumed from the store alone. Does not run any phase."""
    require_path(store.spark, source.path)
    store.publish(
        {RUN: {"source": asdict(source), "settings": asdict(settings or Settings())}}
    )


def pending_phases(store: Store) -> list[str]:
    """Return the phases with an output that is missing or older than an input, plus their downstream phases."""
    versions = {name: entry["version"] for name, entry in store.manifest().items()}
    pending = []
    for name, phase in PHASES.items():
        max_input_version = max(versions.get(output.name, 0) for output in phase.reads)
        if any(
            versions.get(output.name, 0) <= max_input_version for output in phase.writes
        ):
            pending.append(name)
            versions |= {output.name: math.inf for output in phase.writes}
    return pending


def resume(store: Store, phases: Collection[str] = tuple(PHASES)) -> list[str]:
    """Run the requested `phases` that are pending, in pipeline order, and return their names."""
    unknown = set(phases) - set(PHASES)
    if unknown:
        raise ValueError(f"There is no phase {', '.join(sorted(unknown))}")
    pending = pending_phases(store)
    phases_to_run = [name for name in pending if name in phases]
    for name in phases_to_run:
        for output in PHASES[name].reads:
            if output.phase in pending and output.phase not in phases_to_run:
                raise MissingInputError(
                    f"{output.name} is missing or out of date: run '{output.phase}' first"
                )
        run_phase(store, name)
    return phases_to_run


def run_phase(store: Store, name: str, **overrides: object) -> None:
    """Run one phase on the stored upstream outputs, applying `overrides` to the run's saved settings.

    If an input is missing or stale, the error names the phase to run first.
    """
    _require_up_to_date(store.manifest(), PHASES[name].reads)
    saved_settings = store.entry(RUN)["settings"] if store.has(RUN) else {}
    logger.info("Running phase '%s'", name)
    PHASES[name].run(store, Settings(**(saved_settings | overrides)))


def _require_up_to_date(
    manifest: Mapping[str, dict], outputs: Iterable[Output]
) -> None:
    """Check `outputs` and their upstream dependencies recursively, and raise for the earliest stale phase."""
    for output in outputs:
        if output.name in manifest and output.phase in PHASES:
            dependencies = [
                dep for dep in PHASES[output.phase].reads if dep.name in manifest
            ]
            _require_up_to_date(manifest, dependencies)
            if any(
                manifest[dep.name]["version"] > manifest[output.name]["version"]
                for dep in dependencies
            ):
                raise MissingInputError(
                    f"{output.name} is out of date: run '{output.phase}' first"
                )
