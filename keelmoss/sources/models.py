"""Store fitted models in the warehouse alongside their training tables."""

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.ml import PipelineModel

from keelmoss.sources.files import Journal
from keelmoss.sources.warehouse import MODELS, Warehouse


class ModelStore:
    """Versioned storage for one model. A version becomes visible only after it is fully saved."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.name = name
        self._path = f"{warehouse.root}/{MODELS}/{name}"
        self._fits = Journal(warehouse.spark, f"{self._path}/_versions")

    def save(self, model: PipelineModel, metrics: Mapping[str, Any]) -> None:
        """Save ``model`` as the current version, along with its evaluation metrics."""
        folder = f"fit-{uuid.uuid4().hex}"
        model.save(f"{self._path}/{folder}")
        self._fits.add({"folder": folder, "evaluation": dict(metrics)})

    def load(self) -> PipelineModel:
        """Load the current model version."""
        return PipelineModel.load(f"{self._path}/{self._current()['folder']}")

    def evaluation(self) -> dict[str, Any]:
        """Return the current version's evaluation metrics on held-out data."""
        return self._current()["evaluation"]

    def _current(self) -> dict[str, Any]:
        record = self._fits.latest()
        if record is None:
            raise FileNotFoundError(f"no model at {self._path}")
        return record
