"""Model bundles: a fitted Spark ML pipeline plus its metadata.

A bundle folder holds ``model/`` (PipelineModel.save) and ``metadata/`` (one
JSON line: version, training time, feature lists, decision threshold, band
cuts, validation mode and metrics). Bundles are written once and never
changed; a bundles root holds one folder per training run and a versioned log
pointing at the newest, so scoring picks up a new model at its next cycle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from loanwise.sources.versioned import VersionedTable

DEFAULT_MODEL_VERSION = "v2_logreg_guarded"
DEFAULT_CUTS = {"low_max": 0.10, "medium_max": 0.25, "high_max": 0.50}


class BundleError(ValueError):
    pass


@dataclass
class ModelBundle:
    model: PipelineModel
    metadata: dict = field(default_factory=dict)

    @property
    def model_version(self) -> str:
        return self.metadata.get("model_version") or DEFAULT_MODEL_VERSION

    @property
    def cuts(self) -> tuple[float, float, float]:
        cuts = self.metadata.get("risk_band_thresholds") or DEFAULT_CUTS
        return (float(cuts["low_max"]), float(cuts["medium_max"]), float(cuts["high_max"]))


def save_bundle(spark: SparkSession, bundle: ModelBundle, path: str) -> str:
    path = path.rstrip("/")
    bundle.model.save(f"{path}/model")
    text = json.dumps(bundle.metadata, sort_keys=True, default=str)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    return path


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Load a bundle; one without a fitted model is refused."""
    path = path.rstrip("/")
    try:
        model = PipelineModel.load(f"{path}/model")
    except Exception as exc:  # any failure to read the pipeline means no usable model
        raise BundleError(f"bundle at {path} holds no fitted model") from exc
    if not model.stages or not hasattr(model.stages[-1], "coefficients"):
        raise BundleError(f"bundle at {path} holds no fitted model")
    try:
        lines = spark.read.text(f"{path}/metadata").collect()
        metadata = json.loads(lines[0]["value"]) if lines else {}
    except AnalysisException:
        metadata = {}
    return ModelBundle(model, metadata)


class BundleRegistry:
    """A folder of bundles with a log of which one is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = VersionedTable(spark, f"{self.root}/current", schema=None)

    def publish(self, bundle: ModelBundle, run_id: str) -> str:
        path = save_bundle(self.spark, bundle, f"{self.root}/bundles/{run_id}")
        self.log.publish(self.spark.createDataFrame([(path,)], "path string"), rows=1)
        return path

    def current_path(self) -> str | None:
        df = self.log.read()
        if df is None:
            return None
        row = df.first()
        return None if row is None else row["path"]

    def load_current(self) -> ModelBundle:
        path = self.current_path()
        if path is None:
            raise BundleError(f"no bundle has been published under {self.root}")
        return load_bundle(self.spark, path)
