"""A registry of named, versioned models in a folder on shared storage.

A registry folder can contain:

* ``model_versions.parquet``: an append-only table with one row per version. Ids increase across all models.
* ``models/<name>/<tag>/``: one exported model per published version, never overwritten.
* ``model_files.parquet``: imported networks, one row per ``model_path``.
"""

import logging
import time
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from visitsift import schemas
from visitsift.functions import times
from visitsift.ml import network_files
from visitsift.ml.model import SpamModel
from visitsift.ml.network import Network
from visitsift.sources import storage, tables

logger = logging.getLogger(__name__)

_MAX_VERSIONS = 100_000
_POLL_SECONDS = 1.0


class UnknownModelError(LookupError):
    """Raised when a model or version is not found in the registry."""


@dataclass(frozen=True, order=True)
class ModelVersion:
    version_id: int
    model_name: str
    model_path: str
    registered_at: datetime


class ModelRegistry:
    """File-based model registry. Reads are not cached, so a long-running job sees what other jobs publish."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._versions_path = tables.table_path(folder, "model_versions")
        self._imports_path = tables.table_path(folder, "model_files")

    def versions(self, name: str | None = None) -> list[ModelVersion]:
        """List the versions of a model, or of all models if ``name`` is None, from oldest to newest."""
        if not storage.exists(self.spark, self._versions_path):
            return []
        versions_df = tables.read_parquet(
            self.spark, self._versions_path, schemas.MODEL_VERSION
        )
        rows = versions_df.orderBy("version_id").take(_MAX_VERSIONS + 1)
        if len(rows) > _MAX_VERSIONS:
            raise ValueError(f"{self.folder} holds more than {_MAX_VERSIONS} versions")
        return [ModelVersion(*row) for row in rows if name in (None, row.model_name)]

    def newest(self, name: str) -> ModelVersion:
        return self._known_versions(name)[-1]

    def oldest(self, name: str) -> ModelVersion:
        return self._known_versions(name)[0]

    def await_model(self, name: str, timeout: float) -> None:
        """Wait up to ``timeout`` seconds for the model's first version."""
        deadline = time.monotonic() + timeout
        while not self.versions(name):
            if time.monotonic() >= deadline:
                raise UnknownModelError(
                    f"no version of {name!r} appeared in {self.folder} within {timeout} seconds"
                )
            time.sleep(_POLL_SECONDS)

    def load(self, name: str, version_id: int | None = None) -> SpamModel:
        """Load the given version of a model, defaulting to the latest."""
        versions = self._known_versions(name)
        matches = [
            version for version in versions if version_id in (None, version.version_id)
        ]
        if not matches:
            known_ids = [version.version_id for version in versions]
            raise UnknownModelError(
                f"model {name!r} has no version {version_id}; its versions are {known_ids}"
            )
        (network,) = self.networks(matches[-1:]).values()
        return SpamModel(network)

    def networks(self, versions: Iterable[ModelVersion]) -> dict[str, Network]:
        """Load the versions' networks, keyed by ``model_path``. Versions with the same path share one network."""
        paths = sorted({version.model_path for version in versions})
        imported = {}
        if paths and storage.exists(self.spark, self._imports_path):
            files_df = tables.read_parquet(
                self.spark, self._imports_path, schemas.MODEL_FILE
            )
            matches = files_df.where(col("model_path").isin(paths)).toArrow()
            imported = dict(
                zip(
                    matches["model_path"].to_pylist(),
                    network_files.networks_from_table(matches),
                    strict=True,
                )
            )
        reader = SpamModel.read().session(self.spark)
        return {
            path: imported.get(path) or reader.load(f"{self.folder}/{path}").network
            for path in paths
        }

    def published(self, name: str, tag: str) -> ModelVersion | None:
        """Return the version published under ``tag``, or None if there is none."""
        return next(
            (
                version
                for version in self.versions(name)
                if version.model_path == _export_path(name, tag)
            ),
            None,
        )

    def publish(
        self, name: str, network: Network, tag: str | None = None
    ) -> ModelVersion:
        """Export the network to its own folder and, once the export completes, register it as the next version.

        Pass a stable ``tag`` to make retries idempotent: publishing the same tag again returns the existing version.
        """
        path = _export_path(name, tag or uuid.uuid4().hex)
        storage.write_once(
            self.spark,
            f"{self.folder}/{path}",
            SpamModel(network).write().session(self.spark).save,
        )
        while True:
            versions = self.versions()
            if existing := next(
                (version for version in versions if version.model_path == path), None
            ):
                return existing
            version = ModelVersion(
                versions[-1].version_id + 1 if versions else 1,
                name,
                path,
                times.utc_now(),
            )
            if self._claim(version):
                logger.info(
                    "registered %s version %d at %s/%s",
                    name,
                    version.version_id,
                    self.folder,
                    path,
                )
                return version

    def republish(self, name: str, version_id: int) -> ModelVersion:
        """Roll back by publishing an earlier version as the latest, under a new id."""
        return self.publish(name, self.load(name, version_id).network)

    def copy_to(self, folder: str) -> "ModelRegistry":
        """Copy all versions to a new folder and return it as an independent registry."""
        copy = ModelRegistry(self.spark, folder)
        for source, target in (
            (self._versions_path, f"{copy._versions_path}/copied"),
            (self._imports_path, copy._imports_path),
            (f"{self.folder}/models", f"{folder}/models"),
        ):
            if storage.exists(self.spark, source):
                storage.copy(self.spark, source, target)
        return copy

    def _known_versions(self, name: str) -> list[ModelVersion]:
        versions = self.versions(name)
        if not versions:
            raise UnknownModelError(
                f"no model named {name!r} is registered in {self.folder}"
            )
        return versions

    def _claim(self, version: ModelVersion) -> bool:
        """Try to append the version's row. Return False if a concurrent publisher already took its id."""
        row = pa.Table.from_pylist(
            [asdict(version)], to_arrow_schema(schemas.MODEL_VERSION)
        )
        return storage.write_once(
            self.spark,
            f"{self._versions_path}/version-{version.version_id}",
            lambda staging_dir: storage.write_small_table(
                self.spark, f"{staging_dir}/version.parquet", row
            ),
        )


def _export_path(name: str, tag: str) -> str:
    return f"models/{name}/{tag}"
