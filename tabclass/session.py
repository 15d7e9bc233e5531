"""Session helpers: shared work folder and table paths."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tabclass.plans import storage

_LOCAL_FALLBACK: dict[int, str] = {}
#: The folders that ``stored`` has written for the running ``stored_alone``.
_STEPS: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, models and written tables.

    Uses the cluster's ``spark.checkpoint.dir``, the same folder for every application,
    so a later one finds saved models, tables and stream progress (or else a checkpoint
    dir already set on the SparkContext).  Only a local-mode session without one gets a fresh
    temporary folder, which is then also set as its checkpoint dir.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # Spark adds a random part to this for each application; what is kept here outlives it.
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: a cluster session needs a shared folder "
            "for checkpoints, models and intermediate tables"
        )
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="tabclass-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared work folder; ``unique`` appends a fresh id."""
    names = list(parts)
    if unique:
        names.append(uuid.uuid4().hex)
    return "/".join([checkpoint_root(spark), "tabclass", *names])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in shared storage and read it back.

    Cuts the lineage: later steps reread files instead of recomputing, also
    after an executor is lost.
    """
    path = work_path(df.sparkSession, "steps", name, unique=True)
    df.write.parquet(path)
    steps = _STEPS.get()
    if steps is not None:
        steps.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """``stored(make(), name)``, after which the steps that ``make`` stored on its way are deleted.

    Use it where nothing else reads these steps; after a failure they stay.
    """
    steps: list[str] = []
    outer = _STEPS.set(steps)
    try:
        made = make()
    finally:
        _STEPS.reset(outer)
    result = stored(made, name)
    for path in steps:
        storage.remove_folder(made.sparkSession, path)
    return result


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")
