"""Session settings and the locations a run writes to.

Every location is derived from the session, never from a machine-local temporary folder:

* the warehouse root is ``cleanmart.warehouse.dir`` when set, else ``<spark.sql.warehouse.dir>/cleanmart``;
* durable state (streaming checkpoints, merge logs, lineage cuts) lives under
  ``spark.checkpoint.dir``, the shared folder the cluster names for checkpoints (or under
  ``cleanmart.state.dir`` when that is set).

Each input folder gets its own namespace below those roots, so reruns on the same input find their
earlier state while different inputs never mix.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "cleanmart.warehouse.dir"
STATE_CONF = "cleanmart.state.dir"

# Version of the layout of durable state (stream checkpoints, merge logs).  It is part of every
# state folder name, so state written in an older layout is never resumed by newer code.
STATE_LAYOUT = 5

# Settings a cleanmart application relies on; see build_session.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "cleanmart", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # A session that already existed keeps its core settings; its SQL settings can still be set.
    for key, value in RECOMMENDED_CONF.items():
        if key not in conf and key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts if p]])


def input_tag(data_dir: str) -> str:
    """A stable, readable namespace for one input folder: its base name plus a short path hash."""
    norm = data_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9._-]", "_", os.path.basename(norm)) or "input"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "cleanmart")


def warehouse_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the warehouse built from ``data_dir`` is stored (layers below it)."""
    return _join(warehouse_root(spark), input_tag(data_dir))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, as configured for the session.

    Set only when nothing is configured: then the warehouse root holds the checkpoints.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured
    else:
        root = spark.sparkContext.getCheckpointDir() or _join(warehouse_root(spark), "_checkpoints")
        if spark.sparkContext.getCheckpointDir() is None and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def state_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Durable state folder for one job over one input (stream checkpoints, merge logs).

    Below ``cleanmart.state.dir`` when set, else below the session's checkpoint folder.
    """
    root = spark.conf.get(STATE_CONF, None) or _join(checkpoint_root(spark), "cleanmart")
    return _join(root, input_tag(data_dir), f"{name}-v{STATE_LAYOUT}")


def path_join(root: str, *parts: str) -> str:
    return _join(root, *parts)


def run_together(steps: list[Callable[[], object]]) -> list:
    """Run steps that do not need one another side by side, so small Spark jobs share the cluster; their results."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        return [f.result() for f in [pool.submit(step) for step in steps]]
