"""Where jobs keep the files and catalog entries they create.

Every job that writes gets a *sandbox*: a fresh directory under the shared folder
the cluster names in ``spark.checkpoint.dir`` and a fresh catalog database whose
files live inside that directory. Returned DataFrames are lazy, so their tables
and files must outlive the call that made them; unique names keep concurrent or
repeated runs apart.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or a checkpoint directory already set on
    the context). On a cluster it must be set, because every executor has to see
    it. Only a local-mode session without one gets a fresh folder of its own,
    which is then also made its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tabula-")
    sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return sc.getCheckpointDir().rstrip("/")


@dataclass(frozen=True)
class Sandbox:
    """A fresh directory and catalog database for one job run."""

    root: str
    tag: str

    def path(self, *parts: str) -> str:
        """Path below the sandbox; absolute parts such as ``/lake/x`` are rebased."""
        clean = [p.strip("/") for p in parts if p and p.strip("/")]
        return "/".join([self.root, *clean])

    def database(self, name: str) -> str:
        """Database name unique to this run, derived from ``name``."""
        return f"{name}_{self.tag}"


# Sandbox roots created by this process; deletion is only ever allowed below one of them.
_CREATED_ROOTS: set[str] = set()


def new_sandbox(spark: SparkSession, label: str) -> Sandbox:
    tag = uuid.uuid4().hex[:10]
    box = Sandbox(root=f"{shared_root(spark)}/tabula/{label}-{tag}", tag=tag)
    _CREATED_ROOTS.add(box.root)
    return box


def plain_path(path: str) -> str:
    """A path without scheme and host, as catalogs and settings write the same folder in different ways."""
    return urlparse(path).path.rstrip("/") if "://" in path or path.startswith("file:") else path.rstrip("/")


def made_in_this_run(path: str) -> None:
    """Note a new folder outside a sandbox that this process is about to write."""
    _CREATED_ROOTS.add(path.rstrip("/"))


def created_in_this_run(path: str) -> bool:
    """True when ``path`` lies inside a folder this process created (the only places it deletes)."""
    p = plain_path(path)
    # Every such folder has a random part in its name, so the path alone tells it.
    return any(p == root or p.startswith(root + "/") for root in map(plain_path, _CREATED_ROOTS))


def ensure_database(spark: SparkSession, sandbox: Sandbox, name: str) -> str:
    """Create the run's database (its files inside the sandbox) and return its name."""
    db = sandbox.database(name)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{sandbox.path('_catalog', db)}'"
    )
    return db
