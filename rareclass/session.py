"""Session-level settings the jobs rely on: the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``.  It is read from the session; only when it
is unset and Spark runs in local mode (tests, a laptop) does the library pick
a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext as well."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get(_CONF, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="rareclass-")
        spark.conf.set(_CONF, path)
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job ``name``."""
    base = spark.conf.get(_CONF, None) or shared_dir(spark)
    return f"{base.rstrip('/')}/rareclass/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder (survives executor loss) and read back.

    The copy is columnar and compressed, a fraction of the size of a row-wise
    checkpoint, and later steps read only the columns that they need."""
    path = run_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes ``rareclass`` importable in Python workers (``addPyFile``).

    Functions run by ``mapInPandas`` are pickled by reference to their
    module, so every executor needs the package.  A zip of the installed
    package is added once per SparkContext."""
    import os
    import zipfile

    sc = spark.sparkContext
    ident = sc.applicationId
    if ident in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="rareclass-py-"), "rareclass.zip")
    with zipfile.ZipFile(out, "w") as z:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(out)
    _SHIPPED.add(ident)
