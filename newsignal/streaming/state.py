"""Starting stateful queries, and tables that each micro-batch replaces."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from newsignal.session import list_subdirs

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_on_disk(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state lies in RocksDB, on disk; other queries of the session keep their own store."""
    conf = SparkSession.active().conf
    before = conf.get(PROVIDER, None)
    conf.set(PROVIDER, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(PROVIDER, before) if before else conf.unset(PROVIDER)


def batch_dir(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch_id={batch_id}"


def last_batch(spark: SparkSession, root: str, name: str, below: int = 1 << 62) -> str | None:
    """Folder of table ``name`` as the latest batch before ``below`` left it; None if there is none.

    A batch that is repeated after a failure thus starts from what the one before it wrote.
    """
    ids = [int(d.split("=", 1)[1]) for d in list_subdirs(spark, f"{root.rstrip('/')}/{name}") if d.startswith("batch_id=")]
    ids = [i for i in ids if i < below]
    return batch_dir(root, name, max(ids)) if ids else None
