"""Run streaming queries with the ``availableNow`` trigger, checkpointing to a workspace.

Each call processes the data that has arrived since the last call with the same workspace and then
returns, so a job can be scheduled as often as its results are needed. None of these streams use a
watermark, because reprocessed products arrive years late and must still be included.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from scenecat.sinks.store import StoredTable, Workspace


def for_each_batch(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    process_batch: Callable[[DataFrame], None],
) -> None:
    """Pass each micro-batch to ``process_batch``. The last one may be replayed after a restart."""
    _catch_up(
        stream.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df)),
        workspace,
        name,
    )


def upsert_into(
    stream: DataFrame, workspace: Workspace, name: str, key: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into the table ``name`` and return that table.

    Each micro-batch writes only the groups it changed. Replaying a batch is idempotent.
    """
    table = workspace.table(name, key)
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    _catch_up(writer, workspace, name)
    return _read_or_empty(table, stream)


def append_to(stream: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Append each row exactly once to the Parquet directory ``name`` and return all its rows.

    Downstream streams can consume that directory as a queue.
    """
    location = workspace.path(name)
    _catch_up(
        stream.writeStream.format("parquet").option("path", location), workspace, name
    )
    return workspace.spark.read.schema(stream.schema).parquet(location)


def _catch_up(writer: DataStreamWriter, workspace: Workspace, name: str) -> None:
    writer = writer.option("checkpointLocation", workspace.path(f"progress/{name}"))
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _read_or_empty(table: StoredTable, stream: DataFrame) -> DataFrame:
    return (
        table.read()
        if table.exists()
        else table.spark.createDataFrame([], stream.schema)
    )
