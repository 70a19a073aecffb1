"""Base class for streaming loads."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reloadable.storage import removing_copies
from reloadable.tables import Table

BATCH_ID = "batch_id"


class StreamJob(ABC):
    """A load that applies a stream to ``table``, one micro-batch at a time.

    The streaming checkpoint is stored alongside the table, because batch IDs are only meaningful
    together with the rows they produced. A new job on the same table resumes from that checkpoint;
    to start over, drop the table.
    """

    def __init__(self, table: Table):
        self.table = table

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output without its internal metadata columns."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger()``."""
        checkpoint_dir = self.table.control_folder / f"stream_{self.table.life}"
        writer = stream_df.writeStream.foreachBatch(removing_copies()(self.apply))
        writer = writer.option("checkpointLocation", checkpoint_dir.uri)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
