"""Sample feed reader and the base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airtally.config import DEFAULTS, Config
from airtally.sources.files import Folder
from airtally.sources.inputs import Source, open_inputs
from airtally.sources.schemas import SCHEMAS, conform_to_schema
from airtally.sources.scratch import scratch_path, scratch_scope
from airtally.sources.tables import ChangeId, StoredTable

BATCH = "batch"


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream samples from the Parquet files that the collector writes to ``path``."""
    reader = spark.readStream.schema(SCHEMAS["stream_peeks"])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(str(path))


class FeedJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``output``.

    On restart, Spark replays the unfinished micro-batch. Each table records its last applied batch
    ID and skips replays, so every sample is counted exactly once.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        config: Config = DEFAULTS,
        output: str | None = None,
    ) -> None:
        self.spark = spark
        self.inputs = open_inputs(spark, source)
        self.config = config
        self.output = str(output or scratch_path(spark, "stream"))
        self.writing = Lock()
        self._tables: dict[str, StoredTable] = {}

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""
        return feed

    @abstractmethod
    def apply(self, batch_df: DataFrame, change: ChangeId) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all data processed so far."""

    def table(
        self, name: str, partition_by: str | None = None, sort_by: Sequence[str] = ()
    ) -> StoredTable:
        """Get or create the handle for the named output table."""
        if name not in self._tables:
            path = f"{self.output}/{name}"
            self._tables[name] = StoredTable(self.spark, path, partition_by, sort_by)
        return self._tables[name]

    def hold_run_date(self) -> None:
        """Persist the run date on the first run; raise if resumed with a different one."""
        folder = Folder(self.spark, self.output)
        run_date = str(self.config.run_date)
        if not folder.has("run_date"):
            folder.create_text("run_date", run_date)
        if (stored_date := folder.read_text("run_date")) != run_date:
            raise ValueError(
                f"{self.output} belongs to the run date {stored_date}, not {run_date}"
            )

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or else ``availableNow``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.writing, scratch_scope():
                self.apply(batch_df, ChangeId(BATCH, batch_id))
                for table in self._tables.values():
                    table.compact()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(conform_to_schema("stream_peeks", feed))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, feed: DataFrame) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self.start(feed).awaitTermination()
