"""Continuous ingest of landed dump records.

Files of landed records (the ``catalog_records`` schema) arrive in a landing folder. A Structured Streaming
query reads them in micro-batches and adds each as a load to a record store (``ludex.plans.record_store``),
named by its batch id. A batch that runs again after a failure replaces itself, and the checkpoint makes sure
that none is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludex.plans import market, record_store
from ludex.plans.staging import stage_games
from ludex.sources.records import RECORD_COLUMNS, RECORD_SCHEMA


class LandingStream:
    """Keeps a record store under ``root`` current from a landing folder.

    ``documents`` and ``games`` say which layers are kept besides the landing audit.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        root: str,
        checkpoint_dir: str,
        documents: bool = True,
        games: bool = True,
        max_files_per_trigger: int | None = None,
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.root = root
        self.checkpoint_dir = checkpoint_dir
        self.layers = {"documents": documents, "games": games}
        self.max_files_per_trigger = max_files_per_trigger

    def source(self) -> DataFrame:
        reader = self.spark.readStream.schema(RECORD_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.landing_dir).select(*RECORD_COLUMNS)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        record_store.add_load(batch, self.root, f"batch-{batch_id}", **self.layers)

    def start(self, available_now: bool = True) -> StreamingQuery:
        writer = self.source().writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_until_caught_up(self) -> None:
        """Process every file now in the landing folder, then stop."""
        query = self.start(available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def stream_ingest_records(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, **options) -> DataFrame:
    """Load what has landed; return the raw document layer."""
    LandingStream(spark, landing_dir, root, checkpoint_dir, games=False, **options).run_until_caught_up()
    return record_store.documents(spark, root)


def stream_flat_upsert(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, **options) -> DataFrame:
    """Load what has landed; return the flat layer."""
    LandingStream(spark, landing_dir, root, checkpoint_dir, **options).run_until_caught_up()
    return record_store.games(spark, root)


def genre_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listed games per genre in the store's flat layer."""
    labels = market.distinct_label_pairs(stage_games(record_store.games(spark, root)))
    return labels.groupBy("genre_name").agg(F.count("*").alias("game_count"))


def stream_genre_counts(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, **options) -> DataFrame:
    """Load what has landed; return the listed games per genre."""
    LandingStream(spark, landing_dir, root, checkpoint_dir, **options).run_until_caught_up()
    return genre_counts(spark, root)


def stream_dump_audit(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, **options) -> DataFrame:
    """Load the positions of what has landed; return the audit of each dump file."""
    LandingStream(spark, landing_dir, root, checkpoint_dir, documents=False, games=False, **options).run_until_caught_up()
    return record_store.file_audit(spark, root)
