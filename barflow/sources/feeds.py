"""Message feeds for streaming jobs. `seq` gives the arrival order within each symbol."""

from dataclasses import dataclass
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barflow import schemas
from barflow.common.scratch import materialize
from barflow.common.skew import salted_join
from barflow.functions.times import to_utc_ntz

SEND_MESSAGES = 1_000_000  # maximum messages per symbol that a task sends in one chunk


@dataclass(frozen=True)
class FileFeed:
    """A Parquet file, or a directory where newer files hold later messages. Rows within a batch may be in any order."""

    path: str
    batch_limit: int | None = (
        None  # maximum files per micro-batch; defaults to all unread files
    )
    poll_every: str | None = (
        None  # trigger interval, e.g. "1 second"; by default a job stops once it has caught up
    )

    def open(
        self, spark: SparkSession, schema: str = schemas.MESSAGE_SCHEMA
    ) -> DataFrame:
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if self.batch_limit:
            reader = reader.option("maxFilesPerTrigger", self.batch_limit)
        # The file stream source accepts a single file only when its path is a glob pattern.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{slash}{{{name}}}")


@dataclass(frozen=True)
class KafkaTopic:
    """A topic keyed by symbol, or an unkeyed topic with a single partition. Requires Spark's Kafka connector."""

    servers: str
    topic: str
    batch_limit: int | None = None  # maximum messages per micro-batch
    poll_every: str | None = None
    starting_offsets: str = "earliest"  # applies only to a job's first run

    def open(
        self, spark: SparkSession, schema: str = schemas.MESSAGE_SCHEMA
    ) -> DataFrame:
        options = {"subscribe": self.topic, "startingOffsets": self.starting_offsets}
        if self.batch_limit:
            options["maxOffsetsPerTrigger"] = self.batch_limit
        options["kafka.bootstrap.servers"] = self.servers
        return from_kafka_records(
            spark.readStream.load(format="kafka", **options), schema
        )

    def send(self, messages: DataFrame) -> None:
        """Publish a backlog in sequential chunks, each covering a bounded `seq` range per symbol."""
        symbol_stats = materialize(
            messages.groupBy("symbol").agg(
                F.min("seq").alias("first"), F.count("*").alias("count")
            )
        )
        chunk_col = F.expr(f"(seq - first) div {SEND_MESSAGES}").alias("turn")
        chunked_df = salted_join(
            messages, symbol_stats, ["symbol"], counts=symbol_stats
        ).select("symbol", "seq", "payload", chunk_col)
        chunked_df = materialize(chunked_df.sortWithinPartitions("turn"))
        for (chunk_id,) in sorted(chunked_df.select("turn").distinct().collect()):
            writer = to_kafka_records(
                chunked_df.filter(F.col("turn") == chunk_id)
            ).write
            writer.save(
                format="kafka",
                topic=self.topic,
                **{"kafka.bootstrap.servers": self.servers},
            )


Feed = FileFeed | KafkaTopic


def parse_feed(text: str) -> Feed:
    """Parse a path or kafka://<servers>/<topic>, with an optional query such as ?batch_limit=10&poll_every=1+second."""
    location, _, query = text.partition("?")
    options = {
        name: int(value) if name == "batch_limit" else value
        for name, value in parse_qsl(query)
    }
    if location.startswith("kafka://"):
        return KafkaTopic(*location.removeprefix("kafka://").split("/"), **options)
    return FileFeed(location, **options)


def from_kafka_records(
    records: DataFrame, schema: str = schemas.MESSAGE_SCHEMA
) -> DataFrame:
    """Convert Kafka records to `schema`. Columns that do not map to a Kafka field are parsed from the JSON value."""
    kafka_columns = {
        "seq": F.col("offset"),
        "symbol": F.col("key").cast("string"),
        "payload": F.col("value").cast("string"),
        "arrived_at": to_utc_ntz("timestamp"),
        "written_at": to_utc_ntz("timestamp"),
    }
    parsed_payload = F.from_json(kafka_columns["payload"], schema)
    return records.select(
        *(
            kafka_columns.get(name, parsed_payload[name]).alias(name)
            for name in StructType.fromDDL(schema).names
        )
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Encode keys and values as UTF-8. Each symbol goes to one task, as Kafka only preserves order per producer."""
    sorted_df = messages.repartition("symbol").sortWithinPartitions("symbol", "seq")
    return sorted_df.select(
        F.col("symbol").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
    )
