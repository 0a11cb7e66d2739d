"""Publish rows as JSON messages to Kafka, or to a folder when no broker is configured."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.files import Folder
from gatelog.functions.paths import escape_name
from gatelog.schema import ENRICHED_COLUMNS, schema_of
from gatelog.sources.tables import empty_dataframe

MESSAGES_PER_TASK = 150_000

_MESSAGE_SCHEMA = schema_of(["key", "value"])
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


@dataclass(frozen=True)
class Topic:
    """A topic backed by Kafka if `servers` is set, or by a subfolder of `folder` otherwise.

    Both backends provide at-least-once delivery. Messages are keyed by UUID so that consumers can
    deduplicate them.
    """

    name: str = "proxy"
    servers: str | None = None
    folder: str | None = None
    enabled: bool = True

    def __post_init__(self) -> None:
        if self.enabled and not (self.servers or self.folder):
            raise ValueError(f"topic {self.name} needs servers or a folder")

    def publish(self, messages: DataFrame) -> None:
        """Append `key` and `value` pairs, unless the topic is disabled."""
        if not self.enabled:
            return
        if self.servers:
            writer = messages.write.format("kafka").option("topic", self.name)
            writer.option("kafka.bootstrap.servers", self.servers).save()
        else:
            messages.write.mode("append").parquet(self._path, compression="zstd")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        if self.servers:
            reader = spark.read.format("kafka").option("subscribe", self.name)
            records = reader.option("kafka.bootstrap.servers", self.servers).load()
            return records.selectExpr("string(key) AS key", "string(value) AS value")
        if not Folder(spark, self._path).exists():
            return empty_dataframe(spark, _MESSAGE_SCHEMA)
        return spark.read.schema(_MESSAGE_SCHEMA).parquet(self._path)

    @property
    def _path(self) -> str:
        return f"{self.folder}/{escape_name(self.name)}"


def encode_messages(
    df: DataFrame, columns: Sequence[str] = ENRICHED_COLUMNS
) -> DataFrame:
    """Serialize each row's non-null `columns` as a JSON message keyed by `uuid`."""
    payload = F.to_json(F.struct(*columns), _JSON_OPTIONS)
    return df.select(F.col("uuid").alias("key"), payload.alias("value"))


def decode_messages(
    messages: DataFrame, columns: Sequence[str] = ENRICHED_COLUMNS
) -> DataFrame:
    """Deserialize messages produced by `encode_messages`."""
    decoded = F.from_json("value", schema_of(columns), _JSON_OPTIONS)
    return messages.select(decoded.alias("row")).select("row.*")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate messages, using enough partitions to limit the messages per task.

    Duplicates are rare, so they are dropped only after the shuffle. Map-side deduplication would
    force each task to buffer or spill all the JSON it reads.
    """
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(messages.count() / MESSAGES_PER_TASK))
    return messages.repartition(num_partitions, "key").distinct()
