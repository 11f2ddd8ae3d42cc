"""Topic messages as DataFrames, from files or from Kafka.

Every topic reader yields the same six columns, so operators do not care
whether rows come from a dump, a file stream or a broker:

    topic STRING, part_no INT, msg_offset BIGINT, msg_time TIMESTAMP,
    msg_key STRING, value STRING

``(topic, part_no, msg_offset)`` names one message; copies of a message
are exact, so ``distinct`` removes them without choosing between rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
TOPIC_COLUMNS = tuple(TOPIC_SCHEMA.fieldNames())
MESSAGE_KEY = ("topic", "part_no", "msg_offset")

# Topic dumps this project ingests, by table name.
TOPIC_TABLES = (
    "user_activity",
    "user_daily_activity",
    "router_messages",
    "subscriber_lines",
    "person_messages",
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic dump with the explicit topic schema (no inference)."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: T.StructType = TOPIC_SCHEMA
) -> DataFrame:
    """Read topic-dump files as a stream with the topic schema.

    ``path`` may be a folder (new files are picked up as they land) or a
    single file, which the file source accepts only as a glob.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def _stream_path(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A glob matching exactly this file.
        return path[:-1] + "[" + path[-1] + "]"
    return path


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message.

    Copies share every column, so a plain ``distinct`` is exact and plans as
    a hash aggregate with map-side combining (``dropDuplicates`` on the key
    would carry the other columns through a sort-based ``first``).
    """
    return df.distinct()


def distinct_message_stream(df: DataFrame) -> DataFrame:
    """One row per message of a stream, however late a copy arrives.

    Set no watermark before this step: Spark drops rows behind it. The state
    store keeps the position and a hash of every message seen, not its text.
    """
    return (
        df.withColumn("_digest", F.xxhash64(*df.columns))
        .dropDuplicates([*MESSAGE_KEY, "_digest"])
        .drop("_digest")
    )


def kafka_options(
    brokers: str,
    topic: str,
    starting_offsets: str = "earliest",
    user: str | None = None,
    password: str | None = None,
    mechanism: str = "SCRAM-SHA-256",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source.

    With ``user`` and ``password`` the connection uses SASL over plain text
    with the given mechanism. Spark tracks offsets in its checkpoint, so no
    consumer-group or commit settings are passed.
    """
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if user is not None:
        login = "org.apache.kafka.common.security.scram.ScramLoginModule"
        if mechanism.upper() == "PLAIN":
            login = "org.apache.kafka.common.security.plain.PlainLoginModule"
        opts.update(
            {
                "kafka.security.protocol": "SASL_PLAINTEXT",
                "kafka.sasl.mechanism": mechanism,
                "kafka.sasl.jaas.config": (
                    f'{login} required username="{user}" password="{password}";'
                ),
            }
        )
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Map Kafka source columns onto the topic schema."""
    return df.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("part_no"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka(spark: SparkSession, options: dict[str, str], stream: bool = True) -> DataFrame:
    """Read a Kafka topic (as a stream by default) in the topic schema."""
    reader = spark.readStream if stream else spark.read
    return from_kafka_columns(reader.format("kafka").options(**options).load())


def starting_at(df: DataFrame, start: Column | str) -> DataFrame:
    """Messages appended at or after ``start``: what a job started then sees.

    A job that begins at the latest offsets reads exactly the messages
    appended after it starts; on a dump the same set is selected by time.
    """
    start_col = F.lit(start).cast("timestamp") if isinstance(start, str) else start
    return df.where(F.col("msg_time") >= start_col)
