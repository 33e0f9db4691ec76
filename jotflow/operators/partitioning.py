"""Key distribution across partitions and checks on ordering guarantees."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from jotflow.functions.records import PARTITION_KEY, RECORD_KEY, record_size
from jotflow.operators.decoding import payload_field, payload_field_type, validate
from jotflow.operators.offsets import build_offset_bitmaps
from jotflow.operators.ordered import Ordered, Lag
from jotflow.session import materialize


def bucket_id(num_buckets: int) -> Column:
    """Return a record's bucket by hashing its message key, or its topic, partition and offset if the key is null."""
    key_hash = coalesce(
        when(isnotnull("msg_key"), xxhash64("msg_key")), xxhash64(*RECORD_KEY)
    )
    return pmod(key_hash, lit(num_buckets)).cast("int")


def partition_distribution(log: DataFrame) -> DataFrame:
    """Return each partition's record and key counts, total bytes, share of its topic and most frequent key."""
    key_stats = (
        log.select(*RECORD_KEY, "msg_key", record_size().alias("size"))
        .distinct()
        .groupBy(*PARTITION_KEY, "msg_key")
        .agg(count("*").alias("uses"), F.sum("size").alias("size"))
    )
    return (
        key_stats.groupBy(PARTITION_KEY)
        .agg(
            F.sum("uses").alias("records"),
            expr("sum(if(msg_key IS NULL, uses, 0)) AS null_keys"),
            count("msg_key").alias("distinct_keys"),
            F.sum("size").alias("total_bytes"),
            expr("min_by(msg_key, struct(msg_key IS NULL, -uses, msg_key)) AS top_key"),
            expr("max(if(msg_key IS NULL, 0, uses)) AS top_key_records"),
        )
        .select(
            *PARTITION_KEY,
            "records",
            "null_keys",
            "distinct_keys",
            "total_bytes",
            (col("records") / F.sum("records").over(Window.partitionBy("topic"))).alias(
                "topic_share"
            ),
            F.hex("top_key").alias("top_key_hex"),
            "top_key_records",
        )
    )


def key_affinity_audit(log: DataFrame) -> DataFrame:
    """Check that each non-empty key maps to one partition per topic, and count records outside its main partition."""
    return (
        build_offset_bitmaps(log.filter("length(msg_key) > 0"), ["msg_key"])
        .groupBy(*PARTITION_KEY, "msg_key")
        .agg(F.sum("records").alias("uses"))
        .groupBy("topic", F.hex("msg_key").alias("key_hex"))
        .agg(
            F.sum("uses").alias("records"),
            count("*").cast("int").alias("partitions_used"),
            expr("min_by(partition_no, struct(-uses, partition_no)) AS main_partition"),
            expr("sum(uses) - max(uses) AS stray_records"),
            expr("count(*) = 1 AS consistent"),
        )
    )


def find_out_of_order_notes(log: DataFrame) -> DataFrame:
    """Return notes whose integer ``seq`` is lower than the previous one for their partition, or for their key in it."""
    sequenced_notes = materialize(
        validate(log)
        .filter(isnull("reason") & (payload_field_type("seq") == "BIGINT"))
        .select(*RECORD_KEY, "msg_key", payload_field("seq", "bigint").alias("seq"))
        .distinct()
    )
    with_previous_seq = (
        Ordered(sequenced_notes, PARTITION_KEY, ["record_offset"])
        .add(previous_seq=Lag("seq"))
        .rows()
    )
    return (
        Ordered(
            with_previous_seq,
            [*PARTITION_KEY, "msg_key"],
            ["record_offset"],
            like=sequenced_notes,
        )
        .add(previous_key_seq=Lag(expr("if(length(msg_key) > 0, seq, NULL)")))
        .rows()
        .filter("seq < previous_seq OR seq < previous_key_seq")
        .selectExpr(
            *RECORD_KEY,
            "seq",
            "previous_seq",
            "previous_key_seq",
            "(seq < previous_key_seq) IS TRUE AS breaks_key_order",
        )
    )
