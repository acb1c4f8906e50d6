"""Salted joins to a lookup table on a skewed join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.tuning import is_broadcastable

# Hot keys are salted so that each shard holds at most 1/SHARDS_PER_PARTITION of an average shuffle partition.
SHARDS_PER_PARTITION = 4


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join on ``join_key``, salting hot keys to spread them across tasks.

    Keys are counted first. Each hot key, including null, is sharded by row hash, and its lookup rows are replicated
    to every shard. There are at most four hot keys per shuffle partition, so their list can be broadcast. Salting is
    skipped if Spark will broadcast the lookup table; the result is the same either way.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, join_key, how)
    max_shards = SHARDS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts_df = df.groupBy(F.col(join_key).alias("busy_key")).count()
    num_shards = F.ceil(F.col("count") / max(1, df.count() / max_shards)).alias(
        "shards"
    )
    hot_keys_df = F.broadcast(
        key_counts_df.select("busy_key", num_shards).filter("shards > 1")
    )

    def with_shard_count(input_df: DataFrame) -> DataFrame:
        return input_df.join(
            hot_keys_df, F.col(join_key).eqNullSafe(F.col("busy_key")), "left"
        ).fillna({"shards": 1})

    salted_df = with_shard_count(df).select(
        *df.columns, F.pmod(F.xxhash64(*df.columns), "shards").alias("shard")
    )
    replicated_df = with_shard_count(lookup_df).select(
        *lookup_df.columns, F.explode(F.expr("sequence(0, shards - 1)")).alias("shard")
    )
    return salted_df.join(replicated_df, [join_key, "shard"], how).drop("shard")
