"""DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    getbit,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from traitmill.session import override_settings
from traitmill.sources.scratch import Scratch

NUM_SALTS = 64

# A key is hot if it appears in more than 1 in N rows, so there are fewer than N hot keys regardless of input size.
_HOT_KEY_ONE_IN = 10_000

# Shuffle files are not read again once a table is written, so clean them up immediately to free disk space.
# Small Arrow batches limit off-heap memory usage in executors and their Python workers.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class ScratchSpace(Scratch):
    """Scratch space in the shared folder for intermediate tables that may be as large as the corpus."""

    def materialize(self, df: DataFrame) -> DataFrame:
        with override_settings(df.sparkSession, WRITE_SETTINGS):
            return super().materialize(df)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for use in a lazily evaluated result. The files are kept until the application ends."""
    return ScratchSpace(df.sparkSession).materialize(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the maximum ``order_by`` value for each key.

    The duplicate check reads only the key column, so full rows are not shuffled when the keys are already unique.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).agg(count("*").alias("_rows")).filter("_rows > 1").count() == 0:
        return df
    struct_df = df.select(struct("*").alias("row"))
    sort_key = struct(col("row")[order_by], to_json("row"))
    return (
        struct_df.groupBy(col("row")[key])
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def documents(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Normalize and deduplicate documents, returning ``doc_id``, ``text`` and ``extra_cols``.

    Null text becomes an empty string and invalid UTF-8 becomes replacement characters. Rows with a null ID are
    dropped, and for duplicate IDs the row with the greatest text is kept. All other columns are ignored, regardless
    of their names.
    """
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return deduplicate_by_key(
        df.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)
    )


def salt_column(member: Column | str) -> Column:
    """Hash ``member`` to one of ``NUM_SALTS`` salts to distribute a group's rows across tasks."""
    return pmod(xxhash64(member), lit(NUM_SALTS)).cast("int")


def collect_salts(member: str) -> Column:
    """Aggregate the salts present in a group into a bitmask column named ``salts``."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("long"), salt_column(member))
    ).alias("salts")


def join_group_summaries(
    df: DataFrame, summary_df: DataFrame, key: str, member: str = "doc_id"
) -> DataFrame:
    """Inner join rows to their group summary with salting. ``summary_df`` must include ``collect_salts(member)``.

    Each summary is replicated only for the salts present in its group, so large groups are split across tasks without
    adding overhead for small ones.
    """
    used_salts = F.filter(
        sequence(lit(0), lit(NUM_SALTS - 1)), lambda salt: getbit("salts", salt) == 1
    )
    replicated_df = summary_df.withColumn("salt", explode(used_salts)).drop("salts")
    return (
        df.withColumn("salt", salt_column(member))
        .join(replicated_df, [key, "salt"])
        .drop("salt")
    )


def join_skewed_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    member: str = "doc_id",
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df`` on a potentially skewed ``key``, salting rows by ``member``."""
    return join_group_summaries(
        df,
        df.groupBy(key).agg(collect_salts(member)).join(lookup_df, key, how),
        key,
        member,
    )


def attach(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, salting hot keys. ``df`` needs no ID column and may have any column names.

    Lookup rows for hot keys are replicated for every salt, so a row still matches even if it has nondeterministic
    columns, such as the current time, that change between evaluations.
    """
    counts_df = df.groupBy(key).agg(count("*").alias("copies"))
    hot_keys_df = broadcast(
        stored(
            counts_df.filter(
                col("copies") > max(df.count() / _HOT_KEY_ONE_IN, NUM_SALTS)
            )
        )
    )
    is_hot = isnotnull("copies")

    exploded_salt = explode(
        sequence(lit(0), when(is_hot, NUM_SALTS - 1).otherwise(0))
    ).alias("salt")
    lookup_cols = [name for name in lookup_df.columns if name != key]
    replicated_df = stored(
        lookup_df.join(hot_keys_df, key, "left").select(
            key, exploded_salt, *lookup_cols
        )
    )

    row_salt = (
        when(is_hot, salt_column(col("row").cast("string"))).otherwise(0).alias("salt")
    )
    salted_df = (
        df.select(key, struct("*").alias("row"))
        .join(hot_keys_df, key, "left")
        .select(key, row_salt, "row")
    )
    return salted_df.join(replicated_df, [key, "salt"], "left").select(
        "row.*", *lookup_cols
    )
