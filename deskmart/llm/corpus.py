"""Column expressions and DataFrame helpers shared by the document operators."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from deskmart.session import new_scratch_dir

# Spark regexes treat only the space character and U+0009 to U+000D as whitespace.
WORD = r"\S+"

# Minimum bytes of compressed text per task, and the typical Parquet row group size.
_TASK_BYTES, _ROW_GROUP_BYTES = 2**20, 2**27


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text into whitespace-delimited tokens."""
    return regexp_extract_all(text, lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    A named column does not guarantee this: the optimizer may inline its expression into a filter, or
    into a lambda, where it would be re-evaluated for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def id_field_ddl(df: DataFrame, name: str = "doc_id") -> str:
    """Return the DDL field definition of the ID column."""
    return f"{name} {df.schema[name].dataType.simpleString()}"


def pack_columns(df: DataFrame, without: Collection[str] = ()) -> Column:
    """Pack the columns of `df` into a `document` struct to avoid name collisions with temporary columns."""
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in without
    )
    return struct(*(f"`{name}`" for name in escaped_names)).alias("document")


def read_repartitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at `path`, repartitioning it for parallelism if needed.

    Spark cannot split a row group, so a single-file table no larger than one row group would use only
    one core. Such a table is repartitioned into the shared scratch directory; others are read in place.
    """
    df = spark.read.parquet(path)
    if len(df.inputFiles()) != 1:
        return df
    [(file_size,)] = (
        spark.read.format("binaryFile").load(path).select("length").collect()
    )
    num_partitions = min(
        file_size // _TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return (
        materialize_to_scratch(df.repartition(num_partitions))
        if num_partitions > 1 and file_size <= _ROW_GROUP_BYTES
        else df
    )


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back. Unlike a checkpoint, this supports column pruning."""
    return df.sparkSession.read.schema(df.schema).parquet(write_scratch_table(df))


def write_scratch_table(df: DataFrame) -> str:
    """Write `df` as Parquet to a new shared scratch directory and return its path."""
    path = new_scratch_dir(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return path
