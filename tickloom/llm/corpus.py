"""Shared helpers for corpus operators: document normalization, joins and materialization of intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.session import get_shuffle_partitions, get_size_limit
from tickloom.sources.workspace import create_scoped_folder, temporary_scope

# Maximum source table bytes per task when joining on tables that contain document text.
JOIN_BYTES = 64 << 20
STAGE_SETTINGS = {
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Upstream shuffle files are never read again once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the Arrow batch size, since the JVM and the Python worker each hold several copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "10000000",
}


def documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and drop rows with a null id, keeping all columns.

    Among duplicates, the row with the greatest text is kept, with ties broken by the greatest remaining values.
    Text is shuffled only if duplicate ids exist.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rows = docs.select(F.struct("*").alias("row"))
    text_order = [F.desc("row.text")] if "text" in docs.columns else []
    window = Window.partitionBy("row.doc_id").orderBy(
        *text_order, F.to_json("row").desc()
    )
    return (
        rows.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .select("row.*")
    )


def texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (never null) and any extra columns from the deduplicated documents."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return documents(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), text, *extra_cols
    )


def shuffle_hash_join(
    docs: DataFrame,
    build_side: DataFrame,
    how: str = "inner",
    on: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Join documents to a narrow table, using it as the build side so that text is never sorted.

    The hash table cannot spill, so inputs too large for the session's shuffle partitions are repartitioned by size.
    """
    spark = docs.sparkSession
    num_partitions = count_partitions(
        _estimate_source_bytes(docs) + _estimate_source_bytes(build_side),
        get_size_limit(spark, "joinBytes", JOIN_BYTES),
    )
    if num_partitions > get_shuffle_partitions(spark):
        docs = docs.repartition(num_partitions, *on)
        build_side = build_side.repartition(num_partitions, *on)
    return docs.join(build_side.hint("shuffle_hash"), list(on), how)


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables from plan statistics, without running a job."""
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
    return sum(size for size in sizes if size != unknown_size)


def filter_by_doc_ids(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``selected_ids``, preserving the schema."""
    return shuffle_hash_join(
        documents(docs), selected_ids.select("doc_id"), "left_semi"
    ).to(docs.schema)


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _write_and_reload(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    spark, path = rows.sparkSession, f"{folder}/rows"
    with _override_conf(spark, STAGE_SETTINGS):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it under ``spark.checkpoint.dir``, where it survives executor loss.

    Materialize per-key aggregates before joining them back to their input. Spark splits skewed keys only when it
    shuffles both sides for the join, and it does not reshuffle a side that comes directly from an aggregation.
    """
    return _write_and_reload(rows, create_scoped_folder(rows.sparkSession))


def materialize_large_rows(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write one file per row, for rows holding megabytes of compressed data.

    Parquet writers and readers size their buffers by row count, so they would hold all of a task's rows and cannot spill.
    Compression, dictionary encoding and statistics are disabled because each would copy these values for no benefit.
    """
    parquet_options = {
        "parquet.enable.dictionary": "false",
        "parquet.column.statistics.enabled": "false",
    }
    return _write_and_reload(
        rows,
        create_scoped_folder(rows.sparkSession),
        maxRecordsPerFile="1",
        compression="none",
        **parquet_options,
    )


def staged(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and clean up its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scoped_folder(rows.sparkSession)
        with temporary_scope():
            return _write_and_reload(operator(rows, *args, **kwargs), folder)

    return wrapper


def count_partitions(total: int | None, partition_size: int) -> int:
    """Return the number of partitions of at most ``partition_size`` needed to hold ``total`` (at least one)."""
    return max(1, -(-(total or 0) // partition_size))
