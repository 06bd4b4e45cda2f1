"""Backfill streaming jobs by replaying a table of their recorded input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkloom.plans.iteration import choose_num_partitions
from linkloom.streaming.job import StreamJob

DEFAULT_DELIVERIES = 3


def split_by_arrival(
    df: DataFrame, arrival_expr: str, num_batches: int = DEFAULT_DELIVERIES
) -> list[DataFrame]:
    """Split `df` into batches of roughly equal size, ordered by the SQL expression `arrival_expr`.

    `arrival_expr` must evaluate to a non-null integer. Rows with the same value go in the same batch.
    """
    fractions = ", ".join(
        f"{index / num_batches}D" for index in range(1, num_batches + 1)
    )
    quantiles = df.selectExpr(
        f"percentile_approx({arrival_expr}, array({fractions}))"
    ).first()[0]
    boundaries = sorted(set(quantiles or []))[:-1]
    batch_index_expr = " + ".join(
        ["0", *(f"int({arrival_expr} > {boundary}L)" for boundary in boundaries)]
    )
    return [
        df.filter(f"{batch_index_expr} = {index}")
        for index in range(len(boundaries) + 1)
    ]


def replay(
    df: DataFrame,
    arrival_expr: str,
    source_dir: str,
    *jobs: StreamJob,
    num_batches: int = DEFAULT_DELIVERIES,
) -> None:
    """Replay all rows of `df` through the jobs as a file stream in `source_dir`.

    The jobs catch up and stop after each batch, so every later batch restarts them from their checkpoints.
    """
    spark = df.sparkSession
    num_partitions = choose_num_partitions(spark, df.count())
    for batch_df in split_by_arrival(df, arrival_expr, num_batches):
        batch_df.write.mode("append").parquet(source_dir)
        stream = spark.readStream.schema(df.schema).parquet(source_dir)
        active_queries = [job.start(stream, partitions=num_partitions) for job in jobs]
        try:
            for query in active_queries:
                query.awaitTermination()
        finally:
            for query in active_queries:
                query.stop()
