"""Writers for prepared tables.

Both writers replace the target folder by default, so a rerun or a restart
after a failure leaves exactly one copy of the rows.  Spark's file committer
only publishes files on job commit, so readers never see a partial file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_delimited(
    df: DataFrame,
    path: str,
    num_files: int | None = None,
    mode: str = "overwrite",
    sep: str = ",",
) -> None:
    """Write ``df`` as delimited text with a header line in every file.

    Values are written unchanged: no whitespace is trimmed and no value is
    quoted unless it contains the separator or a quote.  ``num_files``
    repartitions first; by default the existing parallelism is kept.
    """
    out = df if num_files is None else df.repartition(num_files)
    (
        out.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quoteAll", False)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store ``df`` as a Parquet folder, replacing what was there."""
    df.write.mode(mode).parquet(path)
