"""Plain text output: one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(df: DataFrame, output_dir: str) -> None:
    """Write the single string column of ``df`` as LF-terminated lines, in no set order."""
    df.write.option("lineSep", "\n").mode("errorifexists").text(output_dir)
