"""CSV ingestion jobs. Invalid lines are written to the `quarantine` table with their raw text and rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiomill.runtime import checkpoint, resolve_output_dir
from cardiomill.sources.csv_lines import (
    LINE_KEYS,
    parse_recording_lines,
    parse_tabular_lines,
    get_rejected_lines,
)
from cardiomill.sources.store import overwrite_table
from cardiomill.sources.tables import read_table

LINEAGE_COLUMNS = [*LINE_KEYS, "received_at"]


def read_feature_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measurements: int = 240,
) -> DataFrame:
    """Parse feature and target files into the typed `features` and `targets` tables, and return each line's status."""
    output_path = resolve_output_dir(spark, output_dir)
    parsed_df = checkpoint(
        parse_tabular_lines(read_table(spark, data_dir, "csv_lines"), measurements)
    )
    valid_df = parsed_df.filter("status = 'ok'")
    overwrite_table(
        valid_df.filter("kind = 'features'").selectExpr(
            "id", "cells as features", *LINEAGE_COLUMNS
        ),
        output_path,
        "features",
    )
    overwrite_table(
        valid_df.filter("kind = 'targets'").selectExpr(
            "id", "cells[0] as y", *LINEAGE_COLUMNS
        ),
        output_path,
        "targets",
    )
    overwrite_table(get_rejected_lines(parsed_df), output_path, "quarantine")
    return parsed_df.select(*LINE_KEYS, "kind", "status", "id", "cells")


def read_recording_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse wide-format recording files into the typed `recordings` table, and return each line's status."""
    output_path = resolve_output_dir(spark, output_dir)
    parsed_df = checkpoint(
        parse_recording_lines(read_table(spark, data_dir, "csv_lines"))
    )
    overwrite_table(
        parsed_df.filter("status = 'ok'").select(
            "id", "split", "y", "samples", *LINEAGE_COLUMNS
        ),
        output_path,
        "recordings",
    )
    overwrite_table(get_rejected_lines(parsed_df), output_path, "quarantine")
    return parsed_df.select(*LINE_KEYS, "status", "id", "y", "samples")
