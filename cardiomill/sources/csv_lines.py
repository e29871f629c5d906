"""Parse raw CSV lines, stored one per row, into typed rows. Malformed lines get a `status` instead of failing the job.

Fields stay in a single array column, so query planning costs the same for a file of 17,807 columns as for one of two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiomill.functions.expressions import is_finite
from cardiomill.operators.ordering import slice_by_position, join_group_values
from cardiomill.runtime import ensure_parallelism

LINE_KEYS = ["path", "line_no"]
LINES_PER_SLICE = 1024
TRIM_CHARS = r"' \r'"
DECIMAL_PATTERN = r"'^[+-]?([0-9]++[.]?[0-9]*+|[.][0-9]++)([eE][+-]?[0-9]++)?\\z'"
VALID_CLASSES = (0, 1, 2, 3)
MAX_ID = 2**53
MAX_SAMPLE_VALUE = 32767


def _trim_sql(expr: str) -> str:
    return f"btrim({expr}, {TRIM_CHARS})"


FIRST_FIELD_SQL = _trim_sql("substring_index(line, ',', 1)")


def _get_data_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and headers, and deduplicate by path and line number."""
    data_lines = lines.filter(
        f"{_trim_sql('line')} != '' and {FIRST_FIELD_SQL} != 'id'"
    )
    return ensure_parallelism(data_lines.dropDuplicates(LINE_KEYS), lines)


def _parse_numeric_fields(lines: DataFrame) -> DataFrame:
    """Add the `numbers` array (null for missing fields, NaN for non-numeric ones) and `id` (null if invalid)."""
    field_sql = _trim_sql("field")
    number_sql = f"""case when {field_sql} = '' then null when {field_sql} rlike {DECIMAL_PATTERN} then double({field_sql})
                 when lower({field_sql}) != 'nan' then double('nan') end"""
    # Validate the ID as a decimal: near 2^53, a double is too imprecise for the integer and range checks.
    decimal_id = f"coalesce(try_cast({FIRST_FIELD_SQL} as decimal(38, 20)), cast(numbers[0] as decimal(38, 20)))"
    integer_id = f"if({decimal_id} % 1 = 0 and {decimal_id} <= {MAX_ID}BD and numbers[0] % 1 = 0, bigint(numbers[0]), null)"
    return lines.selectExpr(
        "*",
        f"transform(split(line, ','), field -> {number_sql}) as numbers",
        f"if(numbers[0] between 0 and {MAX_ID}, {integer_id}, null) as id",
    )


def parse_tabular_lines(lines: DataFrame, num_measurements: int) -> DataFrame:
    """Parse and validate 'features' and 'targets' lines. `id` and `cells` are set only when `status` is 'ok'."""
    width_sql = f"if(kind = 'features', {1 + num_measurements}, 2)"
    status_sql = f"""case when size(numbers) != {width_sql} then 'bad_width' when id is null then 'bad_id'
                 when exists(numbers, cell -> not {is_finite('cell')}) then 'bad_value' else 'ok' end"""
    parsed_df = _parse_numeric_fields(
        _get_data_lines(lines.filter("kind in ('features', 'targets')"))
    )
    return parsed_df.withColumn("status", F.expr(status_sql)).selectExpr(
        *LINE_KEYS,
        "kind",
        "if(status = 'ok', null, line) as line",
        "received_at",
        "status",
        "if(status = 'ok', id, null) as id",
        "if(status = 'ok', slice(numbers, 2, size(numbers)), null) as cells",
    )


def parse_recording_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate 'recordings' lines. If `status` is 'ok', set `id`, `y` and `samples` (with nulls removed).

    Each file's header determines its column count and whether it is labelled. Labelled files get `split` 'train'.
    """
    recordings = lines.filter("kind = 'recordings'")
    second_field_sql = _trim_sql("split_part(line, ',', 2)")
    headers = recordings.filter(f"line_no = 0 and {FIRST_FIELD_SQL} = 'id'").selectExpr(
        "path",
        "size(split(line, ',')) as width",
        f"{second_field_sql} = 'y' as labelled",
    )
    sliced_df = slice_by_position(
        _get_data_lines(recordings), "line_no", LINES_PER_SLICE
    )
    parsed_df = _parse_numeric_fields(
        join_group_values(sliced_df, headers.distinct(), ["path"], "left")
    ).selectExpr(
        "*",
        "if(labelled, get(numbers, 1), null) as y",
        "slice(numbers, if(labelled, 3, 2), size(numbers)) as cells",
    )
    status_sql = f"""case when width is null then 'no_header' when size(numbers) != width then 'bad_width'
                 when id is null then 'bad_id' when y not in {VALID_CLASSES} then 'bad_label'
                 when exists(cells, cell -> abs(cell) > {MAX_SAMPLE_VALUE} or cell != rint(cell)) then 'bad_value'
                 else 'ok' end"""
    return parsed_df.withColumn("status", F.expr(status_sql)).selectExpr(
        *LINE_KEYS,
        "if(status = 'ok', null, line) as line",
        "received_at",
        "if(labelled, 'train', 'test') as split",
        "status",
        "if(status = 'ok', id, null) as id",
        "if(status = 'ok', int(y), null) as y",
        "if(status = 'ok', cast(array_compact(cells) as array<smallint>), null) as samples",
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("status != 'ok'").selectExpr(
        *LINE_KEYS, "status as reason", "line", "received_at"
    )
