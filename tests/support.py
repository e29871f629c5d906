"""Helpers for building small test tables and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardiomill.functions.arrow import to_arrow
from cardiomill.operators.columns import with_features
from cardiomill.plans.sql import load_sql
from cardiomill.sources.store import ParquetTable
from cardiomill.sources.tables import SCHEMAS

MEASUREMENT_COLUMNS = [f"x{j}" for j in range(240)]
NOON = datetime(2024, 1, 1, 12)


def append_parquet_file(data_dir, table, rows):
    """Append dict rows to an input table as a new Parquet file. Timestamps default to noon, other columns to null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    timestamped_rows = [{"received_at": NOON, "logged_at": NOON} | row for row in rows]
    measurement_fields = [
        f"{name} double" for name in MEASUREMENT_COLUMNS if table == "tabular_features"
    ]
    schema = to_arrow_schema(
        StructType.fromDDL(", ".join([SCHEMAS[table], *measurement_fields]))
    )
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(timestamped_rows, schema), table_dir / "_incoming"
    )
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(data_dir)


def read_input_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_measurement_rows(x, split="train", first_id=0):
    return [
        {"id": first_id + i, "split": split, **dict(zip(MEASUREMENT_COLUMNS, row))}
        for i, row in enumerate(x)
    ]


def load_measurements(data_dir):
    """Return IDs, training mask, features and training targets, sorted by ID. Missing and non-finite values are NaN."""
    pdf = (
        pq.read_table(f"{data_dir}/tabular_features.parquet").sort_by("id").to_pandas()
    )
    x = pdf[MEASUREMENT_COLUMNS].to_numpy(float)
    targets_by_id = {
        row["id"]: row["y"] for row in read_input_rows(data_dir, "tabular_targets")
    }
    y = np.array([targets_by_id.get(row_id) for row_id in pdf.id], float)
    train_mask = (pdf.split == "train").to_numpy()
    return (
        pdf.id.to_numpy(),
        train_mask,
        np.where(np.isfinite(x), x, np.nan),
        np.where(np.isfinite(y) & train_mask, y, np.nan),
    )


def load_labelled_ecg_vectors(data_dir):
    """Return the IDs, labels and features of the well-formed, labelled training vectors, sorted by ID."""
    rows = [
        row
        for row in read_input_rows(data_dir, "ecg_features")
        if row["split"] == "train" and row["y"] is not None
    ]
    rows = sorted(
        (row for row in rows if len(row["features"] or []) == 665),
        key=lambda row: row["id"],
    )
    return (
        np.array([row[name] for row in rows], float) for name in ("id", "y", "features")
    )


def impute_and_standardise(x, fit_rows):
    """Mean-impute and standardise `x` using statistics from `fit_rows`. Constant columns become 0."""
    fit_values = np.ma.masked_invalid(x[fit_rows])
    centred = np.nan_to_num(x - fit_values.mean(axis=0).filled(0))
    return centred / np.where(
        fit_values.ptp(axis=0).filled(0) > 0, centred[fit_rows].std(axis=0), np.inf
    )


def project_onto_principal_components(x, fit_rows):
    centred = x - x[fit_rows].mean(axis=0)
    axes = np.linalg.svd(centred[fit_rows], full_matrices=False).Vh[:2]
    return (
        centred
        @ np.array([axis * np.sign(axis[abs(axis).argmax()]) for axis in axes]).T
    )


def vectors(spark, x, partitions=3, **extra_columns):
    """Convert a matrix to a DataFrame with `id`, `features` and any extra columns."""
    columns = {
        "id": np.arange(len(x)),
        "features": np.asarray(x, float),
    } | extra_columns
    table = pa.table(
        {name: to_arrow(np.asarray(values)) for name, values in columns.items()}
    )
    return with_features(
        spark.createDataFrame(table).repartition(partitions), "features", np.shape(x)[1]
    )


def column(df, name="features"):
    """Collect a column as a NumPy array sorted by ID, converting nulls to NaN."""
    return np.array(
        df.select("id", name).toArrow().sort_by("id")[name].to_pylist(), float
    )


def collect_rows(df):
    return df.toArrow().to_pylist()


def read_stored_table(spark, base_dir, name, keys=()):
    return ParquetTable(spark, f"{base_dir}/{name}", keys).read()


def r_squared(y, y_pred):
    return 1 - np.mean((np.asarray(y) - y_pred) ** 2) / np.var(y)


def weighted_f1(y, y_pred):
    y, y_pred = np.asarray(y), np.asarray(y_pred)
    scores = [
        2 * np.sum((y == c) & (y_pred == c)) / (np.sum(y == c) + np.sum(y_pred == c))
        for c in y
    ]
    return np.mean(scores)


def validation_score(scoring, y, probs):
    """Compute the early-stopping score from zero-based class labels and per-row class probabilities."""
    if scoring == "roc_auc":
        return np.mean(
            [
                (np.sign(probs[y == c, c, None] - probs[y != c, c]).mean() + 1) / 2
                for c in set(y)
            ]
        )
    if scoring == "loss":
        return np.log(probs[np.arange(len(y)), y]).mean()
    return (
        np.mean(y == probs.argmax(axis=1))
        if scoring == "accuracy"
        else weighted_f1(y, probs.argmax(axis=1))
    )


def is_close(actual, expected, tolerance):
    if isinstance(expected, (list, tuple, np.ndarray)):
        same_length = actual is not None and len(actual) == len(expected)
        return same_length and all(
            is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(expected, float) and math.isnan(expected):
        return actual is None
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(df, expected, keys, tolerance=1e-9):
    """Assert that `df` has exactly the expected rows, comparing only their columns. An expected NaN matches null."""
    actual, expected = (
        sorted(rows, key=lambda row: [row[key] for key in keys])
        for rows in (collect_rows(df), expected)
    )
    assert [[row[key] for key in keys] for row in actual] == [
        [row[key] for key in keys] for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected):
        mismatches = {
            name: (actual_row[name], v)
            for name, v in expected_row.items()
            if not is_close(actual_row[name], v, tolerance)
        }
        assert not mismatches, ([actual_row[key] for key in keys], mismatches)


def assert_matches_sql(df, job_name, data_dir, keys):
    """Assert that `df` has the same columns and rows as the job's reference SQL returns in DuckDB."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(load_sql(job_name))
        assert df.columns == result.columns
        assert_rows_equal(
            df, [dict(zip(result.columns, row)) for row in result.fetchall()], keys
        )


def count_shuffled_rows(df):
    """Collect the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
