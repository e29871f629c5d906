"""Tests and helpers for importing raw files and models from other frameworks. All inputs are synthetic."""

import numpy as np
import pandas as pd
import pytest
from cardiomill.plans import imports
from cardiomill.plans.deliveries import read_feature_csv
from cardiomill.sources.tables import read_table
from tests.support import assert_rows_equal, column


def test_import_recordings(spark, tmp_path):
    (tmp_path / "train").write_text("id,y,x0,x1,x2\r\n0,2,5.0,-7,\r\n1,2,five,6,7\r\n")
    (tmp_path / "test").write_text("id,x0,x1,x2\n0,1,2,3\n0,4,,\n")
    rejected_df = imports.import_recordings(
        spark, str(tmp_path), f"{tmp_path}/train", f"{tmp_path}/test"
    )
    assert_rows_equal(rejected_df, [{"line_no": 2, "reason": "bad_value"}], ["line_no"])
    expected = [
        {"id": -1, "split": "train", "y": 2, "samples": [5, -7]},
        {"id": 0, "split": "test", "samples": [4]},
    ]
    assert_rows_equal(
        read_table(spark, str(tmp_path), "ecg_recordings"), expected, ["id"]
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    (tmp_path / "targets.csv").write_text(
        "id,y\n" + "".join(f"{i},0.5\n" for i in range(1, 500))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "256")
    imports.import_deliveries(
        session, str(tmp_path), f"{tmp_path}/targets.csv", "targets"
    )
    assert_rows_equal(
        read_feature_csv(spark, str(tmp_path)),
        [{"line_no": i, "id": i} for i in range(1, 500)],
        ["line_no"],
    )


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message. Values must be small integers or at most 127 bytes."""
    return b"".join(
        (
            bytes([number << 3, value])
            if isinstance(value, int)
            else bytes([number << 3 | 2, len(value)]) + value
        )
        for number, value in fields
    )


def make_onnx_model(op_type, batch_size=None, **attributes):
    """Build a serialised single-operator ONNX model with float tensor input x, output y and integer-list attributes.

    If `batch_size` is set, the batch dimension of x is fixed to that size.
    """
    shape = (
        [(2, encode_protobuf((1, encode_protobuf((1, batch_size))), *[(1, b"")] * 3))]
        if batch_size
        else []
    )
    tensors = (b"x", encode_protobuf((1, 1), *shape)), (b"y", encode_protobuf((1, 1)))
    x, y = (
        encode_protobuf((1, name), (2, encode_protobuf((1, tensor))))
        for name, tensor in tensors
    )
    ints_type_field = b"\xa0\x01\x07"
    attribute_fields = [
        (5, encode_protobuf((1, name.encode()), (8, packed)) + ints_type_field)
        for name, packed in attributes.items()
    ]
    graph = encode_protobuf(
        (1, encode_protobuf((1, b"x"), (2, b"y"), (4, op_type), *attribute_fields)),
        (2, b"g"),
        (11, x),
        (12, y),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
