"""Tests for scoring with a model exported to ONNX."""

import numpy as np
import pytest

from overpaint.plans.evaluation import evaluate
from overpaint.queries import models
from overpaint.sources.tables import get_table_location
from tests.brute_force import ReferenceModel
from tests.support import assert_same_rows, collect_rows, read_rows


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_protobuf_message(*fields):
    """Encode (field number, value) pairs as a protobuf message, avoiding a test dependency on ``onnx``."""
    encoded = b""
    for field_number, value in fields:
        value = value.encode() if isinstance(value, str) else value
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            encoded += (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
    return encoded


def to_onnx(layers):
    def make_node(op_type, output, *inputs):
        return 1, encode_protobuf_message(
            *((1, name) for name in inputs), (2, output), (4, op_type)
        )

    def make_initializer(name, values):
        return 5, encode_protobuf_message(
            *((1, dim) for dim in values.shape),
            (2, 1),
            (8, name),
            (9, values.astype(np.float32).tobytes()),
        )

    def make_float_value_info(name, *dims):
        shape = encode_protobuf_message(
            (1, encode_protobuf_message((2, "pictures"))),
            *((1, encode_protobuf_message((1, dim))) for dim in dims),
        )
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, 1), (2, shape)))
                ),
            ),
        )

    graph = [
        (2, "model"),
        (11, make_float_value_info("input", 3, 16, 16)),
        make_node("Flatten", "flat", "input"),
        make_node("Relu", "encoded", "encoder"),
    ]
    for name, (weights, bias) in layers.items():
        graph += [
            make_initializer(f"{name} weights", weights.T),
            make_initializer(f"{name} bias", bias),
        ]
        graph += [
            make_node(
                "MatMul",
                f"{name} sums",
                "flat" if name == "encoder" else "encoded",
                f"{name} weights",
            )
        ]
        graph += [make_node("Add", name, f"{name} sums", f"{name} bias")]
        graph += (
            [] if name == "encoder" else [(12, make_float_value_info(name, len(bias)))]
        )
    return encode_protobuf_message(
        (1, 8),
        (8, encode_protobuf_message((2, 13))),
        (7, encode_protobuf_message(*graph)),
    )


def test_onnx_export_evaluation_matches_saved_model(spark, data_dir, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "exported.onnx").write_bytes(
        to_onnx(ReferenceModel(read_rows(data_dir, "model_weights")).layers)
    )
    report_df = evaluate(
        spark,
        str(tmp_path / "exported.onnx"),
        get_table_location(data_dir, "training_pairs"),
        str(tmp_path / "report"),
    )
    assert_same_rows(
        collect_rows(report_df), collect_rows(models.evaluate_model(spark, data_dir))
    )
