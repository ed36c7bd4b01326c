"""Externally trained image models exported to ONNX. Requires ``onnxruntime`` on the executors."""

import posixpath
from dataclasses import dataclass
from functools import cache
from typing import Any

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from overpaint.sources import storage


@dataclass(frozen=True)
class OnnxModel:
    """An ONNX graph with one input of shape (batch_size, 3, side, side) and one output named after each task."""

    file_name: str
    side: int

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "OnnxModel":
        """Load a model and distribute it once to each executor. File names must be unique within an application."""
        spark.sparkContext.addFile(storage.get_qualified_uri(spark, location))
        file_name = posixpath.basename(location)
        return cls(
            file_name, _get_inference_session(file_name).get_inputs()[0].shape[-1]
        )

    def logits(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """Run inference and return all graph outputs, keyed by name."""
        session = _get_inference_session(self.file_name)
        output_names = [output.name for output in session.get_outputs()]
        return dict(
            zip(
                output_names,
                session.run(
                    output_names,
                    {session.get_inputs()[0].name: inputs.astype(np.float32)},
                ),
            )
        )


@cache
def _get_inference_session(file_name: str) -> Any:
    """Return a session cached per Python worker. It is single-threaded because Spark already runs a task per core."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(SparkFiles.get(file_name), options)
