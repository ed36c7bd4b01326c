"""Save and load models as Parquet, with one (layer, unit, bias, weights) row per unit."""

import io

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from overpaint.functions.arrow import to_arrow, to_numpy
from overpaint.functions.network import Network
from overpaint.runtime import estimated_bytes
from overpaint.schemas import MODEL_WEIGHTS
from overpaint.sources import storage
from overpaint.sources.onnx_models import OnnxModel
from overpaint.sources.tables import read_parquet

# Model size is capped because every task holds its own copy.
MAX_MODEL_BYTES = 256 << 20


def _require_model_exists(spark: SparkSession, location: str) -> None:
    if not storage.exists(spark, location):
        raise FileNotFoundError(
            f"There is no saved model at {location}; train one first"
        )


def load_image_model(spark: SparkSession, location: str) -> Network | OnnxModel:
    """Load a model for scoring images, from this library's format or from any ``*.onnx`` file."""
    if location.endswith(".onnx"):
        _require_model_exists(spark, location)
        return OnnxModel.load(spark, location)
    network = load_model(spark, location)
    if network.inputs != 3 * network.side**2:
        raise ValueError(
            f"The model at {location} takes {network.inputs} features, not a square RGB picture"
        )
    return network


def load_model(spark: SparkSession, location: str) -> Network:
    """Load a saved model, raising ``FileNotFoundError`` if it is missing or empty."""
    _require_model_exists(spark, location)
    weights_df = read_parquet(spark, location, MODEL_WEIGHTS)
    if estimated_bytes(weights_df) > MAX_MODEL_BYTES:
        raise ValueError(
            f"The model at {location} exceeds the {MAX_MODEL_BYTES} bytes that can be sent to every task"
        )
    weights_table = weights_df.toArrow().sort_by(
        [("layer", "ascending"), ("unit", "ascending")]
    )
    layers = {}
    for name in weights_table["layer"].unique().to_pylist():
        layer_table = weights_table.filter(pc.field("layer") == name)
        layers[name] = np.vstack(
            [to_numpy(layer_table["weights"]).T, to_numpy(layer_table["bias"])]
        )
    if not layers:
        raise FileNotFoundError(
            f"The saved model at {location} is empty; train one first"
        )
    return Network.from_layers(layers)


def save_model(spark: SparkSession, network: Network, location: str) -> None:
    """Save a model as a single file. Any existing model stays intact until the new one is fully written."""
    layer_tables = [
        pa.table(
            {
                "layer": pa.repeat(name, matrix.shape[1]),
                "unit": np.arange(matrix.shape[1], dtype=np.int32),
                "bias": matrix[-1],
                "weights": to_arrow(matrix[:-1].T),
            }
        )
        for name, matrix in network.layers().items()
    ]
    buffer = io.BytesIO()
    pq.write_table(pa.concat_tables(layer_tables), buffer)
    storage.write_bytes_atomic(spark, location, buffer.getvalue())
