"""Batch inference with a user-supplied neural network on a DataFrame of images."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assayer.functions.batches import matrix_to_list_array
from assayer.functions.columns import columns_by_name
from assayer.functions.pixels import to_bgr, resize_bilinear
from assayer.operators.images import IMAGE_COLUMNS, columns_to_image, is_valid_image
from assayer.sources import storage

MAX_MODEL_BYTES = 1 << 30

Predict = Callable[[np.ndarray], Mapping[str, np.ndarray]]
"""Maps a float32 NCHW batch (images x channels x height x width) to named tensors with one entry per image."""


@dataclass(frozen=True)
class Network:
    """A model loader and its preprocessing settings. `load` is called once per task.

    Images are optionally mirrored, resized bilinearly and reordered to `channel_order`. They are normalized
    by subtracting `means` (also in `channel_order`) and multiplying by `scale`.
    """

    load: Callable[[], Predict]
    height: int
    width: int
    means: tuple[float, float, float] = (0.0, 0.0, 0.0)
    scale: float = 1.0
    channel_order: str = "BGR"
    mirror: bool = False
    batch_size: int = 8

    def prepare(self, image: np.ndarray) -> np.ndarray:
        """Preprocess an image into the model's channels-first input tensor."""
        channel_indices = ["BGR".index(channel) for channel in self.channel_order]
        planes = np.moveaxis(to_bgr(image[:, ::-1] if self.mirror else image), 2, 0)[
            channel_indices
        ]
        normalized = (planes - np.reshape(self.means, (3, 1, 1))) * self.scale
        return resize_bilinear(
            normalized.astype(np.float32), self.height, self.width, axes=(1, 2)
        )


def run_inference(
    images: DataFrame, keep: Sequence[str], network: Network
) -> DataFrame:
    """Run `network` and return one row per valid image and output `tensor`, with its `shape` and flattened `values`."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = network.load()
        inputs = np.empty(
            (network.batch_size, 3, network.height, network.width), dtype=np.float32
        )
        for batch in batches:
            for start in range(0, len(batch), network.batch_size):
                rows = batch.slice(start, network.batch_size)
                for index, row in enumerate(rows.select(IMAGE_COLUMNS).to_pylist()):
                    inputs[index] = network.prepare(columns_to_image(**row))
                for name, tensor in predict(inputs[: len(rows)]).items():
                    results = {
                        "tensor": [name] * len(rows),
                        "shape": pa.array(
                            [tensor.shape[1:]] * len(rows), pa.list_(pa.int32())
                        ),
                        "values": matrix_to_list_array(
                            tensor.reshape(len(rows), -1).astype(float)
                        ),
                    }
                    yield pa.RecordBatch.from_pydict(
                        {**{column: rows[column] for column in keep}, **results}
                    )

    valid_images = images.filter(is_valid_image()).select(
        *columns_by_name(dict.fromkeys([*keep, *IMAGE_COLUMNS]))
    )
    tensor_schema = StructType.fromDDL(
        "tensor string, shape array<int>, values array<double>"
    )
    return valid_images.mapInArrow(
        predict_batches,
        StructType([*[valid_images.schema[name] for name in keep], *tensor_schema]),
    )


def onnx_loader(spark: SparkSession, path: str) -> Callable[[], Predict]:
    """Return a `Network.load` function for a single-input ONNX model. Executors need the `onnxruntime` package."""
    model_broadcast = spark.sparkContext.broadcast(
        storage.read_bytes(spark, path, MAX_MODEL_BYTES)
    )

    def load() -> Predict:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            model_broadcast.value, options, providers=["CPUExecutionProvider"]
        )
        input_name = session.get_inputs()[0].name
        output_names = [output.name for output in session.get_outputs()]
        return lambda batch: dict(
            zip(
                output_names,
                session.run(output_names, {input_name: batch}),
                strict=True,
            )
        )

    return load
