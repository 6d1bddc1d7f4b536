"""Image folders to pixel rows, through Spark's image data source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.session import ship_package


def read_pixels(spark: SparkSession, path: str, id_pattern: str = r"([0-9]+)\.[A-Za-z]+$") -> DataFrame:
    """(image_id, y, x, features = (red, green, blue) / 255) for every pixel of every image.

    The image source decodes files into row-major BGR(A) bytes; each image row
    is unpacked with NumPy in an Arrow batch.  ``image_id`` is taken from the
    file name.
    """
    ship_package(spark)
    imgs = spark.read.format("image").option("dropInvalid", True).load(path).select(
        F.regexp_extract("image.origin", id_pattern, 1).cast("long").alias("image_id"),
        "image.height", "image.width", "image.nChannels", "image.data")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            d = b.to_pydict()
            for iid, h, w, ch, data in zip(d["image_id"], d["height"], d["width"], d["nChannels"], d["data"]):
                arr = np.frombuffer(data, dtype=np.uint8).reshape(h, w, ch).astype(float) / 255.0
                ys, xs = np.mgrid[0:h, 0:w]
                rgb = arr[:, :, [2, 1, 0]].reshape(-1, 3) if ch >= 3 else np.repeat(arr.reshape(-1, 1), 3, 1)
                offsets = pa.array(np.arange(0, rgb.size + 1, 3, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(h * w, iid, dtype=np.int64)), pa.array(ys.ravel().astype(np.int32)),
                    pa.array(xs.ravel().astype(np.int32)),
                    pa.ListArray.from_arrays(offsets, pa.array(rgb.ravel(), pa.float64()))],
                    names=["image_id", "y", "x", "features"])

    return imgs.mapInArrow(run, "image_id long, y int, x int, features array<double>")
