"""Memory-mapped broadcasts that an executor's Python workers share instead of each loading a copy."""

import mmap

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

# The marker locates the payload in the broadcast file. It follows a header shorter than `_HEADER_LIMIT` bytes.
_MARK, _HEADER_LIMIT = b"mapped broadcast", 256
_LENGTH_PREFIX_BYTES = 8


def broadcast(spark: SparkSession, values: np.ndarray) -> Broadcast:
    """Broadcast the bytes of a contiguous array in the format that `view` reads."""
    return spark.sparkContext.broadcast(
        b"".join([_MARK, values.nbytes.to_bytes(_LENGTH_PREFIX_BYTES), values])
    )


def _read_payload_after_marker(data: bytes | mmap.mmap) -> np.ndarray | None:
    if (marker_offset := data.find(_MARK, 0, _HEADER_LIMIT)) < 0:
        return None
    start = marker_offset + len(_MARK) + _LENGTH_PREFIX_BYTES
    return np.frombuffer(
        data,
        np.uint8,
        int.from_bytes(data[start - _LENGTH_PREFIX_BYTES : start]),
        start,
    )


def view(broadcast_var: Broadcast) -> np.ndarray:
    """Return a read-only view of the broadcast bytes, memory-mapped from Spark's local broadcast file.

    Falls back to loading the broadcast normally when no plain file is available, e.g. with I/O encryption.
    """
    if path := getattr(broadcast_var, "_path", None):
        with open(path, "rb") as file:
            payload = _read_payload_after_marker(
                mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
            )
        if payload is not None:
            return payload
    return _read_payload_after_marker(broadcast_var.value)
