"""Store the design matrix as a DataFrame of compressed row blocks for iterative model fitting.

Rows are encoded and transferred from the JVM to Python once. Later passes transfer one small binary value per block.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, unwrap_udt
from pyspark.sql.types import ArrayType

from tenura.ml.encoding import FEATURES, BatchEncoder, Encoding
from tenura.schema import LABEL, WEIGHT
from tenura.sources.package import ship_package

_BLOCK_ROWS = 5_000


class Block(NamedTuple):
    """A block of rows: dense `numbers`, one array row per numeric feature, and dummies in sparse COO format."""

    label: np.ndarray
    weight: np.ndarray
    numbers: np.ndarray
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def packed(self) -> bytes:
        """Serialize to a compressed Arrow IPC stream. Dummies are stored, and read back, sorted by feature index."""
        rows, features = (
            arr.astype(np.min_scalar_type(arr.max(initial=0)))
            for arr in (self.rows, self.features)
        )
        order = np.argsort(features, kind="stable")
        sorted_block = self._replace(
            rows=rows[order], features=features[order], values=self.values[order]
        )
        fields = [
            pa.ListArray.from_arrays([0, arr.size], arr.ravel()) for arr in sorted_block
        ]
        record = pa.record_batch(fields, self._fields)
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, record.schema, options=options) as writer:
            writer.write_batch(record)
        return sink.getvalue().to_pybytes()


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize a partition's blocks one at a time."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for packed in batch["block"]:
            record = pa.ipc.open_stream(
                packed.as_py(), options=options
            ).read_next_batch()
            block = Block(*(field.values.to_numpy() for field in record.columns))
            yield block._replace(numbers=block.numbers.reshape(-1, len(block.label)))


def pack_feature_rows(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Encode labelled, weighted feature rows and pack them into blocks."""
    encoder = BatchEncoder.of(encoding)

    def to_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        numeric_values, dummies = encoder.encode(batch.columns)
        is_active = dummies >= 0
        return (
            numeric_values,
            np.nonzero(is_active)[1],
            dummies[is_active],
            np.ones(np.count_nonzero(is_active)),
        )

    return _pack(df.select(*encoding.input_columns(), LABEL, WEIGHT), to_arrays)


def pack_design_matrix(df: DataFrame, n_numeric: int) -> DataFrame:
    """Pack labelled, weighted rows whose `features` vector or array starts with `n_numeric` numeric features."""
    if isinstance(df.schema[FEATURES].dataType, ArrayType):
        vector = struct(
            lit(None).cast("array<int>").alias("indices"), col(FEATURES).alias("values")
        )
    else:
        vector = unwrap_udt(FEATURES)

    def to_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        values = batch["values"].flatten().to_numpy()
        lengths = batch["values"].value_lengths().to_numpy()
        rows = np.repeat(np.arange(len(batch)), lengths)
        features = np.arange(len(values)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        is_sparse = pc.is_valid(batch["indices"]).to_numpy(zero_copy_only=False)
        features[np.repeat(is_sparse, lengths)] = batch["indices"].flatten().to_numpy()
        numeric_values = np.zeros((n_numeric, len(batch)))
        is_numeric = features < n_numeric
        numeric_values[features[is_numeric], rows[is_numeric]] = values[is_numeric]
        is_dummy = ~is_numeric & (values != 0)
        return numeric_values, rows[is_dummy], features[is_dummy], values[is_dummy]

    return _pack(
        df.select(
            *(vector[name].alias(name) for name in ("indices", "values")), LABEL, WEIGHT
        ),
        to_arrays,
    )


def _pack(
    df: DataFrame, to_arrays: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]
) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                chunk = batch.slice(start, _BLOCK_ROWS)
                block = Block(
                    chunk[LABEL].to_numpy(), chunk[WEIGHT].to_numpy(), *to_arrays(chunk)
                )
                yield pa.record_batch({"block": [block.packed()]})

    ship_package(df.sparkSession)
    return df.mapInArrow(pack_partition, "block binary")
