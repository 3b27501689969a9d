"""Shuffle large numbers of small records as compressed batches (parcels), one Spark row per sender and address.

A Spark row costs about 30 bytes and a microsecond, which is too much overhead for one record per 16 bytes of a corpus.
With a large number of addresses, each parcel would hold only one record, so the shuffle is split into multiple hops.
Intermediate relays collect the records for a range of addresses from many senders and repack them.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tenura.llm.text_blocks import run_starts

PARCEL_SCHEMA = "address long, parcel binary"


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records with the NumPy `fields` to numbered `addresses`, with at most `fan_out` targets per sender."""

    fields: tuple[tuple, ...]
    addresses: int
    fan_out: int

    def pack(
        self, sender: int, destination: np.ndarray, **fields: np.ndarray
    ) -> pa.Table:
        """Pack records into parcels for the first hop. Different sender ids use different relays."""
        return self._pack(sender, 0, fields | {"destination": destination})

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Route parcels through any remaining hops and group them by destination address."""

        def relay(df: DataFrame, hop: int) -> DataFrame:
            return df.groupBy("address").applyInArrow(
                lambda received: self._pack(
                    get_address(received), hop, self._records(received)
                ),
                PARCEL_SCHEMA,
            )

        for next_hop in range(1, self._hops):
            parcels = relay(parcels, next_hop)
        return parcels.groupBy("address")

    def unpack(self, parcels: pa.Table) -> list[np.ndarray]:
        """Deserialize the records in all parcels into one array per field."""
        return list(self._records(parcels).values())[:-1]

    @property
    def _hops(self) -> int:
        return next(hops for hops in count(1) if self.fan_out**hops >= self.addresses)

    @property
    def _layout(self) -> np.dtype:
        return np.dtype([*self.fields, ("destination", "u4")])

    def _pack(self, sender: int, hop: int, records: dict[str, np.ndarray]) -> pa.Table:
        """Pack records by next-hop address. Each hop replaces one more digit of `sender` with the destination's."""
        base = math.ceil(self.addresses ** (1 / self._hops))
        layout = self._layout
        modulus = base ** (hop + 1)
        next_hops = (
            sender % base**self._hops // modulus * modulus
            + records["destination"].astype(np.int64) % modulus
        )
        order = np.argsort(
            next_hops.astype(np.min_scalar_type(next_hops.max(initial=0))),
            kind="stable",
        )
        starts = np.flatnonzero(run_starts(next_hops[order]))
        columns = [
            records[name].astype(layout[name].base, copy=False)[order]
            for name in layout.names
        ]
        compress = zstandard.ZstdCompressor(level=1).compress
        parcels = [
            compress(
                b"".join(_encode_byte_planes(column[start:end]) for column in columns)
            )
            for start, end in zip(starts, [*starts[1:], len(order)])
        ]
        return pa.table(
            {
                "address": next_hops[order[starts]],
                "parcel": pa.array(parcels, pa.binary()),
            }
        )

    def _records(self, parcels: pa.Table) -> dict[str, np.ndarray]:
        decompress = zstandard.ZstdDecompressor().decompress
        layout = self._layout
        chunks = {name: [np.empty(0, layout[name])] for name in layout.names}
        for parcel in parcels["parcel"]:
            raw = np.frombuffer(decompress(parcel.as_buffer()), np.uint8)
            n_rows = len(raw) // layout.itemsize
            for name, (dtype, offset) in layout.fields.items():
                chunks[name].append(
                    _decode_byte_planes(
                        raw[offset * n_rows : (offset + dtype.itemsize) * n_rows], dtype
                    )
                )
        return {name: np.concatenate(chunks[name]) for name in layout.names}


def get_address(parcels: pa.Table) -> int:
    return parcels["address"][0].as_py()


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Serialize numbers one byte plane at a time so that their nearly constant high bytes compress well."""
    return (
        values if values.ndim > 1 else values.view(np.uint8).reshape(len(values), -1).T
    ).tobytes()


def _decode_byte_planes(raw: np.ndarray, dtype: np.dtype) -> np.ndarray:
    if dtype.shape:
        return raw.reshape(-1, *dtype.shape)
    return raw.reshape(dtype.itemsize, -1).T.ravel().view(dtype)
