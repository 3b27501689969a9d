"""Exact substring deduplication: remove long substrings seen in an earlier document, using a partitioned suffix array.

Sorting all suffixes would shuffle many times the corpus size, even though most have no match. Equal substrings have
equal anchors (`anchors.py`), so the anchor serves as both a candidate filter and a partition key:

1. Count the documents per anchor. Suffixes whose anchor occurs in only one document are unique.
2. Shuffle the remaining segments by anchor. To limit skew, substrings with a very frequent anchor are partitioned by
   their own hash instead. A task that has the same segment in several documents sends only the earliest one's bytes.
3. Sort each partition's suffixes (`suffix_sort.py`). In a run of equal suffixes, all but the earliest document's are
   duplicates.
4. Shuffle the duplicate positions back to the shard that holds their text, and remove those spans.

Shard and partition counts scale with the corpus, so per-task memory does not grow with it.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tenura.errors import InvalidInputError
from tenura.llm.anchors import SEGMENT_STRINGS, Segments, row_hashes
from tenura.llm.documents import text_or_empty
from tenura.llm.parcels import PARCEL_SCHEMA, ShuffleRouter, get_address
from tenura.llm.suffix_sort import MAX_DEPTH, sort_suffixes
from tenura.llm.text_blocks import (
    TextBlock,
    enumerate_ragged,
    offsets_from_lengths,
    run_starts,
    batch_slices,
)
from tenura.session import shuffle_partitions
from tenura.sources.package import ship_package
from tenura.sources.scratch import materialize

# A tag is the upper 32 bits of an anchor. Tag collisions cause extra work but do not affect correctness.
_OCCURRENCE_FIELDS = (("tag", "u4"), ("shard", "u4"), ("documents", "u4"))
_SHARED_TAG_FIELDS = (("tag", "u4"),)
# A `settled` segment is a known duplicate, so it is sent without its content.
_SEGMENT_FIELDS = (
    ("doc_id", "i8"),
    ("shard", "u4"),
    ("start", "i8"),
    ("count", "u1"),
    ("settled", "?"),
)
_REPEAT_FIELDS = (("start", "i8"), ("mask", "u4"))
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
)


@dataclass(frozen=True)
class ShardingSettings:
    """Settings that control how the work is partitioned. They do not affect the result."""

    # Bytes of text that a task holds in memory at a time.
    shard_bytes: int = 1 << 22
    # Minimum document count for an anchor to be split across partitions.
    frequent_documents: int = 1024
    # Each exchange needs a second shuffle above this many partitions, and a third above its square.
    fan_out: int = 2048


def remove_repeated_substrings(
    docs_df: DataFrame,
    min_bytes: int = 50,
    sharding: ShardingSettings = ShardingSettings(),
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal `removed` spans (zero-based byte offsets, end
    exclusive) and the `kept` bytes, which are invalid UTF-8 if a span splits a character. Substrings never cross
    document boundaries and are matched against the original input, not the text left after removal.

    Null text is treated as empty. A row with a null id is kept unchanged and does not affect other rows. Rows with the
    same id are not deduplicated against each other. Other columns are ignored.
    """
    if not 8 <= min_bytes <= MAX_DEPTH:
        raise InvalidInputError(f"Repeated strings must be 8 to {MAX_DEPTH} bytes long")
    spark = docs_df.sparkSession
    ship_package(spark)
    texts_df = docs_df.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    total_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    job = _Job(
        min_bytes,
        sharding,
        shards=max(-(-total_bytes // sharding.shard_bytes), shuffle_partitions(spark)),
    )
    texts_df = texts_df.withColumn(
        "shard", pmod(xxhash64("doc_id", "text"), lit(job.shards))
    )

    # An anchor occurrence's destination depends on its batch, so batches must be deterministic across task retries.
    sorted_df = texts_df.filter(col("doc_id").isNotNull()).sortWithinPartitions(
        "doc_id", "text"
    )
    anchor_stats_df = job.sightings.deliver(
        sorted_df.mapInArrow(job.sight_anchors, PARCEL_SCHEMA)
    ).applyInArrow(
        lambda messages: job.find_shared(messages),
        f"{PARCEL_SCHEMA}, frequent_tag long, documents long",
    )
    anchor_stats_df = materialize(anchor_stats_df, "shared-anchors")
    job = job.for_sorting(anchor_stats_df)

    shared_tags = job.shared.deliver(
        anchor_stats_df.filter(col("address").isNotNull()).select("address", "parcel")
    )
    shards = texts_df.groupBy("shard")
    segments_df = shards.cogroup(shared_tags).applyInArrow(
        lambda shard, messages: job.send_segments(shard, messages), PARCEL_SCHEMA
    )
    duplicates_df = job.segments.deliver(segments_df).applyInArrow(
        lambda messages: job.find_repeats(messages), PARCEL_SCHEMA
    )
    return shards.cogroup(job.repeats.deliver(duplicates_df)).applyInArrow(
        lambda shard, messages: job.cut_out(shard, messages), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _Job:
    """The task functions for each stage, and the shuffle routers between stages."""

    length: int
    sharding: ShardingSettings
    shards: int
    suffix_partitions: int = 0
    frequent_tags: Broadcast | None = None

    @property
    def sightings(self) -> ShuffleRouter:
        return ShuffleRouter(_OCCURRENCE_FIELDS, self.shards, self.sharding.fan_out)

    @property
    def shared(self) -> ShuffleRouter:
        return ShuffleRouter(_SHARED_TAG_FIELDS, self.shards, self.sharding.fan_out)

    @property
    def segments(self) -> ShuffleRouter:
        return ShuffleRouter(
            (*_SEGMENT_FIELDS, ("content", "u1", self._width)),
            self.suffix_partitions,
            self.sharding.fan_out,
        )

    @property
    def repeats(self) -> ShuffleRouter:
        return ShuffleRouter(_REPEAT_FIELDS, self.shards, self.sharding.fan_out)

    @property
    def _width(self) -> int:
        """Bytes needed for the longest segment plus its count, rounded up to whole 8-byte words."""
        return -(-(self.length + SEGMENT_STRINGS) // 8) * 8

    def sight_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit occurrence records that identify the shards containing each anchor.

        The anchor's partition receives one record per sender, with a pre-aggregated document count. Any further
        occurrences already prove that the anchor is shared, so they have a count of 0 and can go to any partition.
        """
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in batch_slices(
                    batch["text"], 2 * self.sharding.shard_bytes
                )
            ):
                segments = Segments.of(TextBlock.of(rows["text"]), self.length)
                order = np.argsort(segments.anchors)
                anchors = segments.anchors[order]
                doc_indices = segments.owners[order]
                is_run_start = run_starts(anchors)
                pairs = np.sort((np.cumsum(is_run_start) - 1) * len(rows) + doc_indices)
                group_ids, doc_indices = np.divmod(pairs[run_starts(pairs)], len(rows))
                anchors = anchors[is_run_start][group_ids]
                shard_ids = rows["shard"].to_numpy()[doc_indices]
                is_first = run_starts(group_ids)
                destinations = np.where(
                    is_first, _hash_partition(anchors, self.shards), shard_ids
                )
                fields = {
                    "tag": _anchor_tags(anchors),
                    "shard": shard_ids,
                    "documents": np.bincount(group_ids)[group_ids] * is_first,
                }
                yield from self.sightings.pack(
                    rows["shard"][0].as_py(), destinations, **fields
                ).to_batches()

    def find_shared(self, messages: pa.Table) -> pa.Table:
        """Return messages listing each shard's shared anchors, one row per frequent anchor, and a total count row."""
        tags, shard_ids, doc_counts = self.sightings.unpack(messages)
        order = np.argsort(tags)
        tags = tags[order]
        shard_ids = shard_ids[order]
        doc_counts = doc_counts[order]
        is_run_start = run_starts(tags)
        group_ids = np.cumsum(is_run_start) - 1
        totals = np.bincount(group_ids, doc_counts).astype(np.int64)
        is_shared = (totals[group_ids] > 1) | (doc_counts == 0)
        is_frequent = totals >= self.sharding.frequent_documents
        tables = [
            self.shared.pack(
                get_address(messages), shard_ids[is_shared], tag=tags[is_shared]
            ),
            pa.table(
                {
                    "frequent_tag": tags[is_run_start][is_frequent].astype(np.int64),
                    "documents": totals[is_frequent],
                }
            ),
            pa.table({"documents": [totals[totals > 1].sum()]}),
        ]
        return pa.concat_tables(tables, promote_options="default")

    def for_sorting(self, anchor_stats_df: DataFrame) -> "_Job":
        """Return a copy of the job with the suffix array's partition count and the broadcast tags of skewed anchors.

        An anchor is skewed if it would fill over half a partition, so there are at most twice as many as partitions.
        """
        spark = anchor_stats_df.sparkSession
        doc_count = col("documents")
        num_segments = (
            anchor_stats_df.filter(col("frequent_tag").isNull())
            .agg(F.sum(doc_count))
            .first()[0]
            or 0
        )
        num_partitions = max(
            -(-num_segments * 4 * SEGMENT_STRINGS // self.sharding.shard_bytes),
            shuffle_partitions(spark),
        )
        skewed_df = anchor_stats_df.filter(
            col("frequent_tag").isNotNull()
            & (doc_count > num_segments / num_partitions / 2)
        )
        tags = (
            skewed_df.select("frequent_tag")
            .toArrow()["frequent_tag"]
            .to_numpy()
            .astype(np.uint32)
        )
        return replace(
            self,
            suffix_partitions=num_partitions,
            frequent_tags=spark.sparkContext.broadcast(np.sort(tags)),
        )

    def send_segments(self, shard: pa.Table, shared_tags: pa.Table) -> pa.Table:
        doc_ids, block = _sort_shard(shard)
        segments = Segments.of(block, self.length)
        has_doc_id = pc.is_valid(doc_ids).to_numpy(zero_copy_only=False)[
            segments.owners
        ]
        segments = segments[
            has_doc_id
            & _isin_sorted(
                _anchor_tags(segments.anchors),
                np.sort(self.shared.unpack(shared_tags)[0]),
            )
        ]
        segments = segments.cut(
            np.where(self._is_frequent(segments), 1, SEGMENT_STRINGS)
        )
        batch_size = max(self.sharding.shard_bytes // 16, 1)
        windows = sliding_window_view(np.pad(block.data, (0, self._width)), self._width)
        doc_ids, shard_id = doc_ids.fill_null(0).to_numpy(), shard["shard"][0].as_py()
        batches = (
            segments[start : start + batch_size]
            for start in range(0, len(segments) + 1, batch_size)
        )
        return pa.concat_tables(
            self._parcels_of(batch, windows, doc_ids[batch.owners], shard_id)
            for batch in batches
        )

    def _parcels_of(
        self,
        segments: Segments,
        windows: np.ndarray,
        doc_ids: np.ndarray,
        shard_id: int,
    ) -> pa.Table:
        content = windows[segments.starts]
        lengths = (segments.counts + self.length - 1).astype(np.int16)
        content *= np.arange(content.shape[1], dtype=np.int16) < lengths[:, None]
        # Store the count to distinguish zero bytes in the segment from padding.
        content[:, -1] = segments.counts
        partition_keys = segments.anchors.copy()
        is_frequent = self._is_frequent(segments)
        partition_keys[is_frequent] = row_hashes(content[is_frequent])
        is_known_dup = doc_ids > _min_per_group(doc_ids, _distinct_rows(content)[1])
        content[is_known_dup] = 0
        return self.segments.pack(
            shard_id,
            np.where(
                is_known_dup,
                shard_id % self.suffix_partitions,
                _hash_partition(partition_keys, self.suffix_partitions),
            ),
            doc_id=doc_ids,
            shard=np.full(len(doc_ids), shard_id),
            start=segments.starts,
            count=segments.counts,
            settled=is_known_dup,
            content=content,
        )

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """Build one partition of the suffix array and return per-segment bitmasks of duplicate substrings."""
        doc_ids, shard_ids, starts, counts, is_known_dup, content = (
            self.segments.unpack(messages)
        )
        is_duplicate = np.arange(SEGMENT_STRINGS) < counts[:, None]
        doc_ids, (distinct, inverse) = doc_ids[~is_known_dup], _distinct_rows(
            content[~is_known_dup]
        )
        min_doc_ids = np.zeros((len(distinct), SEGMENT_STRINGS), np.int64)
        min_doc_ids[inverse] = _min_per_group(doc_ids, inverse)[:, None]

        row_indices, offsets = enumerate_ragged(distinct[:, -1])
        suffixes = sort_suffixes(
            distinct.ravel(), row_indices * distinct.shape[1] + offsets, self.length
        )
        sorted_indices = row_indices[suffixes.order], offsets[suffixes.order]
        min_doc_ids[sorted_indices] = _min_per_group(
            min_doc_ids[sorted_indices], np.cumsum(~suffixes.repeats) - 1
        )

        is_duplicate[~is_known_dup] &= min_doc_ids[inverse] < doc_ids[:, None]
        masks = np.packbits(is_duplicate.ravel(), bitorder="little").view(np.uint32)
        return self.repeats.pack(
            get_address(messages),
            shard_ids[masks > 0],
            start=starts[masks > 0],
            mask=masks[masks > 0],
        )

    def cut_out(self, shard: pa.Table, duplicates: pa.Table) -> pa.Table:
        doc_ids, block = _sort_shard(shard)
        segment_starts, masks = self.repeats.unpack(duplicates)
        set_bits = np.flatnonzero(
            np.unpackbits(masks.view(np.uint8), bitorder="little")
        )
        positions = np.sort(
            segment_starts[set_bits // SEGMENT_STRINGS] + set_bits % SEGMENT_STRINGS
        )
        is_span_start = np.diff(positions, prepend=-self.length - 1) > self.length
        doc_boundaries = np.searchsorted(positions, block.offsets)
        is_span_start[doc_boundaries[doc_boundaries < len(positions)]] = True
        span_starts = positions[is_span_start]
        span_ends = positions[np.roll(is_span_start, -1)] + self.length

        list_offsets = np.searchsorted(span_starts, block.offsets)
        doc_starts = np.repeat(block.offsets[:-1], np.diff(list_offsets))
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
        )
        run_lengths = np.diff(
            np.column_stack([span_starts, span_ends]).ravel(),
            prepend=0,
            append=len(block.data),
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        deduped_block = TextBlock(
            block.data[keep_mask],
            block.offsets - offsets_from_lengths(span_ends - span_starts)[list_offsets],
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_bytes": block.lengths,
                "removed": pa.ListArray.from_arrays(
                    list_offsets.astype(np.int32), spans
                ),
                "kept": deduped_block.to_arrow().cast(pa.binary()),
            }
        )

    def _is_frequent(self, segments: Segments) -> np.ndarray:
        return _isin_sorted(_anchor_tags(segments.anchors), self.frequent_tags.value)


def _hash_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    return (hashes.astype(np.uint32) % num_partitions).astype(np.int64)


def _sort_shard(shard: pa.Table) -> tuple[pa.ChunkedArray, TextBlock]:
    """Return a shard's ids and texts in a deterministic order, so byte offsets stay valid across stages."""
    sorted_shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_shard["doc_id"], TextBlock.of(sorted_shard["text"])


def _anchor_tags(anchors: np.ndarray) -> np.ndarray:
    return (anchors >> np.uint64(32)).astype(np.uint32)


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip") == values


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a byte matrix and the inverse indices that map each input row to them."""
    width = rows.shape[1]
    encoded = (
        TextBlock(rows.ravel(), np.arange(len(rows) + 1) * width)
        .to_arrow()
        .dictionary_encode()
    )
    return (
        TextBlock.of(encoded.dictionary).data.reshape(-1, width),
        encoded.indices.to_numpy(),
    )


def _min_per_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the group minimum for each value. Group ids start at 0."""
    group_mins = np.full(len(values), np.iinfo(np.int64).max)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]
