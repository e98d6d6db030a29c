"""Group documents into small, overlapping neighbourhoods so that every similar pair shares at least one.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With shingles sorted by ascending document
frequency, two sets with Jaccard similarity t share a shingle in the first 1 - t fraction of each.
A shingle's leader is the first document in the corpus that contains it, and each document is assigned
to the neighbourhoods of the leaders of its prefix shingles. A document with enough shingles found
nowhere else has no neighbourhood, regardless of how common its other passages are.

Document frequencies are computed for all shingles in two shuffles of packed arrays:

1. Each slice (several megabytes of text) sends its distinct shingles to hash buckets as count requests.
2. Each bucket sums the document counts and responds for shingles found in more than one document.
3. Responses are grouped with the slice's manifest (the `roster` column), which holds its posting lists,
   and each document's shingles are ranked by frequency.

Pre-aggregation limits skew: even a shingle in a third of all documents is sent only once per slice.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from deskmart.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    find_run_offsets,
    owners,
    concat_ranges,
    slice_text_batches,
)
from deskmart.llm.shingles import shingle_sets

# Target text size per bucket, equivalent to about two million shingles of prose.
_BUCKET_TEXT_BYTES = 12 * 2**20

_TEXT_FIELDS = [("doc_id", pa.int64()), ("node", pa.binary()), ("size", pa.int64())]

# In these schemas, a "party" is a posting list: the documents ("holders") in a slice that contain a shingle.
# The first posting lists are singletons, one per document.
_MANIFEST_TYPE = pa.struct(
    [
        ("texts", pa.list_(pa.struct(_TEXT_FIELDS))),
        ("party_sizes", pa.binary()),
        ("members", pa.binary()),
    ]
)
_REQUEST_SCHEMA = pa.schema(
    [
        ("bucket", pa.int32()),
        ("slice", pa.int64()),
        ("roster", _MANIFEST_TYPE),
        ("first_party", pa.int64()),
    ]
    + [(name, pa.binary()) for name in ("keys", "first_holders", "holder_counts")]
)
_RESPONSE_SCHEMA = pa.schema(
    [("slice", pa.int64()), ("roster", _MANIFEST_TYPE)]
    + [(name, pa.binary()) for name in ("parties", "counts", "leaders")]
)
_NEIGHBOURHOOD_SCHEMA = pa.schema(
    [*_TEXT_FIELDS, ("neighbourhoods", pa.list_(pa.int64()))]
)


def with_neighbourhoods(docs: DataFrame, width: int, threshold_pct: int) -> DataFrame:
    """Return each row's `doc_id` and `node`, with the shingle set `size` and `neighbourhoods` of its `text`."""
    [(text_bytes,)] = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").collect()
    buckets = max(
        math.ceil(text_bytes / _BUCKET_TEXT_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    # Sort so that a retried task produces the same slices.
    sorted_docs = docs.sortWithinPartitions("node", "doc_id")
    requests = sorted_docs.mapInArrow(
        partial(_emit_count_requests, width=width, buckets=buckets),
        from_arrow_schema(_REQUEST_SCHEMA),
    )
    by_bucket = requests.repartitionById(buckets, "bucket").groupBy("bucket")
    by_slice = by_bucket.applyInArrow(
        _count_bucket, from_arrow_schema(_RESPONSE_SCHEMA)
    ).groupBy("slice")
    return by_slice.applyInArrow(
        lambda table: _assign_neighbourhoods(table, threshold_pct),
        from_arrow_schema(_NEIGHBOURHOOD_SCHEMA),
    )


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for slice_index, batch in enumerate(slice_text_batches(batches)):
        partition_id = TaskContext.get().partitionId()
        slice_id = partition_id << 20 | slice_index
        shingles, doc_offsets = shingle_sets(batch["text"], width)
        order = np.argsort(shingles)
        shingles = shingles[order]
        doc_indices = owners(doc_offsets).astype(np.uint16)[order]
        run_offsets = find_run_offsets(shingles)
        distinct_shingles = shingles[run_offsets[:-1]]
        doc_counts = np.diff(run_offsets).astype(np.uint16)
        first_docs = np.minimum.reduceat(doc_indices, run_offsets[:-1])

        is_shared = doc_counts > 1
        manifest = {
            "texts": batch.select(["doc_id", "node"])
            .append_column("size", pa.array(np.diff(doc_offsets)))
            .to_pylist(),
            "party_sizes": np.r_[np.ones(len(batch)), doc_counts[is_shared]]
            .astype(np.uint16)
            .tobytes(),
            "members": np.r_[
                : len(batch), doc_indices[np.repeat(is_shared, doc_counts)]
            ]
            .astype(np.uint16)
            .tobytes(),
        }
        manifest_bucket = (partition_id * 31 + slice_index) % buckets
        yield pa.RecordBatch.from_pylist(
            [{"bucket": manifest_bucket, "slice": slice_id, "roster": manifest}],
            _REQUEST_SCHEMA,
        )

        # The high 32 bits of the hash select the bucket and the low 32 bits are the key within it. Shingles
        # that collide on both bucket and key are counted as one, which can only enlarge a neighbourhood.
        bucket_ids = (distinct_shingles >> 32) * np.uint64(buckets) >> 32
        next_posting_ids = len(batch) + sizes_to_offsets(is_shared)
        bucket_offsets = find_run_offsets(bucket_ids)
        starts = bucket_offsets[:-1]
        requests = {
            "bucket": bucket_ids[starts].astype(np.int32),
            "slice": np.full(len(starts), slice_id),
            "roster": pa.nulls(len(starts), _MANIFEST_TYPE),
            "first_party": next_posting_ids[starts],
            "keys": _cut(distinct_shingles.astype(np.uint32), bucket_offsets),
            "first_holders": _cut(first_docs, bucket_offsets),
            "holder_counts": _cut(doc_counts, bucket_offsets),
        }
        yield pa.RecordBatch.from_pydict(requests, _REQUEST_SCHEMA)


def _count_bucket(bucket: pa.Table) -> pa.Table:
    """Compute the document frequency and leader of each shared shingle in a bucket, passing manifests through."""
    requests = bucket.filter(bucket["keys"].is_valid())
    manifests = bucket.filter(bucket["keys"].is_null())
    keys = _concat_buffers(requests["keys"], np.uint32)
    first_docs = _concat_buffers(requests["first_holders"], np.uint16)
    doc_counts = _concat_buffers(requests["holder_counts"], np.uint16)
    request_offsets = sizes_to_offsets(
        pc.binary_length(requests["keys"]).to_numpy() // keys.itemsize
    )
    request_indices = owners(request_offsets)
    slice_ids = requests["slice"].to_numpy()

    order = np.argsort(keys)
    run_offsets = find_run_offsets(keys[order])
    run_indices = np.empty(len(keys), np.int64)
    run_indices[order] = owners(run_offsets)
    doc_freqs = (
        np.add.reduceat(doc_counts[order], run_offsets[:-1], dtype=np.int64)
        .clip(max=2**32 - 1)
        .astype(np.uint32)
    )
    leaders = np.minimum.reduceat(
        (slice_ids[request_indices] << 16 | first_docs)[order], run_offsets[:-1]
    )

    shared = np.flatnonzero(doc_freqs[run_indices] > 1)
    request_indices = request_indices[shared]
    run_indices = run_indices[shared]
    is_multi_doc = doc_counts > 1
    posting_ranks = sizes_to_offsets(is_multi_doc)
    base_ids = requests["first_party"].to_numpy() - posting_ranks[request_offsets[:-1]]
    posting_ids = np.where(
        is_multi_doc[shared],
        base_ids[request_indices] + posting_ranks[shared],
        first_docs[shared],
    )

    # Sorting by posting list groups repeated values, so the responses compress better.
    order = np.argsort(request_indices << 32 | posting_ids)
    response_offsets = find_run_offsets(request_indices)
    responses = {
        "slice": slice_ids[request_indices[response_offsets[:-1]]],
        "parties": _cut(posting_ids[order].astype(np.uint32), response_offsets),
        "counts": _cut(doc_freqs[run_indices[order]], response_offsets),
        "leaders": _cut(leaders[run_indices[order]], response_offsets),
    }
    tables = [pa.table(responses), manifests.select(["slice", "roster"])]
    return (
        pa.concat_tables(tables, promote_options="permissive")
        .select(_RESPONSE_SCHEMA.names)
        .cast(_RESPONSE_SCHEMA)
    )


def _assign_neighbourhoods(responses: pa.Table, threshold_pct: int) -> pa.Table:
    """Return the documents in one slice with their assigned neighbourhoods."""
    [manifest] = responses.filter(responses["parties"].is_null())["roster"]
    docs = pa.Table.from_struct_array(manifest["texts"].values)
    posting_sizes = np.frombuffer(manifest["party_sizes"].as_py(), np.uint16).astype(
        np.int64
    )
    postings = np.frombuffer(manifest["members"].as_py(), np.uint16)

    posting_ids = _concat_buffers(responses["parties"], np.uint32)
    sizes = posting_sizes[posting_ids]
    doc_indices = postings[
        concat_ranges(sizes_to_offsets(posting_sizes)[posting_ids], sizes)
    ]
    doc_freqs = np.repeat(_concat_buffers(responses["counts"], np.uint32), sizes)
    leaders = np.repeat(_concat_buffers(responses["leaders"], np.int64), sizes)
    order = np.lexsort((leaders, doc_freqs, doc_indices))
    doc_indices = doc_indices[order]
    leaders = leaders[order]

    # A shingle can only be the rarest one shared by two similar sets if enough shingles follow it in frequency order.
    suffix_lengths = np.cumsum(np.bincount(doc_indices, minlength=len(docs)))[
        doc_indices
    ] - np.arange(len(doc_indices))
    in_prefix = (
        100 * suffix_lengths >= threshold_pct * docs["size"].to_numpy()[doc_indices]
    )
    doc_indices = doc_indices[in_prefix]
    leaders = leaders[in_prefix]
    order = np.lexsort((leaders, doc_indices))
    distinct_indices = order[find_run_offsets(doc_indices[order], leaders[order])[:-1]]
    doc_offsets = np.searchsorted(
        doc_indices[distinct_indices], np.arange(len(docs) + 1)
    )
    return docs.append_column(
        "neighbourhoods", to_list_array(leaders[distinct_indices], doc_offsets)
    ).cast(_NEIGHBOURHOOD_SCHEMA)


def _cut(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` into a binary array. Vectorised because a large corpus has millions of buckets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _concat_buffers(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.drop_null().to_pylist()), dtype)
