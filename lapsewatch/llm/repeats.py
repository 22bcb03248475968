"""Exact substring deduplication: find and remove long repeated byte strings using suffix arrays.

Identical windows must land in the same shard, and each shard must fit in a single task:

1. Each window has an *anchor*, the position of its minimizer (smallest hash), and a *core*, a
   fixed-length substring starting there. Both depend only on the window's content. Consecutive
   windows that share an anchor form a *piece*.
2. Pieces are partitioned by core. A piece with a unique core cannot match, so it is filtered out
   before its content is shuffled.
3. Identical pieces are deduplicated and shuffled once with their count. A skewed core (one with too
   many distinct pieces) is lengthened, which subdivides its pieces, at worst into single windows.
4. Each shard's suffix array and longest common prefix (LCP) array identify its repeated windows.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    nvl,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from lapsewatch.llm.batches import sizes_to_offsets, iter_slices, rebatch_by_key
from lapsewatch.llm.documents import (
    KEY_COLUMNS,
    join_on_doc_key,
    select_with_key,
    null_to_empty,
    store,
    materialise_and_clean_up,
    temp_column_name,
)
from lapsewatch.llm.induced_sort import permuted_lcp_array, suffix_array
from lapsewatch.operators.skew import skew_join
from lapsewatch.session import get_task_count

WINDOW_BYTES = 200
MIN_WINDOW_BYTES = 24

# A shard holds at most PIECES_PER_SHARD + PIECES_PER_CORE pieces, each shorter than two windows.
PIECES_PER_SHARD = 6144
PIECES_PER_CORE = 1024

_WINDOWS_PER_STEP = 1 << 16
_PIECES_PER_BATCH = 1 << 14
_REFINEMENT_FACTOR = 8
_SEPARATOR, _FIRST_BYTE = 1, 2
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, name: str = "repeated_spans"
) -> DataFrame:
    """Add column ``name`` with the maximal UTF-8 byte spans covered by repeated windows.

    A window is ``window`` bytes long. Each span has a zero-based ``start`` and an exclusive
    ``end``. Occurrences may overlap or be in the same document, but never cross a document
    boundary. All occurrences are reported, so no tie-breaking is needed and duplicate rows match
    each other. Null texts and texts shorter than a window have no spans. Null ``doc_id`` values,
    empty input and extra columns are supported.
    """
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"A window needs at least {MIN_WINDOW_BYTES} bytes.")
    spans = materialise_and_clean_up(
        docs.sparkSession, partial(_repeated_spans, docs, window)
    )
    return join_on_doc_key(
        docs,
        spans,
        lambda matched: {name: nvl(matched["spans"], F.array().cast(_SPANS_TYPE))},
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove the spans found by `find_repeats` from ``text`` and drop documents left empty.

    A multi-byte character split by a span boundary is removed entirely. Documents without spans
    are unchanged, including those with null or empty text.
    """
    spans_col = temp_column_name()
    has_repeats = F.size(spans_col) > 0
    remaining_text = _remove_spans(col(spans_col), whole_characters=True).cast("string")
    deduplicated_df = find_repeats(docs, window, spans_col).withColumn(
        "text", when(has_repeats, remaining_text).otherwise(col("text"))
    )
    return deduplicated_df.filter(~has_repeats | (col("text") != "")).drop(spans_col)


def bytes_outside_spans(spans: Column) -> Column:
    """Return the bytes of ``text`` outside ``spans``. The result may not be valid UTF-8."""
    return nvl(_remove_spans(spans, whole_characters=False), _text_bytes())


def _text_bytes() -> Column:
    return null_to_empty().cast("binary")


def _remove_spans(spans: Column, whole_characters: bool) -> Column:
    def remove_from_text(
        content: bytes | None, starts: list[int], ends: list[int]
    ) -> bytes | None:
        if content is None:
            return None
        segments = (
            content[start:end]
            for start, end in zip([0, *ends], [*starts, len(content)])
        )
        if whole_characters:
            segments = (
                segment.decode(errors="ignore").encode() for segment in segments
            )
        return b"".join(segments)

    def remove_from_batch(
        contents: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        columns = (array.to_pylist() for array in (contents, starts, ends))
        return pa.array(map(remove_from_text, *columns), pa.binary())

    affected_text = when(F.size(spans) > 0, _text_bytes())
    return arrow_udf(remove_from_batch, "binary").asNondeterministic()(
        affected_text, spans["start"], spans["end"]
    )


def _repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    pieces = _split_skewed_cores(_pieces_with_shared_core(docs, window), window)
    repeats = store(
        pieces.groupBy("core", "digest", "content")
        .agg(F.sum("copies").alias("copies"))
        .repartition(get_task_count(docs.sparkSession), "core")
        .sortWithinPartitions("core")
        .mapInArrow(
            partial(_search_shards, window), "core long, digest long, low int, high int"
        )
    )
    repeated_ranges = skew_join(
        pieces.drop("content", "lead"), repeats, ["core", "digest"], "inner"
    )
    boundaries = repeated_ranges.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_list(col("start") + col("low"))).alias("starts"),
        sort_array(collect_list(col("start") + col("high"))).alias("ends"),
    )
    starts, ends = col("starts"), col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: nvl(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: nvl(end < get(starts, i + 1), lit(True))
    )
    return boundaries.select(
        *KEY_COLUMNS,
        arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE).alias("spans"),
    )


def _anchor_range(window: int) -> int:
    """Return the number of candidate anchor positions at the start of a window (a power of two)."""
    return 1 << (2 * window // 3).bit_length() - 1


def _pieces_with_shared_core(docs: DataFrame, window: int) -> DataFrame:
    """Return the pieces whose core occurs more than once.

    ``start`` is the piece's offset in its text, ``lead`` is the anchor's offset in the piece, and
    ``copies`` is the number of identical source rows.
    """
    key_schema = f"doc_id {docs.select('doc_id').dtypes[0][1]}, doc_key long"
    locations = store(
        select_with_key(docs, _text_bytes().alias("content")).mapInArrow(
            partial(_locate_pieces, window),
            f"{key_schema}, core long, start int, lead int, size int",
        )
    )
    shared_cores = store(
        locations.groupBy("core").count().filter("count > 1").select("core")
    )
    candidate_locations = store(
        skew_join(locations, shared_cores, ["core"], "left_semi")
        .groupBy(*locations.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            collect_list(struct("core", "start", "lead", "size", "copies")).alias(
                "places"
            )
        )
    )
    candidate_docs = join_on_doc_key(
        docs.select("doc_id", "text"),
        candidate_locations,
        lambda matched: {"places": matched["places"]},
        "inner",
    )
    pieces = select_with_key(
        candidate_docs, _text_bytes().alias("content"), col("places")
    ).mapInArrow(
        _extract_pieces,
        f"{key_schema}, core long, start int, lead int, copies long, content binary",
    )
    return store(pieces.withColumn("digest", xxhash64("content")))


def _locate_pieces(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    core_size = window - _anchor_range(window) + 1
    for docs in (
        batch[rows] for batch in batches for rows in iter_slices(batch["content"])
    ):
        content = b"".join(docs["content"].to_pylist())
        if len(content) < window:
            continue
        offsets = sizes_to_offsets(pc.binary_length(docs["content"]).to_numpy())
        change_points, anchors = _anchor_changes(content, window)
        starts = np.union1d(change_points, offsets[offsets < len(content)])
        doc_idx = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(content)) + window - 1, offsets[doc_idx + 1]
        )
        doc_idx, starts, ends = (
            array[ends - starts >= window] for array in (doc_idx, starts, ends)
        )
        anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
        cores = [
            xxhash.xxh3_64_intdigest(content[pos : pos + core_size])
            for pos in anchors.tolist()
        ]
        yield pa.record_batch(
            {
                **{name: docs[name].take(doc_idx) for name in KEY_COLUMNS},
                "core": np.array(cores, np.uint64).view(np.int64),
                "start": (starts - offsets[doc_idx]).astype(np.int32),
                "lead": (anchors - starts).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
            }
        )


def _anchor_changes(content: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor changes, and the new anchor at each."""
    reach = _anchor_range(window)
    num_windows = len(content) - window + 1
    byte_ngrams = np.ndarray(len(content) - 7, "<u8", content, strides=1)
    change_points = []
    anchors = []
    previous_anchor = -1
    for chunk_start in range(0, num_windows, _WINDOWS_PER_STEP):
        ngrams = byte_ngrams[
            chunk_start : min(chunk_start + _WINDOWS_PER_STEP, num_windows) + reach - 1
        ]
        # Pack the hash into the high bits and the position into the low bits, so that the
        # minimum is the leftmost smallest hash.
        minimizers = ngrams * np.uint64(0x9E3779B97F4A7C15) >> 32 << 32
        minimizers |= np.arange(len(ngrams), dtype=np.uint64)
        for level in range(reach.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << level)], minimizers[1 << level :]
            )
        positions = (minimizers & 0xFFFFFFFF).view(np.int64) + chunk_start
        change_idx = np.flatnonzero(np.diff(positions, prepend=previous_anchor) != 0)
        change_points.append(change_idx + chunk_start)
        anchors.append(positions[change_idx])
        previous_anchor = positions[-1]
    return np.concatenate(change_points), np.concatenate(anchors)


def _extract_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows] for batch in batches for rows in iter_slices(batch["content"])
    ):
        contents = docs["content"].to_pylist()
        locations = pa.Table.from_struct_array(docs["places"].flatten())
        locations = locations.append_column(
            "doc", pc.list_parent_indices(docs["places"])
        )
        for chunk in locations.to_batches(_PIECES_PER_BATCH):
            extents = zip(
                *(chunk[name].to_numpy().tolist() for name in ("doc", "start", "size"))
            )
            pieces = [
                contents[doc_idx][start : start + size]
                for doc_idx, start, size in extents
            ]
            yield pa.record_batch(
                {
                    **{name: docs[name].take(chunk["doc"]) for name in KEY_COLUMNS},
                    **{
                        name: chunk[name]
                        for name in ("core", "start", "lead", "copies")
                    },
                    "content": pa.array(pieces, pa.binary()),
                }
            )


def _split_skewed_cores(pieces: DataFrame, window: int) -> DataFrame:
    """Subdivide pieces until no core has more than `PIECES_PER_CORE` distinct pieces."""
    bounded_dfs, reach = [], _anchor_range(window)
    while reach > 1:
        distinct_counts = pieces.groupBy("core").agg(
            count_distinct("digest").alias("variety")
        )
        skewed_cores = store(
            distinct_counts.filter(col("variety") > PIECES_PER_CORE).select("core")
        )
        if skewed_cores.isEmpty():
            break
        reach = max(1, reach // _REFINEMENT_FACTOR)
        bounded_dfs.append(skew_join(pieces, skewed_cores, ["core"], "left_anti"))
        pieces = store(
            _subdivide_pieces(
                skew_join(pieces, skewed_cores, ["core"], "left_semi"), window, reach
            )
        )
    return reduce(DataFrame.unionByName, bounded_dfs, pieces)


def _subdivide_pieces(pieces: DataFrame, window: int, reach: int) -> DataFrame:
    """Split each piece into bands of windows by their distance to the anchor.

    The substring shared by a band's windows becomes its new core.
    """
    lead = col("lead")
    last_start = length("content") - window
    bands = sequence(floor((lead - last_start) / reach), floor(lead / reach))
    anchor = (lead - col("band") * reach).cast("int")
    band_start = greatest(anchor - reach + 1, lit(0))
    content = substring(
        "content", band_start + 1, least(anchor, last_start) - band_start + window
    )
    core = substring("content", anchor + 1, window - reach + 1)
    return pieces.withColumn("band", explode(bands)).select(
        *KEY_COLUMNS,
        "copies",
        xxhash64("core", "band", core).alias("core"),
        (col("start") + band_start).alias("start"),
        (anchor - band_start).alias("lead"),
        content.alias("content"),
        xxhash64(content).alias("digest"),
    )


def _search_shards(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges of each piece that are covered by runs of repeated windows."""
    for shard in rebatch_by_key(batches, "core", PIECES_PER_SHARD):
        sizes = pc.binary_length(shard["content"]).to_numpy() + 1
        offsets = sizes_to_offsets(sizes)
        concatenated = b"\0".join(shard["content"].to_pylist()) + b"\0\0"
        text = np.frombuffer(concatenated, np.uint8).astype(np.uint16) + _FIRST_BYTE
        text[offsets[1:] - 1], text[-1] = _SEPARATOR, 0

        predecessors, lcp = permuted_lcp_array(text, suffix_array(text))
        is_full_window = np.arange(offsets[-1]) < np.repeat(offsets[1:] - window, sizes)
        has_match = is_full_window & (lcp[:-1] >= window)
        is_repeated = has_match | is_full_window & np.repeat(
            shard["copies"].to_numpy() > 1, sizes
        )
        is_repeated[predecessors[:-1][has_match]] = True

        boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
        piece_idx = np.searchsorted(offsets, boundaries[::2], "right") - 1
        yield pa.record_batch(
            {
                **{
                    name: shard[name].to_numpy()[piece_idx]
                    for name in ("core", "digest")
                },
                "low": (boundaries[::2] - offsets[piece_idx]).astype(np.int32),
                "high": (boundaries[1::2] + window - 1 - offsets[piece_idx]).astype(
                    np.int32
                ),
            }
        )
