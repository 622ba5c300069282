"""Exact substring deduplication of a corpus using a distributed suffix sort.

Sorting all suffixes would shuffle hundreds of times the corpus size. Only suffixes at anchors are
sorted, about one per third of a window. See `anchors` for why this misses no duplicates.

1. Count all core hashes. A segment whose core is unique contains no duplicate window.
2. Extract the other segments and group them by core. Sort each group using hash comparisons, both
   forward and backward from the anchor, and find duplicates among adjacent entries.
3. Split hot cores, which are too frequent for one task. Mark identical segments as duplicates and
   keep one copy, split the rest into segments with fewer windows and longer cores, and recount.

Hashes only select candidates. Every removed span is verified byte by byte.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from briefsmith.functions.barrier import optimizer_barrier
from briefsmith.llm import anchors, batches
from briefsmith.llm.batches import is_continuation_byte
from briefsmith.llm.columns import (
    long_id,
    other_columns,
    unnest_columns,
    utf8,
    nest_columns,
)
from briefsmith.llm.groups import with_group_aggregates
from briefsmith.llm.hashing import span_hashes
from briefsmith.llm.storage import checkpoint_and_release
from briefsmith.runtime.scratch import checkpoint

WINDOW_BYTES = 400
PASSAGE_WORDS = 51
MAX_GROUP_SEGMENTS = 2048

# Whether a span qualifies for removal. Must be monotonic: if a span qualifies, so must any span
# that contains it.
SpanPredicate = Callable[[bytes], bool]

_SPLIT_FACTOR = 16
_SORT_BYTES = 2 << 20
_MAX_CACHED_SEGMENTS = 50_000
_WORD_CODE = np.dtype("<u4")
_DOC_FIELD = "doc struct<doc_id: bigint, text_hash: bigint>"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_SEGMENT_SCHEMA = pa.schema(
    {
        "doc": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "start": pa.int64(),
        "end": pa.int64(),
        "lead": pa.int64(),
        "core": pa.int64(),
        "is_hot": pa.bool_(),
        "content": pa.binary(),
    }
)


def _doc_key() -> Column:
    """Build a document key that distinguishes texts with duplicate or null IDs."""
    return F.struct(long_id(), F.xxhash64(utf8()).alias("text_hash"))


def _count_cores(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's distinct cores and the segment count for each core."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segmenter = anchors.AnchorSegmenter(window)
        for chunk in batches.pieces(record_batches, "content"):
            blocks = [
                pa.table({"text_no": segments.text_no, "core": segments.core})
                .group_by(["text_no", "core"], use_threads=False)
                .aggregate([([], "count_all")])
                for segments in segmenter.stretches(chunk["content"])
            ]
            merged = (
                pa.concat_tables(blocks).sort_by("text_no").to_batches()
                if blocks
                else ()
            )
            for counts in merged:
                text_no = counts["text_no"].to_numpy()
                offsets = batches.run_offsets(text_no)
                yield pa.record_batch(
                    {
                        "doc": chunk["doc"].take(text_no[offsets[:-1]]),
                        "core": batches.to_list_array(counts["core"], offsets),
                        "n": batches.to_list_array(counts["count_all"], offsets),
                    }
                )

    return texts.mapInArrow(
        count_partition, f"{_DOC_FIELD}, core array<bigint>, n array<bigint>"
    )


def _filter_shared_cores(
    df: DataFrame, count_expr: Column, hot_threshold: int
) -> DataFrame:
    """Keep rows whose core occurs more than once, and flag skewed cores with `is_hot`."""
    shared = with_group_aggregates(
        df,
        "core",
        "doc",
        [count_expr.alias("total")],
        then=lambda cores: cores.where("total > 1"),
    )
    return shared.withColumn("is_hot", F.col("total") > hot_threshold).drop(
        "salt", "total"
    )


class _SegmentExtractor:
    """Task-local extractor of segments whose core is in their document's `cores` list.

    A segment already seen in this task is a known duplicate, as is its first occurrence. Both are
    emitted as spans (rows without content), so most duplicate content is never shuffled.

    Every occurrence of a duplicate substring lies within one contiguous run of candidate segments.
    A run that is too short to be removed even if fully duplicated is therefore skipped.
    """

    def __init__(self, window: int, goes: SpanPredicate):
        self._anchoring = anchors.AnchorSegmenter(window)
        self._goes = goes
        self._unreported: dict[bytes, dict | None] = {}

    def _runs(
        self, texts: pa.BinaryArray, cores: np.ndarray
    ) -> Iterator[list[anchors.Segments]]:
        run, next_window = [], None
        for segments in self._anchoring.stretches(texts):
            is_candidate = np.isin(segments.core, cores)
            for segment in map(
                anchors.Segments,
                *(column[is_candidate].tolist() for column in segments),
            ):
                if run and (segment.text_no, segment.start) != next_window:
                    yield run
                    run = []
                run.append(segment)
                next_window = segment.text_no, segment.end - self._anchoring.window + 1
        if run:
            yield run

    def _wanted(self, chunk: pa.RecordBatch) -> Iterator[tuple[dict, dict]]:
        docs = chunk["doc"].to_pylist()
        contents = chunk["content"].to_pylist()
        cores, hot_flags = chunk["cores"].flatten().flatten()
        is_hot = dict(zip(cores.to_pylist(), hot_flags.to_pylist()))
        for run in self._runs(chunk["content"], cores.to_numpy()):
            if self._goes(contents[run[0].text_no][run[0].start : run[-1].end]):
                for text_no, start, end, lead, core in run:
                    content = contents[text_no][start:end]
                    yield (
                        {"doc": docs[text_no], "start": start, "end": end},
                        {
                            "lead": lead,
                            "core": core,
                            "is_hot": is_hot[core],
                            "content": content,
                        },
                    )

    def cut(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return the chunk's previously unseen segments and the spans of known duplicates."""
        if len(self._unreported) > _MAX_CACHED_SEGMENTS:
            self._unreported.clear()
        rows, spans = [], []
        for span, segment in self._wanted(chunk):
            first_span = self._unreported.setdefault(segment["content"], span)
            if first_span is span:
                rows.append(span | segment)
                continue
            if first_span:
                rows.append(first_span)
                self._unreported[segment["content"]] = None
            if (
                spans
                and spans[-1]["doc"] is span["doc"]
                and span["start"] <= spans[-1]["end"]
            ):
                spans[-1]["end"] = span["end"]
            else:
                spans.append(span)
        return pa.RecordBatch.from_pylist(rows + spans, _SEGMENT_SCHEMA)


def _extract_segments(texts: DataFrame, window: int, goes: SpanPredicate) -> DataFrame:
    def extract_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            _SegmentExtractor(window, goes).cut,
            batches.pieces(record_batches, "content"),
        )

    return texts.mapInArrow(extract_partition, from_arrow_schema(_SEGMENT_SCHEMA))


def _find_spans_by_sorting(segments: DataFrame, window: int) -> DataFrame:
    """Suffix-sort the segments of each core and return their duplicate spans."""

    def find_spans(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.rebatch_by_group(
            record_batches, "core", "content", _SORT_BYTES
        ):
            group_offsets = batches.run_offsets(chunk["core"].to_numpy())
            indices, starts, ends = anchors.find_repeated_ranges(
                chunk["content"], chunk["lead"].to_numpy(), group_offsets, window
            )
            docs = chunk["doc"].take(indices)
            offsets = chunk["start"].to_numpy()[indices]
            yield pa.record_batch(
                {"doc": docs, "start": offsets + starts, "end": offsets + ends}
            )

    grouped = segments.select("doc", "start", "lead", "core", "content").repartition(
        "core"
    )
    return grouped.sortWithinPartitions("core").mapInArrow(
        find_spans, f"{_DOC_FIELD}, start bigint, end bigint"
    )


def _split_segments(segments: DataFrame, n_offsets: int, window: int) -> DataFrame:
    """Split segments by binning their windows into ranges of `n_offsets` anchor offsets.

    All windows in a bin share `window - n_offsets + 1` bytes, which become the new core.
    """
    lead = F.col("lead")
    min_offset = F.col("lead") + window - F.octet_length("content")
    bin_starts = F.sequence(min_offset - min_offset % n_offsets, lead, F.lit(n_offsets))
    bin_start = F.col("run")
    bin_max = F.least(lead, bin_start + n_offsets - 1)
    bin_min = F.greatest(min_offset, bin_start)

    def slice_content(offset: Column, n_bytes: Column) -> Column:
        return F.substring(
            "content", (lead - offset + 1).cast("int"), n_bytes.cast("int")
        )

    return segments.withColumn("run", F.explode(bin_starts)).select(
        "doc",
        (F.col("start") + lead - bin_max).alias("start"),
        (F.col("start") + lead - bin_min + window).alias("end"),
        (bin_max - bin_start).alias("lead"),
        F.xxhash64(slice_content(bin_start, F.lit(window - n_offsets + 1))).alias(
            "core"
        ),
        slice_content(bin_max, bin_max - bin_min + window).alias("content"),
    )


def _find_candidates(
    texts: DataFrame, window: int, hot_threshold: int, goes: SpanPredicate
) -> DataFrame:
    """Return segments with a non-unique core, plus spans for exact duplicates found within a task."""
    per_doc = checkpoint(_count_cores(texts, window))
    counts = per_doc.select("doc", F.inline(F.arrays_zip("core", "n")))
    shared = _filter_shared_cores(counts, F.sum("n"), hot_threshold)
    cores_by_doc = shared.groupBy("doc").agg(
        F.collect_set(F.struct("core", "is_hot")).alias("cores")
    )
    return _extract_segments(
        texts.join(checkpoint_and_release(cores_by_doc), "doc"), window, goes
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, hot_threshold: int, goes: SpanPredicate
) -> DataFrame:
    """Return possibly overlapping (`doc`, `start`, `end`) spans covering the duplicate windows."""
    segments = checkpoint_and_release(
        _find_candidates(texts, window, hot_threshold, goes)
    )
    span_dfs = [segments.where("is_hot IS NULL")]
    to_sort = [segments.where("NOT is_hot")]
    n_offsets = anchors.n_offsets_for(window)
    while n_offsets and segments.where("is_hot").count():
        position = F.struct("doc", "start")
        aggregates = [F.count("*").alias("n_copies"), F.min(position).alias("first")]
        hot_df = checkpoint(
            with_group_aggregates(
                segments.where("is_hot"), "content", "doc", aggregates
            )
        )
        span_dfs.append(hot_df.where("n_copies > 1"))
        # Once every segment is a single window, exact matching finds all remaining duplicates.
        if n_offsets := min(n_offsets - 1, max(n_offsets // _SPLIT_FACTOR, 1)):
            subsegments = _split_segments(
                hot_df.where(position == F.col("first")), n_offsets, window
            )
            segments = checkpoint(
                _filter_shared_cores(subsegments, F.count("*"), hot_threshold)
            )
            to_sort.append(segments.where("NOT is_hot"))
    span_dfs.append(
        _find_spans_by_sorting(reduce(DataFrame.unionByName, to_sort), window)
    )
    return reduce(
        DataFrame.union, (df.select("doc", "start", "end") for df in span_dfs)
    )


def _encode_words(texts: DataFrame) -> DataFrame:
    """Encode each text as a sequence of fixed-width word hashes, dropping whitespace."""

    def encode_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.pieces(record_batches, "content"):
            contents = chunk["content"].to_pylist()
            data = np.frombuffer(b" ".join([b"", *contents, b""]), np.uint8)
            is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
            starts, ends = (np.flatnonzero(np.diff(is_space)) + 1).reshape(-1, 2).T
            codes = span_hashes(data, starts, ends).astype(_WORD_CODE)
            offsets = starts.searchsorted(
                batches.sizes_to_offsets([len(text) + 1 for text in contents])
            )
            encoded = pa.array(
                [codes[a:b].tobytes() for a, b in pairwise(offsets)], pa.binary()
            )
            yield pa.record_batch({"doc": chunk["doc"], "content": encoded})

    return texts.mapInArrow(encode_partition, f"{_DOC_FIELD}, content binary")


def _count_passage_words(
    texts: DataFrame, min_words: int, hot_threshold: int
) -> DataFrame:
    """Count the words in duplicate passages of at least `min_words` words.

    Returns `doc` and `n_passage_words` for the documents that contain such a passage.
    """

    def add_span(acc: Column, span: Column) -> Column:
        start, end = (F.greatest(acc["end"], span[bound]) for bound in ("start", "end"))
        return F.struct((acc["n"] + end - start).alias("n"), end.alias("end"))

    width = _WORD_CODE.itemsize
    encoded = _encode_words(texts).where(F.octet_length("content") >= min_words * width)
    spans = _find_repeated_spans(
        encoded, min_words * width, hot_threshold, lambda span: True
    )
    word_span = F.struct(
        F.ceil(F.col("start") / width).alias("start"),
        F.floor(F.col("end") / width).alias("end"),
    )
    initial = F.struct(*(F.lit(0).cast("bigint").alias(name) for name in ("n", "end")))
    coverage = F.aggregate(F.sort_array(F.collect_set(word_span)), initial, add_span)
    return checkpoint_and_release(
        spans.groupBy("doc").agg(coverage["n"].alias("n_passage_words"))
    )


def _remove_spans(
    text: bytes, spans: list[dict], whole_characters: bool, goes: SpanPredicate
) -> dict:
    """Merge overlapping or adjacent sorted spans, then remove those accepted by `goes`."""
    merged = []
    for start, end in map(dict.values, spans):
        while whole_characters and start and is_continuation_byte(text[start]):
            start -= 1
        while whole_characters and end < len(text) and is_continuation_byte(text[end]):
            end += 1
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    removed = [(start, end) for start, end in merged if goes(text[start:end])]
    boundaries = [0, *chain.from_iterable(removed), len(text)]
    return {
        "spans": removed,
        "kept": b"".join(text[a:b] for a, b in batched(boundaries, 2)),
    }


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    max_group_segments: int = MAX_GROUP_SEGMENTS,
    whole_characters: bool = False,
    goes: SpanPredicate = lambda span: True,
    passage_words: int | None = None,
) -> DataFrame:
    """Add `removed_spans` (duplicate byte ranges) and `kept_bytes` (the remaining UTF-8 text).

    A byte is removed if it lies in a substring of `window` bytes that also occurs elsewhere in the
    same or another document. All occurrences are removed, including the first. Spans are maximal
    [`start`, `end`) ranges of such bytes; `whole_characters` expands them to character boundaries.
    Each sort group holds at most `max_group_segments` segments.

    The `goes` predicate can make removal stricter than the window length alone. Every duplicate
    substring it accepts is still removed, and spans it rejects never are. A span made up of
    shorter duplicates may then be retained.

    A passage of many short words may be shorter than a window and so be retained. Setting
    `passage_words` adds `n_passage_words`, the number of words in duplicate passages of at least
    that many words, removed or not. Words are split on ASCII whitespace and compared by 32-bit hash.

    Null text is treated as empty. Each row is a separate document regardless of its ID, so
    duplicate rows match each other and rows with null IDs are included. Empty input produces
    empty output.
    """

    @F.arrow_udf("spans array<struct<start: bigint, end: bigint>>, kept binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        rows = [
            ranges and _remove_spans(text, ranges, whole_characters, goes)
            for text, ranges in pairs
        ]
        return pa.array(
            rows, pa.struct({"spans": pa.list_(_SPAN_TYPE), "kept": pa.binary()})
        )

    texts = docs.select(_doc_key().alias("doc"), utf8().alias("content"))
    passages = (
        _count_passage_words(texts, passage_words, max_group_segments)
        if passage_words
        else None
    )
    count_columns = ["n_passage_words"] if passage_words else []
    eligible_texts = texts.where(F.octet_length("content") >= window)
    spans = _find_repeated_spans(eligible_texts, window, max_group_segments, goes)
    spans_by_doc = spans.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    row = F.struct(
        *other_columns(docs, ["removed_spans", "kept_bytes", *count_columns])
    )
    joined = docs.select(_doc_key().alias("doc"), row.alias("row")).join(
        spans_by_doc, "doc", "left"
    )
    if passage_words:
        joined = joined.join(passages, "doc", "left")
    removal_result = remove_spans_udf(
        F.when(F.col("spans").isNotNull(), utf8("row.text")), "spans"
    )
    return joined.withColumn("cut", optimizer_barrier(removal_result)).select(
        "row.*",
        F.coalesce("cut.spans", F.array()).alias("removed_spans"),
        F.coalesce("cut.kept", utf8("row.text")).alias("kept_bytes"),
        *(F.zeroifnull(name).alias(name) for name in count_columns),
    )


def remove_repeats(
    docs: DataFrame, min_words: int = PASSAGE_WORDS, min_bytes: int = WINDOW_BYTES
) -> DataFrame:
    """Remove duplicate passages from `text` and drop documents left empty as a result.

    A passage has at least `min_words` words or, for scripts without spaces, `min_bytes` bytes. The
    search window is the smallest possible passage size, so passages of short words are not missed.
    Shorter duplicates, such as a license line, are kept unless adjacent ones add up to a passage.

    A partially duplicated multi-byte character is removed entirely. Texts without duplicates
    (including nulls) and all other columns are unchanged.
    """

    def is_passage(span: bytes) -> bool:
        return len(span) >= min_bytes or len(span.split()) >= min_words

    window = min(2 * min_words - 1, min_bytes)
    annotated = find_repeats(
        nest_columns(docs, "doc_id"), window, whole_characters=True, goes=is_passage
    )
    has_repeats = F.size("removed_spans") > 0
    text = F.when(has_repeats, F.col("kept_bytes").cast("string")).otherwise(
        F.col("text")
    )
    return unnest_columns(
        annotated.withColumn("text", text).where(~has_repeats | (F.col("text") != "")),
        like=docs,
    )
