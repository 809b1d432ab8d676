"""Deduplicate exact and near-duplicate passages across documents, keeping the first occurrence.

The search uses seed-chain-align. A seed is a word n-gram. A candidate span is a range of words
with enough seeds from earlier documents to be a possible passage. One of the seeds that a passage
shares with its source must be the rarest, so only seeds that can be the rarest in a span are looked
up. These are the probes. Around each hit, the seeds of both texts are matched, chained and aligned
(see `alignment`).

Probes are first matched to the first occurrence of their seed, so a passage in a million documents
costs a million matches rather than one per document pair. Rare probes are then matched to all their
other occurrences. Any words still uncut can only belong to a passage whose seeds are all frequent,
and those seeds are looked up in pairs (see `brackets`). Brackets are matched to their occurrences
earliest first, in a growing range per pass, until their words are cut or no earlier one remains.

Seeds that span less than the minimum length can still belong to a passage whose ends are too
heavily edited to contain seeds. They are matched only to their first occurrence. Otherwise, every
frequent line would pair up all documents that contain it.

Most hits are false positives, so they are prefiltered on sketches of one byte per word, and words
are fetched only for the remaining hits. Equal words have equal bytes, so the prefilter has no false
negatives.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pointmill.llm import arrays, brackets, overlaps, parcels
from pointmill.llm.alignment import (
    Anchor,
    Passage,
    AlignmentCache,
    align_chain,
    chain_anchors,
    compute_edit_cost,
    find_last_at_least,
    extend_passage_ends,
)
from pointmill.llm.frames import (
    MAX_BROADCAST_BYTES,
    deduplicate_by_id,
    temp_column_name,
    with_struct_fields,
)
from pointmill.llm.scratch import Store, scratch
from pointmill.llm.seeds import REPEAT_DTYPE, find_repeated_seeds, seed_keys
from pointmill.llm.words import TokenizedTexts, hash_runs
from pointmill.operators.skew import broadcast_if_small
from pointmill.session import configured, get_shuffle_partitions
from pointmill.workspace import materialise

PASSAGE_COLUMNS = ["start", "end", "source_id", "source_start", "source_end", "edits"]

# Factor by which the limit on occurrences searched per seed grows with each pass.
_GROWTH_FACTOR = 8

# Seeds with up to this many other occurrences are matched individually; the rest use brackets.
_FREQUENT_SEED_THRESHOLD = 8

# A document's matches are split into parts with up to about this many occurrences of each seed.
_OCCURRENCES_PER_PART = 512

# Each pass processes documents in shards, so its shuffles never greatly exceed the corpus size.
_MIN_SHIFT_WORDS = 1 << 25
_WORDS_PER_MATCH = 4

_HASH_BYTES = 8
_EXCERPT_BATCH_SIZE = 4096
_MATCH_BATCH_SIZE = 1 << 16
_ALIGNMENT_CACHE_SIZE = 1 << 18
_COMPRESSION_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_DOCUMENT_KEY = ["id", "text_key"]
_INT_LIST_TYPE = pa.list_(pa.int32())
_SEED_SCHEMA = "id long, key long, start int"

# A document's seeds that still need matching beyond their first occurrence.
_SHARED_SEED_DTYPE = np.dtype(
    [("seed", "i8"), ("count", "i8"), ("start", "i4"), ("may_probe", "?")]
)

# `hits` packs four integers per anchor: its fields and its chain index.
_EXCERPT_FIELDS = {
    "source_id": pa.int64(),
    "offset": pa.int32(),
    "end": pa.int32(),
    "hits": pa.binary(),
}
_UNCHAINED = -1
_CHAINED_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "part": pa.int64(),
        "shared": pa.binary(),
        "cut": pa.list_(_INT_LIST_TYPE),
        "excerpts": pa.list_(pa.struct(_EXCERPT_FIELDS)),
    }
)
_SCREENED_SCHEMA = pa.schema(
    [_CHAINED_SCHEMA.field("id"), _CHAINED_SCHEMA.field("excerpts")]
)
_PASSAGE_TYPE = pa.struct(
    {**dict.fromkeys(Passage._fields, pa.int32()), "source_id": pa.int64()}
)
_STATE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "shared": pa.binary(),
        "passages": pa.list_(_PASSAGE_TYPE),
        "cut": pa.list_(_INT_LIST_TYPE),
    }
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Thresholds that define a repeated passage.

    A passage has at least `min_words` words, of which at least the fraction `min_identity` are
    unedited. It has at most `max_edits` edits in a row without a seed (`seed_words` consecutive
    matching words) between them. Matching words outnumber edits at both ends. Chaining seeds costs
    `gap_cost` per skipped word.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_edits: int = 6
    seed_words: int = 4
    gap_cost: float = 0.05

    def __post_init__(self) -> None:
        if self.seed_words > min(self.min_words, compute_edit_cost(self.min_identity)):
            raise ValueError("a passage of min_words and min_identity must hold a seed")

    @property
    def min_core(self) -> int:
        """Minimum words from a passage's first seed to its last, with all edits outside them."""
        edits = int(self.min_words / compute_edit_cost(self.min_identity))
        return max(self.min_words - edits * self.seed_words, self.seed_words)

    @property
    def margin(self) -> int:
        """Number of context words to align on either side of a hit."""
        return 2 * self.min_words

    @property
    def max_step(self) -> int:
        """Maximum distance in words between a passage's consecutive seeds, in text or source."""
        return self.max_edits * self.seed_words + 1

    @property
    def bracket(self) -> range:
        """Distances at which two seeds enclose any word in a span of at least `min_words`."""
        min_distance = self.min_words - self.seed_words
        return range(min_distance, max(min_distance, 1) + self.max_step)

    @property
    def source_bracket(self) -> range:
        """Bracket distances in the source, allowing `max_edits` words gained or lost per seed."""
        min_distance = self.bracket[0]
        max_distance = self.bracket[-1]
        edited_length = self.seed_words + self.max_edits
        return range(
            min_distance * self.seed_words // edited_length,
            max_distance * edited_length // self.seed_words + 1,
        )


def find_repeated_passages(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    search: PassageSearchConfig = PassageSearchConfig(),
    reread: bool = False,
) -> DataFrame:
    """Find passages that also occur in a document with a smaller integer id.

    Each row has the id and `PASSAGE_COLUMNS`: words `start .. end - 1` are `edits` edits away from
    `source_start .. source_end - 1` of document `source_id`. Passages may overlap. Words are split
    on whitespace, indexed from 0 and compared by 64-bit hash with ASCII case folding.

    Repeats within a single document are ignored, as are null texts, short texts and rows with a
    null id. If an id is duplicated, one of its texts is selected by hash. Other columns are
    ignored, and empty input returns an empty result.

    The texts are read several times, so they are first copied to the shared folder. Set `reread`
    to skip that copy when `docs` is read directly from files.
    """
    with scratch(docs.sparkSession) as store:
        passages = _find_passages(docs, id_col, text_col, search, reread, store)
        return materialise(passages.select(F.col("id").alias(id_col), *PASSAGE_COLUMNS))


def remove_repeated_passages(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    search: PassageSearchConfig = PassageSearchConfig(),
    reread: bool = False,
) -> DataFrame:
    """Remove the passages reported by `find_repeated_passages` from the texts.

    All rows are returned, with the `removed_words` and `passages` columns added or replaced. A
    fully removed text becomes an empty string. Each passage is removed with its trailing
    whitespace. Everything else is preserved byte for byte, including null texts. If an id is
    duplicated, only rows with the text selected for that id are modified.
    """
    key_col = temp_column_name()
    passages_col = temp_column_name()
    with scratch(docs.sparkSession) as store:
        passages_by_doc = materialise(
            _find_passages(docs, id_col, text_col, search, reread, store)
            .groupBy(F.struct(*_DOCUMENT_KEY).alias(key_col))
            .agg(
                F.sort_array(F.collect_set(F.struct(*PASSAGE_COLUMNS))).alias(
                    passages_col
                )
            )
        )
    keyed = docs.withColumn(key_col, F.struct(*_document_key_columns(id_col, text_col)))
    joined = keyed.join(
        broadcast_if_small(passages_by_doc, MAX_BROADCAST_BYTES), key_col, "left"
    )
    remove_udf = arrays.sliced_udf(
        partial(_remove_passages, text_col), f"`{text_col}` string, removed_words long"
    )
    return (
        with_struct_fields(joined, remove_udf(text_col, passages_col))
        .withColumn("passages", F.coalesce(passages_col, F.array()))
        .drop(key_col, passages_col)
    )


def _document_key_columns(id_col: str, text_col: str) -> list[Column]:
    return [
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(text_col).alias("text_key"),
    ]


class _Corpus(NamedTuple):
    """Texts (`text`) and sketches (`text_key`, `sketch`), each with one row per `id`."""

    texts: DataFrame
    sketches: DataFrame


def _find_passages(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    search: PassageSearchConfig,
    reread: bool,
    store: Store,
) -> DataFrame:
    with configured(docs.sparkSession, _COMPRESSION_SETTINGS):
        corpus = _build_corpus(docs, id_col, text_col, reread, store)
        n_words = corpus.sketches.agg(F.sum(F.length("sketch"))).first()[0] or 0
        stride = max(search.min_words // 2, 1)
        repeats = find_repeated_seeds(
            corpus.texts, n_words, search.seed_words, stride, store
        )
        match_first = partial(_match_first_occurrences, search)
        chained = parcels.shuffle_and_sort(repeats).mapInArrow(
            match_first, from_arrow_schema(_CHAINED_SCHEMA)
        )
        states = [_run_pass(chained, corpus, n_words, 1, search, store)]
        states += _run_remaining_passes(
            states[0], repeats, corpus, n_words, search, store
        )
    all_states = reduce(DataFrame.union, states)
    return all_states.select("id", F.inline("passages")).join(
        corpus.sketches.select(_DOCUMENT_KEY), "id"
    )


def _run_remaining_passes(
    state: DataFrame,
    repeats: DataFrame,
    corpus: _Corpus,
    n_words: int,
    search: PassageSearchConfig,
    store: Store,
) -> list[DataFrame]:
    """Match single seeds, then brackets, to their remaining occurrences and return the states."""

    def match_and_align(
        state: DataFrame, probes: DataFrame, partners: DataFrame, max_rank: int
    ) -> DataFrame:
        states = []
        load = _estimate_match_count(probes, partners) * _WORDS_PER_MATCH
        match_fn = (
            brackets.matches
            if max_rank > _FREQUENT_SEED_THRESHOLD
            else _join_probes_to_sources
        )
        for shard in _split_by_load(probes, load, n_words, "matches") if load else []:
            hits = _group_matches_by_document(
                match_fn(shard, partners), state, _num_parts(max_rank)
            )
            chained = hits.mapInArrow(
                partial(_chain_matches, search), from_arrow_schema(_CHAINED_SCHEMA)
            )
            states.append(_run_pass(chained, corpus, n_words, max_rank, search, store))
        all_states.extend(states)
        return reduce(DataFrame.union, states, state.limit(0))

    all_states = []
    has_pending_seeds = F.length("shared") > 0
    if (state := state.where(has_pending_seeds)).isEmpty():
        return all_states
    probes = store(state.mapInArrow(partial(_emit_probe_seeds, search), _SEED_SCHEMA))
    occurrences = _find_source_occurrences(
        repeats.mapInArrow(_emit_source_seeds, _SEED_SCHEMA), probes, store
    )
    updated = match_and_align(
        state,
        probes,
        store(_select_occurrence_range(occurrences, 1, _FREQUENT_SEED_THRESHOLD)),
        _FREQUENT_SEED_THRESHOLD,
    )
    state = updated.union(store(state.join(updated.select("id"), "id", "left_anti")))

    occurrences, tried, max_rank = None, 0, _FREQUENT_SEED_THRESHOLD * _GROWTH_FACTOR
    while not (state := state.where(has_pending_seeds)).isEmpty():
        probes = store(
            state.mapInArrow(
                partial(_emit_probe_brackets, search), brackets.BRACKET_SCHEMA
            )
        )
        if occurrences is None:
            frequent_seeds = parcels.shuffle_and_sort(
                parcels.filter_records(repeats, REPEAT_DTYPE, _is_frequent)
            )
            source_brackets = frequent_seeds.mapInArrow(
                partial(_emit_source_brackets, search), brackets.BRACKET_SCHEMA
            )
            occurrences = store(
                _find_source_occurrences(source_brackets, probes, store)
            )
        state = match_and_align(
            state,
            probes,
            store(_select_occurrence_range(occurrences, tried, max_rank)),
            max_rank,
        )
        tried, max_rank = max_rank, max_rank * _GROWTH_FACTOR
    return all_states


def _build_corpus(
    docs: DataFrame, id_col: str, text_col: str, reread: bool, store: Store
) -> _Corpus:
    """Build the corpus. Texts are shuffled only if ids are duplicated, and then always stored."""
    texts = docs.select(
        *_document_key_columns(id_col, text_col), F.col(text_col).alias("text")
    )
    texts = texts.where("id IS NOT NULL")
    has_duplicate_ids = not texts.groupBy("id").count().where("count > 1").isEmpty()
    texts = texts.where("text IS NOT NULL")
    if has_duplicate_ids:
        texts = deduplicate_by_id(texts, *_DOCUMENT_KEY)
    sketch_udf = arrays.sliced_udf(partial(_pack_word_hashes, np.uint8), "binary")
    sketched = texts.withColumn("sketch", sketch_udf("text"))
    if reread and not has_duplicate_ids:
        return _Corpus(texts, store(sketched.drop("text")))
    stored = store(sketched)
    return _Corpus(stored, stored)


def _pack_word_hashes(dtype: type, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, fold_case=True)
    return arrays.pack_bytes(words.hashes().astype(dtype, copy=False), words.bounds)


def _semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return rows.join(
        broadcast_if_small(keys, MAX_BROADCAST_BYTES), keys.columns, "left_semi"
    )


def _split_by_load(
    docs: DataFrame, load: int, n_words: int, salt: str
) -> list[DataFrame]:
    """Hash-partition documents so no shard's share of `load`, in words, exceeds the corpus size."""
    n_shards = 1 + load // max(n_words, _MIN_SHIFT_WORDS)
    shard_id = F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n_shards))
    return [docs.where(shard_id == i) for i in range(n_shards)]


def _run_pass(
    chained: DataFrame,
    corpus: _Corpus,
    n_words: int,
    tried: int,
    search: PassageSearchConfig,
    store: Store,
) -> DataFrame:
    """Screen and align the excerpts. Only the returned document state remains on disk."""
    span = search.min_words if tried > 1 else search.min_core
    is_whole = _num_parts(tried) == 1
    with scratch(corpus.texts.sparkSession) as temp_store:
        chained = temp_store(chained)
        shards = _split_by_load(
            chained, _count_excerpt_words(chained) // _HASH_BYTES, n_words, "sketches"
        )
        screened_shards = [
            _screen_excerpts(shard, corpus, span, is_whole, search, temp_store)
            for shard in shards
        ]
        screened, docs = reduce(DataFrame.union, screened_shards), chained.select(
            "id", "shared", "cut"
        )
        if not is_whole:
            docs = docs.dropDuplicates(["id"])
        load = _count_excerpt_words(screened)
        shards = zip(
            *(_split_by_load(df, load, n_words, "excerpts") for df in (docs, screened))
        )
        states = [
            _compute_state(*shard, corpus, span, tried, search, store)
            for shard in shards
        ]
    return reduce(DataFrame.union, states)


def _count_excerpt_words(chained: DataFrame) -> int:
    return (
        chained.select(F.inline("excerpts")).selectExpr("sum(end - offset)").first()[0]
        or 0
    )


def _screen_excerpts(
    chained: DataFrame,
    corpus: _Corpus,
    span: int,
    is_whole: bool,
    search: PassageSearchConfig,
    store: Store,
) -> DataFrame:
    with scratch(corpus.texts.sparkSession) as temp_store:
        sketches = _select_required_texts(
            corpus.sketches.selectExpr("id", "sketch AS words"), chained, temp_store
        )
        sketches = sketches.where("id IS NOT NULL").select("id", "words")
        key = ["id"] if is_whole else ["id", "part"]
        sketched = _with_words(
            chained.select(*key, "cut"), chained, key, sketches, sketches, 1
        )
        screen = partial(_screen_batches, search, span, is_whole)
        return store(sketched.mapInArrow(screen, from_arrow_schema(_SCREENED_SCHEMA)))


def _compute_state(
    docs: DataFrame,
    screened: DataFrame,
    corpus: _Corpus,
    span: int,
    tried: int,
    search: PassageSearchConfig,
    store: Store,
) -> DataFrame:
    with scratch(corpus.texts.sparkSession) as temp_store:
        required_texts = _select_required_texts(
            corpus.texts.select("id", "text"), screened, temp_store
        )
        hash_udf = arrays.sliced_udf(partial(_pack_word_hashes, np.uint64), "binary")
        doc_words, source_words = (
            required_texts.where(role).select("id", hash_udf("text").alias("words"))
            for role in ("is_later", "is_source")
        )
        docs_with_words = _with_words(
            docs, screened, ["id"], doc_words, source_words, _HASH_BYTES
        )
        align = partial(
            _align_batches, search, span, min(tried, _FREQUENT_SEED_THRESHOLD)
        )
        return store(
            docs_with_words.mapInArrow(align, from_arrow_schema(_STATE_SCHEMA))
        )


def _select_required_texts(
    texts: DataFrame, chained: DataFrame, store: Store
) -> DataFrame:
    """Select texts that have excerpts (`is_later`) or are the source of one (`is_source`)."""
    roles = store(
        chained.select("id", F.explode("excerpts.source_id").alias("source_id"))
        .selectExpr("stack(2, id, false, source_id, true) AS (id, is_source)")
        .groupBy("id")
        .agg(
            F.expr("any(is_source) AS is_source"),
            F.expr("any(NOT is_source) AS is_later"),
        )
    )
    return store(texts.join(broadcast_if_small(roles, MAX_BROADCAST_BYTES), "id"))


def _num_parts(max_rank: int) -> int:
    return max(max_rank // _OCCURRENCES_PER_PART, 1)


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _min_gap_edits(
    heads: np.ndarray,
    tails: np.ndarray,
    search: PassageSearchConfig,
    lenient: bool = False,
) -> np.ndarray:
    """Return the minimum edits in the gap before each run of seeds at `heads .. tails`.

    If `lenient`, round down so that false seed matches in a gap cannot cause a span to be missed.
    """
    # One edit invalidates at most `seed_words` seeds.
    rounding_offset = (
        min(search.seed_words - 2, 0) if lenient else search.seed_words - 2
    )
    edits = np.zeros(len(heads), np.int64)
    edits[1:] = (heads[1:] - tails[:-1] + rounding_offset) // search.seed_words
    return np.minimum(edits, search.max_edits + 1)


def _find_spans(
    heads: np.ndarray,
    tails: np.ndarray,
    edits: np.ndarray,
    uncut: np.ndarray,
    span: int,
    search: PassageSearchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return first and last run indices for spans of at least `span` words not yet fully cut."""
    costs = edits.cumsum() * compute_edit_cost(search.min_identity)
    ends = tails + search.seed_words
    break_penalties = (edits > search.max_edits).cumsum() * (len(uncut) + 1)
    last_runs = find_last_at_least(
        ends - costs - break_penalties, heads - costs - break_penalties
    )
    ends = ends[last_runs]
    first_runs = (ends - heads >= span).nonzero()[0]
    if len(first_runs) and not uncut.all():
        uncut_positions = uncut.nonzero()[0]
        first_runs = first_runs[
            uncut_positions.searchsorted(ends[first_runs])
            > uncut_positions.searchsorted(heads[first_runs])
        ]
    return first_runs, last_runs[first_runs]


def _span_mask(
    starts: np.ndarray, uncut: np.ndarray, span: int, search: PassageSearchConfig
) -> np.ndarray:
    first_idx, last_idx = arrays.find_consecutive_runs(starts)
    runs = starts[first_idx], starts[last_idx]
    first_runs, last_runs = _find_spans(
        *runs, _min_gap_edits(*runs, search), uncut, span, search
    )
    return _range_mask(first_runs, last_runs + 1, len(first_idx)).repeat(
        last_idx + 1 - first_idx
    )


def _find_shared_spans(
    overlap: overlaps.Overlap,
    uncut: np.ndarray,
    span: int,
    search: PassageSearchConfig,
    lenient: bool = False,
    words: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Find spans shared with a single source. Any `words` missing from it count as edits."""
    runs = overlap.heads, overlap.tails
    edits = _min_gap_edits(*runs, search, lenient)
    edits[arrays.run_start_mask(overlap.sources)] = search.max_edits + 1
    if words is not None and len(gaps := (edits <= search.max_edits).nonzero()[0]):
        edits[gaps] = np.maximum(edits[gaps], overlap.foreign_words(words, gaps))
    return _find_spans(*runs, edits, uncut, span, search)


def _select_probes(
    starts: np.ndarray,
    counts: np.ndarray,
    uncut: np.ndarray,
    tried: int,
    search: PassageSearchConfig,
) -> np.ndarray:
    """Mark seeds in a span of equally or more frequent seeds, bucketing counts by powers of two.

    Seeds whose earlier occurrences are all among the first `tried` have no new matches to find.
    """
    buckets = np.frexp(counts - 1)[1]
    span = search.min_words if tried else search.min_core
    is_probe = np.zeros(len(starts), bool)
    remaining = np.flatnonzero(counts - 1 > tried)
    while len(remaining) and len(
        remaining := remaining[_span_mask(starts[remaining], uncut, span, search)]
    ):
        is_rarest = buckets[remaining] == buckets[remaining].min()
        is_probe[remaining[is_rarest]] = True
        remaining = remaining[~is_rarest]
    return is_probe


def _match_first_occurrences(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's `shared` seeds and the `excerpts` where its probes first occur.

    Documents in a bucket are concatenated with enough padding that no span can cross between them.
    """
    padding = (search.max_edits + 2) * search.seed_words
    for _, parts in parcels.unpack(batches, REPEAT_DTYPE):
        records = parcels.concat_records(parts)
        records = records.compress(records["id"] > records["source_id"])
        records = records.take(
            arrays.argsort_by_columns(records["id"], records["start"])
        )
        is_doc_start = arrays.run_start_mask(records["id"])
        ids = records["id"][is_doc_start]
        rows = is_doc_start.cumsum() - 1
        bounds = arrays.lengths_to_bounds(
            records["start"][np.roll(is_doc_start, -1)] + padding
        )
        positions = bounds[rows] + records["start"]
        uncut = np.ones(bounds[-1], bool)
        is_probe = (
            _select_probes(positions, records["count"], uncut, 0, search)
            & records["may_probe"]
        )
        if not is_probe.any():
            continue
        matches = (
            records[name][is_probe] for name in ("start", "source_id", "source_start")
        )
        excerpts = _build_excerpts(rows[is_probe], *matches, len(ids), search)

        needs_next_pass = np.zeros(len(ids), bool)
        if len(pending := np.flatnonzero(records["count"] > 2)):
            needs_next_pass[
                rows[pending][
                    _span_mask(positions[pending], uncut, search.min_words, search)
                ]
            ] = True
        pending = pending[needs_next_pass[rows[pending]]]
        shared = _shared(records.take(pending))
        bounds = (
            np.searchsorted(rows[pending], np.arange(len(ids) + 1))
            * _SHARED_SEED_DTYPE.itemsize
        )
        shared = arrays.pack_bytes(shared.view(np.uint8), bounds)
        cut = [[]] * len(ids)
        docs = pa.record_batch(
            [ids, np.zeros_like(ids), shared, cut, excerpts], _CHAINED_SCHEMA
        )
        yield docs.take(np.unique(rows[is_probe]))


def _shared(repeats: np.ndarray) -> np.ndarray:
    shared = np.empty(len(repeats), _SHARED_SEED_DTYPE)
    shared["seed"] = seed_keys(repeats)
    for name in ("count", "start", "may_probe"):
        shared[name] = repeats[name]
    return shared


def _is_frequent(seeds: np.ndarray) -> np.ndarray:
    return seeds["count"] - 1 > _FREQUENT_SEED_THRESHOLD


def _iter_pending_seeds(
    states: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield shared seeds, ids, positions and the uncut mask for padded, concatenated documents."""
    for batch in arrays.split_batches(states, "shared"):
        data, bounds = arrays.unpack_bytes(batch["shared"])
        shared = data.view(_SHARED_SEED_DTYPE)
        bounds = bounds // _SHARED_SEED_DTYPE.itemsize
        sizes = (
            shared["start"][bounds[1:] - 1] + search.seed_words + search.bracket.stop
        )
        uncut = np.concatenate([*map(_uncut_mask, sizes, batch["cut"].to_pylist())])
        rows = arrays.segment_ids(bounds)
        positions = arrays.lengths_to_bounds(sizes)[rows] + shared["start"]
        yield shared, batch["id"].to_numpy()[rows], positions, uncut


def _emit_probe_seeds(
    search: PassageSearchConfig, states: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shared, ids, positions, uncut in _iter_pending_seeds(states, search):
        is_probe = (
            _select_probes(positions, shared["count"], uncut, 1, search)
            & shared["may_probe"]
        )
        is_probe &= ~_is_frequent(shared)
        columns = [ids[is_probe], shared["seed"][is_probe], shared["start"][is_probe]]
        yield pa.record_batch(columns, ["id", "key", "start"])


def _emit_source_seeds(repeats: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part for _, parts in parcels.unpack(repeats, REPEAT_DTYPE) for part in parts
    )
    for records in parcels.iter_blocks(parts):
        records = records.compress(
            (records["count"] > 2) & ~_is_frequent(records) & ~records["is_inner"]
        )
        columns = [records["id"].copy(), seed_keys(records), records["start"].copy()]
        yield pa.record_batch(columns, ["id", "key", "start"])


def _emit_probe_brackets(
    search: PassageSearchConfig, states: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield brackets of frequent seeds that enclose uncut words."""
    for shared, ids, positions, uncut in _iter_pending_seeds(states, search):
        uncut_prefix_sums = arrays.lengths_to_bounds(uncut)
        overlaps_uncut = (
            uncut_prefix_sums[search.seed_words :]
            > uncut_prefix_sums[: -search.seed_words]
        )
        candidates = np.flatnonzero(_is_frequent(shared))
        candidates = candidates[
            _span_mask(positions[candidates], uncut, search.min_words, search)
        ]
        seeds = (
            column[candidates[shared["may_probe"][candidates]]]
            for column in (shared, ids, positions)
        )
        yield from brackets.between(*seeds, overlaps_uncut, search.bracket)


def _emit_source_brackets(
    search: PassageSearchConfig, repeats: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield brackets of frequent seeds in candidate sources, except those inside periodic runs."""
    for _, parts in parcels.unpack(repeats, REPEAT_DTYPE):
        records = parcels.concat_records(parts)
        records = records.take(
            arrays.argsort_by_columns(records["id"], records["start"])
        )
        records = records.compress(
            _is_candidate_source(_assign_seed_positions(records, search), search)
        )
        if not len(records):
            continue
        positions = _assign_seed_positions(records, search)
        is_outer = np.zeros(positions[-1] + 1, bool)
        is_outer[positions] = ~records["is_inner"]
        seeds = (
            column[records["may_probe"]]
            for column in (_shared(records), records["id"], positions)
        )
        yield from brackets.between(*seeds, is_outer, search.source_bracket)


def _assign_seed_positions(
    records: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Position sorted seeds so that no bracket crosses documents or a gap above `max_step`."""
    steps = np.diff(records["start"], prepend=0)
    is_break = arrays.run_start_mask(records["id"]) | (steps > search.max_step)
    return np.cumsum(np.where(is_break, search.source_bracket.stop, steps))


def _is_candidate_source(
    positions: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Mark seeds in ranges that are dense enough to be the source of a passage.

    One edit invalidates at most `seed_words` source seeds. The rest of its cost in words must be
    offset by intact seeds.
    """
    cost = compute_edit_cost(search.min_identity)
    seed_words = search.seed_words
    ranks = np.arange(len(positions))
    break_penalties = np.cumsum(np.diff(positions, prepend=0) > search.max_step) * (
        len(positions) + seed_words + 1
    )
    scores = (
        ranks - (positions - ranks) * (cost - seed_words) / seed_words - break_penalties
    )
    last_idx = find_last_at_least(scores + seed_words + 0.001, scores)
    edits = search.min_words / cost
    first_idx = np.flatnonzero(
        (positions[last_idx] + seed_words - positions >= search.min_words - edits)
        & (last_idx + seed_words - ranks >= search.min_words - edits * seed_words)
    )
    return _range_mask(first_idx, last_idx[first_idx] + 1, len(positions))


def _find_source_occurrences(
    occurrences: DataFrame, probes: DataFrame, store: Store
) -> DataFrame:
    """Filter occurrences to the probed keys and prefix the non-key columns with `source_`."""
    occurrences = _semi_join(occurrences, store(probes.select("key").distinct()))
    return occurrences.toDF(
        *(name if name == "key" else f"source_{name}" for name in occurrences.columns)
    )


def _select_occurrence_range(
    occurrences: DataFrame, tried: int, max_rank: int
) -> DataFrame:
    """Select the occurrences ranked `tried + 1 .. max_rank` for each key."""
    window = Window.partitionBy("key").orderBy(*occurrences.drop("key").columns)
    return (
        occurrences.withColumn("number", F.row_number().over(window))
        .where(F.col("number").between(tried + 1, max_rank))
        .drop("number")
    )


def _estimate_match_count(probes: DataFrame, partners: DataFrame) -> int:
    """Return an upper bound on matches of probes to earlier `partners`, or 0 if there are none."""
    source_stats = partners.groupBy("key").agg(
        F.count("*").alias("size"), F.min("source_id").alias("low")
    )
    probe_stats = probes.groupBy("key").agg(
        F.count("*").alias("times"), F.max("id").alias("high")
    )
    matched_keys = probe_stats.join(source_stats, "key").where("low < high")
    return matched_keys.selectExpr("sum(size * times)").first()[0] or 0


def _join_probes_to_sources(probes: DataFrame, partners: DataFrame) -> DataFrame:
    joined = probes.join(partners, "key").where(F.col("source_id") < F.col("id"))
    match = F.struct(
        "start", "source_id", "source_start", F.lit(1).cast("long").alias("seeds")
    )
    return joined.withColumn("matches", F.array(match))


def _group_matches_by_document(
    matches: DataFrame, state: DataFrame, n_parts: int
) -> DataFrame:
    """Group `matches` by document and source hash bucket (`part`), then join the document state."""
    return (
        matches.groupBy(
            "id", F.pmod(F.xxhash64("source_id"), F.lit(n_parts)).alias("part")
        )
        .agg(F.flatten(F.collect_list("matches")).alias("matches"))
        .join(state.select("id", "shared", "cut"), "id")
    )


def _merge_matches_into_anchors(
    seed_words: int,
    starts: np.ndarray,
    source_starts: np.ndarray,
    *group_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping matches by group and diagonal. Return anchors and first-match indices."""
    keys = (*group_keys, source_starts - starts)
    order = arrays.argsort_by_columns(*keys, starts)
    is_anchor_start = arrays.run_start_mask(*(key[order] for key in keys))
    is_anchor_start[1:] |= np.diff(starts[order]) > seed_words
    first_idx = order[is_anchor_start]
    last_idx = order[np.append(is_anchor_start[1:], is_anchor_start[:1])]
    columns = (
        starts[first_idx],
        source_starts[first_idx],
        starts[last_idx] - starts[first_idx] + seed_words,
    )
    return np.array(columns).T, first_idx


def _build_chains(
    anchors: np.ndarray, search: PassageSearchConfig
) -> list[list[Anchor]]:
    return chain_anchors([*map(Anchor._make, anchors.tolist())], search.gap_cost)


def _chain_matches(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each document's matches into the source `excerpts` to align it against."""
    for batch in arrays.split_batches(batches, "matches", _MATCH_BATCH_SIZE):
        matches, bounds = arrays.unpack_lists(batch["matches"])
        columns = np.array([arrays.segment_ids(bounds), *matches.flatten()])
        columns = columns[:, arrays.argsort_by_columns(*columns[::-1])]
        rows, starts, source_ids, source_starts, seed_masks = columns[
            :, arrays.run_start_mask(*columns)
        ]
        idx, offsets = brackets.find_set_bits(seed_masks)
        excerpts = _build_excerpts(
            rows[idx],
            starts[idx] + offsets,
            source_ids[idx],
            source_starts[idx] + offsets,
            len(batch),
            search,
        )
        yield pa.record_batch(
            [*batch.select(_CHAINED_SCHEMA.names[:-1]).columns, excerpts],
            _CHAINED_SCHEMA,
        )


def _build_excerpts(
    rows: np.ndarray,
    starts: np.ndarray,
    source_ids: np.ndarray,
    source_starts: np.ndarray,
    n_rows: int,
    search: PassageSearchConfig,
) -> pa.Array:
    """Return, for each row, the source ranges within the margin of a chain of its matches.

    Hits with contiguous margins form one excerpt regardless of chaining, so it is deferred.
    """
    anchors, first_idx = _merge_matches_into_anchors(
        search.seed_words, starts, source_starts, rows, source_ids
    )
    rows = rows[first_idx]
    source_ids = source_ids[first_idx]
    is_pair_start = arrays.run_start_mask(rows, source_ids)
    pair_ids = np.cumsum(is_pair_start) - 1
    bounds = np.append(np.flatnonzero(is_pair_start), len(rows))
    hits = np.column_stack([anchors, np.full(len(anchors), _UNCHAINED)]).astype(
        np.int32
    )
    range_starts = anchors[:, 1].astype(np.int64)
    range_ends = anchors[:, 1:].sum(axis=1)

    def merge_ranges() -> tuple[np.ndarray, np.ndarray]:
        pair_offsets = pair_ids << 33
        order = np.argsort(pair_offsets + range_starts)
        max_ends = (
            np.maximum.accumulate(pair_offsets + range_ends[order]) + 2 * search.margin
        )
        return order, np.flatnonzero(
            np.append(True, (pair_offsets + range_starts[order])[1:] > max_ends[:-1])
        )

    for pair_id in np.flatnonzero(np.bincount(pair_ids[merge_ranges()[1]]) > 1):
        pair_slice = slice(bounds[pair_id], bounds[pair_id + 1])
        chained = np.array(
            [
                (
                    *anchor,
                    chain_id,
                    chain[0].source_start,
                    chain[-1].source_start + chain[-1].length,
                )
                for chain_id, chain in enumerate(
                    _build_chains(anchors[pair_slice], search)
                )
                for anchor in chain
            ]
        )
        hits[pair_slice], range_starts[pair_slice], range_ends[pair_slice] = (
            chained[:, :4],
            chained[:, 4],
            chained[:, 5],
        )
    order, first_idx = merge_ranges()
    columns = [
        source_ids[first_idx],
        np.maximum(range_starts[order[first_idx]] - search.margin, 0).astype(np.int32),
        (np.maximum.reduceat(range_ends[order], first_idx) + search.margin).astype(
            np.int32
        ),
        arrays.pack_bytes(hits[order], np.append(first_idx, len(hits)) * hits.shape[1]),
    ]
    excerpts = pa.StructArray.from_arrays(columns, list(_EXCERPT_FIELDS))
    return arrays.pack_lists(
        excerpts, np.searchsorted(rows[first_idx], np.arange(n_rows + 1))
    )


def _with_words(
    docs: DataFrame,
    chained: DataFrame,
    key: list[str],
    doc_words: DataFrame,
    source_words: DataFrame,
    bytes_per_word: int,
) -> DataFrame:
    """Join documents to their `excerpts` on `key`, attaching the hashed `words` of both."""
    excerpt_words = F.col("words").substr(
        F.col("offset") * bytes_per_word + 1, F.expr("end - offset") * bytes_per_word
    )
    # Rows are expensive to process for their size, so pin the partition count to avoid coalescing.
    n_partitions = get_shuffle_partitions(chained.sparkSession)
    excerpts = (
        chained.select(*key, F.inline("excerpts"))
        .join(source_words.withColumnRenamed("id", "source_id"), "source_id")
        .withColumn("words", excerpt_words)
        .repartition(n_partitions, *key)
        .groupBy(key)
        .agg(F.collect_list(F.struct(*_EXCERPT_FIELDS, "words")).alias("excerpts"))
    )
    return docs.join(doc_words, "id", "left").join(excerpts, key, "left")


def _uncut_mask(size: int, cut: list[list[int]]) -> np.ndarray:
    uncut = np.ones(size, bool)
    for start, end in cut:
        uncut[start:end] = False
    return uncut


def _screen_batches(
    search: PassageSearchConfig,
    span: int,
    is_whole: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the excerpts that can affect which words are cut, dropping documents with none."""
    for batch in arrays.split_batches(
        arrays.split_batches(batches, "excerpts", _EXCERPT_BATCH_SIZE), "words"
    ):
        words, bounds = arrays.unpack_bytes(batch["words"])
        doc_cuts = zip(bounds.tolist(), batch["cut"].to_pylist())
        cut = [
            [offset + start, offset + end]
            for offset, ranges in doc_cuts
            for start, end in ranges
        ]
        excerpts, excerpt_bounds = arrays.unpack_lists(batch["excerpts"])
        rows, sources = arrays.segment_ids(excerpt_bounds), excerpts.field(
            "words"
        ).to_numpy(zero_copy_only=False)
        sketch = _Sketch(words.tobytes(), cut, span, search, bounds)
        if screened := sketch.screen(
            [{"words": source} for source in sources], is_whole, rows
        ):
            indices, is_candidate = map(np.array, zip(*screened))
            fields = {
                name: excerpts.field(name).take(indices) for name in _EXCERPT_FIELDS
            }
            fields["hits"] = pc.if_else(is_candidate, fields["hits"], b"")
            excerpts = pa.StructArray.from_arrays([*fields.values()], [*fields])
            rows, first_idx = np.unique(rows[indices], return_index=True)
            excerpts = arrays.pack_lists(excerpts, np.append(first_idx, len(indices)))
            yield pa.record_batch([batch["id"].take(rows), excerpts], _SCREENED_SCHEMA)


class _Sketch:
    """Excerpt prefilter using one byte per word. Allows false positives but no false negatives.

    Multiple documents are concatenated and delimited by `bounds`.
    """

    def __init__(
        self,
        words: bytes,
        cut: list[list[int]],
        span: int,
        search: PassageSearchConfig,
        bounds: np.ndarray | None = None,
    ) -> None:
        self.words = words
        self.span = span
        self.search = search
        self.bounds = np.array([0, len(words)]) if bounds is None else bounds
        self.uncut, self.pairs = _uncut_mask(len(words), cut), self._pairs(words)

    @staticmethod
    def _pairs(words: bytes) -> np.ndarray:
        return np.ndarray(len(words) - 1, np.uint16, words, strides=(1,)).astype(
            np.intp
        )

    def _own_pairs(self, row: int) -> np.ndarray:
        return self.pairs[self.bounds[row] : self.bounds[row + 1] - 1]

    def screen(
        self, excerpts: list[dict], is_whole: bool, rows: np.ndarray | int = 0
    ) -> list[tuple[int, bool]]:
        """Return `(index, may contain a passage)` for excerpts that share a span with their `rows`.

        Excerpts that cannot contain a passage only mark words as pending for the others. If they
        make up all of a document's excerpts (see `is_whole`), none is returned.
        """

        def get_required_indices() -> np.ndarray:
            return (np.isin(rows, rows[is_candidate]) | (not is_whole)).nonzero()[0]

        sources = [excerpt["words"] for excerpt in excerpts]
        rows = np.broadcast_to(rows, len(sources))
        is_candidate = self._dense(sources, rows)
        shares_span, fills_gaps, has_long_run = self._share_stretches(
            sources, rows, get_required_indices()
        )
        is_candidate &= fills_gaps
        for idx in (is_candidate & ~has_long_run).nonzero()[0].tolist():
            is_candidate[idx] = self._may_hold_passage(sources[idx], rows[idx])
        selected = get_required_indices()
        selected = selected[shares_span[selected]]
        return [*zip(selected.tolist(), is_candidate[selected].tolist())]

    def _dense(self, sources: list[bytes], rows: np.ndarray) -> np.ndarray:
        """Mark sources with a range containing enough of the document's bigrams for a passage."""
        cost = compute_edit_cost(self.search.min_identity) / 2
        min_bigrams = math.ceil(self.search.min_words * (1 - 1 / cost)) - 1
        if min_bigrams < 1:
            return np.ones(len(sources), bool)
        source_bigrams = self._pairs(b"".join(sources))
        bounds = arrays.lengths_to_bounds([*map(len, sources)])
        first_idx = arrays.run_start_mask(rows).nonzero()[0]
        match_masks = []
        for row, row_bounds in zip(
            rows[first_idx].tolist(), pairwise([*bounds[first_idx].tolist(), None])
        ):
            in_doc = np.zeros(1 << 16, bool)
            in_doc[self._own_pairs(row)] = True
            match_masks.append(in_doc.take(source_bigrams[slice(*row_bounds)]))
        matches = np.concatenate(match_masks).nonzero()[0]
        is_dense = np.zeros(len(sources), bool)
        if len(matches) >= min_bigrams:
            source_idx = arrays.segment_ids(matches.searchsorted(bounds))
            scores = (
                np.arange(len(matches)) * cost
                - matches * (cost - 1)
                - source_idx * (len(matches) + 3)
            )
            prefix_min = np.minimum.accumulate(scores[: len(scores) - min_bigrams + 1])
            is_dense[
                source_idx[min_bigrams - 1 :][
                    scores[min_bigrams - 1 :] - prefix_min >= -2.001
                ]
            ] = True
        return is_dense

    def _may_hold_passage(self, source: bytes, row: int) -> bool:
        """Check for enough shared bigrams to form a passage. One edit invalidates at most two."""
        in_source = np.zeros(1 << 16, bool)
        min_words = self.search.min_words
        in_source[self._pairs(source)] = True
        is_missing = ~in_source.take(self._own_pairs(row))
        cost = compute_edit_cost(self.search.min_identity) / 2
        n_matched = len(is_missing) - np.count_nonzero(is_missing)
        if (
            len(is_missing) + 1 < min_words
            or cost > 1
            and n_matched + 1 < min_words - min_words / cost
        ):
            return False
        scores = np.arange(len(is_missing) + 1, dtype=float)
        scores[1:] -= is_missing.cumsum() * cost
        prefix_min = np.minimum.accumulate(scores[: len(scores) - min_words + 1])
        return (scores[min_words - 1 :] - prefix_min).max() >= -1.001

    def _share_stretches(
        self, sources: list[bytes], rows: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Test sources at `indices` for a shared span, one with gaps they fill, and a long run."""
        masks = np.zeros((3, len(sources)), bool)
        sizes = np.diff(self.bounds)
        search = self.search
        words = _salt_words_by_row(
            np.frombuffer(self.words, np.uint8), np.arange(len(sizes)), sizes
        )
        seeds = hash_runs(words, search.seed_words)
        for batch in (
            indices[group] for group in overlaps.batch_sources(sizes[rows[indices]])
        ):
            salted_sources = _concat_salted_words(
                [sources[idx] for idx in batch.tolist()], np.uint8, rows[batch]
            )
            overlap = overlaps.Overlap(seeds, *salted_sources, search.seed_words)
            find_spans = partial(
                _find_shared_spans, overlap, self.uncut, self.span, search, True
            )
            is_long = (
                overlap.tails + search.seed_words - overlap.heads >= search.min_words
            )
            for mask, runs in zip(
                masks, (find_spans()[0], find_spans(words)[0], is_long)
            ):
                mask[batch[overlap.sources[runs]]] = True
        return masks


def _salt_words_by_row(
    words: np.ndarray, rows: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Salt the word hashes of texts with the given `sizes` so they match only within a row."""
    salted = arrays.mix64(rows.astype(np.uint64)).repeat(sizes)
    salted ^= words
    return salted


def _concat_salted_words(
    texts: list[bytes], dtype: type, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts, salted by row, and the text bounds."""
    words = np.frombuffer(b"".join(texts), dtype)
    sizes = np.array([*map(len, texts)]) // words.itemsize
    return _salt_words_by_row(words, rows, sizes), arrays.lengths_to_bounds(sizes)


def _align_batches(
    search: PassageSearchConfig,
    span: int,
    tried: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's new `passages`, cumulative `cut` ranges and pending seeds."""
    for batch in arrays.split_batches(
        arrays.split_batches(batches, "excerpts", _EXCERPT_BATCH_SIZE), "words"
    ):
        is_active = pc.or_(
            batch["excerpts"].is_valid(), pc.not_equal(batch["shared"], b"")
        )
        states = batch.filter(is_active).to_pylist()
        if matched := [state for state in states if state["excerpts"]]:
            for state, passages in zip(
                matched, _find_new_passages(matched, span, search)
            ):
                state["passages"] = passages
                state["cut"] += [passage[:2] for passage in passages]
        for state in states:
            shared = np.frombuffer(state["shared"], _SHARED_SEED_DTYPE)
            if len(shared := shared.compress(shared["count"] - 1 > tried)):
                uncut = _uncut_mask(
                    shared["start"][-1] + search.seed_words, state["cut"]
                )
                is_pending = _span_mask(
                    shared["start"], uncut, search.min_words, search
                )
                shared = shared.compress(is_pending)
            state["shared"] = shared.tobytes()
        yield pa.RecordBatch.from_pylist(states, _STATE_SCHEMA)


@dataclass(eq=False)
class _SourceExcerpt:
    """A source document's `words` and `seeds`, starting at `offset`.

    `claims` lists the candidate spans in the later text whose gaps this excerpt's words can fill.
    """

    id: int
    offset: int
    words: np.ndarray
    seeds: np.ndarray
    claims: list[tuple[int, int]]

    @cached_property
    def bag(self) -> np.ndarray:
        return np.sort(self.words)

    @cached_property
    def index(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted seeds and their positions."""
        positions = arrays.stable_argsort(self.seeds)
        return self.seeds[positions], positions

    @cached_property
    def _repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Per index entry, a (seed's first entry, position) sort key and the seed's last entry."""
        seeds, positions = self.index
        starts = arrays.run_start_mask(seeds).nonzero()[0]
        ends = np.concatenate([starts[1:], [len(seeds)]])
        return (starts * len(seeds)).repeat(ends - starts) + positions, ends.repeat(
            ends - starts
        ) - 1

    def nearest(self, first_idx: np.ndarray, expected: np.ndarray) -> np.ndarray:
        """Return the position nearest to `expected` for each seed, given its first index entry."""
        positions, (keys, last_idx) = self.index[1], self._repeats
        expected = np.minimum(np.maximum(expected, 0), len(keys) - 1)
        idx = keys.searchsorted(first_idx * len(keys) + expected)
        below = positions[np.maximum(idx - 1, first_idx)]
        above = positions[np.minimum(idx, last_idx[first_idx])]
        return np.where(expected - below < above - expected, below, above)


def _find_new_passages(
    docs: list[dict], span: int, search: PassageSearchConfig
) -> Iterator[list[tuple[int, ...]]]:
    """Yield, for each document, the passages that match its excerpts and contain uncut words.

    The documents are concatenated and compared with all their excerpts at once.
    """
    words, bounds = _concat_salted_words(
        [doc["words"] for doc in docs], np.uint64, np.arange(len(docs))
    )
    seeds = hash_runs(words, search.seed_words)
    sizes = np.diff(bounds)
    starts = bounds.tolist()
    uncut = np.concatenate(
        [_uncut_mask(size, doc["cut"]) for size, doc in zip(sizes, docs)]
    )
    pending = np.zeros_like(uncut)
    chains = [[] for _ in docs]
    excerpts = [excerpt for doc in docs for excerpt in doc["excerpts"]]
    rows = np.arange(len(docs)).repeat([len(doc["excerpts"]) for doc in docs])
    for batch in overlaps.batch_sources(sizes[rows]):
        sources = [excerpt["words"] for excerpt in excerpts[batch]]
        source_words, source_bounds = _concat_salted_words(
            sources, np.uint64, rows[batch]
        )
        overlap = overlaps.Overlap(
            seeds, source_words, source_bounds, search.seed_words
        )
        find_spans = partial(_find_shared_spans, overlap, uncut, span, search)
        matched_sources = set()
        spans_by_source = defaultdict(list)
        for idx, start, end in _merge_spans(overlap, *find_spans()):
            matched_sources.add(idx)
            pending[start:end] = True
        for idx, start, end in _merge_spans(overlap, *find_spans(True, words)):
            doc_start = starts[rows[batch.start + idx]]
            spans_by_source[idx].append((start - doc_start, end - doc_start))
        for idx in filter(matched_sources.__contains__, spans_by_source):
            excerpt, word_slice = excerpts[batch.start + idx], slice(
                source_bounds[idx], source_bounds[idx + 1]
            )
            source_hashes = (
                source_words[word_slice],
                overlap.their_seeds[
                    word_slice.start : word_slice.stop - search.seed_words + 1
                ],
            )
            source = _SourceExcerpt(
                excerpt["source_id"],
                excerpt["offset"],
                *source_hashes,
                spans_by_source[idx],
            )
            hit_chains = _unpack_hit_chains(excerpt["hits"], search)
            chains[rows[batch.start + idx]] += [(chain, source) for chain in hit_chains]
    pending &= uncut
    for (start, end), doc_chains in zip(pairwise(starts), chains):
        doc_hashes = words[start:end], seeds[start : end - search.seed_words + 1]
        yield _extract_passages(
            doc_chains, *doc_hashes, uncut[start:end], pending[start:end], search
        )


def _merge_spans(
    overlap: overlaps.Overlap, first_runs: np.ndarray, last_runs: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Merge spans that share a run and return `(source index, start, end)` for each result."""
    max_last_runs = np.maximum.accumulate(last_runs)
    is_boundary = np.ones(len(first_runs) + 1, bool)
    is_boundary[1:-1] = first_runs[1:] > max_last_runs[:-1]
    first_runs = first_runs[is_boundary[:-1]]
    ends = overlap.tails[max_last_runs[is_boundary[1:]]] + overlap.seed_words
    return zip(
        overlap.sources[first_runs].tolist(),
        overlap.heads[first_runs].tolist(),
        ends.tolist(),
    )


def _extract_passages(
    chains: list[tuple[list[Anchor], _SourceExcerpt]],
    words: np.ndarray,
    seeds: np.ndarray,
    uncut: np.ndarray,
    pending: np.ndarray,
    search: PassageSearchConfig,
) -> list[tuple[int, ...]]:
    """Align the chains, keeping passages with `uncut` words that no earlier passage covers."""
    passages, uncut, pending = [], bytearray(uncut), bytearray(pending)
    caches, n_cached = defaultdict(dict), 0
    chains.sort(key=lambda c: (-sum([anchor.length for anchor in c[0]]), c[1].id, c[0]))
    # Periodic text matches again in every period, so defer chains that lie within cut words.
    for margin in (0, search.margin):
        deferred = []
        for chain, source in chains:
            if True not in pending[_chain_window(chain, margin)]:
                deferred.append((chain, source))
                continue
            window_start, window_end, _ = _chain_window(chain, search.margin).indices(
                len(words)
            )
            if not any(
                True in uncut[max(a, window_start) : min(b, window_end)]
                for a, b in source.claims
            ):
                continue
            if n_cached > _ALIGNMENT_CACHE_SIZE:
                caches, n_cached = defaultdict(dict), 0
            size_before = len(cache := caches[source])
            aligned = _align_with_source(
                words, seeds, pending, chain, source, cache, search
            )
            for start, end, *rest in aligned:
                if True in uncut[start:end]:
                    uncut[start:end] = pending[start:end] = bytes(end - start)
                    passages.append((start, end, *rest))
            n_cached += len(cache) - size_before
        chains = deferred
    return passages


def _unpack_hit_chains(
    packed: bytes, search: PassageSearchConfig
) -> list[list[Anchor]]:
    hits = np.frombuffer(packed, np.int32).reshape(-1, 4)
    if len(hits) and hits[0, 3] == _UNCHAINED:
        return _build_chains(hits[:, :3], search)
    chains: dict[int, list[Anchor]] = {}
    for *anchor, chain_id in sorted(hits.tolist()):
        chains.setdefault(chain_id, []).append(Anchor(*anchor))
    return [*chains.values()]


def _chain_window(chain: list[Anchor], margin: int) -> slice:
    return slice(
        max(chain[0].start - margin, 0), chain[-1].start + chain[-1].length + margin
    )


def _align_with_source(
    words: np.ndarray,
    seeds: np.ndarray,
    pending: bytearray,
    hits: list[Anchor],
    source: _SourceExcerpt,
    cache: AlignmentCache,
    search: PassageSearchConfig,
) -> Iterator[tuple[int, ...]]:
    # Each unedited word of a passage must match a separate occurrence in the source.
    min_unedited = int(search.min_words * search.min_identity)
    if sum([hit.length for hit in hits]) < min_unedited:
        window_words = np.sort(words[_chain_window(hits, search.margin)])
        occurrence_ranks = np.arange(len(window_words)) - window_words.searchsorted(
            window_words
        )
        source_counts = source.bag.searchsorted(
            window_words, "right"
        ) - source.bag.searchsorted(window_words)
        if np.count_nonzero(occurrence_ranks < source_counts) < min_unedited:
            return
    texts = (words.data, source.words.data)
    limits = (search.min_identity, search.max_edits)
    diagonals = {
        source_start - source.offset - start for start, source_start, _ in hits
    }
    for chain in chain_anchors(
        _find_nearby_anchors(seeds, source, hits, search), search.gap_cost
    ):
        # A passage on other diagonals is found through its own hit.
        if diagonals.isdisjoint(
            [source_start - start for start, source_start, _ in chain]
        ):
            continue
        if True not in pending[_chain_window(chain, search.margin)]:
            continue
        for passage in align_chain(*texts, chain, *limits, cache):
            if search.min_core <= passage.end - passage.start < search.min_words:
                passage = extend_passage_ends(*texts, passage, *limits, cache)
            start, end, source_start, source_end, edits = passage
            if end - start >= search.min_words:
                source_range = source_start + source.offset, source_end + source.offset
                yield start, end, *source_range, edits, source.id


def _find_nearby_anchors(
    seeds: np.ndarray,
    source: _SourceExcerpt,
    hits: list[Anchor],
    search: PassageSearchConfig,
) -> list[Anchor]:
    """Match each seed around a chain of hits to its source occurrence nearest to the chain."""
    window, (source_seeds, source_positions) = (
        _chain_window(hits, search.margin),
        source.index,
    )
    window_seeds = seeds[window.start : window.stop - search.seed_words + 1]
    first_idx = source_seeds.searchsorted(window_seeds)
    shared = (source_seeds.take(first_idx, mode="clip") == window_seeds).nonzero()[0]
    positions = shared + window.start
    first_idx = first_idx[shared]
    nearest = source_positions[first_idx]
    if (source_seeds.take(first_idx + 1, mode="wrap") == window_seeds[shared]).any():
        starts = np.array([hit.start for hit in hits[1:]], np.int64)
        hit_diagonals = np.array(
            [hit.source_start - source.offset - hit.start for hit in hits]
        )
        nearest = source.nearest(
            first_idx,
            positions + hit_diagonals[starts.searchsorted(positions, "right")],
        )

    diagonals = nearest - positions
    run_starts = arrays.run_start_mask(
        diagonals, positions - np.arange(len(positions))
    ).nonzero()[0]
    starts = positions[run_starts].tolist()
    runs = pairwise([*run_starts.tolist(), len(positions)])
    anchors, last_by_diagonal = [], {}
    for start, diagonal, (run_start, run_end) in zip(
        starts, diagonals[run_starts].tolist(), runs
    ):
        length = run_end - run_start + search.seed_words - 1
        previous = last_by_diagonal.get(diagonal)
        if previous and start <= previous[0] + previous[2]:
            previous[2] = start + length - previous[0]
        else:
            last_by_diagonal[diagonal] = [start, start + diagonal, length]
            anchors.append(last_by_diagonal[diagonal])
    return [*map(Anchor._make, anchors)]


def _remove_passages(text_col: str, texts: pa.Array, passages: pa.Array) -> pa.Array:
    spans, bounds = arrays.unpack_lists(passages)
    has_passages = np.diff(bounds) > 0
    words = TokenizedTexts(texts.filter(has_passages))
    word_offsets = np.repeat(words.bounds[:-1], np.diff(bounds)[has_passages])
    deltas = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(deltas, word_offsets + spans.field("start").to_numpy(), 1)
    np.add.at(deltas, word_offsets + spans.field("end").to_numpy(), -1)
    is_removed = np.cumsum(deltas[:-1]) > 0

    # A word's byte range extends to the next word or to the newline that terminates its text.
    terminators = words.text_bounds[1:] - 1
    next_starts = np.append(words.starts[1:], len(words.data))[: len(words.starts)]
    word_ends = np.minimum(next_starts, terminators[arrays.segment_ids(words.bounds)])
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[
        arrays.concat_ranges(
            words.starts[is_removed], (word_ends - words.starts)[is_removed]
        )
    ] = False
    keep_mask[terminators] = False
    cleaned_bounds = arrays.lengths_to_bounds(
        arrays.segment_sums(keep_mask, words.text_bounds)
    )
    cleaned_texts = arrays.pack_bytes(words.data[keep_mask], cleaned_bounds).cast(
        texts.type
    )

    removed_counts = np.zeros(len(texts), np.int64)
    removed_counts[has_passages] = arrays.segment_sums(is_removed, words.bounds)
    output_texts = pc.replace_with_mask(texts, pa.array(has_passages), cleaned_texts)
    return pa.StructArray.from_arrays(
        [output_texts, removed_counts], [text_col, "removed_words"]
    )
