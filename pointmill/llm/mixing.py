"""Mix the sources of a corpus to target weights.

Each source gets a share of a token budget. It is repeated for as many full epochs as fit in that
share, and the remainder is filled by weighted sampling without replacement (Efraimidis and
Spirakis, 2006): each document's sort key is an exponential random variate divided by its quality,
and documents are selected in key order until their cumulative size fills the remainder.

The sample is a prefix of that order, so a source's contribution is fully described by its epoch
count and one cutoff. Each document can then be checked against those values map-side.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.llm.arrays import segment_ids, run_start_mask, sliced_udf, segment_sums
from pointmill.llm.frames import MAX_BROADCAST_BYTES, hash_struct
from pointmill.llm.scratch import Store, scratch
from pointmill.llm.words import TokenizedTexts
from pointmill.operators.ordering import with_exclusive_prefix_sum
from pointmill.operators.skew import broadcast_if_small, repeat_rows
from pointmill.workspace import materialise

_SAMPLING_ORDER = ["key", "draw", "id", "size"]


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column,
    quality: Column,
    budget_share: float,
    max_epochs: int,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix.

    The budget, `budget_share` times the total `size`, is allocated to sources by `weights`, a table
    of `source` and `weight`. Each target is capped at `max_epochs` times its source's size, and the
    excess is redistributed to the other sources. Returns each row's id, `size`, `source_size`,
    `target` (for its source), `taken` (size times copies) and `copies`. Each source ends up within
    half a document of its target, and the same seed gives the same mix regardless of partitioning.

    Null is treated as a regular source, and sources without a positive weight are excluded. A null
    or negative size counts as 0. Documents without a positive quality are sampled last. Duplicate
    rows and rows with the same or a null id are counted separately but share a random number. Other
    input columns are ignored, and an empty input gives an empty result.
    """
    keyed_docs = docs.select(_sampling_columns(size, quality, id_col, source_col, seed))
    copies = F.col("epochs") + F.col("sampled").cast("long")
    with scratch(docs.sparkSession) as store:
        return materialise(
            _mark_sampled_rows(
                keyed_docs, weights, budget_share, max_epochs, store
            ).select(
                F.col("id").alias(id_col),
                "size",
                "source_size",
                "target",
                (copies * F.col("size")).alias("taken"),
                copies.alias("copies"),
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column,
    quality: Column,
    budget_share: float,
    max_epochs: int,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return each row, with all its columns, repeated as many times as `plan_mix` specifies.

    `size` and `quality` are re-evaluated to apply the cutoff, so they must depend only on the row.
    Texts are shuffled only if there are too many sources to broadcast, or if they tie at a cutoff.
    """
    sampling_cols = _sampling_columns(size, quality, id_col, source_col, seed)
    with scratch(docs.sparkSession) as store:
        marked_docs = _mark_sampled_rows(
            docs.select(sampling_cols), weights, budget_share, max_epochs, store
        )
        cutoffs = materialise(_compute_cutoffs(marked_docs))
    rows = docs.select(F.struct("*").alias("row"), *sampling_cols)
    rows = rows.join(broadcast_if_small(cutoffs, MAX_BROADCAST_BYTES), "source")

    is_sampled = F.col("cut_off").isNull() | (
        F.struct(_SAMPLING_ORDER) < F.col("cut_off")
    )
    with_copies = rows.select(
        "row", (F.col("epochs") + is_sampled.cast("long")).alias("copies")
    )
    mixed = repeat_rows(with_copies.filter(F.col("copies") > 0), "copies")
    if not cutoffs.filter(F.col("ties_sampled") > 0).isEmpty():
        mixed = mixed.union(_sample_cutoff_ties(rows))
    return mixed.select("row.*")


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign weights from `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(
        F.col(source_col).alias("source"), F.lit(0).alias("all")
    ).distinct()
    with scratch(docs.sparkSession) as store:
        sort_cols = [F.col("source").asc_nulls_last()]
        ranked = with_exclusive_prefix_sum(
            store(sources), "all", sort_cols, F.lit(1), store
        )
        cycle_index = (F.col("total_before") % len(cycle)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in cycle]), cycle_index)
        return materialise(ranked.select("source", weight.alias("weight")))


def measure_text(text: Column | str) -> Column:
    """Return a struct of the text's `size` in words and a heuristic `quality` score from 0 to 1.

    Quality is the fraction of letters in the words times the fraction of words that differ from the
    previous word. A null text or a text without words has size and quality 0.
    """
    return sliced_udf(_measure_batch, "size long, quality double")(text)


def _measure_batch(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, fold_case=True)
    is_letter = ((words.data >= ord("a")) & (words.data <= ord("z"))) | (
        words.data >= 0x80
    )
    letter_bytes = segment_sums(is_letter, words.text_bounds)
    word_bytes = segment_sums(words.ends - words.starts, words.bounds)
    run_counts = segment_sums(
        run_start_mask(words.hashes(), segment_ids(words.bounds)), words.bounds
    )
    quality = (
        letter_bytes
        / np.maximum(word_bytes, 1)
        * run_counts
        / np.maximum(words.counts, 1)
    )
    return pa.StructArray.from_arrays([words.counts, quality], ["size", "quality"])


def _sampling_columns(
    size: Column, quality: Column, id_col: str, source_col: str, seed: int
) -> list[Column]:
    """Build the `source` join key and the `_SAMPLING_ORDER` columns."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 12) + 0.5
    ) / 2.0**52
    exponential = -F.log(uniform)
    weight = F.nanvl(quality.cast("double"), F.lit(0.0))
    return [
        _source_key(source_col),
        F.when(weight > 0, exponential / weight).otherwise(float("inf")).alias("key"),
        exponential.alias("draw"),
        F.col(id_col).alias("id"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    ]


def _mark_sampled_rows(
    keyed_docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    store: Store,
) -> DataFrame:
    """Add the source's `source_size`, `target` and `epochs`, and a per-row `sampled` flag."""
    # `number` only breaks ties between otherwise identical rows, so a cutoff can fall between them.
    keyed_docs = store(keyed_docs.withColumn("number", F.monotonically_increasing_id()))
    sources = store(_aggregate_sources(keyed_docs, weights))
    targets = sources.withColumn(
        "target", _compute_target_size(sources, budget_share, max_epochs)
    )
    sort_cols = [F.col(name) for name in (*_SAMPLING_ORDER, "number")]
    remaining_budget = F.col("target") - F.col("epochs") * F.col("source_size")
    return (
        with_exclusive_prefix_sum(keyed_docs, "source", sort_cols, F.col("size"), store)
        .join(targets, "source")
        .withColumn(
            "epochs",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        .withColumn(
            "sampled", F.col("total_before") + F.col("size") / 2 < remaining_budget
        )
    )


def _compute_cutoffs(marked_docs: DataFrame) -> DataFrame:
    """Return each source's `epochs`, first sort key not fully sampled, and sampled tie count."""
    key_stats = marked_docs.groupBy(
        "source", "epochs", F.struct(_SAMPLING_ORDER).alias("cut_off")
    ).agg(
        F.count_if("sampled").alias("ties_sampled"), F.every("sampled").alias("in_full")
    )
    cutoff = F.min(F.when(~F.col("in_full"), F.struct("cut_off", "ties_sampled")))
    by_source = key_stats.groupBy("source", "epochs").agg(cutoff.alias("first_open"))
    return by_source.select("source", "epochs", "first_open.*")


def _sample_cutoff_ties(rows: DataFrame) -> DataFrame:
    """Select `ties_sampled` rows from those tied at each source's cutoff."""
    is_at_cutoff = (F.col("ties_sampled") > 0) & (
        F.struct(_SAMPLING_ORDER) == F.col("cut_off")
    )
    tie_breakers = {
        "digest": hash_struct(F.col("row")),
        "number": F.monotonically_increasing_id(),
    }
    with scratch(rows.sparkSession) as store:
        tied_rows = store(rows.filter(is_at_cutoff).withColumns(tie_breakers))
        ranked = with_exclusive_prefix_sum(
            tied_rows, "source", [*map(F.col, tie_breakers)], F.lit(1), store
        )
        return materialise(ranked.filter("total_before < ties_sampled").select("row"))


def _source_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_col).cast("string").alias("name")).alias("source")


def _aggregate_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = F.nanvl(F.col("weight").cast("double"), F.lit(0.0))
    positive_weights = weights.filter(weight > 0).select(
        _source_key("source"), weight.alias("weight")
    )
    return (
        doc_sizes.select("source", "size")
        .unionByName(positive_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.max("weight").alias("weight"))
        .fillna(0)
    )


def _compute_target_size(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> Column:
    """Allocate by water-filling: raise tokens per weight until capped targets sum to the budget."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= cap
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_tokens_per_weight = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return F.least(weight * tokens_per_weight, cap)
        tokens_per_weight = next_tokens_per_weight
