"""Score texts for toxicity by the weight of their abusive clauses.

Clause weights come from `toxicity_grammar`. Labelled documents are used to learn additional
insults (whole words, and stems that cover their inflections) and to fit a logistic regression that
maps a text's weight to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.llm import arrays
from pointmill.llm.labels import average_labels_by_id
from pointmill.llm.minmax_hash import compute_shingle_sets
from pointmill.llm.scratch import Store, scratch
from pointmill.llm.toxicity_grammar import (
    SEPARATOR_PATTERN,
    Lexicon,
    find_abusive_clauses,
)

# A term is a stem of one of these lengths, or a whole word followed by `WORD_END`.
STEM_LENGTHS = range(3, 11)
WORD_END = "$"

# To be learned, a term must occur in at least `MIN_TOXIC_TEXTS` toxic texts, and toxic texts must
# account for at least `MIN_PRECISION` of its occurrences.
MIN_TOXIC_TEXTS = 3
MIN_PRECISION = 0.6
NEAR_BEST_SCORE_RATIO = 0.9

# Prior for the intercept and the coefficients of log text weight and log background noise. A
# single strong insult scores about 0.5, or 0.9 if it targets a person.
PRIOR_COEFFICIENTS = (-4.0, 6.0, -6.0)
PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar lexicon and logistic regression coefficients. The defaults need no training.

    `background` is the weight per byte that non-toxic text accumulates from ambiguous words. It is
    the only length correction applied, so length alone does not mask abuse.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    background: float = 0.0
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the text's `score` (0 to 1), total `weight` and matched `clauses`.

        A null or empty text has no clauses and weight 0, and is scored like any non-toxic text.
        """
        schema = "score double, weight double, clauses array<struct<clause string, weight double>>"
        return arrays.sliced_udf(self._assess, schema)(text)

    def _assess(self, texts: pa.Array) -> pa.Array:
        text_indices, clause_texts, weights = find_abusive_clauses(texts, self.lexicon)
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        totals = arrays.segment_sums(weights, bounds, np.float64)
        sizes = np.diff(arrays.unpack_bytes(texts)[1])
        scores = _sigmoid(
            _build_design_matrix(totals, self.background * sizes) @ self.coefficients
        )
        clauses = pa.StructArray.from_arrays(
            [pa.array(clause_texts, pa.string()), weights], ["clause", "weight"]
        )
        return pa.StructArray.from_arrays(
            [scores.round(9), totals, arrays.pack_lists(clauses, bounds)],
            ["score", "weight", "clauses"],
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a model on the documents that `labels` marks as toxic (1) or non-toxic (0).

    At most `max_examples` labelled ids are sampled by hash, and the `max_terms` terms most
    associated with toxic texts are candidates for the lexicon. These two limits bound the data
    that is broadcast or collected to the driver.

    Null ids, labels and texts are skipped. Multiple labels for an id are resolved by majority
    vote, with ties going to 1. Duplicate rows and texts count once. Other columns are ignored.
    Returns the default model if there are no training examples.
    """
    sample = average_labels_by_id(labels, id_col, label_col).orderBy(
        F.xxhash64("id"), "id"
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = texts.filter(F.col("text") != "").join(
        F.broadcast(sample.limit(max_examples)), "id"
    )
    example = F.struct("id", (F.col("label") >= 0.5).alias("toxic"), "text")
    # Deduplicate on the minimum shingle hash, which near-duplicates usually share. Counting them
    # separately would make the rare words of a single toxic text look like insults.
    dedup_key = arrays.sliced_udf(_min_shingle_hash, "long")("text").alias("family")

    with scratch(docs.sparkSession) as store:
        unique_by_id = (
            labelled.groupBy("id").agg(F.max(example).alias("one")).select("one.*")
        )
        grouped = unique_by_id.select(dedup_key, F.struct("*").alias("one")).groupBy(
            "family"
        )
        examples = store(grouped.agg(F.min("one").alias("one")).select("one.*"))
        model = ToxicityModel(_learn_lexicon(examples, max_terms, store))
        weight = model.assess("text")["weight"].alias("weight")
        training_data = examples.select(
            weight, F.octet_length("text"), "toxic"
        ).toArrow()
    weights, sizes, is_toxic = (column.to_numpy() for column in training_data.columns)
    background = round(
        float(weights[~is_toxic].sum() / max(sizes[~is_toxic].sum(), 1)), 12
    )
    coefficients = _fit_logistic_regression(
        _build_design_matrix(weights, background * sizes), is_toxic
    )
    return ToxicityModel(model.lexicon, background, coefficients)


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    shingles, bounds = compute_shingle_sets(texts, 3)
    min_hashes = np.append(shingles.view(np.int64), 0)[bounds[:-1]]
    return pa.array(np.where(np.diff(bounds) > 0, min_hashes, 0))


def _learn_lexicon(examples: DataFrame, max_terms: int, store: Store) -> Lexicon:
    words = F.array_distinct(
        F.array_remove(F.split(F.lower("text"), f"{SEPARATOR_PATTERN}+"), "")
    )
    vocabularies = store(examples.select("id", "toxic", words.alias("words")))
    terms = _select_candidate_terms(vocabularies, max_terms)
    if not terms:
        return Lexicon()
    occurrences = vocabularies.mapInArrow(
        partial(_find_term_occurrences, terms),
        "id string, toxic boolean, size int, terms array<int>",
    )
    return _select_terms_by_greedy_cover(
        terms, occurrences.toArrow().sort_by("id").combine_chunks().to_batches()[0]
    )


def _select_candidate_terms(vocabularies: DataFrame, max_terms: int) -> list[str]:
    """Return the top terms by toxic minus non-toxic occurrences, counting a word once per text."""
    toxic_count = F.col("toxic")
    total_count = F.col("uses")
    word = F.col("word")
    stems = [
        F.when(F.length(word) >= size, F.left(word, F.lit(size)))
        for size in STEM_LENGTHS
    ]
    word_terms = F.array_compact(F.array(F.concat(word, F.lit(WORD_END)), *stems))
    ranked_terms = (
        vocabularies.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count_if(toxic_count).alias("toxic"), F.count("*").alias("uses"))
        .withColumn("term", F.explode(word_terms))
        .groupBy("term")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(total_count).alias("uses"))
        .filter(
            (toxic_count >= MIN_TOXIC_TEXTS)
            & (toxic_count >= MIN_PRECISION * total_count)
        )
        .orderBy((2 * toxic_count - total_count).desc(), "term")
    )
    return [row.term for row in ranked_terms.take(max_terms)]


def _find_term_occurrences(
    terms: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the indices of the terms in each text, once per distinct matching word."""
    term_to_index = {term: index for index, term in enumerate(terms)}
    prefixes = {term[: STEM_LENGTHS[0]] for term in terms}

    def match_terms(word: str) -> list[int]:
        if (word + WORD_END)[: STEM_LENGTHS[0]] not in prefixes:
            return []
        word_terms = [
            word + WORD_END,
            *(word[:size] for size in STEM_LENGTHS if size <= len(word)),
        ]
        return [term_to_index[term] for term in word_terms if term in term_to_index]

    for batch in arrays.split_batches(batches, "words"):
        words, bounds = arrays.unpack_lists(batch["words"])
        words = words.dictionary_encode()
        matches = pa.array(
            map(match_terms, words.dictionary.to_pylist()), pa.list_(pa.int32())
        )
        term_indices, term_bounds = arrays.unpack_lists(matches.take(words.indices))
        yield pa.record_batch(
            {
                "id": batch["id"].cast(pa.string()),
                "toxic": batch["toxic"],
                "size": np.diff(bounds).astype(np.int32),
                "terms": arrays.pack_lists(term_indices, term_bounds[bounds]),
            }
        )


def _select_terms_by_greedy_cover(
    terms: list[str], occurrences: pa.RecordBatch
) -> Lexicon:
    """Build a lexicon by greedily selecting the term most predictive of uncovered toxic texts.

    A text is covered once it has two matches with selected terms. Excluding covered texts keeps
    words that merely co-occur with insults out of the lexicon.
    """
    flat_terms, bounds = arrays.unpack_lists(occurrences["terms"])
    term_indices = flat_terms.to_numpy()
    text_indices = arrays.segment_ids(bounds)
    is_toxic = np.asarray(occurrences["toxic"])
    sizes = occurrences["size"].to_numpy()
    is_first_match = np.zeros(len(term_indices), bool)
    is_first_match[
        np.unique(text_indices * len(terms) + term_indices, return_index=True)[1]
    ] = True

    def count_by_term(mask: np.ndarray) -> np.ndarray:
        return np.bincount(term_indices[mask], minlength=len(terms))

    clean_counts = count_by_term(~is_toxic[text_indices])
    toxic_counts = count_by_term(is_toxic[text_indices])
    # Correct for multiple comparisons: the more terms there are, the more score well by chance.
    min_score = math.log(sizes[is_toxic].sum())
    selected: dict[str, float] = {}
    match_counts = np.zeros(len(is_toxic))
    is_candidate = np.ones(len(terms), bool)
    while not is_toxic.all() and (uncovered := is_toxic & (match_counts < 2)).any():
        support = count_by_term(uncovered[text_indices])
        base_rate = sizes[uncovered].sum() / sizes[uncovered | ~is_toxic].sum()
        eligible = is_candidate & (
            count_by_term(uncovered[text_indices] & is_first_match) >= MIN_TOXIC_TEXTS
        )
        scores = np.where(
            eligible, _log_likelihood_ratio(support, clean_counts, base_rate), 0
        )
        if scores.max() < min_score:
            break
        # Among terms with similar scores, prefer the longest as most specific: "trash" over "tra".
        near_best = np.flatnonzero(scores >= NEAR_BEST_SCORE_RATIO * scores.max())
        best = max(near_best, key=lambda index: len(terms[index]))
        selected[terms[best]] = float(
            toxic_counts[best] / (toxic_counts[best] + clean_counts[best] + 1)
        )
        match_counts += np.bincount(
            text_indices[term_indices == best], minlength=len(is_toxic)
        )
        is_candidate &= [not term.startswith(terms[best]) for term in terms]

    words = {
        term[:-1]: weight
        for term, weight in selected.items()
        if term.endswith(WORD_END)
    }
    stems = {
        term: weight for term, weight in selected.items() if not term.endswith(WORD_END)
    }
    return Lexicon({**Lexicon().words, **words}, stems)


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the one-sided log-likelihood ratio of each term's toxic rate against `base_rate`."""
    rate = np.clip(
        toxic_counts / np.maximum(toxic_counts + clean_counts, 1), base_rate, 1 - 1e-12
    )
    return toxic_counts * np.log(rate / base_rate) + clean_counts * np.log(
        (1 - rate) / (1 - base_rate)
    )


def _build_design_matrix(
    weights: np.ndarray, background_weights: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(weights)), np.log1p(weights), np.log1p(background_weights**0.5)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularised towards the prior, using damped Newton steps."""
    # Drop toxic texts with zero weight: they are undetectable and would only flatten the curve.
    is_informative = ~is_toxic | (features[:, 1] > 0)
    features = features[is_informative]
    is_toxic = is_toxic[is_informative]
    prior = coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(100):
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - is_toxic) + PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
    return tuple(coefficients.round(6).tolist())
