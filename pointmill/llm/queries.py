"""Jobs that run the corpus operators on a data directory with their production parameters.

The directory contains `documents`, `labels`, `embeddings` and `pages`, each as `NAME.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmill.llm import mixing, pieces, warc
from pointmill.llm.labels import in_fold
from pointmill.llm.licenses import scan_licenses
from pointmill.llm.near_duplicates import find_near_duplicates
from pointmill.llm.neighbour_graph import build_neighbour_graph
from pointmill.llm.neighbour_search import search_neighbours
from pointmill.llm.passages import remove_repeated_passages
from pointmill.llm.quality import QualityModel, fit_quality_model
from pointmill.llm.similar_vectors import find_similar_vectors
from pointmill.llm.toxicity import fit_toxicity_model
from pointmill.workspace import new_shared_path

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

PIECE_MODEL = "piece_bpe_32k.model"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's licence matches and the positions of its base phrases."""
    all_matches = F.col("licenses")
    base_matches = F.filter(all_matches, lambda match: match["pinned"])

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        F.coalesce(F.array_max(all_matches["confidence"]), F.lit(0.0)).alias("score"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 50 == 0)
    return search_neighbours(build_neighbour_graph(embeddings), queries, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix, and its source's target."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, **build_mix_config(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a 0.8 similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=4, threshold=0.8)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that also appear in an earlier document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), reread=True
    )
    n_passages = F.size("passages").cast("long").alias("n_passages")
    return deduplicated.select("doc_id", "removed_words", n_passages, "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out labels for a third of the ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 1, folds=3)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predict_holdout(docs, held_out, model.assess("text")["score"], MIN_TOXICITY)


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample piece ids for each document and check that they decode to the original text."""
    vocabulary = load_vocabulary(model_path)
    encoded = with_pieces(read_table(spark, data_dir, "documents"), vocabulary)
    is_lossless = pieces.decode("piece_ids", vocabulary).eqNullSafe(F.col("text"))
    return encoded.select(
        "doc_id", "piece_ids", "n_pieces", is_lossless.alias("round_trip")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component at cosine similarity >= 0.9."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality.

    Labels for a fifth of the ids are held out from training.
    """
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_model(docs, data_dir).score("text")
    return _predict_holdout(docs, _is_quality_holdout(), score, MIN_QUALITY)


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC (to the shared folder by default), then read back and index them."""
    folder = folder or new_shared_path(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    return warc.index_pages(warc.read_warc(spark, folder))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on `docs` using the labels in `data_dir`, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_quality_holdout()))


def build_mix_config(docs: DataFrame) -> dict:
    """Build the training mix arguments: sizes in words, sampling by heuristic text quality."""
    metrics = mixing.measure_text("text")
    return {
        "weights": mixing.cyclic_weights(docs, SOURCE_WEIGHTS),
        "size": metrics["size"],
        "quality": metrics["quality"],
        "budget_share": BUDGET_SHARE,
        "max_epochs": MAX_EPOCHS,
    }


def load_vocabulary(model_path: str | None = None) -> pieces.Vocabulary:
    """Load a SentencePiece vocabulary, defaulting to `PIECE_MODEL` in `$TOKENIZER_DIR`."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return pieces.Vocabulary.load(path)


def with_pieces(docs: DataFrame, vocabulary: pieces.Vocabulary) -> DataFrame:
    """Add or replace `piece_ids`, sampled with the id as key, and `n_pieces` (0 for null text)."""
    encoded = docs.withColumn("piece_ids", pieces.encode("text", "doc_id", vocabulary))
    n_pieces = F.coalesce(F.array_size("piece_ids"), F.lit(0))
    return encoded.withColumn("n_pieces", n_pieces.cast("long"))


def _is_quality_holdout() -> Column:
    return in_fold("doc_id", 0, folds=5)


def _predict_holdout(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
