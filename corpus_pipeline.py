"""Pipeline that turns raw documents into the token IDs of a training mix.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve their input columns. Nulls, empty texts and duplicates are handled
as described in each operator's docstring, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmill.llm import queries
from pointmill.llm.frames import temp_column_name
from pointmill.llm.mixing import mix_sources
from pointmill.llm.near_duplicates import drop_near_duplicates
from pointmill.llm.passages import remove_repeated_passages
from pointmill.workspace import materialise


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality classifier rejects, including all without words."""
    return docs.filter(
        queries.train_quality_model(docs, sf_dir).score("text") >= queries.MIN_QUALITY
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, update `n_chars`, and drop emptied documents."""
    row_col = temp_column_name()
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias(row_col))
    )
    is_unchanged = F.col("removed_words") == 0
    n_chars = F.when(is_unchanged, F.col(row_col)["n_chars"]).otherwise(
        F.length("text")
    )
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    return deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S")).select(
        *(
            updated_cols.get(name, F.col(row_col)[name]).alias(name)
            for name in docs.columns
        )
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mix weights, including each document zero, one or two times."""
    return mix_sources(docs, **queries.build_mix_config(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise losslessly, replacing `text` with `piece_ids` and adding `n_pieces`."""
    return queries.with_pieces(docs, queries.load_vocabulary()).drop("text")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
