"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Null text is treated as empty, and every stage accepts an empty table. From the second stage on,
``doc_id`` is a unique key: rows with a null id are dropped and the rest are deduplicated by id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.corpus import deduplicate_by_id, quoted, read_table
from nightledger.llm.decontamination import compute_benchmark_overlap
from nightledger.llm.encoding import tokenizer_path
from nightledger.llm.jaccard_join import find_jaccard_groups
from nightledger.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from nightledger.llm.queries import (
    SEQUENCE_END_ID,
    SEQUENCE_TOKENIZER,
    SEQUENCE_TOKENS,
    toxicity_model,
)
from nightledger.llm.sieve import join_by_id
from nightledger.llm.substring_dedup import remove_passages, find_duplicate_passages
from nightledger.storage.scratch import Workspace, released_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table."""
    return toxicity_model(docs, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return _exclude_docs(
        docs, find_jaccard_groups(docs).where("doc_id <> component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur in an earlier document, dropping documents this empties.

    If the ``n_chars`` column exists, it is recomputed for documents whose text changed.
    """
    other_columns = [quoted(name) for name in docs.columns if name != "text"]
    nested = docs.selectExpr(
        "doc_id", "text", f"struct({', '.join(other_columns)}) AS others"
    )
    cleaned = remove_passages(nested, find_duplicate_passages(docs))
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(cleaned.n_removed_words > 0, length).otherwise(
            columns["n_chars"]
        )
    remaining = cleaned.where("n_removed_words = 0 OR text <> ''")
    return remaining.select(*(column.alias(name) for name, column in columns.items()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table."""
    overlap = compute_benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_docs(docs, overlap.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and return each piece's token ids and sequence position."""
    pieces = tokenize_and_split(
        docs, tokenizer_path(SEQUENCE_TOKENIZER), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    packed = assign_pieces_to_sequences(
        pieces.selectExpr("*", "crc32(ids) AS ids_crc32"), SEQUENCE_TOKENS
    )
    return packed.selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    A stage's output is removed once the next one is written; the last stays in the scratch folder.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_workspace = Workspace(spark)
    for _, stage in STAGES:
        workspace = Workspace(spark)
        with released_scratch(spark):
            docs = workspace.store(stage(spark, docs, sf_dir))
        previous_workspace.remove()
        previous_workspace = workspace
    return docs


def _exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    remaining = join_by_id(deduplicate_by_id(docs), excluded.select("doc_id"), "anti")
    return remaining.select(*map(quoted, docs.columns))
