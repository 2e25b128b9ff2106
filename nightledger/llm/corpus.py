"""Corpus table loading and shared handling of missing text and null or duplicate ids."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators.relational import get_max_row_per_key


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sanitize_text(name: str = "text") -> str:
    """Return SQL that replaces null with an empty string and invalid UTF-8 with U+FFFD."""
    return f"coalesce(make_valid_utf8(string({name})), '') AS {name}"


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``, for operators that use it as a unique key.

    Rows with a null id are dropped. Among duplicates, the row with the greatest text is kept.
    The duplicate check reads only the ids, so text is shuffled only when duplicates exist.
    """
    keyed_df = docs_df.where("doc_id IS NOT NULL")
    if keyed_df.groupBy("doc_id").count().where("count > 1").isEmpty():
        return keyed_df
    other_cols = [
        quoted(name) for name in docs_df.columns if name not in ("doc_id", "text")
    ]
    return get_max_row_per_key(keyed_df, ["doc_id"], ["text", *other_cols]).select(
        *map(quoted, docs_df.columns)
    )


def select_texts_by_id(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, then apply :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        docs_df.selectExpr("bigint(doc_id) AS doc_id", sanitize_text())
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
