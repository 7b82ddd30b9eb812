"""Helpers for reading and preparing document tables and filtering them by operator results."""

import os

from pyspark.sql import DataFrame, SparkSession

from landfall.errors import SettingError
from landfall.functions.sqltext import exprs, quoted
from landfall.operators.checks import require_columns
from landfall.operators.snapshots import lookup_side, create_snapshot

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise SettingError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(tokenizer_dir, name)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Spark's default is 64 MiB, and every task holds several times that outside the JVM heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(ARROW_BATCH_BYTES))


def sanitize_text(column: str) -> str:
    """Return SQL that replaces null with an empty string and invalid UTF-8 with U+FFFD."""
    return f"coalesce(make_valid_utf8(string({quoted(column)})), '')"


def select_id_and_text(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, to avoid column name collisions downstream."""
    require_columns(documents, [id_column, text_column], "the documents")
    return documents.selectExpr(
        f"bigint({quoted(id_column)}) AS doc_id",
        f"{sanitize_text(text_column)} AS text",
    )


def join_on_doc_id(left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
    """Join on `doc_id` using null-safe equality."""
    right_df = right_df.withColumnRenamed("doc_id", "other_id")
    joined_df = left_df.join(
        right_df, left_df["doc_id"].eqNullSafe(right_df["other_id"]), how
    )
    return (
        joined_df
        if how in ("left_semi", "left_anti")
        else joined_df.drop(right_df["other_id"])
    )


def filter_kept_documents(documents: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return the documents marked as kept in `flags_df` (doc_id, kept), with all their columns.

    Rows with the same id, including null, are retained if any of them is kept, and deduplicated by
    text. Only dropped and duplicate ids are joined, so the texts are not shuffled as long as there
    are few of those.
    """
    flags_by_id = flags_df.groupBy("doc_id").agg(
        *exprs("bool_or(kept) AS kept", "count(*) AS id_rows")
    )
    dropped_or_duplicate = create_snapshot(
        flags_by_id.filter("NOT kept OR id_rows > 1"), repeated="count_if(kept)"
    )
    unique_df = join_on_doc_id(
        documents, dropped_or_duplicate.join_side("doc_id"), "left_anti"
    )
    if not dropped_or_duplicate.measures["repeated"]:
        return unique_df
    duplicate_ids = lookup_side(
        dropped_or_duplicate.frame.filter("kept").select("doc_id")
    )
    duplicates_df = join_on_doc_id(documents, duplicate_ids, "left_semi")
    return unique_df.unionByName(duplicates_df.dropDuplicates(["doc_id", "text"]))
