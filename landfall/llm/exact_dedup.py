"""Exact deduplication by progressive refinement, using only DataFrame operations.

Documents are grouped by length and then by prefix hash. Only those still in a group of two or more
are reread and fully hashed. These candidate ids are sent to the tasks that scan the texts as a
fixed-size bitmap, so only a few numbers per document are ever shuffled. A false positive in the
bitmap costs an unnecessary hash but does not affect the result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.sqltext import literal
from landfall.llm.bitmaps import Bitmap
from landfall.llm.corpus import select_id_and_text
from landfall.llm.groups import with_group_aggregates
from landfall.operators.snapshots import checkpoint

WHITESPACE = " \t\n\v\f\r"
PREFIX_LENGTH = 256


def find_exact_duplicates(
    documents: DataFrame,
    *,
    ignored_characters: str = WHITESPACE,
    prefix_characters: int = PREFIX_LENGTH,
    carry: Mapping[str, Column] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, its duplicate group's `keep_id` and `group_size`, and `kept` flag.

    Texts are duplicates if they are identical after removing `ignored_characters`. The row with the
    most code points is kept, with ties broken by smallest id. `prefix_characters` only affects how
    many texts are fully hashed. `carry` defines extra output columns, computed in the same pass
    from `doc_id`, `text` and the normalized `content`.

    Null text is treated as empty, and all empty texts are duplicates. Among identical rows, exactly
    one is kept. Null ids sort last. Other columns are ignored, and empty input gives empty output.
    """
    texts_df = select_id_and_text(documents, id_column, text_column)
    content_expr = _remove_characters("text", ignored_characters)
    extra_columns = F.struct(
        *(column.alias(name) for name, column in (carry or {}).items())
    )

    def with_content(df: DataFrame) -> DataFrame:
        return df.withColumn("content", F.expr(content_expr)).withColumn(
            "carried", extra_columns
        )

    signatures_df = checkpoint(
        with_content(texts_df).selectExpr(
            "doc_id",
            "octet_length(content) AS length",
            f"xxhash64(left(content, {prefix_characters})) AS prefix_hash",
            "carried",
        )
    )
    same_length_df = _filter_duplicate_candidates(
        signatures_df.drop("carried"), "length"
    )
    same_prefix_df = _filter_duplicate_candidates(
        same_length_df, "length", "prefix_hash"
    )
    candidate_bitmap = Bitmap.of(same_prefix_df, "xxhash64(doc_id)")

    hashed_df = with_content(candidate_bitmap.passing(texts_df)).selectExpr(
        "doc_id",
        "unhex(sha2(content, 256)) AS full_hash",
        "struct(-char_length(text) AS shortness, doc_id IS NULL AS unnamed, doc_id) AS precedence",
        "carried",
    )
    unique_df = candidate_bitmap.failing(signatures_df).selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "carried.*"
    )
    return _select_canonical_documents(checkpoint(hashed_df)).unionByName(unique_df)


def _remove_characters(text: str, characters: str) -> str:
    for character in characters:
        text = f"replace({text}, {literal(character)}, '')"
    return text


def _filter_duplicate_candidates(signatures_df: DataFrame, *keys: str) -> DataFrame:
    return with_group_aggregates(signatures_df, keys, having="group_size > 1").drop(
        "group_size"
    )


def _select_canonical_documents(hashed_df: DataFrame) -> DataFrame:
    row_number_expr = (
        "row_number() OVER (PARTITION BY full_hash, doc_id ORDER BY precedence)"
    )
    return with_group_aggregates(
        hashed_df, ["full_hash"], "min(precedence) AS winner"
    ).selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        f"precedence = winner AND {row_number_expr} = 1 AS kept",
        "carried.*",
    )
