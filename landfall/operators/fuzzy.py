"""Fuzzy joins on text columns that may contain typos."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.functions.sqltext import quoted


def join_within_one_edit(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows that match on `on` and have a text edit distance of at most 1, adding `edits`.

    Such strings become equal after deleting at most one character from each. Joining on these
    deletion variants finds every match without a cross join.
    """
    return (
        _with_deletion_variants(left, quoted(left_col))
        .join(_with_deletion_variants(right, quoted(right_col)), [*on, "deletion"])
        .drop("deletion")
        .selectExpr(
            "*", f"levenshtein({quoted(left_col)}, {quoted(right_col)}) AS edits"
        )
        .filter("edits <= 1")
        .distinct()
    )


def _with_deletion_variants(df: DataFrame, text_expr: str) -> DataFrame:
    """Explode each row into hashes of its single-character deletion variants.

    Deleting one position past the end leaves the string unchanged, which covers exact matches.
    """
    variant_hash = f"xxhash64(left({text_expr}, i - 1) || substr({text_expr}, i + 1))"
    variants = f"transform(sequence(1, length({text_expr}) + 1), i -> {variant_hash})"
    return df.selectExpr("*", f"explode(array_distinct({variants})) AS deletion")
