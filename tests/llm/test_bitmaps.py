import pytest

from landfall.llm.bitmaps import Bitmap
from tests.builders import collect_sorted_rows

BITMAP_WORDS = 1024


@pytest.mark.parametrize(
    ("members_per_word", "by_chance"), [(2, 0.003), (10, 0.08), (500, 1)]
)
def test_no_false_negatives_and_bounded_size(spark, members_per_word, by_chance):
    num_members = members_per_word * BITMAP_WORDS
    num_non_members = 100_000
    bitmap = Bitmap.of(spark.range(num_members), "xxhash64(id)", BITMAP_WORDS)
    df = spark.range(num_members + num_non_members)
    pass_counts = (
        bitmap.passing(df)
        .selectExpr(f"count_if(id < {num_members})", "count(*)")
        .first()
    )
    assert (
        pass_counts[0] == num_members
        and pass_counts[1] <= num_members + by_chance * num_non_members
    )
    assert bitmap.failing(df).count() == num_members + num_non_members - pass_counts[1]
    assert bitmap.words.count() <= BITMAP_WORDS


def test_empty_bitmap_and_null_hash_never_match(spark):
    df = spark.sql("SELECT explode(array(-1L, 0L, 0L, NULL)) AS key")
    assert Bitmap.of(df.filter("false"), "key").passing(df).count() == 0
    assert collect_sorted_rows(Bitmap.of(df, "key").passing(df)) == [(-1,), (0,), (0,)]
