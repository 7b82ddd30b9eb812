"""Small synthetic corpora and helpers for tests."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from landfall import duckdb_sql
from tests.builders import frame

# Column names that the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = """
    salt group_size score kept words rank row slice shard slot other_id content length set_id
    n_tokens statistics label capture original
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "a",
    "12 + 34 = 46!",
    "  Two  blanks   and a trailing one ",
    "no\u00a0break\u2003em\u0085next\x1cseparator\x00nul",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße ǅ ﬁ Ａ",
    "e\u0301 a\u0323\u0307 \u1100\u1161\u11a8 =\u0338",
    "漢字かな 🙂👩\u200d👩\u200d👧 עברית ٣",
    "it's we'RE ''ll 'r 'x <|endoftext|>a<|startoftext|><|ENDOFTEXT|> <s> </s> <unk>",
    "▁ a▁▁b ▁",
    "line\r\nbreak;\r }\r\n\n\n",
    "ab" * 3000 + "!" * 700 + " " * 300 + "x",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate random lowercase alphabetic words with Zipf-distributed frequencies."""
    word_ids = random.Random(seed).choices(
        range(vocab_size), [1 / (rank + 1) for rank in range(vocab_size)], k=num_words
    )
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "aetonirshl")
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` random words with unique words that occur nowhere else."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def get_edge_case_texts() -> list[str | None]:
    return [*EDGE_CASE_TEXTS, generate_text(0, 60_000)]


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Build a documents DataFrame with conflicting columns. IDs default to 0, 1, 2, ..."""
    ids = range(len(texts)) if ids is None else ids
    df = frame(
        spark,
        {"doc_id": "bigint", "text": "string"},
        list(zip(ids, texts, strict=True)),
    )
    return add_conflicting_columns(df).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_sql(
    data_dir: str, statement_name: str, **tables: pa.Table
) -> list[tuple]:
    """Run one of the library's SQL statements in DuckDB on the documents in `data_dir`."""
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(duckdb_sql.statement(statement_name)).fetchall()


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total shuffle records written. The DataFrame must already have been collected."""
    nodes = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    total = 0
    for node in nodes:
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += map(node.children().apply, range(node.children().size()))
    return total
