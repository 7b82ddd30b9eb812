"""An n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987).

Each order is stored as a Parquet table of sorted n-grams, range-partitioned into shards. Training
and scoring route each n-gram to its shard, so no task needs more than one shard at a time.
"""
