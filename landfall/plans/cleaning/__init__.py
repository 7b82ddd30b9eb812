"""Shuffle-free cleaning that transforms each raw source into rows for its warehouse table."""
