"""Near-duplicate detection: fast similarity sketches, banding and exact verification."""
