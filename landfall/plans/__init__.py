"""Warehouse jobs and reports, organized by subject area.

In each subject area, the transformation modules operate on DataFrames or a `Warehouse`. The
`queries` module runs them on a directory of raw tables through `(spark, data_dir)` functions, and
the `sql` directory holds equivalent plain SQL, where possible, as a reference for the tests.
"""
