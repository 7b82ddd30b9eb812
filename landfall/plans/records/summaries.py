"""Summary tables over the current records, updated incrementally on each merge."""

import datetime
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from landfall.functions.dates import is_known_date, month_index, format_month_index
from landfall.functions.sqltext import exprs, literal
from landfall.schemas import Table


@dataclass(frozen=True)
class Summary:
    """Counts of records matching each `counts` predicate, grouped by the `groups` string expressions."""

    name: str
    groups: Mapping[str, str]
    counts: Mapping[str, str]

    @property
    def table(self) -> Table:
        columns = dict.fromkeys(self.groups, "string") | dict.fromkeys(
            self.counts, "bigint"
        )
        return Table(self.name, columns)

    def count(self, records: DataFrame) -> DataFrame:
        """Compute the full summary of `records`."""
        return self._total(self._contributions(records, 1))

    def adjust(
        self, summary_df: DataFrame, removed_df: DataFrame, added_df: DataFrame
    ) -> DataFrame:
        """Incrementally update an existing summary for removed and added records."""
        deltas = self._contributions(removed_df, -1).unionByName(
            self._contributions(added_df, 1)
        )
        return self._total(summary_df.unionByName(deltas))

    def _contributions(self, records: DataFrame, sign: int) -> DataFrame:
        return records.selectExpr(
            *(f"{group_expr} AS {name}" for name, group_expr in self.groups.items()),
            *(
                f"IF({predicate}, {sign}L, 0L) AS {name}"
                for name, predicate in self.counts.items()
            ),
        )

    def _total(self, partial_counts: DataFrame) -> DataFrame:
        sum_exprs = exprs(*(f"sum({name}) AS {name}" for name in self.counts))
        has_nonzero_count = " OR ".join(f"{name} <> 0" for name in self.counts)
        return (
            partial_counts.groupBy(*self.groups)
            .agg(*sum_exprs)
            .filter(has_nonzero_count)
        )


MONTHLY_SUMMARY = Summary(
    "monthly_summary",
    groups={
        "month": format_month_index(month_index("arrival_date")),
        "addr_code": "addr_code",
    },
    counts={"records": "true", "departed": is_known_date("departure_date")},
)


def open_stays(as_of: datetime.date) -> Summary:
    """Define a per-state summary of stays with no departure, and of those overdue by `as_of`.

    The date is part of the table name, since counts for different dates must never be mixed.
    """
    is_open = (
        f"{is_known_date('arrival_date')} AND NOT {is_known_date('departure_date')}"
    )
    is_expired = (
        f"{is_known_date('date_allowed_stay')} AND date_allowed_stay < {literal(as_of)}"
    )
    return Summary(
        f"open_stays_{as_of:%Y%m%d}",
        groups={"addr_code": "addr_code"},
        counts={"open_stays": is_open, "overdue": f"{is_open} AND {is_expired}"},
    )
