"""Dashboard views of the ledger: ordered records, filter facets, selections, chart series and responses."""

from __future__ import annotations

import datetime
import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_format,
    desc,
    explode,
    lit,
    struct,
    to_json,
    unix_date,
    when,
)

from hourcast.functions.times import issue_date, month_name, parse_utc_timestamp
from hourcast.functions.weather import condition_label
from hourcast.operators.features import ledger_features
from hourcast.operators.grouping import stack_by_name
from hourcast.operators.ordering import (
    add_large_group_row_number,
    add_global_row_number,
    add_group_row_number,
)
from hourcast.schemas import DISPLAY_NAMES, FEATURES, LEDGER, METRICS, PREDICTED_COLUMNS
from hourcast.scratch import materialize

ALL = "All"


def rank_by_recency(ledger: DataFrame) -> DataFrame:
    """Number all ledger rows, newest first, and add the date columns used by the filters."""
    numbered, _ = add_global_row_number(
        ledger.select(*LEDGER.names), [desc("timestamp"), "id"]
    )
    return numbered.select("position", *LEDGER.names).withColumns(
        {
            "year": F.year(issue_date()),
            "month_name": month_name(issue_date()),
            "issue_date": issue_date(),
        }
    )


def build_facets(ledger: DataFrame) -> DataFrame:
    """Return the filter options as (facet, value, position) rows.

    Cities are sorted ascending, years and dates descending, and months in calendar order.
    """
    day = col("day")
    date_facets = {
        "year": {"value": date_format(day, "yyyy"), "rank": -F.year(day)},
        "month": {"value": month_name(day), "rank": F.month(day)},
        "date": {"value": day.cast("string"), "rank": -unix_date(day)},
    }
    days = ledger.select(issue_date().alias("day")).distinct()
    cities = ledger.selectExpr("'city' AS facet", "city AS value", "0 AS rank")
    facet_values = materialize(
        days.select(stack_by_name("facet", date_facets, date_facets.get))
        .union(cities)
        .distinct()
    )
    return add_group_row_number(facet_values, ["facet"], ["rank", "value"]).select(
        "facet", "value", "position"
    )


@dataclass(frozen=True)
class Selection:
    """The dashboard's four filters, combined with AND. `All` disables a filter.

    `month` is an English month name and matches every year unless `year` is set. `date` is `yyyy-MM-dd`.
    """

    city: str = ALL
    year: str | int = ALL
    month: str = ALL
    date: str = ALL

    def condition(self) -> Column:
        """Build the filter predicate. City, year and date use stored columns directly to allow predicate pushdown."""
        timestamp = col("timestamp")
        filters = [
            (self.city, col("city") == self.city),
            (self.year, timestamp.startswith(f"{self.year}-")),
            (self.month, month_name(issue_date()) == self.month),
            (self.date, timestamp.startswith(f"{self.date}T")),
        ]
        return reduce(
            operator.and_,
            (predicate for value, predicate in filters if value != ALL),
            lit(True),
        )

    def days(self) -> set[datetime.date] | None:
        """Return the dates allowed by the date or year filter, to avoid a full ledger scan. None means any date."""
        try:
            if self.date != ALL:
                return {datetime.date.fromisoformat(self.date)}
            if self.year != ALL:
                first, last = (
                    datetime.date(int(self.year), *month_day).toordinal()
                    for month_day in ((1, 1), (12, 31))
                )
                return set(map(datetime.date.fromordinal, range(first, last + 1)))
        except (ValueError, OverflowError):
            return set()
        return None


def get_required_dates(selections: Iterable[Selection]) -> set[datetime.date] | None:
    date_sets = [selection.days() for selection in selections]
    return None if None in date_sets else set().union(*date_sets)


def select(ledger: DataFrame, selections: Mapping[str, Selection]) -> DataFrame:
    """Apply all selections in one scan. A row is emitted once per match, with the matching name in `selection`."""
    conditions = {name: selection.condition() for name, selection in selections.items()}
    matched_names = array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    return ledger.filter(reduce(operator.or_, conditions.values())).select(
        explode(matched_names).alias("selection"), "*"
    )


def with_point_numbers(selected: DataFrame) -> DataFrame:
    """Add `point_no`, the row number within a selection: newest first, `log` before `live`, then by `source_id`."""
    order = [desc("timestamp"), col("source") == "live", "source_id"]
    return add_large_group_row_number(selected, ["selection"], order, "point_no").drop(
        "group_size"
    )


def explode_metric_pairs() -> Column:
    """Return a generator expression that emits four (metric, predicted, actual) rows per ledger row."""
    return stack_by_name(
        "metric",
        METRICS,
        lambda m: {"predicted": col(f"pred_{m}"), "actual": col(f"actual_{m}")},
    )


def chart_series(ledger: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """Return predicted and actual values by issue time. Pending actuals are kept so the chart shows them as gaps."""
    pairs = ledger.select(
        *key,
        "city",
        parse_utc_timestamp("timestamp").alias("issued_at"),
        explode_metric_pairs(),
    )
    return pairs.select(*key, "metric", "city", "issued_at", "predicted", "actual")


def format_responses(ledger: DataFrame) -> DataFrame:
    """Format each prediction as a full-precision nested JSON response and as two-decimal display values."""
    predicted_columns = dict(zip(DISPLAY_NAMES.values(), PREDICTED_COLUMNS))
    body = struct(
        "city",
        struct(*FEATURES, "city").alias("current_weather"),
        struct(
            *(col(source).alias(name) for name, source in predicted_columns.items()),
            "condition",
        ).alias("predicted"),
    )
    return (
        ledger_features(ledger)
        .withColumn("condition", condition_label("coco"))
        .select(
            "id",
            "condition",
            *(
                F.round(source, 2).alias(name)
                for name, source in predicted_columns.items()
            ),
            to_json(body, {"ignoreNullFields": "false"}).alias("response"),
        )
    )
