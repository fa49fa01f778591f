"""Table browsing: parameter choices, free-text search and sorted pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.text import contains_all_words


def filter_options(facts: DataFrame, search: str | None = None) -> DataFrame:
    """Valid parameters as (field, value): countries, outcomes and date bounds.

    Values are the stored text; with a search, country and outcome rows are
    kept only when every word occurs in them, ignoring case.
    """
    countries = facts.select(F.lit("country").alias("field"), F.col("country").alias("value")).distinct()
    outcomes = facts.select(F.lit("outcome").alias("field"), F.col("outcome").alias("value")).distinct()
    choices = countries.unionByName(outcomes)
    if search and search.strip():
        choices = choices.filter(contains_all_words(F.col("value"), search))
    bounds = facts.agg(F.date_format(F.min("date"), "yyyy-MM-dd").alias("first_date"),
                       F.date_format(F.max("date"), "yyyy-MM-dd").alias("last_date"))
    dates = bounds.select(F.inline(F.array(
        F.struct(F.lit("first_date").alias("field"), F.col("first_date").alias("value")),
        F.struct(F.lit("last_date").alias("field"), F.col("last_date").alias("value")))))
    return choices.unionByName(dates)


def row_text(columns: list[str]) -> Column:
    """A row's searchable text: values as plain text, null as empty, space-joined."""
    return F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def search_rows(df: DataFrame, query: str | None) -> DataFrame:
    """Rows whose text contains every word of the query, ignoring case."""
    if not query or not query.strip():
        return df
    return df.filter(contains_all_words(row_text(df.columns), query))


def table_page(df: DataFrame, sort_by: str, ascending: bool, page: int, size: int,
               tie_break: str) -> DataFrame:
    """One page of rows in a total order, with 1-based positions.

    Spark plans the ordered offset and limit as a distributed top-k, so only
    (page + 1) * size rows per partition reach the final sort, never the
    whole table. Positions are then numbered within the page.
    """
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    key = F.col(sort_by)
    key = key.asc_nulls_last() if ascending else key.desc_nulls_last()
    order = [key, F.col(tie_break).asc()] if sort_by != tie_break else [key]
    start = page * size
    rows = df.orderBy(*order).offset(start).limit(size)
    position = (F.lit(start) + F.row_number().over(Window.orderBy(*order))).cast("int")
    return rows.select(position.alias("position"), *df.columns).orderBy("position")
