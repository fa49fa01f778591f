"""Dashboard summaries: world and country totals, rates and text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.text import fill_template, thousands
from cumulus.operators.snapshots import latest_per_country, latest_snapshot
from cumulus.operators.totals import cross_tab, outcome_totals
from cumulus.session import checkpoint_dir

DEFAULT_TEMPLATE = (
    "Worldwide there are {gc} confirmed cases and {gd} deaths, a death rate of {gp}. "
    "In {country} there are {cc} confirmed cases and {cd} deaths, a death rate of {cp}."
)


def _display(totals: DataFrame, *extra: str) -> DataFrame:
    return totals.select(
        thousands(F.col("confirmed")).alias("total_confirmed"),
        thousands(F.col("deaths")).alias("total_deaths"),
        F.col("percentage"), *extra)


def global_outcomes(facts: DataFrame) -> DataFrame:
    """World totals on the latest date and the death rate, as text; one row."""
    return _display(outcome_totals(latest_snapshot(facts), []))


def country_outcomes(facts: DataFrame, country: str) -> DataFrame:
    """One country's totals on its own latest date, as text.

    Grouping by country, rather than aggregating globally, makes an
    unknown country give no rows.
    """
    mine = facts.filter(F.col("country") == F.lit(country))
    return _display(outcome_totals(latest_snapshot(mine), ["country"]), "country")


def country_outcomes_all(facts: DataFrame) -> DataFrame:
    """Latest-day totals, ratio and percentage of every country at once."""
    return (outcome_totals(latest_per_country(facts), ["country"])
            .select("country", "confirmed", "deaths", "ratio", "percentage"))


def _with_text(countries: DataFrame, world: DataFrame, template: str) -> DataFrame:
    """Fill the summary template from per-country rows and the world row.

    The world figures enter each row as one scalar subquery of a one-row
    aggregate, bound to a column so it runs once; no join is needed.
    """
    g = world.select(F.struct("total_confirmed", "total_deaths", "percentage")).scalar()
    countries = countries.withColumn("_world", g)
    values = {
        "gc": F.col("_world.total_confirmed"),
        "gd": F.col("_world.total_deaths"),
        "gp": F.coalesce(F.col("_world.percentage"), F.lit("NA")),
        "country": F.col("country"),
        "cc": F.col("total_confirmed"),
        "cd": F.col("total_deaths"),
        "cp": F.coalesce(F.col("percentage"), F.lit("NA")),
    }
    return countries.select("country", fill_template(template, values).alias("text"))


def highlights(facts: DataFrame, country: str, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """World and country summary text; no rows for an unknown country."""
    return _with_text(country_outcomes(facts, country), global_outcomes(facts), template)


def highlights_all(facts: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """The summary text of every country, sharing one world part."""
    per_country = _display(outcome_totals(latest_per_country(facts), ["country"]), "country")
    return _with_text(per_country, global_outcomes(facts), template)


def global_rate_by_date(facts: DataFrame) -> DataFrame:
    """World confirmed, deaths, ratio and percentage per date."""
    return (outcome_totals(facts, ["date"])
            .select("date", "confirmed", "deaths", "ratio", "percentage"))


def latest_totals(facts: DataFrame) -> DataFrame:
    """Latest-day strict totals per country, ordered by country."""
    return cross_tab(latest_snapshot(facts), ["country"]).orderBy("country")


def padded_thousands(df: DataFrame, columns: list[str]) -> DataFrame:
    """Format numeric columns with thousands separators, right-aligned.

    Each column is left-padded to its longest formatted value. The widths
    come from one scalar subquery over `df`, bound to a column so it runs
    once; nulls stay null.
    """
    formatted = df.select(*[thousands(F.col(c)).alias(c) if c in columns else F.col(c)
                            for c in df.columns])
    widths = formatted.agg(F.struct(*[F.max(F.length(c)).alias(c) for c in columns])).scalar()
    with_widths = formatted.withColumn("_widths", widths)
    return with_widths.select(*[
        F.lpad(F.col(c), F.col(f"_widths.{c}"), " ").alias(c) if c in columns else F.col(c)
        for c in formatted.columns])


def all_dates_totals(facts: DataFrame) -> DataFrame:
    """Per-country case-days over all dates as padded text.

    This adds cumulative values across dates, so the figures are case-days
    rather than cases; `latest_totals` gives the case counts. The per-country
    sums are checkpointed (one row per country) because both the rows and
    their widths are read from them: the facts are aggregated once.
    """
    checkpoint_dir(facts.sparkSession)
    sums = cross_tab(facts, ["country"]).checkpoint()
    return padded_thousands(sums, ["confirmed", "deaths"]).orderBy("country")
