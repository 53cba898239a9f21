"""Serving jobs over the current status table and the building registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aquaflow.operators import serving as sv
from aquaflow.plans import defaults
from aquaflow.sources.tables import read_table


def _status(spark, data_dir):
    return read_table(spark, data_dir, "house_status")


def _registry(spark, data_dir):
    return read_table(spark, data_dir, "house_registry")


def dashboard_counters(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """The dashboard's six counters."""
    return sv.dashboard_counters(_status(spark, data_dir), days)


def region_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered buildings with a status and their colours."""
    return sv.region_counters(_status(spark, data_dir), _registry(spark, data_dir))


def house_list(spark: SparkSession, data_dir: str, region: str = defaults.DISTRICT) -> DataFrame:
    """The district building list."""
    return sv.house_list(_status(spark, data_dir), _registry(spark, data_dir), region)


def house_list_by_colour(spark: SparkSession, data_dir: str, colour: str = "red", label: str = "В работе",
                         region: str = defaults.DISTRICT) -> DataFrame:
    """The building list filtered by colour and incident label."""
    return sv.house_list_by_colour(_status(spark, data_dir), _registry(spark, data_dir), region, colour, label)


def house_list_search(spark: SparkSession, data_dir: str, search: str = "янтарн",
                      region: str = defaults.DISTRICT) -> DataFrame:
    """The building list searched by an address fragment."""
    return sv.house_list_search(_status(spark, data_dir), _registry(spark, data_dir), region, search)


def house_list_sort(spark: SparkSession, data_dir: str, region: str = defaults.DISTRICT) -> DataFrame:
    """The building list in Russian alphabetical order of the address."""
    return sv.house_list_sort(_status(spark, data_dir), _registry(spark, data_dir), region)


def problem_houses_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem-building report lines (red/yellow or open incident)."""
    return sv.problem_houses_a(_status(spark, data_dir), _registry(spark, data_dir))


def problem_houses_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem-building lines with a three-way status text."""
    return sv.problem_houses_b(_status(spark, data_dir), _registry(spark, data_dir))


def house_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail card of every building with a status."""
    return sv.house_card(_status(spark, data_dir), _registry(spark, data_dir))


def house_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The building picker in display order."""
    return sv.house_options(_registry(spark, data_dir))


def option_search(spark: SparkSession, data_dir: str, term: str = "ЯНТАР") -> DataFrame:
    """The building picker filtered by typed text."""
    return sv.option_search(sv.house_options(_registry(spark, data_dir)), term)


def house_list_page(spark: SparkSession, data_dir: str, colour: str | None = "green", label: str | None = "В работе",
                    search: str | None = "кленовая", sort: str = "unom", descending: bool = True,
                    region: str = defaults.DISTRICT) -> DataFrame:
    """One request of the list page: colour, label, address text and sort order."""
    return sv.house_list_page(_status(spark, data_dir), _registry(spark, data_dir), region, colour, label, search, sort, descending)


def house_list_export(spark: SparkSession, data_dir: str, by: str = "address", ascending: bool = True,
                      region: str = defaults.DISTRICT) -> DataFrame:
    """Export the building list as CSV (below the table root) and return the
    exported rows as read back from the files."""
    from aquaflow.plans.store import new_run_path
    path = new_run_path(spark, "house_list_export")
    sv.export_house_list_csv(sv.house_list(_status(spark, data_dir), _registry(spark, data_dir), region),
                             path, by, ascending)
    return spark.read.option("header", True).option("encoding", "UTF-8").option("escape", '"').csv(path)
