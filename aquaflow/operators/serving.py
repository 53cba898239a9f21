"""Serving views over the status table and the registry: dashboard counters,
the district building list with its filters and sort, problem-building
lines, the building card and the building picker.

Comparisons of stored health and status values are exact text comparisons:
operator edits leave spellings such as 'red' or 'GREEN ', which match
nothing, as in the service these views feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaflow import params
from aquaflow.functions.labels import (blank_to_null, display_address, house_colour,
                                       label_to_status, status_label)
from aquaflow.functions.ranking import global_position

LIST_COLUMNS = ["house_id", "unom", "address", "region", "status", "incident_status"]
COLOURS = ("red", "yellow", "green", "in_work")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def dashboard_counters(status: DataFrame, days: int = 7) -> DataFrame:
    """The dashboard's six counters in one aggregation pass; ``days`` echoed."""
    h, s = F.col("house_health"), F.col("status_incident")
    return status.agg(
        _count_if(h == params.HEALTH_RED).alias("red"),
        _count_if(h == params.HEALTH_YELLOW).alias("yellow"),
        _count_if(h == params.HEALTH_GREEN).alias("green"),
        _count_if(s.isin(*params.OPEN_STATUSES)).alias("in_work"),
        _count_if(h.isin(params.HEALTH_RED, params.HEALTH_YELLOW)).alias("total_current_failures"),
        _count_if(s.isin(*params.WORKED_STATUSES)).alias("processed_current"),
        F.lit(int(days)).cast("int").alias("period_days"))


def status_with_registry(status: DataFrame, registry: DataFrame) -> DataFrame:
    """Status rows of registered buildings with their registry columns.

    Both sides are building-level; adaptive execution broadcasts whichever is
    measured small enough and sort-merges otherwise.
    """
    reg = registry.select("id_house", F.col("unom").alias("reg_unom"), "address", "simple_address",
                          "district", "n_fias", "nreg")
    return status.join(reg, "id_house", "inner")


def region_counters(status: DataFrame, registry: DataFrame) -> DataFrame:
    """Total registered buildings with a status, and their colours."""
    j = status_with_registry(status, registry)
    h, s = F.col("house_health"), F.col("status_incident")
    return j.agg(F.count(F.lit(1)).alias("total_houses"),
                 _count_if(h == params.HEALTH_RED).alias("red"),
                 _count_if(h == params.HEALTH_YELLOW).alias("yellow"),
                 _count_if(h == params.HEALTH_GREEN).alias("green"),
                 _count_if(s.isin(*params.OPEN_STATUSES)).alias("in_work"))


def house_list_rows(joined: DataFrame, region: str) -> DataFrame:
    """List items of joined status rows; keeps the raw columns for filters."""
    return joined.select(
        F.col("id_house").cast("string").alias("house_id"),
        F.col("unom").cast("string").alias("unom"),
        display_address("simple_address", "address").alias("address"),
        F.lit(region).alias("region"),
        house_colour().alias("status"),
        status_label(other=params.STATUS_LABELS["Work"]).alias("incident_status"),
        "id_house", "house_health", "status_incident",
        F.col("simple_address").alias("_simple"), F.col("address").alias("_full"))


def house_list(status: DataFrame, registry: DataFrame, region: str) -> DataFrame:
    """The district building list: one item per registered building with a status."""
    return house_list_rows(status_with_registry(status, registry), region).select(*LIST_COLUMNS)


def _filtered(rows: DataFrame, colour: str | None, label: str | None, search: str | None) -> DataFrame:
    """Rows that pass every given filter; an absent or empty one lets all pass."""
    if colour:
        if colour not in COLOURS:
            raise ValueError(f"colour must be one of {COLOURS}, got {colour!r}")
        if colour == "in_work":
            rows = rows.filter(F.col("status_incident").isin(*params.OPEN_STATUSES))
        else:
            rows = rows.filter(F.col("house_health") == colour.capitalize())
    if label:
        stored = label_to_status(label)
        rows = rows.filter(F.col("status_incident").isNull() if stored is None else F.col("status_incident") == stored)
    if search:
        pattern = "%" + search.replace("\\", "\\\\") + "%"
        found = [F.coalesce(F.col(c).ilike(pattern), F.lit(False)) for c in ("_simple", "_full")]
        rows = rows.filter(found[0] | found[1])
    return rows


def house_list_by_colour(status: DataFrame, registry: DataFrame, region: str,
                         colour: str | None = None, label: str | None = None) -> DataFrame:
    """The list filtered by colour (red/yellow/green on stored health, in_work
    on open statuses) and by incident label ('Статус не задан' = no status)."""
    return _filtered(house_list_rows(status_with_registry(status, registry), region), colour, label, None).select(*LIST_COLUMNS)


def house_list_search(status: DataFrame, registry: DataFrame, region: str, search: str) -> DataFrame:
    """List items whose short or full address contains ``search``, ignoring
    case; '%' and '_' in the search text act as wildcards."""
    return _filtered(house_list_rows(status_with_registry(status, registry), region), None, None, search).select(*LIST_COLUMNS)


def house_list_page(status: DataFrame, registry: DataFrame, region: str, colour: str | None = None, label: str | None = None,
                    search: str | None = None, sort: str = "address", descending: bool = False,
                    collation: str = "ru") -> DataFrame:
    """The list page's whole request: all filters together, sorted by a column.

    Registry numbers sort as numbers and other columns as Russian text; ties go
    by numeric building id in either direction.
    """
    if sort not in LIST_COLUMNS:
        raise ValueError(f"sort must be one of {LIST_COLUMNS}, got {sort!r}")
    rows = _filtered(house_list_rows(status_with_registry(status, registry), region), colour, label, search).select(*LIST_COLUMNS)
    key = F.col(sort).cast("bigint") if sort == "unom" else F.collate(sort, collation)
    order = key.desc_nulls_last() if descending else key.asc_nulls_first()
    return global_position(rows, [order, F.col("house_id").cast("bigint").asc()]).select("position", *LIST_COLUMNS)


def house_list_sort(status: DataFrame, registry: DataFrame, region: str, collation: str = "ru") -> DataFrame:
    """List items numbered in Russian alphabetical order of the display address
    (ICU collation), ties by numeric building id."""
    rows = house_list(status, registry, region)
    ordered = global_position(rows, [F.collate("address", collation).asc_nulls_first(),
                                     F.col("house_id").cast("bigint").asc()])
    return ordered.select("position", "house_id", "address")


def _problem_lines(joined: DataFrame, keep: Column, line: Column, total_name: str,
                   limit: int) -> DataFrame:
    rows = joined.filter(keep)
    total = rows.agg(F.count(F.lit(1))).scalar()
    top = rows.orderBy("id_house").limit(limit)
    numbered = global_position(top, [F.col("id_house").asc()])
    return numbered.select("position", "id_house", line.alias("line"), total.alias(total_name))


def _status_text(s: Column) -> Column:
    return F.coalesce(blank_to_null(s), F.lit(params.NO_STATUS_LABEL))


def problem_houses_a(status: DataFrame, registry: DataFrame, limit: int = 100) -> DataFrame:
    """Up to ``limit`` red/yellow or open-incident buildings as report lines,
    with the count before the cap."""
    j = status_with_registry(status, registry)
    h, s = F.col("house_health"), F.col("status_incident")
    keep = h.isin(params.HEALTH_RED, params.HEALTH_YELLOW) | s.isin(*params.OPEN_STATUSES)
    addr = display_address("simple_address", "address", fallback=params.UNKNOWN_ADDRESS)
    state = F.when(h == params.HEALTH_RED, F.lit("Критический инцидент")).otherwise(F.lit("Предупреждение"))
    line = F.concat(addr, F.lit(" (УНОМ: "), F.coalesce(F.col("unom").cast("string"), F.lit("None")),
                    F.lit(") — "), state, F.lit(", инцидент: "), _status_text(s))
    return _problem_lines(j, keep, line, "total", limit)


def problem_houses_b(status: DataFrame, registry: DataFrame, limit: int = 100) -> DataFrame:
    """Up to ``limit`` red/yellow buildings or buildings with any status, with
    a three-way status text, and the count before the cap."""
    j = status_with_registry(status, registry)
    h, s = F.col("house_health"), F.col("status_incident")
    keep = h.isin(params.HEALTH_RED, params.HEALTH_YELLOW) | s.isNotNull()
    addr = display_address("simple_address", "address", fallback="None")
    state = (F.when(h == params.HEALTH_RED, F.lit("Критический инцидент"))
             .when(h == params.HEALTH_YELLOW, F.lit("Предупреждение"))
             .otherwise(F.lit("Норма")))
    line = F.concat(addr, F.lit(" - "), state, F.lit(" ("), _status_text(s), F.lit(")"))
    return _problem_lines(j, keep, line, "total_problem_houses", limit)


def house_card(status: DataFrame, registry: DataFrame) -> DataFrame:
    """Detail card of every registered building with a status."""
    j = status_with_registry(status, registry)
    return j.select(
        "id_house", F.col("unom").cast("string").alias("unom"),
        display_address("simple_address", "address").alias("address"),
        F.col("address").alias("full_address"), "n_fias", "nreg", "house_health",
        house_colour().alias("colour"),
        status_label(other=params.NO_STATUS_LABEL).alias("incident_label"))


def house_options(registry: DataFrame) -> DataFrame:
    """The building picker in display order (short address by character code,
    nulls last, then registry number, then id)."""
    rows = registry.select("id_house", "unom", "simple_address")
    ordered = global_position(rows, [F.col("simple_address").asc_nulls_last(),
                                     F.col("unom").asc_nulls_last(), F.col("id_house").asc()])
    return ordered.select("position", "id_house", "unom", "simple_address")


def option_search(options: DataFrame, term: str) -> DataFrame:
    """Picker rows whose lower-cased short address contains the lower-cased
    term, or whose registry number text contains the term; literal match."""
    hit = (F.coalesce(F.lower("simple_address").contains(term.lower()), F.lit(False))
           | F.coalesce(F.col("unom").cast("string").contains(term), F.lit(False)))
    return options.filter(hit)


def sort_house_list(items: DataFrame, by: str = "address", ascending: bool = True,
                    collation: str = "ru") -> DataFrame:
    """List items numbered in the list page's order: by registry number as a
    number (text that is not a number counts as 0) or by a text column under
    the given ICU collation; either direction; ties by numeric building id."""
    if by == "unom":
        key = F.coalesce(F.col("unom").try_cast("double"), F.lit(0.0))
    else:
        key = F.collate(F.coalesce(F.col(by), F.lit("")), collation)
    key = key.asc() if ascending else key.desc()
    return global_position(items, [key, F.col("house_id").cast("bigint").asc()])


#: Column headers of the exported building list, in file order.
EXPORT_HEADERS = [("unom", "УНОМ"), ("address", "Адрес"), ("incident_status", "Текущий статус")]


def export_house_list_csv(items: DataFrame, path: str, by: str = "address", ascending: bool = True) -> None:
    """Write the sorted building list as CSV with Russian headers (UTF-8).

    The rows are range-sorted, so the part files hold the list in order;
    nothing is funnelled through a single task.
    """
    ordered = sort_house_list(items, by, ascending)
    (ordered.orderBy("position").select(*[F.col(c).alias(h) for c, h in EXPORT_HEADERS])
     .write.mode("overwrite").option("header", True).option("encoding", "UTF-8").option("escape", '"').csv(path))
