"""Display rules: addresses, colours and incident labels as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquaflow import params


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Null for null or empty text, else the text."""
    c = _col(c)
    return F.when(c != "", c)


def display_address(*candidates: Column | str, fallback: str | None = params.NO_ADDRESS) -> Column:
    """First candidate that is neither null nor empty, else ``fallback``."""
    parts = [blank_to_null(c) for c in candidates]
    if fallback is not None:
        parts.append(F.lit(fallback))
    return F.coalesce(*parts)


def house_colour(status_incident: Column | str = "status_incident",
                 house_health: Column | str = "house_health") -> Column:
    """List colour: 'in_work' for an open incident, else the health colour.

    Exact text comparison; unknown health values show as 'green'.
    """
    s, h = _col(status_incident), _col(house_health)
    return (F.when(s.isin(*params.OPEN_STATUSES), "in_work")
            .when(h == params.HEALTH_RED, "red")
            .when(h == params.HEALTH_YELLOW, "yellow")
            .otherwise("green"))


def status_label(status_incident: Column | str = "status_incident",
                 other: str | None = None, null_label: str | None = params.NO_STATUS_LABEL) -> Column:
    """Russian label of a stored incident status.

    ``null_label`` is used for a null status and ``other`` for any text that
    is not one of the four known statuses.
    """
    s = _col(status_incident)
    expr = F.when(s.isNull(), F.lit(null_label))
    for key, label in params.STATUS_LABELS.items():
        expr = expr.when(s == key, label)
    return expr.otherwise(F.lit(other))


def status_label_or_text(status_incident: Column | str = "status_incident") -> Column:
    """Russian label of a known status, other text unchanged, null stays null."""
    s = _col(status_incident)
    expr = None
    for key, label in params.STATUS_LABELS.items():
        expr = F.when(s == key, label) if expr is None else expr.when(s == key, label)
    return expr.otherwise(s)


def label_to_status(label: str) -> str | None:
    """Stored status for a Russian label; other labels pass through."""
    if label == params.NO_STATUS_LABEL:
        return None
    for key, value in params.STATUS_LABELS.items():
        if value == label:
            return key
    return label


def event_label(type_incdnt: Column | str = "type_incdnt") -> Column:
    """'Инцидент' for type 1, 'Предупреждение' for type 3, else 'Тип n'."""
    t = _col(type_incdnt)
    return (F.when(t == params.EVENT_INCIDENT, params.EVENT_LABEL_INCIDENT)
            .when(t == params.EVENT_WARNING, params.EVENT_LABEL_WARNING)
            .otherwise(F.concat(F.lit("Тип "), t.cast("string"))))
