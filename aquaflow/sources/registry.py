"""City address registry: raw text rows → clean, typed building registry.

The registry arrives as a semicolon-separated text export; every field is
text.  The loader keeps one district's buildings, turns empty text into
nulls, reads numbers written in several notations and day-first dates, and
assigns the surrogate building key that every other table joins on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaflow.functions.ranking import global_position
from aquaflow.sources.quoted_csv import MissingColumnsError, read_quoted_csv
from aquaflow.sources.tables import REGISTRY_COLUMNS

DATE_COLUMNS = ["d_fias", "ddoc", "dreg"]
KEYED_COLUMNS = ["unom", "address", "simple_address", "district", "n_fias", "nreg"]

#: Two-digit years at or above this value are read as 19xx, others as 20xx.
TWO_DIGIT_YEAR_PIVOT = 69

_DAY_FIRST = r"^(\d{1,2})\.(\d{1,2})\.(\d{4}|\d{2})(\s+\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$"
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """The semicolon-separated registry export as text columns, in UTF-8 or
    Windows-1251, with its columns in any order; see :func:`read_quoted_csv`."""
    return read_quoted_csv(spark, path, REGISTRY_COLUMNS)


def require_columns(df: DataFrame, required: list[str] = REGISTRY_COLUMNS) -> None:
    """Fail with the names of required columns the input lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"registry input lacks columns: {', '.join(missing)}")


def _nonempty(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def _number(text: Column) -> Column:
    """Text read as an exact decimal number (plain or exponent notation)."""
    return F.trim(text).try_cast("decimal(38,10)")


def parse_unom(text: Column) -> Column:
    """Registry number: decimal text truncated to bigint; junk gives null."""
    return _number(text).try_cast("bigint")


def integer_text(text: Column) -> Column:
    """Integer-valued numbers as their digits ('123.0' → '123'); other text kept."""
    n = _number(text)
    return F.when(n.isNotNull() & (n == F.floor(n)), n.cast("decimal(38,0)").cast("string")).otherwise(text)


def rounded_digits(text: Column) -> Column:
    """Numbers rounded half to even and written as plain digits; other text kept."""
    n = _number(text)
    return F.when(n.isNotNull(), F.bround(n, 0).cast("decimal(38,0)").cast("string")).otherwise(text)


def parse_day_first_date(text: Column) -> Column:
    """Day-first dates ('dd.MM.yyyy', 'd.M.yy', optionally with a time) or ISO
    'yyyy-MM-dd'; anything else, impossible dates included, gives null."""
    t = F.trim(text)
    d, m, y = (F.regexp_extract(t, _DAY_FIRST, i) for i in (1, 2, 3))
    year = F.when(F.length(y) == 2,
                  F.when(y.cast("int") >= TWO_DIGIT_YEAR_PIVOT, y.cast("int") + 1900)
                  .otherwise(y.cast("int") + 2000)).otherwise(y.cast("int"))
    day_first = F.try_to_date(F.format_string("%04d-%02d-%02d", year, m.cast("int"), d.cast("int")), "yyyy-MM-dd")
    iso = F.try_to_date(t, "yyyy-MM-dd")
    return (F.when(t.rlike(_DAY_FIRST), day_first)
            .when(t.rlike(_ISO_DATE), iso))


def registry_import(raw: DataFrame, district: str) -> DataFrame:
    """Clean registry rows of one district, typed; repeated lines stay.

    A row is kept when its district contains ``district`` as a literal,
    case-insensitive substring; spacing and look-alike letters are not
    repaired, and a null district drops the row.
    """
    require_columns(raw)
    text = raw.select(*[_nonempty(c).alias(c) for c in REGISTRY_COLUMNS])
    kept = text.filter(F.coalesce(F.lower("district").contains(F.lower(F.lit(district))), F.lit(False)))
    converted = {
        "unom": parse_unom(F.col("unom")),
        "nreg": integer_text(F.col("nreg")),
        "kladr": rounded_digits(F.col("kladr")),
        **{c: parse_day_first_date(F.col(c)) for c in DATE_COLUMNS},
    }
    return kept.select(*[converted.get(c, F.col(c)).alias(c) for c in REGISTRY_COLUMNS])


def assign_house_keys(clean: DataFrame, seed: int = 42) -> DataFrame:
    """Number the clean registry rows 1..n as id_house.

    The order is a seeded hash of the row's columns, then the columns
    themselves, so the numbering is the same on every run over the same input
    and seed; identical repeated lines are interchangeable.
    """
    rows = clean.select(*KEYED_COLUMNS)
    order = [F.xxhash64(F.lit(seed), *KEYED_COLUMNS).asc()] + [F.col(c).asc_nulls_first() for c in KEYED_COLUMNS]
    keyed = global_position(rows, order, name="id_house")
    return keyed.select(F.col("id_house").cast("bigint").alias("id_house"), *KEYED_COLUMNS)


def usable_import(clean: DataFrame) -> DataFrame:
    """Registry numbers that the import describes in exactly one way, with their
    other values in ``new``; equal lines count once."""
    rows = clean.select(*KEYED_COLUMNS).distinct().filter(F.col("unom").isNotNull())
    return (rows.groupBy("unom").agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*KEYED_COLUMNS[1:])).alias("new"))
            .filter(F.col("_n") == 1).drop("_n"))


def set_aside(clean: DataFrame) -> DataFrame:
    """Import rows that a refresh can't use, with the reason: 'no_unom' or
    'several_rows' for one registry number."""
    left = clean.select(*KEYED_COLUMNS).distinct().join(usable_import(clean), "unom", "left_anti")
    return left.withColumn("reason", F.when(F.col("unom").isNull(), "no_unom").otherwise("several_rows"))


def refresh_keyed(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """The keyed building table ``stored`` brought up to date with the clean
    registry rows ``clean``; every stored building keeps its ``id_house``.

    ``change`` is 'updated' or 'same' for buildings in the import, 'kept' for
    all others and 'new' for added ones, which get the keys after the largest
    one in order of registry number.  Of stored rows that share a registry
    number only the one with the smallest key is updated; the others are test
    copies.
    """
    usable, others = usable_import(clean), KEYED_COLUMNS[1:]
    firsts = stored.groupBy("unom").agg(F.min("id_house").alias("_first"))
    known = stored.join(firsts, "unom").join(usable, "unom", "left")
    hit = F.col("new").isNotNull() & (F.col("id_house") == F.col("_first"))
    differs = F.lit(False)
    for c in others:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"new.{c}"))
    known = known.select("id_house", "unom", *[F.when(hit, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in others],
                         F.when(~hit, "kept").when(differs, "updated").otherwise("same").alias("change"))
    added = global_position(usable.join(firsts, "unom", "left_anti").select("unom", "new.*"), [F.col("unom").asc()], name="_place")
    largest = F.coalesce(stored.agg(F.max("id_house")).scalar(), F.lit(0))
    added = added.select((largest + F.col("_place")).cast("bigint").alias("id_house"), *KEYED_COLUMNS, F.lit("new").alias("change"))
    return known.unionByName(added)
