"""Parsing of raw text fields into typed values, without Python on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional decimal point (or a leading point), optional exponent.
PLAIN_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Optional sign and ASCII digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"

# A JSON object of plain numbers and nulls that names "market" once, with a number.
_OTHER_METRIC = r'"(?!(?i:market)")[A-Za-z]{1,40}": ?(?:null|-?(?:0|[1-9][0-9]{0,14})(?:\.[0-9]{1,15})?)'
PLAIN_METRICS = (r'^\{(?:' + _OTHER_METRIC + r', ?)*"market": ?((?:0|[1-9][0-9]{0,14})(?:\.[0-9]{1,15})?)'
                 r'(?:, ?' + _OTHER_METRIC + r')*\}$')

# Leading or trailing white space of any kind.
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
_SPACE = r"[\s\p{Z}]*"

# A date path segment: YYYY-MM-DD, bare or in the Hive form ingestion_date=YYYY-MM-DD.
PATH_DATE = r"(?:^|/)(?:ingestion_date=)?([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove white space of any kind from both ends."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def parse_price(c: Column | str) -> Column:
    """Price text to double; null for absent, unparseable, NaN or infinite values.

    ``' 12.50'`` gives 12.5; ``'1,299.00'``, ``'12,50'``, ``'n/a'`` and ``''`` give null.
    """
    number = F.regexp_extract(_col(c), "^" + _SPACE + "(" + PLAIN_DECIMAL[1:-1] + ")" + _SPACE + "$", 1)
    # no number gives '', which is null as a double; the value is named once, so it is parsed once
    finite = F.filter(F.array(number.try_cast("double")), lambda value: F.abs(value) <= F.lit(1.7976931348623157e308))
    return F.get(finite, F.lit(0))


def parse_market_price(metrics: Column | str) -> Column:
    """The number ``market`` of a JSON object as a double; null if the text has none.

    Most objects hold plain numbers only, and one regular expression reads those in a fraction
    of the time of a JSON parser. The parser reads all others.
    """
    plain = F.regexp_extract(_col(metrics), PLAIN_METRICS, 1).try_cast("double")
    return F.coalesce(plain, F.from_json(_col(metrics), "market double", {"mode": "PERMISSIVE"}).getField("market"))


def parse_whole_number(c: Column | str) -> Column:
    """Whole-number text to int; null when it is not a whole number or overflows."""
    number = F.regexp_extract(_col(c), "^" + _SPACE + "(" + WHOLE_NUMBER[1:-1] + ")" + _SPACE + "$", 1)
    return F.nullif(number, F.lit("")).try_cast("int")


def parse_slash_date(c: Column | str) -> Column:
    """``yyyy/MM/dd`` text, zero padding optional, to a date; other text gives null."""
    return F.try_to_date(_col(c), "yyyy/M/d")


def path_date(c: Column | str) -> Column:
    """Date of the first path segment that is ``YYYY-MM-DD`` or ``ingestion_date=YYYY-MM-DD``."""
    found = F.nullif(F.regexp_extract(_col(c), PATH_DATE, 1), F.lit(""))
    return F.try_to_date(found, "yyyy-MM-dd")


def required_path_date(c: Column | str) -> Column:
    """Like :func:`path_date`, but fails the job on a path that carries no date."""
    d = path_date(c)
    return F.when(d.isNull(), F.raise_error(F.concat(
        F.lit("no ingestion date in path: "), F.coalesce(_col(c), F.lit("<null>"))))).otherwise(d)
