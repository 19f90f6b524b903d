"""Field requests: comma-separated substrings of measure names, such as 'WindSpeed, BulbTemperature'.

A measure is selected, at most once, if its header name contains any of the terms. Terms are matched
literally, ignoring surrounding spaces and ASCII case. Empty terms are skipped.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    exists,
    lit,
    lower,
    replace,
    split,
    transform,
    translate,
    trim,
)

from obsgrid.schema import DEFAULT_REQUEST, MEASURES, Measure


def select_measures(request: str = DEFAULT_REQUEST) -> tuple[Measure, ...]:
    """Return the measures matching a job's request, in file order. Raise ValueError if none match."""
    lowercased = request.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    terms = {term.strip(" ") for term in lowercased.split(",")} - {""}
    selected = tuple(
        m for m in MEASURES if any(term in m.header.lower() for term in terms)
    )
    if not selected:
        raise ValueError(f"the request {request!r} selects no hourly measure")
    return selected


def requested_headers(request: Column) -> Column:
    """Return the header names matching each request in a column. A null request uses the default."""
    request = coalesce(request, lit(DEFAULT_REQUEST))
    lowercased = translate(request, ascii_uppercase, ascii_lowercase)
    terms = array_remove(transform(split(lowercased, ","), lambda term: trim(term)), "")
    return F.filter(
        lit([measure.header for measure in MEASURES]),
        lambda header: exists(terms, lambda term: lower(header).contains(term)),
    )


def field_label(header: Column) -> Column:
    """Return a measure's label, e.g. 'WindSpeed' for 'HourlyWindSpeed'."""
    return replace(header, lit("Hourly"))


def layer_title(field: Column) -> Column:
    """Return the title of a field's map layer."""
    return concat(field, lit(" Heatmap"))
