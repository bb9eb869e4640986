"""Path and name expressions: base names, extensions, dates in file names, set keys, layer names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def base_name(path) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(_c(path), r"([^/]*)$", 1)


def folder(path) -> Column:
    """Text up to (not including) the last ``/``."""
    return F.regexp_extract(_c(path), r"^(.*)/[^/]*$", 1)


def extension(path) -> Column:
    """The extension with its dot (``.gpx``), empty when the base name has none."""
    return F.regexp_extract(base_name(path), r"(\.[^.]*)$", 1)


def has_extension(path, ext: str) -> Column:
    """Case-insensitive test of the extension (``ext`` without the dot)."""
    return F.lower(_c(path)).endswith("." + ext.lower())


def with_suffix(path, new_ext: str) -> Column:
    """Replace the extension of the base name (or append one) with ``new_ext`` (``.csv``)."""
    p = _c(path)
    return F.when(extension(p) != "", F.regexp_replace(p, r"\.[^./]*$", new_ext)).otherwise(
        F.concat(p, F.lit(new_ext))
    )


def insert_before_extension(path, tag) -> Column:
    """``a/b.gpx`` with tag ``_x`` gives ``a/b_x.gpx``; a name without extension gets the tag appended."""
    p = _c(path)
    t = tag if isinstance(tag, Column) else F.lit(tag)
    ext = extension(p)
    return F.concat(F.substring(p, F.lit(1), F.length(p) - F.length(ext)), t, ext)


def slug(text) -> Column:
    """Runs of spaces become a single underscore."""
    return F.regexp_replace(_c(text), " +", "_")


def first_iso_date(text) -> Column:
    """The first ``YYYY-MM-DD`` in ``text`` that is a real calendar date, else null."""
    candidates = F.regexp_extract_all(_c(text), F.lit(r"(\d{4}-\d{2}-\d{2})"), 1)
    dates = F.transform(candidates, lambda s: F.try_to_date(s, "yyyy-MM-dd"))
    return F.try_element_at(F.filter(dates, lambda d: d.isNotNull()), F.lit(1))


def yymmdd_date(text) -> Column:
    """The first six characters read as ``20YY-MM-DD`` when they are digits forming a valid date."""
    head = F.substring(_c(text), 1, 6)
    return F.when(head.rlike(r"^[0-9]{6}$"), F.try_to_date(F.concat(F.lit("20"), head), "yyyyMMdd"))


def file_set_key(files) -> Column:
    """A file set as one string: its sorted paths joined by a space."""
    return F.array_join(F.array_sort(_c(files)), " ")


def layer_name(year, res, measure) -> Column:
    """Grid layer name: the year if any, the resolution padded to width 5, then the measure."""
    res5 = F.format_string("%5d", _c(res))
    return F.concat_ws(" ", _c(year).cast("string"), res5, _c(measure))
