"""Text column expressions: identifiers, names and cell cleanup.

All functions take and return Columns and stay inside Spark's JVM expressions, so
they run vectorised inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labqc import profiles

BOTTLE_PATTERN = r"\d{2}[A-Z]{3}\d{7}"
SITE_PATTERN = r"(?i)[a-z]*_[a-z0-9]*"
PARK_PATTERN = r"(?<=_)\p{L}+(?=_)"
LOCATION_PATTERN = r".*(?=_\d{8})"
WHITE_SPACE = " \t\n\x0b\f\r"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_trim(c) -> Column:
    """Strip leading and trailing white space of any kind (by default, btrim strips only spaces).

    Most values have none, which btrim sees at their ends, while a regular expression searches the whole text.
    """
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def blank_to_null(c, null_tokens=("NA",)) -> Column:
    """Trim, then turn empty text and the given null tokens into null."""
    t = ws_trim(c)
    return F.when((t == "") | t.isin(*null_tokens), F.lit(None).cast("string")).otherwise(t)


def not_in(c, values) -> Column:
    """`c NOT IN values` where null counts as not in the list (so null rows are kept)."""
    return F.coalesce(~col(c).isin(*values), F.lit(True))


def bottle_number(c) -> Column:
    """First bottle number (two digits, three upper-case letters, seven digits) in the text."""
    return F.regexp_substr(col(c), F.lit(BOTTLE_PATTERN))


def event_site(c) -> Column:
    """Site code of an event name: letters, an underscore, then letters or digits."""
    return F.regexp_substr(col(c), F.lit(SITE_PATTERN))


def parent_event(c) -> Column:
    """Event name with one trailing replicate or blank suffix removed."""
    suffixes = f"({profiles.REPLICATE_SUFFIX}|{profiles.BLANK_SUFFIX})$"
    return F.regexp_replace(col(c), suffixes, "")


def activity_type(c) -> Column:
    """Replicate, blank or routine, from the event-name suffix; a null name is routine."""
    c = col(c)
    return (
        F.when(c.endswith(profiles.REPLICATE_SUFFIX), F.lit(profiles.FIELD_REPLICATE))
        .when(c.endswith(profiles.BLANK_SUFFIX), F.lit(profiles.FIELD_BLANK))
        .otherwise(F.lit(profiles.ROUTINE))
    )


def park_code(c) -> Column:
    """First run of letters (any script) between two underscores of an activity ID."""
    return F.regexp_substr(col(c), F.lit(PARK_PATTERN))


def location_of_activity(c) -> Column:
    """Longest prefix of an activity ID that is followed by an underscore and eight digits."""
    return F.regexp_substr(col(c), F.lit(LOCATION_PATTERN))


def site_of_location(c) -> Column:
    """Location ID after its first underscore; null when it has none."""
    c = col(c)
    return F.when(c.contains("_"), F.regexp_extract(c, r"^[^_]*_(.*)$", 1))


def id_part(c) -> Column:
    """An ID component, printed as NA when missing."""
    return F.coalesce(col(c).cast("string"), F.lit("NA"))


def join_id(*parts) -> Column:
    """Underscore-joined ID in which missing parts print as NA."""
    return F.concat_ws("_", *[id_part(p) for p in parts])


def source_stem(c) -> Column:
    """File name up to its first dot."""
    return F.substring_index(col(c), ".", 1)


def clean_cell_text(c) -> Column:
    """Line feeds become spaces; carriage returns and spreadsheet _x000D_ escapes are removed."""
    no_cr = F.regexp_replace(col(c), r"\r|_x000D_", "")
    return F.regexp_replace(no_cr, r"\n", " ")


def remark_site(c) -> Column:
    """Site part of a workbook remark: text before the last comma, null without a comma."""
    return F.regexp_substr(col(c), F.lit(r"^.*(?=,)"))


def remark_date_text(c) -> Column:
    """Date part of a workbook remark.

    The longest run of up to eleven characters after a ", " that is followed by a space, at
    the first place that has one. When that run is empty, everything after the first ", ";
    null when there is no such place.
    """
    c = col(c)
    run = r", (.{0,11}) "
    short = F.regexp_extract(c, run, 1)
    return F.when(c.rlike(run), F.when(short == "", F.regexp_extract(c, r", (.*)$", 1)).otherwise(short))
