"""Standardisation of raw text columns as JVM-side Column expressions (no Python UDFs).

Rules and curation must agree on what a value means, so both build their columns from here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Earliest and latest calendar days a parsed date may take (the range of nanosecond timestamps).
MIN_DATE = "1677-09-22"
MAX_DATE = "2262-04-11"

# Number of each month by its English abbreviation.
MONTHS = {m: f"{i:02d}" for i, m in enumerate(
    ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"), 1)}

# Accepted date layouts: the shape of the whole text, what separates its three parts, and which of them are
# year, month and day. ISO year-month-day, month/day/year, day-Mon-year (English month abbreviation, any case),
# year/month/day. A first number above 12 can't be a month, so day/month/year takes what month/day/year leaves.
DATE_LAYOUTS = (
    (r"\d{4}-\d{1,2}-\d{1,2}", "-", (1, 2, 3)),
    (r"(0?\d|1[0-2])/\d{1,2}/\d{4}", "/", (3, 1, 2)),
    (r"\d{1,2}-[A-Za-z]{3}-\d{4}", "-", (3, 2, 1)),
    (r"\d{4}/\d{1,2}/\d{1,2}", "/", (1, 2, 3)),
    (r"\d{1,2}/\d{1,2}/\d{4}", "/", (3, 2, 1)),
)

# Raw sex spellings (after strip and upper-case) and their standard value.
SEX_VALUES = {"M": "M", "MALE": "M", "1": "M", "F": "F", "FEMALE": "F", "2": "F"}

# Normalised diagnosis codes that mean "missing".
NULL_CODE_TEXTS = ("", "NAN", "NONE")

SNELLEN_PATTERN = r"^\s*(\d+)\s*/\s*(\d+)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _if(value: Column, test) -> Column:
    """``value`` where it passes ``test``, else null. Parsing is most of the work on an extract, and ``when`` would repeat
    the whole expression of ``value`` in the test and the result; the element of an array is worked out once."""
    return F.get(F.filter(F.array(value), test), F.lit(0))


def standardized(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` added or replaced, each worked out once per row whatever is done with it later.

    A plain ``select`` would let the optimizer repeat the parsing in every filter and expression that uses its result.
    It doesn't look into the rows of an array.
    """
    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, F.inline(F.array(F.struct(*(value.alias(name) for name, value in columns.items())))))


def strip(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks), unlike ``trim`` which keeps tabs."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_blank(c) -> Column:
    """True for null or for text that is empty after stripping. Never null itself."""
    c = _col(c)
    return c.isNull() | ~c.rlike(r"\S")


def _date_text(c: Column, separator: str, places: tuple[int, int, int], named_month: bool) -> Column:
    """Year-month-day text of a date text whose parts stand at other ``places`` or under another separator."""
    text = F.btrim(c, F.lit(" \t\n\x0b\f\r"))
    parts = {1: F.substring_index(text, separator, 1),
             2: F.substring_index(F.substring_index(text, separator, 2), separator, -1),
             3: F.substring_index(text, separator, -1)}
    year, month, day = (parts[p] for p in places)
    if named_month:
        month = F.try_element_at(F.create_map(*[F.lit(x) for pair in MONTHS.items() for x in pair]), F.upper(month))
    return F.concat(year, F.lit("-"), month, F.lit("-"), day)


def _date_of_usual_text(c: Column, otherwise: Column) -> Column:
    """The date of a text like 2024-06-05, 05-Jun-2024 or 06/05/2024, which most are, without matching patterns. A few
    characters tell these from all else that a cast would read; every other text gets ``otherwise``."""
    def part(start, length):
        return F.substring(c, start, length)

    def is_digit(place):
        return part(place, 1).between("0", "9")

    def safe(year):  # every day of these years can be a date
        return year.between(str(int(MIN_DATE[:4]) + 1), str(int(MAX_DATE[:4]) - 1))

    month = F.try_element_at(F.create_map(*[F.lit(x) for pair in MONTHS.items() for x in pair]), F.upper(part(4, 3)))
    dash, size = F.lit("-"), F.length(c)
    return (F.when((size == 10) & (part(5, 1) == "-") & (part(8, 1) == "-") & is_digit(10) & safe(part(1, 4)), c.try_cast("date"))
            .when((size == 11) & (part(3, 1) == "-") & (part(7, 1) == "-") & is_digit(1) & is_digit(2) & is_digit(11) & safe(part(8, 4)),
                  F.concat(part(8, 4), dash, month, dash, part(1, 2)).try_cast("date"))
            .when((size == 10) & (part(3, 1) == "/") & (part(6, 1) == "/") & part(1, 2).between("01", "12") & is_digit(5) & is_digit(10)
                  & safe(part(7, 4)), F.concat(part(7, 4), dash, part(1, 2), dash, part(4, 2)).try_cast("date"))
            .otherwise(otherwise))


def parse_date(c) -> Column:
    """Parse a raw date text with the accepted layouts; the first layout that gives a real day wins.

    The whole stripped value must match a layout; otherwise (time suffixes, two-digit years, junk)
    the result is null, as it is outside 1677-09-22..2262-04-11.
    """
    c, iso = _col(c), None
    for shape, separator, places in DATE_LAYOUTS:
        fits = c.rlike(rf"^\s*{shape}\s*\z")
        if iso is None:  # the first layout is what a cast reads
            iso = F.when(fits, c)
        else:
            iso = iso.when(fits, _date_text(c, separator, places, "A-Z" in shape))
    parsed = _if(iso.try_cast("date"), lambda d: d.between(F.lit(MIN_DATE).cast("date"), F.lit(MAX_DATE).cast("date")))
    return _date_of_usual_text(c, parsed)


def normalize_code(c) -> Column:
    """Upper-case dotted ICD-10: keep A-Z and 0-9, put a dot after the third character when longer."""
    core = F.regexp_replace(F.upper(_col(c)), r"[^A-Z0-9]+", "")
    return F.regexp_replace(_if(core, lambda text: ~text.isin(*NULL_CODE_TEXTS)), r"^(.{3})(.+)$", "$1.$2")


def normalize_sex(c) -> Column:
    mapping = F.create_map(*[x for k, v in SEX_VALUES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, F.upper(strip(_col(c))))


def strict_sex_missing(c) -> Column:
    """The quality rule's stricter test: stripped, upper-cased value is neither M nor F (null flagged)."""
    v = F.upper(strip(_col(c)))
    return F.coalesce(~v.isin("M", "F"), F.lit(True))


def snellen_to_logmar(c) -> Column:
    """Snellen fraction ``a/b`` (unsigned integers, spaces allowed) to logMAR ``log10(b / a)``.

    Null when malformed or when either number is zero. No range check.
    """
    c = _col(c)
    num, den = (F.substring_index(c, "/", side).try_cast("double") for side in (1, -1))
    return F.when(c.rlike(SNELLEN_PATTERN), F.log10(F.try_divide(den, num)))  # null for a zero on either side


def logmar_to_letters(c) -> Column:
    """Approximate ETDRS letter score ``85 - logmar / 0.02``, one decimal, half to even, unclamped."""
    return F.bround(F.lit(85.0) - _col(c) / F.lit(0.02), 1)


def clean_medication(c) -> Column:
    """Medication name stripped of surrounding white space, case kept."""
    return strip(_col(c))
