"""Cell cleaners for raw visit exports, as native Spark expressions.

Every cleaner maps a text or number column to a typed column and returns NULL
where the input cannot be read, so one bad cell never fails a job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subject label: three digits, underscore, one letter, underscore, four digits.
SUBJECT_ID_PATTERN = r"\d{3}_[A-Za-z]_\d{4}"
# Year, month and day with one non-digit separator between them.
DATE_PATTERN = r"(\d{4})[^0-9](\d{1,2})[^0-9](\d{1,2})"
# Assay value: an optional censoring mark, then a signed decimal number.
ASSAY_PATTERN = r"^\s*[<>]?\s*(-?[0-9]+(?:\.[0-9]+)?)"
# First unsigned decimal number in free text.
NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"

# Baseline diagnosis vocabulary collapsed onto the visit vocabulary, applied in order.
BASELINE_TO_VISIT_DX = (("LMCI", "MCI"), ("EMCI", "MCI"), ("SMC", "MCI"), ("AD", "Dementia"))
# The same collapse without renaming AD (the clustering stage keeps it).
MILD_SUBTYPES_TO_MCI = (("LMCI", "MCI"), ("EMCI", "MCI"), ("SMC", "MCI"))


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_id(c: Column | str, pattern: str = SUBJECT_ID_PATTERN) -> Column:
    """First match of the subject-label pattern, else NULL."""
    return F.regexp_substr(_c(c), F.lit(pattern))


def extract_date(c: Column | str) -> Column:
    """First year-month-day substring (any single separators) as a valid date."""
    s = _c(c).cast("string")
    parts = [F.regexp_extract(s, DATE_PATTERN, i) for i in (1, 2, 3)]
    return F.try_to_date(F.concat_ws("-", *parts), "y-M-d")


def parse_censored(c: Column | str) -> Column:
    """Number of an assay text: ``>1700`` gives 1700, ``22.83`` gives 22.83."""
    token = F.regexp_extract(_c(c).cast("string"), ASSAY_PATTERN, 1)
    return F.when(token != "", token).try_cast("double")


def visit_month(c: Column | str) -> Column:
    """``bl`` gives 0, ``m06`` gives 6; anything else NULL."""
    v = _c(c)
    return (
        F.when(v == "bl", F.lit(0))
        .when(v.rlike(r"^m[0-9]+$"), F.substring(v, 2, 12).try_cast("int"))
        .cast("int")
    )


def first_number(c: Column | str) -> Column:
    """First unsigned decimal in free text, e.g. ``1.5 Tesla MRI`` gives 1.5."""
    return F.regexp_substr(_c(c).cast("string"), F.lit(NUMBER_PATTERN)).try_cast("double")


def clock_value(c: Column | str) -> Column:
    """``a:b`` gives 60a + b; later parts are ignored; no colon gives NULL."""
    v = _c(c).cast("string")
    a = F.split_part(v, F.lit(":"), F.lit(1)).try_cast("double")
    b = F.split_part(v, F.lit(":"), F.lit(2)).try_cast("double")
    return a * 60 + b


def collapse_labels(c: Column | str, rules: Iterable[tuple[str, str]] = BASELINE_TO_VISIT_DX) -> Column:
    """Ordered substring replacements."""
    out = _c(c)
    for old, new in rules:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def map_codes(c: Column | str, mapping: Mapping[str, int]) -> Column:
    """Dictionary recode from a literal mapping; unmapped values become NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _c(c))


def floor_at(c: Column | str, low: float = 0.0) -> Column:
    """Values below ``low`` become ``low``; NULL stays NULL."""
    v = _c(c)
    return F.when(v < low, F.lit(low)).otherwise(v)


def elapsed_days(end: Column | str, start: Column | str) -> Column:
    """Days from ``start`` to ``end`` (dates); may be negative."""
    return F.datediff(_c(end), _c(start))


def transition_label(before: Column | str, after: Column | str) -> Column:
    """``before_after``; NULL if either side is NULL."""
    return F.concat(_c(before), F.lit("_"), _c(after))


def fill_from_baseline(c: Column | str, baseline: Column | str,
                       rules: Iterable[tuple[str, str]] = BASELINE_TO_VISIT_DX) -> Column:
    """A missing visit diagnosis takes the collapsed baseline diagnosis."""
    return F.coalesce(_c(c), collapse_labels(baseline, rules))
