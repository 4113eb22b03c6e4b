"""Click-line rules: validating, splitting and encoding ``ts_ms,area,city,user_id,ad_id``.

A click line is valid when its payload is non-null UTF-8, at least five fields remain after
splitting on ',' and dropping trailing empty fields (extra fields are ignored), and field 0 is
an optional sign followed by ASCII digits only, within the instants a timestamp can hold.
Fields 1 to 4 are taken exactly as written: no trimming, case kept, empty allowed, and '012'
is a different ad from '12'.

The first failing rule names the reject reason: 'null', 'encoding', 'fields' or 'ts'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.functions.text import literal_pattern

# The smallest and largest epoch milliseconds accepted as click times:
# 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
MIN_TS_MS = -62135596800000
MAX_TS_MS = 253402300799999

# Field 0 must be an optional sign followed by ASCII digits to the very end of the field
# (\z, not $, so that a trailing line break is not accepted).
TS_PATTERN = r"^[+-]?[0-9]+\z"

FIELD_SEP = ","
CLICK_FIELDS = ("ts_ms", "area", "city", "user_id", "ad_id")
REASONS = ("null", "encoding", "fields", "ts")


def payload_text(value: Column) -> Column:
    """The payload decoded as UTF-8 text, byte for byte; null stays null."""
    return value.cast("string")


def line_fields(text: Column) -> Column:
    """Fields of a click line: split on ',' after dropping trailing empty fields.

    An empty line has one (empty) field.
    """
    return F.split(F.rtrim(text, F.lit(FIELD_SEP)), literal_pattern(FIELD_SEP), -1)


def leading_fields(text: Column) -> Column:
    """Fields 0 to 4 of a valid click line, plus the unsplit rest as a sixth element.

    The split stops after the fifth separator, so long trailing extras are not cut up.
    """
    return F.split(text, literal_pattern(FIELD_SEP), len(CLICK_FIELDS) + 1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based), null when the line is shorter; never throws."""
    return F.get(fields, i)


def ts_text(text: Column) -> Column:
    """Field 0: everything before the first ','."""
    return F.substring_index(text, FIELD_SEP, 1)


def has_five_fields(text: Column) -> Column:
    """True when at least five fields remain after dropping trailing empty fields, i.e. the
    line without its trailing separators still holds four separators."""
    return F.rtrim(text, F.lit(FIELD_SEP)).rlike("^(?:[^,]*,){4}")


def parse_ts(ts_field: Column) -> Column:
    """Epoch milliseconds of field 0, or null when it breaks the rules."""
    as_long = F.when(ts_field.rlike(TS_PATTERN), ts_field.try_cast("long"))
    return F.when(as_long.between(F.lit(MIN_TS_MS), F.lit(MAX_TS_MS)), as_long)


# A line whose first field is an optional sign and digits and which keeps at least five fields
# once trailing empty fields are dropped, i.e. has a non-comma character after its fourth comma.
VALID_SHAPE = r"^[+-]?[0-9]+(?:,[^,]*){3},+[^,]"


def is_valid_click(value: Column) -> Column:
    """True exactly when ``reject_reason`` is null, as one cheap filter expression."""
    text = payload_text(value)
    ts = ts_text(text).try_cast("long")
    return (value.isNotNull() & F.is_valid_utf8(value)
            & text.rlike(VALID_SHAPE)
            & F.coalesce(ts.between(F.lit(MIN_TS_MS), F.lit(MAX_TS_MS)), F.lit(False)))


def reject_reason(value: Column) -> Column:
    """First broken rule of a payload, or null for a valid click line.

    Written without splitting the line, so that a filter on it stays cheap when Catalyst
    pushes it below the projection that extracts the fields.
    """
    text = payload_text(value)
    return (F.when(value.isNull(), F.lit("null"))
            .when(~F.is_valid_utf8(value), F.lit("encoding"))
            .when(~has_five_fields(text), F.lit("fields"))
            .when(parse_ts(ts_text(text)).isNull(), F.lit("ts")))


def has_line_break_or_sep(text: Column) -> Column:
    """True when a field would break the line format (comma, CR or LF inside it)."""
    return text.rlike("[,\\r\\n]")


def encodable(ts_ms: Column, *texts: Column) -> Column:
    """True when all five fields are present and no text field contains ',', CR or LF."""
    ok = ts_ms.isNotNull()
    for text in texts:
        ok = ok & text.isNotNull() & ~has_line_break_or_sep(text)
    return ok


def encode_line(ts_ms: Column, area: Column, city: Column, user_id: Column,
                ad_id: Column) -> Column:
    """The click line 'ts_ms,area,city,user_id,ad_id', or null when not encodable."""
    line = F.concat_ws(FIELD_SEP, ts_ms.cast("string"), area, city, user_id, ad_id)
    return F.when(encodable(ts_ms, area, city, user_id, ad_id), line)


def encode_reject_reason(ts_ms: Column, area: Column, city: Column, user_id: Column,
                         ad_id: Column) -> Column:
    """Why a typed click cannot be written as a click line, or null when it can."""
    reason = F.lit(None).cast("string")
    named = [("ad_id", ad_id), ("user_id", user_id), ("city", city), ("area", area)]
    for name, text in named:
        reason = F.when(text.isNotNull() & has_line_break_or_sep(text),
                        F.lit(f"separator in {name}")).otherwise(reason)
    for name, col in [("ad_id", ad_id), ("user_id", user_id), ("city", city),
                      ("area", area), ("ts_ms", ts_ms)]:
        reason = F.when(col.isNull(), F.lit(f"null {name}")).otherwise(reason)
    return reason
