"""Column expressions shared by the jobs.

Every function maps Columns to a Column built from Spark's own functions, so
it stays inside whole-stage code generation. Rounding that must be "half up"
goes through decimals: rounding a double such as 1.005 would depend on its
binary representation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace, as Python's str.strip removes it
# (including the ASCII separators U+001C to U+001F).
_EDGE_WHITESPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"

# Natural log of twenty million: the play count that scores 100.
_LOG_PLAY_CEILING = "ln(20000000)"

# Keeps every digit of a measure, so that rounding sees the value as it was given.
MEASURE_DECIMAL = "decimal(38,18)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(col(c), _EDGE_WHITESPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL or text that is empty after stripping, else the stripped text."""
    s = strip(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def safe_int(c: Column | str) -> Column:
    """Integer value of text that is an optional sign and ASCII digits, else 0."""
    s = strip(col(c).cast("string"))
    parsed = F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("long"))
    return F.coalesce(parsed, F.lit(0).cast("long"))


def fallback_id(mbid: Column | str, *names: Column | str) -> Column:
    """The stripped mbid if not blank, else ``lfm:`` plus the stripped, lower-cased names."""
    parts = [F.lower(strip(F.coalesce(col(n), F.lit("")))) for n in names]
    synthetic = F.concat_ws(":", F.lit("lfm"), *parts)
    return F.coalesce(blank_to_null(mbid), synthetic)


def name_key(c: Column | str) -> Column:
    """Join key of an artist name: spaces trimmed at both ends, lower case."""
    return F.lower(F.trim(col(c)))


def half_up(c: Column, places: int) -> Column:
    """Round a decimal expression half up and return a double."""
    return F.round(c, places).cast("double")


def as_measure(c: Column | str) -> Column:
    return col(c).cast(MEASURE_DECIMAL)


def duration_in_ms(source: Column | str, duration: Column | str) -> Column:
    """Last.fm durations are seconds (NULL as 0); other sources are already ms."""
    return (F.when(col(source) == "lastfm", F.coalesce(col(duration), F.lit(0)) * 1000)
            .otherwise(col(duration)).cast("long"))


def duration_minutes(duration_ms: Column | str) -> Column:
    return half_up(col(duration_ms).cast("decimal(20,0)") / F.lit(60000), 2)


def popularity_score(source: Column | str, popularity: Column | str) -> Column:
    """The 0-100 score: NULL for Last.fm, whose popularity field holds play counts."""
    return F.when(col(source) == "lastfm", F.lit(None).cast("long")).otherwise(col(popularity))


def popularity_normalised(score: Column | str, plays: Column | str) -> Column:
    """The score if present, else a log scale of plays capped at 100."""
    plays_floor = F.greatest(F.coalesce(col(plays), F.lit(1)), F.lit(1)).cast("double")
    scaled = F.round(F.lit(100.0) * F.log(plays_floor + 1) / F.expr(_LOG_PLAY_CEILING))
    return F.coalesce(col(score).cast("double"), F.least(F.lit(100.0), scaled))


def release_date(text: Column | str) -> Column:
    """yyyy is 1 January, yyyy-MM the first of the month, else a strict yyyy-MM-dd.

    Anything else is NULL, including year 0000, which no calendar era holds.
    """
    t = col(text)
    n = F.length(t)
    parsed = (F.when(n == 4, F.try_to_date(F.concat(t, F.lit("-01-01")), "yyyy-MM-dd"))
              .when(n == 7, F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))
              .otherwise(F.try_to_date(t, "yyyy-MM-dd")))
    return F.when(F.year(parsed) >= 1, parsed)


def text_date(text: Column | str) -> Column:
    return col(text).try_cast("date")


def genres_str(genres: Column | str) -> Column:
    return F.array_join(col(genres), ", ")


def primary_genre(genres: Column | str) -> Column:
    first = F.get(col(genres), 0)
    return F.coalesce(F.nullif(first, F.lit("")), F.lit("Unknown"))


def surrogate_key(key: Column | str, genres: Column | str,
                  listeners: Column | str, followers: Column | str) -> Column:
    """MD5 of the tracked artist attributes joined by '|', each NULL as ''."""
    parts = [F.coalesce(col(c).cast("string"), F.lit("")) for c in (key, genres, listeners, followers)]
    return F.md5(F.concat_ws("|", *parts))


def natural_key(key: Column | str) -> Column:
    return F.md5(F.coalesce(col(key), F.lit("")))


def key_mode_label(mode: Column | str) -> Column:
    m = col(mode)
    return F.when(m == 1, "Major").when(m == 0, "Minor").otherwise("Unknown")


def mood_score(energy: Column | str, valence: Column | str) -> Column:
    return half_up((as_measure(energy) + as_measure(valence)) / F.lit(2), 3)


def era_bucket(release: Column | str) -> Column:
    y = F.year(col(release))
    return (F.when(col(release).isNull(), "Unknown Era")
            .when(y >= 2020, "Recent (2020+)")
            .when(y >= 2010, "2010s")
            .when(y >= 2000, "2000s")
            .when(y >= 1990, "90s")
            .otherwise("Classic (pre-1990)"))


def tempo_category(tempo: Column | str) -> Column:
    t = col(tempo)
    return (F.when(t.isNull(), "No Data").when(t < 70, "Slow")
            .when(t < 120, "Moderate").when(t < 160, "Fast").otherwise("Very Fast"))


def mean_half_up(c: Column | str, places: int) -> Column:
    """Mean of non-NULL values, rounded half up; NULL for an all-NULL group."""
    return half_up(F.avg(as_measure(c)), places)
