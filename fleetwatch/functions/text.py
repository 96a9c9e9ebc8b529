"""Text expressions: prefixes, JavaScript-style trimming and duration labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white space character plus the byte order mark, as trimmed by
# JavaScript's String.prototype.trim.
_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
_TRIM_RE = rf"(?U)^{_WS}+|{_WS}+$"


def left(c: Column, n: int) -> Column:
    """The first ``n`` characters (code points); null stays null."""
    return F.substring(c, 1, n)


def js_trim(c: Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(c, _TRIM_RE, "")


def age_text(age_ms: Column) -> Column:
    """Duration label: '<n>ms' under a second, '<s>s' under a minute, else '<m>m <s>s'.

    Seconds round halves up and the remainder after whole minutes is rounded
    on its own, so '1m 60s' can occur.
    """
    secs = F.floor(age_ms / F.lit(1000.0) + F.lit(0.5)).cast("long")
    mins = F.floor(age_ms / F.lit(60000.0)).cast("long")
    rem = F.floor((age_ms - mins * F.lit(60000)) / F.lit(1000.0) + F.lit(0.5)).cast("long")
    return (
        F.when(age_ms.isNull(), F.lit(None).cast("string"))
        .when(age_ms < 1000, F.format_string("%dms", age_ms))
        .when(age_ms < 60000, F.format_string("%ds", secs))
        .otherwise(F.format_string("%dm %ds", mins, rem))
    )
