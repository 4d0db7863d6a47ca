"""Column expressions used across the jobs.

All of them are compositions of built-in Spark functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a bracketed ID tag.  Group 1 is the tag's value: the text after the
# blank that follows the colon and any further blanks or tabs, up to the first
# ':' or '['.  The tag must be closed by ']' on the same line.
TAG_PATTERN = r"\[ID: [ \t]*([^:\[\]\n]*)[^\]\n]*\]"


def tag_pattern(tag: str = "ID") -> str:
    """The bracketed-tag pattern for another tag name, e.g. ``[HOST: ...]``."""
    return TAG_PATTERN.replace("ID", re.escape(tag), 1)


ENTRY = "entry"
EXIT = "exit"
OTHER = "other"


def percent_of(part: Column, total: Column) -> Column:
    """``100 * part / total`` rounded half away from zero to two decimals.

    The division is done on integer cents, so the rounding happens once on the
    exact quotient (decimal division would round to six places first and then
    again to two).  NULL when ``total`` is zero or NULL.  Result type
    ``decimal(12,2)``.
    """
    part_cents = (part * 100).cast("decimal(38,0)")
    total_cents = (total * 100).cast("decimal(38,0)")
    hundredths = F.call_function(
        "div", F.abs(part_cents) * 20000 + F.abs(total_cents), 2 * F.abs(total_cents)
    )
    signed = hundredths * F.signum(part_cents).cast("long") * F.signum(total_cents).cast("long")
    value = signed.cast("decimal(20,0)") * F.lit(Decimal("0.01"))
    # decimal(12,2) holds shares below 10^10 percent after rounding; larger ones are NULL.
    in_range = F.abs(part_cents) < F.abs(total_cents) * F.lit(10**8)
    return F.when((total_cents != 0) & in_range, F.when(hundredths < 10**12, value.cast("decimal(12,2)")))


def money_sum(amount: Column) -> Column:
    """Sum of a ``decimal(18,2)`` amount as ``decimal(28,2)``."""
    return F.sum(amount.cast("decimal(18,2)")).cast("decimal(28,2)")


def trimmed_type(event_type: Column) -> Column:
    """Door event type without trailing blanks (the stored type is ``CHAR(2)``-like)."""
    return F.rtrim(event_type)


def event_kind(event_type: Column) -> Column:
    """``'entry'`` for type 1, ``'exit'`` for type -1, ``'other'`` for anything else.

    Only trailing blanks are ignored: a leading blank, junk and NULL are 'other'.
    """
    t = trimmed_type(event_type)
    return (
        F.when(t == "1", F.lit(ENTRY)).when(t == "-1", F.lit(EXIT)).otherwise(F.lit(OTHER))
    )


def headcount_delta(event_type: Column) -> Column:
    """+1 for an entry, -1 for an exit, 0 otherwise."""
    t = trimmed_type(event_type)
    return F.when(t == "1", F.lit(1)).when(t == "-1", F.lit(-1)).otherwise(F.lit(0))


def strip_file_scheme(path: Column) -> Column:
    """Path without a leading ``file:`` scheme."""
    return F.regexp_replace(path, r"^file:", "")


def base_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def last_extension(name: Column) -> Column:
    """Text after the last ``.``; a name without a dot is its own extension."""
    return F.substring_index(name, ".", -1)


def size_in_mb(n_bytes: Column) -> Column:
    """Bytes as MiB truncated toward zero to four decimals, ``decimal(18,4)``."""
    ten_thousandths = F.call_function("div", n_bytes * 10000, F.lit(1048576))
    return (ten_thousandths.cast("decimal(18,0)") * F.lit(Decimal("0.0001"))).cast("decimal(18,4)")


def count_lf_bytes(content: Column) -> Column:
    """Number of LF (0x0A) bytes in a binary column.

    Decoding as ISO-8859-1 maps every byte to one character, so invalid UTF-8
    never fails and the character count equals the byte count.
    """
    text = F.decode(content, "ISO-8859-1")
    return (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))).cast("long")


def drop_suffix(text: Column, n: int = 2) -> Column:
    """Remove the last ``n`` characters, whatever they are ('' if shorter)."""
    return F.substring(text, F.lit(1), F.greatest(F.length(text) - n, F.lit(0)))


def format_decimal_comma(value: Column) -> Column:
    """A number with one decimal and a decimal comma, no grouping.

    Rounding is half-even on the exact binary value of the double, so 0.25
    gives ``0,2`` and 0.35 gives ``0,3``.
    """
    return F.replace(F.call_function("format_number", value, F.lit("0.0")), F.lit("."), F.lit(","))


def keyed_uniform(seed: int, *keys: Column) -> Column:
    """A deterministic value in [0, 1) from a hash of the seed and the keys.

    Unlike ``rand(seed)``, it does not depend on how rows are partitioned.
    """
    h = F.xxhash64(F.lit(seed), *keys)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def keyed_int(seed: int, name: str, lo: int, hi: int, *keys: Column) -> Column:
    """A deterministic integer in ``lo..hi`` from a hash of the seed, a name and keys."""
    h = F.xxhash64(F.lit(seed), F.lit(name), *keys)
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("int")
