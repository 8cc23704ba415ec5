"""Text cleaning expressions shared by every job.

All of them are plain Spark column expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that a spreadsheet/CSV export reader treats as missing. A cell
# exactly equal to one of these (no trimming, case-sensitive) is null.
READER_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Lower-cased, stripped email values that mean "no email".
EMAIL_NULL_TOKENS = ("", "nan", "none")

# Lower-cased, stripped answers that mean "not answered" in profile fields.
PLACEHOLDER_TOKENS = ("", "nan", "none", "na", "n/a", "null", "unknown")

UNKNOWN = "Unknown"

# Every character that Python's str.isspace() accepts (Unicode white space).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regex class, valid in Java regex and RE2.
WHITESPACE_CLASS = (
    r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}"
    r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim keeps tabs).

    `btrim` with an explicit character set is a plain scan from both ends,
    much cheaper than a regex.
    """
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def null_reader_tokens(c: Column) -> Column:
    """Null out cells that are exactly one of the reader's missing-value tokens."""
    return F.when(~c.isin(*READER_NULL_TOKENS), c)


def normalize_email(c: Column) -> Column:
    """Strip and lower-case an email; empty, `nan` and `none` become null.

    No address syntax check is made: any other text is a valid identity.
    """
    e = F.lower(strip(c))
    return F.when(~e.isin(*EMAIL_NULL_TOKENS), e)


def text_or_default(c: Column, default: str = UNKNOWN) -> Column:
    """Fill null with a default, then strip; blank text stays as the empty string."""
    return strip(F.coalesce(c, F.lit(default)))


def is_placeholder(c: Column) -> Column:
    """True when a profile answer is blank or a placeholder such as `N/A` or `unknown`."""
    return F.lower(strip(F.coalesce(c, F.lit("")))).isin(*PLACEHOLDER_TOKENS)


def canonical_category(c: Column) -> Column:
    """Stripped answer with its case kept, placeholders grouped as `Unknown`."""
    t = strip(F.coalesce(c, F.lit("")))
    return F.when(F.lower(t).isin(*PLACEHOLDER_TOKENS), F.lit(UNKNOWN)).otherwise(t)
