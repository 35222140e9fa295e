"""String expressions for SQL quoting, row hashing and trimming."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Unicode whitespace and the separators U+001C to U+001F. Spark's built-in trim removes only U+0020.
WHITESPACE_CHARS = "".join(chr(code) for code in range(0x3001) if chr(code).isspace())
_WHITESPACE_SQL_LITERAL = (
    "'" + "".join(f"\\u{ord(char):04x}" for char in WHITESPACE_CHARS) + "'"
)


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def row_hash(names: Sequence[str]) -> str:
    """Build SQL for a 64-bit row hash, including null flags because Spark's hash skips nulls."""
    hash_args = ", ".join(f"{quoted(name)}, isnull({quoted(name)})" for name in names)
    return f"xxhash64({hash_args})"


def row_digest(names: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 digest of the columns, for use where full rows are too expensive."""
    # Bytes FE and FF never occur in UTF-8, so they are safe as the null marker and separator.
    values = [f"coalesce(binary(string({quoted(name)})), X'FE')" for name in names]
    return F.unhex(F.sha2(F.expr(" || X'FF' || ".join(values)), 256))


def trim_whitespace(name: str) -> Column:
    """Trim leading and trailing whitespace from a column.

    Trimming by a character list is slow, so it is skipped in the common case where a value starts
    and ends with visible ASCII.
    """
    text = quoted(name)
    starts_visible = f"{text} >= '!' AND {text} < '~'"
    ends_visible = f"substring(binary({text}), -1) BETWEEN X'21' AND X'7E'"
    return F.expr(
        f"if({starts_visible} AND {ends_visible}, {text}, btrim({text}, {_WHITESPACE_SQL_LITERAL}))"
    )


def needs_trim(name: str) -> Column:
    """Check whether a column has leading or trailing whitespace; false for null."""
    return ~trim_whitespace(name).eqNullSafe(F.col(quoted(name)))
