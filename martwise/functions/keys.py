"""Product key rules.

Two rules turn a raw product code into the warehouse's numeric product key.
They agree on the usual form (``P`` + digits + ``42``) but not on dirty codes,
which is why both exist and why ``product_key_rule_conflicts`` reports where
they differ.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: \A and \z anchor the whole text; '$' would also match before a
# trailing newline.
ALL_DIGITS = r"\A[0-9]+\z"
PRODUCT_SUFFIX = "42"


def _digits_key(text: Column) -> Column:
    return F.when(text.rlike(ALL_DIGITS), text.try_cast("bigint"))


def master_product_key(code: Column | str) -> Column:
    """Master-file rule: drop every leading upper-case 'P', trim spaces, drop one
    trailing '42'; the rest must be ASCII digits."""
    code = F.col(code) if isinstance(code, str) else code
    body = F.trim(F.regexp_replace(code, r"\AP+", ""))
    body = F.regexp_replace(body, PRODUCT_SUFFIX + r"\z", "")
    return _digits_key(body)


def stream_product_key(code: Column | str) -> Column:
    """Feed rule: drop the first character whatever it is; drop a trailing '42'
    only when something would remain; the rest must be ASCII digits. No trimming."""
    code = F.col(code) if isinstance(code, str) else code
    rest = F.substring(code, 2, 2147483647)
    body = F.when(
        (F.length(rest) > 2) & rest.endswith(F.lit(PRODUCT_SUFFIX)),
        F.substring(rest, F.lit(1), F.length(rest) - 2),
    ).otherwise(rest)
    return _digits_key(body)
