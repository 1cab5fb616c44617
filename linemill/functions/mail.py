"""Two ways to extract the provider from an email address. Both return null if there is none."""

from pyspark.sql import Column
from pyspark.sql.functions import get, instr, lit, regexp_extract_all, when


def provider_before_first_dot(address: Column) -> Column:
    """Extract the text between the first ``@`` (or the start) and the address's first dot.

    Returns ``www`` for ``www.x.test``, an empty string for ``a@.test`` and null for ``a.b@x.test``.
    """
    at_pos = instr(address, "@")
    dot_pos = instr(address, ".")
    return when(at_pos < dot_pos, address.substr(at_pos + 1, dot_pos - at_pos - 1))


def provider_after_at(address: Column) -> Column:
    """Extract the non-empty text between the first ``@`` and the next dot.

    Returns ``x`` for ``a.b@x.test``.
    """
    return get(regexp_extract_all(address, lit(r"\A[^@]*+@([^.]++)\."), 1), 0)
