"""Client addresses, whichever way they are written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_NUMBER}(?:\.{_NUMBER}){{3}}"


def network(address: Column) -> Column:
    """The network of an address: one IPv4 number or five IPv6 groups are left out.

    ``10.0.3.7`` gives ``10.0.3.0``. ``2001:DB8::5`` and ``2001:0db8:0:0::5`` both give
    ``2001:db8:0::``. Text that is no address gives NULL.
    """
    # The last two groups can be written as an IPv4 address; they are cut off anyway.
    text = F.regexp_replace(F.lower(address), rf"(?<=:){_IPV4}$", "0:0")
    halves = F.split(text, "::")

    def groups(half: Column) -> Column:
        return F.when(half == "", F.array().cast("array<string>")).otherwise(F.split(half, ":"))

    left = groups(F.get(halves, 0))
    right = F.coalesce(groups(F.get(halves, 1)), F.array().cast("array<string>"))
    written = F.concat(left, right)
    missing = 8 - F.size(written)
    # Two colons stand for one group of zeros at least.
    complete = F.when(F.size(halves) == 1, missing == 0).otherwise((F.size(halves) == 2) & (missing >= 1))
    valid = complete & F.forall(written, lambda group: group.rlike("^[0-9a-f]{1,4}$"))
    whole = F.concat(left, F.array_repeat(F.lit("0"), F.greatest(missing, F.lit(0))), right)
    first = F.transform(F.slice(whole, 1, 3), lambda group: F.regexp_replace(group, "^0+(?=.)", ""))
    return F.when(address.rlike(f"^{_IPV4}$"), F.concat(F.substring_index(address, ".", 3), F.lit(".0"))).when(
        valid, F.concat(F.array_join(first, ":"), F.lit("::"))
    )
