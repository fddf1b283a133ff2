"""Client addresses and networks as texts of bits, so that a network is a beginning of the addresses in it.

The text starts with the kind, '4' or '6', followed by a '0' or '1' for each bit.
"""

from __future__ import annotations

import re
import socket
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def address_bits(ip: str | None) -> str | None:
    """The bits of an IPv4 or IPv6 address in any spelling; None for anything else."""
    for kind, family in (("4", socket.AF_INET), ("6", socket.AF_INET6)):
        try:
            packed = socket.inet_pton(family, ip or "")
        except (OSError, ValueError):
            continue
        return kind + "".join(f"{byte:08b}" for byte in packed)
    return None


def network_name(bits: str | None) -> str | None:
    """First address and length of a network given by its bits, such as '10.4.0.0/16' or '2001:db8::/32'."""
    if bits is None:
        return None
    kind, length = bits[0], len(bits) - 1
    if kind == "4":
        whole = int(bits[1:].ljust(32, "0"), 2)
        return ".".join(str(whole >> shift & 255) for shift in (24, 16, 8, 0)) + f"/{length}"
    whole = int(bits[1:].ljust(128, "0"), 2)
    groups = ":".join(f"{whole >> shift & 0xFFFF:x}" for shift in range(112, -1, -16))
    zeros = max(re.finditer(r"\b0(:0)+\b", groups), key=lambda run: run[0].count("0"), default=None)
    if zeros:
        groups = groups[: zeros.start()].removesuffix(":") + "::" + groups[zeros.end() :].removeprefix(":")
    return f"{groups}/{length}"


@F.pandas_udf(T.StringType())
def address_bits_udf(ips: pd.Series) -> pd.Series:
    """``address_bits`` of each address; callers apply it to distinct addresses, not to every request."""
    return ips.map(address_bits)


@F.pandas_udf(T.StringType())
def network_name_udf(bits: pd.Series) -> pd.Series:
    return bits.map(network_name)


# Workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
