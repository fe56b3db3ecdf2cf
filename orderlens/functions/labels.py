"""Code-to-label lookups and platform group expansion, as Column expressions.

A lookup is a literal map that Catalyst folds into one constant, so it runs
inside whole-stage code generation with no join and no Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.dictionaries import (CHANNEL_LABELS, PLATFORM_GROUPS, PLATFORM_LABELS,
                                              UNDEFINED_CHANNEL)


def _literal_map(mapping: Mapping[str, str]) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.create_map(*pairs)


def lookup(code: Column | str, mapping: Mapping[str, str]) -> Column:
    """The label of ``code`` by exact text match; NULL for unknown or NULL codes."""
    code = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(_literal_map(mapping), code.cast("string"))


def channel_label(code: Column | str, mapping: Mapping[str, str] = CHANNEL_LABELS,
                  default: str = UNDEFINED_CHANNEL) -> Column:
    """Sales-channel label of a code; any other code, or NULL, gives ``default``."""
    return F.coalesce(lookup(code, mapping), F.lit(default))


def platform_label(code: Column | str, mapping: Mapping[str, str] = PLATFORM_LABELS) -> Column:
    """Platform label of a code; any other code, or NULL, gives NULL."""
    return lookup(code, mapping)


def expand_platforms(platforms: str | Iterable[str] | None,
                     groups: Mapping[str, str] = PLATFORM_GROUPS) -> list[str]:
    """Channel codes for a platform group name, a comma-separated list, or codes.

    Group names expand to their codes; every code is trimmed, blanks are
    dropped and the order of first appearance is kept.
    """
    if platforms is None:
        raise ValueError("platforms must name a group or list channel codes")
    items = [platforms] if isinstance(platforms, str) else list(platforms)
    codes: list[str] = []
    for item in items:
        if item is None:
            continue
        text = groups.get(str(item), str(item))
        for part in text.split(","):
            code = part.strip()
            if code and code not in codes:
                codes.append(code)
    if not codes:
        raise ValueError("platforms must name at least one channel code")
    return codes


def platform_groups_frame(spark, groups: Mapping[str, str] = PLATFORM_GROUPS):
    """The platform groups as ``(platform, code)`` rows, one per code."""
    rows = [(name, codes) for name, codes in groups.items()]
    frame = spark.createDataFrame(rows, "platform string, codes string")
    return (frame.select("platform", F.explode(F.split("codes", ",")).alias("code"))
            .select("platform", F.trim("code").alias("code")))
