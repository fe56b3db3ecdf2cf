"""Helpers that spell the shared report rules as standard SQL text.

The reference SQL of a job states what it returns in plain join-then-group
form, over tables registered under their own names, so that another SQL
engine can check the DataFrame plan.  These helpers keep the dictionaries
and parsing rules in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from orderlens.functions.dictionaries import CHANNEL_LABELS, PLATFORM_LABELS, UNDEFINED_CHANNEL
from orderlens.operators.filters import to_timestamp_bound


def quote(text: str) -> str:
    return "'" + str(text).replace("'", "''") + "'"


def in_list(values: Iterable[object]) -> str:
    return "(" + ", ".join(quote(v) for v in values) + ")"


def ts(value) -> str:
    return "TIMESTAMP " + quote(to_timestamp_bound(value, "bound").isoformat(sep=" "))


def case_map(column: str, mapping: Mapping[str, str], default: str | None) -> str:
    whens = " ".join(f"WHEN {quote(k)} THEN {quote(v)}" for k, v in mapping.items())
    other = quote(default) if default is not None else "NULL"
    return f"(CASE {column} {whens} ELSE {other} END)"


def channel_case(column: str) -> str:
    return case_map(column, CHANNEL_LABELS, UNDEFINED_CHANNEL)


def platform_case(column: str) -> str:
    return case_map(column, PLATFORM_LABELS, None)


PLAIN_DECIMAL_RE = r"^\s*(-?[0-9]{1,16}(\.[0-9]{1,2})?)\s*$"


def plain_decimal(column: str) -> str:
    return (f"(CASE WHEN regexp_matches({column}, '{PLAIN_DECIMAL_RE}') "
            f"THEN CAST(regexp_extract({column}, '{PLAIN_DECIMAL_RE}', 1) AS DECIMAL(18,2)) END)")


def sheet_time(column: str) -> str:
    return f"strftime({column}, '%m/%d/%Y %H:%M:%S')"


def valid_order_where(alias: str, start, end, any_type: bool = False, with_period: bool = True) -> str:
    parts = [f"{alias}.post_status IS NOT NULL", f"{alias}.post_status NOT IN ('trash', 'wc-cancelled')"]
    if not any_type:
        parts.append(f"{alias}.post_type = 'shop_order'")
    if with_period:
        parts.append(f"{alias}.post_date BETWEEN {ts(start)} AND {ts(end)}")
    return " AND ".join(parts)


def attribute_pivot(keys: Iterable[tuple[str, str]], table: str = "postmeta", entity: str = "post_id") -> str:
    cols = ", ".join(f"max(CASE WHEN meta_key = {quote(k)} THEN meta_value END) AS {alias}"
                     for k, alias in keys)
    return f"SELECT {entity}, {cols} FROM {table} GROUP BY {entity}"


def first_note(where: str = "TRUE") -> str:
    return ("SELECT order_id, date_time, ord_category FROM ("
            "SELECT order_id, date_time, ord_category, row_number() OVER (PARTITION BY order_id "
            "ORDER BY date_time ASC NULLS LAST, ord_category ASC NULLS LAST) AS rn "
            f"FROM order_notes WHERE {where}) WHERE rn = 1")
