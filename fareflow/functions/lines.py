"""Delimited text messages: toll lines and ``key:value`` producer lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.functions.timefmt import format_ctime

_SPACE_EDGES = r"^\s+|\s+$"
_INTEGER = r"^[+-]?\d+$"


def split_fields(text: Column, sep: str = ",") -> Column:
    """All pieces of ``text`` split at every ``sep``; no quoting, no trimming."""
    return F.split(text, sep, -1)


def trimmed_integer(text: Column, sql_type: str) -> Column:
    """Text with surrounding white space (CR included) -> integer of ``sql_type``.

    NULL when it is not a whole decimal number or does not fit the type.
    """
    t = F.regexp_replace(text, _SPACE_EDGES, "")
    return F.when(t.rlike(_INTEGER), t.try_cast(sql_type))


def toll_line(ts: Column, vehicle_id: Column, vehicle_type: Column, plaza_id: Column) -> Column:
    """``ctime,vehicle_id,vehicle_type,toll_plaza_id`` with no quoting."""
    return F.concat_ws(",", format_ctime(ts), vehicle_id.cast("string"), vehicle_type,
                       plaza_id.cast("string"))


def split_at_first(text: Column, sep: str = ":"):
    """(head, tail, ok): ``text`` cut at the first ``sep``; both NULL when there is none."""
    pos = F.instr(text, sep)
    ok = pos > 0
    head = F.when(ok, F.substring_index(text, sep, 1))
    tail = F.when(ok, text.substr(pos + F.lit(len(sep)), F.lit(2147483647)))
    return head, tail, F.coalesce(ok, F.lit(False))
