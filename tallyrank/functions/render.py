"""Text renderings of result rows: board members (JSON), set keys and the
plain-text record lines written to text sinks.

Members are assembled with ``concat`` rather than a generic JSON writer so
that integers print without a decimal point and scores always print as a
double with ``.0`` whatever their size; string fields go through
``to_json`` for escaping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrank.functions.time import col_of


def _s(c: Column | str) -> Column:
    return col_of(c).cast("string")


def set_key(prefix: str, key: Column | str) -> Column:
    """``<prefix>:<key>``, the key in decimal."""
    return F.concat(F.lit(f"{prefix}:"), _s(key))


def integral_double_text(c: Column | str) -> Column:
    """An integral count rendered as a JSON double: ``12`` -> ``12.0``."""
    return F.concat(_s(col_of(c).cast("long")), F.lit(".0"))


def json_string_field(name: str, value: Column | str) -> Column:
    """``"name":"escaped value"``; NULL when the value is NULL."""
    doc = F.to_json(F.struct(col_of(value).alias(name)))
    # strip the enclosing braces of the one-field document
    return F.when(col_of(value).isNotNull(), doc.substr(F.lit(2), F.length(doc) - F.lit(2)))


def item_rank_member(item_id: Column | str, rank: Column | str, count: Column | str) -> Column:
    """Hot-items board member:
    ``{"itemId":I,"key":I,"rank":R,"scored":C.0,"viewCount":C}``."""
    return F.concat(
        F.lit('{"itemId":'), _s(item_id),
        F.lit(',"key":'), _s(item_id),
        F.lit(',"rank":'), _s(rank),
        F.lit(',"scored":'), integral_double_text(count),
        F.lit(',"viewCount":'), _s(count),
        F.lit("}"),
    )


def tenant_week_member(start_ms: Column | str, end_ms: Column | str, count: Column | str,
                       tenant_name: Column | str, swap_bounds: bool = True) -> Column:
    """Weekly board member, fields in alphabetical order, NULL name left out:
    ``{"endTime":..,"key":S,"machineCount":C,"scored":C.0,"startTime":..,"tenantName":"N"}``.

    The published layout carries the window start as ``endTime`` and the end
    as ``startTime`` (``swap_bounds=True``); ``swap_bounds=False`` labels them
    correctly.  ``key`` is always the window start.
    """
    shown_end, shown_start = (start_ms, end_ms) if swap_bounds else (end_ms, start_ms)
    head = F.concat(
        F.lit('{"endTime":'), _s(shown_end),
        F.lit(',"key":'), _s(start_ms),
        F.lit(',"machineCount":'), _s(count),
        F.lit(',"scored":'), integral_double_text(count),
        F.lit(',"startTime":'), _s(shown_start),
    )
    name = json_string_field("tenantName", tenant_name)
    return F.concat(head, F.coalesce(F.concat(F.lit(","), name), F.lit("")), F.lit("}"))


def java_text(c: Column | str) -> Column:
    """A value as Java string concatenation prints it: NULL becomes 'null'."""
    return F.coalesce(_s(c), F.lit("null"))


def rank_line(rank: Column | str, item_id: Column | str, count: Column | str) -> Column:
    """``rank itemId viewCount`` separated by single spaces."""
    return F.concat_ws(" ", _s(rank), _s(item_id), _s(count))


def tenant_week_line(tenant_name: Column | str, count: Column | str, start_ms: Column | str,
                     end_ms: Column | str, swap_bounds: bool = True) -> Column:
    """``ScoredTenantMachine{tenantName=N, machineCount=C, startTime=.., endTime=..}``."""
    shown_start, shown_end = (end_ms, start_ms) if swap_bounds else (start_ms, end_ms)
    return F.concat(
        F.lit("ScoredTenantMachine{tenantName="), java_text(tenant_name),
        F.lit(", machineCount="), java_text(count),
        F.lit(", startTime="), java_text(shown_start),
        F.lit(", endTime="), java_text(shown_end),
        F.lit("}"),
    )


def machine_line() -> Column:
    """``Machine{id=.., tenantId=.., tenantName='..', ...}`` of an enriched machine row."""
    def c(name: str) -> Column:
        return java_text(F.col(name))

    return F.concat(
        F.lit("Machine{id="), c("id"),
        F.lit(", tenantId="), c("tenant_id"),
        F.lit(", tenantName='"), c("tenant_name"), F.lit("'"),
        F.lit(", machineName='"), c("machine_name"), F.lit("'"),
        F.lit(", categoryId="), c("category_id"),
        F.lit(", brandId="), c("brand_id"),
        F.lit(", modelId="), c("model_id"),
        F.lit(", factoryCompany='"), c("factory_company"), F.lit("'"),
        F.lit(", machineAge="), c("machine_age"),
        F.lit(", originWorth="), c("origin_worth"),
        F.lit(", createdAt="), c("created_at_ms"),
        F.lit("}"),
    )


def word_count_line(word: Column | str, count: Column | str) -> Column:
    """``(word,count)``."""
    return F.concat(F.lit("("), F.coalesce(col_of(word), F.lit("")), F.lit(","), _s(count), F.lit(")"))
