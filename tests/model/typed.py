"""Reference model for writes to tables with non-string columns."""

import math
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.model import rules
from tests.model.rules import JsonNumber, to_json

NUMBER_PATTERN = r"[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _parse_decimal(text):
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _parse_timestamp(text):
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Column name -> (input regex, parser, validator for the parsed value).
CONVERSIONS = {
    "order_no": (r"[+-]?[0-9]+", int, lambda value: -(2**63) <= value < 2**63),
    "quantity": (r"[+-]?[0-9]+", int, lambda value: -(2**31) <= value < 2**31),
    "price": (NUMBER_PATTERN, _parse_decimal, lambda value: abs(value) < 10**10),
    "weight": (NUMBER_PATTERN, float, math.isfinite),
    "paid": (r"(?ai)true|false", lambda text: text.lower() == "true", lambda _: True),
    "ordered_on": (DATE_PATTERN, date.fromisoformat, bool),
    "sent_at": (
        DATE_PATTERN
        + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?",
        _parse_timestamp,
        bool,
    ),
}
ORDER_COLUMNS = (
    "source",
    "order_no",
    "buyer",
    "quantity",
    "price",
    "weight",
    "paid",
    "ordered_on",
    "sent_at",
)


def _try_cast(column, text):
    pattern, parse, is_valid = CONVERSIONS[column]
    try:
        return (
            parse(text)
            if re.fullmatch(pattern, text) and is_valid(parse(text))
            else None
        )
    except (ValueError, ArithmeticError):
        return None


def typed_target_write(tables):
    for envelope in tables.typed_envelopes:
        routed = rules.route_envelope(envelope, ORDER_COLUMNS)
        row_json = routed.table_row
        reason = routed.failure_reason
        if not reason:
            fields = rules.stamped(
                rules.parse_json_as_strings(envelope.payload), envelope.source
            )
            row = dict(
                zip(ORDER_COLUMNS, rules.get_column_values(fields, ORDER_COLUMNS))
            )
            trimmed_values = {
                column: (row[column] or "").strip(" ") for column in CONVERSIONS
            }
            row |= {
                column: _try_cast(column, value)
                for column, value in trimmed_values.items()
            }
            missing = ",".join(
                column
                for column in ("order_no", "ordered_on")
                if not trimmed_values[column]
            )
            invalid = ",".join(
                sorted(
                    column
                    for column, value in trimmed_values.items()
                    if value and row[column] is None
                )
            )
            row_json = to_json(fields)
            reason = (
                f"missing_required:{missing}" if missing else f"invalid_value:{invalid}"
            )
            if not missing and not invalid:
                yield "loaded", *row.values(), None, None
                continue
        yield "dead", envelope.source, *[None] * 8, row_json, reason


def nested_target_write(tables):
    for attempt in tables.insert_errors:
        first_error = attempt.errors[0] if attempt.errors else None
        row = {
            name: getattr(attempt, name)
            for name in ("insert_id", "attempt", "failed_at", "row_fields")
        }
        row |= {
            "reasons": attempt.errors and [e and e["reason"] for e in attempt.errors],
            "first_error": first_error,
        }
        if first_error is None or (
            first_error["reason"] is not None
            and len(first_error["message"] or "") <= 32
        ):
            yield "loaded", *row.values(), None, None
            continue
        has_reason = first_error["reason"] is not None
        reason = (
            "invalid_value:first_error.message"
            if has_reason
            else "missing_required:first_error.reason"
        )
        row |= {name: JsonNumber(row[name]) for name in ("insert_id", "attempt")}
        yield "dead", *[None] * 6, to_json(
            row | {"failed_at": f"{attempt.failed_at:%Y-%m-%dT%H:%M:%S.%fZ}"}
        ), reason
