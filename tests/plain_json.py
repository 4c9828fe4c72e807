"""Pure-Python reference implementation of the JSON rules, used to verify Spark results."""

import json
from decimal import Decimal

INVALID = object()


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def document(text):
    value = parse(text)
    return value if isinstance(value, dict) else None


def canonical(value):
    if isinstance(value, dict):
        return "{%s}" % ",".join(
            f"{canonical(k)}:{canonical(value[k])}" for k in sorted(value)
        )
    if isinstance(value, list):
        return "[%s]" % ",".join(map(canonical, value))
    if isinstance(value, Decimal):
        return f"{value.normalize():f}" if value else "0"
    return json.dumps(value, ensure_ascii=False)


def plain(value):
    return value if value is None or isinstance(value, str) else canonical(value)


def part(container, key, expected_type):
    """Return the value at `key` if it has the expected type, else an empty value of that type."""
    value = (container or {}).get(key)
    return value if isinstance(value, expected_type) else expected_type()


def apply_edit(current, edit):
    """Apply a preference edit and return whether it was accepted and the resulting document."""
    edit_type = edit["edit_type"]
    key = edit["pref_key"]
    value = parse(edit["pref_value"])
    if edit_type == "replace" and isinstance(value, dict):
        return True, value
    if edit_type == "set" and key is not None and value is not INVALID:
        return True, None if current is None else {**current, key: value}
    if edit_type == "drop" and key is not None:
        return True, (
            None if current is None else {k: v for k, v in current.items() if k != key}
        )
    return False, current
