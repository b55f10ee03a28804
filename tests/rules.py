"""Plain-Python statements of rules the Spark jobs implement, for checking."""

from __future__ import annotations

import datetime as _dt
import json
import re

_TIME = re.compile(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?")


def _is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


def message_outcome(value: bytes | None):
    """(reason, fields) of one state message under the documented rules."""
    if value is None:
        return "null_value", None
    if len(value) == 0:
        return "empty", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_object", None
    if re.fullmatch(r"[ \t\n\x0b\f\r]*", text):
        return "empty", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_object", None
    if not isinstance(obj, dict):
        return "not_object", None
    for key in ("shk_id", "dt", "is_deleted", "wh_id"):
        if obj.get(key) is None:
            return "missing_field", None
    if not (_is_int(obj["shk_id"]) and _is_int(obj["is_deleted"]) and _is_int(obj["wh_id"])):
        return "bad_type", None
    dt = obj["dt"]
    if not isinstance(dt, str) or not _TIME.fullmatch(dt):
        return "bad_type", None
    try:
        base = _dt.datetime.strptime(dt[:19].replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "bad_type", None
    frac = dt[20:] if len(dt) > 19 else ""
    millis = int((frac + "000")[:3]) if frac else 0
    if not (0 <= obj["shk_id"] <= 2**63 - 1 and 0 <= obj["is_deleted"] <= 65535
            and 0 <= obj["wh_id"] <= 4_294_967_295):
        return "out_of_range", None
    state = obj.get("state_id")
    if state is not None and not isinstance(state, str):
        state = json.dumps(state)
    return "ok", (obj["shk_id"], base + _dt.timedelta(milliseconds=millis), obj["is_deleted"],
                  state, obj["wh_id"])
