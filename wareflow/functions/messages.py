"""State messages and export payloads as JSON.

A state message is one UTF-8 JSON object per item-state event:
``{"shk_id", "dt", "is_deleted", "state_id", "wh_id"}`` with ``dt`` as
``yyyy-MM-dd HH:mm:ss.SSS`` text. Decoding checks every field against the
types a producer promises and names the first rule a message breaks, so a
stream can set bad messages aside instead of loading NULL-filled rows.

Export payloads are JSON arrays of ``{"wh_id", "dt_date", "total_qty_export"}``
records, one array per bounded chunk of a mart load.

All parsing goes through Spark's VARIANT functions, so it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareflow.functions.times import format_message_time, midnight, to_millis

STATE_MESSAGE_FIELDS = ("shk_id", "dt", "is_deleted", "state_id", "wh_id")
STATE_MESSAGE_DDL = (
    "shk_id BIGINT, dt TIMESTAMP, is_deleted INT, state_id STRING, wh_id BIGINT"
)
# Reasons a state message is set aside, in the order they are checked.
REJECT_REASONS = (
    "null_value", "empty", "not_object", "missing_field", "bad_type", "out_of_range",
)
OK = "ok"

MAX_IS_DELETED = 65_535
MAX_WH_ID = 4_294_967_295

_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
# ``\z`` is the very end of a text; ``$`` would let a final line break through.
_MESSAGE_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?\z"
_INTEGER_TEXT = r"^[+-]?\d+\z"
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_text(col: Column | str) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_c(col).cast("string"))


def encode_state_message(
    shk_id: Column | str = "shk_id",
    dt: Column | str = "dt",
    is_deleted: Column | str = "is_deleted",
    state_id: Column | str = "state_id",
    wh_id: Column | str = "wh_id",
) -> Column:
    """One JSON object per row, fields in message order; NULL state is ``null``."""
    return encode_state_message_at(format_message_time(dt), shk_id, is_deleted, state_id, wh_id)


def encode_state_message_at(
    dt_text: Column,
    shk_id: Column | str = "shk_id",
    is_deleted: Column | str = "is_deleted",
    state_id: Column | str = "state_id",
    wh_id: Column | str = "wh_id",
) -> Column:
    """The same for an event time that is message time text already."""
    return F.to_json(
        F.struct(
            _c(shk_id).alias("shk_id"),
            dt_text.alias("dt"),
            _c(is_deleted).alias("is_deleted"),
            _c(state_id).alias("state_id"),
            _c(wh_id).alias("wh_id"),
        ),
        _JSON_OPTIONS,
    )


def encode_json_object(*cols: Column | str) -> Column:
    """Row to a JSON object with the given columns in order, NULLs kept."""
    return F.to_json(F.struct(*[_c(c) for c in cols]), _JSON_OPTIONS)


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _present(v: Column, name: str) -> Column:
    f = _field(v, name)
    return f.isNotNull() & ~F.is_variant_null(f)


def _is_integer(v: Column, name: str) -> Column:
    return F.schema_of_variant(_field(v, name)).rlike(_INTEGER_TYPES)


def _decimal(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "decimal(38,0)")


def strict_json(text: Column) -> Column:
    """The text as a VARIANT; NULL unless the whole text is one JSON value.

    The parser alone stops behind the first value. Within an array and within
    an object the value must be followed by what closes them, and no text can
    close both early."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":0}')))
    whole = (F.is_valid_utf8(text) & F.try_variant_get(named, "$.end", "int").isNotNull()
             & F.try_variant_get(listed, "$[1]", "int").isNotNull()
             & F.try_variant_get(listed, "$[2]", "variant").isNull())
    return F.when(whole, F.try_variant_get(listed, "$[0]", "variant"))


def decode_state_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason``, ``is_valid``, ``error`` and the typed message fields.

    A message is valid when ``value`` is a JSON object whose ``shk_id`` (>= 0),
    ``is_deleted`` (0..65535) and ``wh_id`` (0..4,294,967,295) are non-null
    JSON integers and whose ``dt`` is date-time text with a space or ``T``
    between date and time and an optional fraction. ``state_id`` may be
    missing or null. Extra fields are ignored. Typed fields are NULL for
    invalid messages; ``dt`` is cut to milliseconds.
    """
    raw = F.col(value)
    text = raw.cast("string")
    parsed = df.withColumn("_v", strict_json(text))
    v = F.col("_v")
    dt_text = F.try_variant_get(v, "$.dt", "string")
    dt_is_text = F.schema_of_variant(_field(v, "dt")) == "STRING"
    dt_value = F.when(dt_is_text & dt_text.rlike(_MESSAGE_TIME),
                      F.regexp_replace(dt_text, "T", " ").try_cast("timestamp"))
    shk = _decimal(v, "shk_id")
    deleted = _decimal(v, "is_deleted")
    wh = _decimal(v, "wh_id")
    required = ("shk_id", "dt", "is_deleted", "wh_id")
    reason = (
        F.when(raw.isNull(), F.lit("null_value"))
        .when((F.length(raw) == 0) | text.rlike(r"^\s*$"), F.lit("empty"))
        .when(v.isNull() | ~F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit("not_object"))
        .when(~(_present(v, required[0]) & _present(v, required[1])
                & _present(v, required[2]) & _present(v, required[3])),
              F.lit("missing_field"))
        .when(~(_is_integer(v, "shk_id") & _is_integer(v, "is_deleted")
                & _is_integer(v, "wh_id")) | dt_value.isNull(),
              F.lit("bad_type"))
        .when((shk < 0) | (shk > F.lit(2**63 - 1))
              | (deleted < 0) | (deleted > MAX_IS_DELETED)
              | (wh < 0) | (wh > MAX_WH_ID),
              F.lit("out_of_range"))
        .otherwise(F.lit(OK))
    )
    # One generated row per message: the optimizer neither pushes filters on
    # the outcome below this point nor inlines the parse into later columns,
    # so each message is parsed once however the result is used.
    fields = F.struct(
        reason.alias("reason"),
        shk.alias("_shk"), dt_value.alias("_dt"), deleted.alias("_del"), wh.alias("_wh"),
        F.try_variant_get(v, "$.state_id", "string").alias("_state"),
    )
    decoded = parsed.select("*", F.inline(F.array(fields))).drop("_v")
    ok = F.col("reason") == OK
    return (
        decoded
        .withColumn("is_valid", ok)
        .withColumn("shk_id", F.when(ok, F.col("_shk").cast("bigint")))
        .withColumn("dt", F.when(ok, to_millis("_dt")))
        .withColumn("is_deleted", F.when(ok, F.col("_del").cast("int")))
        .withColumn("state_id", F.when(ok, F.col("_state")))
        .withColumn("wh_id", F.when(ok, F.col("_wh").cast("bigint")))
        .withColumn("error", F.when(~ok, F.col("reason")))
        .drop("_shk", "_dt", "_del", "_wh", "_state")
    )


# ---------------------------------------------------------------- payloads

PAYLOAD_STATUSES = ("null", "malformed", "empty", "rejected", "ok")


def record_date_text(day: Column | str) -> Column:
    """A mart day as ``yyyy-MM-ddT00:00:00`` text."""
    return F.date_format(midnight(day), "yyyy-MM-dd'T'HH:mm:ss")


def pack_records(df: DataFrame, chunk: str = "chunk") -> DataFrame:
    """One JSON array of ``{wh_id, dt_date, total_qty_export}`` per chunk.

    The caller bounds the chunk sizes; each array is built by one task.
    """
    record = F.struct(
        F.col("wh_id"),
        record_date_text("dt_date").alias("dt_date"),
        F.col("total_qty_export"),
    )
    return df.groupBy(chunk).agg(
        F.to_json(F.collect_list(record), _JSON_OPTIONS).alias("payload"),
        F.count(F.lit(1)).cast("int").alias("records"),
    )


def _element_integer_ok(e: Column, name: str) -> Column:
    f = _field(e, name)
    kind = F.schema_of_variant(f)
    missing = f.isNull() | F.is_variant_null(f)
    as_int = F.try_variant_get(e, f"$.{name}", "bigint")
    text = F.try_variant_get(e, f"$.{name}", "string")
    number_ok = kind.rlike(_INTEGER_TYPES) & as_int.isNotNull()
    text_ok = (kind == "STRING") & text.rlike(_INTEGER_TEXT) & text.try_cast("bigint").isNotNull()
    return missing | number_ok | text_ok


def _element_date(e: Column) -> Column:
    text = F.try_variant_get(e, "$.dt_date", "string")
    return F.when(text.rlike(_ISO_DATE) & text.try_cast("timestamp").isNotNull(),
                  F.substring(text, 1, 10).try_cast("date"))


def _element_date_ok(e: Column) -> Column:
    f = _field(e, "dt_date")
    missing = f.isNull() | F.is_variant_null(f)
    is_text = F.schema_of_variant(f) == "STRING"
    return missing | (is_text & _element_date(e).isNotNull())


def classify_payloads(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``status`` and ``elements`` to each payload row.

    ``null`` for a NULL body, ``malformed`` when the body is not a JSON array
    of objects, ``empty`` for ``[]``, ``rejected`` when an element has a bad
    ``dt_date`` (not an ISO date, optionally with a ``T`` time) or a
    ``wh_id``/``total_qty_export`` that is neither an integer nor integer
    text; otherwise ``ok``. Missing fields are allowed.
    """
    v = strict_json(F.col(body))
    arr = F.try_variant_get(v, "$", "array<variant>")
    all_objects = F.forall(arr, lambda e: F.startswith(F.schema_of_variant(e), F.lit("OBJECT")))
    all_ok = F.forall(
        arr,
        lambda e: _element_date_ok(e) & _element_integer_ok(e, "wh_id")
        & _element_integer_ok(e, "total_qty_export"),
    )
    status = (
        F.when(F.col(body).isNull(), F.lit("null"))
        .when(arr.isNull() | ~all_objects, F.lit("malformed"))
        .when(F.size(arr) == 0, F.lit("empty"))
        .when(~all_ok, F.lit("rejected"))
        .otherwise(F.lit("ok"))
    )
    out = df.withColumn("_arr", arr).withColumn("status", status)
    elements = F.when(F.col("status").isin("null", "malformed"), F.lit(None)).otherwise(
        F.size("_arr"))
    return out.withColumn("elements", elements.cast("int"))


def unpack_records(df: DataFrame, body: str = "body") -> DataFrame:
    """One typed row per element of each payload's array (``_arr`` from
    :func:`classify_payloads`): ``wh_id``, ``dt_date`` at midnight UTC and
    ``total_qty_export``; missing fields give NULL."""
    exploded = df.select("*", F.explode(F.col("_arr")).alias("_e"))
    e = F.col("_e")

    def integer(name: str) -> Column:
        return F.coalesce(
            F.try_variant_get(e, f"$.{name}", "bigint"),
            F.try_variant_get(e, f"$.{name}", "string").try_cast("bigint"),
        )

    return (
        exploded
        .withColumn("wh_id", integer("wh_id"))
        .withColumn("dt_date", midnight(_element_date(e)))
        .withColumn("total_qty_export", integer("total_qty_export"))
        .drop("_e", "_arr")
    )
