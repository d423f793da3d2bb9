"""JSON payloads of the stage streams.

Stages exchange one UTF-8 JSON object per order line. Encoding writes every
one of the ten line fields, nulls included. Decoding is strict: a payload is
accepted only when it is one complete JSON object whose present line fields
have the right JSON types (integers for ids, counts and locations, a number
for the price, strings for texts; a quoted number is the wrong type), with
an integer ``order_id`` and a ``time`` that parses. Everything else goes to
a rejects output with a reason, so a stream carries on past bad messages.

Decoding parses each payload once into Spark's VARIANT type and inspects
the JSON type of every field on the JVM, with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.event_time import format_clock, parse_event_time
from retailflow.functions.money import MONEY
from retailflow.sources.tables import LINE_FIELD_TYPES, LINE_FIELDS

# Line fields in the column order of a typed order line.
TYPED_LINE_ORDER = ["order_id", "time", "ip_address", "product_id", "order_qty", "from_location",
                    "to_location", "unit_of_measures", "uom_type", "product_price"]

INTEGER_FIELDS = ["order_id", "product_id", "order_qty", "from_location", "to_location",
                  "unit_of_measures"]
TEXT_FIELDS = ["time", "ip_address", "uom_type"]
NUMBER_FIELDS = ["product_price"]

_INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_JSON_WS = "[ \\t\\r\\n]*"
# One JSON object and nothing after it, apart from white space.
_OBJECT_TEXT = f"(?s)^{_JSON_WS}\\{{.*\\}}{_JSON_WS}\\z"

_AFTER = "\u2403 end of payload"


def encode_lines(lines: DataFrame, fields: list[str] = LINE_FIELDS) -> DataFrame:
    """One ``payload`` per line: a JSON object with every field, nulls written as null."""
    return lines.select(
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("payload"))


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _typed(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", LINE_FIELD_TYPES[name].simpleString())


def _type_ok(name: str) -> Column:
    """Whether field ``name`` is absent, JSON null, or of its JSON type (from its probes)."""
    kind, value = F.col(f"_kind_{name}"), F.col(name)
    present = kind.isNotNull() & (kind != F.lit("VOID"))
    if name in INTEGER_FIELDS:
        good = kind.isin(*_INTEGRAL_TYPES) & value.isNotNull()
    elif name in NUMBER_FIELDS:
        good = (kind.isin(*_INTEGRAL_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")) & value.isNotNull()
    else:
        good = kind == F.lit("STRING")
    return ~present | good


def _once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add ``columns``, evaluated exactly once per row.

    The columns come out of a one-element generator, which later filters
    cannot be pushed through, so an expensive expression is never inlined
    and re-evaluated inside a filter condition.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def classify_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode payloads into typed line fields, ``event_time`` and a ``reason``.

    ``reason`` is null for an accepted message, else the first of
    'not_json_object', 'bad_field_type', 'missing_order_id', 'bad_time' that
    applies. All input columns are kept. Each payload is parsed once.
    """
    text = F.col(value_col)
    # The parser ignores what follows the first value. Read as the first of two
    # elements, a payload is whole only if the second is the mark put after it.
    listed = F.concat(F.lit("["), text, F.lit(f',"{_AFTER}"]'))
    parsed = _once(messages, F.try_parse_json(listed).alias("_parsed"))
    value = F.variant_get("_parsed", "$[0]", "variant")
    whole = text.rlike(_OBJECT_TEXT) & ~text.contains(_AFTER) & F.try_variant_get("_parsed", "$[1]", "string").eqNullSafe(_AFTER)
    is_object = whole & F.schema_of_variant(value).startswith("OBJECT")
    objects = _once(parsed, F.when(is_object, value).alias("_v")).drop("_parsed")
    v = F.col("_v")
    probes = [F.schema_of_variant(_field(v, name)).alias(f"_kind_{name}") for name in TYPED_LINE_ORDER]
    typed = [_typed(v, name).alias(name) for name in TYPED_LINE_ORDER]
    probed = _once(objects, *probes, *typed)
    types_ok = F.lit(True)
    for name in TYPED_LINE_ORDER:
        types_ok = types_ok & _type_ok(name)
    staged = probed.withColumn("_types_ok", F.coalesce(types_ok, F.lit(False)))
    staged = staged.withColumn("event_time", parse_event_time("time"))
    reason = (F.when(F.col("_v").isNull(), F.lit("not_json_object"))
              .when(~F.col("_types_ok"), F.lit("bad_field_type"))
              .when(F.col("order_id").isNull(), F.lit("missing_order_id"))
              .when(F.col("event_time").isNull(), F.lit("bad_time")))
    out = staged.withColumn("reason", reason)
    return out.drop("_v", "_types_ok", *[f"_kind_{name}" for name in TYPED_LINE_ORDER])


def decoded_lines(classified: DataFrame) -> DataFrame:
    """Accepted messages as typed order lines."""
    return (classified.filter(F.col("reason").isNull())
            .select("msg_id", "arrived_at", *TYPED_LINE_ORDER, "event_time"))


def rejected(classified: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages that cannot become order lines, with the reason."""
    return (classified.filter(F.col("reason").isNotNull())
            .select("msg_id", "arrived_at", value_col, "reason"))


def total_message(time: Column, order_id: Column, total: Column) -> Column:
    """The order-total message: ``time``, ``order_id`` and ``total_amount``, all quoted.

    The total is written with exactly two decimals. The whole message is null
    when the total is null, as it would be unreadable downstream.
    """
    amount = total.cast(MONEY)
    value = F.to_json(F.struct(time.alias("time"), order_id.cast("string").alias("order_id"),
                               amount.cast("string").alias("total_amount")))
    return F.when(amount.isNotNull(), value)


def total_payloads(totals: DataFrame, clock=None) -> DataFrame:
    """Each order total of ``totals`` (``order_id``, ``total_amount``) as a message stamped ``clock``."""
    message = total_message(format_clock(clock), F.col("order_id"), F.col("total_amount"))
    return totals.select("order_id", message.alias("value"))
