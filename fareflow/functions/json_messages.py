"""JSON message bodies: encoding and decoding as column expressions.

Decoding parses each body once into a VARIANT and reads every declared field
from it, so the JSON text is tokenised a single time per message whatever the
number of fields.  Two rule sets exist:

* lenient: a leading byte-order mark is ignored, missing fields are NULL,
  extra fields are ignored, numbers sent as text are read as numbers and a
  whole decimal such as ``132.0`` fits an integer field;
* strict: the field set must be exactly the declared one, values must be JSON
  numbers (or strings for text fields) or null, and a byte-order mark makes the
  body bad.

Each decode yields the typed fields plus ``reject_reason`` (NULL when the body
is good).  Reasons, first applicable wins: ``null_body``, ``not_json``,
``missing_field``, ``extra_field`` (strict only), ``bad_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.schemas import BIGINT, DOUBLE, EPOCH_MILLIS, INT, TEXT

BOM = "\ufeff"  # byte-order mark
_CAST_TYPE = {INT: "int", BIGINT: "bigint", EPOCH_MILLIS: "bigint", DOUBLE: "double", TEXT: "string"}


def body_text(value="value") -> Column:
    """Message bytes decoded as UTF-8 text (NULL stays NULL)."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(text, "^" + BOM, "")


def _path(name: str) -> str:
    """Path of a field of the body, the first element of the array it is parsed in."""
    return f"$[0].{name}" if name.replace("_", "").isalnum() else "$[0]['" + name.replace("'", "\\'") + "']"


# A decimal number as text, with an optional exponent.
NUMBER_TEXT = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
# Text that is a number by the rules of JSON.
JSON_NUMBER_TEXT = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
# Amounts must fit DECIMAL(38,2), in which they are summed.
_AMOUNT_LIMIT = 1e36
# Epoch milliseconds of the years 1 to 9999.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


_INTEGRAL_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FRACTIONAL_KINDS = ["FLOAT", "DOUBLE"]


def _field_facts(raw: Column, kind: str, strict: bool, i: int, number_text: str) -> list[Column]:
    """Columns ``_v{i}`` (the value read, NULL if unreadable) and ``_k{i}`` (JSON kind allowed).

    ``raw`` is the field's sub-VARIANT (SQL NULL when the field is missing).
    """
    type_name = F.schema_of_variant(raw)
    integral = type_name.isin(*_INTEGRAL_KINDS)
    numeric = integral | type_name.isin(*_FRACTIONAL_KINDS) | type_name.startswith("DECIMAL")
    is_text = type_name == F.lit("STRING")
    if not strict:
        is_text_number = F.coalesce(F.try_variant_get(raw, "$", "string").rlike(number_text), F.lit(False))
    kind_ok = numeric if strict else (numeric | (is_text & is_text_number))
    if kind == TEXT:
        value = F.when(is_text, F.try_variant_get(raw, "$", "string"))
        return [value.alias(f"_v{i}"), is_text.alias(f"_k{i}")]
    if kind == DOUBLE:
        number = F.try_variant_get(raw, "$", "double")
        value = F.when(kind_ok & (F.abs(number) < _AMOUNT_LIMIT), number)
        return [value.alias(f"_v{i}"), kind_ok.alias(f"_k{i}")]
    # Whole numbers: a JSON integer is read directly (range checked by the cast);
    # decimals, doubles and numeric text go through an exact decimal so that
    # 132.0 is accepted and 1.5 is not.
    target = _CAST_TYPE[kind]
    exact = F.try_variant_get(raw, "$", "decimal(38,18)")
    value = (F.when(integral, F.try_variant_get(raw, "$", target))
              .when(kind_ok, F.when(exact == F.floor(exact), exact.try_cast(target))))
    if kind == EPOCH_MILLIS:
        value = F.when(value.between(*_MILLIS_RANGE), value)
    return [value.alias(f"_v{i}"), kind_ok.alias(f"_k{i}")]


def decode_json(df: DataFrame, fields: list[tuple[str, str]], strict: bool,
                value_col: str = "value", prefix: str = "",
                null_rejected: bool = True, number_text: str = NUMBER_TEXT) -> DataFrame:
    """Add the decoded ``fields`` and ``reject_reason`` to ``df``.

    ``value_col`` holds the message bytes.  With ``null_rejected`` field values
    are NULL when the body is rejected; otherwise each field keeps whatever
    could be read from it.  Unless ``strict``, a number may be text like ``number_text``.

    The work is staged so every step runs once per message: parse the body,
    extract each field's sub-VARIANT, derive its kind and value, then the
    reason.  Each stage's columns are read several times by the next, which
    keeps Catalyst from folding the stages (and their costs) together.
    """
    text = body_text(value_col)
    utf8 = F.is_valid_utf8(text).alias("_utf8")
    if not strict:
        text = strip_bom(text)
    outputs = {prefix + n for n, _ in fields}
    keep = [c for c in df.columns if c != "reject_reason" and c not in outputs]
    staged = df.select(*keep, F.col(value_col).isNull().alias("_no_body"),
                       utf8, text.alias("_body_text"))
    # The parser stops after one value.  Inside an array that ends in the length of the
    # body, anything that follows the body's object shows.
    staged = staged.select(*keep, "_no_body", "_utf8", "_body_text", F.try_parse_json(
        F.concat(F.lit("["), F.col("_body_text"), F.lit(","), F.char_length("_body_text"), F.lit("]"))).alias("_body"))
    body = F.col("_body")
    extracted = [F.variant_get(body, _path(name), "variant").alias(f"_raw{i}")
                 for i, (name, _) in enumerate(fields)]
    alone = (F.coalesce(F.try_variant_get(body, "$[1]", "int") == F.char_length("_body_text"), F.lit(False))
             & F.variant_get(body, "$[2]", "variant").isNull())
    is_object = (alone & F.col("_body_text").rlike(r"\A\s*\{")
                 & F.col("_utf8")).alias("_is_object")
    extras = [F.size(F.try_variant_get(body, "$[0]", "map<string,variant>")).alias("_n_keys")] \
        if strict else []
    staged = staged.select(*keep, "_no_body", is_object, *extras, *extracted)
    facts = []
    for i, (_, kind) in enumerate(fields):
        raw = F.col(f"_raw{i}")
        facts += _field_facts(raw, kind, strict, i, number_text)
        facts += [raw.isNull().alias(f"_missing{i}"),
                  (raw.isNotNull() & ~F.is_variant_null(raw)).alias(f"_present{i}")]
    staged = staged.select(*keep, "_no_body", "_is_object", *(["_n_keys"] if strict else []),
                           *facts)
    bad_value, missing = F.lit(False), F.lit(False)
    for i in range(len(fields)):
        readable = F.col(f"_k{i}") & F.col(f"_v{i}").isNotNull()
        bad_value = bad_value | (F.col(f"_present{i}") & ~F.coalesce(readable, F.lit(False)))
        missing = missing | F.col(f"_missing{i}")
    reason = F.when(F.col("_no_body"), F.lit("null_body")) \
              .when(~F.col("_is_object"), F.lit("not_json"))
    if strict:
        reason = reason.when(missing, F.lit("missing_field")) \
                       .when(F.col("_n_keys") != F.lit(len(fields)), F.lit("extra_field"))
    reason = reason.when(bad_value, F.lit("bad_value"))
    facts_kept = [f"_v{i}" for i in range(len(fields))] + [f"_k{i}" for i in range(len(fields))]
    staged = staged.select(*keep, *facts_kept, reason.alias("reject_reason"))
    decoded = [F.col("reject_reason")]
    for i, (name, _) in enumerate(fields):
        value = F.when(F.col(f"_k{i}"), F.col(f"_v{i}"))
        if null_rejected:
            value = F.when(F.col("reject_reason").isNull(), value)
        decoded.append(value.alias(prefix + name))
    return materialize(staged, keep, decoded)


def materialize(df: DataFrame, keep: list[str], computed: list[Column]) -> DataFrame:
    """Select ``keep`` plus ``computed`` so that later filters cannot be pushed below them.

    Catalyst pushes a filter on a projected column down by substituting the
    column's expression; for a decoded field that would re-parse the JSON
    once per field reference.  Emitting the computed columns through a
    one-element ``inline`` makes them generator output, which a filter can
    only be applied above, so every body is parsed exactly once.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))


def encode_json(columns: list[Column]) -> Column:
    """JSON object text of ``columns``; NULL values are written as JSON null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
