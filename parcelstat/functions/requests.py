"""Checks of scoring-request bodies, as JVM column expressions.

A body is valid when it is a JSON object holding all nine model inputs,
each a JSON number or a string holding a number, finite, with
``is_delayed`` and ``items_count`` whole (1.0 passes, 1.5 does not).  Extra
fields and key order do not matter; there is no range check.  Every problem
becomes one text in an ``errors`` array, empty exactly when the body is valid.

The body is parsed once; the nine fields are then checked by one lambda
mapped over the field names (``transform``), which keeps the expressions
small for the optimizer however many fields there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstat.schemas import FEATURES, WHOLE_FEATURES

# A decimal number in JSON or plain-text notation, optionally padded.
_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# Spellings of non-finite values a lenient JSON writer may emit.
_NON_FINITE = ["nan", "+nan", "-nan", "infinity", "+infinity", "-infinity", "inf", "+inf", "-inf"]

_FIELDS = "__request_fields"
_PARSED = "__request_values"
_SEAL = "__request_seal"


def _parse_field(fields: Column, name: Column) -> Column:
    raw = F.try_element_at(fields, name)
    value = F.when(raw.rlike(_NUMBER), raw.try_cast("double"))
    return F.struct(name.alias("name"), raw.alias("raw"), value.alias("value"))


def _field_errors(field: Column) -> Column:
    name, raw, value = field["name"], field["raw"], field["value"]
    is_number = raw.rlike(_NUMBER)
    token = F.lower(F.trim(F.regexp_replace(raw, '"', "")))
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    whole = name.isin(list(WHOLE_FEATURES))

    def text(suffix: str) -> Column:
        return F.concat(name, F.lit(suffix))

    return F.array_compact(F.array(
        F.when(raw.isNull(), text(": missing or null")),
        F.when(raw.isNotNull() & ~is_number & token.isin(_NON_FINITE), text(": not finite")),
        F.when(raw.isNotNull() & ~is_number & ~token.isin(_NON_FINITE), text(": not a number")),
        F.when(value.isNotNull() & ~finite, text(": not finite")),
        F.when(whole & value.isNotNull() & finite & (value % F.lit(1.0) != F.lit(0.0)), text(": not a whole number")),
    ))


def with_request_checks(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Append ``is_valid``, ``errors`` and the nine parsed doubles (NULL when invalid)."""
    body = F.col(body_col)
    names = F.array(*[F.lit(n) for n in FEATURES])
    # The parser stops at the end of the array, so a body could close it and go on with other text. An element behind the
    # body, named by the body's hash, shows that it was read to its end and is one object.
    seal = F.xxhash64(body).cast("string")
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(',{"'), seal, F.lit('":""}]')), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    sealed = df.select("*", listed.alias(_FIELDS), seal.alias(_SEAL))
    whole = (F.size(_FIELDS) == 2) & F.map_contains_key(F.get(_FIELDS, F.lit(1)), F.col(_SEAL))
    parsed = sealed.withColumn(_FIELDS, F.when(whole, F.get(_FIELDS, F.lit(0)))).drop(_SEAL)
    fields = parsed.select("*", F.transform(names, lambda n: _parse_field(F.col(_FIELDS), n)).alias(_PARSED))
    errors = (
        F.when(body.isNull(), F.array(F.lit("body is NULL")))
        .when(F.trim(body) == F.lit(""), F.array(F.lit("body is empty")))
        .when(F.col(_FIELDS).isNull(), F.array(F.lit("body is not a JSON object")))
        .otherwise(F.flatten(F.transform(F.col(_PARSED), _field_errors)))
    )
    checked = fields.select("*", errors.alias("errors"))
    valid = F.size(F.col("errors")) == 0
    # The results come out of a one-row generator, so a later filter on them
    # (valid rows only, say) is not pushed below and does not repeat the checks.
    result = F.struct(
        valid.alias("is_valid"),
        F.col("errors").alias("errors"),
        *[F.when(valid, F.col(_PARSED)[i]["value"]).alias(n) for i, n in enumerate(FEATURES)],
    )
    return checked.select(*df.columns, F.inline(F.array(result)))
