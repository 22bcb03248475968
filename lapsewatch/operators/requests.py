"""Validate raw JSON scoring requests and measure feature drift against the training data."""

import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    schema_of_variant,
    stddev_pop,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lapsewatch.functions.columns import with_pushdown_barrier
from lapsewatch.policy import AGE_RANGE, NEUTRAL_SATISFACTION, UNKNOWN

# The value of ``errors`` for a payload that is not exactly one complete JSON object.
MALFORMED_PAYLOAD_ERROR = "payload"

WHOLE, NUMBER, TEXT = "bigint", "double", "string"

_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*)(?:\.(\d+))?(?:[eE]([+-]?\d+))?\z"
_JSON_INTEGER_PATTERN = r"\A-?(?:0|[1-9]\d*)\z"
_JSON_FLOAT_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?(?=[\s,}])"
)
_JSON_VALUE_PATTERN = r'\A(?:[-\d\[{"]|true\z|false\z)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class FieldSpec:
    """The type and inclusive range of a request field. Fields without a default are required."""

    name: str
    kind: str
    low: float | None = None
    high: float | None = None
    default: float | str | None = None

    def accept(self, sent: Column, value: Column) -> Column:
        """Return the default if ``sent`` is null, the typed ``value`` if in range, or else null."""
        if self.kind != TEXT:
            low = -sys.float_info.max if self.low is None else self.low
            high = sys.float_info.max if self.high is None else self.high
            value = when(value.between(low, high), value)
        return when(sent.isNull(), lit(self.default).cast(self.kind)).otherwise(value)


# Request schema for the warehouse model.
SCORE_FIELDS = (
    FieldSpec("age", WHOLE, *AGE_RANGE),
    FieldSpec("tenure_days", WHOLE, low=0),
    FieldSpec("recency", WHOLE, low=0),
    FieldSpec("frequency", WHOLE, low=1),
    FieldSpec("monetary", NUMBER, low=0),
    FieldSpec("avg_ticket_size", NUMBER, low=0),
    FieldSpec("num_support_tickets", WHOLE, low=0, default=0),
    FieldSpec("avg_satisfaction", NUMBER, low=1, high=5, default=NEUTRAL_SATISFACTION),
    FieldSpec("pct_unresolved", NUMBER, low=0, high=1, default=0),
    FieldSpec("city", TEXT, default=UNKNOWN),
    FieldSpec("gender", TEXT, default=UNKNOWN),
    FieldSpec("subscription_plan", TEXT, default="Free"),
)

# Request schema for the member model.
MEMBER_FIELDS = (
    FieldSpec("age", WHOLE),
    FieldSpec("total_orders", WHOLE),
    FieldSpec("total_spend", NUMBER),
    FieldSpec("days_since_last_purchase", WHOLE),
    FieldSpec("support_tickets_opened", WHOLE),
    FieldSpec("avg_ticket_size", NUMBER),
    FieldSpec("gender_M", WHOLE),
    FieldSpec("membership_tier_Gold", WHOLE),
    FieldSpec("membership_tier_Silver", WHOLE),
)


def validate_requests(
    requests: DataFrame, fields: Sequence[FieldSpec] = SCORE_FIELDS
) -> DataFrame:
    """Validate the JSON ``payload`` column, adding ``errors`` and one typed column per field.

    ``errors`` is null for a valid request. Otherwise it is `MALFORMED_PAYLOAD_ERROR` or lists the
    invalid fields, and all field values are null. Defaults apply to missing or null fields, never
    to mistyped or out-of-range values. Supports batch and streaming DataFrames.
    """
    parsed_df, values = _parse_payload(requests, fields), {}
    body = col("_body")
    # Use one expression per data type; one per field generates code that is too large to compile.
    for data_type, parser in ((WHOLE, _parse_integer), (NUMBER, _number)):
        names = [field.name for field in fields if field.kind == data_type]
        raw_values = array(*(body[name] for name in names)).cast("array<string>")
        parsed_df = parsed_df.withColumn(f"_{data_type}", transform(raw_values, parser))
        values |= {name: col(f"_{data_type}")[i] for i, name in enumerate(names)}
    values |= {
        field.name: _get_string_field(body, field.name)
        for field in fields
        if field.kind == TEXT
    }
    parsed_df = parsed_df.withColumns(
        {
            field.name: field.accept(body[field.name], values[field.name])
            for field in fields
        }
    )
    names = [field.name for field in fields]
    invalid_fields = concat_ws(",", *(when(col(name).isNull(), name) for name in names))
    errors = when(body.isNull(), MALFORMED_PAYLOAD_ERROR).otherwise(invalid_fields)
    is_valid = col("errors") == ""
    return parsed_df.select("*", with_pushdown_barrier(errors=errors)).select(
        *requests.columns,
        when(~is_valid, col("errors")).alias("errors"),
        *(when(is_valid, col(name)).alias(name) for name in names),
    )


def compute_feature_drift(
    training: DataFrame, requests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare requests to training data per feature: mean, stddev, shift and out-of-range rate."""
    stats_exprs = [
        array(avg(name), stddev_pop(name), F.min(name), F.max(name))
        for name in features
    ]
    drift_structs = []
    for name, train_stats in zip(features, training.agg(*stats_exprs).first()):
        mean, std, low, high = (lit(stat).cast("double") for stat in train_stats)
        divisor = when(low < high, std).otherwise(1)
        drift_structs.append(
            struct(
                lit(name).alias("feature_name"),
                mean.alias("train_mean"),
                std.alias("train_std"),
                avg(name).alias("request_mean"),
                stddev_pop(name).alias("request_std"),
                ((avg(name) - mean) / divisor).alias("mean_shift"),
                avg((~col(name).between(low, high)).cast("int")).alias("outside_share"),
            )
        )
    return requests.agg(array(*drift_structs).alias("lines")).select(inline("lines"))


def _parse_payload(requests: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Parse the payload into ``_body``, a struct of strings, null unless it is one JSON object.

    ``from_json`` ignores trailing content. To detect it, the payload is wrapped in an array with
    a sentinel that the payload cannot contain, and the sentinel must be the second element.
    ``from_json`` also parses floats as doubles, so those in integer fields are quoted first to
    preserve precision.
    """
    fields_ddl = ", ".join(f"`{field.name}` string" for field in fields)
    sentinel = xxhash64("payload").cast("string")
    integer_keys = "|".join(
        re.escape(field.name) for field in fields if field.kind == WHOLE
    )
    payload = regexp_replace(
        "payload", rf'("(?:{integer_keys})"\s*:\s*)({_JSON_FLOAT_PATTERN})', '$1"$2"'
    )
    json_array = concat(lit("["), payload, lit(',{"_end":"'), sentinel, lit('"}]'))
    items = from_json(
        json_array, f"array<struct<{fields_ddl}, _end string>>", _STRICT_JSON_OPTIONS
    )
    body = when(get("_items", 1)["_end"] == sentinel, get("_items", 0))
    return requests.withColumn("_items", items).select(
        "*", with_pushdown_barrier(_body=body)
    )


def _number(sent: Column) -> Column:
    return when(sent.rlike(_JSON_NUMBER_PATTERN), sent.try_cast(NUMBER))


def _parse_integer(sent: Column) -> Column:
    # Check the digits: a double cannot hold every 64-bit integer, and a decimal rounds 1e-30 to 0.
    int_part, frac_part, exponent = (
        regexp_extract(sent, _JSON_NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    num_digits = length(rtrim(concat(int_part, frac_part), lit("0")))
    num_int_digits = greatest(
        length(int_part) + zeroifnull(exponent.try_cast(NUMBER)), lit(0)
    )
    is_integer = sent.rlike(_JSON_NUMBER_PATTERN) & (num_digits <= num_int_digits)
    parsed = when(sent.rlike(_JSON_INTEGER_PATTERN), sent.try_cast(WHOLE))
    return parsed.when(is_integer, sent.try_cast("decimal(38,18)").try_cast(WHOLE))


def _get_string_field(body: Column, name: str) -> Column:
    """Return the field if it is a JSON string, reparsing ambiguous values to check their type."""
    variant = from_json("payload", f"`{name}` variant")[name]
    is_string = ~body[name].rlike(_JSON_VALUE_PATTERN) | (
        schema_of_variant(variant) == "STRING"
    )
    return when(is_string, body[name])
