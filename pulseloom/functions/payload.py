"""Encode and decode JSON payloads: `{"timestamp": ..., "ecg_signal": [...], "label": ...}`."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseloom.schemas import RECORD_SCHEMA, RECORD_HEADER_SCHEMA

_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
# Matches signals containing strings that Spark parses as infinity but that are not valid samples.
_NONSTANDARD_INFINITY_PATTERN = r'"ecg_signal"\s*:\s*\[[^\]]*"(?:[+-]INF|\+Infinity)"'
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def payload_text(payload: Column) -> Column:
    """Decode a payload to a string, or return null if it is not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def decode_record(payload: Column) -> Column:
    """Parse a payload or archive line into the columns `sent_at`, `label` and `ecg_signal`.

    All three are null unless the input is a complete JSON object; a signal of the wrong type is
    null. The columns come from a single-row generator because Catalyst would otherwise inline the
    parser into every downstream filter, and parsing is the most expensive step of most jobs.
    """
    text = payload_text(payload)
    # Spark tolerates a syntax error in the signal when parsing it, but not when skipping the field.
    header = F.from_json(text, RECORD_HEADER_SCHEMA, _JSON_OPTIONS)
    well_formed = F.coalesce(header["timestamp"], header["label"]).isNotNull()

    def nullify_invalid_signal(parsed: Column) -> Column:
        signal = parsed["ecg_signal"]
        has_infinity = F.array_contains(signal, math.inf) | F.array_contains(
            signal, -math.inf
        )
        is_invalid = F.when(has_infinity, text.rlike(_NONSTANDARD_INFINITY_PATTERN))
        return parsed.withField(
            "ecg_signal", F.when(is_invalid, None).otherwise(signal)
        )

    record = F.filter(
        F.transform(
            F.array(F.from_json(text, RECORD_SCHEMA, _JSON_OPTIONS)),
            nullify_invalid_signal,
        ),
        lambda parsed: parsed["ecg_signal"].isNotNull() | well_formed,
    )
    return F.inline_outer(record).alias("sent_at", "label", "ecg_signal")


def decode_header(payload: Column) -> Column:
    """Like `decode_record`, but skip `ecg_signal` to avoid the cost of parsing its samples."""
    header = F.from_json(payload_text(payload), RECORD_HEADER_SCHEMA, _JSON_OPTIONS)
    return F.inline_outer(F.array(header)).alias("sent_at", "label")


def encode_record(sent_at: Column, label: Column, signal: Column) -> Column:
    """Serialize a record to a binary JSON payload, omitting null fields."""
    record = F.struct(
        sent_at.alias("timestamp"), signal.alias("ecg_signal"), label.alias("label")
    )
    return F.to_json(record).cast("binary")


def payload_fields(payload: Column) -> Column:
    """Return an array of `field_name` and `json_type` for all top-level fields, in the schema or not.

    Values are read as strings, so nested values are not inspected. Every JSON string is first
    prefixed with `s` to distinguish it from values of other types.
    """
    prefixed_json = F.regexp_replace(
        payload_text(payload), _JSON_STRING_PATTERN, '"s$1"'
    )
    type_by_prefix = F.str_to_map(
        F.lit("s:string,t:boolean,f:boolean,[:array,{:object")
    )

    def describe_field(field: Column) -> Column:
        json_type = F.coalesce(
            F.try_element_at(type_by_prefix, field["value"].substr(1, 1)),
            F.lit("number"),
        )
        return F.struct(
            F.substr(field["key"], F.lit(2)).alias("field_name"),
            F.when(field["value"].isNull(), "null")
            .otherwise(json_type)
            .alias("json_type"),
        )

    fields = F.from_json(prefixed_json, "map<string, string>", _JSON_OPTIONS)
    return F.transform(F.map_entries(fields), describe_field)
