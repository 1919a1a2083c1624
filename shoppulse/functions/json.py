"""JSON expressions over raw log bodies, built on Spark's VARIANT type.

A body is parsed once into a VARIANT; fields are read from it with typed
``try_variant_get`` calls, so JSON numbers become their decimal text and
nested values survive untouched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_body(body: Column) -> Column:
    """The body as a VARIANT when it is exactly one JSON object, else null.

    The parser stops after the first complete value, so ``{"a":1} x`` would
    pass a plain parse.  Parsing ``[`` + body + ``]`` instead rejects trailing
    text, and the array must then hold exactly one element, an object.
    Empty, truncated, array, scalar, prefixed and byte-order-marked bodies all
    give null.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    # A bracket in the body could close the added one early; it cannot close a brace as well.
    as_field = F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit("}")))
    whole = ~F.contains(body, F.lit("]")) | (
        F.map_keys(F.try_variant_get(as_field, "$", "map<string,variant>")) == F.array(F.lit("b")))
    is_one_object = (
        F.coalesce(whole, F.lit(False))
        & F.coalesce(F.array_size(F.try_variant_get(wrapped, "$", "array<variant>")) == 1,
                   F.lit(False))
        & F.coalesce(F.try_variant_get(wrapped, "$[0]", "map<string,variant>").isNotNull(),
                     F.lit(False)))
    return F.when(is_one_object, F.try_variant_get(wrapped, "$[0]", "variant"))


def reject_reason(body: Column) -> Column:
    """A short reason why a body is not one JSON object (null when it is)."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    first = F.try_parse_json(body)
    size = F.array_size(F.try_variant_get(wrapped, "$", "array<variant>"))
    obj = F.try_variant_get(wrapped, "$[0]", "map<string,variant>")
    return (F.when(body.isNull() | (F.trim(body) == ""), F.lit("empty body"))
            .when(F.startswith(body, F.lit("\ufeff")), F.lit("byte-order mark"))
            .when(wrapped.isNull() & first.isNotNull(), F.lit("trailing text after JSON"))
            .when(wrapped.isNull(), F.lit("not valid JSON"))
            .when(size != 1, F.lit("more than one JSON value"))
            .when(obj.isNull(), F.lit("not a JSON object"))
            .otherwise(F.lit("trailing text after JSON")))


def field_text(v: Column, name: str) -> Column:
    """Top-level field of a VARIANT object as text; numbers give their digits."""
    return F.try_variant_get(v, f"$.{name}", "string")


def set_field(v: Column, name: str, value: Column) -> Column:
    """JSON text of a VARIANT object with ``name`` set to ``value``.

    Any existing ``name`` is removed first; every other field keeps its name,
    type and digits (integers stay integers, decimals keep their scale).
    """
    fields = F.try_variant_get(v, "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, _: k != F.lit(name))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit(name), value.cast("variant"))))


# A JSON scalar as written: number, string, null or boolean.
_SCALAR = r'(?:-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?|"[^"\\]*+"|null|true|false)'

# Strings, single structural signs, and what stands between them.
_TOKEN = r'"[^"]*+"|[{}\[\],:]|[^"{}\[\],:]++'


def _member_span(body: Column, name: str) -> Column:
    """Where the top-level member ``name`` starts and ends in an object's raw text.

    Gives ``start, end`` counted from 0, or -1 where the member is missing, and how often it
    occurs; of several the last one counts, as for every JSON reader here.  The text is
    read sign by sign with the nesting depth, so nested members of that name and strings
    of any length are passed over.
    """
    masked = F.regexp_replace(body, F.lit(r"\\."), F.lit("__"))  # escapes, length kept

    def step(state: Column, token: Column) -> Column:
        depth = state["depth"] + F.when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1).otherwise(0)
        is_key = ((state["depth"] == 1) & state["before"].isin("{", ",")
                  & (token == F.lit(f'"{name}"')))
        ends = ((state["start"] >= 0) & (state["end"] < 0) & (state["depth"] == 1)
                & token.isin(",", "}"))
        return F.struct(
            (state["at"] + F.length(token)).alias("at"), depth.alias("depth"),
            F.when(F.trim(token) == "", state["before"]).otherwise(F.left(token, F.lit(1)))
            .alias("before"),
            F.when(is_key, state["at"]).otherwise(state["start"]).alias("start"),
            F.when(is_key, -1).when(ends, state["at"]).otherwise(state["end"]).alias("end"),
            (state["count"] + is_key.cast("int")).alias("count"))

    begin = F.struct(F.lit(0).alias("at"), F.lit(0).alias("depth"), F.lit("").alias("before"),
                     F.lit(-1).alias("start"), F.lit(-1).alias("end"), F.lit(0).alias("count"))
    tokens = F.regexp_extract_all(masked, F.lit(_TOKEN), F.lit(0))
    return F.aggregate(tokens, begin, step, lambda state: F.struct(
        state["start"], state["end"], state["count"]))


def exact_text(body: Column, name: str, parsed: Column) -> Column:
    """``parsed``, or the digits as written where the member is a fraction or a power."""
    span = _member_span(body, name)
    member = F.substring(body, span["start"] + 1, span["end"] - span["start"])
    digits = F.regexp_extract(member, r":\s*(-?[0-9][0-9.eE+-]*)\s*$", 1)
    return F.when(parsed.rlike(r"^-?[0-9]+([.eE][0-9.eE+-]*)$") & (digits != ""),
                  digits).otherwise(parsed)


def stamp_text(body: Column, v: Column, name: str, value: Column) -> Column:
    """``body`` with its top-level ``name`` set to the number ``value``, as text.

    The raw text is edited, so every other field keeps its exact digits and
    order: a present member is rewritten in place and a missing one is appended
    before the closing brace.  Line breaks become blanks, so the result is one
    line.  Where the name occurs more than once or its value is not a plain
    scalar, the top-level member is located first.  Only a name that is written with
    escapes or repeated makes the object be rebuilt from the parsed VARIANT.
    """
    body = F.translate(body, "\r\n", "  ")
    keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    has_key = F.array_contains(keys, F.lit(name))
    key_pattern = f'"{name}"\\s*:'
    member_pattern = f'"{name}"\\s*:\\s*{_SCALAR}'
    one_key = F.regexp_count(body, F.lit(key_pattern)) == 1
    one_member = F.regexp_count(body, F.lit(member_pattern)) == 1
    new_member = F.concat(F.lit(f'"{name}":'), value.cast("string"))
    replaced = F.regexp_replace(body, F.lit(member_pattern), new_member)
    opened = F.regexp_replace(body, F.lit("\\}\\s*$"), F.lit(""))
    appended = F.concat(opened, F.when(F.size(keys) > 0, F.lit(",")).otherwise(F.lit("")),
                        new_member, F.lit("}"))
    span = _member_span(body, name)
    letters = "".join(f"(?:{letter}|\\\\u{ord(letter):04x})" for letter in name)
    plain = ~F.rlike(body, F.lit(f'(?i)"(?=[^"]*\\\\u){letters}"\\s*:'))
    return (F.when(~has_key & F.rlike(body, F.lit("\\}\\s*$")), appended)
            .when(has_key & plain & one_key & one_member, replaced)
            .when(plain & (span["count"] == 1), F.concat(
                F.left(body, span["start"]), new_member,
                F.substring(body, span["end"] + 1, F.length(body))))
            .otherwise(set_field(v, name, value)))
