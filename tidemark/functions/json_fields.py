"""Parsing one landing line into typed, rescued and corrupt parts.

A line is *well formed* when it is exactly one JSON object without repeated
keys.  ``try_parse_json`` rejects repeated keys but accepts trailing text after
the first value, so the line is wrapped in ``[...]``: any trailing text then
breaks the array and the line is rejected too.

Two views of a well-formed line are kept:

* ``_obj``  map<string, variant> - the JSON kind of every value (number,
  string, ...) and the original value for ``_rescued_data``;
* ``_txt``  map<string, string>  - a JSON string as is, any other value as its
  JSON text (Jackson keeps ``408.0`` as written, the variant would not).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
OBJ, TXT, OK = "_obj", "_txt", "_ok"


def with_parsed_line(df: DataFrame, line: str = "line", kinds: bool = True) -> DataFrame:
    """Add ``_ok``, ``_txt`` and (with ``kinds``) ``_obj`` for the text column ``line``.

    Parse results come out of ``Generate`` nodes (``inline`` of a one-element
    array).  Catalyst cannot push a filter below a generator's output, so a
    later filter on a parsed field never inlines a parse into itself: every
    line is parsed exactly once, wherever the filters end up.

    Validity needs no map conversion: the wrapped array parses (no repeated
    keys, no trailing text), has no second element, and ``from_json`` read an
    object from the line.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(line), F.lit("]")))
    parsed = df.select("*", F.inline(F.array(F.struct(
        wrapped.alias("_wrapped"),
        F.from_json(F.col(line), "map<string,string>").alias("_txt0")))))
    ok = (F.col("_wrapped").isNotNull() & F.col("_txt0").isNotNull()
          & F.try_variant_get(F.col("_wrapped"), "$[1]", "variant").isNull())
    parsed = parsed.withColumn(OK, ok).withColumn(TXT, F.when(F.col(OK), F.col("_txt0")))
    if kinds:
        obj = F.try_variant_get(F.col("_wrapped"), "$[0]", "map<string,variant>")
        parsed = parsed.select("*", F.inline(F.array(F.struct(
            F.when(F.col(OK), obj).alias(OBJ)))))
    return parsed.drop("_wrapped", "_txt0")


def is_well_formed(line: Column) -> Column:
    """True when ``line`` is one JSON object without repeated keys."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    return (wrapped.isNotNull() & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
            & F.from_json(line, "map<string,string>").isNotNull())


def _kind_ok_sql(var_sql: str, type_name: str) -> str:
    kinds = ", ".join(f"'{k}'" for k in INTEGER_KINDS)
    kind = f"schema_of_variant({var_sql})"
    if type_name == "bigint":
        return f"({kind} IN ({kinds}))"
    if type_name == "double":
        return f"({kind} IN ({kinds}, 'FLOAT', 'DOUBLE') OR {kind} LIKE 'DECIMAL%')"
    return "true"


def text_field(name: str) -> Column:
    """A field as text: JSON strings as is, other values as JSON text."""
    return F.col(TXT).getItem(name)


def typed_field(name: str, type_name: str) -> Column:
    """A field read with a JSON type check; a wrong kind gives NULL."""
    if type_name == "string":
        return text_field(name)
    ok = F.expr(_kind_ok_sql(f"{OBJ}['{name}']", type_name))
    return F.when(ok, text_field(name).try_cast(type_name))


def rescued_data(known: list[str], typed: dict[str, str]) -> Column:
    """JSON object of unknown fields and typed fields of the wrong kind; NULL if none."""
    known_sql = ", ".join(f"'{k}'" for k in known)
    cases = " ".join(
        f"WHEN '{k}' THEN NOT is_variant_null(v) AND NOT {_kind_ok_sql('v', t)}"
        for k, t in typed.items())
    typed_sql = f"CASE k {cases} ELSE false END" if cases else "false"
    filt = f"map_filter({OBJ}, (k, v) -> NOT array_contains(array({known_sql}), k) OR ({typed_sql}))"
    return F.expr(f"CASE WHEN size({filt}) > 0 THEN to_json({filt}) END")


def field_names() -> Column:
    """Field names of a well-formed line."""
    return F.map_keys(F.col(OBJ))
