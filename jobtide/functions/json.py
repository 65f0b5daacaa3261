"""JSON expressions: object checks, key rewriting, extended-JSON unwrapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One string with the colon that makes it a key, or the text up to the next
# string.  Possessive quantifiers: no character is looked at twice.
_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:\s*:)?|[^"]++'

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of line"


def is_json_object(c: Column) -> Column:
    """True when the text is one JSON object (not an array, scalar, or damage).

    Numbers of over 1000 digits count as damage: Spark's JSON reader refuses them.
    """
    # parsed as the first element of an array with a closing mark behind it, so
    # that a second value or anything left over after the object shows
    listed = F.from_json(F.concat(F.lit("["), c, F.lit(f', "{_END}"]')), "array<string>", _STRICT)
    whole = (F.size(listed) == 2) & (F.try_element_at(listed, F.lit(2)) == _END)
    return F.coalesce(c.rlike(r"^\s*\{") & c.rlike(r"\}\s*$") & whole, F.lit(False))


def is_blank(c: Column) -> Column:
    """True for empty or white-space-only text."""
    return c.rlike(r"^\s*$")


def rewrite_json_keys(c: Column) -> Column:
    """Rewrite special characters in object keys at every depth, values untouched.

    Each '$' and '-' in a key becomes '_', then one left-to-right pass turns
    '__' into '_'.  The input must be valid JSON.
    """
    def rewritten(token: Column) -> Column:
        is_key = token.startswith('"') & token.endswith(":")
        return F.when(is_key, F.replace(F.translate(token, "$-", "__"), F.lit("__"), F.lit("_"))).otherwise(token)
    return F.array_join(F.transform(F.regexp_extract_all(c, F.lit(_TOKEN), F.lit(0)), rewritten), "")


def without_null_fields(c: Column) -> Column:
    """JSON text without the fields that are null, at every depth; nulls in arrays stay.

    The input is compact JSON, as Spark writes it.  A null field is a key with
    ``null`` behind it; the comma after it goes too, or else the one before it.
    """
    def joined(tokens: Column) -> Column:
        def kept(token: Column, i: Column) -> Column:
            is_null = F.coalesce(F.get(tokens, i + 1).startswith("null"), F.lit(False))
            after_key = F.coalesce(F.get(tokens, i - 1).endswith('":'), F.lit(False))
            return (F.when(token.startswith('"'), F.when(token.endswith(":") & is_null, "").otherwise(token))
                    .when(after_key, F.regexp_replace(token, "^null,?", "")).otherwise(token))
        return F.array_join(F.transform(tokens, kept), "")

    def tokens(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))

    cleaned = F.transform(F.array(tokens(c)), joined)[0]
    mended = F.array_join(F.transform(tokens(cleaned), lambda t: F.when(t.startswith('"'), t)
                                      .otherwise(F.replace(t, F.lit(",}"), F.lit("}")))), "")
    return F.when(c.contains(":null"), mended).otherwise(c)


def unwrapped(value: Column) -> Column:
    """A VARIANT value without extended-JSON wrappers: objects whose only field starts with '$'.

    Pass a column rather than a longer expression, since it is read several times.
    """
    def fields(v: Column) -> Column:
        return F.try_variant_get(v, "$", "map<string,variant>")

    def wraps(v: Column) -> Column:
        return (F.size(fields(v)) == 1) & F.map_keys(fields(v))[0].startswith("$")

    # most values have no wrapper, and need not be written as text to count those inside
    wrappers = F.regexp_count(F.to_json(value), F.lit(r'\{"\$'))
    return F.when(wraps(value), F.aggregate(
        F.sequence(F.lit(1), wrappers), value, lambda v, _: F.when(wraps(v), F.map_values(fields(v))[0]).otherwise(v))
                  ).otherwise(value)


def check_unique_keys(original: Column, rewritten: Column) -> Column:
    """The rewritten JSON, or a job failure if two keys of one object collided.

    The original parsed as JSON, so a rewritten text that no longer parses can
    only hold a duplicate key produced by the rewrite.
    """
    return F.when(F.try_parse_json(rewritten).isNull() & F.try_parse_json(original).isNotNull(),
                  F.raise_error(F.concat(F.lit("field name collision after rewriting: "),
                                         F.substring(original, 1, 200)))
                  ).otherwise(rewritten)


def variant_or_null(v: Column) -> Column:
    """A variant value, with JSON null turned into SQL NULL."""
    return F.when(~F.is_variant_null(v), v)
