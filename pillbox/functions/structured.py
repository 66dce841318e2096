"""JSON-LD text of product pages: is it JSON, and what does it say."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain JSON: what the parser would otherwise let pass.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MEMBERS = "`@type` STRING, name STRING, offers STRUCT<price: STRING, priceCurrency: STRING>"


def is_one_json_value(text: Column) -> Column:
    """True where ``text`` is one JSON value and nothing else; keys may repeat.

    The parser stops after the first value, so the text must parse inside an array and inside an
    object: whatever follows the value breaks at least one of them."""
    def inside(before: str, after: str) -> Column:
        return F.from_json(F.concat(F.lit(before), text, F.lit(after)), "v STRING", STRICT)["v"].isNotNull()

    # An empty text would leave an empty array, which is why it must hold something.
    return F.coalesce((F.trim(F.translate(text, "\t\r\n", "   ")) != "") & inside('{"v":[', "]}") & inside('{"v":{"v":', "}}"), F.lit(False))


def json_ld(text: Column) -> dict[str, Column]:
    """``valid`` and the type, name, offer price and currency that JSON-LD ``text`` states. Members that are
    missing, objects or arrays give NULL; of a repeated key the last counts."""
    valid = is_one_json_value(text)
    whole = F.try_parse_json(text)
    # The variant type takes no repeated keys; plain fields do, but show an object as its text.
    plain = F.from_json(text, MEMBERS, STRICT)

    def scalar(path: str, field: Column, kind: str) -> Column:
        member = F.try_variant_get(whole, path, "variant")
        known = F.when(member.isNotNull() & ~F.schema_of_variant(member).rlike("^(OBJECT|ARRAY)"), F.try_variant_get(whole, path, kind))
        repeated = F.when(~field.rlike(r"^[{\[]") | F.try_parse_json(field).isNull(), field.try_cast(kind))
        return F.when(valid, F.when(whole.isNotNull(), known).otherwise(repeated))

    return {
        "valid": valid,
        "ld_type": scalar("$['@type']", plain["@type"], "string"),
        "ld_name": scalar("$.name", plain["name"], "string"),
        "ld_price": scalar("$.offers.price", plain["offers"]["price"], "double"),
        "ld_currency": scalar("$.offers.priceCurrency", plain["offers"]["priceCurrency"], "string"),
    }
