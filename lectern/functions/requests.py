"""Decoding and validating request bodies, as column expressions.

Bodies are JSON text. The fields that requests use are parsed into VARIANTs, which keep
each value's JSON type, so a page sent as ``2``, ``"2"``, ``2.5`` or ``-1`` can be told
apart without Python.

Rules:

* an absent or empty body counts as ``{}``; of a repeated key the last value counts;
* any other body that is not one JSON object is ``bad_json``;
* a value is blank when it is absent, null, false, 0 or the empty string;
* a blank key (``tag`` or ``_id``) is ``missing_key``; decoding watch-next requests without
  answering them takes only absent, null and empty keys as missing;
* a key of another type than string is taken as its JSON text, numbers in plain decimals;
* a page or page size that is neither blank nor a non-negative integer is ``bad_paging``
  (numbers count by value, and a JSON string of digits as that integer);
* a blank or 0 page becomes 1 and a page size 10.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
BAD_JSON = "bad_json"
MISSING_KEY = "missing_key"
BAD_PAGING = "bad_paging"
NOT_FOUND = "not_found"

DEFAULT_PAGE = 1
DEFAULT_DOC_PER_PAGE = 10

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


FIELDS = ("tag", "page", "doc_per_page", "_id")
_BODY_AND_SEAL = f"array<struct<{','.join(f'{f}:variant' for f in FIELDS)},seal:bigint>>"
# The parser would otherwise accept text that is not JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_body(body) -> Column:
    """The fields of the body as a struct of VARIANTs; NULL when it is not one JSON object."""
    text = F.coalesce(F.nullif(_col(body), F.lit("")), F.lit("{}"))
    # The parser ignores whatever follows the first value. So the body is read as the first of
    # two array entries; the second one holds its hash, and is found there only if the body is
    # one whole value.
    seal = F.xxhash64(text)
    entries = F.from_json(F.concat(F.lit("["), text, F.lit(',{"seal":'), seal.cast("string"), F.lit("}]")),
                          _BODY_AND_SEAL, _STRICT)
    whole = lambda e: (F.size(e) == 2) & (F.get(e, F.lit(1))["seal"] == seal)
    return F.transform(F.array(entries), lambda e: F.when(whole(e), F.get(e, F.lit(0))))[0]


def json_type(value: Column) -> Column:
    """The JSON type name of a value (``STRING``, ``BIGINT``, ``VOID`` for null, ...), NULL if absent."""
    return F.schema_of_variant(value)


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def value_text(value: Column) -> Column:
    """A value as text: a JSON string as decoded, a number in plain decimals; NULL if absent or null."""
    number = F.try_variant_get(value, "$", "double")
    plain = F.when(F.abs(number) < 1e20, F.regexp_replace(
        F.try_variant_get(value, "$", "decimal(38,18)").cast("string"), r"\.?0+$", "")
    ).otherwise(F.format_string("%.0f", number))
    return F.when(json_type(value) == "DOUBLE", plain).otherwise(F.try_variant_get(value, "$", "string"))


def is_blank(value: Column) -> Column:
    """True for absent, null, false, 0 and the empty string."""
    kind, text = json_type(value), F.try_variant_get(value, "$", "string")
    return (kind.isNull() | (kind == "VOID") | ((kind == "STRING") & (text == ""))
            | ((kind == "BOOLEAN") & (text == "false")) | (_is_number(kind) & text.isin("0", "0.0", "-0.0")))


def key_text(body, parsed: Column, field: str) -> Column:
    """A request key as text: NULL when absent or null; an integer keeps all its digits."""
    # A VARIANT holds integers of over 38 digits as doubles; the body still has the digits.
    written = F.get_json_object(_col(body), f"$.{field}")
    long_integer = (json_type(parsed[field]) == "DOUBLE") & written.rlike(r"\A-?[0-9]+\z")
    return F.when(long_integer, written).otherwise(value_text(parsed[field]))


def paging_field(value: Column) -> tuple[Column, Column]:
    """(value, valid) of a paging field; value is NULL when blank."""
    kind = json_type(value)
    text = F.try_variant_get(value, "$", "string")
    exact = F.try_variant_get(value, "$", "decimal(38,18)")
    number = (F.when(kind == "STRING", F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint")))
              .when(_is_number(kind) & (exact == F.floor(exact)), exact.try_cast("bigint")))
    blank = is_blank(value)
    return F.when(~blank, number), blank | F.coalesce(number >= 0, F.lit(False))


def with_default(value: Column, default: int) -> Column:
    return F.when(value.isNull() | (value == 0), F.lit(default)).otherwise(value).cast("bigint")


def tag_request_parts(body, parsed) -> list[Column]:
    """First step of decoding a tag-search body: status and the raw tag and paging values.

    Meant for one projection whose output the second step,
    :func:`tag_request_fields`, reads as plain columns, so that each
    expression runs once per row.
    """
    tag = key_text(body, parsed, "tag")
    page, page_ok = paging_field(parsed["page"])
    size, size_ok = paging_field(parsed["doc_per_page"])
    status = (F.when(parsed.isNull(), F.lit(BAD_JSON))
              .when(is_blank(parsed["tag"]), F.lit(MISSING_KEY))
              .when(~(page_ok & size_ok), F.lit(BAD_PAGING))
              .otherwise(F.lit(OK)))
    return [status.alias("status"), tag.alias("__tag"), page.alias("__page"),
            size.alias("__size")]


def tag_request_fields() -> list[Column]:
    """Second step: tag, page and doc_per_page after defaults, and skip_rows (NULL unless ok)."""
    ok = F.col("status") == OK
    page_v = with_default(F.col("__page"), DEFAULT_PAGE)
    size_v = with_default(F.col("__size"), DEFAULT_DOC_PER_PAGE)
    return [
        F.col("status"),
        F.when(ok, F.col("__tag")).alias("tag"),
        F.when(ok, page_v).alias("page"),
        F.when(ok, size_v).alias("doc_per_page"),
        F.when(ok, F.try_multiply(page_v - 1, size_v)).alias("skip_rows"),
    ]


def tag_request_status(body, parsed=None) -> Column:
    """Only the status of a tag-search body."""
    parsed = parse_body(body) if parsed is None else parsed
    return tag_request_parts(body, parsed)[0]


def decode_watch_next_request(body, parsed=None, to_answer: bool = False) -> Column:
    """A struct of status (before the catalog lookup) and talk_id for one watch-next body.

    With ``to_answer``, keys sent as 0 or false are missing too, as for the request handler.
    """
    parsed = parse_body(body) if parsed is None else parsed
    talk_id = key_text(body, parsed, "_id")
    missing = is_blank(parsed["_id"]) if to_answer else talk_id.isNull() | (talk_id == "")
    status = (F.when(parsed.isNull(), F.lit(BAD_JSON))
              .when(missing, F.lit(MISSING_KEY))
              .otherwise(F.lit(OK)))
    return F.struct(status.alias("status"), F.when(status == OK, talk_id).alias("talk_id"))
