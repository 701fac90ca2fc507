"""Extract text, titles and tag attributes from raw HTML, which may be truncated or badly nested.

Every pattern scans a page once from left to right, so runtime is linear in the page length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    get,
    instr,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    unhex,
    when,
)

from pictolex.functions.binding import let
from pictolex.functions.text import collapse_whitespace

# Supported named entities and their code points.
NAMED_ENTITIES = {"amp": 38, "lt": 60, "gt": 62, "quot": 34, "nbsp": 160}

_NAME_END_PATTERN = r"(?![^\s/>])"
_HIDDEN_MARKUP_PATTERN = rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav){_NAME_END_PATTERN}.*?(?:</\1\s*>|\z))"
_FIRST_TITLE_PATTERN = (
    rf"(?is)\A(?>(.*?)<title{_NAME_END_PATTERN})[^>]*+>(.*?)</title\s*>"
)
_TAG_PATTERN = r"<[^>]*+>?"
_QUOTED_VALUE_PATTERN = "\"[^\"]*+\"|'[^']*+'"
_NUMERIC_ENTITY_PATTERN = r"\A&#(0*[0-9]{1,7}|[xX]0*[0-9a-fA-F]{1,6});"


def strip_hidden_markup(html: Column | str) -> Column:
    """Replace each comment and each script, style and nav element with a space."""
    return regexp_replace(html, _HIDDEN_MARKUP_PATTERN, " ")


def title(markup: Column | str) -> Column:
    """Extract the plain text of the first closed title element; null if there is none."""
    return to_plain_text(
        get(regexp_extract_all(markup, lit(_FIRST_TITLE_PATTERN), 2), 0)
    )


def extract_body_text(markup: Column | str) -> Column:
    """Extract the page's plain text, excluding the title."""
    return to_plain_text(regexp_replace(markup, _FIRST_TITLE_PATTERN, "$1 "))


def to_plain_text(markup: Column | str) -> Column:
    """Replace tags with spaces, decode entities and collapse whitespace."""
    return collapse_whitespace(
        decode_entities(regexp_replace(markup, _TAG_PATTERN, " "))
    )


def decode_entities(text: Column | str) -> Column:
    """Decode ``NAMED_ENTITIES`` and valid numeric entities once: ``&amp;lt;`` becomes ``&lt;``."""
    for name, code_point in NAMED_ENTITIES.items():
        text = replace(text, lit(f"&{name};"), lit(f"&#{code_point};"))
    return array_join(transform(split(text, "(?=&#)"), _decode_leading_entity), "")


def extract_opening_tags(markup: Column | str, name: str) -> Column:
    """Extract all complete opening tags with the given name, in document order."""
    matches = regexp_extract_all(
        markup, lit(rf"(?i)<{name}{_NAME_END_PATTERN}[^>]*+>?"), 0
    )
    return F.filter(matches, lambda tag: tag.endswith(">"))


def extract_attribute(tag: Column | str, name: str) -> Column:
    """Extract and decode an attribute value from a tag; null unless it is single- or double-quoted."""
    # The second alternative skips other attributes' values so that the name is not matched inside them.
    pattern = rf"(?i)(?<=[\s/\"']){name}\s*=\s*({_QUOTED_VALUE_PATTERN})|=\s*(?:{_QUOTED_VALUE_PATTERN})"
    quoted_value = get(array_remove(regexp_extract_all(tag, lit(pattern), 1), ""), 0)
    return decode_entities(regexp_extract(quoted_value, r"(?s)\A.(.*).\z", 1))


def _decode_leading_entity(piece: Column) -> Column:
    def decode_code_point(code_point: Column) -> Column:
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        utf32 = unhex(concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0")))
        suffix = substr(piece, instr(piece, ";") + 1)
        return when(is_valid, concat(decode(utf32, "UTF-32"), suffix)).otherwise(piece)

    return let(
        let(regexp_extract(piece, _NUMERIC_ENTITY_PATTERN, 1), _parse_code_point),
        decode_code_point,
    )


def _parse_code_point(number: Column) -> Column:
    return coalesce(
        number.try_cast("int"), conv(substr(number, lit(2)), 16, 10).cast("int")
    )
