"""Displayed comment text turned into plain text, and the words in it.

Comments arrive as the API displays them: HTML tags (``<br>``, links),
entities (``&amp;``, ``&#39;``), padding and mixed scripts.  ``clean_text``
strips tags to spaces, decodes entities exactly once, applies Unicode NFC,
folds every run of Unicode white space to one space and trims.  ``words`` cuts
clean text into maximal runs of letters, combining marks and digits,
lower-cased with full Unicode case mapping.

Everything but NFC runs as JVM expressions.  Spark has no Unicode
normalisation function, so NFC is one Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An HTML tag: '<', then a letter or '/', through the next '>'.
TAG_PATTERN = r"<[\p{L}/][^>]*>"
# The entities that are decoded: five named ones and numeric decimal or hex.
ENTITY_PATTERN = r"&(?:amp|lt|gt|quot|#39|#[0-9]+|#[xX][0-9a-fA-F]+);"
NAMED_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'"}
WHITE_SPACE = r"[\p{IsWhite_Space}]+"
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _code_point_text(cp: Column) -> Column:
    """The character of a Unicode scalar value, as UTF-32 bytes decoded."""
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")


def _decode_entity(entity: Column) -> Column:
    named = None
    for name, value in NAMED_ENTITIES.items():
        named = (F.when if named is None else named.when)(entity == name, F.lit(value))
    is_hex = F.lower(F.substring(entity, 3, 1)) == "x"
    digits = F.regexp_extract(entity, "^&#[xX]?0*(.*);$", 1)
    # No character has more than 7 digits; a longer number stays as text.
    short = F.when(F.length(digits) <= 7, digits)
    cp = F.when(is_hex, F.conv(short, 16, 10)).otherwise(short).try_cast("bigint")
    valid = (cp >= 1) & (cp <= 0x10FFFF) & ~((cp >= 0xD800) & (cp <= 0xDFFF))
    return named.when(valid, _code_point_text(cp)).otherwise(entity)


def decode_entities(text: Column | str) -> Column:
    """Decode each entity of the text once, in a single pass.

    The text is cut at the entities; each entity is decoded on its own and the
    pieces are joined again, so ``&amp;lt;`` becomes ``&lt;`` and not ``<``.
    """
    text = _col(text)
    pieces = F.split(text, ENTITY_PATTERN, -1)
    entities = F.regexp_extract_all(text, F.lit(ENTITY_PATTERN), 0)
    rest = F.slice(pieces, 2, F.size(pieces) - 1)
    decoded = F.zip_with(entities, rest, lambda e, p: F.concat(_decode_entity(e), p))
    return F.when(text.isNotNull(), F.concat(F.element_at(pieces, 1), F.array_join(decoded, "")))


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC; ASCII text is already NFC and is passed through."""
    return text.map(
        lambda s: s if s is None or s.isascii() else unicodedata.normalize("NFC", s)
    )


def clean_text(text: Column | str) -> Column:
    """Plain text of a displayed comment; NULL stays NULL."""
    text = _col(text)
    no_tags = F.regexp_replace(text, TAG_PATTERN, " ")
    normal = nfc(decode_entities(no_tags))
    return F.trim(F.regexp_replace(normal, WHITE_SPACE, " "))


def words(clean: Column | str) -> Column:
    """Lower-cased words of clean text, in order, repeats kept."""
    found = F.regexp_extract_all(_col(clean), F.lit(WORD_PATTERN), 0)
    return F.transform(found, lambda w: F.lower(w))
