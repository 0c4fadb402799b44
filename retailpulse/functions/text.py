"""Text column expressions: key cleaning, white space, tokens, HTML.

Everything is a built-in Spark expression (no Python per row), so these stay
inside whole-stage code generation.
"""

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokens: letters/digits joined by - . / or followed by :digits / ,digits; any other
# non-space character is a token of its own ('$', '(', emoji).
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:[-./][\p{L}\p{N}]+|[:,][0-9]+)*|\S"

# Outer white space as a text editor sees it, including Unicode spaces and separators.
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_OUTER_WS = rf"^{_WS}+|{_WS}+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_key(c) -> Column:
    """Join key form of a ticker or symbol: upper-cased, trailing spaces removed."""
    return F.upper(F.rtrim(col_of(c)))


def strip_ws(c) -> Column:
    """Remove outer white space, newlines and Unicode spaces included."""
    return F.regexp_replace(col_of(c), _OUTER_WS, "")


def cut(c, n: int) -> Column:
    """First n characters of a text (characters, not bytes); null stays null."""
    return F.substring(col_of(c), 1, n)


def absolute_url(base: str, path) -> Column:
    """Site root plus a site-relative path; null stays null."""
    p = col_of(path)
    return F.when(p.isNotNull(), F.concat(F.lit(base), p))


def tokens(text) -> Column:
    """Ordered word tokens of a text, cleaned for ticker matching.

    A token holding ':' keeps its piece after the first ':' (up to the next one),
    outer parentheses are stripped and empty tokens are dropped.  With
    TOKEN_PATTERN a parenthesis is always a one-character token of its own (word
    tokens never hold one), so stripping them is dropping '(' and ')' tokens;
    that avoids a regular expression per token.
    """
    raw = F.regexp_extract_all(col_of(text), F.lit(TOKEN_PATTERN), 0)
    unprefixed = F.transform(
        raw, lambda t: F.when(t.contains(":"), F.split_part(t, F.lit(":"), F.lit(2))).otherwise(t))
    return F.filter(unprefixed, lambda t: ~t.isin("", "(", ")"))


def html_escape(c) -> Column:
    """Escape &, <, >, double and single quotes for HTML text; null becomes ''."""
    x = F.coalesce(col_of(c).cast("string"), F.lit(""))
    for ch, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        x = F.replace(x, F.lit(ch), F.lit(ent))
    return x


def strip_tags(c) -> Column:
    """Text content of an HTML fragment: tags removed, entities left as written."""
    return F.regexp_replace(col_of(c), r"(?s)<[^>]*>", "")


# Names as HTML defines them: most end in ";", and some old ones also count without it,
# even at the start of a longer name ("&notit;" reads as "\u00acit;").
_OLD_NAMES = "|".join(sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True))
_NAME_TABLE = "\x01".join(f"{name}\x02{text}" for name, text in html5.items())
_ENTITY_PARTS = r"&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[A-Za-z][A-Za-z0-9]*;?|[^&]+|&"
# Numbers 128 to 159 are read as Windows-1252 bytes, where that has a character.
_CONTROLS = "".join(map(chr, range(128, 160)))
_WINDOWS = "".join(bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160))


def _code_point_text(n: Column) -> Column:
    """The character with code point n (U+FFFD for invalid values), via UTF-16 bytes."""
    valid = (n > 0) & (n <= 0x10FFFF) & ~((n >= 0xD800) & (n <= 0xDFFF))
    bmp = F.lpad(F.hex(n), 4, "0")
    m = n - 0x10000
    hi = F.hex(F.lit(0xD800) + F.floor(m / 1024).cast("int"))
    lo = F.hex(F.lit(0xDC00) + F.pmod(m, F.lit(1024)))
    units = F.when(n <= 0xFFFF, bmp).otherwise(F.concat(hi, lo))
    return F.when(valid, F.decode(F.unhex(units), "UTF-16BE")).otherwise(F.lit("\ufffd"))


def decode_entities(c) -> Column:
    """HTML entities decoded inside the JVM: numeric ones and all named ones.

    The text is cut into entity and non-entity pieces; each entity piece is
    replaced by its character and the pieces joined again.  The input expression
    is referenced once, so callers may pass an expensive expression.
    """
    x = col_of(c)
    names = F.str_to_map(F.lit(_NAME_TABLE), F.lit("\x01"), F.lit("\x02"))
    parts = F.regexp_extract_all(x, F.lit(_ENTITY_PARTS), 0)

    def piece(p):
        dec = F.when(p.rlike(r"^&#[0-9]"), F.coalesce(F.regexp_extract(p, r"([0-9]+)", 1).try_cast("int"), F.lit(-1)))
        hexa = F.when(p.rlike(r"^&#[xX]"), F.coalesce(
            F.conv(F.regexp_extract(p, r"^&#[xX]([0-9a-fA-F]+)", 1), 16, 10).try_cast("int"), F.lit(-1)))
        num = F.coalesce(dec, hexa)
        old = F.regexp_extract(p, f"^&({_OLD_NAMES})", 1)
        decoded = F.coalesce(F.when(num.isNotNull(), F.translate(_code_point_text(num), _CONTROLS, _WINDOWS)),
                             F.try_element_at(names, F.substr(p, F.lit(2))),
                             F.when(old != "", F.concat(F.try_element_at(names, old), F.substr(p, F.length(old) + 2))), p)
        # most pieces are plain text: one prefix test, no entity expressions
        return F.when(p.startswith("&") & (F.length(p) > 1), decoded).otherwise(p)
    return F.array_join(F.transform(parts, piece), "")
