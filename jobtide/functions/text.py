"""Text expressions: special-character rewriting, HTML stripping, normalisation.

These are built-in Spark expressions (JVM regex, translate, replace), so they
run inside whole-stage code generation with no Python in the loop.  The one
exception is :func:`nfc`, Unicode composition, which Spark lacks; callers
apply it to distinct values only.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Letters and digits of any script; a word boundary is "no letter or digit".
ALNUM = r"\p{L}\p{N}"


def sanitize_text(c: Column) -> Column:
    """Rewrite special characters the way the export preprocessing does.

    Every '$' and '-' becomes '_', then one left-to-right, non-overlapping
    pass turns '__' into '_' (so 'a___b' becomes 'a__b' and '$$' becomes '_').
    """
    return F.replace(F.translate(c, "$-", "__"), F.lit("__"), F.lit("_"))


def sanitize_name(name: str) -> str:
    """The same rewrite as :func:`sanitize_text`, for a field name on the driver."""
    return name.replace("$", "_").replace("-", "_").replace("__", "_")


# HTML entities decoded by strip_html, in the order they are replaced; '&amp;'
# must stay last so that '&amp;lt;' becomes the literal text '&lt;'.
HTML_ENTITIES = [
    ("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
    ("&#39;", "'"), ("&apos;", "'"), ("&ndash;", "–"), ("&mdash;", "—"),
    ("&copy;", "©"), ("&middot;", "·"), ("&euro;", "€"),
    ("&amp;", "&"),
]

_SCRIPT_STYLE_COMMENT = (r"(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>"
                         r"|<!--.*?-->")
_TAG = r"<[A-Za-z/!][^>]*>"


def strip_html(c: Column) -> Column:
    """Plain text from an HTML fragment.

    1. drop script and style elements with their content, and comments;
    2. replace every remaining tag with one space;
    3. decode the common entities, '&amp;' last;
    4. collapse white space runs to one space and trim.
    """
    out = F.regexp_replace(c, _SCRIPT_STYLE_COMMENT, "")
    out = F.regexp_replace(out, _TAG, " ")
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.trim(F.regexp_replace(out, r"\s+", " "))


def squeeze_spaces(c: Column) -> Column:
    """Runs of white space made one space, ends trimmed."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def normalize_name(c: Column) -> Column:
    """Lower-cased, trimmed, inner white space squeezed: for names compared loosely."""
    return F.lower(squeeze_spaces(c))


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition (Arrow-batched; Spark has no built-in for it)."""
    import unicodedata

    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalize_location(c: Column) -> Column:
    """One spelling per place: lower case, ', ' around commas, spaces squeezed.

    Expects text already in NFC (see :func:`nfc`), so composed and decomposed
    accents compare equal.
    """
    out = F.regexp_replace(F.lower(c), r"\s*,\s*", ", ")
    return squeeze_spaces(out)


def word_pattern(word: str) -> str:
    """Regex matching ``word`` with no letter or digit directly around it."""
    quoted = "\\Q" + word.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return f"(^|[^{ALNUM}])" + quoted + f"([^{ALNUM}]|$)"


def contains_word(c: Column, word: str) -> Column:
    """True when lower(c) holds ``word`` (lower-cased) as a whole word."""
    return F.lower(c).rlike("(?s)" + word_pattern(word.lower()))


def alnum_tokens(c: Column) -> Column:
    """Maximal runs of letters and digits, each lower-cased, as an array.

    Lower-casing comes last: it turns some letters into a letter and a mark.
    """
    return F.transform(F.regexp_extract_all(c, F.lit(f"[{ALNUM}]+"), 0), lambda t: F.lower(t))
