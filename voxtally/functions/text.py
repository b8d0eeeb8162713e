"""Text expressions: markup clean-up, hashtags, mentions and embedded poll links.

All are Spark SQL built-ins (``regexp_replace``, ``regexp_extract_all``), so
they run inside whole-stage code generation over whole texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: a Unicode letter, a Unicode digit or '_'.
WORD = r"[\p{L}\p{Nd}_]"

# '#' followed by the longest run of word characters.
HASHTAG_PATTERN = "#(" + WORD + "+)"

# '@' at the start of the text or after a non-word character, then the longest run of word characters.
MENTION_PATTERN = "(?:^|[^\\p{L}\\p{Nd}_])@(" + WORD + "+)"

# Embedded poll link: the viewer path, then a guid of 8-4-4-4-12 lower-case hex digits,
# each group after the first optionally preceded by '-'.
POLL_LINK_PATTERN = r"/p/poll\.aspx\?PollId=([0-9a-f]{8}-?[0-9a-f]{4}-?[0-9a-f]{4}-?[0-9a-f]{4}-?[0-9a-f]{12})"

# White space squeezed by the clean-up: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[ \t\n\x0B\f\r]+"

# Entities decoded by the sanitizer, in decoding order: '&amp;' comes last, so '&amp;lt;'
# becomes '&lt;' and every entity is decoded exactly once.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Plain text: drop script elements with their content, drop tags, decode entities once, squeeze white space."""
    t = F.regexp_replace(_col(c), r"(?is)<script.*?</script>", "")
    t = F.regexp_replace(t, r"(?s)<[^>]*>", "")
    for ent, ch in ENTITIES:
        t = F.regexp_replace(t, ent, ch)
    t = F.regexp_replace(t, WHITE_SPACE, " ")
    return F.trim(t)


def hashtags(c: str | Column) -> Column:
    """Array of hashtags (without '#') in order of appearance; empty for null text."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(HASHTAG_PATTERN), 1), F.array().cast("array<string>"))


def mentions(c: str | Column) -> Column:
    """Array of mentioned names (without '@') in order of appearance; empty for null text."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(MENTION_PATTERN), 1), F.array().cast("array<string>"))


def poll_links(c: str | Column) -> Column:
    """Array of linked poll ids in canonical 8-4-4-4-12 form, one entry per link occurrence."""
    found = F.regexp_extract_all(_col(c), F.lit(POLL_LINK_PATTERN), 1)

    def canonical(x: Column) -> Column:
        h = F.regexp_replace(x, "-", "")
        return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                           F.substring(h, 17, 4), F.substring(h, 21, 12))

    return F.transform(found, canonical)


def rendered(c: str | Column, target: str, renderers: dict[str, Callable[[Column], Column]]) -> Column:
    """Text as shown on ``target``: its renderer's rewrite, or the stored text for 'raw' and unknown targets."""
    if target == "raw" or target not in renderers:
        return _col(c)
    return renderers[target](_col(c))
