"""String Column helpers: URLs, slugs, titles, labels, flags and export text.

Each helper is a Catalyst expression built from Spark's string, regex and
higher-order functions, so it runs on the executors over whole tables.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pillbox.profile import DEFAULT_PROFILE, SiteProfile

# White space as Python's ``str.split``/``strip`` see it: ASCII white space,
# the no-break space and the other Unicode space separators.
WS_CLASS = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\u0085\u001c-\u001f]"


# The same white space as WS_CLASS, as the characters themselves (every
# character Python's str.isspace accepts): trimming with a character set is a
# plain scan from both ends, with no regular expression per value.
WS_CHARS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(
    chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def strip_ws(s: Column) -> Column:
    """Trim leading and trailing white space, the no-break space included."""
    return F.btrim(s, F.lit(WS_CHARS))


def collapse_ws(s: Column) -> Column:
    """Every run of white space becomes one space, then ends are trimmed."""
    return strip_ws(F.regexp_replace(s, f"{WS_CLASS}+", " "))


def normalise_text(s: Column) -> Column:
    """Export-ready text: NULL becomes '', white space runs become one space,
    ends trimmed. Idempotent."""
    return collapse_ws(F.coalesce(s, F.lit("")))


def contains_any(text: Column, phrases, lowered: Column | None = None) -> Column:
    """True when lower-case ``text`` (``lowered``, where a caller has it at hand)
    contains any phrase (substring test, no word boundaries); NULL text gives false."""
    low = F.coalesce(F.lower(text) if lowered is None else lowered, F.lit(""))
    out = F.lit(False)
    for p in phrases:
        out = out | F.contains(low, F.lit(p.lower()))
    return out


def in_stock(text: Column, profile: SiteProfile = DEFAULT_PROFILE, detail: bool = False) -> Column:
    phrases = profile.stock_out_phrases + (profile.detail_stock_out_phrases if detail else ())
    return ~contains_any(text, phrases)


def prescription_required(text: Column, kind: str = "detail",
                          profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Prescription flag; ``kind`` picks the phrase set: basic, card or detail."""
    if kind == "card":
        phrases = profile.prescription_phrases_card
    elif kind == "basic":
        phrases = profile.prescription_phrases_basic
    else:
        phrases = profile.prescription_phrases_basic + profile.prescription_phrases_detail_extra
    return contains_any(text, phrases)


def url_slug(url: Column, marker: str) -> Column:
    """Text after the last ``marker`` (query string included); '' without it."""
    return F.when(F.contains(url, F.lit(marker)), F.substring_index(url, marker, -1)).otherwise(
        F.when(url.isNotNull(), F.lit(""))
    )


def title_case(s: Column) -> Column:
    """Title case as Python's ``str.title``: a letter is upper case when it
    starts the text or follows a non-letter, lower case otherwise."""
    runs = F.regexp_extract_all(s, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(s.isNotNull(), F.array_join(cased, ""))


def slug_to_title(slug: Column) -> Column:
    """Readable title of a slug: hyphens to spaces, then title case."""
    return title_case(F.replace(slug, F.lit("-"), F.lit(" ")))


def page_url(url: Column, page_no: Column) -> Column:
    """Listing page URL: '&page=N' when the URL has a '?', else '?page=N'."""
    sep = F.when(F.contains(url, F.lit("?")), F.lit("&page=")).otherwise(F.lit("?page="))
    return F.concat(url, sep, page_no.cast("string"))


def _remove_dot_segments(path: Column) -> Column:
    segs = F.split(path, "/")
    rest = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))
    stack = F.aggregate(
        rest,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc).when(
            s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        ).otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segs, -1)
    stack = F.when(last.isin(".", ".."), F.concat(stack, F.array(F.lit("")))).otherwise(stack)
    return F.concat(F.lit("/"), F.array_join(stack, "/"))


def resolve_url(ref: Column, base_url: str = DEFAULT_PROFILE.base_url) -> Column:
    """Resolve a link or image reference against the site root.

    A reference with a scheme is kept; '//host/..' takes the root's scheme;
    an absolute or bare path goes under the root with '.' and '..' segments
    removed; a bare query or fragment attaches to the root. Case, trailing
    slashes and percent codes stay as written.
    """
    scheme = base_url.split(":", 1)[0]
    path = F.substring_index(F.substring_index(ref, "?", 1), "#", 1)
    tail = F.substring(ref, F.length(path) + 1, 1 << 30)
    rooted = F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path))
    # Most links have no dot segment and no scheme; plain searches spare them the patterns.
    cleaned = F.when(F.contains(rooted, F.lit("/.")) & rooted.rlike(r"(^|/)\.\.?(/|$)"), _remove_dot_segments(rooted)).otherwise(rooted)
    return (
        F.when(ref.isNull(), F.lit(None).cast("string"))
        .when(F.contains(ref, F.lit(":")) & ref.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), ref)
        .when(ref.startswith("//"), F.concat(F.lit(scheme + ":"), ref))
        .when(path == "", F.concat(F.lit(base_url), tail))
        .otherwise(F.concat(F.lit(base_url), cleaned, tail))
    )


def found(text: Column, word: str, pattern: str, lowered: Column | None = None) -> Column:
    """Group 1 of ``pattern`` in ``text`` (case ignored), NULL where it doesn't match or is empty. Every match holds
    ``word``: given the text in lower case too, a plain search spares texts without it the pattern."""
    # As an array's element the extract is searched for once, not again for its value.
    hits = F.array(F.regexp_extract(text, f"(?i){pattern}", 1))
    hit = F.get(F.filter(hits, lambda hit: hit != ""), 0)
    return hit if lowered is None else F.when(F.contains(lowered, F.lit(word.lower())), hit)


def leading_word(pattern: str) -> str:
    """The plain characters that every match of ``pattern`` begins with; '' where it has alternatives."""
    return "" if "|" in pattern else re.match(r"[A-Za-z0-9 :-]*(?![?*{])", pattern)[0]


def labelled_value(text: Column, labels, capture: str = r"([^\n]+)", lowered: Column | None = None) -> Column:
    """Value after the first label pattern that matches anywhere in ``text``.

    Labels are tried in list order, case ignored; a label is followed by an
    optional colon and white space, and the value runs to the end of the line.
    The first *label* that matches wins, wherever it occurs; the value is
    trimmed. ``capture`` must not match the empty string, so an empty
    extract means the label did not match. ``lowered`` is the text in lower
    case, which makes several searches cheaper (see ``found``).
    """
    return strip_ws(F.coalesce(*(found(text, leading_word(label), label + capture, lowered) for label in labels)))


def brand_name(brand: Column, manufacturer: Column) -> Column:
    """A stored product's brand name: brand, else manufacturer, trimmed of
    white space; NULL or empty gives NULL. Case and inner spacing are kept."""
    return F.nullif(strip_ws(F.coalesce(brand, manufacturer)), F.lit(""))


def utc_text(ts: Column, fmt: str) -> Column:
    """A timestamp rendered in UTC, whatever the session time zone."""
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(utc, fmt)


def iso_utc(ts: Column) -> Column:
    """ISO 8601 text in UTC, microseconds only when there are any:
    '2026-03-02T10:00:00+00:00' or '2026-03-02T10:00:00.250000+00:00'."""
    whole = F.unix_micros(ts) % 1000000 == 0
    return F.when(whole, utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss'+00:00'")).otherwise(
        utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"))
