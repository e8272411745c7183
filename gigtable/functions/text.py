"""Text normalisation of titles, venue labels, genres and line-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_patterns(tag: str, unicode_edges: bool = False) -> list[str]:
    """The four ordered deletions applied to an upper-cased event title.

    1. the festival tag followed by a space at the start, or preceded by a space at the end;
    2. the colon form of the tag at the start, and again the tag at the end;
    3. the first '@' and everything after it (a venue suffix);
    4. a run of non-word characters at either edge. Word characters are ASCII letters, digits
       and '_', so an accented letter at an edge is deleted ('CAFÉ' -> 'CAF');
       ``unicode_edges=True`` keeps every Unicode letter and digit instead.
    """
    edge = r"[^\p{L}\p{N}_]" if unicode_edges else r"[^\w]"
    return [
        rf"^({tag} )|( {tag})$",
        rf"^({tag}: )|( {tag})$",
        r"(?s)@.*$",
        rf"^{edge}+|{edge}+$",
    ]


def normalize_title(c: Column, patterns: Sequence[str]) -> Column:
    """Upper-case, then delete each pattern and trim spaces after each deletion."""
    out = F.upper(c)
    for p in patterns:
        out = F.trim(F.regexp_replace(out, p, ""))
    return out


def title_case_words(c: Column) -> Column:
    """Split on single spaces; upper-case each word's first character, lower-case the rest."""
    words = F.split(c, " ", -1)
    return F.array_join(
        F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))),
        " ",
    )


def normalize_label(c: Column) -> Column:
    """Venue or address label: drop the first '(' through the last ')', trim, title-case."""
    return title_case_words(F.trim(F.regexp_replace(c, r"(?s)\(.*\)", "")))


def contains_flag(c: Column, keyword: str) -> Column:
    """Case-insensitive substring test that is never NULL."""
    return F.coalesce(F.upper(c).contains(keyword), F.lit(False))


def tokenize_tags(c: Column, retrim: bool = False) -> Column:
    """Genre text -> ordered upper-case tags.

    '.' becomes ','; split on ','; upper-case and trim spaces; delete every character that is
    not an ASCII letter, digit, ASCII white space or ','; drop empty tags. There is no second
    trim, so a tag that began with a no-break space keeps a leading space; ``retrim=True``
    trims again after the deletion.
    """
    parts = F.split(F.regexp_replace(c, r"\.", ","), ",", -1)

    def clean(x: Column) -> Column:
        kept = F.regexp_replace(F.trim(F.upper(x)), r"[^a-zA-Z0-9\s,]", "")
        return F.trim(kept) if retrim else kept

    return F.array_remove(F.transform(parts, clean), "")


# Characters deleted from line-ups before splitting: right single quote, replacement char, apostrophe.
LINEUP_DELETED = "[\u2019\ufffd']"
# A separator word between performers: one white-space char, then vs / en / b2b, then white space.
# It needs no boundary after the word, so 'Mia Enders' splits into 'MIA' and 'DERS'.
LINEUP_SEPARATOR = r"(?i)\s(?:vs|en|b2b)\s*"
# Opt-in stricter form: the word (and an optional '.') must be followed by white space or the end.
LINEUP_SEPARATOR_WORD = r"(?i)\s(?:vs\.?|en|b2b)(?=\s|$)\s*"


def tokenize_names(c: Column, deleted: str = LINEUP_DELETED, separator: str = LINEUP_SEPARATOR) -> Column:
    """Line-up text -> ordered upper-case performer names.

    Delete ``deleted`` characters and bracketed notes (lazily, within a line), turn separator
    words into commas, upper-case, split on ',', trim spaces and drop empty names.
    """
    t = F.regexp_replace(c, deleted, "")
    t = F.regexp_replace(t, r"\(.*?\)", "")
    t = F.regexp_replace(t, separator, ", ")
    parts = F.split(F.upper(t), ",", -1)
    return F.array_remove(F.transform(parts, lambda x: F.trim(x)), "")


# A separator word as a whole word; ',' and '|-|' separate anywhere.
LINEUP_WHOLE_SEPARATOR = r"(?<=^|[ ,])(?:VS\.?|EN|B2B)(?=$|[ ,])"


def lineup_parts(c: Column, deleted: str = LINEUP_DELETED) -> Column:
    """Line-up text -> the upper-case texts between its separators, in order.

    Unlike in ``tokenize_names`` a separator word counts only as a whole word, and '|-|' separates too.
    """
    t = F.upper(F.regexp_replace(F.regexp_replace(c, deleted, ""), r"\(.*?\)", ""))
    t = F.replace(F.regexp_replace(t, r"[ \t\n\x0B\f\r]+", " "), F.lit("|-|"), F.lit(","))
    parts = F.split(F.regexp_replace(t, LINEUP_WHOLE_SEPARATOR, ","), ",", -1)
    return F.array_remove(F.transform(parts, lambda x: F.trim(x)), "")


def title_words(c: Column) -> Column:
    """Non-empty pieces of a name split on runs of spaces."""
    return F.array_remove(F.split(c, " +", -1), "")


def address_match_key(c: Column) -> Column:
    """Lower-case and drop every character that is not a Unicode letter or digit."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]", "")
