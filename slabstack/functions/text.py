"""Title and card-name normalisation, number and grade extraction, non-card screening.

Every function returns a native Spark ``Column`` so the work stays inside whole-stage
codegen. Java regex classes are spelled out (``\\p{L}``, ``\\p{N}``) because Java's ``\\w``
is ASCII-only while titles carry accents, emoji and non-Latin digits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character that is not a letter, a digit of any script or an underscore.
NON_WORD = r"[^\p{L}\p{N}_]"

# Descriptor words dropped from card names before matching, as whole space-bounded words.
DESCRIPTOR_WORDS = ("ex", "gx", "v", "vmax", "vstar", "promo", "alt", "art", "lvx", "gold foil")
DESCRIPTOR = r"(?<![^ ])(?:" + "|".join(DESCRIPTOR_WORDS) + r")(?![^ ])"

# A card number such as 4/102 in a raw title: 1-3 decimal digits each side, no word
# character touching either end.
CARD_NUMBER = r"(?:^|[^\p{L}\p{N}_])(\p{Nd}{1,3}/\p{Nd}{1,3})(?:$|[^\p{L}\p{N}_])"

# A PSA grade in a normalised title: "psa", optional space, 1-2 ASCII digits.
GRADE = r"(?:^| )psa ?([0-9]{1,2})(?: |$)"

# Words that mark a listing as something other than a real card, tested as plain
# substrings of the normalised title (hyphenated spellings cannot survive normalisation).
NON_CARD_KEYWORDS = (
    "proxy", "fan art", "fanart", "fan made", "fanmade", "custom", "fake", "unofficial",
    "replica", "reprint", "sticker", "poster", "print", "display", "art case",
    "artwork case", "gold foil", "goldfoil", "custom foil", "rainbow foil", "orange foil",
)

# Colour words that, followed by "foil", mark a novelty foil card.
FOIL_COLOURS = ("gold", "silver", "orange", "blue", "red", "green", "pink", "purple", "rainbow")
FOIL = r"(?:^| )(?:" + "|".join(FOIL_COLOURS) + r") ?foil(?: |$)"

# Label used for the colour-foil rule in keyword audits.
FOIL_RULE_LABEL = "colour foil"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Lower-case, turn every non-word character into a space, collapse spaces, trim.

    Accents and ``_`` are kept. Used for listing titles and set names; idempotent.
    """
    spaced = F.regexp_replace(F.lower(_col(c)), NON_WORD + "+", " ")
    return F.trim(spaced)


def base_card_name(c: Column | str) -> Column:
    """Card name reduced to the words a seller would type.

    Lower-case, punctuation to spaces, descriptor words removed, every ``δ`` deleted,
    spaces collapsed, trimmed: ``Drakon VMAX δ`` gives ``drakon``.
    """
    spaced = F.regexp_replace(F.lower(_col(c)), NON_WORD, " ")
    no_descriptor = F.regexp_replace(spaced, DESCRIPTOR, "")
    no_delta = F.regexp_replace(no_descriptor, "δ", "")
    return F.trim(F.regexp_replace(no_delta, " +", " "))


def extract_card_number(raw_title: Column | str) -> Column:
    """First ``n/m`` card number in a raw title, or null."""
    return F.nullif(F.regexp_extract(_col(raw_title), CARD_NUMBER, 1), F.lit(""))


def extract_grade(title_normalized: Column | str) -> Column:
    """First PSA grade (0-99) of a normalised title as an int, or null."""
    return F.nullif(F.regexp_extract(_col(title_normalized), GRADE, 1), F.lit("")).cast("int")


def keyword_hit(title_normalized: Column | str, keyword: str) -> Column:
    """True when the normalised title contains ``keyword`` as a plain substring."""
    return F.instr(_col(title_normalized), keyword) > 0


def foil_hit(title_normalized: Column | str) -> Column:
    """True when a colour word followed by ``foil`` ends a word of the title."""
    return _col(title_normalized).rlike(FOIL)


def is_non_card(title_normalized: Column | str) -> Column:
    """True for proxies, fan art, stickers, novelty foils and other non-card listings.

    Equivalent to any :func:`keyword_hit` or :func:`foil_hit`. Plain substring tests take a
    fraction of the time of one regex over all words; the colour rule only sees titles with foil.
    The title is named once, so a filter on the result does not normalise it again for each word.
    """
    def hit(title: Column) -> Column:
        words = [F.contains(title, F.lit(keyword)) for keyword in NON_CARD_KEYWORDS]
        return reduce(Column.__or__, words, F.contains(title, F.lit("foil")) & foil_hit(title))

    return F.exists(F.array(_col(title_normalized)), hit)


def sql_like_contains(text: Column, term: Column) -> Column:
    """``text LIKE '%' || term || '%'`` where only ``%`` and ``_`` of the term are wildcards.

    A backslash in the term is a literal character, so it is doubled before Spark's
    default escape character sees it.
    """
    escaped = F.replace(term, F.lit("\\"), F.lit("\\\\"))
    return F.like(text, F.concat(F.lit("%"), escaped, F.lit("%")))
