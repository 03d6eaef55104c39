"""Map free-text locations to a country label."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.text import literal_pattern

Keywords = Mapping[str, Sequence[str]]

# Lowercase keywords for each country label, in match priority order.
COUNTRY_KEYWORDS: Keywords = {
    "USA": ("united states", "us", "usa", "u.s."),
    "UK": ("united kingdom", "uk"),
    "Remote": ("remote",),
}

# Postal abbreviations for the 50 US states, ordered by state name, plus the District of Columbia.
US_STATE_CODES = """
    AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO
    MT NE NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC
""".split()


def join_place_names(places: Column) -> Column:
    """Join the non-null names in an array of ``struct<name>`` with commas; return ``''`` if there are none."""
    return F.concat_ws(", ", places["name"])


def country_of(place: Column, keywords: Keywords = COUNTRY_KEYWORDS) -> Column:
    """Infer a location's country by keyword, falling back to state code, then the last comma-separated segment.

    Matching is by substring, so ``Sydney, Australia`` maps to ``USA``. Use
    :func:`matched_inside_word` to detect these cases and override ``keywords`` to correct them.
    """
    state_country = F.when(_has_state_code(place), F.lit("USA"))
    return F.coalesce(
        _keyword_country(place, keywords),
        state_country,
        F.substring_index(place, ", ", -1),
    )


def country_match_rule(place: Column, keywords: Keywords = COUNTRY_KEYWORDS) -> Column:
    """Return the rule that determined the country: ``keyword``, ``state`` or ``segment``."""
    return (
        F.when(_keyword_country(place, keywords).isNotNull(), "keyword")
        .when(_has_state_code(place), "state")
        .otherwise("segment")
    )


def matched_inside_word(place: Column, keywords: Keywords = COUNTRY_KEYWORDS) -> Column:
    """Check whether the keywords or state codes that determined the country occur only inside longer words."""
    lower_place = F.lower(place)
    partial_keyword_matches = [
        F.when(
            lower_place.rlike(_alternation_pattern(terms)),
            ~lower_place.rlike(_whole_word_pattern(terms)),
        )
        for terms in keywords.values()
    ]
    partial_state_match = _has_state_code(place) & ~place.rlike(
        _whole_word_pattern(US_STATE_CODES)
    )
    return F.coalesce(*partial_keyword_matches, partial_state_match)


def _keyword_country(place: Column, keywords: Keywords) -> Column:
    lower_place = F.lower(place)
    matches = [
        F.when(lower_place.rlike(_alternation_pattern(terms)), country)
        for country, terms in keywords.items()
    ]
    return F.coalesce(*matches, F.lit(None).cast("string"))


def _has_state_code(place: Column) -> Column:
    # The lookahead avoids trying all 51 alternatives unless the next two characters are uppercase letters.
    return place.rlike("(?=[A-Z]{2})" + _alternation_pattern(US_STATE_CODES))


def _alternation_pattern(terms: Iterable[str]) -> str:
    return "(?:" + "|".join(map(literal_pattern, terms)) + ")"


def _whole_word_pattern(terms: Iterable[str]) -> str:
    return f"(?<![A-Za-z]){_alternation_pattern(terms)}(?![A-Za-z])"
