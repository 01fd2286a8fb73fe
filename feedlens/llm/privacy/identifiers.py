"""Direct identifiers: protected entities that can be detected by pattern matching."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.llm.arrays import bind
from feedlens.llm.privacy.spans import find_spans


class Identifier(NamedTuple):
    """A ``kind`` of protected entity, matched by a Java regex ``pattern`` and checked by ``valid``.

    Matches with the same ``canonical`` form are the same entity. ``cue`` is an optional substring
    present in every match, used as a prefilter to skip texts that do not contain it.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = F.isnotnull
    canonical: Callable[[Column], Column] = F.lower
    cue: str = ""

    def spans(self, text: Column) -> Column:
        """Return matching spans with ``kind`` and ``entity``. Invalid matches are not retried."""
        valid_matches = F.filter(
            find_spans(text, self.pattern), lambda match: self.valid(match["value"])
        )
        return F.transform(
            F.when(text.contains(self.cue), valid_matches).otherwise(F.array()),
            lambda match: F.struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                F.lit(self.kind).alias("kind"),
                F.concat(F.lit(f"{self.kind}:"), self.canonical(match["value"])).alias(
                    "entity"
                ),
            ),
        )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_card_number(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.length(digits).between(16, 19) & (checksum % 10 == 0)

    return bind(_extract_digits(value), is_valid_card_number)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


def _is_overlong_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)) > 15


def _has_embedded_card(value: Column) -> Column:
    card_pattern = r"\b(?:[0-9]{16,19}|[0-9]{4}(?:[ -][0-9]{4}){3})\b"
    return ~_is_card(value) & F.exists(
        F.regexp_extract_all(value, F.lit(card_pattern), 0), _is_card
    )


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"

# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
EMAIL = Identifier(
    "email",
    rf"(?:(?<!{_LOCAL_PART_CHAR})|\G){_LOCAL_PART_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
    cue="@",
)
IP = Identifier("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address)
CARD = Identifier("card", r"[0-9](?:[ -]?[0-9]){15,}+", _is_card, _extract_digits)
PHONE = Identifier(
    "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits, cue="+"
)
WELL_FORMED_IDENTIFIERS = (EMAIL, IP, CARD, PHONE)

# A card or phone number matched together with an adjacent number fails validation, but is still
# personal data.
NUMBER_KIND = "number"
IDENTIFIERS = (
    *WELL_FORMED_IDENTIFIERS,
    CARD._replace(kind=NUMBER_KIND, valid=_has_embedded_card),
    PHONE._replace(kind=NUMBER_KIND, valid=_is_overlong_phone),
)


def identifier_spans(
    text: Column, identifiers: Sequence[Identifier] = IDENTIFIERS
) -> Column:
    """Return identifier spans in a non-null text, sorted by start. Different kinds may overlap."""
    return F.sort_array(
        F.concat(*(identifier.spans(text) for identifier in identifiers))
    )
