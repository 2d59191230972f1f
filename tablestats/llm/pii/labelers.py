"""Candidate PII spans, and the regex, gazetteer and context labelers that vote on them.

Patterns use possessive quantifiers and start at the boundary of a character run. This prevents Java's regex engine from
recursing or rescanning on very long runs, without changing the matches.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
)

from tablestats.llm.expressions import all_matches, let, prefix_scan, total

CONTEXT_CHARS = 40

# Gazetteers: common given names, organization and place terms, top-level domains, calling codes and street suffixes.
GIVEN_NAMES = """
    Alice Ana Andrea Andreas Anna Anne Antonio Barbara Bob Carlos Carmen Catherine Charles Claire Daniel David Elena
    Elizabeth Emily Emma Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan
    Julia Jürgen Karen Klaus Laura Linda Lisa Luis Manuel Maria María Marie Mark Martin Mary Michael Michel Monika
    Nathalie Nicolas Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas William
"""
IMPERSONAL_WORDS = """
    Agreement Avenue Bank City Commons Company Corporation Department Foundation General Inc Institute International
    Kingdom Licence License National Public River Road Software States Street The United University Version
"""
TOP_LEVEL_DOMAINS = "com org net edu gov io info de fr es uk ch at be nl it ca mx"
CALLING_CODES = "1 31 32 33 34 39 41 43 44 49 52 54 55 57 61 81 86 91"
STREET_WORDS = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Place Square Way"
)

# Context cues: words that typically precede PII, and words that typically precede non-PII numbers.
EMAIL_CUES = "email mail contact write courriel correo"
CARD_CUES = "card visa mastercard amex credit debit karte carte tarjeta"
NAME_CUES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora Dear Name Contact Patient Signed Regards"
PHONE_CUES = "phone telephone tel mobile cell call fax telefon téléphone teléfono"
IMPERSONAL_CUES = "version release build section chapter isbn order invoice serial sku part model ticket"

_MONTH_NAMES = "January February March April May June July August September October November December"
_ISSUED_CARD = "^(?:4[0-9]|5[1-5]|3[47]|60|65).{12,21}$"
_CAPITALIZED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"
_NAME_PART = rf"{_CAPITALIZED}(?<!{'|'.join(NAME_CUES.split())})"


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = total(transform(all_matches(reverse(value), "[0-9]"), luhn_term))
    return length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return (
            remainder * when(char < "A", 10).otherwise(100)
            + conv(char, 36, 10).cast("int")
        ) % 97

    rotated = concat(substr(value, lit(5)), F.left(value, lit(4)))
    return aggregate(all_matches(rotated, "[0-9A-Z]"), lit(0), update_mod97) == 1


@dataclass(frozen=True)
class PiiKind:
    """A PII entity type: the regex that extracts candidate spans and the rules each labeler applies to them."""

    name: str
    pattern: str
    cues: str
    """Context words that produce a positive vote when they directly precede a span."""
    valid: Callable[[Column], Column] | None = None
    """A checksum or range check."""
    usual_form: str | None = None
    listed: str | None = None
    """Regex of gazetteer entries that produce a positive vote."""
    unlisted: str | None = None
    """Regex of gazetteer entries that produce a negative vote."""
    base: bool = False
    """Whether valid spans are reported regardless of the classifier score."""
    needs: str = ""
    """Substring required for the pattern to match, used as a prefilter to skip the regex on most documents."""


KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=EMAIL_CUES,
        usual_form=r"^[A-Za-z0-9][^@]{0,63}@.{1,250}\.[A-Za-z]{2,24}$",
        listed=rf"(?i)\.{_regex_alternation(TOP_LEVEL_DOMAINS)}$",
        unlisted=r"(?i)^no-?reply@|\.(?:png|jpg|gif|svg)$",
        base=True,
        needs="@",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        cues="ip address host server client login",
        valid=_is_ipv4_address,
        usual_form=r"^[12]?[0-9]{1,2}(?:\.[12]?[0-9]{1,2}){3}$",
        unlisted=r"^(?:0|127|255)\.",
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        cues=CARD_CUES,
        valid=_is_card,
        usual_form=r"^[0-9]{4}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{5})$",
        listed=_ISSUED_CARD,
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        cues=PHONE_CUES,
        valid=lambda value: length(_extract_digits(value)).between(10, 15),
        usual_form=r"^\+[1-9][0-9]{0,14}+(?:[ .-]?\(?[0-9]{1,10}+\)?){0,6}$",
        listed=rf"^\+{_regex_alternation(CALLING_CODES)}.{{8}}",
        base=True,
        needs="+",
    ),
    PiiKind(
        "card_among_numbers",
        r"[0-9](?<![0-9.-].)[0-9]{3}(?:[0-9]{11,12}|(?:-[0-9]{4}){3}|(?: [0-9]{4}){3})(?![0-9])",
        cues=CARD_CUES,
        valid=_is_card,
        listed=_ISSUED_CARD,
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![0-9+(].)[0-9]{2,4}+\)?[ ./-][0-9]{3,4}+[ .-]?[0-9]{3,4}+(?![.-]?[0-9])",
        cues=PHONE_CUES,
        usual_form=r"^(?:\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$|^0[1-9]",
        listed=r"^\([2-9][0-9]{2}\)",
        unlisted=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        cues="ssn security taxpayer",
        usual_form=r"^(?!000|666|9)...-(?!00)..-(?!0000)",
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?",
        cues="iban account konto compte cuenta",
        valid=_is_iban,
        listed="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PT)",
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.-])[\w.-]++ ?\[at\] ?[\w-]++(?:(?:\.| ?\[dot\] ?)[\w-]++)++",
        cues=EMAIL_CUES,
        usual_form=r"[A-Za-z]{2}$",
        listed=rf"(?i)\b{_regex_alternation(TOP_LEVEL_DOMAINS)}$",
        needs="[at]",
    ),
    PiiKind(
        "address",
        rf"[0-9](?<![0-9.-].)[0-9]{{0,4}}+(?: {_CAPITALIZED}){{2,4}}+",
        cues="address lives live living resides ship deliver adresse dirección",
        listed=rf" {_regex_alternation(STREET_WORDS)}\b",
        unlisted=rf" {_regex_alternation(_MONTH_NAMES)}\b",
    ),
    PiiKind(
        "name",
        rf"{_NAME_PART}(?: [A-Z]\.)?(?: {_NAME_PART}){{1,2}}+",
        cues=NAME_CUES,
        listed=rf"(?:^| ){_regex_alternation(GIVEN_NAMES)} ",
        unlisted=rf"\b{_regex_alternation(IMPERSONAL_WORDS)}\b",
    ),
)


@dataclass(frozen=True)
class Mention:
    """A candidate span's text and its context, which stops at the neighboring spans of the same kind."""

    kind: PiiKind
    value: Column
    before: Column
    after: Column

    def has(self, pattern: str | None) -> Column:
        return self.value.rlike(pattern) if pattern else lit(False)

    def follows(self, cues: str) -> Column:
        """Return whether a cue word precedes the span, with at most two linking words in between."""
        return self.before.rlike(
            rf"(?iU)\b{_regex_alternation(cues)}(?:\W+(?:is|at|on|to|me|us|no|number)){{0,2}}\W*$"
        )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _binary_vote(condition: Column) -> Column:
    return when(condition, 1).otherwise(-1)


# Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain).
LABELERS: dict[str, Callable[[Mention], Column]] = {
    "regex_form": lambda m: (
        _binary_vote(m.has(m.kind.usual_form)) if m.kind.usual_form else lit(0)
    ),
    "regex_validity": lambda m: (
        _binary_vote(m.kind.valid(m.value)) if m.kind.valid else lit(0)
    ),
    "gazetteer": lambda m: _vote(m.has(m.kind.listed), m.has(m.kind.unlisted)),
    "context_cue": lambda m: _vote(m.follows(m.kind.cues), m.follows(IMPERSONAL_CUES)),
    "context_edge": lambda m: _vote(
        lit(False), m.before.rlike(r"[\p{L}0-9_]\z") | m.after.rlike(r"^[\p{L}0-9_]")
    ),
}

# Classifier features in addition to the votes. No labeler votes on these.
TRAITS: dict[str, Callable[[Mention], Column]] = {
    "long": lambda m: length(m.value) >= 10,
    "grouped": lambda m: m.has("[ -]"),
    "after_colon": lambda m: m.before.rlike(r"[:=] *\z"),
}


def candidates(text: Column, kind: PiiKind) -> Column:
    """Return a kind's leftmost non-overlapping matches as structs of `start`, `end`, `base`, `votes` and `traits`.

    Spark does not expose match offsets, so they are computed as cumulative sums of the match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(value: Column, index: Column) -> Column:
            before = substr(gaps[index], lit(-CONTEXT_CHARS))
            after = substring(gaps[index + 1], 1, 1)
            mention = Mention(kind, value, before, after)
            return struct(
                (ends[index] - length(value)).alias("start"),
                ends[index].alias("end"),
                (
                    kind.valid(value) if kind.base and kind.valid else lit(kind.base)
                ).alias("base"),
                array(*(labeler(mention) for labeler in LABELERS.values())).alias(
                    "votes"
                ),
                array(*(trait(mention).cast("int") for trait in TRAITS.values())).alias(
                    "traits"
                ),
            )

        return transform(matches, build_span)

    def locate_spans(matches: Column, gaps: Column) -> Column:
        lengths = transform(
            matches, lambda value, index: length(gaps[index]) + length(value)
        )
        return let(
            prefix_scan(lengths, lambda left, right: left + right),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def matches_to_spans(matches: Column) -> Column:
        return let(
            when(size(matches) > 0, split(text, kind.pattern)),
            lambda gaps: locate_spans(matches, gaps),
        )

    return let(
        all_matches(when(text.contains(kind.needs), text).otherwise(""), kind.pattern),
        matches_to_spans,
    )
