"""Regex recognizers for PII spans, and feature extraction for classifying candidate spans.

The patterns use possessive quantifiers and match only from the start of a character run. They run
in linear time and constant stack space, even on a megabyte of digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    greatest,
    isnotnull,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from cardlake.llm.spans import bind, prefix_scan

_CONTEXT_CHARS = 28

# Keywords indicating that the number or code that follows is not PII.
_NON_PII_KEYWORDS = (
    "order|invoice|tracking|parcel|isbn|sku|serial|part|item|ticket|ref|version|build|commit|sha"
    "|md5|checksum|digest|uuid|etag|timestamp|total|population|published|updated|page|figure|size"
)
# Access key prefixes of widely used services.
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|[sr]k[-_]|xox[abps]-|eyJ"


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_digits(value)), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _is_ip(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: octet.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$")
    )


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(13, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


class PiiRecognizer(NamedTuple):
    """A regex for one kind of PII. Texts that fail the cheaper `needs` prefilter are skipped.

    A recognizer with a `check` is rule-based: matches that pass it are always treated as PII. Other
    recognizers produce candidates, and `cues` matches keywords that often precede a true positive.
    """

    kind: str
    pattern: str
    needs: str = "[0-9]"
    check: Callable[[Column], Column] | None = None
    cues: str = ""


RULE_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        check=isnotnull,
    ),
    PiiRecognizer("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", check=_is_ip),
    PiiRecognizer("card", r"[0-9](?:[ -]?[0-9])++", check=_is_card),
    PiiRecognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", check=_is_phone),
)

_AT = r" ?[(\[]at[)\]] ?"
_DOT = r"(?: ?[(\[]dot[)\]] ?| dot )"
_PROPER_NOUN = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
# Titles and salutations in English, German, French and Spanish.
_TITLES = "Dear|Mrs?|Ms|Dr|Prof|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?"
# Street and house number formats for the same languages.
_STREETS = (
    rf"[0-9]{{1,5}}(?: {_PROPER_NOUN}){{1,3}} (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Way|Blvd)",
    r"\p{Lu}[\p{L}-]{2,40}(?:[Ss]tra(?:ß|ss)e|[Ss]tr\.|weg|platz|allee|gasse) [0-9]{1,4}[a-z]?",
    rf"[0-9]{{1,4}},? (?:rue|avenue|boulevard|chemin)(?: (?:des?|du|la)){{0,2}} {_PROPER_NOUN}",
    rf"(?:Calle|Avenida|Plaza|Paseo)(?: (?:del?|la|{_PROPER_NOUN})){{1,4}},? [0-9]{{1,4}}",
)

CANDIDATE_RECOGNIZERS = (
    PiiRecognizer(
        "spelled_email",
        rf"(?i)(?<![\w.+-])[\w.+-]++(?:{_AT}[\w-]++(?:(?:\.|{_DOT})[\w-]++)++"
        rf"| at [\w-]++(?:{_DOT}[\w-]++)++)",
        needs=r"(?i)[ (\[](?:dot[ )\]]|at[)\]])",
        cues="e?-?mail|contact|write|reach",
    ),
    PiiRecognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        cues="ip|host|client|address|from",
    ),
    PiiRecognizer(
        "account",
        r"\b(?:[0-9]{12,19}|[0-9]{4}(?:[ .-][0-9]{4,6}){2,3})\b",
        cues="card|visa|master|amex|account|acct|karte|konto|carte|tarjeta|cuenta",
    ),
    PiiRecognizer(
        "other_phone",
        r"(?<![\w+])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-])[0-9]{3,4}[ .-]"
        r"[0-9]{3,4}|0[1-9](?:[ .][0-9]{2}){4}|[0-9]{10,11})\b",
        cues="tel|phone|call|mobile|cell|fax|handy|portable",
    ),
    PiiRecognizer(
        "national_id",
        r"\b[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}\b",
        cues="ssn|social|tax|passport|insurance",
    ),
    PiiRecognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        cues="iban|bank|account|transfer|konto",
    ),
    PiiRecognizer(
        "birth_date",
        r"\b(?:[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4})\b",
        cues="born|birth|dob|geb|naissance|nacid|nacimiento",
    ),
    PiiRecognizer(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+",
        cues="token|secret|key|passw|bearer|auth|credential",
    ),
    PiiRecognizer(
        "street_address",
        rf"(?<![\p{{L}}0-9])(?:{'|'.join(_STREETS)})(?![\p{{L}}0-9])",
        cues="add?ress|live|ship|wohn|anschrift|habite|domicili|direcci",
    ),
    PiiRecognizer(
        "person_name",
        rf"(?<!\p{{L}})(?!(?:{_TITLES}) ){_PROPER_NOUN}(?: {_PROPER_NOUN}){{1,2}}",
        needs=r" (?<=\p{Ll} )\p{Lu}\p{Ll}",
        cues=rf"(?:{_TITLES}|name(?: is)?|nom|nombre|signed|regards|sincerely)[.,:]?\s*$",
    ),
)

PII_KINDS = tuple(
    recognizer.kind for recognizer in RULE_RECOGNIZERS + CANDIDATE_RECOGNIZERS
)


def find_matches(text: Column, recognizer: PiiRecognizer) -> Column:
    """Return leftmost non-overlapping matches with their kind, offsets, value and context."""

    def locate_matches(parts: Column) -> Column:
        def build_match_structs(end_offsets: Column) -> Column:
            return transform(
                parts.found,
                lambda value, i: struct(
                    lit(recognizer.kind).alias("kind"),
                    (end_offsets[i + 1] - F.length(value)).alias("start"),
                    end_offsets[i + 1].alias("end"),
                    value.alias("value"),
                    right(parts.gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                    left(parts.gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
                ),
            )

        lengths = transform(
            parts.found, lambda value, i: F.length(parts.gaps[i]) + F.length(value)
        )
        return bind(
            prefix_scan(lengths, lambda acc, length: acc + length), build_match_structs
        )

    def with_gaps(matched_values: Column) -> Column:
        gaps = when(size(matched_values) > 0, split(text, recognizer.pattern))
        return bind(
            struct(matched_values.alias("found"), gaps.alias("gaps")), locate_matches
        )

    matches = bind(regexp_extract_all(text, lit(recognizer.pattern), 0), with_gaps)
    return (
        F.filter(matches, lambda match: recognizer.check(match.value))
        if recognizer.check
        else matches
    )


def find_all_matches(text: Column, recognizers: tuple[PiiRecognizer, ...]) -> Column:
    """Return the possibly overlapping matches of all recognizers. Null text has no matches."""
    groups = []
    for prefilter in dict.fromkeys(recognizer.needs for recognizer in recognizers):
        matches = (
            find_matches(text, recognizer)
            for recognizer in recognizers
            if recognizer.needs == prefilter
        )
        groups.append(when(text.rlike(prefilter), concat(*matches)).otherwise(array()))
    return concat(*groups)


def features(candidate: Column) -> Column:
    """Build the tree classifier's feature vector from a candidate's kind, format and context."""
    value = candidate.value
    before = candidate.before
    after = candidate.after

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(f"(?i)(?<![a-z])(?:{cues})")

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    kind_features = [
        candidate.kind == recognizer.kind for recognizer in CANDIDATE_RECOGNIZERS
    ]
    format_features = [
        F.length(value),
        count_matches("[0-9]"),
        count_matches("[A-Za-z0-9]++"),
        _passes_luhn(value),
        value.rlike(r"^[+0]|[(\[]"),
        value.rlike("[-/]"),
        value.rlike("^[0-9A-Fa-f-]++$"),
        value.rlike(f"^(?:{_KEY_PREFIXES})"),
        value.rlike("(?i)[^a-z](?:com|org|net|edu|gov|[a-z]{2})$"),
    ]
    context_features = [
        greatest(
            *(
                is_kind & is_preceded_by(recognizer.cues)
                for is_kind, recognizer in zip(kind_features, CANDIDATE_RECOGNIZERS)
            )
        ),
        is_preceded_by(f"(?:{_NON_PII_KEYWORDS})(?![a-z])"),
        before.rlike("[=:] ?[\"']?$"),
        before.rlike("[$€£/]$|[0-9][.,-]$") | after.rlike("^[.,-][0-9]"),
    ]
    return array(
        *(
            feature.cast("double")
            for feature in kind_features + format_features + context_features
        )
    )
