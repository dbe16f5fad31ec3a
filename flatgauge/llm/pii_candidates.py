"""Generate candidate PII spans and extract their features.

Everything is a column expression on a single text. The patterns are possessive or anchored at the start of a run, so
they take linear time and constant stack depth regardless of the length of the text or of a run of digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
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
    translate,
    when,
)

from flatgauge.llm.spans import bind, prefix_scan

KINDS = ("email", "ip", "card", "phone", "secret")
CONTEXT_CHARS = 32


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def luhn_checksum(digits: Column) -> Column:
    """Return the Luhn checksum of a digit string, modulo 10. The result is 0 for a valid number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 1, translate(digit, "123456789", "246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _is_card(match: Column) -> Column:
    return bind(
        _extract_digits(match),
        lambda digits: F.length(digits).between(13, 19) & (luhn_checksum(digits) == 0),
    )


def _is_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


class CandidateGenerator(NamedTuple):
    kind: str
    pattern: str
    # Predicate for matches that count as PII regardless of model score. Set only on base generators.
    certain: Callable[[Column], Column] | None = None


_NAME = r"[\p{L}\p{N}._%+-]"
_HOST = r"[\p{L}\p{N}-]"
_SPELLED_AT = r" ?[\[(](?i:at)[\])] ?"
_SPELLED_DOT = r" ?[\[(](?i:dot)[\])] ?"
_COUNTRY_CODE = r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?"
# Access key prefixes of some widely used services.
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abp]-|[sr]k_live_)"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: match.isNotNull(),
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        rf"(?<!{_NAME}){_NAME}++(?:@|{_SPELLED_AT}){_HOST}++(?:(?:\.|{_SPELLED_DOT}){_HOST}++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?)(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        rf"{_COUNTRY_CODE}(?:\([0-9]{{3}}\)|[0-9]{{3}})[ .-]?[0-9]{{3}}[ .-]?[0-9]{{4}}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        rf"{_COUNTRY_CODE}(?:\([0-9]{{1,5}}\) ?)?[0-9]{{1,5}}(?:[ ./-][0-9]{{2,8}}){{1,4}}(?![0-9])",
    ),
    CandidateGenerator(
        "secret", rf"(?<![\w+/-])(?={_KEY_PREFIX}|[A-Za-z_+/-]*+[0-9])[\w+/-]{{12,}}+"
    ),
    CandidateGenerator(
        "secret", r"""(?<=[=:] ?["']?)(?:[.,;!?)]*+[^\s"'.,;!?)]){6,}+"""
    ),
)
# Every generator requires one of these, so a single cheap scan rules out most prose.
_PREFILTER_PATTERN = r"[0-9@=:(\[_-]|A(?:KIA|SIA|Iza)"

# Keywords that precede each kind of PII, and keywords that precede other numbers and codes.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "address", "ping"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "secret": (
        "password",
        "passwd",
        "token",
        "secret",
        "key",
        "bearer",
        "passwort",
        "mot de passe",
        "contraseña",
    ),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "isbn",
        "version",
        "release",
        "build",
        "commit",
        "checksum",
        "sha",
        "id",
        "serial",
    ),
    *(
        "total",
        "price",
        "date",
        "time",
        "page",
        "section",
        "file",
        "name",
        "size",
        "reference",
        "tracking",
    ),
)


def _build_context_pattern(keywords: tuple[str, ...]) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?: (?:is|at|no|number))?[^\p{{L}}\p{{N}}]{{0,5}}$"


def features(kind: Column, match: Column, before: Column, after: Column) -> Column:
    """Build a candidate's feature vector: an array of doubles describing its kind, format and context."""
    length = F.length(match)

    def count_chars(pattern: str) -> Column:
        return length - F.length(regexp_replace(match, pattern, ""))

    has_context_keyword = coalesce(
        *(
            when(
                kind == name,
                before.rlike(_build_context_pattern(CONTEXT_KEYWORDS[name])),
            )
            for name in KINDS
        )
    )
    values = [
        *(kind == name for name in KINDS),
        length,
        *map(count_chars, ("[0-9]", "[A-Z]", "[g-zG-Z]", " ", "-", r"\.", ":", "/")),
        regexp_count(match, lit("[0-9]+|[a-z]+|[A-Z]+")) / length,
        _is_card(match),
        match.rlike(r"^\+"),
        match.rlike("^0"),
        match.rlike("^[3-6]"),
        match.rlike(r"\([0-9]+\)"),
        match.rlike(r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"),
        match.rlike(r"^(?:19|20)[0-9]{2}[./-]|[./-](?:19|20)[0-9]{2}$"),
        match.rlike(f"^{_KEY_PREFIX}"),
        match.contains("::"),
        has_context_keyword,
        before.rlike(_build_context_pattern(NON_PII_KEYWORDS)),
        before.rlike(r"""[=:] ?["']?$"""),
        before.rlike(r"(?:[\p{L}\p{N}+]|[\w)][./:-]|[0-9]\) )$"),
        before.rlike(r"\+[0-9]{1,3} $"),
        after.rlike(r"^(?:[\p{L}\p{N}@]|[./:-]\w)"),
    ]
    return array(*(value.cast("double") for value in values))


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return the leftmost non-overlapping matches, with offsets derived from the lengths of the gaps between them."""

    def locate_matches(matches_and_gaps: Column) -> Column:
        matches = matches_and_gaps["matches"]
        gaps = matches_and_gaps["gaps"]

        def build_candidate(end: Column, i: Column) -> Column:
            return struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                lit(generator.kind).alias("kind"),
                (
                    generator.certain(matches[i]) if generator.certain else lit(False)
                ).alias("base"),
                matches[i].alias("match"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(
            prefix_scan(segment_lengths, lambda a, b: a + b), build_candidate
        )

    def split_and_locate(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, generator.pattern))
        return bind(
            struct(matches.alias("matches"), gaps.alias("gaps")), locate_matches
        )

    return bind(regexp_extract_all(text, lit(generator.pattern), 0), split_and_locate)


def find_candidate_spans(text: Column) -> Column:
    """Return the candidate spans (start, end, kind, base, features) from all generators.

    Offsets are in code points, and spans may overlap. Null text returns an empty array.
    """

    def with_features(candidate: Column) -> Column:
        vector = features(
            *(candidate[name] for name in ("kind", "match", "before", "after"))
        )
        return struct(
            *(candidate[name].alias(name) for name in ("start", "end", "kind", "base")),
            vector.alias("features"),
        )

    candidates = bind(
        text,
        lambda bound_text: concat(
            *(
                _find_matches(bound_text, generator)
                for generator in CANDIDATE_GENERATORS
            )
        ),
    )
    return when(
        text.rlike(_PREFILTER_PATTERN), transform(candidates, with_features)
    ).otherwise(array())
