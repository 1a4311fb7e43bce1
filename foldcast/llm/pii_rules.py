"""PII candidate span extraction and the noisy labeling functions that vote on each candidate."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "account",
    "telephone",
    "ssn",
    "iban",
    "secret",
    "address",
    "name",
)
FOR, ABSTAIN, AGAINST = 1, 0, -1
CONTEXT_CHARACTERS, CONTEXT_WORDS = 48, 3

# Lookbehinds and possessive quantifiers keep matching linear-time on long runs without changing the matches.
EMAIL_PATTERN = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
)
NAME_PATTERN = re.compile(
    r"[A-ZÀ-ÖØ-Þ](?<!\w.)[a-zß-öø-ÿ]++(?: [A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++){1,3}\b"
)
NUMERIC_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "telephone": re.compile(
        r"(?<![\w.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
    ),
    "ssn": re.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "iban": re.compile(
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "secret": re.compile(
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+"
    ),
    "address": re.compile(r"[0-9](?<![\w.,-].)[0-9]{0,4}(?: [A-Z][a-z]++){2,3}\b"),
}
FORMAT_PATTERNS = {
    "email": re.compile(r".*\.[A-Za-z]{2,}"),
    "ip": re.compile(r"[0-9]{2,3}(\.[0-9]{1,3}){3}"),
    "card": re.compile(
        r"[0-9]{4}([ -]?)([0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
    ),
    "account": re.compile(r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
    "phone": re.compile(r"\+[0-9]{1,3}[ .-].*"),
    "telephone": re.compile(r"\(.*|.{3}([.-]).{3}\1.{4}"),
}


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers: common names and words in English, German, French and Spanish, and well-known prefixes.
GIVEN_NAMES = _word_set(
    "alice andreas antonio barbara carlos carmen charles daniel david elizabeth emily emma francisco françois hans"
    " isabel jacques james jane javier jean jennifer john jose josé juan julia jürgen klaus laura linda luis manuel"
    " maria marie mary maría michael michel monika nathalie olivia patricia paul peter philippe pierre richard robert"
    " sarah sophie stefan susan thomas ursula william wolfgang"
)
SURNAMES = _word_set(
    "anderson becker bernard brown davis dubois durand fernandez fischer garcia garcía gonzalez johnson jones lefebvre"
    " lopez martin martinez meyer miller moreau müller perez petit rodriguez sanchez schmidt schneider smith taylor"
    " wagner weber williams wilson"
)
STREET_TYPES = _word_set(
    "ave avenue blvd boulevard court drive lane place rd road square street terrace way"
)
NON_PERSON_WORDS = STREET_TYPES | _word_set(
    "agency airport bank bridge center city college company corporation county foundation general group hospital"
    " institute island license museum national park public river school states united university"
)
MAIL_PROVIDERS = (
    "@aol.",
    "@gmail.",
    "@gmx.",
    "@hotmail.",
    "@icloud.",
    "@outlook.",
    "@proton.",
    "@yahoo.",
)
ROLE_MAILBOXES = (
    "admin@",
    "contact@",
    "info@",
    "no-reply@",
    "noreply@",
    "sales@",
    "support@",
    "webmaster@",
)
PRIVATE_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")
CARD_ISSUER_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
TOLL_FREE_PREFIXES = ("800", "833", "844", "855", "866", "877", "888")

# Context keywords that precede a span: positive cues for each PII kind, and negative cues that suggest non-PII.
PAYMENT_CUES = _word_set(
    "account amex card carte credit cuenta debit karte konto mastercard tarjeta visa"
)
PHONE_CUES = _word_set(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
CUES = {
    "email": _word_set("contact correo courriel email mail mailto"),
    "ip": _word_set("address client host ip login visitor"),
    "card": PAYMENT_CUES,
    "phone": PHONE_CUES,
    "account": PAYMENT_CUES,
    "telephone": PHONE_CUES,
    "ssn": _word_set("security social ssn taxpayer"),
    "iban": PAYMENT_CUES | _word_set("iban transfer"),
    "secret": _word_set(
        "apikey auth bearer credential key passwd password secret token"
    ),
    "address": _word_set("address deliver lives living resides ship"),
    "name": _word_set(
        "dear dr frau herr madame monsieur mr mrs ms name patient regards señor señora signed"
    ),
}
NEGATIVE_CUES = _word_set(
    "barcode build checksum commit digest hash invoice isbn order release serial sha sku version"
)


class Candidate(NamedTuple):
    """A candidate PII span with its code point offsets (end exclusive), text and lowercased context words."""

    kind: str
    start: int
    end: int
    text: str
    before: list[str]
    after: list[str]

    @property
    def digits(self) -> str:
        return _extract_digits(self.text)


def find_candidates(text: str) -> list[Candidate]:
    """Return all candidate PII spans, sorted by start offset and then by kind.

    Candidates of the `BASE_KINDS` are validated leftmost matches that do not overlap within a kind. A card number
    that fails only the Luhn check becomes an ``account`` candidate. Non-base candidates that are fully contained in
    a base span are dropped.
    """
    candidates, base_end = [], 0
    for start, kind_index, end in sorted(
        (start, KINDS.index(kind), end)
        for kind, (start, end) in _find_pattern_matches(text)
    ):
        if kind_index < len(BASE_KINDS):
            base_end = max(base_end, end)
        elif end <= base_end:
            continue
        before = _context_words(text[max(0, start - CONTEXT_CHARACTERS) : start])[
            -CONTEXT_WORDS:
        ]
        after = _context_words(text[end : end + CONTEXT_CHARACTERS])[:1]
        candidates.append(
            Candidate(KINDS[kind_index], start, end, text[start:end], before, after)
        )
    return candidates


def _find_pattern_matches(text: str) -> Iterator[tuple[str, tuple[int, int]]]:
    yield from (("name", match.span()) for match in NAME_PATTERN.finditer(text))
    if "@" in text:
        yield from (("email", match.span()) for match in EMAIL_PATTERN.finditer(text))
    if any(digit in text for digit in "0123456789"):
        for kind, pattern in NUMERIC_PATTERNS.items():
            for match in pattern.finditer(text):
                if validated_kind := _validate_kind(kind, match[0]):
                    yield validated_kind, match.span()


def _validate_kind(kind: str, text: str) -> str | None:
    match kind:
        case "ip" if not all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in text.split(".")
        ):
            return None
        case "phone" if not 9 <= len(_extract_digits(text)) <= 15:
            return None
        case "card" if not 12 <= len(_extract_digits(text)) <= 19:
            return None
        case "card" if not _passes_luhn(_extract_digits(text)):
            return "account"
    return kind


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _context_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _to_vote(speaks_for: object = False, speaks_against: object = False) -> int:
    return AGAINST if speaks_against else FOR if speaks_for else ABSTAIN


def usual_layout(span: Candidate) -> int:
    """Vote for spans that match the standard format of their kind."""
    return _to_vote(
        span.kind in FORMAT_PATTERNS and FORMAT_PATTERNS[span.kind].fullmatch(span.text)
    )


def placeholder(span: Candidate) -> int:
    """Vote against placeholder values, detected as a repeated character or sequential digits."""
    return _to_vote(
        speaks_against=re.search(
            r"(\w)\1{6}|1234567", re.sub(r"[ .()-]", "", span.text)
        )
    )


def well_formed(span: Candidate) -> int:
    """Vote on validity: issued SSN ranges, check digits, and the entropy of secrets that cannot be hex digests."""
    match span.kind:
        case "ssn":
            return _to_vote(True, re.match(r"000|666|9|...-00|.*-0000", span.text))
        case "iban":
            rotated = (span.text[4:] + span.text[:4]).replace(" ", "")
            return _to_vote(
                True,
                int("".join(str(int(character, 36)) for character in rotated)) % 97
                != 1,
            )
        case "secret" if not re.fullmatch("[0-9A-Fa-f]+", span.text):
            probabilities = [
                count / len(span.text) for count in Counter(span.text).values()
            ]
            entropy = -sum(p * math.log2(p) for p in probabilities)
            return _to_vote(
                entropy > 3.2 and len(re.findall("[0-9]+", span.text)) >= 3,
                span.text.count("-") > 3,
            )
    return _to_vote(span.kind == "card")


def known_start(span: Candidate) -> int:
    """Vote on known prefixes: given names, card issuers, API keys, role mailboxes, private IPs and toll-free codes."""
    match span.kind:
        case "name":
            return _to_vote(GIVEN_NAMES.intersection(span.text.lower().split()[:-1]))
        case "card" | "account":
            return _to_vote(
                span.digits.startswith(CARD_ISSUER_PREFIXES)
                and len(span.digits) in (15, 16)
            )
        case "secret":
            return _to_vote(span.text.startswith(KEY_PREFIXES))
        case "email":
            return _to_vote(speaks_against=span.text.lower().startswith(ROLE_MAILBOXES))
        case "ip":
            return _to_vote(speaks_against=span.text.startswith(PRIVATE_NETWORKS))
    return _to_vote(
        speaks_against=span.kind == "telephone"
        and span.digits.startswith(TOLL_FREE_PREFIXES)
    )


def known_end(span: Candidate) -> int:
    """Vote on gazetteer matches: surnames, location and organization words, street types and email providers."""
    words = span.text.lower().split()
    match span.kind:
        case "name":
            return _to_vote(words[-1] in SURNAMES, NON_PERSON_WORDS.intersection(words))
        case "address":
            return _to_vote(STREET_TYPES.intersection(words[2:]))
    return _to_vote(
        span.kind == "email"
        and any(provider in words[0] for provider in MAIL_PROVIDERS)
    )


def cue(span: Candidate) -> int:
    """Vote for spans preceded by a context keyword for their kind."""
    return _to_vote(CUES[span.kind].intersection(span.before))


def counter_cue(span: Candidate) -> int:
    """Vote against spans preceded by a keyword that indicates a product, a release or a checksum."""
    has_negative_cue = span.kind not in (
        "email",
        "name",
        "address",
    ) and NEGATIVE_CUES.intersection(span.before[-2:])
    return _to_vote(speaks_against=has_negative_cue)


# Maps each labeling function to its prior accuracy.
LABELERS: dict[Callable[[Candidate], int], float] = {
    usual_layout: 0.75,
    placeholder: 0.95,
    well_formed: 0.8,
    known_start: 0.8,
    known_end: 0.85,
    cue: 0.9,
    counter_cue: 0.97,
}
