"""Parsers that expand an anchor match into a validated PII span.

Each parser takes the text and an :class:`Anchor` and yields the spans it consumed. A span that
fails validation has ``kind=None`` and is neither reported nor rescanned.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Anchor(NamedTuple):
    """Offsets of an anchor match. Its parser has already consumed the text before ``floor``."""

    start: int
    end: int
    floor: int


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str | None
    start: int
    end: int


Parser = Callable[[str, Anchor], Iterator[Span]]

# Access key prefixes of widely used services, mapped to a regex for the rest of the key.
ACCESS_KEY_PATTERNS = {
    "AIza": r"[\w-]{35}",
    "AKIA": r"[A-Z0-9]{16}",
    "gho_": r"[A-Za-z0-9]{36}",
    "ghp_": r"[A-Za-z0-9]{36}",
    "ghs_": r"[A-Za-z0-9]{36}",
    "github_pat_": r"\w{82}",
    "glpat-": r"[\w-]{20,}+",
    "sk_live_": r"[A-Za-z0-9]{24,}+",
    "xoxb-": r"[\w-]{20,}+",
    "xoxp-": r"[\w-]{20,}+",
}

# IBAN lengths for European countries. IBANs from these countries are detected without a keyword.
_IBAN_COUNTRIES = """
    AT:20 BE:16 BG:22 CH:21 CY:28 CZ:24 DE:22 DK:18 EE:20 ES:24 FI:18 FR:27 GB:22 GR:27 HR:21 HU:28
    IE:22 IS:26 IT:27 LI:21 LT:20 LU:20 LV:21 MT:31 NL:18 NO:15 PL:28 PT:25 RO:24 SE:24 SI:19 SK:24
"""
IBAN_LENGTHS = {entry[:2]: int(entry[3:]) for entry in _IBAN_COUNTRIES.split()}

_ALPHANUMERIC = string.ascii_letters + string.digits
_EMAIL_LOCAL_CHARS = frozenset(_ALPHANUMERIC + "._%+-")
_DIGITS = frozenset(string.digits)
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_MAX_LOOKBACK = 64

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_SPELLED_DOMAIN = re.compile(
    r"(?ai) ?[a-z0-9-]++(?:(?:\.| ?[\[({]dot[\])}] ?)[a-z0-9-]++)++"
)
_IPV4_REST = re.compile(r"(?:\.[0-9]++){3}")
_IPV6_REST = re.compile(r"[0-9A-Fa-f:]*+(?:\.[0-9]++)*+")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_CARD_IN_RUN = re.compile(
    r"(?<![0-9])(?:[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
)
_PHONE_RUN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NATIONAL_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
_PHONE_IN_RUN = re.compile(rf"\+[0-9]{{1,3}}[ .-]?{_NATIONAL_PHONE}")
_URL_CREDENTIALS = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@)")
_ASSIGNED_VALUE = re.compile(r"""["']? {0,3}[:=] {0,3}(["']?)([^\s"',;&]++)""")
_ACCESS_KEY = re.compile(
    rf"(?a)(?:{'|'.join(map(''.join, ACCESS_KEY_PATTERNS.items()))})(?![\w-])"
)
_BEARER_TOKEN = re.compile(r"(?a)[\w~+/-]++(?:\.[\w~+/-]++)*+=*+")
_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_TRUNCATED_KEY = r"(?:\s*+[A-Za-z0-9+/=]{40,}+)++"
_PRIVATE_KEY = re.compile(
    rf"-----BEGIN {_KEY_LABEL}(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})"
)
_BARE_IBAN = re.compile(r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_STREET_ADDRESS_PREFIX = re.compile(
    r"(?<![\w.-])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][a-z]+|[0-9]+[a-z]{2})){1,3}\Z"
)
_KEYWORD_SEPARATOR = r"(?ai)(?: ?(?:number|no|nr|id)\b)?[ .:#=]{0,4}(?:is )?"


def email(text: str, anchor: Anchor) -> Iterator[Span]:
    """Parse an email address: a local part before the at-sign and a dotted domain after it."""
    domain = _DOMAIN.match(text, anchor.end)
    if (
        domain
        and (
            start := _find_run_start(
                text, anchor.start, anchor.floor, _EMAIL_LOCAL_CHARS
            )
        )
        < anchor.start
    ):
        yield Span("email", start, domain.end())


def spelled_email(text: str, anchor: Anchor) -> Iterator[Span]:
    """Parse an obfuscated email address such as ``name [at] example [dot] org``."""
    end = anchor.start - text.endswith(" ", 0, anchor.start)
    domain = _SPELLED_DOMAIN.match(text, anchor.end)
    if (
        domain
        and (start := _find_run_start(text, end, anchor.floor, _EMAIL_LOCAL_CHARS))
        < end
    ):
        yield Span("spelled_email", start, domain.end())


def ip(text: str, anchor: Anchor) -> Iterator[Span]:
    """Parse an IPv4 address (four octets of at most 255), anchored on a digit and a dot."""
    if rest := _IPV4_REST.match(text, anchor.start + 1):
        start = _find_run_start(text, anchor.start, anchor.floor, _DIGITS)
        octets = (octet.lstrip("0") for octet in text[start : rest.end()].split("."))
        is_valid = all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
        yield Span("ip" if is_valid else None, start, rest.end())


def ipv6(text: str, anchor: Anchor) -> Iterator[Span]:
    """Parse a standalone IPv6 address of 3 or more groups, anchored on a hex digit and a colon."""
    start = _find_run_start(text, anchor.start, anchor.floor, _IPV6_CHARS)
    end = _IPV6_REST.match(text, anchor.end).end()
    address = text[start:end]
    is_valid = (
        sum(map(bool, address.split(":"))) >= 3
        and _is_word_start(text, start)
        and not text[end : end + 1].isalnum()
        and _is_ipv6(address)
    )
    yield Span("ipv6" if is_valid else None, start, end)


def card(text: str, anchor: Anchor) -> Iterator[Span]:
    """Parse a Luhn-valid card number of 12 to 19 digits, or card numbers in a longer digit run."""
    if run := _DIGIT_RUN.match(text, anchor.start):
        digits = _extract_digits(run[0])
        if len(digits) > 19:
            for match in _CARD_IN_RUN.finditer(text, *run.span()):
                if _passes_luhn(_extract_digits(match[0])):
                    yield Span("adjoining_card", *match.span())
        is_valid = 12 <= len(digits) <= 19 and _passes_luhn(digits)
        yield Span("card" if is_valid else None, *run.span())


def phone(text: str, anchor: Anchor) -> Iterator[Span]:
    """Parse a ``+`` phone number: 9 to 15 digits, or a well-formed prefix of a longer digit run."""
    if run := _PHONE_RUN.match(text, anchor.start):
        num_digits = len(_extract_digits(run[0]))
        if num_digits > 15 and (match := _PHONE_IN_RUN.match(text, anchor.start)):
            yield Span("adjoining_phone", *match.span())
        yield Span("phone" if 9 <= num_digits <= 15 else None, *run.span())


def url_login(text: str, anchor: Anchor) -> Iterator[Span]:
    """Parse the ``user:password`` credentials between a URL's scheme and host."""
    if credentials := _URL_CREDENTIALS.match(text, anchor.end):
        yield Span("url_login", *credentials.span())


def secret(text: str, anchor: Anchor) -> Iterator[Span]:
    """Parse a long value, quoted or containing a digit, assigned to a key such as ``password``."""
    if assignment := _ASSIGNED_VALUE.match(text, anchor.end):
        quote, value = assignment.groups()
        is_valid = len(value) >= 8 and (quote or not _DIGITS.isdisjoint(value))
        yield Span("secret" if is_valid else None, *assignment.span(2))


def access_key(text: str, anchor: Anchor) -> Iterator[Span]:
    """Parse a standalone access key matching an entry in ``ACCESS_KEY_PATTERNS``."""
    if _is_word_start(text, anchor.start) and (
        key := _ACCESS_KEY.match(text, anchor.start)
    ):
        yield Span("access_key", *key.span())


def bearer_token(text: str, anchor: Anchor) -> Iterator[Span]:
    """Parse an HTTP bearer token that has at least 20 characters and contains a digit."""
    if token := _BEARER_TOKEN.match(text, anchor.end):
        is_valid = len(token[0]) >= 20 and not _DIGITS.isdisjoint(token[0])
        yield Span("bearer_token" if is_valid else None, *token.span())


def private_key(text: str, anchor: Anchor) -> Iterator[Span]:
    """Parse a PEM private key from header to footer, or to the last Base64 line if truncated."""
    if block := _PRIVATE_KEY.match(text, anchor.start):
        yield Span("private_key", *block.span())


def street_address(text: str, anchor: Anchor) -> Iterator[Span]:
    """Parse a house number and capitalised street name ending in a suffix such as ``Street``."""
    if (
        text[anchor.start + 1].isupper()
        and not text[anchor.end : anchor.end + 1].isalnum()
    ):
        search_start = max(anchor.floor, anchor.start - _MAX_LOOKBACK)
        if match := _STREET_ADDRESS_PREFIX.search(text, search_start, anchor.start):
            yield Span("street_address", match.start(), anchor.end)


def iban(text: str, anchor: Anchor) -> Iterator[Span]:
    """Parse the longest valid IBAN, anchored on the keyword or on a country code and a digit."""
    is_bare = text[anchor.end - 1] in _DIGITS
    match = (
        _BARE_IBAN.match(text, anchor.start)
        if is_bare
        else _IBAN.match(text, anchor.end)
    )
    if match and _is_word_start(text, anchor.start):
        groups = match[1].split(" ")
        while len(candidate := "".join(groups)) >= 15:
            if _is_iban(candidate.upper()):
                yield Span(
                    "iban", match.start(1), match.start(1) + len(" ".join(groups))
                )
                return
            groups.pop()


def _compile_value_pattern(value_regex: str) -> re.Pattern[str]:
    return re.compile(rf"{_KEYWORD_SEPARATOR}({value_regex})(?![a-z0-9])")


def _make_keyword_parser(
    kind: str, value_regex: str, is_valid: Callable[[str], bool]
) -> Parser:
    """Build a parser for a value that follows a keyword and whose digits pass ``is_valid``."""
    pattern = _compile_value_pattern(value_regex)

    def parse(text: str, anchor: Anchor) -> Iterator[Span]:
        match = _is_word_start(text, anchor.start) and pattern.match(text, anchor.end)
        if match and is_valid(_extract_digits(match[1])):
            yield Span(kind, *match.span(1))

    return parse


def _find_run_start(
    text: str, position: int, min_start: int, allowed_chars: frozenset[str]
) -> int:
    while position > min_start and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _is_word_start(text: str, position: int) -> bool:
    return position == 0 or not text[position - 1].isalnum()


def _extract_digits(text: str) -> str:
    return "".join(filter(_DIGITS.__contains__, text))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(candidate: str) -> bool:
    if len(candidate) != IBAN_LENGTHS.get(candidate[:2], len(candidate)):
        return False
    return (
        int("".join(str(int(char, 36)) for char in candidate[4:] + candidate[:4])) % 97
        == 1
    )


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return True


def _is_valid_ssn(digits: str) -> bool:
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_IBAN = _compile_value_pattern(r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}")

ssn = _make_keyword_parser("ssn", r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}", _is_valid_ssn)
account = _make_keyword_parser(
    "account", r"[0-9](?:[ -]?[0-9]){7,19}", lambda digits: len(set(digits)) > 1
)
passport = _make_keyword_parser(
    "passport", r"[a-z0-9]{6,9}", lambda digits: len(digits) >= 5
)
local_phone = _make_keyword_parser(
    "local_phone",
    r"[(0-9][ ()./0-9-]{5,20}[0-9]",
    lambda digits: 7 <= len(digits) <= 15,
)
