"""PII detection: an Aho-Corasick scan finds anchors, and parsers expand them into spans.

A parser takes the text, the anchor's bounds and `min_start`, the offset its detector has already consumed up to.
It returns a candidate match, valid or not, or None. The detector resumes after the end of that match.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick


class CandidateMatch(NamedTuple):
    """A text range that matches an identifier's format, and whether it passed validation."""

    start: int
    end: int
    is_valid: bool = True


Parser = Callable[[str, int, int, int], CandidateMatch | None]

_DIGITS = frozenset(string.digits)
_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++", re.IGNORECASE
)
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9]+")
_DIGIT_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_AND_PASSWORD = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@)")
_HOUSE_AND_STREET = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]*|[0-9]+(?:st|nd|rd|th))){1,4}\Z"
)
_MAX_STREET_LENGTH = 80
_LABEL_END = r"(?i: (?:number|no\.?|nr\.?))?(?i: is)?[ :#=]{1,4}"
_ASSIGNMENT = r"""["']? {0,3}[:=] {0,3}["']?"""


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in _DIGITS]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _is_ssn(text: str) -> bool:
    digits = re.sub("[ -]", "", text)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) < 3 or (len(significant) == 3 and significant <= "255")


def _match_local_part(
    text: str, local_part_end: int, min_start: int, domain: re.Match | None
) -> CandidateMatch | None:
    start = local_part_end
    while domain and start > min_start and text[start - 1] in _MAILBOX_CHARACTERS:
        start -= 1
    return CandidateMatch(start, domain.end()) if start < local_part_end else None


def _parse_email(
    text: str, start: int, end: int, min_start: int
) -> CandidateMatch | None:
    return _match_local_part(text, start, min_start, _DOMAIN.match(text, end))


def _parse_obfuscated_email(
    text: str, start: int, end: int, min_start: int
) -> CandidateMatch | None:
    return _match_local_part(
        text,
        start - text.endswith(" ", 0, start),
        min_start,
        _OBFUSCATED_DOMAIN.match(text, end),
    )


def _parse_ip(text: str, start: int, end: int, min_start: int) -> CandidateMatch | None:
    match = _DOTTED_QUAD.match(text, start)
    return match and CandidateMatch(
        *match.span(), all(map(_is_octet, match[0].split(".")))
    )


def _parse_card(
    text: str, start: int, end: int, min_start: int
) -> CandidateMatch | None:
    match = _DIGIT_CHAIN.match(text, start)
    if not match:
        return None
    digits = _extract_digits(match[0])
    return CandidateMatch(
        *match.span(), 14 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _parse_embedded_card(
    text: str, start: int, end: int, min_start: int
) -> CandidateMatch | None:
    """Parse a card number without separators, which `_parse_card` misses next to other numbers (e.g. an expiry date)."""
    match = _DIGIT_RUN.match(text, start)
    return CandidateMatch(
        *match.span(),
        14 <= len(match[0]) <= 19 and _passes_luhn(_extract_digits(match[0])),
    )


def _parse_phone(
    text: str, start: int, end: int, min_start: int
) -> CandidateMatch | None:
    match = _PHONE_NUMBER.match(text, start)
    return match and CandidateMatch(
        *match.span(), 10 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_credentials(
    text: str, start: int, end: int, min_start: int
) -> CandidateMatch | None:
    match = _USER_AND_PASSWORD.match(text, end)
    return match and CandidateMatch(*match.span())


def _parse_address(
    text: str, start: int, end: int, min_start: int
) -> CandidateMatch | None:
    if text[end : end + 1].isalnum() or not text[start + 1].isupper():
        return None
    match = _HOUSE_AND_STREET.search(
        text, max(min_start, start - _MAX_STREET_LENGTH), start
    )
    return match and CandidateMatch(match.start(), end)


def _make_keyword_parser(
    separator_pattern: str, value_pattern: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for a value that follows a whole-word keyword and a separator."""
    pattern = re.compile(f"{separator_pattern}({value_pattern})(?![0-9A-Za-z])")

    def parse(text: str, start: int, end: int, min_start: int) -> CandidateMatch | None:
        match = (
            None if start and text[start - 1].isalnum() else pattern.match(text, end)
        )
        return match and CandidateMatch(*match.span(1), is_valid(match[1]))

    return parse


# Maps each PII kind to its lowercase anchors and parser. Entry order breaks ties between spans with the same start.
PII_DETECTORS: dict[str, tuple[tuple[str, ...], Parser]] = {
    "email": (("@",), _parse_email),
    "ip": (tuple(string.digits), _parse_ip),
    "card": (tuple(string.digits), _parse_card),
    "phone": (("+",), _parse_phone),
    "embedded_card": (tuple(string.digits), _parse_embedded_card),
    "spelled_email": (("[at]", "(at)"), _parse_obfuscated_email),
    "credentials": (("://",), _parse_credentials),
    "address": (
        (
            " street",
            " avenue",
            " road",
            " lane",
            " drive",
            " boulevard",
            " st.",
            " ave.",
            " rd.",
        ),
        _parse_address,
    ),
    "local_phone": (
        ("tel", "telephone", "phone", "mobile", "fax"),
        _make_keyword_parser(
            _LABEL_END,
            r"\(?[0-9][ ().0-9-]{5,20}[0-9]",
            lambda number: 7 <= len(_extract_digits(number)) <= 15,
        ),
    ),
    "iban": (
        ("iban",),
        _make_keyword_parser(
            _LABEL_END,
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
            _is_iban,
        ),
    ),
    "ssn": (
        ("ssn", "social security"),
        _make_keyword_parser(
            _LABEL_END, r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}", _is_ssn
        ),
    ),
    "account": (
        ("account", "acct", "passport"),
        _make_keyword_parser(_LABEL_END, r"[A-Z]{0,2}[0-9](?:-?[0-9]){6,19}"),
    ),
    "secret": (
        (
            "token",
            "secret",
            "password",
            "passwd",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
            "secret_key",
        ),
        _make_keyword_parser(
            _ASSIGNMENT,
            r"""[^\s"',;<>\[\]]{8,}+""",
            lambda value: not value.rstrip(".").isalpha(),
        ),
    ),
}
# PII kinds detected by pattern alone, without a context keyword.
PATTERN_ONLY_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A PII span from code point `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class PiiScanner:
    """Finds all anchors in a text in a single Aho-Corasick pass and runs the parsers only at those positions."""

    def __init__(self) -> None:
        detectors_by_anchor = defaultdict(list)
        for kind, (anchors, parse) in PII_DETECTORS.items():
            for anchor in anchors:
                detectors_by_anchor[anchor].append((kind, parse))
        self._rank = {kind: rank for rank, kind in enumerate(PII_DETECTORS)}
        self._anchors = ahocorasick.Automaton()
        for anchor, detectors in detectors_by_anchor.items():
            self._anchors.add_word(anchor, (anchor, detectors))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return PII spans sorted by start. A pattern-only span suppresses any non-pattern-only span it contains."""
        min_starts = dict.fromkeys(PII_DETECTORS, 0)
        valid_spans = []
        # Lowercasing bytes only affects ASCII, so offsets are preserved.
        for last_index, (anchor, detectors) in self._anchors.iter(
            text.encode().lower().decode()
        ):
            start = last_index + 1 - len(anchor)
            if anchor in _DIGITS and start and text[start - 1] in _DIGITS:
                continue
            for kind, parse in detectors:
                if start >= min_starts[kind] and (
                    candidate := parse(text, start, last_index + 1, min_starts[kind])
                ):
                    min_starts[kind] = candidate.end
                    if candidate.is_valid:
                        valid_spans.append(Span(kind, candidate.start, candidate.end))
        spans, covered_end = [], 0
        for span in sorted(
            valid_spans, key=lambda span: (span.start, self._rank[span.kind])
        ):
            if span.kind in PATTERN_ONLY_KINDS:
                covered_end = max(covered_end, span.end)
            elif span.end <= covered_end:
                continue
            spans.append(span)
        return spans


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder such as `[EMAIL]`. Overlapping spans share the first span's placeholder."""
    parts, position = [], 0
    for kind, start, end in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
