"""Regex detection of fixed-format PII: email addresses, IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

# Anchor email matches at the @ sign and IP matches at the start of a digit run, so that matching
# takes linear time on long runs of letters or digits.
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9][0-9]*(?:[ -][0-9]+)*")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRIP_SEPARATORS = str.maketrans("", "", " ().+-")


def find_pattern_spans(text: str) -> list[Span]:
    """Return (kind, start, end) spans grouped by kind, with offsets in code points.

    For each kind, find the leftmost non-overlapping matches, then drop invalid ones. IP octets must
    be at most 255, cards need 14 to 19 digits and a valid Luhn checksum, and phones 10 to 15 digits.
    """
    spans = list(_find_email_spans(text))
    if any(digit in text for digit in string.digits):
        detectors = (
            ("ip", _IP_RE, _is_ip),
            ("card", _CARD_RE, _is_card),
            ("phone", _PHONE_RE, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _find_email_spans(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = match.translate(_STRIP_SEPARATORS)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(match.translate(_STRIP_SEPARATORS)) <= 15
