"""Generate surrogates of the same type as the PII they replace, derived from a secret key."""

import hmac
import string
from datetime import date, timedelta
from random import Random

import regex

from cutline.llm.names import FAMILY_NAMES, GIVEN_NAMES, SYLLABLES

# After this many collisions, treat the format's value space as exhausted and extend the surrogate.
_ATTEMPTS_PER_LENGTH = {"given_name": 1, "family_name": 1, "email": 3}
_DEFAULT_ATTEMPTS_PER_LENGTH = 16
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


def generate_surrogate(
    key: bytes, kind: str, style: str, identity: str, attempt: int
) -> str:
    """Generate a deterministic surrogate that cannot be linked to ``identity`` without ``key``."""
    random = Random(
        hmac.digest(key, f"{kind}\0{identity}\0{attempt}".encode(), "sha256")
    )
    extra_length = attempt // _ATTEMPTS_PER_LENGTH.get(
        kind, _DEFAULT_ATTEMPTS_PER_LENGTH
    )
    if kind.endswith("_name"):
        return _name(random, kind, _detect_script(identity), style, extra_length)
    if kind == "email":
        return _generate_email(random, "a" * extra_length + identity)
    return _GENERATORS[kind](random, identity) + _randomise_preserving_format(
        random, "0" * extra_length
    )


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the original's case, digit grouping and grammatical form."""
    if kind in ("phone", "card", "ssn"):
        digits = list(surrogate)
        reversed_chars = [
            digits.pop() if char.isdigit() and digits else char
            for char in original[::-1]
        ]
        return "".join(digits + reversed_chars[::-1])
    if kind.endswith("_name"):
        is_feminine = kind == "family_name" and original.endswith(("ова", "ева", "ина"))
        return surrogate.capitalize() + "а" * is_feminine
    return surrogate.upper() if original.isupper() and kind != "secret" else surrogate


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10


def _randomise_preserving_format(
    random: Random, text: str, alphabets: tuple[str, ...] = _ALPHABETS
) -> str:
    char_choices = (
        next((alphabet for alphabet in alphabets if char in alphabet), char)
        for char in text
    )
    return "".join(map(random.choice, char_choices))


def _detect_script(name: str) -> str:
    if regex.match(r"\p{Han}", name):
        return "han"
    return "cyrillic" if regex.match(r"\p{Cyrillic}", name) else "latin"


def _name(
    random: Random, kind: str, script: str, gender: str, extra_syllables: int
) -> str:
    gender = gender or random.choice(["female", "male"])
    candidates = (
        GIVEN_NAMES[script, gender] if kind == "given_name" else FAMILY_NAMES[script]
    )
    return (
        "".join(random.choices(SYLLABLES[script], k=extra_syllables))
        + random.choice(candidates).lower()
    )


def _generate_email(random: Random, address: str) -> str:
    """Generate an address under a reserved example domain, so it is undeliverable."""
    mailbox, _, domain = address.partition("@")
    return (
        _randomise_preserving_format(random, f"{mailbox}@{domain.partition('.')[0]}")
        + ".example.org"
    )


def _generate_card_number(random: Random, digits: str) -> str:
    """Generate a card number with the same leading network digit and a valid Luhn check digit."""
    body = digits[0] + _randomise_preserving_format(random, digits[1:-1])
    return f"{body}{-luhn_remainder(body + '0') % 10}"


def _generate_resident_id(random: Random, number: str) -> str:
    """Generate an id with a valid birth date and check character, preserving gender (digit 17)."""
    birth_date = date(1950, 1, 1) + timedelta(random.randrange(20_000))
    serial = random.randrange(int(number[16]) % 2, 1000, 2)
    body = f"{random.randrange(110_000, 660_000)}{birth_date:%Y%m%d}{serial:03}"
    weighted_sum = sum(
        int(digit) * 2 ** (17 - position) for position, digit in enumerate(body)
    )
    return body + "0123456789x"[(1 - weighted_sum) % 11]


def _generate_ipv4(random: Random, address: str) -> str:
    ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
    return ".".join(
        str(random.choice(ranges_by_width[len(octet)])) for octet in address.split(".")
    )


def _generate_secret(random: Random, value: str) -> str:
    """Generate a secret with the same issuer prefix. Hexadecimal values stay hexadecimal."""
    prefix = regex.match("AKIA|ghp_|sk-|", value)[0]
    if regex.fullmatch("[0-9a-f:]+", value):
        return _randomise_preserving_format(random, value, ("0123456789abcdef",))
    return prefix + _randomise_preserving_format(
        random, regex.sub(r"[^\x00-\x7F]", "a", value[len(prefix) :])
    )


def _generate_number(random: Random, digits: str) -> str:
    return random.choice("2345678") + _randomise_preserving_format(random, digits[1:])


_GENERATORS = {
    "card": _generate_card_number,
    "ipv4": _generate_ipv4,
    "ipv6": _generate_secret,
    "phone": _generate_number,
    "resident_id": _generate_resident_id,
    "secret": _generate_secret,
    "ssn": _generate_number,
}
