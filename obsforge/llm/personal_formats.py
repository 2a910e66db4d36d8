"""Detection patterns, validation and format-preserving pseudonymisation for each PII type.

Each pseudonymiser returns a valid value with the same length and layout, or None for invalid input.
The mapping ignores separators and ASCII case, so formatting variants of a value remain linkable.
"""

from __future__ import annotations

import ipaddress
import re
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from functools import cache
from typing import NamedTuple

from obsforge.llm.feistel import Feistel

_HEX = "0123456789abcdef"
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_NATIONAL_DIGITS = 10


def luhn_digit(payload: str) -> str:
    """Compute the Luhn check digit for a card number payload."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled + sum(map(int, payload[-2::-2]))) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _apply_layout(symbols: Iterable[str], template: str, pattern: str = "[0-9]") -> str:
    """Replace each match of `pattern` in `template` with the next item from `symbols`."""
    remaining = iter(symbols)
    return re.sub(pattern, lambda _: next(remaining), template)


def _permute_digits(digits: str, cipher: Feistel, tweak: str) -> str:
    return str(cipher.permute(int(digits), 10 ** len(digits), tweak)).zfill(len(digits))


@cache
def _alphabet(character: str) -> str:
    """Return the characters in the same Unicode category and 128-code-point block as `character`.

    A non-alphanumeric character is returned on its own, so it is never permuted.
    """
    if not character.isalnum():
        return character
    block_start = ord(character) & -128
    category = unicodedata.category(character)
    block_chars = map(chr, range(block_start, block_start + 128))
    return "".join(
        char for char in block_chars if unicodedata.category(char) == category
    )


def _permute_text(
    value: str,
    cipher: Feistel,
    tweak: str,
    alphabet_fn: Callable[[str], str] = _alphabet,
) -> str:
    """Permute letters and digits within their own alphabets, preserving case at each position."""
    lowered = value.encode().lower().decode()
    permuted = cipher.permute_symbols(
        lowered, [alphabet_fn(char) for char in lowered], tweak
    )
    return "".join(
        new.upper() if "A" <= old <= "Z" else new for old, new in zip(value, permuted)
    )


def _hex_alphabet(character: str) -> str:
    return _HEX[10:] if character.isalpha() else _alphabet(character)


def _pseudonymise_email(value: str, cipher: Feistel) -> str:
    local_part, _, domain = value.partition("@")
    return f"{_permute_text(local_part, cipher, f'email {domain.lower()}')}@{domain}"


def _pseudonymise_secret(value: str, cipher: Feistel) -> str | None:
    def is_hex(text: str) -> bool:
        return set(text.lower()) <= set(_HEX)

    if not _extract_digits(value):
        return None
    if is_hex(value):
        return _permute_text(value, cipher, "secret", _hex_alphabet)
    while is_hex(value := _permute_text(value, cipher, "secret")):
        pass
    return value


def _pseudonymise_iban(value: str, cipher: Feistel) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:].replace(" ", "")
    if len(account) < 11 or check_digits != iban_check_digits(country, account):
        # The match may include text that follows the IBAN, so retry without the last group.
        prefix, _, suffix = value.rpartition(" ")
        replaced = _pseudonymise_iban(prefix, cipher) if prefix else None
        return replaced and f"{replaced} {suffix}"
    account = _permute_text(account, cipher, f"iban {country}")
    return _apply_layout(
        country + iban_check_digits(country, account) + account, value, "[^ ]"
    )


def _pseudonymise_card(value: str, cipher: Feistel) -> str | None:
    digits = _extract_digits(value)
    if digits[-1] != luhn_digit(digits[:-1]):
        return None
    payload = _permute_digits(digits[:-1], cipher, "card")
    return _apply_layout(payload + luhn_digit(payload), value)


def _pseudonymise_ssn(value: str, cipher: Feistel) -> str | None:
    def is_valid(digits: str) -> bool:
        return bool(re.fullmatch("(?!000|666|9)...(?!00)..(?!0000)....", digits))

    if not is_valid(digits := _extract_digits(value)):
        return None
    while not is_valid(digits := _permute_digits(digits, cipher, "ssn")):
        pass
    return _apply_layout(digits, value)


def _pseudonymise_phone(value: str, cipher: Feistel) -> str | None:
    """Permute a phone number, preserving the country code and any digits before the last ten."""
    digits = _extract_digits(value)
    country_code = re.match(r"\+([0-9]{1,3}\b|[0-9])", value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = max(
        len(digits) - _NATIONAL_DIGITS, len(country_code[1]) if country_code else 0
    )
    return _apply_layout(
        digits[:prefix_len] + _permute_digits(digits[prefix_len:], cipher, "phone"),
        value,
    )


def _pseudonymise_ip_address(value: str, cipher: Feistel) -> str | None:
    try:
        address = ipaddress.ip_address(value)
    except ValueError:
        return None
    if address.version == 6:
        return _permute_text(value, cipher, "ipv6", _hex_alphabet)
    alphabets = [_OCTETS[len(octet)] for octet in value.split(".")]
    return ".".join(map(str, cipher.permute_symbols(address.packed, alphabets, "ipv4")))


def _pseudonymise_date(value: str, cipher: Feistel) -> str | None:
    """Permute a date within its decade. Ambiguous slash-separated dates are parsed month-first."""

    def permute_date(day: date) -> date:
        decade_start = date(day.year // 10 * 10, 1, 1)
        n_days = (decade_start.replace(year=decade_start.year + 10) - decade_start).days
        return decade_start + timedelta(
            cipher.permute((day - decade_start).days, n_days, "date")
        )

    fields = re.split("[./-]", value)
    order = (
        "Ymd"
        if len(fields[0]) == 4
        else "mdY" if "/" in value and fields[0] <= "12" else "dmY"
    )
    try:
        permuted = permute_date(
            date(*(int(fields[order.index(part)]) for part in "Ymd"))
        )
    except ValueError:
        return None
    while order == "dmY" and "/" in value and permuted.day <= 12:
        permuted = permute_date(permuted)
    return _apply_layout(permuted.strftime("%" + "%".join(order)), value)


class PiiFormat(NamedTuple):
    """A PII type with its regex and pseudonymiser. Capture group 1 holds the value to replace."""

    kind: str
    pattern: re.Pattern
    replace: Callable[[str, Feistel], str | None]


def _compile_number_pattern(pattern: str) -> re.Pattern:
    """Compile `pattern` so it cannot match within a word or a longer dotted/hyphenated number."""
    return re.compile(rf"(?<!\w)(?<![0-9][.-])({pattern})(?!\w|[.-][0-9])")


_YEAR = "(?:19|20)[0-9]{2}"
_SECRET_KEYWORD_PREFIX = (
    r"""(?i:token|secret|password|passwd|key)["']? {0,3}[=:] {0,3}["']?"""
)
_ISSUER_PREFIX = r"\b(?:AKIA|gh[opsu]_|sk-|sk_live_|xox[abp]-|Bearer )"

# When valid matches overlap, the format listed first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        re.compile(r"(?<![\w%+])(\w[\w.%+-]{0,63}+@[\w-]++(?:\.[\w-]++)+)"),
        _pseudonymise_email,
    ),
    PiiFormat(
        "secret",
        re.compile(
            rf"(?:{_SECRET_KEYWORD_PREFIX}|{_ISSUER_PREFIX})([A-Za-z0-9_+/-]{{16,512}})"
        ),
        _pseudonymise_secret,
    ),
    PiiFormat(
        "iban",
        _compile_number_pattern(
            "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        ),
        _pseudonymise_iban,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(
            r"\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"
        ),
        _pseudonymise_phone,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(r"\+[0-9](?:[ .()-]{0,2}[0-9]){7,14}"),
        _pseudonymise_phone,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(
            r"(?:1-)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        ),
        _pseudonymise_phone,
    ),
    PiiFormat(
        "card",
        _compile_number_pattern(
            "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
        ),
        _pseudonymise_card,
    ),
    PiiFormat(
        "ssn", _compile_number_pattern("[0-9]{3}-[0-9]{2}-[0-9]{4}"), _pseudonymise_ssn
    ),
    PiiFormat(
        "ip",
        _compile_number_pattern(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
        _pseudonymise_ip_address,
    ),
    PiiFormat(
        "ip",
        _compile_number_pattern("[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
        _pseudonymise_ip_address,
    ),
    PiiFormat(
        "date",
        re.compile(
            rf"(?<![\w/])(?<![0-9][.-])({_YEAR}([./-])[0-9]{{2}}\2[0-9]{{2}}"
            rf"|[0-9]{{2}}([./-])[0-9]{{2}}\3{_YEAR})(?:(?=T[0-9])|(?!\w|[./-][0-9]))"
        ),
        _pseudonymise_date,
    ),
)
