"""Parsers that expand an anchor match into a PII span.

Each parser takes the text, the anchor's start and end offsets, and ``floor``, the offset up to which the text has been
consumed for its kind of PII. It returns the candidate span and whether it is valid. Invalid spans are consumed too, so
no range is parsed twice and the running time is linear in the text length.
"""

from __future__ import annotations

import string

Match = tuple[int, int, bool]

_DIGITS = frozenset(string.digits)
_UPPERCASE_AND_DIGITS = _DIGITS | frozenset(string.ascii_uppercase)
_ALPHANUMERIC = _DIGITS | frozenset(string.ascii_letters)
_LOCAL_PART_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC | frozenset("-")
_USER_INFO_CHARS = _ALPHANUMERIC | frozenset("._~%!$&'()*+,;=:-")
_SECRET_CHARS = _ALPHANUMERIC | frozenset("._~+/=-!#$%&*@^")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_DASHED_DIGITS = _DIGITS | frozenset("-")
_VALUE_SEPARATORS = frozenset(" \t:=#.\"'")

# Words allowed between a keyword and its value, as in "account number is".
_FILLER_WORDS = ("number", "num", "no", "is")
_MAX_IBAN_LENGTH = 34
_MAX_STREET_LENGTH = 60


def email(text: str, anchor_start: int, anchor_end: int, floor: int) -> Match:
    """Match an email address: a local part, an at-sign and a domain with two or more labels."""
    start = anchor_start
    while start > floor and text[start - 1] in _LOCAL_PART_CHARS:
        start -= 1
    ends = _find_group_ends(text, anchor_end, _HOST_LABEL_CHARS, ".")
    return (
        (start, ends[-1], True)
        if start < anchor_start and len(ends) > 1
        else (anchor_start, anchor_end, False)
    )


def ip_address(text: str, anchor_start: int, anchor_end: int, floor: int) -> Match:
    """Match an IPv4 address: four dot-separated octets, none above 255."""
    end = _find_group_ends(text, anchor_start, _DIGITS, ".", most=4)[-1]
    octets = [octet.lstrip("0") for octet in text[anchor_start:end].split(".")]
    return (
        anchor_start,
        end,
        len(octets) == 4
        and all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def card(text: str, anchor_start: int, anchor_end: int, floor: int) -> Match:
    """Match a card number: 13 to 19 digits that pass the Luhn check, optionally grouped by single spaces or dashes."""
    end = _find_group_ends(text, anchor_start, _DIGITS, " -")[-1]
    digits = text[anchor_start:end].replace(" ", "").replace("-", "")
    if not 13 <= len(digits) <= 19:
        return anchor_start, end, False
    checksum = sum(map(int, digits[-1::-2])) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]
    )
    return anchor_start, end, checksum % 10 == 0


def phone(text: str, anchor_start: int, anchor_end: int, floor: int) -> Match:
    """Match an international phone number: a plus sign and 9 to 15 digits, with optional separators."""
    end, digit_count = _scan_phone_number(text, anchor_start + 1)
    return anchor_start, end, 9 <= digit_count <= 15


def local_phone(text: str, anchor_start: int, anchor_end: int, floor: int) -> Match:
    """Match a local phone number after a keyword: 7 to 15 digits without a plus sign."""
    start = _find_value_start(text, anchor_end)
    end, digit_count = _scan_phone_number(text, start)
    return start, end, 7 <= digit_count <= 15


def login(text: str, anchor_start: int, anchor_end: int, floor: int) -> Match:
    """Match the ``user:password`` credentials between a URL's scheme and its host."""
    end = _skip_chars(text, anchor_end, _USER_INFO_CHARS)
    return (
        (anchor_end, end, True)
        if text.startswith("@", end) and ":" in text[anchor_end:end]
        else (anchor_start, anchor_end, False)
    )


def street_address(text: str, anchor_start: int, anchor_end: int, floor: int) -> Match:
    """Match a house number, up to three capitalized words and a capitalized suffix such as "Street"."""
    if (
        text[anchor_start + 1].isupper()
        and not text[anchor_end : anchor_end + 1].isalnum()
    ):
        start = anchor_start + 1
        words = (
            text[max(floor, anchor_start - _MAX_STREET_LENGTH) : anchor_start]
            .replace("\n", " ")
            .split(" ")
        )
        for name_word_count, word in enumerate(reversed(words[-4:])):
            start -= len(word) + 1
            if (
                name_word_count
                and len(word) <= 6
                and word.rstrip(string.ascii_letters).isdecimal()
            ):
                return start, anchor_end, True
            if not (word[:1].isupper() or word[:1].isdecimal()):
                break
    return anchor_start, anchor_end, False


def iban(text: str, anchor_start: int, anchor_end: int, floor: int) -> Match:
    """Match an IBAN with valid check digits after a keyword, optionally in space-separated groups."""
    start = _find_value_start(text, anchor_end)
    for end in reversed(
        _find_group_ends(
            text[start : start + 2 * _MAX_IBAN_LENGTH], 0, _UPPERCASE_AND_DIGITS, " "
        )
    ):
        number = text[start : start + end].replace(" ", "")
        if (
            15 <= len(number) <= _MAX_IBAN_LENGTH
            and number[:2].isalpha()
            and number[2:4].isdigit()
        ):
            if (
                int(
                    "".join(
                        str(int(character, 36)) for character in number[4:] + number[:4]
                    )
                )
                % 97
                == 1
            ):
                return start, start + end, True
    return anchor_start, anchor_end, False


def social_security_number(
    text: str, anchor_start: int, anchor_end: int, floor: int
) -> Match:
    """Match a US Social Security number after a keyword: nine digits with a valid area, group and serial."""
    start = _find_value_start(text, anchor_end)
    end = _skip_chars(text, start, _DASHED_DIGITS)
    digits = text[start:end].replace("-", "")
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    in_valid_range = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return start, end, len(digits) == 9 and in_valid_range


def account_number(text: str, anchor_start: int, anchor_end: int, floor: int) -> Match:
    """Match an account number of 8 to 17 digits after a keyword."""
    start = _find_value_start(text, anchor_end)
    end = _skip_chars(text, start, _DIGITS)
    return start, end, 8 <= end - start <= 17


def secret(text: str, anchor_start: int, anchor_end: int, floor: int) -> Match:
    """Match eight or more characters, including both letters and digits, assigned to a key such as "password"."""
    start = _skip_chars(text, anchor_end, _VALUE_SEPARATORS)
    if not {":", "="} & set(text[anchor_end:start]):
        return anchor_start, anchor_end, False
    value = text[start : _skip_chars(text, start, _SECRET_CHARS)].rstrip(".")
    has_letters_and_digits = any(map(str.isdigit, value)) and any(
        map(str.isalpha, value)
    )
    return start, start + len(value), len(value) >= 8 and has_letters_and_digits


def _skip_chars(text: str, position: int, allowed: frozenset[str]) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _find_group_ends(
    text: str,
    position: int,
    allowed: frozenset[str],
    separators: str,
    most: int | None = None,
) -> list[int]:
    """Return the end offsets of consecutive runs of allowed characters, delimited by single ``separators``."""
    ends: list[int] = []
    while (
        len(ends) != most and (end := _skip_chars(text, position, allowed)) > position
    ):
        ends.append(end)
        if end == len(text) or text[end] not in separators:
            break
        position = end + 1
    return ends


def _scan_phone_number(text: str, start: int) -> tuple[int, int]:
    """Return the offset just past a phone number's last digit, and its digit count."""
    number = text[start : _skip_chars(text, start, _PHONE_CHARS)].rstrip(" ().-")
    return start + len(number), sum(map(str.isdigit, number))


def _find_value_start(text: str, position: int) -> int:
    position = _skip_chars(text, position, _VALUE_SEPARATORS)
    for filler in _FILLER_WORDS:
        end = position + len(filler)
        if (
            text[position:end].lower() == filler
            and text[end : end + 1] in _VALUE_SEPARATORS
        ):
            position = _skip_chars(text, end, _VALUE_SEPARATORS)
    return position
