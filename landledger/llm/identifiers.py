"""PII identifier types and their rules for detection, normalization and surrogate replacement."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    contains,
    conv,
    decode,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    lower,
    lpad,
    nvl,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    reverse,
    split,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from landledger.llm.expressions import let
from landledger.llm.person_names import CAPITALISED

# Characters are substituted within the same alphabet: digits, or vowels or consonants per script.
_ALPHABETS = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "çñ",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
_HEX_ALPHABETS = (string.digits, "abcdef")
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_COUNTRY_CODE = r"^\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)"


def _identity(value: Column) -> Column:
    return value


def _render_unchanged(_: Column, surrogate: Column) -> Column:
    return surrogate


@dataclass(frozen=True)
class IdentifierKind:
    name: str
    # Java regex with no capturing groups, matched only where not preceded by a letter or digit.
    pattern: str
    # Maps (value, seed) to a random surrogate with the same format.
    draw: Callable[[Column, Column], Column]
    # Normalizes a mention to the canonical value shared by all its formatting variants.
    value_of: Callable[[Column], Column] = _identity
    # Maps (mention, surrogate) to the surrogate formatted like the mention.
    render: Callable[[Column, Column], Column] = _render_unchanged


def _scramble(
    value: Column, seed: Column, alphabets: tuple[str, ...] = _ALPHABETS
) -> Column:
    """Replace each character with a pseudorandom one from the same alphabet.

    Letters outside ``alphabets`` map to a nearby code point. Punctuation is preserved.
    """
    charsets = lit([*alphabets, *(alphabet.upper() for alphabet in alphabets)])

    def replace_char(char: Column, index: Column) -> Column:
        char_hash = xxhash64(seed, index)
        charset = get(F.filter(charsets, lambda alphabet: contains(alphabet, char)), 0)
        new_char = let(
            charset,
            lambda a: a.substr(pmod(char_hash, length(a)).cast("int") + 1, lit(1)),
        )
        return coalesce(new_char, _neighbouring_letter(char, char_hash), char)

    return array_join(transform(_characters(value), replace_char), "")


def _neighbouring_letter(char: Column, number: Column) -> Column:
    code_point = conv(F.hex(encode(char, "UTF-16BE")), 16, 10).cast("bigint")
    neighbour_hex = F.hex(code_point.bitwiseXOR(pmod(number, lit(15)) + 1))
    padded_hex = lpad(neighbour_hex, greatest(length(neighbour_hex), lit(4)), lit("0"))
    neighbour = decode(unhex(padded_hex), "UTF-16BE")
    return when(char.rlike(r"\p{L}"), regexp_substr(neighbour, lit(r"\p{L}")))


def _characters(value: Column) -> Column:
    return regexp_extract_all(value, lit("(?s)."), 0)


def _extract_digits(mention: Column) -> Column:
    return regexp_replace(mention, r"\D", "")


def _match_format(mention: Column, surrogate: Column) -> Column:
    """Replace the trailing alphanumerics of ``mention`` with ``surrogate``, keeping separators."""
    stripped = regexp_replace(mention, r"\W", "")
    replaced = concat(left(stripped, length(stripped) - length(surrogate)), surrogate)
    parts = zip_with(
        split(mention, r"\w"),
        _characters(replaced),
        lambda sep, char: concat_ws("", sep, char),
    )
    return array_join(parts, "")


def _generate_email(address: Column, seed: Column) -> Column:
    """Generate an email address under a reserved example domain so that it is undeliverable."""
    stem = regexp_extract(address, r"^[^@]*@[^.]*", 0)
    tld = nvl(regexp_substr(address, lit(r"\.(?:org|net)$")), lit(".com"))
    return concat(_scramble(stem, seed), lit(".example"), tld)


def _match_case(mention: Column, surrogate: Column) -> Column:
    def copy_case(new_char: Column, old_char: Column) -> Column:
        is_upper = nvl(old_char != lower(old_char), mention == upper(mention))
        return when(is_upper, upper(new_char)).otherwise(new_char)

    return array_join(
        zip_with(_characters(surrogate), _characters(mention), copy_case), ""
    )


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the same first (network) digit and a valid Luhn check digit."""

    def get_luhn_value(digit: Column, index_from_right: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(index_from_right % 2 == 0, doubled).otherwise(digit).cast("int")

    def append_check_digit(payload: Column) -> Column:
        values = transform(_characters(reverse(payload)), get_luhn_value)
        total = aggregate(values, lit(0), lambda acc, value: acc + value)
        return concat(payload, pmod(-total, lit(10)).cast("string"))

    middle = number.substr(lit(2), length(number) - 2)
    return let(
        concat(left(number, lit(1)), _scramble(middle, seed)), append_check_digit
    )


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = left(iban, lit(2))

    def build_iban(bban: Column) -> Column:
        def mod97(acc: Column, char: Column) -> Column:
            return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

        remainder = aggregate(
            _characters(concat(bban, country, lit("00"))), lit(0), mod97
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), bban)

    return let(_scramble(substr(iban, lit(5)), seed), build_iban)


def _generate_ipv4(address: Column, seed: Column) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        width = length(original) - 1
        minimum = get(lit([0, 10, 100]), width)
        n_values = get(lit([10, 90, 156]), width)
        return (minimum + pmod(xxhash64(seed, index), n_values)).cast("string")

    return array_join(transform(split(address, r"\."), generate_octet), ".")


def _generate_hex(value: Column, seed: Column) -> Column:
    return _scramble(value, seed, _HEX_ALPHABETS)


# Matches the full eight-group form, or a zero-compressed global or local address.
_IPV6_GROUP = r"\p{XDigit}{1,4}+"
_IPV6 = (
    rf"(?={_IPV6_GROUP}:)(?:{_IPV6_GROUP}(?::{_IPV6_GROUP}){{7}}"
    r"|(?:[23]\p{XDigit}{3}|(?i:f[cde])\d\p{XDigit})"
    rf"(?::{_IPV6_GROUP}){{0,5}}:(?::{_IPV6_GROUP}){{1,6}})(?![\p{{L}}\p{{N}}])"
)

# Street types in English, German, French and Spanish, and the address patterns built from them.
_STREET_EN = "(?:Street|Avenue|Road|Boulevard|Lane)"
_STREET_DE = "(?:straße|strasse|allee|gasse)"
_STREET_FR = "(?:rue|avenue|boulevard)(?: de la| des| du| de)?"
_STREET_ES = "(?:Calle|Avenida|Paseo)(?: de la| del| de)?"
_STREET_NAME = f"{CAPITALISED}(?:[ -]{CAPITALISED}){{0,2}}"
_STREET_ADDRESS = (
    rf"(?:\d{{1,5}}+ {_STREET_NAME} {_STREET_EN}"
    rf"|{CAPITALISED}(?= \d)(?<={_STREET_DE}) \d{{1,3}}+"
    rf"|\d{{1,4}}+,? {_STREET_FR} {_STREET_NAME}"
    rf"|{_STREET_ES} {_STREET_NAME},? \d{{1,4}}+)(?![\p{{L}}\p{{N}}])"
)


def _generate_address(address: Column, seed: Column) -> Column:
    """Randomize the street name and house number, preserving the street type."""
    pattern = rf"{_STREET_EN}$|{_STREET_DE}(?= \d)| {_STREET_FR} |^{_STREET_ES} "
    scrambled_parts = transform(
        split(address, pattern, 2),
        lambda part, index: _scramble(part, xxhash64(seed, index)),
    )

    def join_parts(parts: Column) -> Column:
        return concat(get(parts, 0), regexp_extract(address, pattern, 0), get(parts, 1))

    return regexp_replace(let(scrambled_parts, join_parts), r"(?<!\d)0", "1")


# Provider-specific API key prefixes.
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[opsur]_|xox[abp]-|sk[-_](?:live_|test_)?)"


def _generate_credential(credential: Column, seed: Column) -> Column:
    prefix = regexp_extract(credential, f"^{_KEY_PREFIX}", 0)
    suffix = _scramble(substr(credential, length(prefix) + 1), seed)
    is_hex = credential.rlike(r"^\p{XDigit}+$")
    return when(is_hex, _generate_hex(credential, seed)).otherwise(
        concat(prefix, suffix)
    )


# Ordered by precedence. Credentials match on preceding context, so they come last as a fallback.
IDENTIFIER_KINDS = (
    IdentifierKind(
        "email",
        r"(?<![._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,8}\p{L}{2,}+",
        _generate_email,
        lower,
        _match_case,
    ),
    IdentifierKind(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?(?![\p{L}\p{N}])",
        _generate_iban,
        lambda mention: replace(mention, lit(" ")),
        _match_format,
    ),
    # Skip check digit validation, since a mistyped card number is still sensitive.
    IdentifierKind(
        "card",
        r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})(?![\p{L}\p{N}])",
        _generate_card_number,
        _extract_digits,
        _match_format,
    ),
    IdentifierKind(
        "ssn", r"\d{3}-\d\d-\d{4}(?!\d)", _scramble, _extract_digits, _match_format
    ),
    IdentifierKind(
        "ipv4", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)", _generate_ipv4
    ),
    IdentifierKind("ipv6", _IPV6, _generate_hex, lower, _match_case),
    IdentifierKind(
        "mac",
        r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}(?![\p{L}\p{N}])",
        _generate_hex,
        lower,
        _match_case,
    ),
    IdentifierKind("address", _STREET_ADDRESS, _generate_address),
    IdentifierKind(
        "phone",
        r"(?=[+(\d])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .-]?\(?\d\)?){7,14}|(?<!\d-)\d{3}-\d{4})(?!-?\d)",
        _scramble,
        lambda mention: _extract_digits(regexp_replace(mention, _COUNTRY_CODE, "")),
        _match_format,
    ),
    IdentifierKind(
        "credential",
        rf"(?=[\w+/-]{{8}})(?:{_KEY_PREFIX}[\w-]{{16,}}+|(?<=[=:] ?[\"']?)"
        r"""(?<=(?i:token|secret|password|passwd|api[_-]?key)["']? ?[=:] ?["']?)[\w+/-]++"""
        r"""|(?<=["'])\p{XDigit}{32,}+(?=["']))""",
        _generate_credential,
    ),
)
