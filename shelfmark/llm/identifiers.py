"""Personal identifier (PII) formats for pseudonymization: how each is detected, validated, parsed and formatted."""

from __future__ import annotations

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.llm.feistel import bounded_field, let


@dataclass(frozen=True)
class IdentifierFormat:
    """A text format for one `kind` of identifier. Formats of the same kind map equal values to equal pseudonyms.

    `pattern` is a Java regular expression without unbounded repetition, whose matches contain a digit or an @.
    `fields` parses a valid value into an array of `bounded_field` structs, and `spell` formats replacement fields
    in the layout of the original value. The formatted output is also valid.
    """

    kind: str
    pattern: str
    fields: Callable[[Column], Column]
    spell: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_LETTERS = r"0-9A-Za-zÀ-ɏ"

# The years 1900 to 2099 have 73,049 days, encoded for the Feistel network as 17 blocks of 4,297.
FIRST_DAY = datetime.date(1900, 1, 1)
DAY_BLOCKS = 17
DAYS_PER_BLOCK = 4297
LAST_DAY = FIRST_DAY + datetime.timedelta(DAY_BLOCKS * DAYS_PER_BLOCK - 1)
_UNISSUED_SSN_AREA = 666


def _extract_alphanumerics(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def _split_characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("."), 0)


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d+"), 0).cast("array<long>")


def _character_fields(alphanumerics: Column) -> Column:
    """Build one field per character, bounded so that digits map to digits and letters to letters."""

    def to_field(char: Column) -> Column:
        code = F.ascii(char)
        return F.when(char <= "9", bounded_field(code, ord("0"), ord("9"))).otherwise(
            bounded_field(code, ord("a"), ord("z"))
        )

    return F.transform(_split_characters(F.lower(alphanumerics)), to_field)


def _fields_to_text(fields: Column) -> Column:
    return F.array_join(F.transform(fields, lambda field: F.char(field["value"])), "")


def _apply_layout(value: Column, replacements: Column) -> Column:
    """Replace the first alphanumerics of `value` with `replacements`, preserving case and all other characters."""

    def replace_char(new_chars: Column, char: Column, index: Column) -> Column:
        new_char = F.substring(
            new_chars, F.length(_extract_alphanumerics(F.left(value, index))) + 1, 1
        )
        return (
            F.when((_extract_alphanumerics(char) == "") | (new_char == ""), char)
            .when(char.between("A", "Z"), F.upper(new_char))
            .otherwise(new_char)
        )

    return let(
        replacements,
        lambda new_chars: F.array_join(
            F.transform(
                _split_characters(value), lambda c, i: replace_char(new_chars, c, i)
            ),
            "",
        ),
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    return F.aggregate(
        F.transform(_split_characters(F.reverse(digits)), weight_digit),
        F.lit(0),
        lambda total, x: total + x,
    )


def _format_card(value: Column, fields: Column) -> Column:
    number = F.concat(F.left(value, F.lit(1)), _fields_to_text(fields))
    check_digit = F.pmod(-_luhn_sum(F.concat(number, F.lit("0"))), 10)
    return _apply_layout(value, F.concat(number, check_digit.cast("string")))


def _iban_remainder(country_and_check: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return (
            remainder * F.when(char <= "9", 10).otherwise(100)
            + F.conv(char, 36, 10).cast("int")
        ) % 97

    return F.aggregate(
        _split_characters(F.concat(account, country_and_check)),
        F.lit(0),
        update_remainder,
    )


def _iban_account(value: Column) -> Column:
    return F.substr(_extract_alphanumerics(value), F.lit(5))


def _format_iban(value: Column, fields: Column) -> Column:
    country = F.left(value, F.lit(2))
    account = _fields_to_text(fields)
    check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00")), account)
    return _apply_layout(
        value, F.concat(country, F.format_string("%02d", check_digits), account)
    )


def _north_american_phone_fields(value: Column) -> Column:
    """Parse the last ten digits, preserving whether the area code and exchange start with a valid digit (2 to 9)."""

    def restrict_range(digit: Column, index: Column) -> Column:
        code = digit["value"]
        leading_digit = F.when(
            code >= ord("2"), bounded_field(code, ord("2"), ord("9"))
        ).otherwise(bounded_field(code, ord("0"), ord("1")))
        return F.when(index.isin(0, 3), leading_digit).otherwise(digit)

    return F.transform(
        _character_fields(F.right(_extract_alphanumerics(value), F.lit(10))),
        restrict_range,
    )


def _format_with_prefix(value: Column, fields: Column) -> Column:
    """Replace the trailing alphanumerics of `value` with `fields`, preserving the prefix."""
    prefix = F.left(
        _extract_alphanumerics(value),
        F.length(_extract_alphanumerics(value)) - F.size(fields),
    )
    return _apply_layout(value, F.concat(prefix, _fields_to_text(fields)))


def _ssn_fields(value: Column) -> Column:
    area, group, serial = (_extract_numbers(value)[index] for index in range(3))
    issued_area = area - (area > _UNISSUED_SSN_AREA).cast("int")
    return F.array(
        bounded_field(issued_area, 1, 898),
        bounded_field(group, 1, 99),
        bounded_field(serial, 1, 9999),
    )


def _format_ssn(value: Column, fields: Column) -> Column:
    area, group, serial = (fields[index]["value"] for index in range(3))
    return F.format_string(
        "%03d-%02d-%04d", area + (area >= _UNISSUED_SSN_AREA).cast("int"), group, serial
    )


def _octet_field(octet: Column) -> Column:
    """Build a field whose range preserves the octet's number of digits."""
    below_100 = F.when(octet < 10, bounded_field(octet, 0, 9)).when(
        octet < 100, bounded_field(octet, 10, 99)
    )
    return below_100.otherwise(bounded_field(octet, 100, 255))


def date_format(pattern: str, layout: str) -> IdentifierFormat:
    """Build a format for valid dates from 1900 to 2099 that match `pattern` and use the Spark datetime `layout`."""

    def parse_date(value: Column) -> Column:
        day = F.datediff(F.try_to_date(value, layout), F.lit(FIRST_DAY))
        block = F.floor(day / DAYS_PER_BLOCK)
        offset = day % DAYS_PER_BLOCK
        return F.array(
            bounded_field(block, 0, DAY_BLOCKS - 1),
            bounded_field(offset, 0, DAYS_PER_BLOCK - 1),
        )

    def format_date(value: Column, fields: Column) -> Column:
        day = fields[0]["value"] * DAYS_PER_BLOCK + fields[1]["value"]
        return F.date_format(F.date_add(F.lit(FIRST_DAY), day.cast("int")), layout)

    def is_valid(value: Column) -> Column:
        return F.try_to_date(value, layout).between(FIRST_DAY, LAST_DAY)

    return IdentifierFormat("date", pattern, parse_date, format_date, is_valid)


# If two formats match at the same position, the one listed first takes precedence.
FORMATS = (
    IdentifierFormat(
        "email",
        rf"[{_LETTERS}][{_LETTERS}._%+-]{{0,63}}+@(?:[{_LETTERS}-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,24}}",
        lambda value: _character_fields(
            _extract_alphanumerics(F.regexp_replace(value, "[A-Za-z]+$", ""))
        ),
        lambda value, fields: _apply_layout(value, _fields_to_text(fields)),
    ),
    IdentifierFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)",
        lambda value: _character_fields(_iban_account(value)),
        _format_iban,
        lambda value: _iban_remainder(F.left(value, F.lit(4)), _iban_account(value))
        == 1,
    ),
    IdentifierFormat(
        "card",
        # Fuel cards and national schemes begin with 7 to 9. They must have 16 digits, since ISBNs begin with 9 too.
        r"[2-6]\d{3}(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5})|[2-9]\d{3}(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3})",
        lambda value: _character_fields(
            F.regexp_replace(_extract_alphanumerics(value), "^.|.$", "")
        ),
        _format_card,
        lambda value: _luhn_sum(_extract_alphanumerics(value)) % 10 == 0,
    ),
    IdentifierFormat(
        "phone",
        r"\+1\d{10}|(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _north_american_phone_fields,
        _format_with_prefix,
        lambda value: value.rlike(r"[+(]|[2-9]\d\d.[2-9]\d\d.\d{4}$"),
    ),
    IdentifierFormat(
        "phone",
        r"\+[2-9](?:[ .()-]{0,2}\d){7,14}",
        lambda value: _character_fields(
            F.substr(_extract_alphanumerics(value), F.lit(3))
        ),
        _format_with_prefix,
    ),
    IdentifierFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        _ssn_fields,
        _format_ssn,
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    IdentifierFormat(
        "ipv4",
        rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
        lambda value: F.transform(_extract_numbers(value), _octet_field),
        lambda value, fields: F.array_join(fields["value"].cast("array<string>"), "."),
    ),
    date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    date_format(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    date_format(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    date_format(rf"[1-9]\d? {_MONTH} \d{{4}}", "d MMMM yyyy"),
    date_format(rf"{_MONTH} [1-9]\d?, \d{{4}}", "MMMM d, yyyy"),
)
