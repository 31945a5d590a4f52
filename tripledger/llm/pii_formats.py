"""PII formats: how each is matched, validated, parsed into a mixed-radix number and formatted back into text.

Every number within a format's radices maps back to a valid value of that format.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.llm.frames import let

_MONTHS = "January February March April May June July August September October November December".split()
_FIRST_DATE = date(1900, 1, 1)
_LAST_DATE = date(2099, 12, 31)
# The 73,049 days in the supported date range, factored into two radices.
_DATE_RADICES = (17, 4297)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_NAME = r"""(?i:password|passwd|secret|token|api[_-]?key)["']?[ \t]{0,3}[:=][ \t]{0,3}["']?"""
# Country codes by IBAN length, as registered under ISO 13616.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


@dataclass(frozen=True)
class PiiFormat:
    """``read`` returns an array of (``digit``, ``radix``); ``write`` renders new digits in the original layout."""

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull


def _digit_struct(value: Column, radix: Column | int) -> Column:
    return F.struct(value.cast("long").alias("digit"), F.lit(radix).alias("radix"))


def _extract_alphanumerics(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[A-Za-z0-9]"), 0)


def _base36_codes(value: Column) -> Column:
    """Map a value's digits to 0-9 and its letters to 10-35, ignoring case."""
    return F.transform(
        _extract_alphanumerics(value),
        lambda character: F.conv(character, 36, 10).cast("int"),
    )


def _replace_alphanumerics(value: Column, characters: Column) -> Column:
    """Replace a value's letters and digits with ``characters``, preserving its separators."""
    separators = F.split(value, "[A-Za-z0-9]")
    return F.array_join(
        F.zip_with(
            separators,
            characters,
            lambda sep, char: F.concat_ws("", sep, char.cast("string")),
        ),
        "",
    )


def _read_characters(value: Column) -> Column:
    return F.transform(
        _base36_codes(value),
        lambda code: F.when(code < 10, _digit_struct(code, 10)).otherwise(
            _digit_struct(code - 10, 26)
        ),
    )


def _write_characters(value: Column, digits: Column) -> Column:
    def to_character(original: Column, digit: Column) -> Column:
        return F.char(
            F.when(original <= "9", ord("0"))
            .when(original <= "Z", ord("A"))
            .otherwise(ord("a"))
            + digit
        )

    return _replace_alphanumerics(
        value, F.zip_with(_extract_alphanumerics(value), digits, to_character)
    )


def _masked_format(
    kind: str, pattern: str, head: str = "", tail: str = ""
) -> PiiFormat:
    """Build a format that preserves character classes and leaves the ``head`` and ``tail`` matches unchanged."""

    def extract_group(value: Column, group: int) -> Column:
        return F.regexp_extract(value, f"^({head})(.*)({tail})$", group)

    def write(value: Column, digits: Column) -> Column:
        return F.concat(
            extract_group(value, 1),
            _write_characters(extract_group(value, 2), digits),
            extract_group(value, 3),
        )

    return PiiFormat(
        kind, pattern, lambda value: _read_characters(extract_group(value, 2)), write
    )


def _luhn_remainder(digits: Column) -> Column:
    def apply_weight(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        F.aggregate(
            F.transform(F.reverse(digits), apply_weight),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _card_format() -> PiiFormat:
    """Build the card format, which preserves the leading network digit and recomputes the Luhn check digit.

    In five groups of four digits, a first group starting with 20 is treated as a year. The digit after a leading 2
    is therefore preserved too, so that a pseudonym is never mistaken for a year.
    """

    def extract_group(value: Column, group: int) -> Column:
        return F.regexp_extract(value, "^(2?.)(.*).$", group)

    def write(value: Column, digits: Column) -> Column:
        payload = F.concat(_base36_codes(extract_group(value, 1)), digits)
        return _replace_alphanumerics(
            value,
            F.array_append(
                payload, F.pmod(-_luhn_remainder(F.array_append(payload, 0)), F.lit(10))
            ),
        )

    return PiiFormat(
        "card",
        r"[2-6](?!(?<=2)0\d\d(?:[ -]\d{4}){4})\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        lambda value: _read_characters(extract_group(value, 2)),
        write,
        lambda value: _luhn_remainder(_base36_codes(value)) == 0,
    )


def _iban_pattern() -> str:
    """Build the IBAN regex. A space-grouped IBAN ends at its country's length, if known, even if more groups follow."""

    def build_grouped_pattern(length: int, countries: str) -> str:
        num_groups, remainder = divmod(length - 4, 4)
        last_group = rf" [A-Z0-9]{{{remainder}}}" if remainder else ""
        return rf"(?<=(?:{'|'.join(countries.split())})\d\d)(?: [A-Z0-9]{{4}}){{{num_groups}}}{last_group}"

    country_patterns = "|".join(
        build_grouped_pattern(length, countries)
        for length, countries in _IBAN_COUNTRIES.items()
    )
    return rf"[A-Z]{{2}}\d\d(?:[A-Z0-9]{{11,30}}|{country_patterns}|(?: [A-Z0-9]{{4}}){{2,7}}(?: \d[A-Z0-9]{{0,2}})?)"


def _iban_format() -> PiiFormat:
    """Build the IBAN format, which preserves the country code and recomputes the two check digits."""

    def extract_account(value: Column) -> Column:
        return F.substr(value, F.lit(5))

    def accumulate_mod97(acc: Column, code: Column) -> Column:
        return (acc * F.when(code < 10, 10).otherwise(100) + code) % 97

    def build_iban(value: Column, new_account: Column) -> Column:
        country = F.substring(value, 1, 2)
        codes = _base36_codes(F.concat(new_account, country, F.lit("00")))
        return F.format_string(
            "%s%02d%s",
            country,
            98 - F.aggregate(codes, F.lit(0), accumulate_mod97),
            new_account,
        )

    return PiiFormat(
        "iban",
        _iban_pattern(),
        lambda value: _read_characters(extract_account(value)),
        lambda value, digits: let(
            _write_characters(extract_account(value), digits),
            lambda account: build_iban(value, account),
        ),
        lambda value: build_iban(value, extract_account(value)) == value,
    )


def _ranged_format(
    kind: str,
    pattern: str,
    parse: Callable[[Column], Column],
    get_bounds: Callable[[Column, Column], tuple[Column, Column]],
    render: Callable[[Column, Column], Column],
) -> PiiFormat:
    """Build a format that keeps each parsed number within the half-open range ``get_bounds(number, position)``."""

    def read_number(number: Column, position: Column) -> Column:
        low, high = get_bounds(number, position)
        return _digit_struct(number - low, high - low)

    def write(value: Column, digits: Column) -> Column:
        return render(
            value,
            F.transform(
                parse(value),
                lambda number, position: get_bounds(number, position)[0]
                + digits[position],
            ),
        )

    return PiiFormat(
        kind, pattern, lambda value: F.transform(parse(value), read_number), write
    )


def _ip_address_format() -> PiiFormat:
    """Build the IPv4 format, which preserves the number of digits in each octet."""

    def get_bounds(octet: Column, _: Column) -> tuple[Column, Column]:
        low = F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
        return low, F.when(octet < 10, 10).when(octet < 100, 100).otherwise(256)

    return _ranged_format(
        "ip_address",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        lambda value: F.split(value, r"\.").cast("array<int>"),
        get_bounds,
        lambda _, octets: F.array_join(octets.cast("array<string>"), "."),
    )


def _phone_format() -> PiiFormat:
    """Build the phone format, which preserves the country code.

    North American area codes and exchanges still start with 2-9.
    """
    country_code_pattern = r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"

    def strip_country_code(value: Column) -> Column:
        return F.regexp_replace(value, country_code_pattern, "")

    def get_bounds(digit: Column, position: Column) -> tuple[Column, Column]:
        is_leading = position.isin(0, 3)
        return F.when(is_leading & (digit >= 2), 2).otherwise(0), F.when(
            is_leading & (digit < 2), 2
        ).otherwise(10)

    north_american = (
        r"(?:\+1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[.-]\d{4}"
    )
    international = r"\+[1-9](?:[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d){7,14}"
    return _ranged_format(
        "phone",
        f"{north_american}|{international}",
        lambda value: _base36_codes(strip_country_code(value)),
        get_bounds,
        lambda value, digits: F.concat(
            F.regexp_extract(value, country_code_pattern, 0),
            _replace_alphanumerics(strip_country_code(value), digits),
        ),
    )


def _ssn_format() -> PiiFormat:
    """Build the SSN format: area numbers are 001-899 excluding 666, and no part is all zeros."""

    def read(value: Column) -> Column:
        area, group, serial = (
            F.split(value, "-")[part].cast("int") for part in range(3)
        )
        area_offset = 1 + (area > 666).cast("int")
        return F.array(
            _digit_struct(area - area_offset, 898),
            _digit_struct(group - 1, 99),
            _digit_struct(serial - 1, 9999),
        )

    def write(_: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    return PiiFormat(
        "ssn", r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}", read, write
    )


def _date_format(layout: str, template: str) -> PiiFormat:
    """Build a date format from a regex ``template`` with year, month and day placeholders.

    A given date maps to the same replacement date in every layout.
    """
    has_month_name = "MMMM" in layout
    month, day = (
        (f"({'|'.join(_MONTHS)})", r"([1-9]\d?)")
        if has_month_name
        else (r"(\d\d)", r"(\d\d)")
    )
    pattern = template.format(year=r"(\d{4})", month=month, day=day)
    field_order = sorted(("year", "month", "day"), key=template.index)

    def parse_date(value: Column) -> Column:
        parts = {
            name: F.regexp_extract(value, pattern, group)
            for group, name in enumerate(field_order, 1)
        }
        if has_month_name:
            parts["month"] = F.array_position(F.lit(_MONTHS), parts["month"]).cast(
                "string"
            )
        return F.concat_ws("-", parts["year"], parts["month"], parts["day"]).try_cast(
            "date"
        )

    def read(value: Column) -> Column:
        days, (high_radix, low_radix) = (
            F.datediff(parse_date(value), F.lit(_FIRST_DATE)),
            _DATE_RADICES,
        )
        return F.array(
            _digit_struct(F.floor(days / low_radix), high_radix),
            _digit_struct(days % low_radix, low_radix),
        )

    def write(_: Column, digits: Column) -> Column:
        days = digits[0] * _DATE_RADICES[1] + digits[1]
        return F.date_format(F.date_add(F.lit(_FIRST_DATE), days.cast("int")), layout)

    return PiiFormat(
        "date",
        pattern,
        read,
        write,
        lambda value: parse_date(value).between(_FIRST_DATE, _LAST_DATE),
    )


def _day_first_date_format() -> PiiFormat:
    """Build the format for unambiguous day-first dates, such as 25/12/1980.

    These map only to other unambiguous day-first dates, and leap days map only to leap days.
    """
    pattern = r"(?:1[3-9]|2\d|3[01])/\d\d/\d{4}"
    non_leap_year_dates = (_FIRST_DATE + timedelta(offset) for offset in range(365))
    unambiguous_days = " ".join(
        f"{day:%d/%m}" for day in non_leap_year_dates if day.day > 12
    )
    first_year = _FIRST_DATE.year
    num_years = _LAST_DATE.year - _FIRST_DATE.year + 1

    def is_leap_day(value: Column) -> Column:
        return value.startswith("29/02")

    def build_day_array() -> Column:
        return F.split(F.lit(unambiguous_days), " ")

    def read(value: Column) -> Column:
        year_offset = F.substring(value, 7, 4).cast("int") - first_year
        day_position = F.array_position(build_day_array(), F.substring(value, 1, 5))
        leap_day_digits = F.array(
            _digit_struct(year_offset / 4 - 1, num_years // 4 - 1)
        )
        regular_day_digits = F.array(
            _digit_struct(year_offset, num_years),
            _digit_struct(day_position - 1, F.size(build_day_array())),
        )
        return F.when(is_leap_day(value), leap_day_digits).otherwise(regular_day_digits)

    def write(value: Column, digits: Column) -> Column:
        leap_day = F.format_string("29/02/%d", first_year + 4 * (digits[0] + 1))
        regular_day = F.format_string(
            "%s/%d",
            F.get(build_day_array(), F.get(digits, 1).cast("int")),
            first_year + digits[0],
        )
        return F.when(is_leap_day(value), leap_day).otherwise(regular_day)

    def is_valid(value: Column) -> Column:
        return (
            F.array_join(F.reverse(F.split(value, "/")), "-")
            .try_cast("date")
            .between(_FIRST_DATE, _LAST_DATE)
        )

    return PiiFormat("date", pattern, read, write, is_valid)


# If several formats match at the same position, the first one listed takes precedence.
FORMATS = (
    _masked_format(
        "email",
        r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        tail=r"\.[A-Za-z]+",
    ),
    _masked_format(
        "secret",
        rf"{_SECRET_NAME}(?=[A-Za-z_/+-]*+\d)[\w/+-]{{8,}}+",
        head=_SECRET_NAME,
    ),
    _masked_format(
        "secret", r"A[KS]IA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}", head="...."
    ),
    _iban_format(),
    _card_format(),
    _ip_address_format(),
    _ssn_format(),
    _phone_format(),
    _date_format("yyyy-MM-dd", "{year}-{month}-{day}"),
    _date_format("dd.MM.yyyy", r"{day}\.{month}\.{year}"),
    _date_format("MM/dd/yyyy", "{month}/{day}/{year}"),
    _day_first_date_format(),
    _date_format("MMMM d, yyyy", "{month} {day}, {year}"),
    _date_format("d MMMM yyyy", "{day} {month} {year}"),
)
