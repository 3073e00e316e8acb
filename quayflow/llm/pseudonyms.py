"""Format-preserving pseudonymization of PII using only built-in Spark functions.

Each value that passes its format's validation is parsed into mixed-radix digits, permuted by a
keyed Feistel network, and written back in the same layout with recomputed check digits. The mapping
is one-to-one and reversible with the key, and needs no lookup table or shuffle. Equal values get
the same pseudonym across documents and runs, and distinct values never collide.
"""

from __future__ import annotations

import calendar
import hashlib
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.llm.corpus import repartition_if_small

FEISTEL_ROUNDS = 10

_LEFT_BOUNDARY = r"(?<![0-9A-Za-z_])(?<![0-9][.-])"
_RIGHT_BOUNDARY = r"(?!(?!T[0-9])[0-9A-Za-z_])(?![.-][0-9])"
_LOCAL_PART_CHAR = r"[\p{L}\p{N}._%+-]"
# Countries whose IBANs end in a full group of four, keyed by the number of groups after the first.
# The group count is the only way to distinguish the last group from a trailing short word or number.
_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
_FULL_IBAN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: [0-9A-Z]{{4}}){{{groups}}}"
    for groups, countries in _IBAN_GROUPS.items()
)
_BASE_DATE = "1900-01-01"
# The years 1900 to 2099 have 17 * 4297 days.
_DAY_RADICES = (17, 4297)
_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# All dd/MM values in a non-leap year that can't be mistaken for MM/dd.
_UNAMBIGUOUS_DAYS = " ".join(
    f"{day}/{month:02}"
    for month in range(1, 13)
    for day in range(13, calendar.monthrange(1900, month)[1] + 1)
)


class PiiFormat(NamedTuple):
    """Rules for matching, validating, parsing and formatting one PII format.

    ``read`` returns the digits to permute, their radices, and the preserved part of the value,
    which is used as the cipher tweak. ``write`` builds the replacement from the original value and
    the permuted digits.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    read: Callable[[Column], tuple[Column, Column, Column]]
    write: Callable[[Column, Column], Column]


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(segments, replacements, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<long>")


def _replace_numbers(value: Column, numbers: Column, pattern: str = "[0-9]") -> Column:
    """Replace each match of ``pattern`` in ``value`` with the next element of ``numbers``."""
    return _interleave(F.split(value, pattern), numbers.cast("array<string>"))


def _read_decimal_digits(text: Column, tweak: Column) -> tuple[Column, Column, Column]:
    return (
        _extract_numbers(text),
        F.array_repeat(F.lit(10), F.regexp_count(text, F.lit("[0-9]"))),
        tweak,
    )


def _luhn_remainder(value: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, digit).otherwise(
            digit * 2 - (digit > 4).cast("long") * 9
        )

    weighted_digits = F.transform(F.reverse(_extract_numbers(value)), apply_weight)
    return (
        F.aggregate(weighted_digits, F.lit(0).cast("long"), lambda acc, x: acc + x) % 10
    )


def _card_body(value: Column) -> Column:
    return F.substr(value, F.lit(2), F.length(value) - 2)


def _write_card(value: Column, digits: Column) -> Column:
    payload = F.concat(
        F.left(value, F.lit(1)), _replace_numbers(_card_body(value), digits)
    )
    check_digit = (10 - _luhn_remainder(F.concat(payload, F.lit("0")))) % 10
    return F.concat(payload, check_digit.cast("string"))


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("long")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    characters = F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0)
    return F.aggregate(characters, F.lit(0).cast("long"), update_remainder)


def _write_iban(value: Column, digits: Column) -> Column:
    country = F.left(value, F.lit(2))
    account = _replace_numbers(F.substr(value, F.lit(5)), digits)
    check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _country_code(value: Column) -> Column:
    return F.regexp_extract(value, r"^\+(?:[0-9]{1,3}(?![0-9])|[0-9])", 0)


def _national_number(value: Column) -> Column:
    return F.substr(value, F.length(_country_code(value)) + 1)


def _read_ssn(value: Column) -> tuple[Column, Column, Column]:
    area, group, serial = (_extract_numbers(value, "[0-9]+")[i] for i in range(3))
    digits = F.array(area - 1 - (area > 666).cast("long"), group - 1, serial - 1)
    return digits, F.lit([898, 99, 9999]), F.lit("")


def _write_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("long")
    return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _date_format(pattern: str, layout: str) -> PiiFormat:
    def read(value: Column) -> tuple[Column, Column, Column]:
        days = F.date_diff(F.try_to_date(value, layout), F.lit(_BASE_DATE).cast("date"))
        digits = F.array(F.floor(days / _DAY_RADICES[1]), days % _DAY_RADICES[1])
        return digits, F.lit(list(_DAY_RADICES)), F.lit("")

    def write(_: Column, digits: Column) -> Column:
        days = (digits[0] * _DAY_RADICES[1] + digits[1]).cast("int")
        return F.date_format(F.date_add(F.lit(_BASE_DATE).cast("date"), days), layout)

    return PiiFormat(
        "date", pattern, lambda x: F.isnotnull(F.try_to_date(x, layout)), read, write
    )


def _unambiguous_days() -> Column:
    return F.split(F.lit(_UNAMBIGUOUS_DAYS), " ")


def _read_unambiguous_date(value: Column) -> tuple[Column, Column, Column]:
    day = F.array_position(_unambiguous_days(), F.left(value, F.lit(5))) - 1
    year = F.right(value, F.lit(4)).cast("long") - 1900
    return (
        F.array(day, year),
        F.array(F.size(_unambiguous_days()), F.lit(200)),
        F.lit(""),
    )


def _write_unambiguous_date(_: Column, digits: Column) -> Column:
    return F.concat_ws(
        "/", F.get(_unambiguous_days(), digits[0].cast("int")), digits[1] + 1900
    )


def _read_leap_day(value: Column) -> tuple[Column, Column, Column]:
    """Encode the year as two base-7 digits indexing the 49 leap years from 1904 to 2096."""
    leap_index = F.floor((F.right(value, F.lit(4)).cast("long") - 1904) / 4)
    return F.array(F.floor(leap_index / 7), leap_index % 7), F.lit([7, 7]), F.lit("")


def _alphabet(character: Column) -> Column:
    """Return the substitution alphabet: ``character``'s ASCII class, or itself if it has none."""
    classes = string.digits, string.ascii_lowercase, string.ascii_uppercase
    return F.coalesce(
        *(F.when(F.lit(x).contains(character), x) for x in classes), character
    )


def _local_part_chars(value: Column) -> Column:
    return F.regexp_extract_all(F.substring_index(value, "@", 1), F.lit("."), 0)


def _read_email(value: Column) -> tuple[Column, Column, Column]:
    digits = F.transform(
        _local_part_chars(value), lambda x: F.position(x, _alphabet(x)) - 1
    )
    radices = F.transform(_local_part_chars(value), lambda x: F.length(_alphabet(x)))
    return digits, radices, F.lower(F.substring_index(value, "@", -1))


def _write_email(value: Column, digits: Column) -> Column:
    def substitute_char(character: Column, digit: Column) -> Column:
        return F.substr(_alphabet(character), (digit + 1).cast("int"), F.lit(1))

    local_part = F.array_join(
        F.zip_with(_local_part_chars(value), digits, substitute_char), ""
    )
    return F.concat_ws("@", local_part, F.substring_index(value, "@", -1))


EMAIL = PiiFormat(
    "email",
    rf"{_LOCAL_PART_CHAR}{{1,64}}+@(?:[A-Za-z0-9-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
    lambda value: F.substring_index(value, "@", 1).rlike("[0-9A-Za-z]"),
    _read_email,
    _write_email,
)
NUMERIC_FORMATS = (
    PiiFormat(
        "iban",
        f"{_FULL_IBAN}|"
        "[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){3,7}(?: [0-9][0-9A-Z]{0,2})?)",
        lambda value: _iban_remainder(value) == 1,
        lambda value: _read_decimal_digits(
            F.substr(value, F.lit(5)), F.left(value, F.lit(2))
        ),
        _write_iban,
    ),
    PiiFormat(
        "card",
        "[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}|[2-6][0-9]{12,18}",
        lambda value: _luhn_remainder(value) == 0,
        lambda value: _read_decimal_digits(_card_body(value), F.left(value, F.lit(1))),
        _write_card,
    ),
    PiiFormat(
        "ssn",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        _read_ssn,
        _write_ssn,
    ),
    PiiFormat(
        "ip",
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
        lambda value: F.array_max(_extract_numbers(value, "[0-9]+")) < 256,
        lambda value: (_extract_numbers(value, "[0-9]+"), F.lit([256] * 4), F.lit("")),
        lambda value, octets: _replace_numbers(value, octets, "[0-9]+"),
    ),
    PiiFormat(
        "phone",
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[.-][0-9]{3}[.-])[0-9]{4}"
        r"|\+1 [0-9]{3} [0-9]{3} [0-9]{4}|\+[0-9]{8,15}"
        r"|\+(?=[0-9]{1,3}[ -])[0-9](?:[ -]?[0-9]){7,14}"
        f"(?!(?<= [0-9]{{1,2}}) {_MONTH} {_YEAR})",
        lambda value: F.regexp_count(value, F.lit("[0-9]")).between(8, 15),
        lambda value: _read_decimal_digits(_national_number(value), F.lit("")),
        lambda value, digits: F.concat(
            _country_code(value), _replace_numbers(_national_number(value), digits)
        ),
    ),
    _date_format(_YEAR + "-[0-9]{2}-[0-9]{2}", "yyyy-MM-dd"),
    _date_format(_YEAR + "/[0-9]{2}/[0-9]{2}", "yyyy/MM/dd"),
    _date_format(r"[0-9]{2}\.[0-9]{2}\." + _YEAR, "dd.MM.yyyy"),
    _date_format("[0-9]{2}/[0-9]{2}/" + _YEAR, "MM/dd/yyyy"),
    _date_format(f"[1-9][0-9]? {_MONTH} {_YEAR}", "d MMMM yyyy"),
    _date_format(f"{_MONTH} [1-9][0-9]?, {_YEAR}", "MMMM d, yyyy"),
    PiiFormat(
        "date",
        "[0-9]{2}/[0-9]{2}/" + _YEAR,
        lambda value: F.array_contains(_unambiguous_days(), F.left(value, F.lit(5))),
        _read_unambiguous_date,
        _write_unambiguous_date,
    ),
    PiiFormat(
        "date",
        "29/02/" + _YEAR,
        lambda value: F.isnotnull(F.try_to_date(value, "dd/MM/yyyy")),
        _read_leap_day,
        lambda _, digits: F.format_string(
            "29/02/%d", 1904 + 4 * (7 * digits[0] + digits[1])
        ),
    ),
)
FORMATS = (EMAIL, *NUMERIC_FORMATS)
KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))

_CANDIDATE_PATTERN = (
    f"(?<!{_LOCAL_PART_CHAR}){EMAIL.pattern}"
    f"|(?=[0-9A-Z+(]){_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in NUMERIC_FORMATS)}){_RIGHT_BOUNDARY}"
)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in each row, returning ``doc_id``, ``text`` and the ``pseudonyms`` in order.

    Card numbers keep their first digit, IBANs their country and letters, phone numbers their
    country code, and email addresses their domain, punctuation and non-ASCII letters. Social
    security numbers, IPv4 addresses and dates from 1900 to 2099 are replaced entirely. Matches
    that fail validation and all other text are left unchanged. Null text stays null.

    A date maps to the same pseudonym in every format, with one exception. Slash-separated dates are
    parsed month first, and those that can only be day first, such as 25/12/1980, are permuted among
    themselves so that they remain distinguishable and reversible.

    Material derived from ``key`` appears in the query plan, so event logs are as sensitive as the
    key itself.
    """
    return _replace_pii(docs, key, backwards=False)


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Reverse :func:`pseudonymize`, returning ``doc_id`` and the original ``text`` for each row.

    The round trip is lossless except for leading zeros in IPv4 addresses.
    """
    return _replace_pii(docs, key, backwards=True).drop("pseudonyms")


def feistel_permute(
    digits: Column, radices: Column, tweak: Column, key: str, backwards: bool
) -> Column:
    """Apply a keyed Feistel permutation to an array of ``digits``, each less than its radix.

    The two halves are the even and odd indices. Each round adds a keyed hash of the unchanged half
    to the other half, so subtracting in reverse round order inverts the permutation.
    """

    def apply_round(state: Column, round_num: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: index % 2 != round_num % 2)

        def shift_digit(digit: Column, index: Column) -> Column:
            hash_inputs = (
                tweak,
                radices.cast("string"),
                round_num,
                index,
                fixed_half.cast("string"),
            )
            offset = _truncated_hmac(key, F.concat_ws("|", *hash_inputs))
            shifted = F.pmod(
                digit - offset if backwards else digit + offset, F.get(radices, index)
            )
            return F.when(index % 2 == round_num % 2, shifted).otherwise(digit)

        return F.transform(state, shift_digit)

    return F.aggregate(
        F.lit(sorted(range(FEISTEL_ROUNDS), reverse=backwards)), digits, apply_round
    )


def _truncated_hmac(key: str, message: Column) -> Column:
    """Return the first 60 bits of ``message``'s HMAC-SHA-256, keyed with the SHA-256 of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.conv(
        F.left(F.sha2(F.concat(outer_key, inner_hash), 256), F.lit(15)), 16, 10
    ).cast("long")


def _replace_pii(docs: DataFrame, key: str, backwards: bool) -> DataFrame:
    if not key:
        raise ValueError("Pseudonyms need a key.")

    def dispatch_by_format(
        match: Column, build_expr: Callable[[PiiFormat], Column]
    ) -> Column:
        cases = (
            F.when(match["format"] == i, build_expr(fmt))
            for i, fmt in enumerate(FORMATS)
        )
        return F.coalesce(*cases)

    def detect_format(value: Column) -> Column:
        cases = (
            F.when(value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), i))
            for i, fmt in enumerate(FORMATS)
        )
        return F.struct(value.alias("value"), F.coalesce(*cases).alias("format"))

    def parse_match(match: Column) -> Column:
        schema = "struct<digits array<long>, radices array<long>, stays string>"
        parts = dispatch_by_format(
            match, lambda fmt: F.struct(*fmt.read(match["value"])).cast(schema)
        )
        kind = dispatch_by_format(match, lambda fmt: F.lit(fmt.kind))
        return match.withField("parts", parts).withField("kind", kind)

    def permute_digits(match: Column) -> Column:
        parts = match["parts"]
        tweak = F.concat_ws("|", match["kind"], parts["stays"])
        digits = feistel_permute(
            parts["digits"], parts["radices"], tweak, key, backwards
        )
        return match.withField("digits", digits)

    def build_replacement(match: Column) -> Column:
        new_value = dispatch_by_format(
            match, lambda fmt: fmt.write(match["value"], match["digits"])
        )
        return F.struct(
            match["kind"].alias("kind"),
            F.coalesce(new_value, match["value"]).alias("value"),
        )

    text = F.col("text").cast("string")
    replacements = F.col("pieces")
    matches = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0)
    )
    matches = F.coalesce(matches, F.array())
    for step in (detect_format, parse_match, permute_digits, build_replacement):
        matches = F.transform(matches, step)
    rewritten_text = _interleave(
        F.split(text, _CANDIDATE_PATTERN), replacements["value"]
    )
    return (
        repartition_if_small(docs)
        .select(F.col("doc_id").cast("long"), text, matches.alias("pieces"))
        .select(
            "doc_id",
            F.when(F.size(replacements) > 0, rewritten_text)
            .otherwise(text)
            .alias("text"),
            F.filter(replacements, lambda x: F.isnotnull(x["kind"])).alias(
                "pseudonyms"
            ),
        )
    )
