"""Format-preserving PII pseudonymization using built-in Spark functions, without a shuffle.

Each value that passes validation is replaced using a keyed permutation over the values of its
format. The mapping is therefore deterministic across documents and runs, distinct values stay
distinct, and a pseudonym passes the same validation as the original.
"""

import hashlib
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import evaluate_once
from footfall.llm.feistel import let, permute
from footfall.llm.tasks import with_struct_fields

_MONTH_NAMES = "January February March April May June July August September October November December"
_MONTH_PATTERN = f"(?:{'|'.join(_MONTH_NAMES.split())})"
_SHORT_MONTH_PATTERN = f"(?:{'|'.join(name[:3] for name in _MONTH_NAMES.split())})"
_YEAR_PATTERN = r"(?:19|20)\d\d"

# Spark date formats and their regexes. The first format that parses to a valid date is used.
_DATE_FORMATS = {
    "yyyy-MM-dd": rf"{_YEAR_PATTERN}-\d\d-\d\d",
    "yyyy/MM/dd": rf"{_YEAR_PATTERN}/\d\d/\d\d",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR_PATTERN}",
    "d.M.yyyy": rf"\d\d?\.\d\d?\.{_YEAR_PATTERN}",
    "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR_PATTERN}",
    "dd/MM/yyyy": rf"\d\d/\d\d/{_YEAR_PATTERN}",
    "M/d/yyyy": rf"\d\d?/\d\d?/{_YEAR_PATTERN}",
    "d/M/yyyy": rf"\d\d?/\d\d?/{_YEAR_PATTERN}",
    "MMMM d, yyyy": rf"{_MONTH_PATTERN} \d\d?, {_YEAR_PATTERN}",
    "MMM d, yyyy": rf"{_SHORT_MONTH_PATTERN} \d\d?, {_YEAR_PATTERN}",
    "d MMMM yyyy": rf"\d\d? {_MONTH_PATTERN} {_YEAR_PATTERN}",
    "d MMM yyyy": rf"\d\d? {_SHORT_MONTH_PATTERN} {_YEAR_PATTERN}",
}

# The years 1900 to 2099 span 17 * 4297 days, so a date is encoded as two mixed-radix digits.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = [17, 4297]

_COUNTRY_CODE_PATTERN = r"^(?:\+(?:[17]|\d{3}(?=\D)|\d\d)|1(?=\D))"


def _extract_matches(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    replacement_strings = replacements.cast("array<string>")
    parts = F.zip_with(
        F.split(value, pattern),
        replacement_strings,
        lambda gap, repl: F.concat_ws("", gap, repl),
    )
    return F.array_join(parts, "")


def _extract_digits(value: Column) -> Column:
    return _extract_matches(value, r"\d").cast("array<bigint>")


def _permute_decimal(digits: Column, key: Column) -> Column:
    return permute(digits, F.array_repeat(F.lit(10), F.size(digits)), key)


def _luhn_check_digit(payload: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(F.reverse(payload), luhn_term)
    return F.pmod(
        F.aggregate(terms, F.lit(0).cast("bigint"), lambda acc, x: acc - x), 10
    )


def _pseudonymize_card(value: Column, key: Column) -> Column:
    """Pseudonymize a Luhn-valid card number, keeping its first digit and recomputing the check digit."""

    def replace_digits(digits: Column) -> Column:
        count = F.size(digits)
        is_valid = _luhn_check_digit(F.slice(digits, 1, count - 1)) == F.element_at(
            digits, -1
        )
        middle = _permute_decimal(
            F.slice(digits, 2, count - 2), F.concat(key, digits[0])
        )
        payload = F.concat(F.slice(digits, 1, 1), middle)
        with_check_digit = let(
            payload, lambda x: F.array_append(x, _luhn_check_digit(x))
        )
        return F.when(is_valid, _replace_matches(value, r"\d", with_check_digit))

    return let(_extract_digits(value), replace_digits)


def _pseudonymize_iban(value: Column, key: Column) -> Column:
    """Pseudonymize an IBAN, keeping its country code and letters and recomputing the check digits."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def build_iban(bban: Column) -> Column:
        def mod97_step(acc: Column, char: Column) -> Column:
            return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

        chars = _extract_matches(F.concat(bban, country, F.lit("00")), r"\w")
        remainder = F.aggregate(chars, F.lit(0), mod97_step)
        return F.format_string("%s%02d%s", country, 98 - remainder, bban)

    digits = _permute_decimal(_extract_digits(account), F.concat(key, country))
    return F.when(
        build_iban(account) == value,
        let(_replace_matches(account, r"\d", digits), build_iban),
    )


def _pseudonymize_ssn(value: Column, key: Column) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 001-899 except 666, group 01+, serial 0001+."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return F.when(
        is_valid, let(permute(digits, F.lit([898, 99, 9999]), key), format_ssn)
    )


def _pseudonymize_ip_address(value: Column, key: Column) -> Column:
    """Pseudonymize an IPv4 address so that each octet keeps its digit count and stays below 256."""

    def replace_octets(octets: Column) -> Column:
        def lookup_by_width(values: list[int]) -> Column:
            return F.transform(octets, lambda octet: F.lit(values)[F.length(octet) - 1])

        lower_bounds = lookup_by_width([0, 10, 100])
        radices = lookup_by_width([10, 90, 156])
        permuted = permute(
            F.zip_with(octets, lower_bounds, lambda octet, low: octet - low),
            radices,
            key,
        )
        formatted = _replace_matches(
            value, r"\d+", F.zip_with(permuted, lower_bounds, lambda x, low: x + low)
        )
        return F.when(F.array_max(octets) < 256, formatted)

    return let(F.split(value, r"\.").cast("array<int>"), replace_octets)


def _pseudonymize_phone(value: Column, key: Column) -> Column:
    """Pseudonymize a phone number, keeping its country code and punctuation."""
    national = F.regexp_replace(value, _COUNTRY_CODE_PATTERN, "")
    permuted = _replace_matches(
        national, r"\d", _permute_decimal(_extract_digits(national), key)
    )
    return F.concat(F.regexp_extract(value, _COUNTRY_CODE_PATTERN, 0), permuted)


def _pseudonymize_date(value: Column, key: Column) -> Column:
    """Pseudonymize a valid date, keeping its format. A date maps to the same day in every format."""
    first_day = F.lit(_FIRST_DAY).cast("date")
    low_radix = _DAY_RADICES[1]

    def try_parse(fmt: str, pattern: str) -> Column:
        day_offset = F.when(
            value.rlike(f"^{pattern}$"),
            F.datediff(F.try_to_date(value, fmt), first_day),
        )
        return F.when(
            day_offset.isNotNull(),
            F.struct(day_offset.alias("day"), F.lit(fmt).alias("form")),
        )

    def permute_date(parsed: Column) -> Column:
        digits = F.array(F.floor(parsed["day"] / low_radix), parsed["day"] % low_radix)
        day_offset = let(
            permute(digits, F.lit(_DAY_RADICES), key), lambda x: x[0] * low_radix + x[1]
        )
        new_date = F.date_add(first_day, day_offset.cast("int"))
        return F.when(
            parsed.isNotNull(), F.call_function("date_format", new_date, parsed["form"])
        )

    return let(
        F.coalesce(*(try_parse(*entry) for entry in _DATE_FORMATS.items())),
        permute_date,
    )


def _pseudonymize_email(value: Column, key: Column) -> Column:
    """Pseudonymize ASCII letters and digits before the last dot, keeping character class and case."""
    char_pattern = r"[A-Za-z0-9](?=.*\.)"

    def get_alphabet(char: Column) -> Column:
        return (
            F.when(char >= "a", string.ascii_lowercase)
            .when(char >= "A", string.ascii_uppercase)
            .otherwise(string.digits)
        )

    def permute_chars(chars: Column) -> Column:
        digits = F.transform(
            chars, lambda char: F.ascii(char) - F.ascii(get_alphabet(char))
        )
        permuted = permute(
            digits, F.transform(chars, lambda char: F.length(get_alphabet(char))), key
        )
        return F.zip_with(
            chars,
            permuted,
            lambda char, digit: F.char(F.ascii(get_alphabet(char)) + digit),
        )

    return _replace_matches(
        value, char_pattern, let(_extract_matches(value, char_pattern), permute_chars)
    )


# Maps each PII type to its regex and its pseudonymizer, which returns null for invalid values.
PII_TYPES: dict[str, tuple[str, Callable[[Column, Column], Column]]] = {
    "email": (
        r"[\p{L}\d_][\p{L}\d_.%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?(?<=\d))",
        _pseudonymize_iban,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "ip_address": (r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    "phone": (
        r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
        r"|\+1(?:[ .-]?\d){10}|\+[2-9](?:\)?[ .-]?\(?\d){7,14}",
        _pseudonymize_phone,
    ),
    "date": ("|".join(dict.fromkeys(_DATE_FORMATS.values())), _pseudonymize_date),
}


def pseudonymize(
    docs: DataFrame,
    key: str,
    text_col: str = "text",
    kinds: tuple[str, ...] = tuple(PII_TYPES),
) -> DataFrame:
    """Replace valid PII values in ``text_col`` with pseudonyms, leaving all other text unchanged.

    Adds ``n_pseudonyms`` and ``pseudonym_kinds`` (the PII type of each replaced value, in order),
    overwriting any existing columns with those names. Rows are processed independently, including
    duplicates. A null text stays null and has no pseudonyms. Values embedded in a longer word or
    number are ignored.

    Anyone with ``key``, or with its digest from the query plan, can reverse the pseudonymization.
    """
    digest = hashlib.sha256(key.encode()).hexdigest()
    pii_pattern = "|".join(PII_TYPES[kind][0] for kind in kinds)
    candidate_pattern = (
        rf"(?<!\w)(?<!\d\.)(?:{pii_pattern})(?!\.\d)(?:(?!\w)|(?=T\d\d:))"
    )
    original = F.col(text_col).cast("string")

    def pseudonymize_match(value: Column) -> Column:
        def tag_with_kind(kind: str | None, replacement: Column) -> Column:
            return F.struct(
                F.lit(kind).cast("string").alias("kind"), replacement.alias("value")
            )

        def try_kind(kind: str) -> Column:
            pattern, pseudonymizer = PII_TYPES[kind]
            pseudonym = F.when(
                value.rlike(f"^(?:{pattern})$"),
                pseudonymizer(value, F.lit(digest + kind)),
            )
            return let(
                pseudonym, lambda x: F.when(x.isNotNull(), tag_with_kind(kind, x))
            )

        return F.coalesce(*map(try_kind, kinds), tag_with_kind(None, value))

    def build_result(replacements: Column) -> Column:
        found_kinds = F.coalesce(F.array_compact(replacements["kind"]), F.array())
        rewritten = F.when(
            F.size(found_kinds) > 0,
            _replace_matches(original, candidate_pattern, replacements["value"]),
        )
        return F.struct(
            rewritten.otherwise(original).alias(text_col),
            F.size(found_kinds).alias("n_pseudonyms"),
            found_kinds.alias("pseudonym_kinds"),
        )

    # Every PII type contains a digit or "@", and checking for those is much cheaper than the full regex.
    replacements = F.when(
        original.rlike("[0-9@]"),
        F.transform(_extract_matches(original, candidate_pattern), pseudonymize_match),
    )
    output_cols = [text_col, "n_pseudonyms", "pseudonym_kinds"]
    return with_struct_fields(
        docs, evaluate_once(let(replacements, build_result)), output_cols
    )
