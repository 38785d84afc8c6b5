"""Replace PII with keyed, format-preserving pseudonyms, using only built-in SQL functions.

A value that passes its type's validation is encoded as mixed-radix digits (``places``), such that every combination
of digits is also a valid value. An alternating Feistel network (Black and Rogaway, "Ciphers with arbitrary finite
domains", 2002) permutes that domain: each round adds a keyed SHA-256 hash of one half of the digits to the other half.
Equal values therefore get the same pseudonym in every document, distinct values never collide, and the mapping is
reversible with the secret. No shuffle or lookup table is needed.
"""

from __future__ import annotations

import hashlib
from calendar import monthrange
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.functions.sql_text import let, quote, string_array
from reelfold.operators.skew import ensure_parallelism

FEISTEL_ROUNDS = 10


class PiiType(NamedTuple):
    """A PII type, defined by SQL expressions over ``found`` (the text matched by ``pattern``) and its ``digits``.

    ``places`` is an array of ``(value, radix)``, and ``render`` builds the pseudonym from the permuted ``values``.
    Patterns must have no capturing groups and must match a value and its pseudonym in the same way.
    """

    name: str
    pattern: str
    valid: str
    places: str
    render: str


def _split_chars(text: str) -> str:
    return f"split({text}, '')"


def _radix_place(value: str, radix: str | int) -> str:
    return f"named_struct('value', bigint({value}), 'radix', bigint({radix}))"


def _decimal_places(digits: str) -> str:
    return f"transform({_split_chars(digits)}, digit -> {_radix_place('digit', 10)})"


def _interleave(segments: str, replacements: str) -> str:
    return f"array_join(zip_with({segments}, {replacements}, (gap, filler) -> concat(gap, ifnull(filler, ''))), '')"


def _replace_digits(digits: str) -> str:
    """Build a SQL expression that replaces the digits of the matched text with ``digits``."""
    return _interleave("split(found, '[0-9]', -1)", _split_chars(digits))


def _luhn_remainder(digits: str) -> str:
    terms = f"transform({_split_chars(f'reverse({digits})')}, (digit, at) -> int(digit) * (1 + at % 2))"
    return f"aggregate({terms}, 0, (total, term) -> total + term - if(term > 9, 9, 0)) % 10"


def _iban_remainder(iban: str) -> str:
    rearranged = f"replace(substr({iban}, 5) || left({iban}, 4), ' ', '')"
    mod97_step = "(rest * if(char > '9', 100, 10) + int(conv(char, 36, 10))) % 97"
    return f"aggregate({_split_chars(rearranged)}, 0, (rest, char) -> {mod97_step})"


def _day_label_pattern(day: str) -> str:
    """Build SQL for a day label's letter/digit mask. May gets its own, as it is both a full and an abbreviated name."""
    return f"mask(replace({day}, 'May'))"


def _build_date_type(
    name: str, pattern: str, year: int, month: int, day: int
) -> PiiType:
    """Build a PII type for dates from 1900 to 2099, a range of 17 * 4297 days.

    ``year``, ``month`` and ``day`` are the 1-based start positions of those fields in the matched digits.
    """
    fields = {year: ("year", 4), month: ("month", 2), day: ("day", 2)}
    iso_parts = ", ".join(
        f"substr(digits, {start}, {width})" for start, (_, width) in fields.items()
    )
    days = f"datediff(try_cast(concat_ws('-', {iso_parts}) AS date), DATE '1900-01-01')"
    formatted = " || ".join(
        f"lpad({field}(moved), {width}, '0')"
        for _, (field, width) in sorted(fields.items())
    )
    return PiiType(
        name,
        pattern,
        valid=f"{days} BETWEEN 0 AND 17 * 4297 - 1",
        places=let(
            "days",
            days,
            f"array({_radix_place('days DIV 4297', 17)}, {_radix_place('days % 4297', 4297)})",
        ),
        render=let(
            "moved",
            "date_add(DATE '1900-01-01', int(values[0] * 4297 + values[1]))",
            _replace_digits(formatted),
        ),
    )


_NEW_DIGITS = "array_join(values, '')"
_OCTETS = "split(found, '[.]')"
_MIN_OCTET = "array(0, 10, 100)[length(octet) - 1]"
_LOCAL_PART_CHARS = _split_chars("substring_index(found, '@', 1)")
_ALPHABET_START = """CASE WHEN char BETWEEN 'a' AND 'z' THEN 97 WHEN char BETWEEN 'A' AND 'Z' THEN 65
    WHEN char BETWEEN '0' AND '9' THEN 48 ELSE ascii(char) END"""
_ALPHABET_SIZE = "CASE WHEN lower(char) != upper(char) THEN 26 WHEN char BETWEEN '0' AND '9' THEN 10 ELSE 1 END"
_SUBSCRIBER_LENGTH = "least(10, length(digits) - int(startswith(found, '+')))"
_SLASHED_DATE = r"\d\d/\d\d/\d{4}"
_YEAR = "int(right(digits, 4))"
_YEAR_INDEX = f"{_YEAR} - 1900"
_IS_LEAP_YEAR = f"{_YEAR} BETWEEN 1904 AND 2096 AND {_YEAR} % 4 = 0"
# The 221 dates of a non-leap year whose day cannot be mistaken for a month, formatted as ddMM.
_UNAMBIGUOUS_DAYS = string_array(
    f"{day}{month:02}"
    for month in range(1, 13)
    for day in range(13, monthrange(2001, month)[1] + 1)
)
# English month names. Their three-letter abbreviations are also matched.
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NUMBERS = {
    name: number
    for number, month in enumerate(_MONTHS, 1)
    for name in (month, month[:3])
}
_MONTH = f"(?=[A-Z])(?:{'|'.join(_MONTH_NUMBERS)})"
_TEXTUAL_DATE = rf"(?:\d\d? {_MONTH}|{_MONTH} \d\d?,) (?:19|20)\d\d"
# Day-of-year labels such as "May5": the matched day, all days, and the days with the same format as the match.
_TEXTUAL_DAY = "regexp_extract(found, '[A-Za-z]+', 0) || string(int(digits) DIV 10000)"
_TEXTUAL_DAYS = " ".join(
    f"{name}{day + 1}"
    for name, number in _MONTH_NUMBERS.items()
    for day in range(monthrange(2001, number)[1])
)
_SAME_FORMAT_DAYS = let(
    "shape",
    _day_label_pattern(_TEXTUAL_DAY),
    f"filter(split('{_TEXTUAL_DAYS}', ' '), label -> {_day_label_pattern('label')} = shape)",
)

# Preserves the domain and each character's class (lowercase, uppercase or digit).
EMAIL = PiiType(
    "email",
    r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    valid="true",
    places=f"transform({_LOCAL_PART_CHARS}, char -> {_radix_place(f'ascii(char) - {_ALPHABET_START}', _ALPHABET_SIZE)})",
    render=f"""array_join(zip_with({_LOCAL_PART_CHARS}, values, (char, value) -> chr({_ALPHABET_START} + value)), '')
        || '@' || substring_index(found, '@', -1)""",
)
# Preserves letters and recomputes the two check digits.
IBAN = PiiType(
    "iban",
    r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
    valid=f"length(digits) > 7 AND left(digits, 2) BETWEEN '02' AND '98' AND {_iban_remainder('found')} = 1",
    places=_decimal_places("substr(digits, 3)"),
    render=let(
        "blank",
        _replace_digits(f"'00' || {_NEW_DIGITS}"),
        f"left(blank, 2) || lpad(98 - {_iban_remainder('blank')}, 2, '0') || substr(blank, 5)",
    ),
)
# Preserves the first digit, which identifies the card network, and recomputes the Luhn check digit.
CARD = PiiType(
    "card",
    r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    valid=f"left(digits, 1) BETWEEN '2' AND '6' AND {_luhn_remainder('digits')} = 0",
    places=_decimal_places("substr(digits, 2, length(digits) - 2)"),
    render=let(
        "body",
        f"left(digits, 1) || {_NEW_DIGITS}",
        _replace_digits(
            f"""body || string((10 - {_luhn_remainder("body || '0'")}) % 10)"""
        ),
    ),
)
# At most the last ten digits change, so a number has the same pseudonym with and without its country code.
PHONE = PiiType(
    "phone",
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}",
    valid="NOT startswith(found, '+0')",
    places=_decimal_places(f"right(digits, {_SUBSCRIBER_LENGTH})"),
    render=_replace_digits(
        f"left(digits, length(digits) - {_SUBSCRIBER_LENGTH}) || {_NEW_DIGITS}"
    ),
)
# Area numbers range from 001 to 899, excluding 666. Group numbers start at 01 and serial numbers at 0001.
SSN = PiiType(
    "ssn",
    r"\d{3}-\d\d-\d{4}",
    valid="NOT found RLIKE '^(000|666|9)|-00-|0000$'",
    places=f"""array({_radix_place("int(left(digits, 3)) - if(digits > '666', 2, 1)", 898)},
        {_radix_place("int(right(digits, 4)) - 1", 9999)}, {_radix_place("int(substr(digits, 4, 2)) - 1", 99)})""",
    render="format_string('%03d-%02d-%04d', values[0] + if(values[0] < 665, 1, 2), values[2] + 1, values[1] + 1)",
)
# Preserves the number of digits in each octet.
IPV4 = PiiType(
    "ipv4",
    r"\d{1,3}(?:\.\d{1,3}){3}",
    valid=f"forall({_OCTETS}, octet -> int(octet) BETWEEN {_MIN_OCTET} AND 255)",
    places=f"""transform({_OCTETS},
        octet -> {_radix_place(f"int(octet) - {_MIN_OCTET}", "array(10, 90, 156)[length(octet) - 1]")})""",
    render=f"array_join(zip_with({_OCTETS}, values, (octet, value) -> {_MIN_OCTET} + value), '.')",
)
# Slash-separated dates are parsed month-first where possible. The rest, such as 25/12/1984, are permuted among
# themselves so that a pseudonym parses the same way as its original. Their 49 leap days form a separate domain.
DAY_FIRST_DATE = PiiType(
    "date",
    _SLASHED_DATE,
    valid=f"array_contains({_UNAMBIGUOUS_DAYS}, left(digits, 4)) AND {_YEAR} BETWEEN 1900 AND 2099",
    places=f"""array({_radix_place(f"array_position({_UNAMBIGUOUS_DAYS}, left(digits, 4)) - 1", 221)},
        {_radix_place(_YEAR_INDEX, 200)})""",
    render=_replace_digits(
        f"{_UNAMBIGUOUS_DAYS}[int(values[0])] || string(1900 + values[1])"
    ),
)
DAY_FIRST_LEAP_DAY = PiiType(
    "date",
    _SLASHED_DATE,
    valid=f"left(digits, 4) = '2902' AND {_IS_LEAP_YEAR}",
    places=let(
        "leap",
        f"({_YEAR} - 1904) DIV 4",
        f"array({_radix_place('leap DIV 7', 7)}, {_radix_place('leap % 7', 7)})",
    ),
    render="left(found, length(found) - 4) || string(1904 + 4 * (values[0] * 7 + values[1]))",
)
# For dates such as 5 March 1984 or Mar 5, 1984, the lengths of the day and the month name are preserved. May, August
# and September therefore map to themselves, and only their day and year change.
TEXTUAL_DATE = PiiType(
    "date",
    _TEXTUAL_DATE,
    valid=f"contains(' {_TEXTUAL_DAYS} ', ' ' || {_TEXTUAL_DAY} || ' ')",
    places=let(
        "alike",
        _SAME_FORMAT_DAYS,
        f"array({_radix_place(f'array_position(alike, {_TEXTUAL_DAY}) - 1', 'size(alike)')}, {_radix_place(_YEAR_INDEX, 200)})",
    ),
    render=let(
        "moved",
        f"split({_SAME_FORMAT_DAYS}[int(values[0])], '(?=[0-9])', 2)",
        f"""regexp_replace({_replace_digits("lpad(moved[1], length(digits) - 4, '0') || string(1900 + values[1])")},
            '[A-Za-z]+', moved[0])""",
    ),
)
TEXTUAL_LEAP_DAY = DAY_FIRST_LEAP_DAY._replace(
    pattern=_TEXTUAL_DATE,
    valid=f"{_TEXTUAL_DAY} IN ('Feb29', 'February29') AND {_IS_LEAP_YEAR}",
)
DATES = (
    _build_date_type(
        "date", r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d", year=1, month=5, day=7
    ),
    _build_date_type("date", r"\d\d\.\d\d\.\d{4}", year=5, month=3, day=1),
    _build_date_type("date", _SLASHED_DATE, year=5, month=1, day=3),
    DAY_FIRST_DATE,
    DAY_FIRST_LEAP_DAY,
    TEXTUAL_DATE,
    TEXTUAL_LEAP_DAY,
)
PII_TYPES = (EMAIL, IBAN, CARD, PHONE, SSN, IPV4, *DATES)


def pseudonymize(
    documents: DataFrame, secret: str, kinds: tuple[PiiType, ...] = PII_TYPES
) -> DataFrame:
    """Replace PII throughout ``text`` with pseudonyms, and add ``pii_kinds``, the type of each replacement in order.

    Text length is preserved. Matches that fail validation or are part of a longer word or number are left unchanged.
    Null text stays null and gets an empty ``pii_kinds``. Rows are processed independently, so duplicate rows get
    identical results. A key derived from ``secret`` appears in the query plan; set
    ``spark.sql.redaction.string.regex`` to ``key:[0-9a-f]+`` to redact it from logs.
    """
    return _replace_pii(documents, secret, kinds, forward=True)


def restore(
    documents: DataFrame, secret: str, kinds: tuple[PiiType, ...] = PII_TYPES
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same ``secret`` and ``kinds``."""
    return _replace_pii(documents, secret, kinds, forward=False)


def _replace_pii(
    documents: DataFrame, secret: str, kinds: tuple[PiiType, ...], forward: bool
) -> DataFrame:
    if not secret:
        raise ValueError("The secret must not be empty")
    key = f"key:{hashlib.sha256(secret.encode()).hexdigest()}"
    combined_pattern = "|".join(dict.fromkeys(kind.pattern for kind in kinds))
    # The only letter allowed directly after a date is the T separator of a timestamp.
    pattern = quote(
        rf"(?<!\w)(?<!\d[./-])(?:{combined_pattern})(?!(?!T\d\d:)\w|[./-]\d)"
    )

    when_clauses = " ".join(
        f"""WHEN if(found RLIKE {quote(f"^(?:{kind.pattern})$")}, {kind.valid}, false) THEN named_struct(
            'kind', '{kind.name}', 'text', {let("values", _feistel_permute(kind, key, forward), kind.render)})"""
        for kind in kinds
    )
    unchanged_match = "named_struct('kind', string(NULL), 'text', found)"
    replacement = let(
        "digits",
        "regexp_replace(found, '[^0-9]', '')",
        f"CASE {when_clauses} ELSE {unchanged_match} END",
    )
    replaced_text = let(
        "pieces",
        f"transform(regexp_extract_all(whole, {pattern}, 0), found -> {replacement})",
        f"named_struct('text', {_interleave(f'split(whole, {pattern}, -1)', 'pieces.text')}, "
        "'kinds', array_compact(pieces.kind))",
    )
    unchanged_text = (
        "named_struct('text', whole, 'kinds', CAST(array() AS array<string>))"
    )
    result = let(
        "whole",
        "row.text",
        f"if(whole RLIKE '[0-9@]', {replaced_text}, {unchanged_text})",
    )

    # A generator is evaluated once per row, whereas a projection could be inlined into each of its uses.
    df = (
        ensure_parallelism(documents)
        .select(F.struct("*").alias("row"))
        .select("row", F.expr(f"inline(array({result}))"))
    )
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("pii_kinds", F.col("kinds"))
    )
    return df.select(updated_row.alias("row")).select("row.*")


def _feistel_permute(kind: PiiType, key: str, forward: bool) -> str:
    """Build SQL that applies the Feistel network to ``kind.places``, with even and odd positions as the two halves."""
    rounds = (
        f"sequence(1, {FEISTEL_ROUNDS})"
        if forward
        else f"sequence({FEISTEL_ROUNDS}, 1)"
    )
    other_half = "array_join(filter(state, (value, at) -> (at + step) % 2 = 1), ' ')"
    seed = f"concat_ws('/', '{key}', '{kind.name}', array_join(places.radix, ' '), step, {other_half})"
    shift = "bigint(conv(left(sha2(concat_ws('/', seed, at), 256), 15), 16, 10))"
    shifted = f"pmod(value {'+' if forward else '-'} {shift}, places[at].radix)"
    round_expr = let(
        "seed",
        seed,
        f"transform(state, (value, at) -> if((at + step) % 2 = 0, {shifted}, value))",
    )
    return let(
        "places",
        kind.places,
        f"aggregate({rounds}, places.value, (state, step) -> {round_expr})",
    )
