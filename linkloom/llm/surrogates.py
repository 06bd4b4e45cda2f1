"""Column expressions that generate keyed surrogates, preserving an entity's kind, format, script and gender."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    left,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    reverse,
    sequence,
    sha2,
    split,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from linkloom.llm.entities import CASE_INSENSITIVE_KINDS, GIVEN_NAMES, NUMERIC_KINDS

HMAC_BLOCK_BYTES = 64
# The inclusive range of letters to sample from for each non-Latin script.
LETTER_RANGES = {
    "Arabic": "ءغ",
    "Cyrillic": "ая",
    "Devanagari": "कह",
    "Greek": "αρ",
    "Han": "一乿",
    "Hangul": "가걿",
    "Hebrew": "את",
    "Hiragana": "あん",
    "Katakana": "アン",
    "Thai": "กฮ",
}


class NamePhonemes(NamedTuple):
    """The letters and endings used to build synthetic names in one script. Endings are (female, male) pairs."""

    consonants: str
    vowels: str
    given_endings: tuple[str, str]
    surname_endings: tuple[str, str]


NAME_PHONEMES = {
    "Cyrillic": NamePhonemes(
        "бвгдзклмнпрст",
        "аеиоу",
        ("лина мила слава", "дим мир слав"),
        ("кова нина рева", "ков нин рев"),
    ),
    "Greek": NamePhonemes(
        "βγδκλμνπρστ",
        "αεηιο",
        ("λία νίκη ρίνα", "κλής νδρος τιος"),
        ("κίδου πούλου", "κίδης πουλος"),
    ),
    "Latin": NamePhonemes(
        "bcdfghklmnprstv",
        "aeiou",
        ("lia na rina", "mon ric rio"),
        ("da la ra ta", "ler man son ton"),
    ),
}
# Final letters (Latin, Cyrillic, Greek) that classify a name missing from GIVEN_NAMES as female.
FEMININE_ENDING = "(?:a|[ая]|[αάηήυύ])$"


def hmac_sha256(key: str | bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of a message."""
    secret = key.encode() if isinstance(key, str) else key
    if len(secret) > HMAC_BLOCK_BYTES:
        secret = hashlib.sha256(secret).digest()
    padded_key = secret.ljust(HMAC_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def generate_surrogate(
    kind: Column, entity: Column, seed: Column, attempt: int
) -> Column:
    """Generate a surrogate for a canonicalised entity. Names get longer on later attempts, so they never run out."""
    top_level_domain = regexp_extract(entity, r"\.[^.]*$", 0)
    address = left(entity, length(entity) - length(top_level_domain))
    return (
        when(kind == "name", _generate_name(entity, seed, attempt))
        .when(kind == "ipv4", _generate_ipv4(entity, seed))
        .when(kind.isin(*NUMERIC_KINDS), _generate_number(kind, entity, seed))
        .when(
            kind == "email",
            concat(_randomize_characters(address, seed), top_level_domain),
        )
        .when(
            entity.rlike(r"^[\p{XDigit}:-]+$"),
            _randomize_characters(entity, seed, "abcdef"),
        )
        .otherwise(_randomize_characters(entity, seed))
    )


def fallback_surrogate(kind: Column, seed: Column) -> Column:
    """Return a placeholder for an entity whose format has no unused values left."""
    return concat(lit("["), kind, lit(":"), left(seed, lit(32)), lit("]"))


def match_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Format a canonical surrogate with the punctuation and case of the value it replaces."""

    def replace_digit(character: Column, index: Column) -> Column:
        preceding_digits = regexp_count(left(value, index), lit(r"\d"))
        return when(
            character.rlike(r"\d"), substring(surrogate, preceding_digits + 1, 1)
        ).otherwise(character)

    def replace_letter(character: Column, index: Column) -> Column:
        return _match_case(character, substring(surrogate, index + 1, 1))

    return (
        when(surrogate.startswith("["), surrogate)
        .when(
            kind.isin(*NUMERIC_KINDS),
            array_join(transform(split(value, ""), replace_digit), ""),
        )
        .when(
            kind.isin(*CASE_INSENSITIVE_KINDS),
            array_join(transform(split(value, ""), replace_letter), ""),
        )
        .otherwise(surrogate)
    )


def _random_int(seed: Column, index: Column | int, upper_bound: Column | int) -> Column:
    return pmod(xxhash64(seed, lit(index)), lit(upper_bound)).cast("int")


def _random_letter(alphabet: Column | str, seed: Column, index: Column | int) -> Column:
    return substring(
        lit(alphabet), _random_int(seed, index, length(lit(alphabet))) + 1, 1
    )


def _random_word(words: Sequence[str], seed: Column) -> Column:
    return get(split(lit(" ".join(words)), " "), _random_int(seed, -1, len(words)))


def _match_case(reference: Column, character: Column) -> Column:
    return when(reference.rlike(r"\p{Lu}"), upper(character)).otherwise(character)


def _randomize_characters(
    value: Column, seed: Column, latin_alphabet: str = string.ascii_lowercase
) -> Column:
    """Replace each digit with a random digit and each letter with a random letter of the same script and case."""

    def replace_character(character: Column, index: Column) -> Column:
        alphabet = when(character.rlike(r"\p{N}"), string.digits).when(
            ~character.rlike(r"\p{L}"), character
        )
        for script, (first, last) in LETTER_RANGES.items():
            letters = "".join(map(chr, range(ord(first), ord(last) + 1)))
            alphabet = alphabet.when(character.rlike(rf"\p{{Is{script}}}"), letters)
        return _match_case(
            character, _random_letter(alphabet.otherwise(latin_alphabet), seed, index)
        )

    return array_join(transform(split(value, ""), replace_character), "")


def _generate_number(kind: Column, digits: Column, seed: Column) -> Column:
    """Generate random digits. Cards keep their network digit and pass the Luhn check; phone numbers keep a leading 0."""
    first_digit = substring(digits, 1, 1)
    remaining_positions = sequence(
        lit(2), length(digits) - (kind == "card").cast("int")
    )
    leading_choices = (
        when(kind == "ssn", "1234578")
        .when((kind == "card") | (first_digit == "0"), first_digit)
        .otherwise("23456789")
    )
    remaining_digits = transform(
        remaining_positions, lambda index: _random_letter(string.digits, seed, index)
    )
    payload = concat_ws("", _random_letter(leading_choices, seed, 1), remaining_digits)

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (2 - index % 2)
        return weighted - 9 * (weighted > 9).cast("int")

    terms = transform(split(reverse(payload), ""), luhn_term)
    luhn_sum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        kind == "card", concat(payload, pmod(-luhn_sum, lit(10)).cast("string"))
    ).otherwise(payload)


def _generate_ipv4(address: Column, seed: Column) -> Column:
    """Generate a random IPv4 address, preserving the number of digits in each octet."""

    def replace_octet(octet: Column, index: Column) -> Column:
        min_value, max_value = (
            element_at(lit(bounds), length(octet))
            for bounds in ([1, 10, 100], [9, 99, 254])
        )
        return (min_value + _random_int(seed, index, max_value - min_value + 1)).cast(
            "string"
        )

    return array_join(transform(split(address, r"\."), replace_octet), ".")


def _generate_name(name: Column, seed: Column, attempt: int) -> Column:
    """Generate a synthetic name with a matching ending. For known given names, the first attempt picks a common one."""

    def synthesize_name(phonemes: NamePhonemes, endings: str) -> Column:
        alphabets = (phonemes.consonants, phonemes.vowels) * (2 + attempt // 2)
        stem = (
            _random_letter(alphabet, seed, index)
            for index, alphabet in enumerate(alphabets)
        )
        return concat(upper(next(stem)), *stem, _random_word(endings.split(), seed))

    candidates = []
    for (script, gender), given_names in GIVEN_NAMES.items():
        endings = NAME_PHONEMES[script].given_endings[gender == "male"]
        replacement = (
            synthesize_name(NAME_PHONEMES[script], endings)
            if attempt
            else _random_word(given_names, seed)
        )
        candidates.append(when(name.isin(given_names), replacement))
    for script, phonemes in NAME_PHONEMES.items():
        female_surname, male_surname = (
            synthesize_name(phonemes, endings) for endings in phonemes.surname_endings
        )
        matches_script = name.rlike(rf"^\p{{Is{script}}}") | lit(script == "Latin")
        candidates.append(
            when(
                matches_script,
                when(name.rlike(FEMININE_ENDING), female_surname).otherwise(
                    male_surname
                ),
            )
        )
    return coalesce(*candidates)
