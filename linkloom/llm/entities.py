"""Detect PII and secrets in text using regular expressions that run in the JVM."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    concat,
    concat_ws,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from linkloom.llm.columns import ascii_lower

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Isabel Jane Jennifer Jessica "
        "Julia Laura Linda Lucía Maria María Marie Mary Olivia Patricia Sabine Sarah Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John José Joseph "
        "Juan Klaus Luis Manuel Matthew Michael Paul Peter Pierre Richard Robert Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
# Honorifics that precede a name. Only the abbreviated ones may end with a period.
SHORT_TITLES = ("Dr", "Mme", "Mr", "Mrs", "Ms", "Prof")
TITLES = (
    *SHORT_TITLES,
    "Frau",
    "Herr",
    "Madame",
    "Miss",
    "Monsieur",
    "Señor",
    "Señora",
)

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
NOT_IN_NUMBER = r"(?<!\d[.,])"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"
ANY_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
ANY_TITLE = "|".join([*(rf"{title}\." for title in SHORT_TITLES), *TITLES])
FULL_NAME = (
    rf"(?=\p{{Lu}}){WORD_START}(?:(?:(?:{ANY_TITLE}) ){{1,3}}(?:{CAPITALISED_WORD} )?|({ANY_GIVEN_NAME}) (?!\1{WORD_END}))"
    rf"{CAPITALISED_WORD}{WORD_END}"
)


class Detector(NamedTuple):
    """Regexes for one kind of mention: a `context` prefix, which is preserved, and the `value` to replace."""

    kind: str
    context: str
    value: str


DETECTORS = (
    Detector(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    Detector(
        "secret",
        r"""(?i:token|secret|password|passwd|apikey|key)["']?[ \t]{0,4}[:=][ \t]{0,4}["']?""",
        r"(?=[A-Za-z_+/-]{0,64}\d|\w{32})[\w+/-]{8,}+",
    ),
    Detector("secret", r"(?:AKIA|ASIA|gh[opsru]_|sk-|xox[abp]-)", r"[\w-]{16,}+"),
    Detector(
        "card",
        NOT_IN_NUMBER,
        r"\d{16}|(?:2[2-7]|[3-6]\d)\d\d(?:[ -]\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    ),
    Detector("ssn", NOT_IN_NUMBER, r"\d{3}-\d\d-\d{4}"),
    Detector("phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"),
    Detector(
        "phone",
        r"\+(?:[17]|\d{2,3}(?=[ .(-])|\d\d)[ .-]?",
        r"(?:\(\d{1,4}\)|\d\d)(?:[ .-]?\d){5,10}(?!\.\d)",
    ),
    Detector("ipv4", r"(?<!\d\.)", rf"(?:{OCTET}\.){{3}}{OCTET}(?!\.\d)"),
    Detector(
        "ipv6",
        "",
        r"\p{XDigit}{4}(?::\p{XDigit}{1,4}){7}|\p{XDigit}{4}(?::\p{XDigit}{1,4}){0,5}:(?::\p{XDigit}{1,4}){1,6}",
    ),
)
NUMERIC_KINDS = ("card", "ssn", "phone")
CASE_INSENSITIVE_KINDS = ("email", "ipv6")


def build_mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches all entity mentions in the text.

    Names are detected by a title or a common given name. Each word of a detected name is then matched
    anywhere in the same text, so a later standalone surname is also found.
    """
    name_words = flatten(
        transform(
            regexp_extract_all(text, lit(FULL_NAME), 0),
            lambda name: split(name, r"\.? "),
        )
    )
    detector_pattern = "|".join(
        f"{detector.context}(?:{detector.value})" for detector in DETECTORS
    )
    alternatives = concat_ws(
        "|", lit(detector_pattern), array_except(name_words, lit(list(TITLES)))
    )
    return concat(lit(f"{WORD_START}(?:"), alternatives, lit(f"){WORD_END}"))


def classify_mention(mention: Column) -> Column:
    """Return a struct of the mention's `kind` and its `value` without the context prefix."""
    result = struct(lit("name").alias("kind"), mention.alias("value"))
    for kind, context, value in reversed(DETECTORS):
        anchored_pattern = f"^{context}({value})$"
        entity = struct(
            lit(kind).alias("kind"),
            regexp_extract(mention, anchored_pattern, 1).alias("value"),
        )
        result = when(mention.rlike(anchored_pattern), entity).otherwise(result)
    return result


def canonicalize(kind: Column, value: Column) -> Column:
    """Normalize a value so that formatting variants of the same entity compare equal."""
    return (
        when(kind.isin(*NUMERIC_KINDS), regexp_replace(value, r"\D", ""))
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), ascii_lower(value))
        .otherwise(value)
    )
