"""Detect person names in text and generate surrogates with the same script and gender.

A name is a title or a known given name, followed by one or two capitalised words. Once a name is
detected in a text, its words are also matched in upper case, as in a heading or a signature.
Caseless scripts are not supported. Name words other than known given names are treated as surnames.
"""

from __future__ import annotations

import hmac

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    concat,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    transform,
    upper,
    when,
    xxhash64,
)

# Common given names, by script and gender. None of them is also an everyday word.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Ana Anna Barbara Camille Carmen Charlotte Chloé Claire Claudia Elena Elizabeth Emily
        Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía
        Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan""",
    (
        "Latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Andrew Antoine Antonio Carlos Charles Daniel David Diego François
        George Hans James Javier John Jorge José Joseph Juan Jürgen Klaus Louis Luis Lukas Matthew
        Michael Miguel Mohammed Nicolas Paul Peter Pierre Richard Robert Stefan Thomas William""",
    ("Cyrillic", "female"): """
        Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна""",
    ("Cyrillic", "male"): """
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей""",
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία",
    ("Greek", "male"): "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος",
}
# Titles that precede a name, in English, German, French and Spanish.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Srta"
)
# Syllables and masculine suffixes used to generate surnames, by script.
SURNAME_PARTS = {
    "Latin": (
        "al bar cal dor fen gar hal kel lan mar nor pel ros tor wen",
        "by er ez ley man ton",
    ),
    "Cyrillic": (
        "бо ва го да же за ки ло ми но пе ру се ти фе шу",
        "ков лев мов нин ров тин",
    ),
    "Greek": (
        "βα γε δη ζα κο λα μα νι πα ρο σι τα φω χα",
        "δάκης λίδης νέλης ράκης τίδης",
    ),
}

# Capitalised words such as Smith, O'Brien, McLeod or each half of Müller-Lang.
CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:\p{Lu}\p{Ll}++)?(?![\p{L}\p{N}])"
# Capitalised or upper-case words, unless they are in the local part of an e-mail address.
NAME_WORD = rf"(?:{CAPITALISED}|\p{{Lu}}['’]?\p{{Lu}}++(?![\p{{L}}\p{{N}}]))(?![\w.%+-]{{0,64}}@)"

_ALL_GIVEN = " ".join(GIVEN_NAMES.values()).split()
_TITLE = f"(?:{'|'.join(TITLES.split())})"
_GIVEN = f"(?:{'|'.join(_ALL_GIVEN)})"
_FULL_NAME = (
    rf"(?=\p{{Lu}}\p{{L}}++\.? \p{{Lu}})(?<![\p{{L}}\p{{N}}])(?:(?:{_TITLE}\.? ){{1,3}}|{_GIVEN} )"
    rf"(?:\p{{Lu}}\. ){{0,2}}{CAPITALISED}(?:[ -]{CAPITALISED})?(?:-{CAPITALISED})?"
)


def extract_name_words(text: Column) -> Column:
    """Return the distinct words of the full or titled names in ``text``, in lower case."""
    names = array_join(regexp_extract_all(text, lit(_FULL_NAME), 0), " ")
    words = regexp_extract_all(names, lit(CAPITALISED), 0)
    return transform(array_except(words, lit(TITLES.split())), lambda word: lower(word))


def is_given_name(word: Column) -> Column:
    return lower(word).isin([name.lower() for name in _ALL_GIVEN])


def build_given_name_mapping(secret: bytes) -> dict[str, str]:
    """Map each given name to another of its script and gender using a keyed cyclic permutation."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.split(), key=lambda name: hmac.digest(secret, name.encode(), "sha256")
        )
        mapping.update(zip(map(str.lower, cycle), cycle[1:] + cycle[:1]))
    return mapping


def normalize_surname(surname: Column) -> Column:
    """Lowercase a surname and convert Russian feminine suffixes to their masculine form."""
    masculine = regexp_replace(lower(surname), "(ов|ев|ёв|ин)а$", "$1")
    return regexp_replace(masculine, "ская$", "ский")


def generate_surname(surname: Column, seed: Column, attempt: Column) -> Column:
    """Generate a surrogate in the script of ``surname``. Retries get longer to avoid collisions."""

    def pick(choices: str, position: Column) -> Column:
        return lit(choices.split())[
            pmod(xxhash64(seed, position), lit(len(choices.split())))
        ]

    def generate_for_script(script: str) -> Column:
        syllables, suffixes = SURNAME_PARTS[script]
        positions = sequence(lit(1), 2 + shiftright(attempt, 1))
        stem = array_join(
            transform(positions, lambda position: pick(syllables, position)), ""
        )
        return concat(stem, pick(suffixes, lit(0)))

    return (
        when(surname.rlike(r"\p{IsCyrillic}"), generate_for_script("Cyrillic"))
        .when(surname.rlike(r"\p{IsGreek}"), generate_for_script("Greek"))
        .otherwise(generate_for_script("Latin"))
    )


def match_inflection(surname: Column, surrogate: Column) -> Column:
    """Apply the letter case and grammatical gender of ``surname`` to ``surrogate``."""
    inflected = (
        when(normalize_surname(surname) != lower(surname), concat(surrogate, lit("а")))
        .when(
            surname.rlike(r"\p{IsGreek}(?<![ςΣ])$"), regexp_replace(surrogate, "ς$", "")
        )
        .otherwise(surrogate)
    )
    return match_case(surname, inflected)


def match_case(word: Column, name: Column) -> Column:
    return when(word == upper(word), upper(name)).otherwise(initcap(name))
