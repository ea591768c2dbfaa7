"""Format and split personal names, and derive usernames from them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.functions.text import (
    ColumnOrName,
    single_spaced,
    strip_text,
    remove_chars,
)

# Transliterations for the surname part of a username. Uppercase letters are left unchanged.
TRANSLITERATIONS = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"}

# Surnames with these leading or inner particles are joined into one word instead of hyphenated.
LEADING_PARTICLES = ("van ", "Van ", "von ", "Von ", "de ", "De ")
INNER_PARTICLES = (" zu ", " Zu ", " Nguyen", " nguyen")

# A title that prefixes a surname, and its abbreviation in usernames.
TITLE, SHORT_TITLE = "Freiin von ", "Von"


class NameParts(NamedTuple):
    first: Column
    last: Column


def given_name_token(first_name: ColumnOrName) -> Column:
    """Build the given-name part of a username, removing spaces and quotes but preserving case and umlauts."""
    return remove_chars(strip_text(first_name), " '\"")


def surname_token(last_name: ColumnOrName) -> Column:
    """Build the surname part of a username: remove apostrophes, transliterate umlauts and join the words."""
    surname = remove_chars(strip_text(last_name), "'")
    for letter, replacement in TRANSLITERATIONS.items():
        surname = F.replace(surname, F.lit(letter), F.lit(replacement))
    return _join_surname_words(surname)


def _join_surname_words(surname: Column) -> Column:
    particle_pattern = f"(?s)^(?!{TITLE})(?:{'|'.join(LEADING_PARTICLES)}|.*?(?:{'|'.join(INNER_PARTICLES)}))"
    separator = F.when(surname.rlike(particle_pattern), "").otherwise("-")
    joined = F.replace(
        F.regexp_replace(surname, f"^{TITLE}", SHORT_TITLE), F.lit(" "), separator
    )
    return F.when(surname.contains(" "), joined).otherwise(surname)


def username(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Return ``Given.Surname``, or null if either name is null. People with the same name get the same username."""
    return F.concat(given_name_token(first_name), F.lit("."), surname_token(last_name))


def student_email(
    first_name: ColumnOrName, last_name: ColumnOrName, site: Site = DEFAULT_SITE
) -> Column:
    return F.concat(username(first_name, last_name), F.lit(site.student_suffix))


def verbatim_student_email(
    first_name: ColumnOrName, last_name: ColumnOrName, site: Site = DEFAULT_SITE
) -> Column:
    """Build the student email shown on class lists, preserving umlauts and double quotes."""
    given_name = remove_chars(strip_text(first_name), " '")
    surname = _join_surname_words(remove_chars(strip_text(last_name), "'"))
    return F.concat(given_name, F.lit("."), surname, F.lit(site.student_suffix))


def has_staff_email(email: ColumnOrName, site: Site = DEFAULT_SITE) -> Column:
    """Check whether the email is in the staff domain (case-sensitive). Never returns null."""
    return F.coalesce(strip_text(email).endswith(site.staff_suffix), F.lit(False))


def staff_username(
    first_name: ColumnOrName,
    last_name: ColumnOrName,
    email: ColumnOrName,
    site: Site = DEFAULT_SITE,
) -> Column:
    """Return the local part of the employee's staff email, or generate a username as for students."""
    existing_username = F.replace(strip_text(email), F.lit(site.staff_suffix))
    return F.when(has_staff_email(email, site), existing_username).otherwise(
        username(first_name, last_name)
    )


def staff_address(
    first_name: ColumnOrName,
    last_name: ColumnOrName,
    email: ColumnOrName,
    site: Site = DEFAULT_SITE,
) -> Column:
    """Return the employee's existing staff email, or generate one from their name."""
    generated_email = F.concat(
        username(first_name, last_name), F.lit(site.staff_suffix)
    )
    return F.when(has_staff_email(email, site), strip_text(email)).otherwise(
        generated_email
    )


def in_student_domain(email: ColumnOrName, site: Site = DEFAULT_SITE) -> Column:
    return F.lower(email).endswith(site.student_suffix.lower())


def mail_nickname(email: ColumnOrName) -> Column:
    return F.substring_index(email, "@", 1)


def last_comma_first(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Return ``Last, First``, or null if either name is null."""
    return F.concat(last_name, F.lit(", "), first_name)


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Return ``First Last``, or null if either name is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def split_name_last_word(name: ColumnOrName) -> NameParts:
    """Split off the last word as the surname: ``Ann Marie Lee`` becomes ``Ann Marie`` and ``Lee``."""
    stripped = strip_text(name)
    last = F.substring_index(stripped, " ", -1)
    return NameParts(F.left(stripped, F.length(stripped) - F.length(last) - 1), last)


def split_name_first_word(name: ColumnOrName) -> NameParts:
    """Split off the first word as the given name: ``Ann Marie Lee`` becomes ``Ann`` and ``Marie Lee``."""
    normalized = single_spaced(name)
    first = F.substring_index(normalized, " ", 1)
    return NameParts(first, F.substr(normalized, F.length(first) + 2))


def split_name_comma(name: ColumnOrName) -> NameParts:
    """Split ``Last, First``, ignoring extra parts. The first name is null if the separator is missing."""
    parts = F.split(name, ", ")
    return NameParts(strip_text(F.get(parts, 1)), strip_text(F.get(parts, 0)))
