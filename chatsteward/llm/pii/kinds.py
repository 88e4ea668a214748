"""PII kind definitions: candidate patterns, and the positive and negative evidence for each kind.

Patterns use Java regex syntax. They match only from the start of a character run and use possessive quantifiers, so
they run in linear time without growing the stack, even if the text is a single very long word or number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsteward.llm.columns import let, total

# Common given names and surnames in English, German, French and Spanish, and some that are frequent worldwide.
# Use a `Gazetteer` for longer lists.
GIVEN_NAMES = """
    Adam Ahmed Alejandro Alexander Ali Alice Amanda Amy Andrea Andreas Andrew Angela Anna Anne Anthony Antoine Antonio
    Ashley Barbara Benjamin Betty Bob Brian Camille Carlos Carmen Carol Catherine Charles Christine Christopher Claire
    Claudia Cynthia Daniel David Deborah Dennis Diego Donald Donna Dorothy Edward Elena Elizabeth Emily Emma Eric Fatima
    Fernando Francisco François Gary George Gregory Hannah Hans Helen Henry Isabel Ivan Jacob Jacques James Jane Jason
    Javier Jean Jeffrey Jennifer Jessica John Jonathan Jorge José Joseph Joshua Juan Julia Jürgen Justin Karen Kathleen
    Kenneth Kevin Kimberly Klaus Larry Laura Linda Lisa Lucía Luis Lukas Manuel Margaret Maria María Marie Mary Matthew
    Melissa Michael Michel Michelle Miguel Mohammed Monika Nancy Nathalie Nicholas Nicolas Nicole Olga Olivia Omar Pablo
    Patricia Patrick Paul Pedro Peter Philippe Pierre Priya Rachel Rebecca Richard Robert Ronald Ryan Sabine Samuel
    Sandra Sarah Scott Sharon Sophie Stefan Stephanie Stephen Steven Susan Thomas Timothy Ursula William Wolfgang
"""
SURNAMES = """
    Anderson Becker Bernard Chen Clark Davis Dubois Dupont Fernández Fischer Garcia García González Harris Hernandez
    Johnson Jones Khan Kumar Lewis Lopez López Martinez Martínez Meyer Miller Moore Moreau Müller Nguyen Patel Pérez
    Robinson Rodriguez Rodríguez Sánchez Schmidt Schneider Singh Smith Taylor Thompson Wagner Wang Weber Williams Wilson
"""
# Capitalized words that indicate a location, organization, document or date rather than a person.
NOT_PERSONS = """
    Agreement Airport Avenue Bank Center Church City College Commons Company Corporation County Department Foundation
    Friday General Hospital Hotel Inc Institute International Lake Library License Ltd Monday Museum National New Park
    Policy Public River Road Saint San Saturday School States Street Sunday Thursday Tuesday United University Version
    Wednesday
"""
# Honorifics and salutations that precede a name.
TITLES = "Dear Dr Frau Hello Herr Hi Madame Miss Monsieur Mr Mrs Ms Prof Señor Señora"
STREET_WORDS = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Rue Square Street Terrace Way"
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton protonmail yahoo yandex"
ROLE_MAILBOXES = (
    "abuse admin contact help info no-reply noreply postmaster sales support webmaster"
)
# IBAN country codes and common access key prefixes.
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE"
KEY_PREFIXES = "AIza AKIA ASIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
# Password placeholders used in forms and documentation.
NOT_PASSWORDS = (
    "empty false hidden none null optional redacted required string true your"
)


def any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def whole_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}}){any_of(words)}(?!\p{{L}})"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII kind. `pattern` extracts candidates from texts that pass the cheaper `needs` prefilter.

    `well_formed` returns true, false, or null if the format is inconclusive. `listed` and `excluded` are the positive
    and negative gazetteer patterns, and `cues` are context keywords. For a `base` kind, a candidate is reported if and
    only if it is well-formed, regardless of its classifier score.
    """

    name: str
    pattern: str
    needs: str
    cues: str
    well_formed: Callable[[Column], Column] | None = None
    listed: str | None = None
    excluded: str | None = None
    base: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check that `value` has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    def is_valid(digits: Column) -> Column:
        checksum = total(
            F.transform(
                F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
            )
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), is_valid)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map letters to 10-35, and check mod 97 is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[^ ]"), 0), F.lit(0), update_remainder
        )
        == 1
    )


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _accept_if_matches(pattern: str) -> Callable[[Column], Column]:
    """Build a validator that returns true if `pattern` matches, and null (abstain) otherwise."""
    return lambda value: F.when(value.rlike(pattern), True)


def _reject_unless_matches(pattern: str) -> Callable[[Column], Column]:
    """Build a validator that returns false if `pattern` does not match, and null (abstain) otherwise."""
    return lambda value: F.when(~value.rlike(pattern), False)


_DIGIT = "[0-9]"
_MAILBOX = "[A-Za-z0-9._%+-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_MAIL_CUES = "contact correo courriel e-mail email mail mailto reach write"
_PHONE_CUES = "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone whatsapp"
_PASSWORD_CUES = "contraseña passcode passphrase passwd password passwort pwd"
_KEY_INITIALS = "".join(sorted({prefix[0] for prefix in KEY_PREFIXES.split()}))
_MAIL_LISTS = {
    "listed": f"(?i){whole_word_pattern(MAIL_PROVIDERS)}",
    "excluded": f"(?i)^{whole_word_pattern(ROLE_MAILBOXES)}",
}

PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues=_MAIL_CUES,
        well_formed=lambda value: F.lit(True),
        base=True,
        **_MAIL_LISTS,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs=_DIGIT,
        cues="address client host ip login visitor",
        well_formed=_is_ipv4_address,
        excluded=r"^(?:0|10|127|169\.254|192\.168|255)\.",
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs=_DIGIT,
        cues="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        well_formed=_is_card_number,
        listed=r"^(?=.{15,19}$)(?:4|5[1-5]|3[47]|6011)",
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=_DIGIT,
        cues=_PHONE_CUES,
        well_formed=lambda value: F.length(_extract_digits(value)).between(9, 15),
        listed=r"^\+(?:1|33|34|39|41|43|44|49|52|55|61|81|86|91)",
        base=True,
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        needs=r"[\[(]at[\])]",
        cues=_MAIL_CUES,
        well_formed=_accept_if_matches(r"[A-Za-z]{2}$"),
        **_MAIL_LISTS,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+.(-])(?<![0-9)] )(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![\w-]|[ .][0-9])",
        needs=_DIGIT,
        cues=_PHONE_CUES,
        well_formed=_accept_if_matches(r"^(?:\(|0[1-9]|[2-9][0-9]{2}([.-])[0-9]{3}\1)"),
        excluded=r"^\(?0?8(?:00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs=_DIGIT,
        cues="security ssn tax taxpayer",
        well_formed=lambda value: value.rlike(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PiiKind(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        needs=_DIGIT,
        cues="account bank compte cuenta iban konto transfer",
        well_formed=_is_iban,
        excluded=f"^(?!{any_of(IBAN_COUNTRIES)})",
    ),
    PiiKind(
        "secret",
        rf"(?<![\w-])(?=[\w-]{{12}})(?:(?={any_of(KEY_PREFIXES)})|(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z]))[\w-]++",
        needs=f"(?=[0-9{_KEY_INITIALS}])(?:[0-9]|{any_of(KEY_PREFIXES)})",
        cues=f"{_PASSWORD_CUES} apikey bearer credential key secret token",
        well_formed=_accept_if_matches(r"^(?:A[KS]IA[A-Z0-9]{16}|gh[opsu]_\w{36})$"),
        listed=f"^{any_of(KEY_PREFIXES)}",
    ),
    PiiKind(
        "password",
        rf"""(?<=[:= "'])(?<=[:=] ?["']?)(?<=(?iu:{any_of(_PASSWORD_CUES)})["']? ?[:=] ?["']?)[^\s"',;]{{4,}}+""",
        needs="[:=]",
        cues=_PASSWORD_CUES,
        excluded=rf"(?i)^(?:[$<{{%*\[]|{any_of(NOT_PASSWORDS)}\W*+$)",
    ),
    PiiKind(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4})(?![\w/-]|\.[0-9])",
        needs=_DIGIT,
        cues="birth birthday born dob geboren geburtsdatum nacimiento naissance",
        well_formed=_reject_unless_matches(
            rf"^(?:(?:19|20)..-(?:0[1-9]|1[0-2])-{_DAY}|{_DAY}[./]{_DAY}[./](?:19|20)..)$"
        ),
    ),
    PiiKind(
        "street_address",
        rf"(?<![\w.-])[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,4}}+(?!\w)",
        needs=_DIGIT,
        cues="address adresse deliver dirección live lives resides ship",
        listed=whole_word_pattern(STREET_WORDS),
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}0-9])(?!{whole_word_pattern(TITLES)})"
        rf"{_CAPITALISED}(?: \p{{Lu}}\.)?(?:[ -]{_CAPITALISED}){{1,2}}+",
        needs="",
        cues=f"{TITLES} author customer name nom nombre patient regards signed sincerely",
        listed=whole_word_pattern(GIVEN_NAMES + SURNAMES),
        excluded=whole_word_pattern(NOT_PERSONS),
    ),
)
