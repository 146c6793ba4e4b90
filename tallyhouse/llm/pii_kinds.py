"""PII type definitions: candidate detection patterns and the per-type signals used by the labeling functions.

Patterns use Java regex syntax. Their possessive quantifiers and lookbehinds do not change what matches, but keep
matching time linear and avoid stack overflows on very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given names and surnames in English, German, French and Spanish, and other PII indicators.
GIVEN_NAMES = """
Alice Amanda Ana Andrea Andrew Anna Antonio Barbara Camille Carlos Carmen Catherine Charles Christopher Claire Daniel
David Elena Elizabeth Emily Emma Francisco George Hannah Hans Helen Isabel Jacques James Jane Javier Jean Jennifer
Jessica John José Joseph Juan Julia Karen Karl Klaus Laura Linda Lisa Louis Lucía Luis Manuel Margaret Maria María Marie
Mark Martin Mary Matthew Michael Michel Miguel Monika Nancy Nathalie Nicolas Olivia Patricia Paul Peter Petra Philippe
Pierre Richard Robert Sabine Sarah Sophie Stefan Steven Susan Thomas Ursula William Wolfgang
""".split()
SURNAMES = """
Anderson Becker Bernard Brown Davis Doe Dubois Durand Fernández Fischer Garcia García González Jackson Johnson Jones
Laurent Lee Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Pérez Petit Rodríguez Sánchez Schmidt Schneider
Smith Taylor Wagner Weber Williams Wilson
""".split()
MAIL_DOMAINS = "com de edu es fr gov io net org uk".split()
CARD_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65".split()
DIALLING_CODES = "1 31 32 33 34 39 41 43 44 49 52 55 61 81 86 91".split()
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
SECRET_PREFIXES = (
    "AIza AKIA ASIA ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)
STREET_WORDS = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way".split()
# Words indicating that a pair of capitalised words is not a person's name.
NON_PERSON_WORDS = "Bank City College Company County Foundation Inc License Ltd Public States University Version".split()
# Context words indicating that the following number or code is unlikely to be PII.
NEGATIVE_CUES = """
build chapter checksum commit hash invoice isbn order part ref release section serial sha sku version
""".split()


def any_of(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII type. All strings except ``name`` are regex patterns."""

    name: str
    # High-recall pattern for finding candidates.
    pattern: str
    # Cheap prefilter that matches every text containing a candidate.
    hint: str | None = None
    # Validator that every true instance passes.
    check: Callable[[Column], Column] | None = None
    # If true, candidates that pass validation are reported regardless of the labeling functions' votes.
    certain: bool = False
    # Typical format of this type.
    usual_form: str | None = None
    # Patterns matching this type's gazetteer entries.
    listed: tuple[str, ...] = ()
    # Context words that often directly precede this type.
    cues: str | None = None
    # If true, most candidates are false positives, so those without a cue or gazetteer match get a negative vote.
    needs_support: bool = False


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(13, 19) & F.call_function(
        "luhn_check", _digits(value)
    )


def _is_ipv6(value: Column) -> Column:
    n_groups = F.regexp_count(value, F.lit("[^:]+"))
    n_gaps = F.regexp_count(value, F.lit("::"))
    return ~value.contains(":::") & (
        ((n_gaps == 0) & (n_groups == 8)) | ((n_gaps == 1) & n_groups.between(3, 7))
    )


def _is_iban(value: Column) -> Column:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the number is 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_extract_all(
        F.regexp_replace(value, "^(.{4})(.*)$", "$2$1"), F.lit("[0-9A-Z]"), 0
    )
    return F.aggregate(rotated, F.lit(0), update_remainder) == 1


_DIGIT = "[0-9]"
_MAIL_CUES = "contact|correo|courriel|e-?mail|mail|mailto|write"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"
_OBFUSCATED_AT = r" ?[\[(]at[\])] ?"
_OBFUSCATED_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+"

KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        certain=True,
        usual_form=r"^[A-Za-z0-9].{0,63}@.*\.[A-Za-z]{2,}$",
        listed=(rf"(?i)\.{any_of(MAIL_DOMAINS)}$",),
        cues=_MAIL_CUES,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        hint=_DIGIT,
        check=_is_ip,
        certain=True,
        usual_form=r"^[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
        cues="address|client|host|ip|server",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint=_DIGIT,
        check=_is_card,
        certain=True,
        usual_form=r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}|[0-9]{6}\1[0-9]{5})$",
        listed=(rf"^(?=.{{13}}){any_of(CARD_PREFIXES)}",),
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=r"\+",
        check=lambda value: F.length(_digits(value)).between(9, 15),
        certain=True,
        usual_form=r"^\+[1-9][0-9]{0,2}(?:[ .-]?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){6,12}$",
        listed=(rf"^\+{any_of(DIALLING_CODES)}",),
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "spelled_email",
        rf"(?<![\w.+-])[\w.+-]++{_OBFUSCATED_AT}[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
        hint=r"[\[(]at[\])]",
        usual_form="[A-Za-z]{2}$",
        listed=(rf"\b{any_of(MAIL_DOMAINS)}$",),
        cues=_MAIL_CUES,
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![\w.+/-].)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}+(?![\w])",
        hint=_DIGIT,
        usual_form=r"^(?:\([2-9][0-9]{2}\) |[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}$|^\(?0[1-9](?:\D{0,2}[0-9]){8,10}$",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}+(?![\w:])",
        hint=":[0-9A-Fa-f]{0,4}:",
        check=_is_ipv6,
        cues="address|client|host|ip|ipv6|server",
    ),
    PiiKind(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint=_DIGIT,
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        cues="social security|ssn",
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b",
        hint=_DIGIT,
        check=_is_iban,
        listed=(f"^{any_of(IBAN_COUNTRIES)}",),
        cues="account|compte|cuenta|iban|konto",
    ),
    PiiKind(
        "secret",
        r"(?<![\w/+-])(?=[\w/+-]{20})(?=[A-Za-z_/+-]*+[0-9])[\w/+-]++",
        hint=_DIGIT,
        listed=(f"^{any_of(SECRET_PREFIXES)}",),
        cues="bearer|key|secret|token",
        needs_support=True,
    ),
    PiiKind(
        "password",
        r"""(?i)(?<=(?:password|passwd|passwort|pwd) ?[:=] ?["']?)[^\s"']{4,}+""",
        hint="[:=](?<=(?i:password|passwd|passwort|pwd) ?.)",
        usual_form=r"^.+[\p{N}\p{Lu}\p{S}]|^\p{N}|^.{8}",
        cues="password|passwd|passwort|pwd",
    ),
    PiiKind(
        "birth_date",
        r"[0-9](?<![\w./-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        hint=_DIGIT,
        cues="birth|birthday|born|dob|geboren|nacid[ao]|née?",
        needs_support=True,
    ),
    PiiKind(
        "street_address",
        rf"[0-9](?<![\w.,-].)[0-9]{{0,4}}(?: {_CAPITALISED}){{2,4}}",
        hint=_DIGIT,
        listed=(rf" \S+ {any_of(STREET_WORDS)}\b",),
        cues="address|lives|resides|ship",
        needs_support=True,
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<![\p{L}\p{N}].|[0-9] .)\p{Ll}{1,30}+(?<!Dear|Mr|Mrs|Ms|Dr|Herr|Frau)"
        rf"(?: {_CAPITALISED}){{1,2}}",
        listed=(rf"\b{any_of(GIVEN_NAMES)} ", f" {any_of(SURNAMES)}$"),
        cues="dear|dr|frau|herr|madame|mme|monsieur|mr|mrs|ms|name|prof|señora?|signed",
        needs_support=True,
    ),
)
