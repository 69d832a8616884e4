"""Java regular expressions for detecting PII, and the character classes and names used to generate surrogates."""

from __future__ import annotations

from dataclasses import dataclass

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"

# Access token prefixes used by well-known services.
_TOKEN_PREFIX = "AKIA|AIza|gh[pousr]_|glpat-|hf_|sk-|sk_live_|xox[abps]-"
_QUOTED_HEX = r"""(?<=["'])[0-9A-Fa-f]{32,}+(?=["'])"""
_AFTER_SECRET_NAME = (
    r"""(?<=(?i:key|passwd|password|secret|token)["']?\s?[:=]\s?["']?|Bearer )"""
)

# Street types in four languages, and the particles used in French and Spanish street names.
_ENGLISH_STREET = "avenue|boulevard|lane|road|street|ave|blvd|rd|st"
_FRENCH_STREET = "allée|avenue|boulevard|chemin|impasse|quai|rue"
_GERMAN_STREET = "allee|gasse|platz|straße|strasse|weg"
_SPANISH_STREET = "avenida|calle|paseo|plaza"
_PARTICLE = "de|del|des|du|la|las|le|los"

_PROPER_WORD = r"\p{Lu}\p{L}{1,39}+"
_STREET_NAME = rf"(?:(?:{_PARTICLE}) ){{0,2}}(?:[dl]['’])?{_PROPER_WORD}(?:[ -]{_PROPER_WORD}){{0,2}}"
_NUMBER_AFTER_STREET = r"[1-9]\d{0,2}[a-z]?(?![.-]\d| \d{3}[.-])"


@dataclass(frozen=True)
class PiiKind:
    """A type of PII, detected by `pattern`.

    A surrogate preserves the prefix of the lowercased value matched by `head`, the suffix matched by `tail`,
    and any `common_words` between them, which are at least two characters long. For a `grouped` kind, spaces
    and punctuation are only formatting and are ignored when comparing values.
    """

    name: str
    pattern: str = ""
    head: str = ""
    tail: str = ""
    common_words: str = "(?!)"
    grouped: bool = False


EMAIL = PiiKind(
    "email",
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    tail=r"\.\p{L}+",
)
IBAN = PiiKind(
    "iban",
    r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4})(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
    head="[a-z]{2}",
    grouped=True,
)
CARD = PiiKind(
    "card",
    r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    head=r"\d",
    grouped=True,
)
SOCIAL_SECURITY = PiiKind("ssn", r"\d{3}-\d\d-\d{4}", grouped=True)
PHONE = PiiKind(
    "phone",
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11}"
    r"|0\d(?:[ .]\d\d){4}",
    head=r"\+\d\d|0",
    grouped=True,
)
IPV4 = PiiKind("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)")
IPV6 = PiiKind(
    "ipv6",
    rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?=\w?\w?\d)(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}",
)
STREET_ADDRESS = PiiKind(
    "street_address",
    rf"[1-9]\d{{0,4}}[A-Za-z]? (?:{_PROPER_WORD} ){{1,3}}(?=\p{{Lu}})(?i:{_ENGLISH_STREET})"
    rf"|[1-9]\d{{0,3}},? (?iu:{_FRENCH_STREET}) {_STREET_NAME}"
    rf"|(?=\p{{Lu}})(?:(?i:{_SPANISH_STREET}) {_STREET_NAME},?|{_PROPER_WORD}(?<=\p{{L}}(?:{_GERMAN_STREET})))"
    rf" {_NUMBER_AFTER_STREET}",
    common_words=rf"{WORD_START}(?:{_ENGLISH_STREET}|{_FRENCH_STREET}|{_SPANISH_STREET}|{_PARTICLE}){WORD_END}"
    rf"|{WORD_START}[dl]['’]|(?:{_GERMAN_STREET})(?= \d)",
)
SECRET = PiiKind(
    "secret",
    rf"(?:{_TOKEN_PREFIX})[\w-]{{16,}}+"
    rf"|(?=[A-Za-z_+/-]{{0,40}}+\d)(?:{_AFTER_SECRET_NAME}[\w+/-]{{8,}}+|{_QUOTED_HEX})",
    head=_TOKEN_PREFIX.lower(),
)
GIVEN_NAME = PiiKind("given_name")

# `tail` matches the gendered suffixes of Russian and Greek family names.
FAMILY_NAME = PiiKind(
    "family_name", tail="(?<=..)(?:[ое]ва?|ина?|ская|ский|ος|ου|ης|ας)"
)

# PII kinds identifiable from the value's format alone, in match priority order.
FORMATTED_KINDS = (
    EMAIL,
    IBAN,
    CARD,
    SOCIAL_SECURITY,
    PHONE,
    IPV4,
    IPV6,
    STREET_ADDRESS,
)
KINDS = (*FORMATTED_KINDS, SECRET, GIVEN_NAME, FAMILY_NAME)

# Honorifics in English, French, German and Spanish.
TITLES = "Mr Mrs Ms Miss Dr Prof Mme Mlle Monsieur Madame Herr Frau Sr Sra Señor Señora".split()

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amanda Angela Anna Barbara Camille Carmen Catherine Charlotte Chloé Claire Claudia
        Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía
        Margaret Maria María Marie Mary Michelle Monika Nancy Nathalie Olivia Patricia Priya Rebecca Sabine Sandra
        Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Alejandro Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David
        Edward François George Hans Jacques James Javier Jean John José Joseph Juan Jürgen Kevin Klaus Louis Luis Manuel
        Matthew Michael Michel Miguel Mohammed Nicolas Pablo Paul Peter Philippe Pierre Rahul Richard Robert Stefan
        Steven Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Άννα Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# A surrogate replaces each character with one from the same class. The classes are digits, then the vowels
# and the consonants of plain Latin, accented Latin, Cyrillic and Greek.
CHARACTER_CLASSES = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöøùúûü",
    "çčłñšž",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αάεέηήιίοόυύωώ",
    "βγδζθκλμνξπρστφχψ",
)
HEX_LETTERS = "abcdef"

# For other scripts, each character class is a code point range: Hebrew, Arabic, Devanagari, Thai, hiragana,
# katakana, Han and Hangul.
LETTER_RANGES = (
    (0x05D0, 0x05EA),
    (0x0621, 0x064A),
    (0x0905, 0x0939),
    (0x0E01, 0x0E2E),
    (0x3041, 0x3096),
    (0x30A1, 0x30FA),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)
