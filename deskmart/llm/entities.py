"""PII entity types and the regex patterns that detect their mentions in text."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    upper,
    when,
)

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amanda Ana Angela Anna Barbara Camille Carmen Catherine Chloé Claire Claudia Elena Elizabeth Emily
        Emma Fatima Françoise Giulia Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Katharina Laura
        Linda Lisa Lucía Margaret Maria Marie Marta Mary María Monika Nathalie Olivia Patricia Petra Priya Rachel
        Rebecca Sabine Sandra Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Diego Edward
        François George Giovanni Hans Henry Jacques James Javier John Joseph José Juan Jürgen Kevin Klaus Luis
        Lukas Manuel Marco Matthew Michael Miguel Mohammed Nicolas Oliver Pablo Paul Pedro Peter Philippe Pierre
        Rahul Richard Robert Stefan Steven Thomas William Wolfgang
    """.split(),
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей Юрий".split(),
    (
        "greek",
        "female",
    ): "Αγγελική Βασιλική Δήμητρα Ελένη Ιωάννα Κατερίνα Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics that mark the following capitalised word as a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra Господин Госпожа".split()

# Surname suffixes that indicate gender or grammatical case, in Cyrillic, Greek and Latin scripts.
SURNAME_SUFFIXES = (
    "(?:ов|ев|ин)(?:ой|ым|а|у|е)?|ский|ская|ος|ου|ης|ας|ov|ova|ev|eva|ski|ska"
)

_STARTS = r"(?<![\p{L}\p{N}])"
_ENDS = r"(?![\p{L}\p{N}])"
_NUMBER_BOUNDARY = r"(?![.,-]?\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
_CAPITALISED = r"\p{Lu}\p{Ll}\p{L}{0,40}"
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]


@dataclass(frozen=True)
class EntityType:
    """A PII entity type. All of its patterns have a bounded match length.

    Attributes:
        pattern: regex that matches a mention.
        head, tail: regexes for the non-identifying prefix and suffix to preserve, such as a country code.
        separators: formatting characters that may differ between mentions of the same entity.
    """

    name: str
    pattern: str
    head: str = ""
    tail: str = ""
    separators: str = ""
    is_case_sensitive: bool = False


_SECRET_PREFIX = (
    r"""(?i:api[_-]?key|secret|token|password)["']? ?(?:= ?["']?|: ?["'])"""
    r"|AKIA(?=[0-9A-Z]{16})|gh[pousr]_(?=\w{30})|sk[-_](?=[\w-]{20})"
)
_PHONE_PATTERNS = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){5,12}",
    r"0\d(?:[ .]\d\d){4}",
    r"[2-9]\d\d-\d\d(?!00)\d\d",
)

# If several types match at the same position, the first one listed takes precedence.
STRUCTURED_ENTITY_TYPES = (
    EntityType(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        tail=r"\.\p{L}+",
    ),
    EntityType(
        "secret",
        rf"(?:{_SECRET_PREFIX})[\w+/-]{{8,256}}",
        head=_SECRET_PREFIX,
        is_case_sensitive=True,
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
        separators=" ",
    ),
    EntityType("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"),
    EntityType(
        "ipv6",
        rf"(?:{_HEX}:){{7}}{_HEX}|(?=[A-Fa-f]{{0,3}}\d)(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}}",
    ),
    EntityType(
        "card",
        rf"(?<!\d[.,])(?:\d{{15,16}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}){_NUMBER_BOUNDARY}",
        separators=" -",
    ),
    EntityType(
        "national_id", rf"\d{{3}}-\d\d-\d{{4}}{_NUMBER_BOUNDARY}", separators="-"
    ),
    EntityType(
        "phone",
        f"(?:{'|'.join(_PHONE_PATTERNS)}){_NUMBER_BOUNDARY}",
        head=r"\+[17]|\+\d\d|1(?=(?:\D*\d){10})|0(?=\d\D)",
        separators=" .-()",
    ),
)
GIVEN_NAME = EntityType(
    "given_name",
    "|".join(_ALL_GIVEN_NAMES + [name.upper() for name in _ALL_GIVEN_NAMES]),
)
FAMILY_NAME = EntityType(
    "family_name", r"\p{L}+", tail=rf"(?<=\p{{L}}{{3}})(?iu:{SURNAME_SUFFIXES})"
)
ENTITY_TYPES = (*STRUCTURED_ENTITY_TYPES, GIVEN_NAME, FAMILY_NAME)


def mention_pattern(names: Column) -> Column:
    """Build a regex that matches any structured entity or any of the person `names`."""
    structured = "|".join(
        entity_type.pattern for entity_type in STRUCTURED_ENTITY_TYPES
    )
    # Most words are just letters followed by whitespace. Rejecting them early skips the structured patterns.
    plain_word_guard = r"(?!\p{L}++[.,]?\s(?![=:]))"
    alternatives = concat_ws("|", lit(f"{plain_word_guard}(?:{structured})"), names)
    return concat(lit(f"{_STARTS}(?:"), alternatives, lit(f"){_ENDS}"))


def extract_person_names(text: Column) -> Column:
    """Extract person name tokens from text, in both original case and uppercase.

    A person is detected by a title or a known given name followed by a capitalised word. Each
    name token is then treated as a name wherever it occurs in that text.
    """
    titles = "|".join(TITLES)
    given_names = "|".join(_ALL_GIVEN_NAMES)
    name_prefix = rf"(?:(?:{titles})\.? ){{1,3}}+(?:{_CAPITALISED} )?|(?:(?:{given_names}) ){{1,3}}(?:\p{{Lu}}\. )?"
    capitalised_pair_lookahead = r"(?=\p{Lu}\p{L}{1,20}+\.? \p{Lu})"
    person_pattern = f"{capitalised_pair_lookahead}{_STARTS}(?:{name_prefix}){_CAPITALISED}(?:-{_CAPITALISED})?{_ENDS}"
    matched_names = array_join(regexp_extract_all(text, lit(person_pattern), 0), " ")
    name_tokens = array_except(
        regexp_extract_all(matched_names, lit(_CAPITALISED), 0), lit(TITLES)
    )
    return flatten(transform(name_tokens, lambda token: array(token, upper(token))))


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct with its `kind`, `head`, `body`, `tail`, `separators` and normalised `entity`."""

    def parse_as(entity_type: EntityType) -> Column:
        parts_pattern = f"^({entity_type.head}|)(.+?)({entity_type.tail}|)$"
        head, body, tail = (
            regexp_extract(mention, parts_pattern, group) for group in (1, 2, 3)
        )
        stripped_body = translate(body, entity_type.separators, "")
        entity = (
            stripped_body if entity_type.is_case_sensitive else lower(stripped_body)
        )
        fields = {
            "kind": lit(entity_type.name),
            "entity": entity,
            "head": head,
            "body": body,
            "tail": tail,
        }
        fields |= {
            "separators": lit(entity_type.separators),
            "is_case_sensitive": lit(entity_type.is_case_sensitive),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    candidates = (
        when(mention.rlike(f"^(?:{entity_type.pattern})$"), parse_as(entity_type))
        for entity_type in ENTITY_TYPES
    )
    # A mention detected using a lookaround may match no type in isolation, but must still be replaced.
    return coalesce(*candidates, parse_as(EntityType("other", ".+")))
