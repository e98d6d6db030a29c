"""Replacing personal data by keyed surrogates that look like what they replace.

Each entity of the corpus gets one surrogate, which all its mentions take on in their own layout
and case, so that what referred to the same thing still does. A surrogate is drawn from a keyed
hash of the entity. It is drawn again if it collides with a real entity of the corpus or with
another surrogate, so that different things stay different. All of it is built-in expressions.
"""

import hashlib
import hmac
import string
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    inline,
    left,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    overlay,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_substr,
    repeat,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from deskmart.llm.corpus import let, pack_columns
from deskmart.llm.entities import (
    GIVEN_NAME,
    GIVEN_NAMES,
    mention_pattern,
    parse_mention,
    extract_person_names,
)
from deskmart.operators.combine import aggregate, union_all
from deskmart.operators.skew import lookup_join
from deskmart.session import materialize

# Letters of further scripts, as ranges of code points. The two large scripts are thinned evenly.
_SCRIPT_RANGES = {
    "Arabic": range(0x0627, 0x063B),
    "Armenian": range(0x0561, 0x0587),
    "Devanagari": range(0x0915, 0x093A),
    "Georgian": range(0x10D0, 0x10F1),
    "Han": range(0x4E00, 0x9FA6, 100),
    "Hangul": range(0xAC00, 0xD7A4, 56),
    "Hebrew": range(0x05D0, 0x05EB),
    "Hiragana": range(0x304B, 0x3094),
    "Katakana": range(0x30AB, 0x30F4),
    "Thai": range(0x0E01, 0x0E2F),
}

# A character is replaced by one of its own class: digits, the vowels and the consonants of the Latin,
# Cyrillic and Greek alphabets, and those scripts, each with the pattern of the characters it stands in for.
_CHARACTER_CLASSES = (
    (r"\p{N}", string.digits),
    ("[A-Z]", string.ascii_uppercase),
    ("[aeiouyà-æè-ïò-öø-ý]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghklmnprstvwz"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфш"),
    ("[άέήίόύώ]", "άέήίόύώ"),
    ("[αεηιουω]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    *(
        (rf"\p{{Is{script}}}", "".join(map(chr, points)))
        for script, points in _SCRIPT_RANGES.items()
    ),
    (r"\p{L}", string.ascii_lowercase),
)
_HEX_DIGITS = "0123456789abcdef"

_ENTITY_KEYS = ["kind", "entity"]
_OUTPUT_COLUMNS = ("n_entities", "entity_kinds")


def pseudonymize(docs: DataFrame, key: str, draws_per_length: int = 16) -> DataFrame:
    """`docs` with surrogates in `text`, and with the number and the kinds of the mentions replaced.

    Given names keep gender and script, family names their script and gendered ending, and numbers
    their layout; card numbers and IBANs get valid check digits. The same key gives the same
    surrogates, but for the few that a collision in another corpus displaces.

    Every row stays, repeated ones too, and ids play no part. A text without mentions is unchanged,
    and null stays null. `n_entities` and `entity_kinds` replace columns of those names. An empty
    table gives no rows.
    """
    text_id = unhex(sha2("text", 256)).alias("text_id")
    found = docs.select("text", inline(_detect_mentions(col("text"))))
    found = materialize(found.select(text_id, "names", "mentions").distinct())
    mentions = found.select("text_id", posexplode("mentions").alias("place", "mention"))
    mentions = materialize(
        mentions.select(
            "text_id", "place", inline(array(parse_mention(col("mention"))))
        )
    )
    table = build_surrogate_table(mentions.select(*_ENTITY_KEYS), key, draws_per_length)

    replaced = lookup_join(mentions, table, _ENTITY_KEYS).withColumn(
        "replacement", _match_mention_format()
    )
    edits = aggregate(
        replaced,
        ["text_id"],
        replacements="sort_array(collect_list(struct(place, replacement))).replacement",
        kinds="array_join(sort_array(collect_set(kind)), ',')",
    )
    edits = materialize(edits.join(found.select("text_id", "names"), "text_id"))

    edited = lookup_join(
        docs.select(pack_columns(docs, without=_OUTPUT_COLUMNS), text_id),
        edits,
        ["text_id"],
        "left",
    )
    text = col("document.text")
    replacements = col("replacements")
    gaps = split(text, mention_pattern(col("names")))
    rewritten = concat_ws(
        "", zip_with(gaps, replacements, lambda gap, new: concat_ws("", gap, new))
    )
    document = col("document").withField(
        "text", when(replacements.isNull(), text).otherwise(rewritten)
    )
    return edited.withColumn("document", document).selectExpr(
        "document.*",
        "bigint(coalesce(array_size(replacements), 0)) AS n_entities",
        "coalesce(kinds, '') AS entity_kinds",
    )


def build_surrogate_table(
    entities: DataFrame, key: str, draws_per_length: int = 16
) -> DataFrame:
    """A `surrogate` for each distinct `kind` and `entity`, unlike all entities and other surrogates of its kind.

    Where a format has no room left, the surrogate grows by a character after `draws_per_length`
    collisions, so the search always ends. Given names, of which there are few, are instead
    exchanged among themselves: they stay distinct, and none stands for itself.
    """
    if not key:
        raise ValueError("the key must not be empty")
    entities = materialize(entities.select(*_ENTITY_KEYS).distinct())
    is_given_name = col("kind") == GIVEN_NAME.name
    assigned = [
        entities.filter(is_given_name).withColumn(
            "surrogate", _name_substitution_map(key)[col("entity")]
        )
    ]
    real = entities.withColumnRenamed("entity", "surrogate")
    waiting = entities.filter(~is_given_name)
    for draw in count():
        if waiting.isEmpty():
            return materialize(union_all(assigned))
        taken = union_all([real, *(table.drop("entity") for table in assigned)])
        proposed = waiting.withColumn(
            "surrogate", _candidate_surrogate(key, draw, extra=draw // draws_per_length)
        )
        claims = proposed.unionByName(taken, allowMissingColumns=True)
        contests = aggregate(
            claims,
            ["kind", "surrogate"],
            entity="min(entity)",
            is_free="count(entity) = count(*)",
        )
        assigned.append(materialize(contests.filter("is_free").drop("is_free")))
        waiting = materialize(waiting.join(assigned[-1], _ENTITY_KEYS, "anti"))


def _detect_mentions(text: Column) -> Column:
    """One struct of the text's `names` and `mentions`, or none if it has no mention."""

    def find(names: Column) -> Column:
        return struct(
            names.alias("names"),
            regexp_extract_all(text, mention_pattern(names), 0).alias("mentions"),
        )

    return F.filter(
        array(let(extract_person_names(text), find)),
        lambda found: size(found.mentions) > 0,
    )


def _hmac_digest(key: str, message: str) -> str:
    return hmac.new(key.encode(), message.encode(), hashlib.sha256).hexdigest()


def _name_substitution_map(key: str) -> Column:
    """Maps each given name to the next of its script and gender in a keyed circle."""
    circles = [
        sorted(map(str.lower, names), key=lambda name: _hmac_digest(key, name))
        for names in GIVEN_NAMES.values()
    ]
    names = [name for circle in circles for name in circle]
    following = [name for circle in circles for name in circle[1:] + circle[:1]]
    return map_from_arrays(lit(names), lit(following))


def _candidate_surrogate(key: str, draw: int, extra: int) -> Column:
    """The surrogate that an entity proposes in this draw, `extra` characters longer than itself."""
    kind, entity = col("kind"), col("entity")

    def random(place: Column | int, choices: Column | int) -> Column:
        digest = sha2(
            concat_ws(
                "|", lit(_hmac_digest(key, f"draw {draw}")), lit(place), kind, entity
            ),
            256,
        )
        return (conv(digest.substr(1, 12), 16, 10).cast("long") % choices).cast("int")

    def replacement(character: Column, place: Column) -> Column:
        def pick(alphabet: Column) -> Column:
            return substring(alphabet, random(place, length(alphabet)) + 1, 1)

        is_hex = (
            kind.isin("secret", "ipv6")
            & entity.rlike("^[0-9a-f:]+$")
            & (character != ":")
        )
        classes = (
            when(character.rlike(pattern), alphabet)
            for pattern, alphabet in _CHARACTER_CLASSES
        )
        return coalesce(
            let(coalesce(when(is_hex, _HEX_DIGITS), *classes), pick), character
        )

    filler = coalesce(regexp_substr(entity, lit(r"[\p{L}\p{N}]")), lit("0"))
    shape = concat(repeat(filler, extra), entity)
    scrambled = concat_ws("", transform(split(shape, ""), replacement))
    address = concat_ws(
        ".",
        *(
            (random(place, 223 if place == 0 else 254) + 1)
            for place in range(4 + extra)
        ),
    )
    return (
        when(kind == "ipv4", address)
        .when(
            kind == "card",
            let(overlay(scrambled, entity.substr(1, 1), 1), _with_luhn_digit),
        )
        .when(
            kind == "iban",
            let(overlay(scrambled, entity.substr(1, 2), 1), _with_iban_check),
        )
        .otherwise(scrambled)
    )


def _with_luhn_digit(number: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    payload = left(number, length(number) - 1)
    addends = transform(split(reverse(payload), ""), weighted)
    total = F.aggregate(addends, lit(0), lambda so_far, one: so_far + one)
    return concat(payload, pmod(-total, 10).cast("string"))


def _with_iban_check(iban: Column) -> Column:
    def appended(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = concat(substr(iban, lit(5)), iban.substr(1, 2), lit("00"))
    check = 98 - F.aggregate(split(rotated, ""), lit(0), appended)
    return overlay(iban, lpad(check.cast("string"), 2, "0"), 3)


def _match_mention_format() -> Column:
    """The `surrogate` with the head, tail, separators and capitals of the mention."""
    body = col("body")
    separators = col("separators")
    surrogate = col("surrogate")

    def written(character: Column, place: Column) -> Column:
        before = F.filter(
            split(left(body, place + 1), ""),
            lambda earlier: ~separators.contains(earlier),
        )
        new = substring(
            surrogate, when(separators == "", place + 1).otherwise(size(before)), 1
        )
        is_capital = ~col("is_case_sensitive") & (character != lower(character))
        return (
            when(separators.contains(character), character)
            .when(is_capital, upper(new))
            .otherwise(new)
        )

    surplus = substr(surrogate, length("entity") + 1)
    return concat_ws("", "head", transform(split(body, ""), written), surplus, "tail")
