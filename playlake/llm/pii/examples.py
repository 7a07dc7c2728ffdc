"""Generate synthetic PII examples and hard negatives for training a detector.

This bootstraps a model without any real personal data. Annotated corpus texts with the same
two-column schema can supplement or replace these examples.
"""

import json
import string
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.expressions import let
from playlake.llm.pii.candidates import is_card_number, is_iban

# In a value pattern, each placeholder becomes a random character and ?? becomes valid check digits.
PLACEHOLDERS = {
    "#": string.digits,
    "%": "2345",
    "~": string.ascii_lowercase,
    "^": "0123456789abcdef",
}

PHONES = (
    "(%##) %##-####",
    "%##-%##-####",
    "%##.%##.####",
    "0## #### ####",
    "0# ## ## ## ##",
)
CARDS = (
    "37## ###### ###??",
    "34###########??",
    "36## ###### ##??",
    "4###.####.####.##??",
)
CARDS += ("4#############??", "5### #### #### ##??")
IBANS = (
    "DE?? #### #### #### #### ##",
    "GB??WEST##############",
    "ES??####################",
)
IPV6_ADDRESSES = (
    "2001:db8:^^^^:^^^:^^^^:^^:^^^^:^^^^",
    "2a0^:^^^^::^^^:^^",
    "fe80::^^^^:^^^^",
)
EMAILS = ("~~~~ [at] ~~~~~ [dot] com", "~~.~~~(at)~~~~.de", "~~~~## at ~~~~~ dot org")
DATES = (
    "20##-0%-1#",
    "1#.0%.19##",
    "1#:%#:%#",
    "0%-1#-20##",
    "19##-20##",
    "20##-0%-1# 1#:%#",
)
AMOUNTS = (
    "%#.###.###",
    "%## ### ###",
    "%#.##",
    "%###.######",
    "%#.########",
    "%# %# %# %# %#",
)
CODES = (
    "978-#-###-#####-#",
    "^^:^^:^^:^^:^^:^^",
    "9##.9##.9##.9##",
    "1##.1##.%#.%#",
    "%###-####",
)
BARE_NUMBERS = ("%########", "%#########", "%##########")
NEUTRAL_CONTEXTS = (
    "{}",
    "It is {}.",
    "see {} for that",
    "und dann {} oder",
    "({}), as noted",
    "y\n{}\nla",
)
NON_PII_CONTEXTS = (
    "order {} shipped",
    "Invoice no. {}",
    "serial: {}",
    "item #{}",
    "about {} views",
)

# Positive examples: value patterns paired with contexts in which they are PII.
PII_TEMPLATES = (
    (
        PHONES + CARDS + IBANS + IPV6_ADDRESSES + EMAILS + ("%##-%#-%###",),
        NEUTRAL_CONTEXTS,
    ),
    (
        PHONES + BARE_NUMBERS[1:] + ("%##-####",),
        ("Call me on {}.", "Tel: {}", "my mobile is {}"),
    ),
    (
        CARDS,
        (
            "card number {}",
            "paid by Visa {} today",
            "card {} 12/29",
            "order paid by card {}",
        ),
    ),
    (
        ("%##-%#-%###", "%## %# %###", "%##%#%###"),
        ("SSN {}", "social security number: {}"),
    ),
    (IBANS, ("IBAN: {}", "transfer it to {} soon", "for the invoice, use {}")),
    (IPV6_ADDRESSES, ("login from {}", "client {} connected")),
    (EMAILS, ("write to {}", "E-mail: {}")),
)
# Negative examples, in the same format. Check digits are randomized to invalidate the checksum.
NON_PII_TEMPLATES = (
    (DATES + AMOUNTS + CODES + BARE_NUMBERS, NEUTRAL_CONTEXTS + NON_PII_CONTEXTS),
    (
        tuple(pattern.replace("??", "##") for pattern in CARDS + IBANS),
        NEUTRAL_CONTEXTS + NON_PII_CONTEXTS,
    ),
    (
        ("look at ~~~ dot ~~~~~", "~~~~ at ~~~ dot de", "is at ~~~~.~~~~ dot es"),
        NEUTRAL_CONTEXTS,
    ),
    (PHONES[1:3] + ("%##-%#-%###",), NON_PII_CONTEXTS),
    (
        DATES + AMOUNTS[2:3],
        ("Call me on {}.", "the phone came {}", "login at {}", "card fee {}"),
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, per_sentence: int = 12
) -> DataFrame:
    """Return synthetic rows of `text` and `marked`, an array of PII spans (`start`, `end`)."""
    templates = [
        {"shape": pattern, "sentence": sentence, "is_personal": is_pii}
        for is_pii, template_groups in (
            (True, PII_TEMPLATES),
            (False, NON_PII_TEMPLATES),
        )
        for group in template_groups
        for pattern, sentence in product(*group)
    ]
    schema = "array<struct<shape: string, sentence: string, is_personal: boolean>>"
    examples = spark.range(per_sentence).select(
        "id", F.inline(F.from_json(F.lit(json.dumps(templates)), schema))
    )
    random_value = _fill_placeholders(
        F.col("shape"), F.xxhash64("id", "shape", "sentence")
    )
    examples = examples.withColumn("value", let(random_value, _fill_check_digits))
    # Drop negatives that pass a checksum by chance, as they would be mislabelled.
    examples = examples.filter(
        F.col("is_personal") | ~_has_valid_check_digits(F.col("value"))
    )

    start = F.instr("sentence", "{}") - 1
    span = F.struct(start.alias("start"), (start + F.length("value")).alias("end"))
    return examples.select(
        F.replace("sentence", F.lit("{}"), "value").alias("text"),
        F.when(F.col("is_personal"), F.array(span))
        .otherwise(F.array())
        .alias("marked"),
    )


def _fill_placeholders(pattern: Column, seed: Column) -> Column:
    def substitute_char(char: Column, index: Column) -> Column:
        cases = (
            F.when(char == placeholder, alphabet)
            for placeholder, alphabet in PLACEHOLDERS.items()
        )
        alphabet = F.coalesce(*cases, char)
        return alphabet.substr(
            F.pmod(F.hash(seed, index), F.length(alphabet)) + 1, F.lit(1)
        )

    return F.array_join(F.transform(F.split(pattern, ""), substitute_char), "")


def _fill_check_digits(partial_value: Column) -> Column:
    def try_check_digits(acc: Column, digits: Column) -> Column:
        value = F.replace(
            partial_value, F.lit("??"), F.lpad(digits.cast("string"), 2, "0")
        )
        return F.coalesce(acc, F.when(_has_valid_check_digits(value), value))

    initial_value = F.when(~partial_value.contains("??"), partial_value)
    return F.aggregate(F.sequence(F.lit(2), F.lit(98)), initial_value, try_check_digits)


def _has_valid_check_digits(value: Column) -> Column:
    return F.when(value.rlike("^[A-Z]{2}"), is_iban(value)).otherwise(
        is_card_number(13, value)
    )
