"""Synthetic annotated sentences for training the default model when a corpus has no annotations.

Sentences are built from the format and context templates below; all values are randomly generated.
"""

import random
import re

from pyspark.sql import DataFrame, SparkSession

ANNOTATED_SCHEMA = (
    "text string, personal array<struct<kind string, start int, end int>>"
)

# Format placeholders: # is a digit, N a digit from 2 to 9, H a hex digit, W a word and L the Luhn check digit.
_CARD_FORMATS = (
    "4##############L",
    "5### #### #### ###L",
    "N###-####-####-###L",
    "37## ###### ####L",
    "N#############L",
)
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "W [at] W [dot] W",
        "W.W(at)W.com",
        "W[at]W[dot]org",
        "W (at) W (dot) W",
        "W at W dot com",
        "W.W at W dot edu",
    ),
    "ip": (
        "2001:db8:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
        "fe80::HHHH:HHH:HHHH:HHHH",
        "2HHH:HHH::H",
        "2HHH:HHHH:HH::HHHH",
    ),
    "card": _CARD_FORMATS,
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "+# (N##) N##-####",
        "0## #### ####",
        "0# ## ## ## ##",
    ),
    "ssn": ("###-##-####",),
}
# Formats labelled as PII only when preceded by a context keyword.
_AMBIGUOUS_FORMATS = {
    "email": ("W at W.com",),
    "card": ("4###############", "5### #### #### ####"),
    "phone": ("N##N######", "N## N## ####", "N##-####", "0### #######"),
    "ssn": ("#########", "### ## ####"),
}
_CODES_AND_PHRASES = (
    "##:##:##",
    "#:##:##",
    "HH:HH:HH:HH:HH:HH",
    "add::face",
    "W at W dot W",
    "W at W.W",
)
_PLAIN_NUMBERS = (
    "#######",
    "########",
    "1#########",
    "978##########",
    "1############",
    "############",
)
_NON_PII_FORMATS = (
    *_CODES_AND_PHRASES,
    *_PLAIN_NUMBERS,
    "####-####",
    "#### ####",
    "### ####",
)

_PII_CONTEXTS = {
    "email": (
        "Email me: {}.",
        "Write to {} for details",
        "contact {}",
        "Send it to {}",
    ),
    "ip": ("Client address {}", "login from {} failed", "IP: {}"),
    "card": (
        "Card number: {}",
        "my Visa is {}, thanks",
        "credit card {} exp",
        "Karte {}",
    ),
    "phone": (
        "Call me at {}.",
        "Phone: {}",
        "Tel. {}",
        "my mobile number is {} and",
        "fax {}",
        "Teléfono: {}",
    ),
    "ssn": ("SSN: {}", "social security number is {}.", "taxpayer {}"),
}
_NEUTRAL_CONTEXTS = (
    "{}",
    "W W {} W W",
    "W, W {}. W",
    "W\n{}\nW",
    "W and {} in W",
    "W ## {} W",
    "W {} ### W",
    "the dot W {}",
)
_NON_PII_CONTEXTS = (
    "Order {} has shipped",
    "invoice no. {}",
    "serial number: {}",
    "tracking id {}",
    "ISBN {}",
    "${}",
    "{} bytes",
)


def generate_annotated_sentences(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows with schema `ANNOTATED_SCHEMA`, about half of which contain a PII span."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        [_generate_sentence(rng) for _ in range(count)], ANNOTATED_SCHEMA
    ).coalesce(1)


def _generate_sentence(rng: random.Random) -> tuple[str, list]:
    kind = rng.choice(list(_UNAMBIGUOUS_FORMATS))
    unambiguous = _UNAMBIGUOUS_FORMATS[kind]
    ambiguous = _AMBIGUOUS_FORMATS.get(kind, ())
    formats, contexts, is_pii = rng.choice(
        [
            (unambiguous, _NEUTRAL_CONTEXTS, True),
            (unambiguous + ambiguous, _PII_CONTEXTS[kind], True),
            (_NON_PII_FORMATS + ambiguous * 3, _NEUTRAL_CONTEXTS, False),
            (
                _NON_PII_FORMATS + ambiguous * 3 + ("N##-N##-####", "###-##-####"),
                _NON_PII_CONTEXTS,
                False,
            ),
        ]
    )
    before, after = (
        _fill_template(part, "W|##+", rng) for part in rng.choice(contexts).split("{}")
    )
    value = _fill_template(rng.choice(formats), "[W#NH]", rng)
    if value.endswith("L"):
        terms = (
            int(digit) * (2 - i % 2)
            for i, digit in enumerate(reversed(re.findall(r"\d", value)))
        )
        value = value[:-1] + str(-sum(term - 9 * (term > 9) for term in terms) % 10)
    return before + value + after, [(kind, len(before), len(before + value))] * is_pii


def _fill_template(template: str, placeholder_pattern: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "W":
            return "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 9)))
        alphabet = {"#": "0123456789", "N": "23456789", "H": "0123456789abcdef"}[
            match[0][0]
        ]
        return "".join(rng.choices(alphabet, k=len(match[0])))

    return re.sub(f"(?:{placeholder_pattern})(?![a-z])", fill_placeholder, template)
