"""Generate synthetic training examples for use when labelling real PII is not allowed.

All values are randomly generated. PII values and hard negatives (non-PII in a similar format)
appear with and without a preceding cue word, both alone and next to each other.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hemline.llm.pii_spans import (
    CUES,
    PII_KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from hemline.llm.tasks import add_library_to_worker_path
from hemline.runtime import materialize

# Template placeholders: # is a digit, % a digit from 2 to 9, ~ a hex digit, ^ an uppercase letter,
# * an alphanumeric character, & a word, and < an integer from 0 to 255.
_FORMATS = {
    "email": "&@&.com|&.&##@&.example.org|&é&@&.fr|& @ &.net|& [at] & [dot] com|&(at)&(dot)org|"
    "& at & dot com|&.&[at]&.de|& AT & DOT edu",
    "ip": "<.<.<.<|<[.]<[.]<[.]<|<.<.<[.]<|2~~~:~~~~:~~~:~~~~:~~~~:~~:~~~~:~~~~|2~~~:~~~::~~~~:~",
    "card": "4###############|5### #### #### ####|4###-####-####-####|37## ###### #####|"
    "4###.####.####.####|6011############|5###############",
    "phone": "+1 (%##) %##-####|(%##) %##-####|%##-%##-####|%##.%##.####|+%# %# #### ####|"
    "0%# #### ####|0%##/#######|0% ## ## ## ##|+%###########|1-8##-%##-####|+%# (0)%# #######",
    "iban": "DE## #### #### #### #### ##|GB##^^^^##############|ES## #### #### #### #### ####|"
    "NL## ^^^^ #### #### ##|FR#########################",
    "national_id": "%##-##-####|1##-##-####",
    "secret": f"{'~' * 40}|{'~' * 32}|sk-{'*' * 32}|ghp_{'*' * 36}|AKIA^^#^^^^#^^^^^#^^|"
    f"{'*' * 20}/{'*' * 22}=",
    "harmless": "20##-0%-1#|1#.0%.19##|0%/2#/20##|1#:##:##|20##-1#-0% 1#:0#|978-#-###-#####-#|"
    "978##########|################|%###############|%#########|%######|%########|%###########|"
    "% ### ###|%# ### ### ###|%.########|%#.######|19##-20##|## ## ### #|19## 19## 20##|"
    "# ## # ## ## # ###|### ### ### ### ###|%##.%##.%##.%##|%.#.####.###|&@#.#.##|& at &.&|"
    f"{'~' * 40}|{'~' * 64}|~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~|&/&/20##/&-&-&|&_&_&_&_v#|"
    "^^##############|1Z^^^#############|%####-####|key: &&|%###-#####-#####",
}

# Formats that count as PII only when preceded by a cue word.
_FORMATS_WITH_CUE = {
    "phone": "%#########|%##-####|%## ### ####",
    "national_id": "%########|%## ## ####",
    "secret": "&##&!|**********",
}
_CUE_REQUIRED_FORMATS = {"~" * 40, "~" * 32}
_CUE_SEPARATORS = (" ", ": ", " is ", ' = "', "=", " no. ", " me on ")
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``(text, spans)``.

    The result is materialized because a task that both generated and consumed the rows in Python
    would need two Python workers.
    """
    add_library_to_worker_path(spark)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def generate_batches(batches):
        for batch in batches:
            texts, spans = zip(*map(invent_example, batch["id"].to_pylist()))
            yield pa.record_batch(
                {"text": texts, "spans": pa.array(spans, pa.list_(span_type))}
            )

    schema = "text string, spans array<struct<kind string, start long, end long>>"
    return materialize(spark.range(count).mapInArrow(generate_batches, schema))


def invent_example(seed: int) -> tuple[str, list[Span]]:
    """Return a line of random words with one to three PII or non-PII values, and its PII spans."""
    rng = random.Random(seed)
    text = _generate_words(rng, rng.randrange(8))
    spans = []
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice(PII_KINDS) if rng.random() < 0.5 else "harmless"
        use_cue = rng.random() < 0.5
        templates = _FORMATS[kind].split("|")
        if use_cue and kind in _FORMATS_WITH_CUE:
            templates += _FORMATS_WITH_CUE[kind].split("|")
        template = rng.choice(templates)
        if use_cue or (kind == "secret" and template in _CUE_REQUIRED_FORMATS):
            text += rng.choice(CUES[kind].split()) + rng.choice(_CUE_SEPARATORS)
        value = _generate_value(rng, kind, template)
        if kind in PII_KINDS:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + (
            '" ' if text.endswith('"') else rng.choice((" ", " ", ", ", ". "))
        )
        text += _generate_words(rng, rng.choice((0, 0, 3, 9)))
    return text.upper() if rng.random() < 0.05 else text, spans


def _generate_words(rng: random.Random, count: int) -> str:
    words = (
        rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)) for _ in range(count)
    )
    return "".join("".join(word) + " " for word in words)


def _generate_value(rng: random.Random, kind: str, template: str) -> str:
    """Generate a value from a template, retrying cards and IBANs until the checksum is valid."""

    def expand_placeholder(char: str) -> str:
        if char in _ALPHABETS:
            return rng.choice(_ALPHABETS[char])
        if char == "&":
            return _generate_words(rng, 1).strip()
        return str(rng.randrange(256)) if char == "<" else char

    while True:
        value = "".join(map(expand_placeholder, template))
        is_invalid_card = kind == "card" and not passes_luhn(extract_digits(value))
        if not is_invalid_card and (kind != "iban" or iban_remainder(value) == 1):
            return value
