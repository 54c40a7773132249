"""Find PII spans that match strict rules, and candidate spans for a model to score.

All patterns run in linear time on any input.
"""

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code points."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return "".join(char for char in text if "0" <= char <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_valid_ipv4(dotted: str) -> bool:
    octets = (octet.lstrip("0") for octet in dotted.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card_number(number: str) -> bool:
    digits = extract_digits(number)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


# (pattern, validator) pairs whose valid matches always count as PII. (*SKIP) prevents the regex
# engine from retrying a failed run of characters at every position.
_STRICT_RULES = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}"), _is_valid_ipv4),
    "card": (regex.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_valid_card_number),
    "phone": (
        regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda number: 10 <= len(extract_digits(number)) <= 15,
    ),
}

# High-recall candidate patterns, which produce many false positives.
_AT_PATTERN = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_DOMAIN_LABEL_PATTERN = r"[\w-]{1,63}"
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|pwd|secret|token|key)["']? ?[:=] ?["']?"""
)
_CANDIDATE_PATTERNS = [
    (
        "email",
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT_PATTERN}{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}{_DOMAIN_LABEL_PATTERN}){{1,8}}",
    ),
    ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    ("ip", r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?!\w)"),
    ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
    ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+={0,2}"),
    ("secret", _SECRET_ASSIGNMENT_PATTERN + r"""\K[^\s"',;]{6,}"""),
]
_COMPILED_CANDIDATE_PATTERNS = [
    (kind, regex.compile(pattern)) for kind, pattern in _CANDIDATE_PATTERNS
]

# Maximum number of consecutive digit groups that can form one value, if the total digit count fits.
_MAX_NUMBER_GROUPS = 6
_NUMBER_PATTERN = regex.compile(
    r"[+(]{0,2}[0-9](?:[0-9]|[()./-]{1,2}[0-9])*+(?:\)(?= [0-9]))?"
)
_DIGIT_COUNTS = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
}

# Every span contains or directly follows a match of this pattern, and never crosses a line break.
_PREFILTER_PATTERN = regex.compile(r"[0-9@=:\[(]| dot | DOT ")

# Context keywords that indicate each PII kind, or a non-PII value in a similar format.
CUES = {
    "email": "email mail contact write reach courriel correo",
    "ip": "ip host server client address addr login",
    "card": "card visa mastercard amex credit debit payment karte carte tarjeta",
    "phone": "phone tel call mobile cell fax dial whatsapp telefon téléphone teléfono",
    "iban": "iban account bank transfer konto compte cuenta",
    "national_id": "ssn social security taxpayer",
    "secret": "token key secret password passwd pwd bearer auth apikey",
    "harmless": "order invoice isbn tracking serial version build commit checksum sha md hash sku "
    "ref part model total price date doi ticket uuid",
}
_CUE_WORDS = {kind: set(words.split()) for kind, words in CUES.items()}
_LETTERS_PATTERN = regex.compile(r"\p{L}+")
_DATE_PATTERN = regex.compile(
    r"(19|20)\d\d([./-])\d\d?\2\d\d?\b|\b\d\d?([./-])\d\d?\3(19|20)\d\d\b"
)
_CONTEXT_CHARS = 48
_NO_CUE_DISTANCE = 9


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return the strict matches (leftmost, non-overlapping per kind) and the candidate spans."""
    strict_spans, candidates = [], []
    for start, end in _find_candidate_lines(text):
        for kind, (pattern, is_valid) in _STRICT_RULES.items():
            matches = pattern.finditer(text, start, end)
            strict_spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
        for kind, pattern in _COMPILED_CANDIDATE_PATTERNS:
            matches = pattern.finditer(text, start, end)
            candidates += [Span(kind, *match.span()) for match in matches]
        candidates += _find_number_sequences(text, start, end)
    return strict_spans, list(dict.fromkeys(candidates))


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a candidate's kind, format and surrounding context."""
    value = text[span.start : span.end]
    digits = extract_digits(value)
    group_sizes = [len(group) for group in regex.findall("[0-9]+", value)] or [0]
    char_freqs = (count / len(value) for count in Counter(value).values())
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    right_context = text[span.end : span.end + 2]
    preceding_words = _LETTERS_PATTERN.findall(left_context.lower())[::-1]

    def get_cue_distance(cues: set[str]) -> int:
        return next(
            (i for i, word in enumerate(preceding_words) if word in cues),
            _NO_CUE_DISTANCE,
        )

    return [
        *(span.kind == kind for kind in PII_KINDS),
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        span.kind == "secret" and -sum(freq * math.log2(freq) for freq in char_freqs),
        *(value.count(char) for char in " .-/:@+["),
        value.count("(") != value.count(")"),
        "(" in value,
        "dot" in value.lower(),
        value[-1].isdigit(),
        *(
            len(group_sizes),
            group_sizes[0],
            group_sizes[-1],
            min(group_sizes),
            max(group_sizes),
        ),
        int(digits[:1] or -1),
        span.kind == "card" and passes_luhn(digits),
        span.kind == "iban" and iban_remainder(value) == 1,
        span.kind == "ip" and _is_valid_ipv4(value.replace("[.]", ".")),
        _DATE_PATTERN.search(value) is not None,
        get_cue_distance(_CUE_WORDS[span.kind]),
        get_cue_distance(_CUE_WORDS["harmless"]),
        left_context.rstrip("\"' ").endswith(("=", ":")),
        left_context[-1:].isalnum() or right_context[:1].isalnum(),
        left_context.rstrip(") ")[-1:].isdigit(),
        right_context[-1:].isdigit() or right_context == " (",
    ]


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end()) + 1 or len(text)
        yield start, end


def _find_number_sequences(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield each run of single-space-separated numbers with a card, phone or ID digit count."""
    runs, last_end = [], None
    for number in _NUMBER_PATTERN.finditer(text, start, end):
        if runs and text[last_end : number.start()] != " ":
            runs = []
        num_digits, last_end = len(extract_digits(number[0])), number.end()
        runs = [*runs, (number.start(), 0)][-_MAX_NUMBER_GROUPS:]
        runs = [(run_start, total + num_digits) for run_start, total in runs]
        for kind, valid_counts in _DIGIT_COUNTS.items():
            yield from (
                Span(kind, run_start, last_end)
                for run_start, total in runs
                if total in valid_counts
            )
