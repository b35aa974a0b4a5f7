"""Synthetic annotations for training the secret tagger without hand-labeled data.

Training on regex matches alone would only teach the tagger those regexes. Instead, random
credentials in other common formats are injected into real passages, along with similar-looking
non-secrets as hard negatives.
"""

from __future__ import annotations

import random
import string
import uuid

from wingbeat.llm.secret_patterns import find_pattern_spans

_BASE62 = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_SECRET_NAMES = (
    "password passwd pwd passphrase secret token key api_key apikey access_key private_key"
    " client_secret auth_token credential session"
).split()
_PLAIN_NAMES = (
    "name id version user host path title date order phone size color mode".split()
)
_ASSIGNMENT_TEMPLATES = [
    "{} = {}",
    '{} = "{}"',
    "{}={}",
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
    "--{} {}",
]
_SECRET_PHRASES = ["Authorization: Bearer {}", "the password is {}", "my key is {}."]
_NO_KEYWORD_TEMPLATES = ["{}", "{}", "({})"]
_KEY_PREFIXES = ["sk-", "sk_live_", "ghp_", "xoxb-", "AIza", "pat_", ""]
_PLACEHOLDERS = [
    "None",
    "null",
    "true",
    "${SECRET}",
    "<your-key>",
    "********",
    "getenv(name)",
]


def annotate(passage: str, seed: int) -> tuple[str, list[tuple[int, int]]]:
    """Inject a credential and a hard negative, and return the new text and all its secret spans."""
    rng = random.Random(seed)
    words = passage.split(" ")
    vocabulary = [word for word in words if word.isalpha()] or _PLAIN_NAMES
    words.insert(
        rng.randint(0, len(words)), _generate_negative_example(rng, vocabulary)
    )

    key_name = rng.choice([str.lower, str.upper, str.title])(rng.choice(_SECRET_NAMES))
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).replace("{}", key_name, 1)
    templates = [
        assignment,
        assignment,
        rng.choice(_SECRET_PHRASES),
        rng.choice(_NO_KEYWORD_TEMPLATES),
    ]
    prefix, suffix = rng.choice(templates).split("{}")
    secret = _generate_credential(rng, is_announced=len(prefix) > 1)
    insert_at = rng.randint(0, len(words))
    text_before = " ".join([*words[:insert_at], prefix])
    text = text_before + secret + " ".join([suffix, *words[insert_at:]])
    regex_spans = [(span.value_start, span.end) for span in find_pattern_spans(text)]
    return text, [*regex_spans, (len(text_before), len(text_before) + len(secret))]


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _generate_credential(rng: random.Random, is_announced: bool) -> str:
    """Generate a synthetic secret. Short strings and UUIDs only qualify after a secret keyword."""
    candidates = [
        rng.choice(_KEY_PREFIXES) + _random_string(rng, _BASE62, 20, 48),
        _random_string(rng, _BASE62 + "+/", 28, 60) + rng.choice(["", "=", "=="]),
        ".".join(_random_string(rng, _BASE62 + "-_", 18, 40) for _ in range(3)),
        _random_string(rng, string.ascii_uppercase + string.digits, 20, 32),
        _random_string(rng, rng.choice([_HEX, _HEX.upper()]), 32, 64),
    ]
    if is_announced:
        candidates += [
            _random_string(rng, _BASE62, 9, 16),
            _random_string(rng, _BASE62 + "!#$%@", 10, 18),
        ]
        candidates.append(str(uuid.UUID(int=rng.getrandbits(128))))
    return rng.choice(candidates)


def _generate_negative_example(rng: random.Random, vocabulary: list[str]) -> str:
    first, second, third = rng.choices(vocabulary, k=3)
    digits = _random_string(rng, string.digits, 1, 18)
    value = rng.choice(
        [
            digits,
            ".".join(str(rng.randrange(256)) for _ in range(rng.randint(2, 4))),
            "-".join(_random_string(rng, string.digits, 2, 4) for _ in range(3)),
            f"https://{first}.example.org/{second}/{digits[:5]}?{third}={first}",
            f"{first}.{digits[:2]}@{second}{digits[-1]}.example.com",
            f"{first}{second.title()}{third.title()}",
            f"{first}_{second}_{digits[:2]}".upper(),
            f"{first}{digits[:3]}",
            f"{first}{second}{rng.choice('!?#$%&*.') * rng.randint(1, 4)}",
            str(uuid.UUID(int=rng.getrandbits(128))),
        ]
    )
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES)
    return rng.choice(
        [
            value,
            assignment.format(rng.choice(_PLAIN_NAMES), value),
            assignment.format(rng.choice(_SECRET_NAMES), rng.choice(_PLACEHOLDERS)),
            f"the {rng.choice(_SECRET_NAMES)} {rng.choice(['is ', ''])}{first}",
        ]
    )
