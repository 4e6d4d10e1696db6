"""Synthetic training data for the PII tagger: fake entities injected into text from the corpus.

The corpus text provides in-domain negative examples. The injected phrases provide typical contexts
for names, secrets and numbers, plus hard negatives that look similar but lack such context.
"""

import random
import re
import string
from collections.abc import Sequence

from latecast.llm.pii_patterns import Span
from latecast.llm.skip_chain import TITLES

_SECRET_NAMES = (
    "password passwd pwd passphrase Passwort contraseña secret client_secret token access_token "
    "api_key apikey API_KEY"
).split()

# Prefixes of common access key formats.
_KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "sk_live_")

# Each group holds templates for an entity's introduction and for its other mentions.
_TEMPLATE_GROUPS = (
    (
        [f"{title}{period} {{last}}" for title in TITLES for period in (".", "")]
        + [f"{title}. {{first}} {{last}}" for title in TITLES],
        ["{last}", ". {last}", "{LAST}"],
    ),
    (
        [
            f"{cue} {name}"
            for cue in (
                "my name is",
                ". Dear",
                ". Hello",
                ". Hi",
                ". Regards,",
                ". Sincerely,\n",
                ". Name:",
                ". Author:",
                "signed by",
                "written by",
                "Herr",
                "Frau",
                "Madame",
                "Monsieur",
                "Señor",
                "Señora",
                "ich heiße",
                "je m'appelle",
                "me llamo",
            )
            for name in ("{first}", "{first} {last}")
        ],
        ["{first}", ". {first}"],
    ),
    (["{mail}"], ["{first} {last}", ". {first}", "{last}", ". {last}"]),
    (
        [
            f"{name}{assignment}"
            for name in _SECRET_NAMES
            for assignment in (
                "={secret}",
                ": {secret}",
                ' = "{secret}"',
                " = {secret}",
            )
        ]
        + ["password is {code}", "Bearer {code}"] * 4,
        ["{secret}"],
    ),
    (["{key}"], ["{key}"]),
    (
        ["+1 (212) {exchange}-{line}", "+44 20 {exchange} {line}"],
        ["{exchange}-{line}", "{line}"],
    ),
    (
        [
            f"{cue} {{exchange}}-{{line}}"
            for cue in ("phone", "Tel.", "tel:", "fax", "mobile", "call")
        ],
        ["{exchange}-{line}"],
    ),
    (
        [
            f"{cue} {{place}}"
            for cue in (
                "",
                "in",
                "of the",
                "is",
                "by",
                "to",
                "from",
                "under the",
                ",",
                ",\n",
            )
        ]
        + [
            "{place} {thing}",
            "{PLACE}",
            "{PLACE} {thing}",
            ". Note: {place}",
            "{place}-{thing}",
        ],
        ["{place}", ". {place}", "{PLACE}"],
    ),
    (
        [
            "{year}",
            "version {small}.{small}",
            "pages {small}-{year}",
            "{year}-{small}-{small}",
        ]
        + [
            "commit {hash}",
            "{hash}",
            "id={hash}",
            "{word}={word}",
            "{word}: {word}",
            "{word}{small}",
        ],
        ["{year}", "{small}"],
    ),
    (
        ["{PLACE} {THING}", "{THING}, {PLACE}", "| {place} |", ". | {place}"],
        [". {place}", "{PLACE}"],
    ),
    (["{place}", "{place} {thing}"], ["{place}", ". {place}"]),
    (["{place} {word} {place}"], ["{place} {word}. {place}", ".\n{place}"]),
    (
        ["{serial}", ", {serial}", ". {serial}", "| {serial} |", "order #{serial}"],
        ["{serial}"],
    ),
    (
        ["{place} " * repeats + "{thing} {thing}" for repeats in (0, 2, 3, 8)],
        ["{place} {place}"],
    ),
    (["{word}.{small}@example.org"], ["{word}", "{word} . {Word}"]),
)

_FIELD_KINDS = {
    **dict.fromkeys(("first", "last", "LAST"), "name"),
    **dict.fromkeys(("secret", "code", "key"), "secret"),
    **dict.fromkeys(("exchange", "line"), "number"),
}


def generate_synthetic_examples(
    passages: Sequence[str], count: int
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` texts with ground-truth spans, deterministically for the given passages."""
    rng = random.Random(0)
    # Exclude words that may be real PII so they are not learned as negative examples.
    tokenized = [
        re.findall(r"(?<!\S)[^\W\d_]+[,.]?(?!\S)", passage) for passage in passages
    ]
    tokenized = [words for words in tokenized if len(words) >= 10]
    return [
        _inject_entities(
            rng,
            (
                tokenized[i % len(tokenized)]
                if tokenized
                else [_random_word(rng) for _ in range(40)]
            ),
        )
        for i in range(count)
    ]


def _random_word(rng: random.Random) -> str:
    syllables = range(rng.randint(2, 4))
    return "".join(
        rng.choice("bdfghklmnprstvz") + rng.choice("aeiou") for _ in syllables
    )


def _generate_fake_values(rng: random.Random, words: Sequence[str]) -> dict[str, str]:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    first_name, last_name, place, noun = (_random_word(rng).title() for _ in range(4))
    word = rng.choice(words).strip(",.").lower()
    hex_digits = string.hexdigits[:16]
    code = random_string(
        rng.choice((hex_digits, string.ascii_letters + string.digits)), 6, 40
    )
    return {
        "first": first_name,
        "last": last_name,
        "LAST": last_name.upper(),
        "mail": f"{first_name}.{last_name}@example.org".lower(),
        "secret": rng.choice((code, code, code, _random_word(rng))),
        "code": code,
        "key": rng.choice(_KEY_PREFIXES)
        + random_string(string.ascii_uppercase + "234567", 16, 32),
        "exchange": random_string(string.digits, 3, 3),
        "line": random_string(string.digits, 4, 4),
        "place": place,
        "PLACE": place.upper(),
        "thing": noun,
        "THING": noun.upper(),
        "word": word,
        "Word": word.title(),
        "year": str(rng.randint(100, 2100)),
        "small": str(rng.randint(0, 120)),
        "serial": random_string(string.digits, 6, 11),
        "hash": random_string(hex_digits, 7, 40),
    }


def _inject_entities(
    rng: random.Random, words: Sequence[str]
) -> tuple[str, list[Span]]:
    """Insert phrases from sampled template groups at random positions; return the text and spans."""
    phrases = [(word, {}) for word in words]
    for introductions, mentions in rng.sample(_TEMPLATE_GROUPS, 4):
        values = _generate_fake_values(rng, words)
        for phrase in (
            rng.choice(introductions),
            *rng.choices(mentions, k=rng.randint(0, 3)),
        ):
            word = _random_word(rng)
            suffix = rng.choice(
                (f" {word}", f" {word}", f", {word}", f". {word.title()}")
            )
            phrases.insert(rng.randint(1, len(phrases)), (phrase + suffix, values))
    text, spans = "", []
    for phrase, values in phrases:
        text += "" if phrase.startswith((".", ",", " ")) else " "
        for literal, field, _, _ in string.Formatter().parse(phrase):
            text += literal + values.get(field, "")
            if field in _FIELD_KINDS:
                spans.append(
                    Span(_FIELD_KINDS[field], len(text) - len(values[field]), len(text))
                )
    return text, spans
