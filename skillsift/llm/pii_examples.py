"""Generate synthetic training examples for a corpus without PII annotations.

Fake names and credentials are injected into real texts with typical introductions and repeat
mentions, along with hard negatives that resemble PII. All injected values are synthetic.
"""

import random
import string
from collections.abc import Sequence

from skillsift.llm.pii_graph import (
    CREDENTIAL_FIELDS,
    GREETINGS,
    KEY_PREFIXES,
    NAME_FIELDS,
    TITLES,
)
from skillsift.llm.pii_patterns import Span

# A phrase is a list of (text, label) fragments; the label is None for non-PII text.
_Phrase = list[tuple[str, str | None]]

_FILLER_TEXT = "The report was late. It is in the post, and a copy follows. The rest can wait for now."
_ASSIGNMENT_FORMATS = (("=", ""), (": ", ""), (' = "', '"'), ("='", "'"), ('": "', '"'))


def generate_examples(
    base_texts: Sequence[str], n_examples: int
) -> list[tuple[str, list[Span]]]:
    """Generate ``n_examples`` deterministic (text, spans) pairs, cycling through ``base_texts``."""
    rng, base_texts = random.Random(0), [*base_texts, _FILLER_TEXT]
    return [
        _generate_example(rng, base_texts[i % len(base_texts)])
        for i in range(n_examples)
    ]


def _generate_example(rng: random.Random, base_text: str) -> tuple[str, list[Span]]:
    words = base_text.split(" ")
    phrases = [[(word, None)] for word in words]
    for phrase in (
        *_generate_name_phrases(rng),
        *_generate_credential_phrases(rng),
        *_generate_hard_negatives(rng, words),
    ):
        phrases.insert(rng.randint(0, len(phrases)), phrase)
    text, spans = "", []
    for phrase in phrases:
        for fragment, label in phrase:
            if label:
                spans.append((label, len(text), len(text) + len(fragment)))
            text += fragment
        text += " "
    return text, spans


def _generate_name_phrases(rng: random.Random) -> list[_Phrase]:
    names = [_generate_word(rng) for _ in range(rng.randint(1, 2))]
    full_name = (" ".join(names), "name")
    field = rng.choice(NAME_FIELDS)
    introductions = (
        [(rng.choice(TITLES) + rng.choice((" ", ". ")), None), full_name],
        [
            (rng.choice(GREETINGS) + rng.choice((" ", ", ")), None),
            full_name,
            (",", None),
        ],
        [(rng.choice((f"{field.title()}: ", f"my {field} is ")), None), full_name],
        [(f"{'.'.join(names).lower()}@example.org", None)],
    )
    mentions = rng.choices(
        [*names, full_name[0], names[-1].upper()], k=rng.randint(0, 4)
    )
    prefixes = ("", "", f"{_generate_word(rng)} ")
    mention_phrases = [
        [(rng.choice(prefixes), None), (mention, "name")] for mention in mentions
    ]
    return [rng.choice(introductions), *mention_phrases]


def _generate_credential_phrases(rng: random.Random) -> list[_Phrase]:
    if rng.random() < 0.25:
        body = "".join(rng.choices(string.ascii_uppercase + string.digits, k=15))
        return [[(f"{rng.choice(KEY_PREFIXES)}{body}7", "secret")]]
    value = _generate_word(rng).lower() if rng.random() < 0.25 else _generate_code(rng)
    secret, (prefix, suffix) = (value, "secret"), rng.choice(_ASSIGNMENT_FORMATS)
    assignment = [
        (rng.choice(CREDENTIAL_FIELDS) + prefix, None),
        secret,
        (suffix, None),
    ]
    return [assignment, *[[secret]] * rng.choice((0, 0, 1, 2))]


def _generate_hard_negatives(rng: random.Random, words: list[str]) -> list[_Phrase]:
    common_word = rng.choice(
        [word for word in words if word.isalpha() and word.islower()] or ["all"]
    )
    phrases = [
        *[_generate_word(rng)] * rng.randint(1, 3),
        rng.choice(("", "id=", "commit: ", "version ")) + _generate_code(rng),
        rng.choice(("mode=", "status: ")) + _generate_word(rng).lower(),
        f"the {common_word} {rng.choice(GREETINGS)} {common_word.capitalize()},",
        f"the {rng.choice(CREDENTIAL_FIELDS)} is {_generate_word(rng)}",
    ]
    return [[(phrase, None)] for phrase in phrases]


def _generate_word(rng: random.Random) -> str:
    n_syllables = rng.randint(2, 4)
    syllables = (
        rng.choice("bdfgjklmnprstvz") + rng.choice("aeiou") for _ in range(n_syllables)
    )
    return "".join(syllables).capitalize()


def _generate_code(rng: random.Random) -> str:
    alphabet = rng.choice(
        ("0123456789abcdef", string.ascii_letters + string.digits, string.digits)
    )
    return "".join(rng.choices(alphabet, k=rng.choice((7, 11, 17, 39)))) + rng.choice(
        string.digits
    )
