"""Test the full model's array expressions against a token-by-token Python reference implementation."""

import math
import random
import string

import pytest

from moodwire.operators import full_model
from moodwire.operators.full_model import FullModel
from tests.compare import collect_sorted_rows

VALENCES = {
    "good": 1.9,
    "bad": -2.5,
    "no": -1.2,
    "kind": 2.4,
    "doubt": -1.5,
    "bomb": -2.2,
    "flat": 0.0,
}
VALENCES |= {
    "heart": 1.0,
    "death": -2.9,
    "die": -2.9,
    "very": 0.5,
    "café": 1.5,
    ":)": 1.0,
}
LISTED = full_model.EMOTICONS | VALENCES
BOOSTS = dict.fromkeys(full_model.BOOSTERS, 0.293) | dict.fromkeys(
    full_model.DAMPENERS, -0.293
)

# Synthetic text fragments that trigger every rule, plus some edge cases.
PIECES = [
    *"good GOOD (good) bad BAD bad!! no NO or nor flat kind very VERY barely not isn't but BUT".split(),
    *"so this never least at film ? ?? ... :) :( :D CAFÉ 日本語 😀 a 4k".split(),
    *["without doubt", "never so", *full_model.IDIOMS, *full_model.DAMPENING_PHRASES],
]


def valence_at(tokens: list[str], index: int) -> float:
    def token_at(offset: int) -> str | None:
        return (
            tokens[index + offset].lower()
            if 0 <= index + offset < len(tokens)
            else None
        )

    def phrase_at(first: int, last: int) -> str:
        return " ".join(str(token_at(offset)) for offset in range(first, last + 1))

    def caps_boost_at(offset: int) -> float:
        is_emphasized = tokens[index + offset].isupper() and not all(
            token.isupper() for token in tokens
        )
        return (0.733 if valence > 0 else -0.733) * is_emphasized

    if (
        token_at(0) not in LISTED
        or token_at(0) in BOOSTS
        or phrase_at(0, 1) == "kind of"
    ):
        return 0.0
    valence = LISTED[token_at(0)]
    if "no" in (token_at(-1), token_at(-2)) or (
        token_at(-3) == "no" and token_at(-1) in ("or", "nor")
    ):
        valence *= -0.74
    elif token_at(0) == "no" and token_at(1) in LISTED:
        valence = 0.0
    valence += caps_boost_at(0)

    for distance, decay in ((1, 1.0), (2, 0.95), (3, 0.9)):
        modifier = token_at(-distance)
        if modifier is None or modifier in LISTED:
            continue
        if modifier in BOOSTS:
            valence += (
                BOOSTS[modifier] * (-1 if valence < 0 else 1) + caps_boost_at(-distance)
            ) * decay
        tokens_between = [token_at(-step) for step in range(distance - 1, 0, -1)]
        is_intensified = modifier == "never" and tokens_between[:1] in (
            ["so"],
            ["this"],
        )
        if is_intensified or (distance == 3 and token_at(-1) in ("so", "this")):
            valence *= 1.25
        elif modifier in full_model.NEGATORS or "n't" in modifier:
            valence *= (
                1 if modifier == "without" and "doubt" in tokens_between else -0.74
            )
        if distance == 3:
            spans = [(0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2)]
            idiom_valences = [
                full_model.IDIOMS[phrase_at(*s)]
                for s in spans
                if phrase_at(*s) in full_model.IDIOMS
            ]
            dampener_count = sum(
                phrase_at(first, first + 1) in full_model.DAMPENING_PHRASES
                for first in (-3, -2)
            )
            valence = [*idiom_valences, valence][0] - 0.293 * dampener_count

    if token_at(-1) == "least" and token_at(-2) not in ("at", "very"):
        valence *= -0.74
    return valence


def reference_score(text: str | None) -> float:
    text = text or ""
    token_pairs = [(raw, raw.strip(string.punctuation)) for raw in text.split()]
    tokens = [stripped if len(stripped) > 2 else raw for raw, stripped in token_pairs]
    lowercase_tokens = [token.lower() for token in tokens]
    weights = [1.0] * len(tokens)
    if "but" in lowercase_tokens:
        weights = [
            0.5 if index < lowercase_tokens.index("but") else 1.5
            for index in range(len(tokens))
        ]
    total = round(
        sum(valence_at(tokens, index) * weight for index, weight in enumerate(weights)),
        9,
    )
    question_marks = text.count("?")
    emphasis = 0.292 * min(text.count("!"), 4) + {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(
        question_marks, 0.96
    )
    total += math.copysign(emphasis, total) if total else 0.0
    return total / math.sqrt(total * total + 15)


@pytest.mark.parametrize("broadcast_entries", [100, 0], ids=["broadcast", "joined"])
def test_scores_match_reference_implementation(frame, broadcast_entries):
    rng = random.Random(11)
    texts = [None, "", " \t", "!!!"] + [
        "".join(rng.choice(PIECES) + rng.choice("    \n\xa0") for _ in range(length))
        for length in [1, 2, 3, 4, 6, 9] * 500 + [1500]
    ]
    lexicon_df = frame(
        "sentiment_lexicon",
        [(token, "word", valence) for token, valence in VALENCES.items()],
    )
    model = FullModel(lexicon_df, broadcast_entries=broadcast_entries)
    scored = collect_sorted_rows(
        model.with_score(
            frame("text string", [(text,) for text in texts]), "text", "score"
        )
    )
    assert len(scored) == len(texts)
    assert [
        text for text, score in scored if abs(score - reference_score(text)) > 0.0000501
    ] == []
