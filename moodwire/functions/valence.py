"""The rule-based valence model (based on Hutto and Gilbert, ICWSM 2014) as a column function.

Spark map columns have no constant-time lookup, so lexicon lookups run in an Arrow UDF.
The UDF is vectorized: it processes a whole batch of texts without looping over rows.
"""

import string
import sys
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext, cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Rules:
    """Model constants, defaulting to the published values."""

    capitals_bonus: float = 0.733
    booster_decay: tuple[float, ...] = (1.0, 0.95, 0.9)
    negation_factor: float = -0.74
    contrast_word: str = "but"
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    exclamation_bonus: float = 0.292
    max_exclamations: int = 4
    normalisation: float = 15.0


class WordList(NamedTuple):
    """A lexicon stored as parallel arrays, with a trailing sentinel entry for unknown tokens."""

    tokens: pa.Array
    valence: np.ndarray
    boost: np.ndarray
    negates: np.ndarray

    @classmethod
    def of(cls, lexicon: pa.Table) -> "WordList":
        """Build a word list from the ``token``, ``kind`` and ``valence`` columns."""
        kind = np.array([*lexicon["kind"].to_pylist(), "unknown"])
        valence = np.append(lexicon["valence"].to_numpy(), 0.0)
        return cls(
            tokens=lexicon["token"].combine_chunks(),
            valence=np.where(kind == "word", valence, 0.0),
            boost=np.where(kind == "booster", valence, 0.0),
            negates=kind == "negator",
        )

    def broadcast(self, sc: SparkContext) -> Broadcast:
        """Broadcast the arrays as a plain tuple so executors can deserialize them without this class."""
        return sc.broadcast(tuple(self))


def valence_sum(text: Column, lexicon_bc: Broadcast, rules: Rules) -> Column:
    """Return the sum of the context-adjusted valences of a text's words."""

    @F.arrow_udf("double")
    def sum_valences(texts: pa.Array) -> pa.Array:
        return pa.array(
            _sum_valences(texts, WordList(*lexicon_bc.value), rules), pa.float64()
        )

    return sum_valences(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def lookup_valences(tokens: Column, lexicon_bc: Broadcast) -> Column:
    """Map an array of tokens to an array of valences, with null for unknown tokens.

    ``lexicon_bc`` holds two Arrow arrays: the vocabulary and the corresponding valences.
    """

    @F.arrow_udf("array<double>")
    def lookup_batch(token_lists: pa.Array) -> pa.Array:
        vocabulary, valences = lexicon_bc.value
        token_valences = valences.take(
            pc.index_in(token_lists.values, value_set=vocabulary)
        )
        return pa.ListArray.from_arrays(token_lists.offsets, token_valences)

    return lookup_batch(tokens)


def contrast_factor(index: Column, contrast_pos: Column, rules: Rules) -> Column:
    """Return the weight of the token at 0-based ``index``, given the first "but" at 1-based ``contrast_pos``."""
    offset = F.when(contrast_pos > 0, index + 1 - contrast_pos)
    return (
        F.when(offset < 0, rules.before_contrast)
        .when(offset > 0, rules.after_contrast)
        .otherwise(1.0)
    )


def exclamation_emphasis(text: Column, rules: Rules) -> Column:
    """Return the sentiment intensity added by a text's exclamation marks."""
    exclamation_count = F.coalesce(F.regexp_count(text, F.lit("!")), F.lit(0))
    return (
        F.least(exclamation_count, F.lit(rules.max_exclamations))
        * rules.exclamation_bonus
    )


def compound_score(total: Column, emphasis: Column, rules: Rules) -> Column:
    """Normalise a valence sum to a score in [-1, 1], rounded to four decimal places."""
    # Round off the floating-point error left when valences cancel, so emphasis doesn't amplify it.
    rounded_total = F.rint(total * 1e9) / 1e9
    intensity = rounded_total + F.signum(rounded_total) * emphasis
    score = intensity / F.sqrt(intensity * intensity + rules.normalisation)
    # Adding zero converts -0.0 to 0.0.
    return F.rint(score * 1e4) / 1e4 + 0.0


def _sum_valences(texts: pa.Array, lexicon: WordList, rules: Rules) -> np.ndarray:
    token_lists = pc.utf8_split_whitespace(texts)
    tokens = pc.ascii_trim(token_lists.flatten(), string.punctuation)
    is_non_empty = pc.not_equal(tokens, "")
    tokens = tokens.filter(is_non_empty)
    text_ids = pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
    lower_tokens = pc.utf8_lower(tokens)
    word_ids = (
        pc.index_in(lower_tokens, value_set=lexicon.tokens).fill_null(-1).to_numpy()
    )

    match_pos = np.flatnonzero(lexicon.valence[word_ids])
    match_text_ids = text_ids[match_pos]
    valence = lexicon.valence[word_ids[match_pos]]
    sign = np.sign(valence)
    has_caps_emphasis = _has_lower_case(texts)[match_text_ids] & ~_has_lower_case(
        tokens.take(match_pos)
    )
    valence = valence + sign * rules.capitals_bonus * has_caps_emphasis

    negation = np.ones(len(match_pos))
    for distance, decay in enumerate(rules.booster_decay, start=1):
        prev_pos = np.maximum(match_pos - distance, 0)
        in_same_text = (match_pos >= distance) & (text_ids[prev_pos] == match_text_ids)
        prev_word_ids = np.where(in_same_text, word_ids[prev_pos], -1)
        valence += sign * lexicon.boost[prev_word_ids] * decay
        negation[lexicon.negates[prev_word_ids]] *= rules.negation_factor

    contrast_pos = np.flatnonzero(
        pc.equal(lower_tokens, rules.contrast_word).to_numpy(zero_copy_only=False)
    )
    first_contrast_pos = np.full(len(texts), len(tokens))
    np.minimum.at(first_contrast_pos, text_ids[contrast_pos], contrast_pos)
    match_contrast_pos = first_contrast_pos[match_text_ids]
    contrast = np.select(
        [
            match_contrast_pos == len(tokens),
            match_pos < match_contrast_pos,
            match_pos > match_contrast_pos,
        ],
        [1.0, rules.before_contrast, rules.after_contrast],
        default=1.0,
    )
    return np.bincount(
        match_text_ids, valence * negation * contrast, minlength=len(texts)
    )


def _has_lower_case(texts: pa.Array) -> np.ndarray:
    return pc.not_equal(pc.ascii_upper(texts), texts).to_numpy(zero_copy_only=False)
