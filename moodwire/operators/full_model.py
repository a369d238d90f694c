"""The full VADER sentiment rule set (Hutto and Gilbert, ICWSM 2014), implemented in Spark.

Extends the standard model with emoticons, idioms, question marks, all-caps boosters and the
special cases for "no", "least", "never so" and "without doubt". Modifiers are built in, so only
word valences are read from the lexicon, such as the one published with the model.

The rules are array expressions, applied only to the few tokens that have a valence.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.evaluation import with_column_evaluated_once
from moodwire.functions.labels import DEFAULT_THRESHOLD
from moodwire.functions.text import words_and_emoticons
from moodwire.functions.valence import Rules, contrast_factor, lookup_valences
from moodwire.operators.scoring import (
    BROADCAST_ENTRIES,
    SentimentModel,
    collect_if_small,
    with_lookup_results,
)

# The model's modifiers, idioms and constants, as published.
BOOSTERS = """
    absolutely amazingly awfully completely considerable considerably decidedly deeply effing
    enormous enormously entirely especially exceptional exceptionally extreme extremely
    fabulously flippin flipping frackin fracking frickin fricking friggin frigging fuckin fucking
    fuggin fugging fully greatly hella highly hugely incredible incredibly intensely major majorly
    more most particularly purely quite really remarkably so substantially thoroughly total totally
    tremendous tremendously uber unbelievably unusually utter utterly very""".split()
DAMPENERS = """
    almost barely hardly kind-of kinda kindof less little marginal marginally occasional
    occasionally partly scarce scarcely slight slightly somewhat sort-of sorta sortof""".split()
DAMPENING_PHRASES = ["just enough", "kind of", "sort of"]
NEGATORS = """
    aint arent cannot cant couldnt darent despite didnt doesnt dont hadnt hasnt havent isnt
    mightnt mustnt neednt neither never none nope nor not nothing nowhere oughtnt rarely seldom
    shant shouldnt uh-uh uhuh wasnt werent without wont wouldnt""".split()
IDIOMS = {
    "bad ass": 1.5,
    "beating heart": 3.1,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}
BOOST = 0.293
NEVER_SO_FACTOR = 1.25
QUESTION_BONUS, MANY_QUESTIONS_BONUS = 0.18, 0.96

# Fallback valences for common emoticons that are missing from the lexicon.
EMOTICONS = {
    ":)": 2.0,
    ":-)": 1.3,
    ":d": 2.3,
    ";)": 0.9,
    "<3": 1.9,
    ":(": -1.9,
    ":-(": -1.5,
    ":/": -1.4,
}

# Temporary columns: original-case tokens, lowercase tokens, their lexicon valences,
# the position of the first "but", and whether any token is not all caps.
_WORKING_COLUMNS = _USES, _TOKENS, _LISTED, _TURN, _CALM = (
    "_uses _tokens _listed _turn _calm".split()
)


class _Word:
    """A token and its current ``valence``. Neighbouring tokens are accessed by relative offset."""

    def __init__(self, index: Column, valence: Column):
        self.index = index
        self.valence = valence

    def token(self, offset: int) -> Column:
        return F.get(_TOKENS, self.index + offset)

    def has(self, offset: int, *words: str) -> Column:
        return self.token(offset).isin(*words).eqNullSafe(True)

    def is_rated(self, offset: int) -> Column:
        return F.get(_LISTED, self.index + offset).isNotNull()

    def is_shouted(self, offset: int) -> Column:
        return F.col(_CALM) & _is_upper(F.get(_USES, self.index + offset))

    def phrase(self, start: int, end: int) -> Column:
        """Join the tokens from offset ``start`` to ``end`` inclusive; null if out of bounds."""
        tokens = F.slice(_TOKENS, self.index + (start + 1), end - start + 1)
        in_bounds = self.token(start).isNotNull() & self.token(end).isNotNull()
        return F.when(in_bounds, F.array_join(tokens, " "))


class FullModel(SentimentModel):
    """Scores texts with the full rule set, using a lexicon of ``token``, ``kind`` and ``valence``."""

    def __init__(
        self,
        lexicon: DataFrame,
        rules: Rules = Rules(),
        threshold: float = DEFAULT_THRESHOLD,
        broadcast_entries: int = BROADCAST_ENTRIES,
    ):
        super().__init__(rules, threshold)
        spark = lexicon.sparkSession
        words = lexicon.filter(F.col("kind") == "word").select("token", "valence")
        emoticons = spark.range(1, numPartitions=1).select(
            F.explode(_as_map(EMOTICONS)).alias("token", "valence")
        )
        self._lexicon = words.unionByName(emoticons.join(words, "token", "left_anti"))
        self._words = None
        if (entries := collect_if_small(self._lexicon, broadcast_entries)) is not None:
            arrays = [column.combine_chunks() for column in entries.columns]
            self._words = spark.sparkContext.broadcast(arrays)
        self._total = self._sum_of_words()

    def _emphasis(self, text: Column) -> Column:
        mark_count = F.regexp_count(text, F.lit(r"\?"))
        bonus = F.when(mark_count > 3, MANY_QUESTIONS_BONUS).when(
            mark_count > 1, mark_count * QUESTION_BONUS
        )
        return super()._emphasis(text) + bonus.otherwise(0.0)

    def _with_valence_sum(self, df: DataFrame, text_col: str) -> DataFrame:
        tokenized = with_column_evaluated_once(
            df, _USES, words_and_emoticons(F.col(text_col))
        )
        tokenized = with_column_evaluated_once(
            tokenized, _TOKENS, F.transform(_USES, lambda token: F.lower(token))
        )
        context = {
            _TURN: F.array_position(_TOKENS, self.rules.contrast_word),
            _CALM: F.exists(_USES, lambda token: ~_is_upper(token)),
        }
        summed = with_column_evaluated_once(
            self._with_listed(tokenized).withColumns(context),
            "valence_sum",
            self._total,
        )
        return summed.drop(*_WORKING_COLUMNS)

    def _with_listed(self, tokenized: DataFrame) -> DataFrame:
        if self._words is not None:
            return tokenized.withColumn(
                _LISTED, lookup_valences(F.col(_TOKENS), self._words)
            )

        def build_valence_maps(indexed: DataFrame) -> DataFrame:
            exploded = indexed.select(
                "text_no", F.explode(F.array_distinct(_TOKENS)).alias("token")
            )
            valence_map = F.map_from_entries(
                F.collect_list(F.struct("token", "valence"))
            )
            return (
                exploded.join(self._lexicon, "token")
                .groupBy("text_no")
                .agg(valence_map.alias(_LISTED))
            )

        token_valences = F.transform(_TOKENS, lambda token: F.col(_LISTED)[token])
        return with_lookup_results(tokenized, build_valence_maps).withColumn(
            _LISTED, token_valences
        )

    def _sum_of_words(self) -> Column:
        """Select a text's sentiment words, apply each rule in order, and sum their valences."""

        def is_sentiment_word(index: Column) -> Column:
            word = _Word(index, F.get(_LISTED, index))
            is_modifier = word.has(0, *BOOSTERS, *DAMPENERS) | (
                word.has(0, "kind") & word.has(1, "of")
            )
            return word.valence.isNotNull() & ~is_modifier

        def apply_rule(rule: Callable[[_Word], Column], words: Column) -> Column:
            return F.transform(
                words,
                lambda word: word.withField(
                    "valence", rule(_Word(word["index"], word.valence))
                ),
            )

        words = F.transform(
            F.filter(F.sequence(F.lit(0), F.size(_TOKENS)), is_sentiment_word),
            lambda index: F.struct(
                index.alias("index"), F.get(_LISTED, index).alias("valence")
            ),
        )
        distances = range(1, len(self.rules.booster_decay) + 1)
        modifier_rules = [
            partial(self._modified, distance=distance) for distance in distances
        ]
        for rule in (self._denied, self._shouted, *modifier_rules, self._weighed):
            words = apply_rule(rule, words)
        return F.aggregate(words, F.lit(0.0), lambda acc, word: acc + word.valence)

    def _denied(self, word: _Word) -> Column:
        """Negate words that follow "no", and zero the valence of "no" before a lexicon word."""
        follows_no = (
            word.has(-1, "no")
            | word.has(-2, "no")
            | (word.has(-3, "no") & word.has(-1, "or", "nor"))
        )
        return (
            F.when(follows_no, word.valence * self.rules.negation_factor)
            .when(word.has(0, "no") & word.is_rated(1), 0.0)
            .otherwise(word.valence)
        )

    def _shouted(self, word: _Word) -> Column:
        return word.valence + self._capitals_bonus(word, 0)

    def _capitals_bonus(self, word: _Word, offset: int) -> Column:
        bonus = F.when(word.valence > 0, 1).otherwise(-1) * self.rules.capitals_bonus
        return F.when(word.is_shouted(offset), bonus).otherwise(0.0)

    def _modified(self, word: _Word, distance: int) -> Column:
        """Apply the booster or negator ``distance`` tokens back, unless that token has its own valence."""
        boost = F.when(word.has(-distance, *BOOSTERS), BOOST).when(
            word.has(-distance, *DAMPENERS), -BOOST
        )
        delta = boost * F.when(word.valence < 0, -1).otherwise(
            1
        ) + self._capitals_bonus(word, -distance)
        boosted = word.valence + F.coalesce(
            delta * self.rules.booster_decay[distance - 1], F.lit(0.0)
        )
        valence = boosted * self._negation(word, distance)
        if distance == len(self.rules.booster_decay):
            valence = _in_phrase(word, valence)
        can_modify = word.token(-distance).isNotNull() & ~word.is_rated(-distance)
        return F.when(can_modify, valence).otherwise(word.valence)

    def _negation(self, word: _Word, distance: int) -> Column:
        """The factor for the token this far back: "never so" and "without doubt" don't negate."""
        intensified, affirmed = F.lit(False), F.lit(False)
        if distance == 2:
            intensified = word.has(-2, "never") & word.has(-1, "so", "this")
            affirmed = word.has(-2, "without") & word.has(-1, "doubt")
        elif distance == 3:
            intensified = (
                word.has(-3, "never") & word.has(-2, "so", "this")
            ) | word.has(-1, "so", "this")
            affirmed = word.has(-3, "without") & (
                word.has(-2, "doubt") | word.has(-1, "doubt")
            )
        negated = word.has(-distance, *NEGATORS) | word.token(-distance).contains("n't")
        return (
            F.when(intensified, NEVER_SO_FACTOR)
            .when(negated & ~affirmed, self.rules.negation_factor)
            .otherwise(1.0)
        )

    def _weighed(self, word: _Word) -> Column:
        """Negate after "least" (except "at/very least") and apply the contrast factor of the first "but"."""
        negated_by_least = (
            word.has(-1, "least") & ~word.is_rated(-1) & ~word.has(-2, "at", "very")
        )
        least_factor = F.when(negated_by_least, self.rules.negation_factor).otherwise(
            1.0
        )
        return (
            word.valence
            * least_factor
            * contrast_factor(word.index, F.col(_TURN), self.rules)
        )


def _in_phrase(word: _Word, valence: Column) -> Column:
    """Override ``valence`` with any idiom at or just before the word, then apply preceding dampening phrases."""
    spans = [(0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2)]
    base_valence = F.coalesce(
        *(_as_map(IDIOMS)[word.phrase(*span)] for span in spans), valence
    )
    dampener_flags = (
        word.phrase(start, start + 1).isin(DAMPENING_PHRASES).cast("int")
        for start in (-3, -2)
    )
    return base_valence - sum(dampener_flags) * BOOST


def _is_upper(token: Column) -> Column:
    return (token == F.upper(token)) & (token != F.lower(token))


def _as_map(entries: Mapping[str, float]) -> Column:
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))
