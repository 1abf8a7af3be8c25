"""Lexicon sentiment scoring with valence rules (after Hutto and Gilbert, 2014).

A review's raw text is split into words; each word found in the caller's lexicon
(token, valence in [-4, 4]) contributes its valence, adjusted by capitals, by the
three words before it (boosters, dampeners, negators) and by a contrastive 'but'.
The sum gets a bonus for '!' and '?' and is squashed into [-1, 1].  Words are
exploded, joined to the broadcast lexicon and summed per review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.functions.labels import sentiment_label
from branchlens.functions.text import SPACES, WHITESPACE_CLASS
from branchlens.operators.parallel import spread

# Rule constants.
CAPS_BOOST = 0.733
BOOST = 0.293
DISTANCE_SCALES = (1.0, 0.95, 0.9)
NEGATION = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_BOOST, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_BOOST, QUESTION_CAP = 0.18, 0.96
ALPHA = 15.0

# Intensity words of our own in the review languages (English, French, Spanish,
# Latin-script Darija), lowercase.
BOOSTERS = ("very", "really", "extremely", "so", "too", "super", "absolutely", "totally", "très", "tres",
            "vraiment", "trop", "tellement", "vraiement", "muy", "bzaf", "bezaf", "ktir")
DAMPENERS = ("slightly", "somewhat", "barely", "little", "hardly", "peu", "assez", "plutôt", "plutot",
             "poco", "chwiya", "shwiya")
NEGATORS = ("not", "no", "never", "nobody", "nothing", "none", "isn't", "wasn't", "don't", "doesn't",
            "didn't", "can't", "won't", "aren't", "pas", "jamais", "aucun", "aucune", "rien", "ni", "non",
            "nunca", "nada", "ma", "machi", "mashi")
CONTRAST = "but"

# Punctuation and symbols at the start or end of a word: runs of them that touch
# whitespace or the ends of the text.  Stripping them in one pass over the text
# equals stripping every word's edges.  The first group passes over other characters quickly.
_EDGE = (r"(?=[\p{P}\p{S}])(?:(?<=^|[" + WHITESPACE_CLASS + r"])[\p{P}\p{S}]+|[\p{P}\p{S}]+(?=[" + WHITESPACE_CLASS + r"]|$))")


def words(text: Column) -> Column:
    """Whitespace-split words with edge punctuation stripped; one-character words dropped."""
    stripped = F.regexp_replace(F.coalesce(text, F.lit("")), _EDGE, "")
    return F.filter(F.split(stripped, SPACES), lambda w: F.length(w) > 1)


def _count(text: Column, ch: str) -> Column:
    t = F.coalesce(text, F.lit(""))
    return F.length(t) - F.length(F.replace(t, F.lit(ch), F.lit("")))


def _is_caps(w: Column) -> Column:
    return (w == F.upper(w)) & (w != F.lower(w))


def _emphasis(text: Column, s: Column) -> Column:
    q = _count(text, "?")
    bonus = (F.least(_count(text, "!"), F.lit(MAX_EXCLAMATIONS)) * EXCLAMATION_BOOST
             + F.when(q > 3, QUESTION_CAP).when(q > 1, q * QUESTION_BOOST).otherwise(0.0))
    return F.when(s != 0, s + F.signum(s) * bonus).otherwise(s)


def _squash(s: Column) -> Column:
    return F.round(s / F.sqrt(s * s + ALPHA), 4)


def score_sentiment(df: DataFrame, lexicon: DataFrame, text_col: str = "commentaire", id_col: str = "id",
                    boosters=BOOSTERS, dampeners=DAMPENERS, negators=NEGATORS, keep=()) -> DataFrame:
    """One row per input row: id, the ``keep`` columns, ``score`` in [-1, 1] (4 places)
    and ``sentiment``.  Kept columns save a join back to the input on id.

    The exploded words are joined to the lexicon and their valences summed per review, so
    the time per review doesn't depend on the lexicon's size."""
    text = F.col(text_col)
    columns = list(dict.fromkeys((id_col, text_col, *keep)))
    base = spread(df.select(*columns)).withColumn("_w", words(text))
    base = base.withColumns({
        "_n": F.size("_w"),
        "_caps": F.size(F.filter("_w", _is_caps)),
        "_but": F.array_position(F.transform("_w", F.lower), CONTRAST),
    })
    # Not ``posexplode``, for which Spark first splits all texts to filter out those without words; the join drops those.
    exploded = base.select(id_col, "_w", "_n", "_caps", "_but",
                           F.posexplode_outer("_w").alias("_pos", "_word"))
    # Broadcast after a count when it fits; otherwise joined by a shuffle on the word.
    lex = lexicon.select(F.col("token").alias("_lw"), F.col("valence").alias("_v"))
    hits = exploded.join(lex, F.lower(exploded["_word"]) == lex["_lw"])
    v = F.col("_v")
    sign = F.signum(v)
    cap_diff = (F.col("_caps") > 0) & (F.col("_caps") < F.col("_n"))
    v = v + F.when(cap_diff & _is_caps(F.col("_word")), sign * CAPS_BOOST).otherwise(0.0)
    idx = F.col("_pos") + 1
    boosters_a = F.array(*[F.lit(w) for w in boosters])
    dampeners_a = F.array(*[F.lit(w) for w in dampeners])
    negators_a = F.array(*[F.lit(w) for w in negators])
    for j, scale in enumerate(DISTANCE_SCALES, start=1):
        prev = F.lower(F.when(idx - j >= 1, F.element_at("_w", idx - j)))
        v = (v + F.when(F.array_contains(boosters_a, prev), sign * BOOST * scale)
             .when(F.array_contains(dampeners_a, prev), -sign * BOOST * scale).otherwise(0.0))
    for j in range(1, len(DISTANCE_SCALES) + 1):
        prev = F.lower(F.when(idx - j >= 1, F.element_at("_w", idx - j)))
        v = v * F.when(F.array_contains(negators_a, prev), NEGATION).otherwise(1.0)
    but = F.col("_but")
    v = v * F.when(but == 0, 1.0).when(idx < but, BEFORE_BUT).when(idx > but, AFTER_BUT).otherwise(1.0)
    sums = hits.select(id_col, v.alias("_val")).groupBy(id_col).agg(F.sum("_val").alias("_s"))
    joined = base.select(*columns).join(sums, id_col, "left")
    score = _squash(_emphasis(F.col(text_col), F.coalesce(F.col("_s"), F.lit(0.0))))
    return joined.select(id_col, *keep, score.alias("score")).withColumn("sentiment", sentiment_label("score"))
