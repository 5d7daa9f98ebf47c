"""Extract recurring themes from survey comments and measure their impact on NPS and effort scores.

Themes are phrases found by collocation detection: adjacent content words are merged into one phrase when
they usually co-occur. There is no predefined topic list, so new issues are reported in the members' own
words.
"""

from datetime import timedelta

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeylens.functions.numbers import is_true, pct, round_stable, two_proportion_z
from journeylens.functions.scores import MAX_DETRACTOR_SCORE, valid_score
from journeylens.functions.text import fold_case, words
from journeylens.operators.joins import look_up
from journeylens.operators.ordering import rank_descending
from journeylens.rules import Period
from journeylens.sources.frames import materialize

SENTENCE_END = r"[.!?;…。！？\n]+ *"

# Stop words that are kept because they change the meaning of an adjacent word, as in "not helpful" and "gave up".
MEANINGFUL_STOP_WORDS = ("no", "not", "nor", "up", "down", "out", "off")

# Minimum Dice coefficient for merging two adjacent content words into a phrase.
MIN_COHESION = 0.3

# Minimum z-score and effect size (in standard deviations) by which a theme's NPS or effort must be worse than other
# comments to be reported. Both are needed: with millions of comments, even a tiny gap is statistically significant.
MIN_Z_SCORE = 2
MIN_EFFECT_SIZE = 0.3

# Minimum lift over other themes, and minimum z-score, for associating a theme with a subject. The z-score threshold
# is high to allow for multiple comparisons, since the best of many subjects is selected.
MIN_SUBJECT_LIFT = 1.5
MIN_SUBJECT_Z_SCORE = 4

_SCORES = ("nps", "effort")
_WORSE_DIRECTION = {"nps": -1, "effort": 1}


def _extract_content_words(sentences: DataFrame) -> DataFrame:
    """Explode distinct sentences into content words, each with the previous one and any stop words between them."""
    stop_words = sorted(
        set(StopWordsRemover.loadDefaultStopWords("english"))
        - set(MEANINGFUL_STOP_WORDS)
    )
    all_words = F.col("words")
    positions = F.array_compact(
        F.transform(
            all_words, lambda word, index: F.when(~word.isin(stop_words), index)
        )
    )

    def build_token(position: Column, index: Column) -> Column:
        previous_position = F.get("places", index - 1)
        continuation = F.array_join(
            F.slice(all_words, previous_position + 2, position - previous_position), " "
        )
        return F.struct(
            position.alias("place"),
            F.get(all_words, position).alias("word"),
            F.get(all_words, previous_position).alias("word_before"),
            continuation.alias("continuation"),
        )

    tokenized = sentences.select(
        "sentence_id", "uses", words("sentence").alias("words")
    )
    with_positions = tokenized.withColumn("places", F.explode(F.array(positions)))
    return with_positions.select(
        "sentence_id", "uses", F.inline(F.transform("places", build_token))
    )


def _find_collocations(tokens: DataFrame, min_mentions: int) -> DataFrame:
    """Return the pairs of adjacent content words that meet the frequency and Dice coefficient thresholds."""
    word_counts = tokens.groupBy("word").agg(F.sum("uses").alias("word_uses"))
    pair_counts = (
        tokens.dropna(subset="word_before")
        .groupBy("word_before", "word")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") >= min_mentions)
    )
    joined = look_up(
        look_up(pair_counts, word_counts, "word"),
        word_counts.toDF("word_before", "before_uses"),
        "word_before",
    )
    dice_coefficient = 2 * F.col("uses") / (F.col("word_uses") + F.col("before_uses"))
    pair = F.struct("word_before", "word").alias("pair")
    return joined.filter(dice_coefficient >= MIN_COHESION).select(
        pair, F.lit(True).alias("bonded")
    )


def extract_phrases(sentences: DataFrame, min_mentions: int) -> DataFrame:
    """Split each distinct ``sentence`` (with frequency ``uses``) into phrases. ``subject`` is its first phrase."""
    tokens = materialize(_extract_content_words(sentences), "words")
    with_collocations = look_up(
        tokens.withColumn("pair", F.struct("word_before", "word")),
        _find_collocations(tokens, min_mentions),
        "pair",
    )
    is_collocation = is_true(F.col("bonded"))
    sentence_window = Window.partitionBy("sentence_id")
    fragment = F.struct(
        "place",
        F.when(is_collocation, F.col("continuation"))
        .otherwise(F.col("word"))
        .alias("text"),
    )
    phrases = (
        with_collocations.withColumn(
            "phrase_no",
            F.count_if(~is_collocation).over(sentence_window.orderBy("place")),
        )
        .groupBy("sentence_id", "phrase_no")
        .agg(
            F.array_join(F.sort_array(F.collect_list(fragment))["text"], " ").alias(
                "theme"
            )
        )
    )
    subject = F.first("theme").over(sentence_window.orderBy("phrase_no"))
    return phrases.select("sentence_id", "theme", subject.alias("subject")).distinct()


def _extract_theme_mentions(comments: DataFrame, min_mentions: int) -> DataFrame:
    """Return one row per comment and theme, with the ``subject`` and text of a sentence that mentions the theme."""
    sentences = F.array_distinct(
        F.split(F.trim(fold_case("feedback_text")), SENTENCE_END)
    )
    exploded = comments.withColumn("sentence", F.explode(sentences)).withColumn(
        "sentence_id", F.xxhash64("sentence")
    )
    sentence_counts = exploded.groupBy("sentence_id", "sentence").agg(
        F.count("*").alias("uses")
    )
    with_themes = look_up(
        exploded, extract_phrases(sentence_counts, min_mentions), "sentence_id", "inner"
    )
    context = F.max(F.struct(F.nullif("subject", "theme").alias("subject"), "sentence"))
    mentions = with_themes.groupBy("theme", *comments.drop("feedback_text").columns)
    return mentions.agg(
        context["subject"].alias("subject"), context["sentence"].alias("sentence")
    )


def _comment_aggregates() -> dict[str, Column]:
    """Return additive aggregate expressions for a group of comments."""
    return {
        "comments": F.count("*"),
        "recent": F.count_if("is_recent"),
        "prior": F.count_if("is_prior"),
        "detractors": F.count_if(F.col("nps") <= MAX_DETRACTOR_SCORE),
        **{f"{score}_answers": F.count(score) for score in _SCORES},
        **{f"{score}_sum": F.sum(score) for score in _SCORES},
    }


def _compare_to_other_comments(score: str) -> dict[str, Column]:
    """Return a theme's mean ``score``, its gap to all other comments, and whether it is significantly worse."""
    responses = F.col(f"{score}_answers")
    score_sum = F.col(f"{score}_sum")
    other_responses = F.col(f"overall.{score}_answers") - responses
    mean = F.try_divide(score_sum, responses)
    gap = mean - F.try_divide(
        F.col(f"overall.{score}_sum") - score_sum, other_responses
    )
    effect_size = F.try_divide(
        _WORSE_DIRECTION[score] * gap, F.col(f"overall.{score}_stddev")
    )
    z_score = effect_size * F.sqrt(
        F.try_divide(1.0 * responses * other_responses, responses + other_responses)
    )
    is_worse = (effect_size >= MIN_EFFECT_SIZE) & (z_score >= MIN_Z_SCORE)
    return {f"avg_{score}": mean, f"{score}_gap": gap, f"worse_{score}": is_worse}


def _with_subject_evidence(pairs: DataFrame) -> DataFrame:
    """Add ``evidence``: the z-score of the theme-subject association, or null if below the z-score or lift threshold.

    ``pairs`` holds the materialized ``comments`` count per theme and subject.
    """
    non_null_pairs = pairs.dropna(subset="subject")
    for key in ("theme", "subject"):
        pairs = look_up(
            pairs,
            non_null_pairs.groupBy(key).agg(F.sum("comments").alias(f"with_{key}")),
            key,
        )
    pairs = pairs.withColumn("with_any", non_null_pairs.agg(F.sum("comments")).scalar())
    theme_counts = F.col("comments"), F.col("with_theme")
    other_counts = F.col("with_subject") - F.col("comments"), F.col("with_any") - F.col(
        "with_theme"
    )
    z_score = round_stable(two_proportion_z(*theme_counts, *other_counts))
    is_significant = (z_score >= MIN_SUBJECT_Z_SCORE) & (
        F.try_divide(*theme_counts) >= MIN_SUBJECT_LIFT * F.try_divide(*other_counts)
    )
    return pairs.withColumn("evidence", F.when(is_significant, z_score))


def _headline() -> Column:
    return F.concat_ws(
        "",
        F.format_string('"%s" comes up in %.1f%% of comments', "theme", "share_pct"),
        F.concat(F.lit(', especially about "'), "often_about", F.lit('"')),
        F.when(
            F.isnotnull("nps_gap"),
            F.format_string("; loyalty is %+.1f points against the rest", "nps_gap"),
        ),
        F.when(
            F.isnotnull("effort_gap"),
            F.format_string("; effort is %+.1f", "effort_gap"),
        ),
        F.lit("."),
    )


def feedback_themes(
    surveys: DataFrame, period: Period, min_mentions: int = 5
) -> DataFrame:
    """Return all themes with significantly lower NPS or higher effort, ranked by largest negative impact.

    Impact is the NPS gap times the comment count. ``nps_shift`` and ``effort_shift`` are the changes in mean score
    attributable to the change in the theme's share from the prior period to ``period``. ``often_about`` is null
    unless a subject is significantly associated with the theme.
    """
    survey_date = F.col("survey_date")
    period_length = timedelta(days=period.lookback_days + 1)
    comments = materialize(
        surveys.filter(F.trim("feedback_text") != "").select(
            "survey_id",
            "feedback_text",
            *[valid_score(f"{score}_score").alias(score) for score in _SCORES],
            period.covers("survey_date").alias("is_recent"),
            (
                (survey_date >= period.since - period_length)
                & (survey_date < period.since)
            ).alias("is_prior"),
        ),
        "comments",
    )
    aggregates = [
        aggregate.alias(name) for name, aggregate in _comment_aggregates().items()
    ]
    stddevs = [F.stddev_pop(score).alias(f"{score}_stddev") for score in _SCORES]
    example = F.min("sentence").alias("sentence")
    pairs = (
        _extract_theme_mentions(comments, min_mentions)
        .groupBy("theme", "subject")
        .agg(example, *aggregates)
    )
    top_subject = F.max(
        F.struct("evidence", F.isnotnull("subject"), "comments", "subject", "sentence")
    )
    themes = (
        _with_subject_evidence(materialize(pairs, "theme-subjects"))
        .groupBy("theme")
        .agg(
            top_subject.alias("usual"),
            *[F.sum(name).alias(name) for name in _comment_aggregates()],
        )
        .filter(F.col("comments") >= min_mentions)
        .withColumn("overall", comments.agg(F.struct(*aggregates, *stddevs)).scalar())
        .withColumns(
            _compare_to_other_comments("nps") | _compare_to_other_comments("effort")
        )
    )
    negative_themes = materialize(
        themes.filter(F.col("worse_nps") | F.col("worse_effort")), "themes"
    )
    recent_share = pct("recent", "overall.recent")
    prior_share = pct("prior", "overall.prior")
    share_change = (recent_share - prior_share) / 100
    return (
        rank_descending(
            negative_themes,
            round_stable(-F.col("nps_gap") * F.col("comments")),
            ["theme"],
            "theme_rank",
        )
        .select(
            "theme_rank",
            "theme",
            F.when(F.isnotnull("usual.evidence"), F.col("usual.subject")).alias(
                "often_about"
            ),
            F.col("usual.sentence").alias("example"),
            "comments",
            pct("comments", "overall.comments").alias("share_pct"),
            pct("detractors", "nps_answers").alias("detractor_pct"),
            *[name for score in _SCORES for name in (f"avg_{score}", f"{score}_gap")],
            recent_share.alias("recent_share_pct"),
            prior_share.alias("prior_share_pct"),
            *[
                (share_change * F.col(f"{score}_gap")).alias(f"{score}_shift")
                for score in _SCORES
            ],
        )
        .withColumn("headline", _headline())
    )
