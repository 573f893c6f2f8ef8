"""Jobs of the rule labeller over report pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscore.functions.metrics import classify
from labelscore.operators import matrix, rules, vocabulary
from labelscore.plans.current import current_verdicts
from labelscore.sources.tables import read_table
from labelscore.storage import by_key


def _inputs(spark: SparkSession, folder: str):
    vocab = vocabulary.vocabulary_table(read_table(spark, folder, "finding_vocab"))
    aliases = read_table(spark, folder, "finding_aliases")
    pairs = read_table(spark, folder, "report_pairs").select(
        "pair_id", "case_id", "species",
        F.col("radiologist_report").alias("truth_text"), F.col("ai_report").alias("predicted_text"),
    )
    return vocab, aliases, pairs


def mentions(spark: SparkSession, folder: str) -> DataFrame:
    vocab, aliases, pairs = _inputs(spark, folder)
    return rules.analyse(pairs, vocab, aliases)


def find_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every mention of a vocabulary condition in both texts of each pair."""
    return mentions(spark, folder).select(
        "pair_id", "side", "clause", "start_word", "end_word", "ordinal", "condition", "distance"
    )


def mention_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Each mention marked affirmed, negated or hedged."""
    return mentions(spark, folder).select(
        "pair_id", "side", "clause", "start_word", "end_word", "condition", "polarity"
    )


def _current_keys(spark: SparkSession, folder: str, pairs: DataFrame, *carry: str) -> DataFrame:
    """The current submission per case, chosen on narrow columns only."""
    current = read_table(spark, folder, "report_pairs").groupBy("case_id").agg(
        F.max_by("pair_id", F.struct("received_at", "pair_id")).alias("pair_id")
    )
    return pairs.select("pair_id", "case_id", *carry).join(by_key(current.select("pair_id")), "pair_id", "left_semi")


def _counts(spark: SparkSession, folder: str, *by: str) -> DataFrame:
    """Confusion counts over current submissions.  Only conditions that a report
    names have rows; all others are true negatives."""
    vocab, aliases, pairs = _inputs(spark, folder)
    keys = _current_keys(spark, folder, pairs, *by)
    named = rules.condition_flags(rules.analyse(pairs, vocab, aliases)).join(by_key(keys), "pair_id")
    verdicts = named.withColumn("outcome", classify(F.col("truth"), F.col("prediction")))
    return matrix.confusion_counts(verdicts, vocab, by=by, cases=keys)


def _verdicts(
    spark: SparkSession, folder: str, current_only: bool, *carry: str, with_evidence: bool = False, per_pair: bool = False
):
    vocab, aliases, pairs = _inputs(spark, folder)
    found = rules.analyse(pairs, vocab, aliases)
    keys = _current_keys(spark, folder, pairs, *carry) if current_only else pairs.select("pair_id", "case_id", *carry)
    return rules.rule_verdicts(keys, rules.pair_flags(found, with_evidence), vocab, with_evidence, per_pair), found, vocab


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Truth, prediction and outcome per report pair and condition."""
    verdicts, _, _ = _verdicts(spark, folder, False)
    return verdicts


def extract_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten words of the generated report behind each FP and FN."""
    verdicts, _, _ = _verdicts(spark, folder, False, with_evidence=True)
    return rules.extract_evidence(verdicts)


def misspelling_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases that match a condition only through a near spelling."""
    return rules.misspelling_candidates(mentions(spark, folder))


def condition_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current cases in which each condition is truly present."""
    positives = F.col("tp") + F.col("fn")
    cases = positives + F.col("tn") + F.col("fp")
    share = F.coalesce(F.try_divide(positives.cast("double"), cases), F.lit(0.0))
    return _counts(spark, folder).select("ordinal", "condition", cases.alias("cases"), positives.alias("positives"), share.alias("prevalence"))


def condition_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """How often two conditions are both truly present in one current case."""
    verdicts, _, _ = _verdicts(spark, folder, True)
    return rules.cooccurrence(verdicts)


def rule_matrix_by_species(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-labeller confusion counts per species of the current submission."""
    counts = _counts(spark, folder, "species")
    return counts.select("species", "ordinal", "condition", "tp", "fn", "tn", "fp", "sensitivity", "specificity")


def rule_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The rule labeller's matrix over each case's current submission, in
    the model-scoring layout, to read beside a model run's matrix."""
    return matrix.model_layout(_counts(spark, folder))


def rule_vs_model_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Case-condition pairs where the rule labeller and a run's current
    reply disagree."""
    by_pair, _, _ = _verdicts(spark, folder, True, per_pair=True)
    verdicts = current_verdicts(spark, folder, by_pair.select("case_id", "outcomes"))
    return verdicts.withColumn("rule_outcome", rules.outcome_of(F.col("outcomes"), F.col("ordinal"))).filter(
        F.col("rule_outcome") != F.col("outcome")
    ).select("run_id", "case_id", "condition", "ordinal", "rule_outcome", F.col("outcome").alias("model_outcome"))

