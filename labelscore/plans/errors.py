"""Jobs that show where generated reports go wrong, by finding, clinic, week and wording."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelscore.operators import errors, vocabulary
from labelscore.plans.current import current_cases
from labelscore.plans.review import consensus_verdicts
from labelscore.sources.tables import read_table


def _judged(spark: SparkSession, folder: str) -> DataFrame:
    return errors.judged_cases(consensus_verdicts(spark, folder))


def mistaken_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Which finding the reports name in place of one they miss."""
    vocab = vocabulary.vocabulary_table(read_table(spark, folder, "finding_vocab"))
    return errors.mistaken_findings(_judged(spark, folder), vocab)


def clinic_error_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of each clinic against what its species and findings explain."""
    return errors.clinic_error_ratios(_judged(spark, folder), current_cases(spark, folder))


def accuracy_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """The week from which the reports got better or worse at each finding."""
    return errors.accuracy_change_points(_judged(spark, folder), current_cases(spark, folder))


def wordings_of_false_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that go with false alarms for each finding."""
    return errors.wordings_of_false_alarms(_judged(spark, folder), current_cases(spark, folder))
