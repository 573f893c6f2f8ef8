"""A deterministic rule labeller for pairs of free-text reports.

For each report pair it finds mentions of vocabulary conditions (by name,
alias, or a near spelling of a long name), marks each mention affirmed,
negated or hedged by the nearest cue before it in its clause, and derives
truth (specialist report, affirmed only) and prediction (generated report,
affirmed or hedged) per condition, in the spirit of NegEx.

Plan shape: every text is exploded into clauses, words and 1-4-word spans
inside the task that read it; spans meet the lexicon through broadcast hash
joins (exact letters, and length-blocked edit distance for long keys), so
text is never shuffled.  Only the few matching spans and cues are shuffled,
once, by ``pair_id``; the windows and aggregations after that reuse that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labelscore.functions import text as T
from labelscore.functions.metrics import classify
from labelscore.operators.vocabulary import bounded, bounded_rows, vocabulary_literal
from labelscore.storage import by_key, spread

SIDES = (("truth", "truth_text"), ("ai", "predicted_text"))
# Words of its clause that a mention carries from before and after it.
NEAR_WORDS = 4


PROBE_SCHEMA = (
    "probe string, kind string, ordinal int, condition string, key_letters string, cue string, cue_phrase string"
)


def key_rows(vocab: DataFrame, aliases: DataFrame) -> list:
    """Every phrase a span can match, split into words by the same
    expressions as report text, in one bounded collect: condition names and
    aliases (``kind`` 'condition', with the condition's ordinal) and cue
    phrases (``kind`` 'negated' or 'hedged').  An alias whose condition is
    not in the vocabulary is left out."""
    spark = vocab.sparkSession
    names = vocab.select(F.lit("condition").alias("kind"), "ordinal", "condition", F.col("condition").alias("phrase"))
    alias_rows = aliases.alias("a").join(F.broadcast(bounded(vocab, "vocabulary")).alias("v"), F.col("a.condition") == F.col("v.condition")).select(
        F.lit("condition").alias("kind"), F.col("v.ordinal"), F.col("v.condition"), F.col("a.alias").alias("phrase")
    )
    cue_rows = [(kind, None, None, c) for kind, cues in (("negated", T.NEGATION_CUES), ("hedged", T.HEDGE_CUES)) for c in cues]
    cues = spark.createDataFrame(cue_rows, "kind string, ordinal int, condition string, phrase string")
    keys = names.unionByName(alias_rows).unionByName(cues).withColumn("w", T.words(F.lower("phrase")))
    return bounded_rows(
        keys.select(
            "kind", "ordinal", "condition", "phrase",
            F.size("w").alias("n_words"),
            F.array_join("w", "").alias("letters"),
        ).filter(F.length("letters") > 0).distinct(),
        "lexicon",
    )


def probe_table(spark, keys: list) -> DataFrame:
    """Everything a span can meet, keyed by a probe string:

    * ``L:<letters>`` - a condition key (exact letters) or a cue (checked
      word for word after the join);
    * ``N:<words>:<letters count>`` - a condition key of at least 8 letters
      whose letter count is within 2 of the span's, for near spellings.

    Built on the driver from the bounded key rows, as a local relation."""
    rows = []
    for k in keys:
        letters = k["letters"]
        if k["kind"] != "condition":
            rows.append(("L:" + letters, "cue", None, None, None, k["kind"], k["phrase"]))
            continue
        rows.append(("L:" + letters, "exact", k["ordinal"], k["condition"], letters, None, None))
        if len(letters) >= T.MIN_TYPO_LETTERS:
            for n in range(len(letters) - T.MAX_TYPO_DISTANCE, len(letters) + T.MAX_TYPO_DISTANCE + 1):
                rows.append((f"N:{k['n_words']}:{n}", "near", k["ordinal"], k["condition"], letters, None, None))
    return spark.createDataFrame(sorted(set(rows), key=repr), PROBE_SCHEMA)


def sides(pairs: DataFrame) -> DataFrame:
    """One row per pair and side with usable text."""
    exploded = pairs.select(
        "pair_id",
        F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(c).alias("text")) for s, c in SIDES])).alias("t"),
    ).select("pair_id", "t.side", "t.text")
    return exploded.filter(~T.is_placeholder(F.col("text")))


def spans(side_texts: DataFrame) -> DataFrame:
    """Every 1-4-word span of every clause: ``pair_id, side, clause,
    start_word, end_word, n_words, letters`` plus the clause's words as
    ``w``, from which matched spans later take their phrase and excerpt."""
    cl = side_texts.select("pair_id", "side", F.posexplode(T.clauses(F.col("text"))).alias("clause", "ctext"))
    wd = cl.select("pair_id", "side", "clause", T.words(F.col("ctext")).alias("w")).filter(F.size("w") > 0)
    starts = wd.select("pair_id", "side", "clause", "w", F.posexplode("w").alias("start_word", "_w"))
    lengths = starts.select(
        "pair_id", "side", "clause", "w", "start_word",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(T.MAX_SPAN_WORDS), F.size("w") - F.col("start_word")))).alias("n_words"),
    )
    piece = F.slice("w", F.col("start_word") + 1, F.col("n_words"))
    return lengths.select(
        "pair_id", "side", "clause", "start_word",
        (F.col("start_word") + F.col("n_words") - 1).alias("end_word"),
        "n_words",
        F.array_join(piece, "").alias("letters"),
        "w",
    )


def _evidence(col_w, start):
    return F.array_join(F.slice(col_w, start + 1, 10), " ")


def matches(span_rows: DataFrame, probes: DataFrame) -> DataFrame:
    """Condition candidates and cue hits of every span in one broadcast
    hash join.  Each span probes with its letters and with its (word count,
    letter count) block; near-spelling candidates are then checked with a
    bounded Levenshtein distance."""
    n_letters = F.length("letters")
    span_probes = F.array(
        F.concat(F.lit("L:"), "letters"),
        F.when(
            n_letters >= T.MIN_TYPO_LETTERS - T.MAX_TYPO_DISTANCE,
            F.concat_ws(":", F.lit("N"), F.col("n_words").cast("string"), n_letters.cast("string")),
        ),
    )
    probed = span_rows.select("*", F.explode(span_probes).alias("probe")).filter(F.col("probe").isNotNull())
    joined = probed.join(F.broadcast(probes), "probe").withColumn(
        "phrase", F.array_join(F.slice("w", F.col("start_word") + 1, F.col("n_words")), " ")
    )
    distance = (
        F.when(F.col("kind") == "exact", F.lit(0))
        .when(F.col("kind") == "near", F.levenshtein("letters", "key_letters", T.MAX_TYPO_DISTANCE))
    )
    keep = (
        ((F.col("kind") == "cue") & (F.col("phrase") == F.col("cue_phrase")))
        | (F.col("kind") == "exact")
        | ((F.col("kind") == "near") & (F.col("distance") > 0))
    )
    return joined.withColumn("distance", distance).filter(keep).select(
        "pair_id", "side", "clause", "start_word", "end_word",
        F.when(F.col("kind") != "cue", F.col("phrase")).alias("phrase"),
        "ordinal", "condition", F.when(F.col("kind") != "cue", F.col("distance")).alias("distance"),
        F.when(F.col("kind") != "cue", _evidence(F.col("w"), F.col("start_word"))).alias("evidence"),
        F.slice("w", F.greatest(F.col("start_word") - NEAR_WORDS + 1, F.lit(1)), F.least(F.col("start_word"), F.lit(NEAR_WORDS))).alias("words_before"),
        F.slice("w", F.col("end_word") + 2, NEAR_WORDS).alias("words_after"),
        "cue",
    )


def analyse(pairs: DataFrame, vocab: DataFrame, aliases: DataFrame, partitions: int | None = None) -> DataFrame:
    """All mentions with polarity: ``pair_id, side, clause, start_word,
    end_word, ordinal, condition, distance, phrase, evidence, words_before,
    words_after, polarity``.

    ``pairs`` needs ``pair_id``, ``truth_text`` and ``predicted_text``."""
    span_rows = spans(sides(spread(pairs)))
    probes = probe_table(pairs.sparkSession, key_rows(vocab, aliases))
    events = matches(span_rows, probes)
    events = events.repartition(partitions, "pair_id") if partitions else events.repartition("pair_id")

    clause_w = Window.partitionBy("pair_id", "side", "clause")
    is_cue = F.col("cue").isNotNull()
    # best key per span: exact first, then smaller distance, then lower ordinal
    best = F.row_number().over(
        Window.partitionBy("pair_id", "side", "clause", "start_word", "end_word", is_cue).orderBy("distance", "ordinal")
    )
    # at one start position the longest cue counts
    longest_cue = F.max("end_word").over(Window.partitionBy("pair_id", "side", "clause", "start_word", is_cue))
    ev = events.withColumn("_best", best).withColumn("_longest", longest_cue).filter(
        (~is_cue & (F.col("_best") == 1)) | (is_cue & (F.col("end_word") == F.col("_longest")))
    )
    # drop mention spans inside a longer mention span
    outer_end = F.max(F.when(~is_cue, F.col("end_word"))).over(
        clause_w.orderBy(F.col("start_word").asc(), F.col("end_word").desc(), is_cue.asc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ev = ev.withColumn("_outer", outer_end).filter(is_cue | F.col("_outer").isNull() | (F.col("_outer") < F.col("end_word")))
    # nearest cue ending before each mention's first word
    pos = F.when(is_cue, F.col("end_word")).otherwise(F.col("start_word"))
    order = clause_w.orderBy(pos.asc(), is_cue.cast("int").asc(), F.col("start_word").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ev = ev.withColumn("_cue", F.last("cue", ignorenulls=True).over(order))
    return ev.filter(~is_cue).select(
        "pair_id", "side", "clause", "start_word", "end_word", "ordinal", "condition", "distance",
        "phrase", "evidence", "words_before", "words_after", F.coalesce("_cue", F.lit("affirmed")).alias("polarity"),
    )


def condition_flags(mentions: DataFrame, with_evidence: bool = False) -> DataFrame:
    """Per pair and named condition: ``truth`` and ``prediction`` bits.  A positive
    mention wins over negated ones.

    ``with_evidence`` adds the excerpts that would decide a wrong
    prediction: the first affirmed or hedged ai-side mention (``pos_ev``)
    and the first negated one (``neg_ev``)."""
    ai = F.col("side") == "ai"
    first = F.struct("clause", "start_word")
    aggs = [
        F.max(((F.col("side") == "truth") & (F.col("polarity") == "affirmed")).cast("int")).alias("truth"),
        F.max((ai & F.col("polarity").isin("affirmed", "hedged")).cast("int")).alias("prediction"),
    ]
    if with_evidence:
        aggs += [
            F.min_by("evidence", F.when(ai & F.col("polarity").isin("affirmed", "hedged"), first)).alias("pos_ev"),
            F.min_by("evidence", F.when(ai & (F.col("polarity") == "negated"), first)).alias("neg_ev"),
        ]
    return mentions.groupBy("pair_id", "ordinal").agg(*aggs)


def pair_flags(mentions: DataFrame, with_evidence: bool = False) -> DataFrame:
    """Per pair: ``flags``, a map of ordinal to the columns of :func:`condition_flags`."""
    per_condition = condition_flags(mentions, with_evidence)
    fields = [c for c in per_condition.columns if c not in ("pair_id", "ordinal")]
    return per_condition.groupBy("pair_id").agg(
        F.map_from_entries(F.collect_list(F.struct("ordinal", F.struct(*fields)))).alias("flags")
    )


def rule_verdicts(
    pair_keys: DataFrame, flags: DataFrame, vocab: DataFrame, with_evidence: bool = False, per_pair: bool = False
) -> DataFrame:
    """One row per pair and vocabulary condition: truth, prediction, outcome
    (and, with ``with_evidence``, the ``pos_ev`` and ``neg_ev`` excerpts).

    ``pair_keys`` holds ``pair_id`` and any columns to carry (``case_id``
    ...); conditions never mentioned are 0/0.

    ``per_pair`` leaves one row per pair, with ``outcomes``, a map of ordinal to
    outcome to read with :func:`outcome_of`."""
    joined = pair_keys.join(by_key(flags), "pair_id", "left")
    carried = [c for c in pair_keys.columns if c != "pair_id"]
    if per_pair:
        outcomes = F.transform_values("flags", lambda _, f: classify(f["truth"], f["prediction"]))
        return joined.select("pair_id", *carried, outcomes.alias("outcomes"))
    rows = joined.select("pair_id", *carried, "flags", F.explode(vocabulary_literal(bounded(vocab, "vocabulary"))).alias("v"))
    f = F.element_at(F.col("flags"), F.col("v.ordinal"))
    truth = F.coalesce(f["truth"], F.lit(0))
    pred = F.coalesce(f["prediction"], F.lit(0))
    evidence = [f["pos_ev"].alias("pos_ev"), f["neg_ev"].alias("neg_ev")] if with_evidence else []
    return rows.select(
        "pair_id", *carried, F.col("v.ordinal").alias("ordinal"), F.col("v.condition").alias("condition"),
        truth.alias("truth"), pred.alias("prediction"), classify(truth, pred).alias("outcome"), *evidence,
    )


def outcome_of(outcomes: Column, ordinal: Column) -> Column:
    """A condition's outcome in ``outcomes``, which lacks the true negatives that no report names."""
    return F.when(ordinal.isNotNull(), F.coalesce(F.element_at(outcomes, ordinal), F.lit("TN")))


def extract_evidence(verdicts: DataFrame) -> DataFrame:
    """For FP and FN verdicts (from :func:`rule_verdicts` with evidence), up
    to ten words of the generated report from the deciding mention: the
    first affirmed or hedged ai mention for FP, the first negated one for
    FN; empty when there is none."""
    wrong = verdicts.filter(F.col("outcome").isin("FP", "FN"))
    ev = F.when(F.col("outcome") == "FP", F.col("pos_ev")).otherwise(F.col("neg_ev"))
    return wrong.select("pair_id", "ordinal", "condition", "outcome", F.coalesce(ev, F.lit("")).alias("evidence"))


def misspelling_candidates(mentions: DataFrame) -> DataFrame:
    """Distinct near-spelling phrases with their condition and frequency."""
    return mentions.filter(F.col("distance") > 0).groupBy("phrase", "ordinal", "condition").agg(
        F.min("distance").alias("distance"), F.count(F.lit(1)).alias("occurrences")
    )


def cooccurrence(verdicts: DataFrame) -> DataFrame:
    """Pairs of conditions both truly present in one case, counted over cases.

    Per case the positive set is bounded by the vocabulary, so the pairs are
    generated in place from that small array."""
    pos = verdicts.filter(F.col("truth") == 1).groupBy("pair_id").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "condition"))).alias("p")
    )
    pairs = F.flatten(
        F.transform("p", lambda a: F.transform(F.filter("p", lambda b: b["ordinal"] > a["ordinal"]), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    return pos.select(F.explode(pairs).alias("x")).groupBy(
        F.col("x.a.ordinal").alias("ordinal_a"), F.col("x.a.condition").alias("condition_a"),
        F.col("x.b.ordinal").alias("ordinal_b"), F.col("x.b.condition").alias("condition_b"),
    ).agg(F.count(F.lit(1)).alias("cases"))


def map_truth_labels(df: DataFrame, column: str, output: str = "truth") -> DataFrame:
    """Add ``output``: 1 for ``Abnormal``, 0 for ``Normal``, null otherwise,
    the draft rules' mapping of a per-case truth column."""
    from labelscore.functions.metrics import map_truth_label

    return df.withColumn(output, map_truth_label(F.col(column)))
