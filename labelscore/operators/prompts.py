"""Scoring instructions and per-case requests for a language-model scorer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelscore.operators.vocabulary import bounded, bounded_rows, small_side

PLACEHOLDER = r"\{(radiologist_report|ai_report|num_conditions|case_id)\}"

# Appended to the user prompt for the second backend, which is told the
# reply shape in the prompt rather than through a response format.
REPLY_SHAPE_SUFFIX = (
    "\n\nAnswer with a single JSON object and nothing else, shaped as "
    '{"case_id": "<case id>", "conditions": {"<condition name>": '
    '{"classification": "TP" | "FN" | "TN" | "FP"}}}, '
    "with one entry for every condition."
)

PROMPT_CONFIG_SCHEMA = (
    "prompt_id bigint, name string, system_prompt string, user_prompt_template string, "
    "model_config struct<model:string, temperature:double, response_format:string>"
)


def scan_prompt_table(prompt_configs: DataFrame) -> DataFrame:
    """Flatten prompt configurations; a missing system prompt reads ''."""
    return prompt_configs.select(
        "prompt_id",
        F.coalesce("system_prompt", F.lit("")).alias("system_prompt"),
        "user_prompt_template",
        F.col("model_config.model").alias("model"),
        F.col("model_config.temperature").alias("temperature"),
        F.col("model_config.response_format").alias("response_format"),
    )


def read_prompt_config_files(spark, path: str) -> DataFrame:
    """Read JSON prompt configuration files (one object per file).

    A missing path or a file that is not valid JSON of this schema fails
    the job instead of yielding an empty prompt."""
    return spark.read.schema(PROMPT_CONFIG_SCHEMA).option("multiLine", True).option("mode", "FAILFAST").json(path)


def fill_template(template: Column, values: dict[str, Column]) -> Column:
    """Substitute ``{name}`` placeholders in one pass, so text inserted for
    one placeholder is never searched for another.  Other braces stay."""
    pieces = F.split(template, PLACEHOLDER, -1)
    names = F.regexp_extract_all(template, F.lit(PLACEHOLDER), 1)

    def lookup(n):
        expr = F.lit(None).cast("string")
        for name, col in values.items():
            expr = F.when(n == name, col).otherwise(expr)
        return expr
    filled = F.transform(names, lookup)
    tail = F.zip_with(filled, F.slice(pieces, 2, F.size(names)), lambda v, p: F.concat(v, p))
    return F.concat(F.element_at(pieces, 1), F.array_join(tail, ""))


def _prompt_literal(prompts: DataFrame) -> Column:
    rows = bounded_rows(scan_prompt_table(prompts), "prompt_configs")
    return F.array(*[
        F.struct(
            F.lit(r["prompt_id"]).cast("bigint").alias("prompt_id"),
            F.lit(r["system_prompt"]).alias("system_prompt"),
            F.lit(r["user_prompt_template"]).alias("template"),
        )
        for r in rows
    ]).cast("array<struct<prompt_id:bigint,system_prompt:string,template:string>>")


def _user_prompt(template: Column, truth: Column, predicted: Column, case_id: Column, n_conditions: int,
                 compat: bool = False) -> Column:
    # a missing report reads as empty text; the legacy workflow sent "nan"
    missing = F.lit("nan" if compat else "")
    return fill_template(template, {
        "radiologist_report": F.coalesce(truth, missing),
        "ai_report": F.coalesce(predicted, missing),
        "num_conditions": F.lit(str(n_conditions)),
        "case_id": F.coalesce(case_id.cast("string"), F.lit("")),
    })


def render_prompts(pairs: DataFrame, prompts: DataFrame, n_conditions: int, schema_suffix: bool = False,
                   compat: bool = False) -> DataFrame:
    """One prompt per report pair and prompt configuration:
    ``(pair_id, prompt_id, system_prompt, user_prompt)``.

    The configurations are a checked-size dimension inlined as a literal,
    so each pair is expanded in place without a join."""
    p = pairs.select("pair_id", "case_id", "truth_text", "predicted_text", F.explode(_prompt_literal(prompts)).alias("p"))
    user = _user_prompt(F.col("p.template"), F.col("truth_text"), F.col("predicted_text"), F.col("case_id"), n_conditions, compat)
    if schema_suffix:
        user = F.concat(user, F.lit(REPLY_SHAPE_SUFFIX))
    return p.select("pair_id", F.col("p.prompt_id").alias("prompt_id"), F.col("p.system_prompt").alias("system_prompt"), user.alias("user_prompt"))


def build_requests(rows: DataFrame, prompts: DataFrame, n_conditions: int) -> DataFrame:
    """One scorer request per row: model, temperature, JSON mode and the
    ``system``/``user`` texts.  The ``parts`` backend gets the reply-shape suffix.

    ``rows`` has a run's settings (``run_id, prompt_id, backend, model,
    temperature``) beside a case's ``case_id, truth_text, predicted_text``;
    ``attempt`` and ``clinic_id`` are carried along where present.  The report
    texts stay for scorers that read them directly."""
    configs = bounded(prompts, "prompt_configs").select("prompt_id", F.coalesce("system_prompt", F.lit("")).alias("system_prompt"), "user_prompt_template")
    joined = rows.join(F.broadcast(configs), "prompt_id", "left")
    user = _user_prompt(F.col("user_prompt_template"), F.col("truth_text"), F.col("predicted_text"), F.col("case_id"), n_conditions)
    user = F.when(F.col("backend") == "parts", F.concat(user, F.lit(REPLY_SHAPE_SUFFIX))).otherwise(user)
    return joined.select(
        "run_id", "case_id", *(c for c in ("attempt", "clinic_id") if c in rows.columns),
        "backend", "model", F.col("temperature").cast("double").alias("temperature"), F.lit(True).alias("json_mode"),
        F.array(F.lit("system"), F.lit("user")).alias("roles"),
        F.array(F.coalesce("system_prompt", F.lit("")), user).alias("texts"),
        "truth_text", "predicted_text",
    )


def owed_requests(owed: DataFrame, cases: DataFrame, scoring_runs: DataFrame, prompts: DataFrame, n_conditions: int) -> DataFrame:
    """Requests for the ``(run_id, case_id, attempt)`` rows in ``owed`` alone.

    Runs and cases meet only where a reply is owed, so the work grows with
    what is left to ask.  Pairs whose case or run is gone have no request."""
    runs = small_side(scoring_runs.select("run_id", "prompt_id", "backend", "model", "temperature"))
    texts = cases.select("case_id", "truth_text", "predicted_text", *(c for c in ("clinic_id",) if c in cases.columns))
    return build_requests(owed.select("run_id", "case_id", "attempt").join(runs, "run_id").join(texts, "case_id"), prompts, n_conditions)
