"""Jobs that apply the corpus operators to a folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscore.llm import fingerprints, jaccard, language, mixing, packing, quality, repeats, token_files, url_rules, vectors
from labelscore.sources.tables import read_table
from labelscore.storage import scratch_path


#: Verdict, host and start of the path.
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 4096 ids, one row per piece."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def write_corpus_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token-id files and read back."""
    path = scratch_path(spark, "token-files")
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    back = token_files.read_token_files(spark, path)
    return back.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def fingerprint_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint beside those of an edited copy and of the next document."""
    found = fingerprints.compare_with_next(read_table(spark, folder, "documents", "doc_id", "text"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources, weighted 5, 2, 1 in turn, takes of each document."""
    plan = mixing.mix_plan(read_table(spark, folder, "documents", "doc_id", "text", "source"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    return url_rules.judge_pages(read_table(spark, folder, "pages", "page_id", "url", "html"), SITE_RULES)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the two thirds of documents that
    are not held out."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang").withColumn("held_out", held_out())
    pieces = language.vocabulary(tokenizer_file("piece_bpe_32k.model"))
    model = language.train(docs.filter(~F.col("held_out")), pieces)
    found = language.identify(docs, pieces, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def held_out() -> Column:
    """A third of all documents, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The ids of documents that people labelled as good and not toxic."""
    return read_table(spark, folder, "labels", "doc_id", "quality", "toxic").filter("quality = 1 and toxic = 0").select("doc_id")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity, its language's limit and whether it is kept."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    judged = quality.judge(docs, trusted_ids(spark, folder))
    return judged.select("row.doc_id", "row.lang", "perplexity", "limit", "kept")


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links at a cosine of 0.95 or more, and its component."""
    return vectors.near_duplicates(read_table(spark, folder, "embeddings", "vec_id", "embedding"))


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates: five-word shingles, 80 of 100 in common."""
    return jaccard.near_duplicate_classes(read_table(spark, folder, "documents", "doc_id", "text"), percent=80)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that smaller ids have."""
    cleaned = repeats.remove_repeats(read_table(spark, folder, "documents", "doc_id", "text"))
    return cleaned.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
