"""The corpus operators over a folder of stored tables.

Each function takes a session and the folder that holds the Parquet tables
(``documents``, ``pages``, ``benchmark``, ``labels``), applies one operator to a
whole table and returns one row per document or page, in a form that is easy to
compare: ids, counts and digests of what was found.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcomp.llm import (
    decontamination, html_text, line_dedup, packing, phrase_mining, piece_encoding, quality_classifier, quality_rules,
    secret_scan, simhash_dedup, token_counts, warc,
)
from linkcomp.sources.tables import read_table
from linkcomp.workspace import fresh_work_dir

#: File in ``$TOKENIZER_DIR`` whose tokens are counted.
TOKENIZER = "byte_bpe_50k.json"
#: File in ``$TOKENIZER_DIR`` whose pieces texts are encoded into.
PIECES = "piece_bpe_32k.model"
MAX_TOKENS = 512
#: Characters of a packed sequence.
SEQUENCE_CHARS = 8192
#: Score from which a document counts as good.
GOOD = 0.3


def held_out() -> Column:
    """Whether a document is of the fifth whose labels are kept for judging what was learned."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(5)) == 0


def learned_terms(spark: SparkSession, docs: DataFrame, data_dir: str) -> list[str]:
    """Words of abuse, learned from the labels that are not held out."""
    return quality_rules.abusive_terms(docs, read_table(spark, data_dir, "labels").where(~held_out()))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    ledger = quality_rules.rule_ledger(docs, terms=learned_terms(spark, docs, data_dir))
    base = quality_rules.passes(quality_rules.BASE)
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~base).alias("base_failed"), (base & quality_rules.passes(quality_rules.PROSE)).alias("kept"), "failed_rules")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), path, max_tokens=MAX_TOKENS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record in deduplicated archives, as read back from them."""
    path = fresh_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    records = warc.resolve_revisits(warc.read_archives(spark, path, with_payload=False))
    return records.select(
        warc.record_key("record_id").try_cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", warc.record_key("refers_to").try_cast("bigint").alias("refers_to"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin and offset of every document in sequences of one length."""
    return packing.packed(read_table(spark, data_dir, "documents"), SEQUENCE_CHARS)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    hits = decontamination.benchmark_hits(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, without the passages that an earlier document has too."""
    return line_dedup.without_repeated_passages(read_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a classifier that never saw the labels of a fifth of them."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = quality_classifier.train(docs, labels.where(~held_out()))
    scores = quality_classifier.quality_scores(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def _spans(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    found = secret_scan.secret_findings(read_table(spark, data_dir, "documents"))
    of = lambda *kinds: F.filter("findings", lambda f: f.kind.isin(*kinds))
    kinds = [r.kind for r in secret_scan.BASE_RULES]
    return found.select(
        "doc_id", *[F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in kinds],
        F.sha2(_spans(of(*kinds)), 256).alias("base_sha256"), _spans(F.col("findings")).alias("spans"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as piece ids and back, by number and digests."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES)
    found = piece_encoding.encoded_texts(read_table(spark, data_dir, "documents"), path)
    return found.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
        .alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return phrase_mining.collocations(read_table(spark, data_dir, "documents"))
