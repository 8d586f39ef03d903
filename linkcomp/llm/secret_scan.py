"""Secret scans with an incremental ledger of text versions.

A text is known by the SHA-256 of its bytes. The ledger records which versions
were scanned under which version of the rules, and what was found; a run scans
only pairs of text and rules that it lacks, each text once however many
documents hold it, and joins the findings back to all of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcomp.llm.texts import map_texts
from linkcomp.workspace import fresh_work_dir, table_exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern and the least length of its ``group``.

    Matches are taken from the left without overlap; those that are too short
    are dropped afterwards. ``hints`` are lower-case strings of which every
    match has one, for passing over texts quickly."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    hints: tuple[str, ...] = ()


#: Credentials by assignment, cloud access keys and long hexadecimal strings,
#: then formats that issuers publish for their tokens and keys.
BASE_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         8, 2, ("passw", "secret", "token", "api")),
    Rule("access", r"AKIA[A-Z0-9]+", 16, 0, ("akia",)),
    Rule("hex", r"[0-9a-f]{32,}"),  # a run of 32 or more, from its start to its end
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", hints=("private key-----",)),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", hints=("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", hints=("xox",)),
    Rule("signed_web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", hints=("eyj",)),
)
FINDING = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str | None, rules: Sequence[tuple[Rule, re.Pattern]]) -> list[tuple[int, int, str, int]]:
    """``(start, place of the rule, kind, end)`` of each finding, ascending; offsets in characters."""
    found, lower = [], (text or "").lower()
    for place, (rule, pattern) in enumerate(rules):
        if lower and (not rule.hints or any(h in lower for h in rule.hints)):
            found += [(m.start(), place, rule.kind, m.end()) for m in pattern.finditer(text)
                      if m.end(rule.group) - m.start(rule.group) >= rule.min_length]
    return sorted(found)


def scan_texts(docs: DataFrame, keep: Sequence[str], text: str, rules: Sequence[Rule]) -> DataFrame:
    """``keep..., findings`` for every row, with no ledger."""
    def start():
        compiled = [(r, re.compile(r.pattern)) for r in rules]
        return lambda texts: [[[{"kind": k, "start": a, "end": b} for a, _, k, b in find_secrets(t, compiled)]
                               for t in texts]]
    return map_texts(docs, keep, text, f"findings {FINDING}", start)


def secret_findings(docs: DataFrame, *, path: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES,
                    ledger_dir: str | None = None) -> DataFrame:
    """``path, blob, findings`` for every row of ``docs``.

    ``blob`` is the text's SHA-256; ``findings`` are its secrets by start and
    order of the rules, with offsets in characters. NULL counts as empty. Rows
    without a path, and repeated rows, each give a row. ``ledger_dir`` keeps the
    ledger between runs; a run adds what was new as one part, so a run that
    stopped half way leaves nothing behind. Without it the run starts afresh. Changed
    ``rules`` are another version, for which every text is scanned again.
    """
    rules_version = hashlib.sha256(repr(tuple(rules)).encode()).hexdigest()
    spark = docs.sparkSession
    run_dir = fresh_work_dir(spark, "secret-scan")
    ledger = f"{(ledger_dir or run_dir).rstrip('/')}/scanned"
    versions = docs.select(F.col(path).alias("path"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")) \
        .withColumn("blob", F.unhex(F.sha2("text", 256)))

    versions.select("path", "blob").write.parquet(f"{run_dir}/paths")
    paths = spark.read.parquet(f"{run_dir}/paths")
    # One holder of each unseen text; the text itself then moves once at most.
    unseen = paths.groupBy("blob").agg(F.min("path").alias("path"))
    if table_exists(spark, ledger):
        seen = spark.read.parquet(ledger).where(F.col("rules_version") == rules_version)
        unseen = unseen.join(seen, "blob", "left_anti")
    holder = versions.alias("v").join(
        unseen.alias("u"), (F.col("v.blob") == F.col("u.blob")) & F.col("v.path").eqNullSafe(F.col("u.path")), "left_semi")
    found = scan_texts(holder, ["blob"], "text", rules).dropDuplicates(["blob"])
    found.withColumn("rules_version", F.lit(rules_version)).write.mode("append").parquet(ledger)

    findings = spark.read.parquet(ledger).where((F.col("rules_version") == rules_version) & (F.size("findings") > 0))
    return paths.join(findings.select("blob", "findings"), "blob", "left").select(
        F.col("path").alias(path), "blob", F.coalesce("findings", F.array().cast(FINDING)).alias("findings"))
