"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. Its outcome is one bit of
``failed_rules``, stored beside the measurements it was judged on. A policy is
a named, versioned set of rules: applying one, or asking what a rule costs, is
bit arithmetic on the stored ledger and reads no text again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that ends a word, as a character class and as plain characters.
SPACE, SPACES = r"[ \t-\r]+", " \t\n\x0b\f\r"
SYMBOL = r"[#*$%&|<>]"

#: English insults; texts that use several are abuse, not prose.
INSULTS = ("clown", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum",
           "stupid", "trash", "worthless")
#: The same in other languages: stems, and the endings they take.
INSULTS_BY_LANGUAGE = {
    "fr": (("abruti", "bâtard", "connard", "connasse", "crétin", "débile", "enculé", "enfoiré", "idiot", "imbécile",
            "minable", "pouffiasse", "salaud", "salope"), "e?s?"),
    "de": (("abschaum", "arschloch", "arschlöcher", "blödmann", "depp", "drecksau", "dummkopf", "hurensohn", "idiot",
            "miststück", "schlampe", "schwachkopf", "trottel", "vollidiot", "wichser"), "(e|en|n|s|es)?"),
    "es": (("cabrón", "cabron", "cretin", "estúpid", "gilipollas", "hijoputa", "idiot", "imbécil", "maricón", "pendej",
            "subnormal", "tarad"), "(o|a|os|as|es)?"),
}

#: Labelled documents from which words of abuse are learned, at most.
LEARNED_ROWS = 20_000

#: The rules in the order of their bits, each true where a document fails it.
#: New rules go at the end, so that stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "5 * n_symbols > word_chars",
    "separators": "3 * n_bare_symbols > n_words",
    "shouting": "2 * n_capitals > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines and n_dup_lines >= 10",
    "long_words": "word_chars > 40 * n_words",
    "insults": "n_insults >= 2",
    "insults_fr": "n_insults_fr >= 2",
    "insults_de": "n_insults_de >= 2",
    "insults_es": "n_insults_es >= 2",
    "abusive_terms": "n_abusive_terms >= 2",
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_bare_symbols", "n_capitals", "n_insults", *(f"n_insults_{k}" for k in INSULTS_BY_LANGUAGE), "n_abusive_terms")


@dataclass(frozen=True)
class Policy:
    """The rules a document must pass under one version of a policy."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return rule_bits(self.rules)


def rule_bits(rules: Sequence[str]) -> int:
    """The bits of ``rules`` in ``failed_rules``."""
    return sum(1 << list(RULES).index(r) for r in set(rules))


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
PROSE = Policy("prose", 2, tuple(RULES))


def _n_repeat_words(windows: Column) -> Column:
    """Words covered by windows found more than once, from the windows' hashes.

    Sorted with their positions, equal windows are neighbours; the positions
    that have such a neighbour cover three words each, less the overlap."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda w, k: F.coalesce(
            (w.h == F.get(ordered, k - 1).h) | (w.h == F.get(ordered, k + 1).h),
            w.h == F.get(ordered, k - 1).h, w.h == F.get(ordered, k + 1).h, F.lit(False)))
        places = F.array_sort(F.transform(again, lambda w: w.i))
        return F.aggregate(
            places, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda acc, i: F.struct(i.alias("last"), (acc.n + F.least(F.lit(3), i - acc.last)).alias("n")),
            lambda acc: acc.n)

    # A one-element array binds the sorted windows once for the lambdas inside.
    return F.get(F.transform(F.array(placed), covered), 0)


def _computed_once(df: DataFrame) -> DataFrame:
    """``df`` with its columns behind a generator. Later expressions and filters then
    read their values, where the optimizer would otherwise repeat how they are made."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _n_insults(lower: str, stems: Sequence[str] = INSULTS, endings: str = "") -> Column:
    """Insults that stand as words in a lower-cased text. A plain search goes first, as few texts have any."""
    any_found = F.lit(False)
    for stem in stems:
        any_found = any_found | F.contains(F.col(lower), F.lit(stem))
    pattern = rf"(?<![\p{{L}}\p{{N}}_])({'|'.join(stems)}){endings}(?![\p{{L}}\p{{N}}_])"
    return F.when(any_found, F.regexp_count(lower, F.lit(pattern))).otherwise(0).cast("bigint")


def _terms(lower: str) -> Column:
    return F.split(lower, r"[^\p{L}\p{N}]+")


def abusive_terms(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  toxic: str = "toxic", max_rows: int = LEARNED_ROWS) -> list[str]:
    """Words that mark abuse in any language, learned from documents labelled 1 or 0 in ``toxic``.

    Such a word stands in three abusive documents or more, in at least one of 200 of
    them, and in five times as many abusive documents as others. At most ``max_rows`` labels
    are used, chosen by a hash of their id, so that texts needn't be shuffled to meet them;
    those without an id or a value are passed over."""
    labels = labels.select(F.col(doc_id).alias("id"), F.col(toxic).alias("toxic")).where("toxic is not null and id is not null") \
        .distinct().orderBy(F.xxhash64("id"), "id", "toxic").limit(max_rows)
    least = max(3, labels.where("toxic = 1").count() / 200)
    words = docs.select(F.col(doc_id).alias("id"), F.lower(text).alias("lower")).join(F.broadcast(labels), "id") \
        .select("toxic", F.explode(F.array_distinct(_terms("lower"))).alias("term"))
    counts = words.where("term != ''").groupBy("term").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    found = counts.where((F.col("bad") >= least) & (F.col("bad") >= 5 * (F.col("n") - F.col("bad"))))
    return sorted(r.term for r in found.collect())


def measured(docs: DataFrame, text: str = "text", terms: Sequence[str] = ()) -> DataFrame:
    """``docs`` as one struct column ``row``, with the measurements of its text.
    ``terms`` are words of abuse that were learned."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    rows = rows.select("row", "text", F.lower("text").alias("lower"), words.alias("words"), lines.alias("lines"))
    # The last two windows lack words, so they are like no other.
    windows = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    symbols = lambda pattern: F.when(F.col("text").rlike(SYMBOL), F.regexp_count("text", F.lit(pattern))) \
        .otherwise(0).cast("bigint")
    rows = rows.select(
        "row", windows.alias("windows"),
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        symbols(SYMBOL).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("lines").cast("bigint").alias("n_lines"),
        symbols(rf"{SYMBOL}(?<![^ \t-\r].)(?![^ \t-\r])").alias("n_bare_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        _n_insults("lower").alias("n_insults"),
        *[_n_insults("lower", *words).alias(f"n_insults_{k}") for k, words in INSULTS_BY_LANGUAGE.items()],
        (F.size(F.array_distinct(F.filter(_terms("lower"), lambda term: term.isin(*terms)))) if terms else F.lit(0))
        .cast("bigint").alias("n_abusive_terms"),
    )
    some_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    repeats = F.when(some_repeat, _n_repeat_words(F.col("windows"))).otherwise(0)
    return _computed_once(rows.withColumn("n_repeat_words", repeats.cast("bigint")).drop("windows"))


def rule_ledger(docs: DataFrame, *, text: str = "text", keep: Sequence[str] = ("doc_id",),
                terms: Sequence[str] = ()) -> DataFrame:
    """``keep..., failed_rules`` and the measurements of every row of ``docs``.

    Bit ``k`` of ``failed_rules`` is set where the text fails the ``k``-th of
    :data:`RULES`. A NULL text counts as empty and so has too few words.
    Repeated rows each give a row. ``terms`` come from :func:`abusive_terms`.
    """
    return measured(docs, text, terms).select(
        *[F.col("row")[c].alias(c) for c in keep], _failed().alias("failed_rules"), *MEASURES)


def _failed() -> Column:
    bits = [F.when(F.expr(test), F.lit(1 << k)).otherwise(0) for k, test in enumerate(RULES.values())]
    total = F.lit(0)
    for bit in bits:
        total = total.bitwiseOR(bit)
    return total.cast("bigint")


def passes(policy: Policy, failed_rules: str | Column = "failed_rules") -> Column:
    """Whether a ledger row passes ``policy``."""
    bits = F.col(failed_rules) if isinstance(failed_rules, str) else failed_rules
    return bits.bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """``policy, version, rule, n_docs, n_kept, n_kept_without``: what each policy
    keeps, and what it would keep without one of its rules.

    The ledger is first counted by bit pattern, of which there are few however
    many documents it has."""
    steps = [(p.name, p.version, r, p.mask, p.mask & ~rule_bits([r])) for p in policies for r in p.rules]
    cases = F.array(*[F.struct(F.lit(a).alias("policy"), F.lit(b).alias("version"), F.lit(c).alias("rule"),
                               F.lit(d).alias("mask"), F.lit(e).alias("rest")) for a, b, c, d, e in steps])
    patterns = ledger.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("n"))
    kept = lambda mask: F.sum(F.when(F.col("failed_rules").bitwiseAND(F.col(mask)) == 0, F.col("n")).otherwise(0))
    return patterns.select("*", F.inline(cases)).groupBy("policy", "version", "rule").agg(
        F.sum("n").alias("n_docs"), kept("mask").alias("n_kept"), kept("rest").alias("n_kept_without"))


def passing_documents(docs: DataFrame, policy: Policy = PROSE, text: str = "text", terms: Sequence[str] = ()) -> DataFrame:
    """The rows of ``docs`` whose text passes ``policy``, with their columns."""
    return measured(docs, text, terms).where(passes(policy, _failed())).select("row.*")
