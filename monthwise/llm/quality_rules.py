"""Rule ledger for text quality: measure every document once, decide later.

``rule_ledger`` evaluates all rules in one pass and stores what was measured with one bit
per failed rule. A policy is a named, versioned set of rules; applying one, or asking what
each rule contributes to it, only reads the stored bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.words import Words, mixed, per_slice, split_words, window_hashes

REPEAT_WINDOW = 8

# Insults counted by the rule ``insults``.
INSULTS = (
    "asshole", "bastard", "bitch", "clown", "cretin", "disgusting", "dumbass", "filth", "freak", "garbage", "idiot",
    "idiotic", "idiots", "imbecile", "loser", "losers", "moron", "moronic", "morons", "pathetic", "retard", "scum",
    "scumbag", "slut", "stupid", "trash", "vermin", "whore", "worthless",
)

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capital_words", "n_shouts", "n_insults", "n_stutters",
)

# Conditions under which a rule fails, over the measures. A rule's place is its bit, so new
# rules are only ever added at the end.
RULES: dict[str, str] = {
    "too_short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 and 20 * n_dup_lines > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "2 * n_capital_words > n_words",
    "shouts": "10 * n_shouts > n_words",
    "insults": "n_insults >= 2 and 500 * n_insults > n_words",
    "stutters": "5 * n_stutters > n_words",
}

# Versioned policies: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_words"),
    "prose-1": ("too_short", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals", "shouts"),
    "prose-2": tuple(RULES),
}


def rule_bits(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures and ``failed_rules``, a long with bit *i* for rule *i*.

    Existing columns of the same names are replaced. A null or empty text has no words, so
    it fails ``too_short``. Repeated rows are judged one by one; an empty table gives an
    empty ledger. Texts are read whole, whatever their length.
    """
    taken = {*MEASURES, "failed_rules"}
    carried = [c for c in docs.columns if c not in taken and c != text]
    source = docs.select(F.struct(*carried).alias("row"), F.col(text).alias("text")) if carried else docs.select(
        F.struct(F.lit(0).alias("none")).alias("row"), F.col(text).alias("text")
    )
    kept_text = [F.col("text").alias(text)]
    schema = f"row {source.schema['row'].dataType.simpleString()}, text string, " + ", ".join(
        f"{m} long" for m in MEASURES
    )
    measured = source.mapInArrow(per_slice(_measure), schema)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    measured = measured.withColumn("failed_rules", failed)
    return measured.select(*[F.col("row")[c].alias(c) for c in carried], *kept_text, *MEASURES, "failed_rules")


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_bits(POLICIES[policy])).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents failing it, and those that only it rejects.

    Columns ``policy, rule, failed, only_this_rule``; one aggregate over the stored bits.
    """
    mask = rule_bits(POLICIES[policy])
    hit = F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long"))
    counts = ledger.groupBy(hit.alias("hit")).count()
    rules = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_bits((r,))).cast("long").alias("bit")) for r in POLICIES[policy]])
    )
    return (
        counts.select("hit", "count", rules.alias("r"))
        .groupBy(F.lit(policy).alias("policy"), F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("hit").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("hit") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this_rule"),
        )
    )


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.column("text")
    words = split_words(texts)
    vocabulary = words.vocabulary
    bare = pc.ascii_lower(pc.replace_substring_regex(vocabulary, r"^[^A-Za-z]+|[^A-Za-z]+$", ""))
    capital = pc.and_(
        pc.match_substring_regex(vocabulary, r"\p{Lu}.*\p{Lu}"), pc.invert(pc.match_substring_regex(vocabulary, r"\p{Ll}"))
    )
    measures = {
        "n_words": np.diff(words.bounds),
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": _repeated_words(words),
        "n_capital_words": words.total(capital),
        "n_shouts": words.total(pc.match_substring(vocabulary, "!!")),
        "n_insults": words.total(pc.is_in(bare, pa.array(INSULTS))),
        "n_stutters": _stutters(words),
    }
    columns = [pa.array(measures[m], pa.int64()) for m in MEASURES]
    return pa.RecordBatch.from_arrays([batch.column("row"), texts, *columns], ["row", "text", *MEASURES])


def _stutters(words: Words) -> np.ndarray:
    """Words equal to the word before them in the same text."""
    again = (words.ids[1:] == words.ids[:-1]) & (words.rows[1:] == words.rows[:-1])
    return np.bincount(words.rows[1:][again], minlength=len(words.bounds) - 1)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    coded = lines.flatten().dictionary_encode()
    worded = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    ids = coded.indices.to_numpy(zero_copy_only=False)
    real = worded[ids]
    rows, ids = rows[real], ids[real].astype(np.int64)
    first = np.unique(rows * len(worded) + ids, return_index=True)[1]
    return np.bincount(rows, minlength=len(texts)) - np.bincount(rows[first], minlength=len(texts))


def _repeated_words(words: Words) -> np.ndarray:
    """Words covered by a window of eight words that its text holds more than once."""
    n = len(words.bounds) - 1
    windows = window_hashes(mixed(words.ids.astype(np.uint64) + np.uint64(1)), REPEAT_WINDOW)
    starts = np.flatnonzero(np.arange(len(windows)) + REPEAT_WINDOW <= words.ends()[: len(windows)])
    if not len(starts):
        return np.zeros(n, np.int64)
    keys = mixed(windows[starts] + words.rows[starts].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = starts[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]]
    change = np.zeros(len(words.ids) + 1, np.int32)
    change[repeated] += 1
    change[repeated + REPEAT_WINDOW] -= 1  # distinct starts, so no position is hit twice
    return np.bincount(words.rows[np.cumsum(change[:-1]) > 0], minlength=n)
