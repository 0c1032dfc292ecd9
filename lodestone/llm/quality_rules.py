"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds one measure of a text: its length, or a ratio of symbols,
stop words or lines. All measures are DataFrame expressions over single rows,
so a filter costs one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.llm.decontaminate import bind

# Frequent function words of English, German, French and Spanish, in lower case.
STOP_WORDS = (
    "a an and are as at be by for from have he in is it of on or that the they this to was were with "
    "auch auf aus bei das dem den der des die ein eine einen er es für im ist mit nicht sich sie und von zu "
    "au aux ce dans de du elle en est et il la le les leur ne pas pour que qui se sur un une "
    "al como con del el esta las lo los más no para por su una y").split()
_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 8  # words of a passage that counts as repeated


class Rule(NamedTuple):
    """``measure`` must lie between ``least`` and ``most``; None leaves a side open."""

    name: str
    measure: str
    least: float | None
    most: float | None


BASE_RULES = (
    Rule("too_short", "n_words", 20, None),
    Rule("repeated_passages", "repeated_word_share", None, 0.3),
)
RULES = (
    Rule("word_length", "mean_word_length", 2, 12),
    Rule("symbols", "symbols_per_word", None, 0.1),
    Rule("exclamations", "exclamations_per_word", None, 0.1),
    Rule("stop_words", "stop_word_share", 0.06, None),
    Rule("repeated_lines", "repeated_line_share", None, 0.5),
    Rule("bullets", "bullet_line_share", None, 0.9),
    Rule("cut_lines", "ellipsis_line_share", None, 0.3),
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in eight-word windows found twice or more.

    Windows are compared by 64-bit hashes. Only texts in which two are equal
    sort them, to find the places.
    """
    def paired(step: int) -> Callable[[Column], Column]:
        return lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step)))

    # Each pass hashes twice as many words together.
    windows = F.slice(bind(bind(bind(words, paired(1)), paired(2)), paired(4)), 1, F.greatest(F.size(words) - (_WINDOW - 1), F.lit(0)))

    def same(sorted_windows: Column, i: Column, x: Column) -> Column:
        return F.coalesce(F.get(sorted_windows, i)["hash"] == x["hash"], F.lit(False))

    def places(w: Column) -> Column:
        by_hash = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.sort_array(bind(by_hash, lambda s: F.transform(
            F.filter(s, lambda x, i: same(s, i - 1, x) | same(s, i + 1, x)), lambda x: x["at"])))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(
            F.coalesce(F.get(starts, i + 1) - at, F.lit(_WINDOW)), F.lit(_WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
        bind(places(w), covered)))


def _counts(text: Column) -> dict[str, Column]:
    words, lines = F.col("words"), F.col("lines")
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(words),
        "n_exclamations": F.length(F.regexp_replace(text, r"[^!]+", "")),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_lines": F.size(lines),
        "n_bullets": F.size(F.filter(lines, lambda line: line.rlike(r"^[\x20\t]*[-*•]"))),
        "n_ellipses": F.size(F.filter(lines, lambda line: line.rlike(r"(\.\.\.|…)[\x20\t\r]*$"))),
    }


def _measures() -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return {
        "n_words": F.col("n_words"),
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "exclamations_per_word": share("n_exclamations", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "bullet_line_share": share("n_bullets", "n_lines"),
        "ellipsis_line_share": share("n_ellipses", "n_lines"),
    }


def broken_rules(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a row of counts breaks, as one array expression."""
    measures = _measures()

    def broken(rule: Rule) -> Column:
        value, out = measures[rule.measure], F.lit(False)
        if rule.least is not None:
            out = out | (value < rule.least)
        if rule.most is not None:
            out = out | (value > rule.most)
        return F.when(out, F.lit(rule.name))

    return F.array_compact(F.array(*map(broken, rules)).cast("array<string>"))


def judge_texts(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
                base_rules: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """Count words, symbols, lines and repetitions of every text and judge them by the rules.

    Words are runs of anything but ASCII white space. Reads ``doc_id`` and
    ``text`` alone. Returns ``doc_id``; the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line) and ``n_repeat_words`` (words in eight-word windows
    found twice or more); ``base_failed`` if one of ``base_rules`` is broken;
    ``kept`` if no rule at all is; and the ``broken_rules`` by name. A null
    text has no words. Every input row gives one row, repeated ones too.
    """
    text = F.coalesce("text", F.lit(""))
    parts = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.array_remove(F.split("text", _SPACE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counts = _counts(F.col("text"))
    counted = parts.select("doc_id", *[c.cast("long").alias(name) for name, c in counts.items()])
    judged = counted.select("*", broken_rules(base_rules).alias("base"), broken_rules(rules).alias("more"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.size("base") > 0).alias("base_failed"), (F.size("base") + F.size("more") == 0).alias("kept"),
        F.concat("base", "more").alias("broken_rules"))
