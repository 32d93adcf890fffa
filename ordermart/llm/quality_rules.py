"""Quality rules: text statistics, fixed limits and a learned decision list.

The decision list is an ordered set of rules such as ``symbols per word > 0.4
and words > 12`` that name low-quality documents. Sequential covering learns
it: grow a conjunction of thresholds on labelled statistics, prune it on rows
held back, keep it if it is precise there, drop the rows it covers and go on.
The list is applied as one Spark conditional expression.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import SPACE_CHARS, once, words
from ordermart.sinks.files import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_RUN = "[#*$%&|<>]+"

# Words in three-word windows that occur twice or more in the text. Each window
# is one long: its hash above, its position in the low ``bits`` bits. After
# sorting, equal windows are neighbours; no pair of windows is compared twice.
_WINDOWS = """transform(sequence(0, size(words) - 3), i ->
    shiftleft(shiftright(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)), bits), bits) | cast(i AS BIGINT))"""
_REPEATED = """filter(windows, (x, j) -> shiftright(x, bits) = shiftright(get(windows, j - 1), bits)
    OR shiftright(x, bits) = shiftright(get(windows, j + 1), bits))"""
_COVERED = """size(array_distinct(flatten(transform(repeated, x ->
    transform(array(0, 1, 2), k -> cast(x & (shiftleft(1L, bits) - 1) AS INT) + k)))))"""


def with_statistics(documents: DataFrame) -> DataFrame:
    """Pack each row into ``document`` and put the text statistics beside it.

    Null text counts as empty. Packing keeps every column of the input whatever
    its name.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    split = documents.select(F.struct("*").alias("document"), once(
        words(F.col("text")).alias("words"), lines.alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOL_RUN, ""))).cast("long").alias("n_symbols")))
    sized = split.select("*", F.size("words").alias("n_words"), F.length(F.bin(F.size("words"))).alias("bits"))
    hashed = sized.select("document", "n_symbols", "bits", once(
        F.col("n_words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("n_words") < 3, F.array().cast("array<bigint>"))
         .otherwise(F.sort_array(F.expr(_WINDOWS))).alias("windows")))
    repeated = hashed.select("document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "bits",
                             F.expr(_REPEATED).alias("repeated"))
    return repeated.select("document", once(*[F.col(c).alias(c) for c in STATISTICS[:4]],
                                            F.expr(_COVERED).cast("long").alias("n_repeat_words")))


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


#: What rules put thresholds on; ratios hold for texts of any length.
FEATURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "words": "cast(n_words AS DOUBLE)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.feature] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def with_labels(rows: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """The rows whose ``doc_id`` is among at most ``sample_rows`` labels, with the flag ``low`` for low quality.

    The labels with the smallest hashes of their ids are taken, so that the sample
    is the same in every run. Only these few ids are broadcast.
    """
    sample = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .select(F.col("doc_id").alias("labelled_id"), (F.col("quality") == 0).alias("low"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "low").limit(sample_rows))
    return rows.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))


def collect_features(labelled: DataFrame) -> list[tuple[dict[str, float], bool]]:
    """Features and low-quality flag of the labelled rows that pass the fixed limits."""
    rows = labelled.where(~base_failed()).select("doc_id", "low", *[F.expr(e).alias(n) for n, e in FEATURES.items()]).collect()
    return [({n: r[n] for n in FEATURES}, r["low"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["low"]))]


def _counts(rule: Rule, rows: list) -> tuple[int, int]:
    covered = [low for values, low in rows if all(c.holds(values) for c in rule)]
    return sum(covered), len(covered)


def _grow(rows: list, max_conditions: int) -> Rule:
    """Add the condition with the largest information gain until only low-quality rows are covered."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        low, n = sum(flag for _, flag in rows), len(rows)
        if low in (0, n):
            break
        best, gain = None, 1e-9
        for feature in FEATURES:
            values = sorted((v[feature], flag) for v, flag in rows)
            numbers = [v for v, _ in values]
            cuts = sorted({numbers[i * n // 64] for i in range(64)})
            upto = [0]
            for _, flag in values:
                upto.append(upto[-1] + flag)
            for cut, following in zip(cuts, cuts[1:] + [numbers[-1]]):
                k = bisect_right(numbers, cut)
                middle = (cut + numbers[min(k, n - 1)]) / 2 if following > cut else cut
                for above, p, m in ((True, low - upto[k], n - k), (False, upto[k], k)):
                    if p and (g := p * (math.log2(p / m) - math.log2(low / n))) > gain:
                        best, gain = Condition(feature, above, middle), g
        if best is None:
            break
        rule += (best,)
        rows = [(v, flag) for v, flag in rows if best.holds(v)]
    return rule


def _prune(rule: Rule, rows: list) -> Rule:
    """Drop final conditions while that does not lower the rule's worth on the rows held back."""
    def worth(r: Rule) -> float:
        low, n = _counts(r, rows)
        return (2 * low - n) / n if n else -1.0

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (worth(r), -len(r)), default=())


def learn_rules(labelled: list[tuple[dict[str, float], bool]], min_precision: float = 0.9,
                max_rules: int = 12, max_conditions: int = 4) -> list[Rule]:
    """Learn the ordered rules for low-quality documents by sequential covering.

    Every third row is held back for pruning and for the precision that a rule
    must reach. Without low-quality rows there is no rule.
    """
    rules: list[Rule] = []
    rows = labelled
    while len(rules) < max_rules:
        grow_on, held_back = [r for i, r in enumerate(rows) if i % 3], rows[::3]
        rule = _prune(_grow(grow_on, max_conditions), held_back)
        low, n = _counts(rule, rows) if rule else (0, 0)
        held_low, held_n = _counts(rule, held_back) if rule else (0, 0)
        if not n or low < min_precision * n or held_low < min_precision * held_n:
            break
        rules.append(rule)
        rows = [(v, flag) for v, flag in rows if not all(c.holds(v) for c in rule)]
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that a row's statistics meet, from 1; null if none."""
    chain = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = rule[0].column()
        for condition in rule[1:]:
            met = met & condition.column()
        chain = F.when(met, F.lit(number)).otherwise(chain)
    return chain


def judge(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """Judge every document: ``doc_id``, its statistics, ``base_failed``, ``rule`` and ``kept``.

    Rules are learned from at most ``sample_rows`` rows of ``labels`` (``doc_id``,
    ``quality``). Each text is read once: its statistics are stored, and the
    rules are learned from them and applied to them.
    """
    described = with_statistics(documents.select("doc_id", "text")).select("document.doc_id", *STATISTICS)
    described = materialize(described, "text-statistics")
    rules = learn_rules(collect_features(with_labels(described, labels, sample_rows)))
    judged = described.select("*", base_failed().alias("base_failed"), first_rule(rules).alias("rule"))
    return judged.select("*", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"))


def drop_low_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """The documents that pass the fixed limits and the learned rules, with their own columns.

    Labelled texts are read first to learn the rules, then all in one pass without a shuffle.
    """
    labelled = with_statistics(with_labels(documents.select("doc_id", "text"), labels, sample_rows))
    rules = learn_rules(collect_features(labelled.select("document.doc_id", "document.low", *STATISTICS)))
    return with_statistics(documents).where(~base_failed() & first_rule(rules).isNull()).select("document.*")
