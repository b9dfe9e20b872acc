"""Quality rules run as a short-circuit cascade, ordered by rejections per unit of CPU time.

A document is kept if no rule rejects it, so rule order affects only the cost, not which documents
are kept. Each rule is evaluated only on the documents that passed all earlier rules.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustvane.llm import measures
from dustvane.llm.frames import unpack_row, pack_row
from dustvane.llm.texts import Texts, iter_text_slices

Measure = Callable[[Texts], np.ndarray]

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class QualityRule:
    """A named quality check. ``rejects`` returns a mask of the texts in a batch that fail it."""

    name: str
    rejects: Measure


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's CPU seconds on the sample and its rejection rate on the documents that reach it."""

    rule: QualityRule
    seconds: float
    rejection: float


def exceeds_percent(percent: int, numerator: Measure, denominator: Measure) -> Measure:
    """Build a predicate that checks whether one count exceeds a percentage of another."""
    return lambda texts: 100 * numerator(texts) > percent * denominator(texts)


RULES = (
    QualityRule("too_short", lambda texts: measures.n_words(texts) < MIN_WORDS),
    QualityRule(
        "repetitive",
        exceeds_percent(MAX_REPEAT_PERCENT, measures.n_repeat_words, measures.n_words),
    ),
    QualityRule(
        "duplicate_lines", exceeds_percent(50, measures.n_dup_lines, measures.n_lines)
    ),
    QualityRule("stuttering", exceeds_percent(30, measures.n_echoes, measures.n_words)),
    QualityRule(
        "symbol_heavy", exceeds_percent(4, measures.n_symbols, measures.word_chars)
    ),
    QualityRule(
        "shouting", exceeds_percent(50, measures.n_capitals, measures.word_chars)
    ),
    QualityRule(
        "mostly_digits", exceeds_percent(50, measures.n_digits, measures.word_chars)
    ),
    QualityRule(
        "run_on_words",
        lambda texts: measures.word_chars(texts) > 25 * measures.n_words(texts),
    ),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_rows`` rows and return estimates in execution order.

    Rules are picked greedily by rejections per second on the remaining sampled documents, so a
    rule whose rejections are already covered by earlier rules moves to the end.
    """

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                failed, seconds = zip(
                    *[_time_rule(rule, texts.array) for rule in rules]
                )
                seconds_per_row = [[elapsed / len(texts) for elapsed in seconds]] * len(
                    texts
                )
                columns = {
                    "failed": np.column_stack(failed).tolist(),
                    "seconds": seconds_per_row,
                }
                yield pa.record_batch(columns)

    if not rules:
        return []
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed
    )
    profiled = sample.mapInArrow(
        profile_rules, "failed array<boolean>, seconds array<double>"
    )
    total_seconds = F.array(
        *[F.sum(F.col("seconds")[i]) for i in range(len(rules))]
    ).alias("seconds")
    outcomes = (
        profiled.groupBy("failed")
        .agg(F.count("*").alias("rows"), total_seconds)
        .collect()
    )

    costs = {
        i: sum(row.seconds[i] for row in outcomes) + 1e-9 for i in range(len(rules))
    }
    plan = []
    while costs:
        rejected_counts = {
            i: sum(row.rows for row in outcomes if row.failed[i]) for i in costs
        }
        best = max(costs, key=lambda i: (rejected_counts[i] / costs[i], -costs[i]))
        n_remaining = max(sum(row.rows for row in outcomes), 1)
        plan.append(
            RuleEstimate(
                rules[best], costs.pop(best), rejected_counts[best] / n_remaining
            )
        )
        outcomes = [row for row in outcomes if not row.failed[best]]
    return plan


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Mapping[str, Measure] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and a column per measure in ``report``, without a shuffle.

    ``rejected_by`` names the first failing rule in the cascade. If a row fails several rules, the
    one reported depends on the measured costs and may differ between runs. Only the text is
    evaluated, so duplicate rows get the same result. Null or empty text has all counts equal to
    zero and is rejected as ``too_short``.
    """
    cascade = [estimate.rule for estimate in plan_cascade(docs, rules, sample_rows)]
    report = dict(report or {})
    field_names = ["rejected_by", *report]

    @F.arrow_udf(
        ", ".join(["rejected_by string", *[f"{name} long" for name in report]])
    )
    def evaluate_batch(column: pa.Array) -> pa.Array:
        parts = []
        for _, texts in iter_text_slices(column):
            counts = [
                pa.array(measure(texts), pa.int64()) for measure in report.values()
            ]
            parts.append(
                pa.StructArray.from_arrays(
                    [_run_cascade(cascade, texts), *counts], field_names
                )
            )
        return pa.concat_arrays(parts)

    # Mark the UDF nondeterministic, or the optimizer inlines it into a later filter and runs it twice.
    verdict = evaluate_batch.asNondeterministic()("text").alias("verdict")
    evaluated = docs.select(pack_row(docs), verdict).select("row", "verdict.*")
    return unpack_row(
        evaluated.withColumn("kept", F.isnull("rejected_by")), "kept", *field_names
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged."""
    evaluated = evaluate_quality(docs.select(pack_row(docs), "text"), rules)
    return unpack_row(evaluated.where("kept"))


def _time_rule(rule: QualityRule, column: pa.Array) -> tuple[np.ndarray, float]:
    """Time a rule on a new ``Texts``, so it cannot reuse tokenization cached by another rule."""
    start_time = time.process_time()
    failed = rule.rejects(Texts(column))
    return failed, time.process_time() - start_time


def _run_cascade(cascade: Sequence[QualityRule], texts: Texts) -> pa.Array:
    rejected_by = np.full(len(texts), None)
    remaining = np.arange(len(texts))
    for rule in cascade:
        if not len(remaining):
            break
        failed = rule.rejects(texts)
        rejected_by[remaining[failed]] = rule.name
        remaining = remaining[~failed]
        texts = texts.where(~failed)
    return pa.array(rejected_by, pa.string())
