"""Heuristic quality rules, run as a cascade that short-circuits on a document's first failure.

Each rule's rejection rate and runtime are estimated from a sample. Running rules in descending
order of rejection rate per unit cost minimizes expected work. The order never affects which
documents are kept.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    java_method,
    lit,
    posexplode,
    struct,
    when,
)

from molinete.llm.statistics import compute_statistic, with_statistics
from molinete.llm.storage import store
from molinete.llm.text import bind

SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class QualityRule:
    """A named rejection rule. `rejects` receives a function that looks up a statistic by name."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]

    def column(self, measured: Sequence[str] = ()) -> Column:
        """Build the rejection condition, reading `measured` statistics from existing columns."""
        return self.rejects(
            lambda name: col(name) if name in measured else compute_statistic(name)
        )


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and mean runtime per document, measured on a sample."""

    rule: QualityRule
    rejection: float
    nanoseconds: float


BASE_RULES = (
    QualityRule("too_short", lambda stat: stat("n_words") < 20),
    QualityRule(
        "repeated_passages",
        lambda stat: 100 * stat("n_repeat_words") > 30 * stat("n_words"),
    ),
)
DEFAULT_RULES = (
    *BASE_RULES,
    # Ignore one duplicate line, since a short page may end by repeating its heading.
    QualityRule(
        "repeated_lines",
        lambda stat: 100 * (stat("n_dup_lines") - 1) > 30 * stat("n_lines"),
    ),
    QualityRule(
        "doubled_words",
        lambda stat: 100 * stat("n_doubled_words") > 30 * stat("n_words"),
    ),
    QualityRule(
        "many_symbols", lambda stat: 100 * stat("n_symbols") > 10 * stat("n_words")
    ),
    QualityRule(
        "many_capitals", lambda stat: 100 * stat("n_capitals") > 30 * stat("word_chars")
    ),
    QualityRule(
        "few_letters", lambda stat: 100 * stat("n_letters") < 50 * stat("word_chars")
    ),
    QualityRule("short_words", lambda stat: stat("word_chars") < 2 * stat("n_words")),
    QualityRule("long_words", lambda stat: stat("word_chars") > 15 * stat("n_words")),
)


def check_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    measured: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add a `kept` flag and `rejected_by`, the first rule in the cascade that the row fails.

    The `measured` statistics are added for all rows and reused by the rules. Existing columns with
    these names are replaced; all others pass through. Null text is treated as empty, and each row
    is evaluated independently on its full text. If several rules fail, the one reported depends on
    the timings.
    """
    ordered_rules = [
        estimate.rule for estimate in plan_cascade(docs, rules, measured, sample_rows)
    ]
    # `coalesce` short-circuits at the first non-null argument.
    failures = [when(rule.column(measured), rule.name) for rule in ordered_rules]
    first_failure = coalesce(*failures, lit(None).cast("string"))
    checked = with_statistics(docs, measured).withColumn("rejected_by", first_failure)
    return checked.withColumn("kept", col("rejected_by").isNull())


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    measured: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile rules on about `sample_rows` documents and rank them by rejection rate per unit cost.

    Ties keep their input order. For an empty table, all rules tie.
    """
    if not rules:
        return []
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = store(
        with_statistics(docs.select("text").sample(fraction, seed=0), measured)
    )
    timings = sample.select(
        posexplode(array(*(_time_condition(r.column(measured)) for r in rules)))
    )
    means = (
        timings.groupBy("pos")
        .agg(avg("col.rejected"), avg("col.nanoseconds"))
        .collect()
    )
    metrics = {
        position: (rejection_rate, max(cost, 1.0))
        for position, rejection_rate, cost in means
    }
    estimates = [
        RuleEstimate(rule, *metrics.get(i, (0.0, 1.0))) for i, rule in enumerate(rules)
    ]
    return sorted(
        estimates, key=lambda estimate: -estimate.rejection / estimate.nanoseconds
    )


def _time_condition(condition: Column) -> Column:
    """Return a struct of the condition's result (1 or 0) and its runtime on the executor."""
    clock = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def stop_timer(start_ns: Column, result: Column) -> Column:
        return struct(result.alias("rejected"), (clock - start_ns).alias("nanoseconds"))

    result = when(condition, 1).otherwise(0)
    return bind(
        clock, lambda start_ns: bind(result, lambda value: stop_timer(start_ns, value))
    )
