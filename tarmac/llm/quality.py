"""Document-level and host-level quality filters, using only native Spark expressions.

If most of a host's documents are low quality, the rest are rarely trustworthy. But three bad pages
out of four is weak evidence, so each host's failure rate is shrunk towards the mean across hosts,
using a beta prior fitted to all hosts (empirical Bayes).
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from tarmac.operators.skew import repartition_small_input, salted_join
from tarmac.schemas import unique_column_name
from tarmac.session import materialize_as_parquet

WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# DuckDB SQL equivalent of `evaluate_documents` with default arguments.
QUALITY_VERDICTS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS words
    FROM numbered WINDOW w AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM windows WHERE words IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, words) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place) AS n
    FROM (SELECT row_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY row_id
), signals AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (row_id)
), hosts AS (
    SELECT source, count(*) AS n, count_if(
               base_failed OR n_symbols > 0.1 * n_words OR n_dup_lines > 0.05 * n_words
               OR word_chars NOT BETWEEN 2 * n_words AND 12 * n_words) AS failed
    FROM signals WHERE source IS NOT NULL GROUP BY source
), moments AS (
    SELECT *, avg(failed / n) OVER () AS mean, var_pop(failed / n) OVER () AS variance,
           avg(1 / n) OVER () AS noise
    FROM hosts
), shrunk AS (
    SELECT source,
           CASE WHEN mean IN (0, 1) OR noise = 1 THEN 0
                ELSE (variance / (mean * (1 - mean)) - noise) / (1 - noise) END AS correlation,
           1 / least(greatest(correlation, 1e-9), 0.5) - 1 AS strength,
           (failed + mean * strength) / (n + strength) AS rate,
           rate > 0.5 AND rate - 2 * sqrt(rate * (1 - rate) / (n + strength + 1)) > mean AS rejected
    FROM moments
)
SELECT signals.* EXCLUDE (source), NOT base_failed AND rejected IS NOT TRUE AS kept,
       round(rate, 6) AS host_failure_rate, rejected IS TRUE AS host_rejected
FROM signals LEFT JOIN shrunk USING (source)
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; any failure counts against its host.

    Attributes:
        max_host_failure_rate: A host is rejected if its posterior failure rate exceeds this and is
            also more than `host_margin` posterior standard deviations above the mean across hosts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_lines_per_word: float = 0.05
    mean_word_chars: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5
    host_margin: float = 2.0

    def failures(self, signals: Column) -> dict[str, Column]:
        """Return each rule's failure condition for a `compute_text_signals` struct."""
        n_words, (min_chars, max_chars) = signals.n_words, self.mean_word_chars
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * signals.n_repeat_words
            > self.max_repeat_percent * n_words,
            "symbol_heavy": signals.n_symbols > self.max_symbols_per_word * n_words,
            "repeats_lines": signals.n_dup_lines
            > self.max_dup_lines_per_word * n_words,
            "odd_word_length": ~signals.word_chars.between(
                min_chars * n_words, max_chars * n_words
            ),
        }

    def base_failed(self, signals: Column) -> Column:
        failures = self.failures(signals)
        return failures["too_short"] | failures["repetitive"]


def evaluate_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality signals and a verdict for each row of `docs` (`doc_id`, `text`, `host_col`).

    The output has `doc_id`, the `compute_text_signals` fields, `base_failed` (too short or
    repetitive), `kept` (neither failed nor from a rejected host), `host_failure_rate` and
    `host_rejected`.

    Null text has no words and therefore fails. A document with a null host is evaluated on its own
    signals and gets a null rate. Duplicate rows each count towards their host. Empty input produces
    empty output.
    """
    texts = repartition_small_input(
        docs.select("doc_id", col(host_col).alias("host"), "text")
    )
    signals = compute_text_signals(col("text")).alias("signals")
    materialized = materialize_as_parquet(texts.select("doc_id", "host", signals))
    host_stats = evaluate_hosts(materialized.select("host", "signals.*"), rules)

    base_failed = rules.base_failed(col("signals"))
    host_rejected = coalesce("host_rejected", lit(False))
    return salted_join(
        materialized, host_stats, "host", struct("doc_id", "signals"), how="left"
    ).select(
        "doc_id",
        "signals.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~host_rejected).alias("kept"),
        F.round("host_failure_rate", 6).alias("host_failure_rate"),
        host_rejected.alias("host_rejected"),
    )


def drop_low_quality_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as `kept`, with all their original columns.

    Documents are materialized with their signals and anti-joined against the rejected hosts only.
    Signals are therefore computed once, and the join doesn't shuffle the documents as long as Spark
    can broadcast those hosts.
    """
    signals_col = unique_column_name("_signals", docs)
    host_key = unique_column_name("_host", docs)
    materialized = materialize_as_parquet(
        repartition_small_input(docs).withColumn(
            signals_col, compute_text_signals(docs.text)
        )
    )
    host_stats = evaluate_hosts(
        materialized.select(col(host_col).alias("host"), f"{signals_col}.*"), rules
    )
    rejected_hosts = materialize_as_parquet(
        host_stats.filter("host_rejected").select("host").toDF(host_key)
    )
    return (
        materialized.filter(~rules.base_failed(col(signals_col)))
        .join(rejected_hosts, col(host_col) == col(host_key), "left_anti")
        .drop(signals_col)
    )


def compute_text_signals(text: Column) -> Column:
    """Compute a struct of quality signals over the full text, splitting words on ASCII whitespace.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words covered by a
    trigram that occurs more than once).
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))

    def build_signals(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": _let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _let(array_remove(split(text, f"[{WHITE_SPACE}]+"), ""), build_signals)


def evaluate_hosts(
    signals: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute per-rule failure counts, a posterior failure rate and a verdict for each `host`."""
    failures = rules.failures(struct(*signals.columns))
    host_stats = materialize_as_parquet(
        signals.filter(isnotnull("host"))
        .groupBy("host")
        .agg(
            F.count("*").alias("n_documents"),
            count_if(reduce(operator.or_, failures.values())).alias("n_failed"),
            *(count_if(failed).alias(f"n_{rule}") for rule, failed in failures.items()),
        )
    )
    prior_mean, prior_strength = _fit_beta_prior(host_stats)
    posterior_strength = col("n_documents") + prior_strength
    posterior_rate = (
        col("n_failed") + prior_mean * prior_strength
    ) / posterior_strength
    posterior_stddev = sqrt(
        posterior_rate * (1 - posterior_rate) / (posterior_strength + 1)
    )
    is_outlier = posterior_rate - rules.host_margin * posterior_stddev > prior_mean
    return host_stats.withColumns(
        {
            "host_failure_rate": posterior_rate,
            "host_rejected": (posterior_rate > rules.max_host_failure_rate)
            & is_outlier,
        }
    )


def _fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates and return its mean and strength (pseudo-count).

    Uses the method of moments: variance in the observed rates that sampling noise doesn't explain
    is attributed to true differences between hosts.
    """
    rate = col("n_failed") / col("n_documents")
    mean, variance, noise = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_documents"))
    ).first()
    min_correlation = 1e-9
    if not mean or mean == 1 or noise == 1:
        return mean or 0.0, 1 / min_correlation
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    # Keep the prior strength at one document or more, so a single page never gets a host rejected.
    return mean, 1 / min(max(correlation, min_correlation), 0.5) - 1


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once, without a shuffle.

    Each n-gram is packed into a long, with its hash in the high 32 bits and its position in the low
    32, so one numeric sort finds the few candidate duplicates. Only those are then sorted and
    compared as text.
    """
    position_mask = lit(2**32 - 1)

    def get_ngram(position: Column) -> list[Column]:
        return [get(words, position + offset) for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(position_mask).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("text"), position.alias("place")
        )

    packed = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW),
        lambda position: shiftleft(xxhash64(*get_ngram(position)), 32) + position,
    )
    candidates = _entries_with_duplicate_keys(
        packed, lambda entry: shiftright(entry, 32)
    )
    duplicates = _entries_with_duplicate_keys(
        transform(candidates, unpack_ngram), lambda entry: entry["text"]
    )
    covered_positions = transform(
        duplicates,
        lambda entry: sequence(entry["place"], entry["place"] + REPEAT_WINDOW - 1),
    )
    count = size(array_distinct(flatten(covered_positions)))
    return when(size(words) > REPEAT_WINDOW, count).otherwise(0)


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by that key first."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        )

    return _let(sort_array(entries), filter_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of per element inside a lambda."""
    return transform(array(value), body)[0]
